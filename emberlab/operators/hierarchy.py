"""Average-linkage clustering under squared Euclidean distance.

The mean squared distance between two clusters is the squared distance between their means plus both variances,
so no pairwise distance matrix is needed. Merging all mutual nearest neighbours in one round gives the same
dendrogram as always merging the closest pair (Murtagh 1983). A merged cluster is never closer than the closer of
its two children, so after each round only clusters whose nearest neighbour was merged need a new search.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.vectors import squared_distance
from emberlab.operators.neighbours import NeighbourSearch
from emberlab.operators.ordering import add_row_index
from emberlab.operators.partitioning import join_lookup, salted_join
from emberlab.storage import materialize, materialize_result

_CLUSTER_COLUMNS = ("id", "size", "variance", "mean")
# Union and materialize the merge tables at this count to bound the query plan for any number of rounds.
_MAX_TABLES_PER_PLAN = 32


def average_linkage(df: DataFrame) -> DataFrame:
    """Build the dendrogram of (`id`, `vector`) rows, with one (`left_id`, `right_id`, `height`, `member_count`)
    row per merge. Each cluster is identified by its smallest id.

    The number of rounds is at least the depth of the tree.
    """
    return materialize_result(df.sparkSession, lambda: _merge_in_rounds(df))


def _merge_in_rounds(df: DataFrame) -> DataFrame:
    distinct_vectors = df.groupBy(F.col("vector").alias("mean")).agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )
    initial_values = {
        "variance": F.lit(0.0),
        "nearest": F.lit(None).cast("long"),
        "height": F.lit(0.0),
    }
    clusters = materialize(distinct_vectors.withColumns(initial_values))
    merges = [_merge_duplicate_vectors(df, clusters)]
    cluster_count = clusters.count()
    while cluster_count > 1:
        next_clusters = _merge_mutual_neighbours(_with_nearest_neighbour(clusters))
        if (next_count := next_clusters.count()) == cluster_count:
            next_clusters = _merge_mutual_neighbours(
                _force_closest_pair_mutual(next_clusters)
            )
            next_count = cluster_count - 1
        merged = next_clusters.where("right_id IS NOT NULL")
        merges.append(merged.select("id", "right_id", "height", "size"))
        if len(merges) == _MAX_TABLES_PER_PLAN:
            merges = [materialize(reduce(DataFrame.union, merges))]
        changed_ids = merged.select(
            F.explode(F.array("id", "right_id")).alias("nearest"),
            F.lit(True).alias("changed"),
        )
        flagged = join_lookup(next_clusters, changed_ids, ["nearest"], how="left")
        cluster_count = next_count
        clusters = flagged.withColumn(
            "nearest", F.when(F.col("changed").isNull(), F.col("nearest"))
        )
    return reduce(DataFrame.union, merges).toDF(
        "left_id", "right_id", "height", "member_count"
    )


def _merge_duplicate_vectors(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Merge duplicate vectors one at a time into the one with the smallest id, at height 0."""
    duplicate_groups = clusters.where(F.col("size") > 1).select(
        F.col("mean").alias("vector"), F.col("id").alias("left_id")
    )
    duplicates = (
        salted_join(df, duplicate_groups, ["vector"], ["id"])
        .where("id != left_id")
        .select("left_id", "id")
    )
    indexed = add_row_index(duplicates, ["id"], "earlier", within=["left_id"])
    return indexed.select("left_id", "id", F.lit(0.0), F.col("earlier") + 2)


def _with_nearest_neighbour(clusters: DataFrame) -> DataFrame:
    """Populate `nearest` and its distance, `height`, for clusters where `nearest` is null."""
    unresolved = clusters.where("nearest IS NULL")
    # Putting each side's standard deviation in a separate dimension reduces the linkage to a squared distance.
    stddev, zero = F.sqrt("variance"), F.lit(0.0)
    queries = unresolved.select(
        "id", F.concat("mean", F.array(stddev, zero)).alias("vector")
    )
    corpus = clusters.select(
        "id", F.concat("mean", F.array(zero, stddev)).alias("vector")
    )
    nearest = NeighbourSearch(1, exclude_self=True, decimals=13).among_distinct(
        queries, corpus
    )
    # Use a sort-merge join: a broadcast would send the means through the driver in every round.
    updated = unresolved.hint("merge").join(nearest, "id")
    unchanged = clusters.where("nearest IS NOT NULL").select(
        *_CLUSTER_COLUMNS, "nearest", "height"
    )
    return unchanged.union(
        updated.select(*_CLUSTER_COLUMNS, "neighbour", "squared_distance")
    )


def _force_closest_pair_mutual(clusters: DataFrame) -> DataFrame:
    """Make the closest pair mutual neighbours, since rounding of tied distances can form a cycle with no such pair."""
    closest = clusters.orderBy(
        "height", F.least("id", "nearest"), F.greatest("id", "nearest")
    ).first()
    nearest = F.when(F.col("id") == closest.nearest, closest.id).otherwise(
        F.col("nearest")
    )
    return clusters.withColumn("nearest", nearest)


def _merge_mutual_neighbours(clusters: DataFrame) -> DataFrame:
    """Run one merge round and materialize the clusters. New clusters carry their merge's `right_id` and `height`."""
    members = F.sort_array(
        F.collect_list(F.struct(*_CLUSTER_COLUMNS, "nearest", "height"))
    ).alias("members")
    candidates = clusters.groupBy(
        F.least("id", "nearest"), F.greatest("id", "nearest")
    ).agg(members)
    pairs = candidates.select(
        F.get("members", 0).alias("left"), F.get("members", 1).alias("right")
    )
    left, right = F.col("left"), F.col("right")
    right_weight = right["size"] / (left["size"] + right["size"])
    between_variance = (
        right_weight
        * (1 - right_weight)
        * squared_distance(left["mean"], right["mean"])
    )

    def update_if_merged(name: str, value: Column) -> Column:
        return F.when(right.isNull(), left[name]).otherwise(value).alias(name)

    next_clusters = pairs.select(
        "left.id",
        update_if_merged("size", left["size"] + right["size"]),
        update_if_merged(
            "variance",
            (1 - right_weight) * left["variance"]
            + right_weight * right["variance"]
            + between_variance,
        ),
        update_if_merged(
            "mean",
            F.zip_with(
                left["mean"], right["mean"], lambda x, y: x + right_weight * (y - x)
            ),
        ),
        "left.nearest",
        "left.height",
        right["id"].alias("right_id"),
    )
    return materialize(next_clusters)
