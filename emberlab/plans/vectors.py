"""Dense embedding jobs: nearest neighbour search and hierarchical clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import is_finite
from emberlab.operators.hierarchy import average_linkage
from emberlab.operators.neighbours import NeighbourSearch
from emberlab.plans import job
from emberlab.sources.tables import read_table

DIMENSIONS = 64


@job
def vector_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the average-linkage dendrogram of all valid embeddings."""
    return average_linkage(_load_valid_embeddings(spark, data_dir))


@job
def vector_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's ten nearest neighbours, excluding itself, with squared Euclidean and cosine distances."""

    def snap_to_zero(distance: Column) -> Column:
        return F.when(distance < 1e-9, 0.0).otherwise(distance)

    vectors = _load_valid_embeddings(spark, data_dir)
    neighbours = NeighbourSearch(10, exclude_self=True).run(vectors, vectors)
    return neighbours.select(
        F.col("id").alias("vec_id"),
        F.col("neighbour").alias("neighbour_id"),
        "place",
        snap_to_zero(F.col("squared_distance")).alias("squared_distance"),
        snap_to_zero(1 - F.col("cosine")).alias("cosine_distance"),
    )


def _load_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    is_valid = (F.size("embedding") == DIMENSIONS) & F.forall("embedding", is_finite)
    valid_df = read_table(spark, data_dir, "embeddings").where(is_valid)
    return valid_df.select(
        F.col("vec_id").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
