"""Build learning-to-rank examples from search hits. Hits have `query_text`, `url`, `result_page` and
`result_position`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.randomness import DEFAULT_SEED, random_key
from emberlab.operators.ordering import first_per_group, add_row_index_and_count


def deduplicate_hits(results: DataFrame) -> DataFrame:
    """Keep the top-ranked row for each query and URL."""
    return first_per_group(
        results, ["query_text", "url"], ["result_position", "result_page"]
    )


def add_hit_features(
    hits: DataFrame, documents: DataFrame, *extra_cols: str
) -> DataFrame:
    """Inner-join hits to documents, adding length and count features and whether the title contains the query."""
    body_length = F.length("body_text").alias("body_length")
    document_features = documents.select(
        "url", "title", body_length, "header_count", "link_count", *extra_cols
    )
    return hits.join(document_features, "url").select(
        "query_text",
        "url",
        "result_page",
        "result_position",
        *extra_cols,
        F.length("title").alias("title_length"),
        "body_length",
        F.contains(F.lower("title"), F.lower("query_text")).alias("query_in_title"),
        "header_count",
        "link_count",
    )


def relevance_grade() -> Column:
    """Return 3 for the first two hits, 2 for the rest of the first page, and 1 otherwise."""
    on_first_page = F.col("result_page") == 0
    return (
        F.when(on_first_page & (F.col("result_position") < 3), 3)
        .when(on_first_page, 2)
        .otherwise(1)
    )


def label_pairs(
    hits: DataFrame, num_negative_queries: int = 9, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split queries 50/50 into train and test, and pair each with its own hits and negative samples from its split.

    Rows have `query_text`, `query_id` (zero-based per split), `is_train`, `url`, the `source_query` that returned it,
    and `relevance` (0 for negatives). Each split is shuffled, and negatives are the hits of the next
    `num_negative_queries` queries, wrapping around. This samples uniformly and uses every query equally often.
    """
    order_by = [
        random_key("query_text", purpose="query halves", seed=seed),
        "query_text",
    ]
    queries, num_queries = add_row_index_and_count(
        hits.select("query_text").distinct(), order_by, "number"
    )
    is_train = F.col("number") < num_queries // 2
    split_start = F.when(is_train, 0).otherwise(num_queries // 2)
    split_size = F.when(is_train, num_queries // 2).otherwise(
        num_queries - num_queries // 2
    )
    offsets = queries.withColumn(
        "step",
        F.explode(
            F.sequence(F.lit(0), F.least(F.lit(num_negative_queries), split_size - 1))
        ),
    )
    sampled = offsets.select(
        "query_text",
        (F.col("number") - split_start).alias("query_id"),
        is_train.alias("is_train"),
        (
            split_start + (F.col("number") - split_start + F.col("step")) % split_size
        ).alias("number"),
    )
    query_pairs = sampled.join(
        queries.withColumnRenamed("query_text", "source_query"), "number"
    )
    graded_hits = hits.select(
        F.col("query_text").alias("source_query"),
        "url",
        relevance_grade().alias("grade"),
    )
    relevance = F.when(
        F.col("query_text") == F.col("source_query"), F.col("grade")
    ).otherwise(0)
    return query_pairs.join(graded_hits, "source_query").select(
        "query_text",
        "source_query",
        "url",
        "query_id",
        "is_train",
        relevance.alias("relevance"),
    )


def collect_result_lists(ranked: DataFrame, ranker: str) -> DataFrame:
    """Aggregate a top-k ranking into one row per query with `search_uuid`, `ranker` and `results` sorted by `place`."""
    results = F.sort_array(F.collect_list(F.struct("place", "url", "title"))).alias(
        "results"
    )
    digest = F.md5(F.concat(F.lit(f"{ranker}:"), "query_text"))
    search_uuid = F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return ranked.groupBy("query_text").agg(
        search_uuid.alias("search_uuid"), F.lit(ranker).alias("ranker"), results
    )
