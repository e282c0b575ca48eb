"""Exact similarity-join candidates using prefix, length and positional filtering (Xiao, Wang, Lin and Yu).

Each text's shingles are sorted rarest first. If a text has `remaining` shingles from the first shared one onwards, the
overlap is at most `remaining`. This bounds the size of any match first found at that position, and beyond some
position no size qualifies. Boilerplate shingles from a common template sort last, so they generate no candidates.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlab.llm.frames import Fields, chunked_struct_udf, store, with_struct_fields
from emberlab.llm.ragged import RaggedArray
from emberlab.operators.partitioning import salted_join

# Relative tolerance on the bounds, so that rounding errors cannot drop a valid pair.
_EPSILON = 1e-6


def prefix_buckets(
    texts: DataFrame, hash_shingles: Callable[[pa.Array], RaggedArray], threshold: float
) -> DataFrame:
    """Map (`id`, `root`, `text`) rows to (`key`, `id`) buckets without shuffling any text. Two texts with different
    roots share a key if the Jaccard similarity of their signed 64-bit shingle hashes is at least `threshold`.
    """

    def compute_shingle_sets(chunk: pa.Array) -> Fields:
        return {"shingles": hash_shingles(chunk).as_sets().as_lists()}

    shingle_sets = with_struct_fields(
        texts, chunked_struct_udf(compute_shingle_sets, "shingles array<long>")("text")
    )
    postings = store(
        shingle_sets.select(
            "id",
            "root",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("key"),
        )
    )
    shared_postings = salted_join(
        postings, postings.groupBy("key").count().where("count > 1"), ["key"], ["id"]
    )
    remaining = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "key")
    )
    max_match_size = remaining * ((1 + _EPSILON) * (1 + threshold) / threshold) - F.col(
        "size"
    )
    prefixes = store(
        shared_postings.withColumn("partner", max_match_size).where(
            F.col("partner") >= threshold * F.col("size")
        )
    )

    # In any similar pair, the smaller text's bound (`partner`) is at least its own size.
    has_candidates = F.expr("min(root) < max(root) AND any(partner >= size) AS is_open")
    key_stats = prefixes.groupBy("key").agg(
        F.min("size").alias("smallest"),
        F.max("partner").alias("admitted"),
        has_candidates,
    )
    candidates = salted_join(prefixes, key_stats.where("is_open"), ["key"], ["id"])
    return candidates.where("smallest <= partner AND size <= admitted").select(
        "key", "id"
    )
