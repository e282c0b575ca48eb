"""Checksums for arbitrarily large groups, used to compare two runs without listing group members."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# IDs that differ only in this many low-order bits are serialized in the same chunk.
_CHUNK_BITS = 10


def id_list_digests(
    df: DataFrame, group_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Return the SHA-256 hex digest of each group's distinct integer IDs, sorted ascending and comma-separated.

    The ID list is serialized in parallel as bounded chunks. SHA-256 cannot be merged from partial results, so each
    group's chunks are then streamed through a single hasher; no task holds the full list in memory.
    """
    text = (
        F.array_join(F.sort_array(F.collect_set(id_col)).cast("array<string>"), ",")
        .cast("binary")
        .alias("text")
    )
    chunks_df = df.groupBy(
        group_col, F.shiftright(id_col, _CHUNK_BITS).alias("chunk")
    ).agg(text)
    is_last = (
        F.lead("chunk").over(Window.partitionBy(group_col).orderBy("chunk")).isNull()
    )

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = hashlib.sha256()
        for batch in batches:
            digests = []
            for chunk, is_last_chunk in zip(
                batch["text"].to_pylist(), batch["is_last"].to_pylist(), strict=True
            ):
                hasher.update(chunk if is_last_chunk else chunk + b",")
                if is_last_chunk:
                    digests.append(hasher.hexdigest())
                    hasher = hashlib.sha256()
            yield pa.record_batch(
                {
                    group_col: batch[group_col].filter(batch["is_last"]),
                    output_col: pa.array(digests, pa.string()),
                }
            )

    sorted_df = chunks_df.withColumn("is_last", is_last).sortWithinPartitions(
        group_col, "chunk"
    )
    return sorted_df.mapInArrow(
        hash_groups,
        chunks_df.select(
            group_col, F.col("text").cast("string").alias(output_col)
        ).schema,
    )
