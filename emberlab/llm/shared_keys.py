"""Find records with duplicate keys among a very large number of small records.

Most sketch values, bands and anchors in a corpus are unique and cannot produce a match. Records are packed into
arrays for a single shuffle, and only those with duplicate keys are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlab.llm.ragged import RaggedArray, is_run_start
from emberlab.session import get_parallelism

Records = Mapping[str, np.ndarray]

_RECORDS_PER_SHARD = 500_000


def find_duplicate_key_records(
    df: DataFrame,
    extract_records: Callable[[pa.RecordBatch], Iterable[Records]],
    schema: str,
    estimated_count: int,
) -> DataFrame:
    """Return the records extracted from `df` whose `key`, a 64-bit hash, occurs more than once.

    `schema` lists the integer fields of a record, and `estimated_count` is the approximate number of records.
    A task that sees a key several times already knows it is a duplicate. It sends one representative to the key's
    shard and distributes the rest evenly, so hot keys do not cause skew.

    Records are distributed by position. `df` must therefore be materialized or sorted within partitions, so that
    a task retried after an executor failure sends each record to the same shard as before.
    """
    fields = [
        (field.name, field.type.to_pandas_dtype())
        for field in to_arrow_schema(StructType.fromDDL(schema))
    ]
    record_dtype = np.dtype([*fields, ("known", bool)])
    num_shards = max(
        get_parallelism(df.sparkSession),
        math.ceil(estimated_count / _RECORDS_PER_SHARD),
    )

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _buffer_records(
            (chunk for batch in batches for chunk in extract_records(batch)),
            record_dtype,
        ):
            records, shard_ids = assign_shards(records, num_shards)
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
            )
            counts = np.bincount(shard_ids)
            used_shards = np.flatnonzero(counts)
            packed = RaggedArray.of_lengths(
                records.take(order).view(np.uint8),
                counts[used_shards] * record_dtype.itemsize,
            )
            yield pa.record_batch(
                {
                    "shard": used_shards,
                    "records": packed.as_binaries().cast(pa.binary()),
                }
            )

    def select_duplicates(shard: pa.Table) -> pa.Table:
        records, _ = _mark_duplicate_keys(
            RaggedArray.of_bytes(shard["records"].combine_chunks()).values.view(
                record_dtype
            )
        )
        return pa.table({name: records[name][records["known"]] for name, _ in fields})

    return (
        df.mapInArrow(pack_by_shard, "shard long, records binary")
        .groupBy("shard")
        .applyInArrow(select_duplicates, schema)
    )


def assign_shards(
    records: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by key and the shard id of each. A key's earliest record is its representative,
    because the sort order of ties differs between CPUs.
    """
    records, positions = _mark_duplicate_keys(records)
    starts = np.flatnonzero(is_run_start(records["key"]))
    first_positions = np.repeat(
        np.minimum.reduceat(positions, starts), np.diff(starts, append=len(records))
    )
    return (
        records,
        np.where(positions == first_positions, records["key"], positions) % num_shards,
    )


def _buffer_records(
    chunks: Iterable[Records], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(np.zeros(len(chunk["key"]), record_dtype))
        for name, values in chunk.items():
            buffer[-1][name] = values
        count += len(buffer[-1])
        if count >= _RECORDS_PER_SHARD:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _mark_duplicate_keys(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by key, with `known` set on duplicate keys, and their original positions."""
    positions = np.argsort(records["key"])
    records = records.take(positions)
    is_first = is_run_start(records["key"])
    records["known"] |= ~(is_first & np.roll(is_first, -1))
    return records, positions
