"""Partitioning and join helpers that use all cores while bounding task and broadcast sizes."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from emberlab.functions.expressions import ColumnLike
from emberlab.session import get_parallelism

_BROADCAST_SETTING = "spark.emberlab.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 2**20
_BYTES_PER_ROW = 96
# Hot key detection: the lower bound on the target rows per task, and the number of rows sampled per task.
_MIN_ROWS_PER_TASK = 128
_SAMPLES_PER_TASK = 64
_SALTS_PER_TASK = 3
# Keys per 64-bit Bloom filter word. Raised by up to 8x if needed to fit the broadcast limit.
_BLOOM_KEYS_PER_WORD = 6


def repartition_across_cores(rows: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Repartition across all cores before a step that is compute-heavy relative to its input size."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def task_count(spark: SparkSession, rows: int, min_rows_per_task: int) -> int:
    """Return the number of tasks to use for a step with high per-task overhead."""
    return max(2, min(get_parallelism(spark), rows // min_rows_per_task))


def repartition_if_few_files(rows: DataFrame) -> DataFrame:
    """Apply `repartition_across_cores` only if the table has fewer input files than the cluster has cores."""
    if len(rows.inputFiles()) < rows.sparkSession.sparkContext.defaultParallelism:
        return repartition_across_cores(rows)
    return rows


def fits_broadcast(rows: DataFrame, size_in_bytes: int) -> bool:
    """Return whether `size_in_bytes` is within the broadcast limit of the DataFrame's session."""
    return size_in_bytes <= int(
        rows.sparkSession.conf.get(_BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def is_small(rows: DataFrame, variable_bytes: Column | int = 0) -> bool:
    """Scan already materialized `rows` to estimate whether they fit the broadcast limit.

    `variable_bytes` is the per-row size of strings and arrays, on top of a fixed allowance for a few numeric columns.
    """
    return fits_broadcast(
        rows, rows.agg(F.sum(F.lit(variable_bytes) + _BYTES_PER_ROW)).first()[0] or 0
    )


def broadcast_if_small(rows: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Hint a broadcast join if materialized `rows` fit, else a sort-merge join. For hot keys use `join_lookup`."""
    return F.broadcast(rows) if is_small(rows, variable_bytes) else rows.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    variable_bytes: Column | int = 0,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a materialized `lookup`, by broadcast if it fits, else with `SaltedRows`."""
    if is_small(lookup, variable_bytes):
        return rows.join(F.broadcast(lookup), list(on), how)
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    return SaltedRows(rows, on, hashable_cols, source).join(lookup.hint("merge"), how)


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose `key` is not in the materialized `lookup`, without shuffling them. Matches are always kept.

    A Bloom filter is broadcast instead of the lookup table: each key sets three bits in one of the filter's words.
    """
    num_keys = lookup.count()
    sizes = (num_keys // (_BLOOM_KEYS_PER_WORD << shift) + 1 for shift in range(4))
    num_words = next(
        (size for size in sizes if fits_broadcast(lookup, size * _BYTES_PER_ROW)), None
    )
    if num_words is None or rows.schema[key].dataType != lookup.schema[key].dataType:
        return rows
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 18), F.lit(num_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = F.broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return rows.join(
        bloom,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[ColumnLike],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that salts the hot keys of `rows`, regardless of the session configuration."""
    return SaltedRows(rows, on, spread_by).join(lookup, how)


class SaltedRows:
    """A DataFrame and its detected hot keys, reusable for any number of salted joins `on` those keys.

    A key that exceeds the target rows per task is salted by the hash of `spread_by`, and its rows in the other
    table are replicated for each salt. There are fewer such keys than tasks. They are detected by sampling a few
    dozen hashes per task; the sample affects partitioning, never the join result. Detection takes two scans, so
    `rows` should be materialized, or derive from a materialized `source` with the same keys, which is scanned instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        spread_by: Sequence[ColumnLike],
        source: DataFrame | None = None,
    ):
        self._rows = rows
        self._on = list(on)
        self._spread_by = spread_by
        source = rows if source is None else source
        rows_per_task = max(
            source.count() / get_parallelism(rows.sparkSession), _MIN_ROWS_PER_TASK
        )
        sampled_keys = source.select(F.xxhash64(*on).alias("key")).sample(
            _SAMPLES_PER_TASK / rows_per_task, seed=0
        )
        key_counts = Counter(sampled_keys.toArrow()["key"].to_pylist())
        hot_keys = [
            (key, count)
            for key, count in key_counts.items()
            if count > _SAMPLES_PER_TASK
        ]
        # Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
        self._pieces = {
            key: _SALTS_PER_TASK * math.ceil(count / _SAMPLES_PER_TASK)
            for key, count in hot_keys
        }

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        if not self._pieces:
            return self._rows.join(lookup, self._on, how)
        counts = pa.table(
            {"_key": list(self._pieces), "_pieces": list(self._pieces.values())}
        )
        hot_keys = F.broadcast(lookup.sparkSession.createDataFrame(counts))
        num_salts = F.coalesce("_pieces", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.join(hot_keys, F.xxhash64(*self._on) == F.col("_key"), "left")
            return joined.withColumn("_salt", salt).drop("_key", "_pieces")

        # Equal keys have the same hash only if they have the same type.
        aligned = lookup.withColumns(
            {
                col: F.col(col).cast(dtype)
                for col, dtype in self._rows.select(self._on).dtypes
            }
        )
        salted = add_salt(self._rows, F.pmod(F.xxhash64(*self._spread_by), num_salts))
        replicated = add_salt(aligned, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        return salted.join(replicated, [*self._on, "_salt"], how).drop("_salt")


def cogroup_tiles(
    rows: DataFrame, key: str, lanes: int, other: DataFrame, other_key: str, blocks: int
) -> PandasCogroupedOps:
    """Hash-partition `rows` into `lanes` and `other` into `blocks`, with one task per (lane, block) pair, or tile.

    Every pair in the cross join falls in exactly one tile, and no data passes through the driver.
    """
    sides = _replicate_to_tiles(rows, key, lanes, other, other_key, blocks)
    left, right = (
        df.repartitionById(lanes * blocks, "_tile").groupBy("_tile") for df in sides
    )
    return left.cogroup(right)


def stream_tiles(
    rows: DataFrame, key: str, lanes: int, other: DataFrame, other_key: str, blocks: int
) -> DataFrame:
    """Return the tiles of `cogroup_tiles`, one per partition, for tasks that buffer the block and stream the lane.

    Block rows come first, sorted by `other_key`, followed by the rows flagged `in_lane`. Both have all columns.
    """
    left, right = _replicate_to_tiles(rows, key, lanes, other, other_key, blocks)
    combined = left.withColumn("in_lane", F.lit(True)).unionByName(
        right.withColumn("in_lane", F.lit(False)), True
    )
    tiles = combined.repartitionById(lanes * blocks, "_tile")
    return tiles.sortWithinPartitions("in_lane", F.asc_nulls_last(other_key)).drop(
        "_tile"
    )


def _replicate_to_tiles(
    rows: DataFrame, key: str, lanes: int, other: DataFrame, other_key: str, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Return both sides with each row replicated for every `_tile` it belongs to."""

    def replicate(
        df: DataFrame,
        key_col: str,
        num_buckets: int,
        stride: int,
        copies: int,
        step: int,
    ) -> DataFrame:
        first_tile = (
            F.pmod(F.xxhash64(key_col), F.lit(num_buckets)).cast("int") * stride
        )
        tiled = df.withColumn(
            "_tile",
            F.explode(
                F.sequence(first_tile, first_tile + (copies - 1) * step, F.lit(step))
            ),
        )
        return tiled.toDF(*tiled.columns)

    return replicate(rows, key, lanes, blocks, blocks, 1), replicate(
        other, other_key, blocks, 1, lanes, blocks
    )


def split_range(rows: DataFrame, length: Column, chunk_size: int = 4096) -> DataFrame:
    """Split each row's range [0, `length`) into chunks [`start`, `stop`) and distribute them across tasks."""
    starts = F.when(length > 0, F.sequence(F.lit(0), length - 1, F.lit(chunk_size)))
    chunks = rows.withColumn("start", F.explode(starts))
    return repartition_across_cores(
        chunks.withColumn("stop", F.least(F.col("start") + chunk_size, length)),
        *chunks.columns,
    )
