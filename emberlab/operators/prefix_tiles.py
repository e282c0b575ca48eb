"""Prefix filtering for a similarity join of sparse unit vectors, without emitting every pair that shares a column.

Vector prefixes are hash-partitioned into blocks, and each pair of blocks (a tile) is one task that computes the prefix
dot products. After the column where the earlier prefix ends, the remaining entries can contribute at most the product
of the two suffix norms. The task emits only the pairs that this upper bound cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import SparseRows, to_numpy
from emberlab.functions.vectors import collect_sparse
from emberlab.session import distribute_package
from emberlab.storage import materialize

# Values are shuffled in single precision, so bounds are relaxed by this tolerance.
_THRESHOLD_TOLERANCE = 1e-5
_MIN_CELLS_PER_BLOCK = 100_000
_MATCHES_PER_BATCH = 2**18
# Products, rounded up to a multiple of 1 / `_FIXED_POINT_SCALE`, fit the pair id's low bits, so one sort groups both.
_PRODUCT_BITS = 20
_FIXED_POINT_SCALE = 2 ** (_PRODUCT_BITS - 1)
_BATCH_ROWS = 2**12


def find_candidate_pairs(
    entries: DataFrame, cutoff: float, threshold: float, block_size: int = 3_000_000
) -> DataFrame:
    """Return materialized, distinct pairs (`id1` <= `id2`), including all whose dot product is at least `threshold`.

    `entries` has `id`, `index`, `value` and `rest`, the vector's norm from that index on. A prefix is the entries whose
    `rest` exceeds `cutoff`, which must be below `threshold`. A block holds up to about `block_size` prefix entries.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            _Prefixes(tile.filter(tile[side])) for side in ("is_one", "is_other")
        )
        candidates = [np.zeros((2, 0), np.int64)]
        for left_rows, right_rows, dots in _prefix_dot_products(
            left, right, threshold - cutoff - _THRESHOLD_TOLERANCE
        ):
            column = np.minimum(left.last[left_rows], right.last[right_rows])
            is_candidate = (
                dots + left.beyond(left_rows, column) * right.beyond(right_rows, column)
                >= threshold - _THRESHOLD_TOLERANCE
            )
            # A block joined with itself produces each pair in both orders, so keep only one.
            mask = is_candidate & (
                (left_rows <= right_rows) | (len(left.ids) < len(tile))
            )
            candidates.append(
                np.sort(
                    [left.ids[left_rows[mask]], right.ids[right_rows[mask]]], axis=0
                )
            )
        return pa.table(list(np.hstack(candidates)), ["id1", "id2"])

    in_prefix = F.col("rest") > cutoff
    prefix = collect_sparse(
        "index", F.when(in_prefix, F.abs("value").cast("float"))
    ).alias("prefix")
    suffix_norm = F.max(F.when(in_prefix, 0.0).otherwise(F.col("rest"))).alias("tail")
    prefixes = materialize(
        entries.groupBy("id").agg(prefix, suffix_norm).where(F.size("prefix") > 0)
    )

    spark = entries.sparkSession
    num_entries = prefixes.agg(F.sum(F.size("prefix"))).first()[0] or 1
    min_blocks = min(
        math.isqrt(2 * spark.sparkContext.defaultParallelism) + 1,
        num_entries // _MIN_CELLS_PER_BLOCK,
    )
    num_blocks = max(math.ceil(num_entries / block_size), min_blocks)
    block = F.pmod(F.xxhash64("id"), F.lit(num_blocks))
    partner = F.col("partner")
    high = F.greatest(block, partner)
    low = F.least(block, partner)
    replicated = prefixes.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    ).withColumns(
        {
            "tile": (high * (high + 1) / 2 + low).cast("int"),
            "is_one": block <= partner,
            "is_other": block >= partner,
        }
    )
    distribute_package(spark)
    tiles = (
        replicated.drop("partner")
        .repartitionById(num_blocks * (num_blocks + 1) // 2, "tile")
        .groupBy("tile")
    )
    return materialize(tiles.applyInArrow(search_tile, "id1 long, id2 long"))


class _Prefixes:
    """One side of a tile in coordinate (COO) format, built on an executor. `last` is each prefix's last column."""

    def __init__(self, table: pa.Table):
        self.ids = to_numpy(table["id"])
        self._tails = to_numpy(table["tail"])
        self.rows, self.columns, self.values = SparseRows.of(
            table["prefix"].combine_chunks()
        ).cells()
        self.offsets = np.searchsorted(self.rows, np.arange(len(table) + 1))
        self.last = self.columns[self.offsets[1:] - 1]
        self._squares = np.append(0.0, np.cumsum(self.values.astype(float) ** 2))

    def beyond(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return each row's suffix norm after the given column, which is located by binary search."""
        low = self.offsets[rows]
        high = stop = self.offsets[rows + 1]
        while (is_active := low < high).any():
            middle = (low + high) // 2
            is_before = is_active & (self.columns.take(middle, mode="clip") <= columns)
            low = np.where(is_before, middle + 1, low)
            high = np.where(is_before, high, middle)
        rounding_error = (stop - low) * np.spacing(self._squares[-1])
        return np.sqrt(
            self._tails[rows] ** 2
            + (self._squares[stop] - self._squares[low])
            + rounding_error
        )


def _prefix_dot_products(
    left: _Prefixes, right: _Prefixes, min_dot: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left row, right row, rounded-up prefix dot product) where the product is at least `min_dot`."""
    order = np.argsort(right.columns, kind="stable")
    columns = right.columns[order]
    rows = right.rows[order]
    values = right.values[order]
    first_match = np.searchsorted(columns, left.columns)
    counts = np.searchsorted(columns, left.columns, "right") - first_match
    offsets = np.append(0, np.cumsum(counts))
    batch_ids = (
        offsets[left.offsets[:-1]] // _MATCHES_PER_BATCH
        + np.arange(len(left.ids)) // _BATCH_ROWS
    )
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
    ):
        batch = slice(left.offsets[start], left.offsets[stop])
        matches = np.arange(offsets[batch.start], offsets[batch.stop]) + np.repeat(
            first_match[batch] - offsets[batch], counts[batch]
        )
        if not len(matches):
            continue
        pair_ids = np.repeat(
            (left.rows[batch] - start) * len(right.ids), counts[batch]
        ) + rows.take(matches)
        products = np.ceil(
            np.repeat(_FIXED_POINT_SCALE * left.values[batch], counts[batch])
            * values.take(matches)
        )
        packed = np.sort(
            pair_ids << _PRODUCT_BITS
            | np.minimum(products, 2 * _FIXED_POINT_SCALE - 1).astype(np.int64)
        )
        pair_starts = np.flatnonzero(np.diff(packed >> _PRODUCT_BITS, prepend=-1))
        sums = np.add.reduceat(packed & (2 * _FIXED_POINT_SCALE - 1), pair_starts)
        selected = np.flatnonzero(sums >= min_dot * _FIXED_POINT_SCALE)
        left_rows, right_rows = np.divmod(
            packed[pair_starts[selected]] >> _PRODUCT_BITS, len(right.ids)
        )
        yield start + left_rows, right_rows, sums[selected] / _FIXED_POINT_SCALE
