"""Cached training data and distributed aggregation for iterative model fitting.

Every fit in this package follows the same pattern: tasks reduce their rows to statistics whose size depends only
on the model, Spark sums them, and the sum determines the next step. Since a pass costs one scan however many
statistics it computes, all folds and hyperparameter settings are fitted in the same passes. As in MLlib, the
passes run on a cached RDD: a fit may take thousands, and planning a query for each would add 50% to their cost.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import SparseRows, to_matrix, to_numpy
from emberlab.functions.expressions import ColumnLike, column
from emberlab.functions.randomness import DEFAULT_SEED, random_key
from emberlab.operators.partitioning import task_count
from emberlab.session import distribute_package
from emberlab.storage import release_checkpoint, get_checkpoint_dir

Block = dict[str, Any]
Statistics = list[Any]
DecisionFunction = Callable[[Any, Any], tuple[Any, Any]]

# Models up to this size are sent in the task closure instead of being broadcast.
_MAX_INLINE_BYTES = 2**19
# Partial sums are tree-reduced with at most this fan-in, until they are few and small enough to fit in memory.
_FAN_IN = 16
_MAX_IN_MEMORY_BYTES = 512 * 2**20
# Once a fit has collected this many bytes, the final reduction runs in a task, which adds one stage per pass.
_MAX_COLLECT_BYTES = 32 * 2**20
# Once a fit has collected this many bytes, its decision functions, if any, also run on the executors.
_MAX_DECISION_BYTES = 128 * 2**20
# From this row count on, both limits apply to projected bytes. Smaller passes are too short to justify an extra stage.
_LARGE_ROW_COUNT = 100_000
# With `few_tasks`, a core gets an additional task only when its rows exceed this size.
_MAX_TASK_BYTES = 384 * 2**20
# Maximum number of block updates to recompute after losing an executor.
_CHECKPOINT_INTERVAL = 12


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its iteration limit before converging. Turn this warning into an error to reject such fits."""


class CompositeStatistic(list):
    """A group of statistics treated as one and added element-wise."""

    def __add__(self, other: CompositeStatistic) -> CompositeStatistic:
        return CompositeStatistic(_sum_statistics([self, other]))


class FitState:
    """Executor-side state of a fit, separate from its rows: an RDD that each step replaces with a derived one."""

    def __init__(self):
        self.latest: RDD | None = None
        self.unsecured_steps = 0
        self._safe: RDD | None = None

    def replace(self, cached_rdd: RDD | None) -> None:
        if self.latest is not None:
            self.latest.unpersist()
        self.latest, self.unsecured_steps = cached_rdd, self.unsecured_steps + 1

    def keep(self, state: RDD | None) -> None:
        """Replace the state and checkpoint it to truncate its lineage."""
        self.replace(None if state is None else _kept(state))
        if self._safe is not None:
            release_checkpoint(self._safe)
        self._safe, self.unsecured_steps = state, 0

    def secure(self) -> None:
        if self.unsecured_steps:
            self.keep(self.latest.mapPartitions(iter, preservesPartitioning=True))


class TrainingRows:
    """Rows in a reproducible random order, cached as blocks of NumPy arrays. Use as a context manager.

    A block maps each name in `columns` to an array with one entry per row, and `draw` to random bits derived
    from the row's unique `key`. `rows` is read twice, so it should be materialised or cheap to compute.

    With `shard_rows`, each row is also assigned, by key alone, to a `shard` of about that many rows, stored
    contiguously in one partition. Rows with the same integer `together` share a block, so groups must not be too large.

    `few_tasks` is for fits with many passes or large statistics, which incur per-task overhead on every pass. The task
    count then depends on the core count and data size rather than the session's number of shuffle partitions.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        columns: dict[str, ColumnLike],
        seed: int = DEFAULT_SEED,
        least_rows_per_task: int = 2000,
        shard_rows: int | None = None,
        together: Column | None = None,
        few_tasks: bool = False,
    ):
        self.count = rows.count()
        self.tasks = task_count(
            rows.sparkSession, self.count, shard_rows or least_rows_per_task
        )
        columns = {
            **columns,
            "draw": random_key(*key, purpose="training order", seed=seed),
        }
        selected_df = _select_columns(
            rows, columns if together is None else {**columns, "together": together}
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        if few_tasks and self.tasks > cores:
            self.tasks = min(
                self.tasks,
                cores * (_estimate_bytes(selected_df) // (cores * _MAX_TASK_BYTES) + 1),
            )
        if together is not None:
            shuffled_df = selected_df.repartition(
                self.tasks, "together"
            ).sortWithinPartitions("together", "draw")
        elif shard_rows:
            shard = F.pmod("draw", F.lit(max(1, self.count // shard_rows))).cast("int")
            sharded_df = selected_df.withColumn("shard", shard).repartitionById(
                self.tasks, "shard"
            )
            shuffled_df = sharded_df.sortWithinPartitions("shard", "draw")
        else:
            shuffled_df = selected_df.repartition(
                self.tasks, "draw"
            ).sortWithinPartitions("draw")
        get_checkpoint_dir(rows.sparkSession)
        self._blocks = self._safe = _kept(
            _map_block_partitions(
                shuffled_df, iter, iter if together is None else _rebatch_by_group
            )
        )
        self._superseded: list[RDD] = []
        self._copies: list[RDD] = []
        self._changes = self._collected_bytes = 0
        self._notes: dict[int, Any] = {}
        self.state = FitState()

    def __enter__(self) -> TrainingRows:
        return self

    def __exit__(self, *_) -> None:
        for blocks in (*self._superseded, *self._copies, self._blocks):
            blocks.unpersist()
        release_checkpoint(self._safe)
        self.state.keep(None)

    def by_task(self, transform: Callable[[Block], Any]) -> RDD:
        """Return a cached RDD of (partition ID, `transform(block)`).

        Its union with any RDD partitioned by `partitionBy(tasks, int)` is partition-wise.
        """
        keyed_rdd = self._blocks.mapPartitionsWithIndex(
            lambda partition_id, blocks: ((partition_id, block) for block in blocks)
        )
        self._copies.append(
            keyed_rdd.partitionBy(self.tasks, int)
            .mapValues(transform)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        return self._copies[-1]

    def rewrite(self, transform: Callable[[Block], Block]) -> None:
        """Replace every block with `transform(block)` and checkpoint the result."""
        self._superseded.append(self._blocks)
        self._blocks = _kept(self._blocks.map(transform))
        self._settle()

    def advance(self, transform: Callable[[Block], Block]) -> None:
        """Like `rewrite`, but for frequent updates: applied lazily by the next pass and checkpointed periodically."""
        self._superseded.append(self._blocks)
        self._blocks, self._changes = (
            self._blocks.map(transform).persist(StorageLevel.MEMORY_AND_DISK),
            self._changes + 1,
        )

    def total(
        self,
        stats_fn: Callable[[Block, Any], Statistics],
        model: Any = None,
        *,
        size: int,
        repeats: int = 1,
    ) -> Statistics:
        """Return the element-wise sum of `stats_fn(block, model)` over all blocks; empty if there are no rows.

        `size` is the maximum number of values in the statistics; it limits how many partial sums are collected.
        A large fit collects a single sum from the start if `repeats` runs of this pass would exceed the collect limit.
        """

        def aggregate_blocks(blocks: Iterator[Block], task_model: Any) -> Statistics:
            return _sum_statistics(stats_fn(block, task_model) for block in blocks)

        return self.total_by_task(aggregate_blocks, model, size=size, repeats=repeats)

    def total_by_task(
        self,
        stats_fn: Callable[[Iterator[Block], Any], Statistics],
        model: Any = None,
        *,
        size: int,
        repeats: int = 1,
    ) -> Statistics:
        """Like `total`, but `stats_fn` receives all blocks of a partition."""
        projected_bytes = (
            8 * size * self.tasks * (repeats - 1)
            if self.count >= _LARGE_ROW_COUNT
            else 0
        )
        pickled_model = pickle.dumps(model, pickle.HIGHEST_PROTOCOL)
        broadcast_model = (
            self._blocks.context.broadcast(pickled_model)
            if len(pickled_model) > _MAX_INLINE_BYTES
            else None
        )
        inline_model = None if broadcast_model else pickled_model

        def aggregate_partition(blocks: Iterator[Block]) -> list[Statistics]:
            _freeze_gc()
            return [
                stats_fn(blocks, pickle.loads(inline_model or broadcast_model.value))
            ]

        try:
            with self._pass() as blocks:
                partial_sums = _collect_partial_sums(
                    blocks.mapPartitions(aggregate_partition),
                    self.tasks,
                    size,
                    self._collected_bytes + projected_bytes,
                )
            self._collected_bytes += sum(map(len, partial_sums))
            return _sum_statistics(map(pickle.loads, partial_sums))
        finally:
            if broadcast_model:
                broadcast_model.destroy()

    def decide(
        self,
        stats_fn: Callable[[Block, Any], Statistics],
        model: Any,
        decision_fns: Sequence[DecisionFunction],
        *,
        size: int,
        repeats: int = 1,
    ) -> list[Any]:
        """Aggregate one statistic per decision function, as in `total`, and return the functions' decisions.

        Each function takes its statistic and its state from the previous call (initially None), and returns a decision
        and its new state. Once the fit has collected `_MAX_DECISION_BYTES`, each runs in a task, and statistics and
        state stay on the executors. A large fit switches early if `repeats` runs of this pass would reach that limit.
        """
        projected_bytes = 8 * size * repeats if self.count >= _LARGE_ROW_COUNT else 0
        if (
            self.state.latest is not None
            or self._collected_bytes + projected_bytes >= _MAX_DECISION_BYTES
        ):
            return self._decide_in_tasks(stats_fn, model, decision_fns, size)
        decisions = []
        for index, total in enumerate(self.total(stats_fn, model, size=size)):
            decision, self._notes[index] = decision_fns[index](
                total, self._notes.get(index)
            )
            decisions.append(decision)
        return decisions

    def decide_by_key(
        self,
        stats_fn: Callable[[Block], Iterable[tuple[int, Any]]],
        decision_fn: Callable[[int, Any], Any],
    ) -> dict[int, Any]:
        """Sum by key and apply `decision_fn(key, total)` on the executors, for statistics too large to collect."""

        def decide_partition(sums: Iterable[tuple[int, Any]]) -> list[tuple[int, Any]]:
            return [(key, decision_fn(key, total)) for key, total in sums]

        with self._pass() as blocks:
            sums = blocks.flatMap(stats_fn).reduceByKey(operator.add, self.tasks, int)
            return dict(sums.mapPartitions(decide_partition).collect())

    def _decide_in_tasks(
        self,
        stats_fn: Callable[[Block, Any], Statistics],
        model: Any,
        decision_fns: Sequence[DecisionFunction],
        size: int,
    ) -> list[Any]:
        """Run each decision function in its own task.

        `self.state` holds each function's previous result, which is unioned with its partial sums as partition ID -1.
        """
        is_first, initial_states, self._notes = (
            self.state.latest is None,
            self._notes,
            {},
        )

        def aggregate_partition(blocks: Iterator[Block]) -> list[Statistics]:
            _freeze_gc()
            return [_sum_statistics(stats_fn(block, model) for block in blocks)]

        def key_by_statistic(
            partition_id: int, sums: Iterator[Statistics]
        ) -> Iterator[tuple]:
            return (
                (index, (partition_id, partial_sum))
                for stats in sums
                for index, partial_sum in enumerate(stats)
            )

        def decide_partition(index: int, records: Iterator[tuple]) -> list[tuple]:
            _freeze_gc()
            values = in_order(value for _, value in records)
            previous_state = initial_states.get(index) if is_first else values.pop(0)[1]
            return [
                (
                    index,
                    (
                        -1,
                        decision_fns[index](
                            reduce(operator.add, values), previous_state
                        ),
                    ),
                )
            ]

        with self._pass() as blocks:
            sums, _ = _reduce_partial_sums(
                blocks.mapPartitions(aggregate_partition),
                self.tasks,
                size,
                len(decision_fns),
            )
            keyed_rdd = sums.mapPartitionsWithIndex(key_by_statistic).partitionBy(
                len(decision_fns), int
            )
            keyed_rdd = keyed_rdd if is_first else keyed_rdd.union(self.state.latest)
            results_rdd = keyed_rdd.mapPartitionsWithIndex(
                decide_partition, preservesPartitioning=True
            )
            decisions = (
                results_rdd.persist(StorageLevel.MEMORY_AND_DISK)
                .values()
                .values()
                .keys()
                .collect()
            )
            self.state.replace(results_rdd)
        if self.state.unsecured_steps >= _CHECKPOINT_INTERVAL:
            self.state.secure()
        return decisions

    @contextmanager
    def _pass(self) -> Iterator[RDD]:
        if self._changes >= _CHECKPOINT_INTERVAL:
            self._blocks.checkpoint()
        yield self._blocks
        self._settle()

    def _settle(self) -> None:
        """Release superseded caches and checkpoints once the latest blocks are materialised."""
        while self._superseded:
            self._superseded.pop().unpersist()
        if self._blocks.is_checkpointed and self._blocks is not self._safe:
            self.state.secure()
            release_checkpoint(self._safe)
            self._safe, self._changes = self._blocks, 0


def aggregate_single_pass(
    rows: DataFrame,
    columns: dict[str, ColumnLike],
    stats_fn: Callable[[Block], Statistics],
    *,
    size: int,
) -> Statistics:
    """Like `TrainingRows.total`, but for single-pass fits: the rows are neither shuffled nor cached."""
    sums = _map_block_partitions(
        _select_columns(rows, columns),
        lambda blocks: [_sum_statistics(map(stats_fn, blocks))],
    )
    return _sum_statistics(
        map(pickle.loads, _collect_partial_sums(sums, sums.getNumPartitions(), size))
    )


def sum_on_executors(sums: RDD, *, size: int) -> Statistics:
    """Sum one list of statistics per partition on the executors, collecting only the total."""
    return _sum_statistics(
        map(
            pickle.loads,
            _collect_partial_sums(
                sums, sums.getNumPartitions(), size, _MAX_COLLECT_BYTES
            ),
        )
    )


def in_order(indexed_values: Iterable[tuple[int, Any]]) -> list[Any]:
    """Return the values sorted by source index, regardless of shuffle order."""
    return [value for _, value in sorted(indexed_values, key=operator.itemgetter(0))]


def _map_block_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[Block]], Iterable[Any]],
    rebatch: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> RDD:
    """Apply `transform` to each partition's blocks. Rows reach Python as Arrow batches, which `rebatch` may regroup."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for item in transform(map(_to_block, rebatch(batches))):
            yield pa.record_batch({"content": [cloudpickle.dumps(item)]})

    distribute_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, "content binary").rdd.map(
        lambda row: pickle.loads(row.content)
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by ascending `together`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        groups = to_numpy(batch["together"])
        last_group_start = np.searchsorted(groups, groups[-1])
        if last_group_start or (
            pending and pending[0]["together"][0].as_py() != groups[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


@cache
def _freeze_gc() -> None:
    """Exclude existing objects from GC. Workers run it between tasks, and rescanning libraries slows every pass."""
    gc.freeze()


def _kept(rdd: RDD) -> RDD:
    """Persist and eagerly checkpoint the RDD so that it survives executor loss."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rdd.count()
    return rdd


def _collect_partial_sums(
    sums: RDD, count: int, size: int, collected_bytes: int = 0
) -> list[bytes]:
    """Collect `count` partial sums as a few pickled sums, or as one if the fit would exceed the collect limit."""
    sums, count = _reduce_partial_sums(sums, count, size)
    if count > 1 and collected_bytes + 8 * size * count > _MAX_COLLECT_BYTES:
        sums = _sum_partition_groups(sums, count, count)
    return sums.map(cloudpickle.dumps).collect()


def _reduce_partial_sums(
    sums: RDD, count: int, size: int, num_consumers: int = 1
) -> tuple[RDD, int]:
    """Tree-reduce `count` partial sums until they fit in memory across `num_consumers`; return them and their count."""
    max_sums_in_memory = _MAX_IN_MEMORY_BYTES // max(8 * size, 1)
    fan_in = max(2, min(_FAN_IN, max_sums_in_memory))
    while count > max(1, min(2 * _FAN_IN, num_consumers * max_sums_in_memory)):
        sums = _sum_partition_groups(sums, count, fan_in)
        count = math.ceil(count / fan_in)
    return sums, count


def _sum_partition_groups(sums: RDD, count: int, fan_in: int) -> RDD:
    """Sum each group of `fan_in` partitions in partition order, so floating-point rounding is reproducible."""

    def add_in_order(
        partial_sums: Iterable[tuple[int, Statistics]],
    ) -> list[Statistics]:
        return [_sum_statistics(in_order(partial_sums))]

    keyed_rdd = sums.mapPartitionsWithIndex(
        lambda partition_id, partition: (
            (partition_id // fan_in, (partition_id, stats)) for stats in partition
        )
    )
    return (
        keyed_rdd.partitionBy(math.ceil(count / fan_in), int)
        .values()
        .mapPartitions(add_in_order)
    )


def _select_columns(rows: DataFrame, columns: dict[str, ColumnLike]) -> DataFrame:
    return rows.select(*(column(expr).alias(name) for name, expr in columns.items()))


def _estimate_bytes(rows: DataFrame) -> int:
    collection_columns = (
        (name, dtype)
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map"))
    )
    element_counts = (
        F.size(name) * (2 if dtype.startswith("map") else 1)
        for name, dtype in collection_columns
    )
    return 8 * (
        rows.agg(F.sum(sum(element_counts, F.lit(len(rows.columns))))).first()[0] or 0
    )


def _to_block(batch: pa.RecordBatch) -> Block:
    def convert(values: pa.Array):
        if pa.types.is_map(values.type):
            return SparseRows.of(values)
        return to_matrix(values) if pa.types.is_list(values.type) else to_numpy(values)

    return {name: convert(batch[name]) for name in batch.schema.names}


def _sum_statistics(partial_sums: Iterable[Statistics]) -> Statistics:
    def merge(left: Statistics, right: Statistics) -> Statistics:
        return (
            [a + b for a, b in zip(left, right, strict=True)]
            if left and right
            else left or right
        )

    return reduce(merge, partial_sums, [])
