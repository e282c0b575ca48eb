"""Row numbers, running totals and top-k lists that stay distributed when groups are skewed.

A window partitioned by the group alone sends the whole group to one task. These operators range-partition
the rows instead, and exchange only per-partition totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, constant_array
from emberlab.storage import checkpoint

# Number of low bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def group_key(columns: Sequence[str]) -> Column:
    """Build a single null-safe join key from any number of grouping columns."""
    return F.struct(*columns) if columns else F.lit(0)


def range_partition(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Split `df` into balanced range partitions by `order_by` and add the partition id as `_slice`.

    Range boundaries are sampled and differ between evaluations, so the result is checkpointed.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )


def add_row_index_and_count(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str
) -> tuple[DataFrame, int]:
    """Return `df` with a consecutive zero-based row index, and the row count. `order_by` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = checkpoint(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0]
        + [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    )
    row_index = constant_array(offsets, "bigint")[partition_id] + F.col(
        name
    ).bitwiseAND(2**_ROW_BITS - 1)
    return with_ids.withColumn(name, row_index), sum(partition_sizes.values())


def add_row_index(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index ordered by `order_by`. With `within`, restart it per group and add `group_size`."""
    indexed, _ = add_row_index_and_count(df, [*within, *order_by], name)
    if not within:
        return indexed
    keyed = indexed.withColumn("_group", group_key(within))
    group_stats = keyed.groupBy("_group").agg(
        F.min(name).alias("_first"), F.count("*").alias("group_size")
    )
    return (
        keyed.join(group_stats, "_group")
        .withColumn(name, F.col(name) - F.col("_first"))
        .drop("_group", "_first")
    )


def with_rank(
    df: DataFrame, order_by: Sequence[ColumnLike], within: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based rank, `place`, to every row. Use `top_per_group` if only the top ranks are needed."""
    return add_row_index(df, order_by, "place", within).withColumn(
        "place", (F.col("place") + 1).cast("int")
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    sums: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """For each `name: column` in `sums`, add the inclusive cumulative sum `name` and the group total `name_total`.

    Sums restart for each `within` group. `order_by` must have no ties within a group.
    """
    partitioned = range_partition(
        df.withColumn("_group", group_key(within)), [*within, *order_by]
    )
    subtotals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(col).alias(name) for name, col in sums.items())
    )
    group_window = Window.partitionBy("_group")
    offsets = subtotals.select(
        "_group",
        "_slice",
        *(
            (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                f"_{name}"
            )
            for name in sums
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(
            {
                name: F.col(f"_{name}") + F.sum(col).over(running_window)
                for name, col in sums.items()
            }
        )
        .drop("_group", "_slice", *(f"_{name}" for name in sums))
    )


def top_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[ColumnLike], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their one-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a skewed group is not a bottleneck.
    """
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= count)


def first_per_group(
    df: DataFrame, within: Sequence[str], order_by: Sequence[ColumnLike]
) -> DataFrame:
    return top_per_group(df, within, order_by, 1).drop("place")


def by_descending_score(score: ColumnLike) -> Column:
    """Sort by descending score, treating scores that differ only by floating-point error as ties."""
    return F.round(score, 9).desc()
