"""Descriptive statistics per group.

Exact order statistics are computed from value counts, so no task has to hold all of a group's values in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.distributions import student_t_two_sided
from emberlab.operators.ordering import group_key, running_totals, with_rank
from emberlab.storage import checkpoint

PERCENTILES = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}

PositionRule = Callable[[int, Column], Column]


def exclusive_position(percent: int, n: Column) -> Column:
    """Return the percentile position p(n+1), clamped to [1, n] (Hyndman and Fan type 6)."""
    return F.least(F.greatest(percent * (n + 1) / 100, F.lit(1.0)), n)


def inclusive_position(percent: int, n: Column) -> Column:
    """Return the percentile position 1 + p(n-1) (Hyndman and Fan type 7), as used for box plots."""
    return 1 + percent * (n - 1) / 100


def describe(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    percentiles: Mapping[str, int] = PERCENTILES,
    position_fn: PositionRule = exclusive_position,
) -> DataFrame:
    """Compute the count, sum, min, max, mean, sample variance, fraction of zeros and exact percentiles per group."""
    x = F.col(value_col)
    weight = F.col("count")
    n = F.col("rank_total")
    counts = _value_counts(df, value_col, by).withColumn("subtotal", x * weight)
    ranked = running_totals(
        counts, [value_col], {"rank": "count", "sum": "subtotal"}, by
    )
    mean = F.col("sum_total") / n
    variance = F.coalesce(
        F.try_divide(F.sum(weight * F.pow(x - mean, 2)), F.sum(weight) - 1), F.lit(0.0)
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("rank") >= rank, x.cast("double")))

    def interpolate(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + F.max(position - F.floor(position)) * (upper - lower)

    return ranked.groupBy(*by).agg(
        F.sum(weight).alias("n"),
        F.sum("subtotal").alias("total"),
        F.min(x).alias("minimum"),
        F.max(x).alias("maximum"),
        F.max(mean).alias("mean"),
        variance.alias("variance"),
        F.sqrt(variance).alias("sd"),
        (F.sum(F.when(x == 0, weight).otherwise(0)) / F.sum(weight)).alias(
            "zero_share"
        ),
        *(
            interpolate(position_fn(percent, n)).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def approximate_percentiles(
    df: DataFrame, value_col: str, by: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute the count, min, max and percentiles in one pass, with a relative rank error of at most 1/`accuracy`."""
    sketch = F.percentile_approx(
        value_col, [percent / 100 for percent in PERCENTILES.values()], accuracy
    )
    return df.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
        *(sketch[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def box_plot(
    df: DataFrame, value_col: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and the number of outliers more than `iqr_multiplier` IQRs outside the box."""
    quartiles = {"q1": 25, "median": 50, "q3": 75}
    box_stats = describe(df, value_col, by, quartiles, inclusive_position)
    box_stats = box_stats.select(group_key(by).alias("_group"), "n", *quartiles)
    x = F.col(value_col)
    q1 = F.col("q1")
    q3 = F.col("q3")
    lower_fence = q1 - iqr_multiplier * (q3 - q1)
    upper_fence = q3 + iqr_multiplier * (q3 - q1)
    return (
        _value_counts(df, value_col, by)
        .join(box_stats, group_key(by) == F.col("_group"))
        .groupBy(*by, "n", *quartiles)
        .agg(
            F.least(F.min(F.when(x >= lower_fence, x)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(x <= upper_fence, x)), q3).alias("whisker_high"),
            F.sum(
                F.when(x.between(lower_fence, upper_fence), 0).otherwise(F.col("count"))
            ).alias("outliers"),
        )
    )


def histogram(df: DataFrame, value_col: str, by: Sequence[str], bins: int) -> DataFrame:
    """Split each group's range into `bins` equal-width bins and return the count and density of non-empty bins."""
    counts = checkpoint(
        _value_counts(df, value_col, by).withColumn("_group", group_key(by))
    )
    margin = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    ranges = counts.groupBy("_group").agg(
        (F.min(value_col) - margin).alias("low"),
        (F.max(value_col).cast("double") - F.min(value_col) + 2 * margin).alias("span"),
        F.sum("count").alias("group_size"),
    )
    bin_no = F.least(
        F.floor(bins * (F.col(value_col) - F.col("low")) / F.col("span")),
        F.lit(bins - 1),
    )
    width = F.col("span") / bins
    return (
        counts.join(ranges, "_group")
        .groupBy(*by, "low", "span", "group_size", bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("count").alias("n"))
        .select(
            *by,
            "bin_no",
            (F.col("low") + F.col("bin_no") * width).alias("bin_start"),
            "n",
            (F.col("n") / F.col("group_size") / width).alias("density"),
        )
    )


def column_means(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one (`measure`, `mean`) row per group and column. Booleans are averaged as 0/1."""
    means = df.groupBy(*by).agg(
        *(F.avg(F.col(name).cast("double")).alias(name) for name in measures)
    )
    return means.unpivot(list(by), list(measures), "measure", "mean")


def value_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile categorical columns in one pass, returning the `row_count`, `share` and rank (`place`) of each `value`.

    Null counts as a distinct value and ranks last in ties. Each row also includes its
    `column_name` and that column's cardinality (`distinct_values`).
    """
    group_cols = [*by, "column_name"]
    unpivoted = df.unpivot(list(by), list(columns), "column_name", "value")
    counts = unpivoted.groupBy(*group_cols, "value").agg(
        F.count("*").alias("row_count")
    )
    ranked = with_rank(
        counts, [F.desc("row_count"), F.asc_nulls_last("value")], group_cols
    )
    totals = ranked.groupBy(group_key(group_cols).alias("_group")).agg(
        F.sum("row_count").alias("_rows")
    )
    return ranked.join(totals, group_key(group_cols) == F.col("_group")).select(
        *group_cols,
        "value",
        "row_count",
        (F.col("row_count") / F.col("_rows")).alias("share"),
        F.col("group_size").alias("distinct_values"),
        "place",
    )


def welch_test(
    df: DataFrame, value_col: str, in_a: Column, in_b: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's two-sided t-test for equal means of `value_col` in two samples.

    `t_value`, `degrees_of_freedom` and `p_value` are null if either sample has fewer than two values or
    both have zero variance. A p-value below 1e-12 is reported as 0.
    """
    samples = {"a": F.when(in_a, F.col(value_col)), "b": F.when(in_b, F.col(value_col))}
    aggregates = {"n": F.count, "mean": F.avg, "variance": F.var_samp}
    moments = df.groupBy(*by).agg(
        *(
            fn(sample).alias(f"{name}_{label}")
            for name, fn in aggregates.items()
            for label, sample in samples.items()
        )
    )
    se_sq_a, se_sq_b = (
        F.try_divide(f"variance_{label}", f"n_{label}") for label in samples
    )
    dof_denominator = F.try_divide(se_sq_a**2, F.col("n_a") - 1) + F.try_divide(
        se_sq_b**2, F.col("n_b") - 1
    )
    p_value = student_t_two_sided("t_value", "degrees_of_freedom")
    return moments.withColumns(
        {
            "t_value": F.try_divide(
                F.col("mean_a") - F.col("mean_b"), F.sqrt(se_sq_a + se_sq_b)
            ),
            "degrees_of_freedom": F.try_divide(
                (se_sq_a + se_sq_b) ** 2, dof_denominator
            ),
        }
    ).withColumn("p_value", F.when(p_value < 1e-12, 0.0).otherwise(p_value))


def _value_counts(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    return df.where(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
