"""Machine benchmark runs: model matrix preparation, profiling, feature scaling and principal components."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import constant_array, is_finite, parse_decimal
from emberlab.functions.text import trim_whitespace
from emberlab.functions.vectors import collect_sparse, multiply_by_matrix
from emberlab.models.least_squares import compute_moments
from emberlab.models.scaling import Scaler
from emberlab.models.svd import fit_exact_svd
from emberlab.operators.encoding import (
    category_features,
    feature_vector,
    merge_rare_categories,
)
from emberlab.operators.ordering import add_row_index_and_count
from emberlab.operators.partitioning import (
    fits_broadcast,
    join_lookup,
    repartition_if_few_files,
)
from emberlab.operators.splits import TrainTestSplit
from emberlab.operators.statistics import approximate_percentiles, value_frequencies
from emberlab.plans import job
from emberlab.session import run_concurrently
from emberlab.sources.schemas import (
    RUN_CATEGORICAL_COLUMNS,
    RUN_MEASUREMENT_COLUMNS,
    RUN_NUMERIC_STRING_COLUMNS,
)
from emberlab.sources.tables import infer_column_types, read_table, create_summary_table
from emberlab.storage import Workspace, materialize

NUMERIC_COLUMNS = (*RUN_MEASUREMENT_COLUMNS, *RUN_NUMERIC_STRING_COLUMNS)
MIN_CATEGORY_RUNS = 50
EXPLAINED_VARIANCE_THRESHOLDS = (0.95, 0.99, 0.999)
RUN_SPLIT = TrainTestSplit(test_share=0.3, folds=3)

# Up to this many indicators, the model is only a few MiB and is sent to tasks regardless of the broadcast limit.
_ALWAYS_DENSE_WIDTH = 1024


@dataclass(frozen=True)
class DenseRuns:
    """Dense model matrix: `rows` has `run_id`, the run time as `label`, and a `features` array aligned with `names`.

    The `categories` column holds the indices of the active indicators, relative to the first indicator.
    """

    rows: DataFrame
    names: list[str]


def machine_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_inputs(spark, data_dir, "machine_runs")


def clean_runs(runs: DataFrame) -> DataFrame:
    """Return each run's `run_seconds`, `NUMERIC_COLUMNS` values as `numbers`, and the names of its `indicators`."""
    merged = merge_rare_categories(runs, RUN_CATEGORICAL_COLUMNS, MIN_CATEGORY_RUNS)
    parsed = merged.withColumns(
        {name: _parse_numeric_column(name) for name in RUN_NUMERIC_STRING_COLUMNS}
    )
    numeric_features = feature_vector(parsed, NUMERIC_COLUMNS)
    indicators = category_features(RUN_CATEGORICAL_COLUMNS, "=")
    return parsed.select(
        "run_id",
        "run_seconds",
        numeric_features.alias("numbers"),
        indicators.alias("indicators"),
    )


def sparse_indicators(runs: DataFrame) -> tuple[DataFrame, int]:
    """One-hot encode cleaned runs' `indicators` at any cardinality; return (`run_id`, `vector`) and the vector size."""
    indicator_lookup, num_indicators = add_row_index_and_count(
        _indicator_names(runs), ["name"], "index"
    )
    entries = runs.select("run_id", F.explode("indicators").alias("name"))
    indexed = join_lookup(entries, indicator_lookup, ["name"], F.octet_length("name"))
    return (
        materialize(
            indexed.groupBy("run_id").agg(
                collect_sparse("index", F.lit(1.0)).alias("vector")
            )
        ),
        num_indicators,
    )


def load_dense_runs(spark: SparkSession, data_dir: str) -> DenseRuns:
    """Load the persisted model matrix as dense feature arrays.

    Exact PCA and least squares need a feature-by-feature matrix, which must fit within the broadcast limit.
    """
    runs = _load_cleaned_runs(spark, data_dir)
    distinct_indicators = materialize(_indicator_names(runs))
    num_indicators = distinct_indicators.count()
    if num_indicators > _ALWAYS_DENSE_WIDTH and not fits_broadcast(
        runs, 8 * num_indicators**2
    ):
        raise ValueError(
            f"{num_indicators} frequent categories need spark.emberlab.broadcastBytes of {8 * num_indicators**2} or more"
        )
    names = sorted(name for (name,) in distinct_indicators.collect())
    names_array = constant_array(names, "string")
    one_hot = F.transform(
        names_array, lambda name: F.array_contains("indicators", name).cast("double")
    )
    categories = F.transform(
        "indicators", lambda name: F.array_position(names_array, name) - 1
    ).alias("categories")
    features = F.concat("numbers", one_hot).alias("features")
    examples = runs.select(
        "run_id", F.col("run_seconds").alias("label"), features, categories
    )
    return DenseRuns(examples, [*NUMERIC_COLUMNS, *names])


@job
def machine_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the numeric model matrix with rare categories merged, and list its non-zero entries."""
    names = F.concat(constant_array(NUMERIC_COLUMNS, "string"), "indicators")
    values = F.concat(
        "numbers", F.array_repeat(F.lit(1.0), len(RUN_CATEGORICAL_COLUMNS))
    )
    entry = F.inline(F.arrays_zip(names, values)).alias("feature", "value")
    entries = _load_cleaned_runs(spark, data_dir).select("run_id", entry)
    return entries.where(F.col("value") != 0)


@job
def machine_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all categorical columns in one pass: their cardinality and the frequency of every value."""
    return value_frequencies(
        read_table(spark, data_dir, "machine_runs"), RUN_CATEGORICAL_COLUMNS
    ).drop("share")


@job
def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit standard and min-max scaling on the first 70% of the runs and apply both to all runs."""
    runs = read_table(spark, data_dir, "machine_runs")
    split_runs = RUN_SPLIT.in_order(
        runs.select(
            "run_id", feature_vector(runs, RUN_MEASUREMENT_COLUMNS).alias("values")
        ),
        ["run_id"],
    )
    scaler = Scaler.fit(
        split_runs.where("is_train"), "values", len(RUN_MEASUREMENT_COLUMNS)
    )
    entries = F.arrays_zip(
        constant_array(RUN_MEASUREMENT_COLUMNS, "string"),
        scaler.standardise("values"),
        scaler.min_max("values"),
    )
    return split_runs.select(
        "run_id", F.inline(entries).alias("feature", "standardised", "min_max")
    )


@job
def run_time_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of the run time for each processor model."""
    valid_runs = read_table(spark, data_dir, "machine_runs").where(
        is_finite("run_seconds")
    )
    return approximate_percentiles(valid_runs, "run_seconds", ["cpu_model"])


@job
def machine_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the principal components that explain 99.9% of the variance of the standardised features.

    Each run's projection onto these components is persisted as `principal_coordinates`.
    """
    workspace = machine_workspace(spark, data_dir)
    runs = load_dense_runs(spark, data_dir)
    (moments,) = compute_moments(
        runs.rows, "features", F.lit(0.0), len(runs.names), [F.lit(True)]
    )
    scaling = moments.standardisation()
    components = moments.projected(scaling).principal_components()
    component_counts = {
        str(threshold): components.count_reaching(threshold)
        for threshold in EXPLAINED_VARIANCE_THRESHOLDS
    }
    workspace.report_figures("components_by_variance_share", **component_counts)

    projection = scaling @ components.directions[:, : max(component_counts.values())]
    coordinates = multiply_by_matrix(
        "features", projection, origin=moments.mean[:-1]
    ).alias("coordinates")
    workspace.publish(
        "principal_coordinates", runs.rows.select("run_id", coordinates).write.parquet
    )
    singular_values = np.sqrt(max(moments.count - 1, 0) * components.variances)
    metrics = components.variances, singular_values, components.cumulative_shares()
    summary_rows = [
        (i + 1, *(metric[i] for metric in metrics))
        for i in range(max(component_counts.values()))
    ]
    return create_summary_table(
        spark,
        summary_rows,
        "component int, variance double, singular_value double, cumulative_share double",
    )


@job
def machine_svd_variance(
    spark: SparkSession, data_dir: str, dimensions: int = 100
) -> DataFrame:
    """Compute the singular values and cumulative energy of a truncated SVD of the unscaled category indicators."""
    vectors, num_indicators = sparse_indicators(_load_cleaned_runs(spark, data_dir))
    basis = fit_exact_svd(vectors, ["run_id"], num_indicators, dimensions)
    projected = basis.project(vectors, ["run_id"], "vector", "coordinates")
    (moments,) = compute_moments(
        projected, "coordinates", F.lit(0.0), basis.dimensions, [F.lit(True)]
    )
    # Components beyond the rank have zero variance. A run's squared norm equals the number of categorical columns.
    variances = np.pad(
        moments.singular_directions().variances,
        (0, min(dimensions, num_indicators) - basis.dimensions),
    )
    summary_rows = zip(
        range(1, dimensions + 1),
        np.sqrt(moments.count * variances),
        np.cumsum(variances) / len(RUN_CATEGORICAL_COLUMNS),
    )
    return create_summary_table(
        spark,
        summary_rows,
        "direction int, singular_value double, cumulative_share double",
    )


def _indicator_names(runs: DataFrame) -> DataFrame:
    return runs.select(F.explode("indicators").alias("name")).distinct()


def _parse_numeric_column(name: str) -> Column:
    return parse_decimal(trim_whitespace(name))


def _load_cleaned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = machine_workspace(spark, data_dir)

    def build_model_matrix(bundle: Workspace) -> None:
        runs = read_table(spark, data_dir, "machine_runs")
        raw_values = runs.unpivot(
            [], list(RUN_NUMERIC_STRING_COLUMNS), "column_name", "text"
        )
        parse_failures = raw_values.where(
            (F.col("text") != "None") & _parse_numeric_column("text").isNull()
        ).groupBy("column_name", "text")
        workspace.report_figures(
            "column_types", **infer_column_types(spark, data_dir, "machine_runs")
        )
        bundle.write_json("number_names", NUMERIC_COLUMNS)
        run_concurrently(
            spark,
            lambda: bundle.write("runs", clean_runs(repartition_if_few_files(runs))),
            lambda: workspace.report("unreadable_numbers", parse_failures.count),
        )

    return workspace.bundle("model_matrix", build_model_matrix).read("runs")
