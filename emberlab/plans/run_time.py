"""Run time prediction from machine features: linear models, tree ensembles, dimensionality reduction and clustering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import constant_array, is_finite
from emberlab.functions.projection import gaussian_rows
from emberlab.functions.vectors import (
    euclidean_distances,
    indicator_vector,
    one_hot,
    multiply_by_matrix,
)
from emberlab.models.boosting import BoostingParams, fit_boosted_trees
from emberlab.models.kmeans import fit_kmeans
from emberlab.models.leaf_forests import LeafLimitedForest
from emberlab.models.least_squares import LinearFunction, compute_moments
from emberlab.models.linear import Objective, fit_linear_models
from emberlab.models.scaling import standardise_on_training
from emberlab.models.selection import FoldMoments, predict_out_of_fold_margins
from emberlab.models.tolerance_bands import fit_tolerance_bands
from emberlab.operators.metrics import summarise_folds, rmse
from emberlab.operators.partitioning import repartition_across_cores
from emberlab.plans import job
from emberlab.plans.machines import (
    NUMERIC_COLUMNS,
    RUN_SPLIT,
    EXPLAINED_VARIANCE_THRESHOLDS,
    load_dense_runs,
    machine_workspace,
)
from emberlab.session import run_concurrently
from emberlab.sources.tables import create_summary_table
from emberlab.storage import checkpoint

RUN_KEY = ("run_id",)
LASSO_REG_PARAMS = (0.1, 1, 10, 100, 1000, 5000, 10000, 20000)
SVR_GRID = tuple(
    Objective("squared_epsilon", c, epsilon=epsilon)
    for c in (0.1, 1, 10)
    for epsilon in (0.001, 0.1)
)
REDUCED_DIMENSIONS = 100
RUNTIME_RANDOM_FOREST = LeafLimitedForest(
    trees=100,
    max_leaves=128,
    features_per_split=15,
    row_share=0.6,
    least_rows_per_leaf=10,
)
RUNTIME_GRADIENT_BOOSTING = BoostingParams(
    trees=100, depth=6, learning_rate=0.3, loss="squared"
)


@job
def run_time_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a mean baseline, OLS, ridge and lasso, and compute the test RMSE for OLS."""
    runs, num_features = _prepare_dataset(spark, data_dir, shuffled=True)
    folds = FoldMoments.measure(runs, num_features, RUN_SPLIT)
    configs = [
        ("mean", 0),
        ("ols", 0),
        ("ridge", 10),
        *(("lasso", reg_param) for reg_param in LASSO_REG_PARAMS),
    ]
    fitted_models = [
        [fold.baseline(), fold.ridge(), fold.ridge(10), *fold.lasso(LASSO_REG_PARAMS)]
        for fold in folds.training[:-1]
    ]
    test_rmse = folds.held_out[-1].rmse(folds.training[-1].ridge())
    rows = [
        (
            model_name,
            reg_param,
            *folds.errors(fold_models),
            test_rmse if model_name == "ols" else None,
        )
        for (model_name, reg_param), *fold_models in zip(
            configs, *fitted_models, strict=True
        )
    ]
    schema = "model string, strength double, mean_rmse double, sd_rmse double, test_rmse double"
    return create_summary_table(spark, rows, schema)


@job
def run_time_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate linear support vector regression over a grid of C and epsilon values."""
    runs, num_features = _prepare_dataset(spark, data_dir, shuffled=True)
    models, folds = run_concurrently(
        spark,
        lambda: fit_linear_models(
            runs, RUN_KEY, num_features, SVR_GRID, RUN_SPLIT.training_subsets()[:-1]
        ),
        lambda: FoldMoments.measure(runs, num_features, RUN_SPLIT),
    )
    rows = [
        (
            params.c,
            params.epsilon,
            *folds.errors(
                [models.function(index, fold) for fold in range(RUN_SPLIT.folds)]
            ),
        )
        for index, params in enumerate(SVR_GRID)
    ]
    return create_summary_table(
        spark, rows, "c double, epsilon double, mean_rmse double, sd_rmse double"
    )


@job
def run_time_tolerance_band(
    spark: SparkSession, data_dir: str, nu: Sequence[float] = (0.1, 0.5), c: float = 1.0
) -> DataFrame:
    """Predict run time with a tolerance band fitted so that a fraction `nu` of the training runs falls outside it.

    `c` trades off training error against regularisation. Reports the test RMSE and the fraction of test runs
    outside the band. Returns no rows if the training set is empty.
    """
    runs, num_features = _prepare_dataset(spark, data_dir, shuffled=True)
    train_df = runs.where("is_train")
    bands = (
        F.struct(
            F.lit(float(nu_value)), band.function("features"), F.lit(band.half_width)
        )
        for nu_value, band in zip(
            nu, fit_tolerance_bands(train_df, RUN_KEY, num_features, nu, c), strict=True
        )
    )
    prediction_cols = F.inline(F.array(*bands)).alias("nu", "prediction", "half_width")
    scored = runs.where(F.lit(not train_df.isEmpty())).select(
        "run_id", "is_train", "label", prediction_cols
    )
    metric_exprs = (
        F.expr("sqrt(avg(pow(label - prediction, 2))) AS rmse"),
        F.expr("avg(int(abs(label - prediction) > half_width)) AS share_outside"),
    )
    metrics = (
        scored.where(~F.col("is_train")).groupBy("nu", "half_width").agg(*metric_exprs)
    )
    machine_workspace(spark, data_dir).report(
        f"tolerance_band_nu_{'_'.join(map(str, nu))}_c_{c}", lambda: metrics
    )
    return scored.selectExpr(
        "nu", "run_id", "is_train", "label AS run_seconds", "prediction", "half_width"
    )


@job
def run_time_reduced_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how PCA, truncated SVD and random projection affect the cross-validated RMSE of OLS."""
    runs, num_features = _prepare_dataset(spark, data_dir, shuffled=True)
    folds = FoldMoments.measure(runs, num_features, RUN_SPLIT)
    pca = folds.training[-1].principal_components()
    projections = {
        "none": np.eye(num_features),
        **{
            f"pca_{threshold}": pca.directions[:, : pca.count_reaching(threshold)]
            for threshold in EXPLAINED_VARIANCE_THRESHOLDS
        },
        "svd": folds.training[-1]
        .singular_directions()
        .directions[:, :REDUCED_DIMENSIONS],
        "random": gaussian_rows(np.arange(num_features), REDUCED_DIMENSIONS),
    }
    rows = [
        (name, matrix.shape[1], *folds.projected(matrix).least_squares_errors())
        for name, matrix in projections.items()
    ]
    return create_summary_table(
        spark,
        rows,
        "reduction string, dimensions int, mean_rmse double, sd_rmse double",
    )


@job
def run_time_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test run times with a random forest, and with gradient boosting on all, SVD and categorical features."""
    runs, num_features = _prepare_dataset(spark, data_dir, shuffled=True)

    def predict_with_boosting() -> dict[str, DataFrame]:
        (moments,) = compute_moments(
            runs, "features", "label", num_features, [F.col("is_train")]
        )
        basis = moments.singular_directions().directions[:, :REDUCED_DIMENSIONS]
        feature_cols = {
            "reduced": multiply_by_matrix("features", basis),
            "categories": indicator_vector("categories"),
        }
        features_df = checkpoint(runs.withColumns(feature_cols))
        dims = {
            "features": num_features,
            "reduced": basis.shape[1],
            "categories": num_features - len(NUMERIC_COLUMNS),
        }
        configs = [
            (replace(RUNTIME_GRADIENT_BOOSTING, trees=50), F.col("is_train")),
            (replace(RUNTIME_GRADIENT_BOOSTING, column="reduced"), F.col("is_train")),
            *(
                (replace(RUNTIME_GRADIENT_BOOSTING, column="categories"), subset)
                for subset in RUN_SPLIT.training_subsets()
            ),
        ]
        full_model, svd_model, *categorical_models = fit_boosted_trees(
            features_df, RUN_KEY, dims, configs
        )
        test_df = features_df.where(~F.col("is_train"))
        return {
            "boosted": test_df.withColumn("prediction", full_model.margin("features")),
            "boosted_svd": test_df.withColumn(
                "prediction", svd_model.margin("reduced")
            ),
            "boosted_sparse": predict_out_of_fold_margins(
                categorical_models, features_df, RUN_SPLIT, "categories"
            ),
        }

    def predict_with_random_forest() -> DataFrame:
        return predict_out_of_fold_margins(
            RUNTIME_RANDOM_FOREST.fit(
                runs, RUN_KEY, num_features, RUN_SPLIT.training_subsets()
            ),
            runs,
            RUN_SPLIT,
        )

    forest_predictions, boosting_predictions = run_concurrently(
        spark, predict_with_random_forest, predict_with_boosting
    )
    prediction_dfs = (
        df.select(
            F.lit(model_name).alias("model"),
            "run_id",
            "is_train",
            "fold",
            "label",
            "prediction",
        )
        for model_name, df in {
            "forest": forest_predictions,
            **boosting_predictions,
        }.items()
    )
    scored = checkpoint(reduce(DataFrame.union, prediction_dfs))
    metrics = summarise_folds(
        rmse(scored, "label", "prediction", ["model", "fold"]), "rmse", ["model"]
    )
    machine_workspace(spark, data_dir).report("tree_models", lambda: metrics)
    return scored.where(~F.col("is_train")).select(
        "model", "run_id", F.col("label").alias("run_seconds"), "prediction"
    )


@job
def run_time_cluster_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=250) on the training runs and predict each run's time as its cluster's mean.

    Cluster assignments are also persisted as one-hot features in `cluster_indicators`.
    """
    workspace, (runs, _) = machine_workspace(spark, data_dir), _prepare_dataset(
        spark, data_dir, shuffled=False
    )
    (kmeans,) = fit_kmeans(
        runs.where("is_train"), "features", [250], starts=1, max_iterations=10
    )
    assigned = checkpoint(
        runs.select(
            "run_id",
            "is_train",
            "label",
            kmeans.nearest("features").alias("cluster_no"),
        )
    )
    means = dict(assigned.where("is_train").rollup("cluster_no").avg("label").collect())
    cluster_means = constant_array(
        [means.get(cluster, means.get(None)) for cluster in range(len(kmeans.centres))]
    )
    predictions = assigned.withColumn("prediction", F.get(cluster_means, "cluster_no"))
    workspace.report(
        "cluster_mean",
        lambda: rmse(predictions.where(~F.col("is_train")), "label", "prediction"),
    )
    indicators = assigned.select(
        "run_id", one_hot("cluster_no", len(kmeans.centres)).alias("features")
    )
    workspace.publish("cluster_indicators", indicators.write.parquet)
    return predictions.drop("label")


@job
def run_time_centroid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict run time with OLS on the distances to 60 centroids, refitting k-means in each fold."""
    runs, _ = _prepare_dataset(spark, data_dir, shuffled=False)

    def fit_fold(fold: int) -> tuple[Column, LinearFunction, float]:
        subsets = [
            RUN_SPLIT.training_subsets()[fold],
            RUN_SPLIT.held_out_from().eqNullSafe(fold),
        ]
        (kmeans,) = fit_kmeans(
            runs.where(subsets[0]), "features", [60], starts=1, max_iterations=10
        )
        distances = euclidean_distances("features", kmeans.centres)
        train_moments, holdout_moments = compute_moments(
            runs, distances, "label", len(kmeans.centres), subsets
        )
        model = train_moments.ridge()
        return distances, model, holdout_moments.rmse(model)

    steps = (partial(fit_fold, fold) for fold in range(RUN_SPLIT.folds + 1))
    *fold_results, (distances, model, test_rmse) = run_concurrently(spark, *steps)
    fold_rmses = [fold_rmse for _, _, fold_rmse in fold_results]
    machine_workspace(spark, data_dir).report_figures(
        "centroid_features",
        mean_rmse=np.mean(fold_rmses),
        sd_rmse=np.std(fold_rmses, ddof=1),
        test_rmse=test_rmse,
    )
    return runs.select("run_id", "is_train", distances.alias("distances")).withColumn(
        "prediction", model("distances")
    )


def _prepare_dataset(
    spark: SparkSession, data_dir: str, shuffled: bool
) -> tuple[DataFrame, int]:
    """Return the runs with a finite label, and the number of features.

    Runs are split 70/30, randomly if `shuffled` and otherwise by ID, then standardised using training set statistics.
    """
    runs = load_dense_runs(spark, data_dir)
    valid_df = runs.rows.where(is_finite("label"))
    split_df = (
        RUN_SPLIT.at_random(valid_df, RUN_KEY)
        if shuffled
        else RUN_SPLIT.in_order(valid_df, RUN_KEY)
    )
    return checkpoint(
        standardise_on_training(
            repartition_across_cores(split_df, "run_id"), len(runs.names)
        )
    ), len(runs.names)
