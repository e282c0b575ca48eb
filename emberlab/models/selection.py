"""Cross-validation using the `is_train` and `fold` columns assigned by a `TrainTestSplit`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.models.boosting import BoostingParams, fit_boosted_trees
from emberlab.models.deep_forests import fit_predict_forests
from emberlab.models.forests import ForestParams
from emberlab.models.least_squares import LinearFunction, Moments, compute_moments
from emberlab.models.linear import (
    FeatureMap,
    LinearModels,
    Objective,
    fit_linear_models,
)
from emberlab.models.trees import TreeEnsemble
from emberlab.operators.metrics import summarise_folds, auc
from emberlab.operators.partitioning import repartition_across_cores
from emberlab.operators.splits import TrainTestSplit
from emberlab.sources.tables import create_summary_table
from emberlab.storage import checkpoint


@dataclass(frozen=True)
class FoldMoments:
    """Moments of each training subset in a split and of the corresponding held-out rows.

    These are sufficient statistics to fit and evaluate any number of linear regressions without rescanning the data.
    """

    training: list[Moments]
    held_out: list[Moments]

    @classmethod
    def measure(
        cls, df: DataFrame, num_features: int, split: TrainTestSplit
    ) -> FoldMoments:
        train_filters = split.training_subsets()
        held_out_filters = [
            split.held_out_from().eqNullSafe(i) for i in range(len(train_filters))
        ]
        moments = compute_moments(
            df, "features", "label", num_features, train_filters + held_out_filters
        )
        return cls(moments[: len(train_filters)], moments[len(train_filters) :])

    def projected(self, directions: np.ndarray) -> FoldMoments:
        return FoldMoments(
            *(
                [m.projected(directions) for m in moments]
                for moments in (self.training, self.held_out)
            )
        )

    def errors(self, fold_models: Sequence[LinearFunction]) -> tuple[float, float]:
        """Return the mean and sample standard deviation of the RMSE of each model on its held-out fold."""
        fold_rmses = [
            moments.rmse(model)
            for moments, model in zip(self.held_out[:-1], fold_models, strict=True)
        ]
        return float(np.mean(fold_rmses)), float(np.std(fold_rmses, ddof=1))

    def least_squares_errors(self) -> tuple[float, float]:
        return self.errors([moments.ridge() for moments in self.training[:-1]])


def cross_validate_linear_classifiers(
    df: DataFrame,
    key_cols: Sequence[str],
    num_features: int,
    objectives: Sequence[Objective],
    split: TrainTestSplit,
    feature_map: FeatureMap | None = None,
) -> tuple[LinearModels, DataFrame]:
    """Fit each objective on each of the split's training subsets and evaluate it on the held-out rows.

    Returns the models and a DataFrame of hyperparameters, `mean_auc`, `sd_auc` and `test_auc` per `objective` index.
    """
    models = fit_linear_models(
        df, key_cols, num_features, objectives, split.training_subsets(), feature_map
    )
    margins = F.posexplode(models.margins("features", split.held_out_from())).alias(
        "objective", "margin"
    )
    scored_df = repartition_across_cores(
        df.where(split.held_out_from().isNotNull()), *key_cols
    ).select("label", "fold", margins)
    metrics_df = summarise_folds(
        auc(scored_df, "label", "margin", ["objective", "fold"]), "auc", ["objective"]
    )
    params_df = create_summary_table(
        df.sparkSession,
        [(i, *astuple(objective)) for i, objective in enumerate(objectives)],
        "objective int, loss string, c double, penalty string, epsilon double",
    )
    return models, params_df.join(metrics_df, "objective", "left")


def predict_out_of_fold(
    params: ForestParams, df: DataFrame, key_cols: Sequence[str], split: TrainTestSplit
) -> DataFrame:
    """Replace each row's `features` with the `prediction` of a forest that was not trained on that row."""
    return fit_predict_forests(
        params, df, key_cols, split.training_subsets(), split.held_out_from()
    )


def predict_out_of_fold_margins(
    models: Sequence[TreeEnsemble],
    df: DataFrame,
    split: TrainTestSplit,
    features_col: str = "features",
) -> DataFrame:
    """Replace `features_col` with a `prediction` column holding each row's out-of-fold margin, given one ensemble
    per training subset.
    """
    fold_dfs = (
        df.where(split.held_out_from() == i).withColumn(
            "prediction", model.margin(features_col)
        )
        for i, model in enumerate(models)
    )
    return checkpoint(reduce(DataFrame.union, fold_dfs).drop(features_col))


def boost_with_early_stopping(
    df: DataFrame,
    key_cols: Sequence[str],
    num_features: int,
    params: BoostingParams,
    split: TrainTestSplit,
    patience: int,
) -> list[tuple[float, float]]:
    """Boost one ensemble per fold until the mean validation AUC has not improved for `patience` consecutive trees.

    Returns the mean training and validation AUC after each tree. Every fold must contain both classes.
    """
    if patience < 1:
        raise ValueError(f"the patience must be one tree at least, not {patience}")
    train_df, auc_history = df.where("is_train"), []

    def should_continue(models: list[TreeEnsemble]) -> bool:
        margins = F.posexplode(
            F.array(*(model.margin("features") for model in models))
        ).alias("model", "margin")
        scored_df = train_df.select("label", "fold", margins).withColumn(
            "held_out", F.col("fold") == F.col("model")
        )
        auc_df = (
            auc(scored_df, "label", "margin", ["model", "held_out"])
            .groupBy("held_out")
            .agg(F.avg("raw_auc"))
        )
        # Round so that floating-point noise from summation order does not count as an improvement.
        auc_history.append(
            tuple(round(mean_auc, 12) for _, mean_auc in sorted(auc_df.collect()))
        )
        return (
            len(auc_history) - 1 - np.argmax([val_auc for _, val_auc in auc_history])
            < patience
        )

    fold_specs = [(params, subset) for subset in split.training_subsets()[:-1]]
    fit_boosted_trees(
        train_df, key_cols, num_features, fold_specs, go_on=should_continue
    )
    return auc_history
