"""Six types of classifier that use page and URL features to predict whether a hit is on the first result page."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.batches import batch_slices, to_matrix
from emberlab.functions.expressions import sigmoid
from emberlab.models.boosting import BoostingParams, fit_boosted_trees
from emberlab.models.forests import UNLIMITED_DEPTH, ForestParams
from emberlab.models.kernels import KernelFeatures, gaussian_kernel, polynomial_kernel
from emberlab.models.layers import Dense
from emberlab.models.linear import Objective, fit_linear_models
from emberlab.models.networks import Network, predict_with_networks
from emberlab.models.resilient import train_rprop
from emberlab.models.scaling import standardise_on_training
from emberlab.models.selection import (
    boost_with_early_stopping,
    cross_validate_linear_classifiers,
    predict_out_of_fold,
)
from emberlab.models.support_sets import fit_support_sets
from emberlab.models.text_match import TEXT_FEATURES
from emberlab.models.trees import TreeEnsemble
from emberlab.operators.encoding import feature_vector
from emberlab.operators.metrics import summarise_folds, auc, learning_curve
from emberlab.operators.splits import TrainTestSplit, sample_rows
from emberlab.plans import job
from emberlab.plans.pages import (
    PAGE_FEATURES,
    PAGE_SPLIT,
    get_search_results_workspace,
    load_model_matrix,
)
from emberlab.plans.ranking import fit_matcher_on, stored_page_terms
from emberlab.session import run_concurrently
from emberlab.sources.tables import create_summary_table
from emberlab.storage import checkpoint

HIT_KEY = ("query_text", "url")

LINEAR_GRID = tuple(
    Objective(loss, c, penalty)
    for loss in ("logistic", "squared_hinge")
    for penalty in ("l1", "l2")
    for c in (0.01, 0.02, 0.03, 0.05, 0.1, 0.5, 1, 10, 100)
)
KERNELS = {
    "poly2": polynomial_kernel(2),
    "poly3": polynomial_kernel(3),
    "rbf": gaussian_kernel(1.0),
}
KERNEL_GRID = tuple(Objective("squared_hinge", c) for c in (0.001, 0.01, 0.1))
KERNEL_LANDMARKS = 256
PAGE_FOREST = ForestParams(
    trees=100,
    depth=UNLIMITED_DEPTH,
    features_per_split=3,
    row_share=0.7,
    impurity="entropy",
    least_rows_per_leaf=4,
)
PAGE_BOOSTING = {
    "plain": BoostingParams(
        trees=12, depth=6, learning_rate=0.3, features=range(len(PAGE_FEATURES))
    ),
    "text": BoostingParams(
        trees=18, depth=3, learning_rate=0.01, row_share=0.7, feature_share=0.5
    ),
}
PAGE_NETWORK = Network((len(PAGE_FEATURES),), [Dense(30, "sigmoid"), Dense(2)])
NETWORK_EPOCHS, CURVE_EPOCHS = 21, 101


@job
def page_linear_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regressions and linear SVMs over a grid of penalties and regularisation strengths.

    Test AUC is reported only for the final model, L1 logistic regression with c = 0.05.
    """
    examples = _load_standardised_examples(spark, data_dir)
    _, cv_results = cross_validate_linear_classifiers(
        examples, HIT_KEY, len(PAGE_FEATURES), LINEAR_GRID, PAGE_SPLIT
    )
    is_final = (
        (F.col("loss") == "logistic")
        & (F.col("penalty") == "l1")
        & (F.col("c") == 0.05)
    )
    test_auc = F.when(is_final, F.col("test_auc")).alias("test_auc")
    return cv_results.select("loss", "penalty", "c", "mean_auc", "sd_auc", test_auc)


@job
def page_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test hits with polynomial and Gaussian kernel SVMs, calibrated with Platt scaling."""
    examples = checkpoint(_load_standardised_examples(spark, data_dir))
    workspace = get_search_results_workspace(spark, data_dir)
    landmarks = _sample_landmarks(examples, KERNEL_LANDMARKS)

    def fit_and_score(name: str) -> DataFrame:
        feature_map = KernelFeatures.fit(KERNELS[name], landmarks)
        models, cv_results = cross_validate_linear_classifiers(
            examples, HIT_KEY, feature_map.width, KERNEL_GRID, PAGE_SPLIT, feature_map
        )
        ranked_results = (
            cv_results.drop("test_auc")
            .orderBy(F.desc_nulls_last("mean_auc"), "c")
            .collect()
        )
        workspace.report_figures(
            f"kernel_{name}", folds=[row.asDict() for row in ranked_results]
        )
        margin = models.margins("features", F.lit(PAGE_SPLIT.folds))[
            ranked_results[0]["objective"]
        ]
        scored = checkpoint(
            examples.withColumn("margin", margin).withColumn(
                "features", F.array("margin")
            )
        )
        platt = fit_linear_models(
            scored, HIT_KEY, 1, [Objective("logistic", c=100)], [F.col("is_train")]
        ).function()
        return scored.where(~F.col("is_train")).select(
            F.lit(name).alias("kernel"),
            *HIT_KEY,
            "target",
            F.lit(ranked_results[0]["c"]).alias("c"),
            "margin",
            sigmoid(platt("features")).alias("probability"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(fit_and_score, name) for name in KERNELS)),
    )


@job
def page_support_set(
    spark: SparkSession,
    data_dir: str,
    budget: int = 30,
    nu: Sequence[float] = (0.3, 0.5, 0.7),
) -> DataFrame:
    """Score every hit with a quadratic kernel classifier limited to `budget` support vectors.

    One classifier is fitted per `nu`, the mean margin violation allowed on training hits. Cross-validation and test AUC
    are reported for each, alongside a baseline that uses `budget` random landmarks.
    """
    examples = checkpoint(_load_standardised_examples(spark, data_dir))
    kernel = KERNELS["poly2"]
    num_features = len(PAGE_FEATURES)
    subsets = PAGE_SPLIT.training_subsets()
    models = fit_support_sets(
        examples,
        "row_no",
        num_features,
        kernel,
        [(slack, subset) for slack in nu for subset in subsets],
        budget,
    )
    models_by_nu = dict(
        zip(
            map(float, nu),
            (models[nu_slice] for nu_slice in batch_slices(len(models), len(subsets))),
            strict=True,
        )
    )

    def score_per_nu(subset_index: int) -> Column:
        score_structs = (
            F.struct(
                F.lit(slack),
                model.weight("row_no"),
                F.lit(model.bias),
                model.margin(kernel, "features"),
            )
            for slack, model in (
                (slack, subset_models[subset_index])
                for slack, subset_models in models_by_nu.items()
            )
        )
        return F.inline(F.array(*score_structs)).alias("nu", "weight", "bias", "margin")

    def compare_with_baseline() -> DataFrame:
        holdout_sets = (
            examples.where(PAGE_SPLIT.held_out_from() == subset_index)
            for subset_index in range(len(subsets))
        )
        scored_sets = (
            df.select("fold", "label", score_per_nu(subset_index))
            for subset_index, df in enumerate(holdout_sets)
        )
        fold_aucs = auc(
            checkpoint(reduce(DataFrame.union, scored_sets)),
            "label",
            "margin",
            ["nu", "fold"],
        )
        cv_results = summarise_folds(fold_aucs, "auc", ["nu"]).selectExpr(
            "'chosen' AS support", "*"
        )
        feature_map = KernelFeatures.fit(kernel, _sample_landmarks(examples, budget))
        _, baseline_results = cross_validate_linear_classifiers(
            examples,
            HIT_KEY,
            feature_map.width,
            KERNEL_GRID[-1:],
            PAGE_SPLIT,
            feature_map,
        )
        return cv_results.union(
            baseline_results.selectExpr(
                "'random'", "NULL", "mean_auc", "sd_auc", "test_auc"
            )
        )

    get_search_results_workspace(spark, data_dir).report(
        f"support_set_of_{budget}_nu_{'_'.join(map(str, nu))}", compare_with_baseline
    )
    scored = examples.select(
        *HIT_KEY, "target", "is_train", score_per_nu(PAGE_SPLIT.folds)
    )
    return scored.select(
        "nu", *HIT_KEY, "target", "is_train", "weight", "bias", "margin"
    )


@job
def page_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test hits with a random forest, and report its cross-validation and test AUC."""
    scored = predict_out_of_fold(
        PAGE_FOREST,
        _to_examples(load_model_matrix(spark, data_dir)),
        HIT_KEY,
        PAGE_SPLIT,
    )
    workspace = get_search_results_workspace(spark, data_dir)
    workspace.report(
        "random_forest",
        lambda: summarise_folds(auc(scored, "target", "prediction", ["fold"]), "auc"),
    )
    return scored.where(~F.col("is_train")).select(
        *HIT_KEY, "target", F.col("prediction").alias("probability")
    )


@job
def page_boosted_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test hits with boosted trees, with and without text similarity features."""
    workspace = get_search_results_workspace(spark, data_dir)
    feature_names = (*PAGE_FEATURES, *TEXT_FEATURES)

    def add_text_features() -> DataFrame:
        matrix = load_model_matrix(spark, data_dir)
        terms = stored_page_terms(spark, data_dir)
        matcher = fit_matcher_on(matrix.where("is_train"), terms)
        return matcher.score(matrix, matcher.page_profiles(terms))

    examples = _to_examples(workspace.table("text_model_matrix", add_text_features))
    examples = examples.withColumns(
        {
            "features": F.concat("features", "text_match"),
            "is_early": _is_before_validation_split(examples, 0.2),
        }
    )
    fit_specs = [
        (params, F.col(subset))
        for params in PAGE_BOOSTING.values()
        for subset in ("is_early", "is_train")
    ]
    models = fit_boosted_trees(examples, HIT_KEY, len(feature_names), fit_specs)

    def evaluate(
        name: str, curve_model: TreeEnsemble, final_model: TreeEnsemble
    ) -> DataFrame:
        tree_counts = range(1, PAGE_BOOSTING[name].trees + 1)
        margins = curve_model.staged_margins("features", tree_counts)
        compute_curve = partial(
            learning_curve, examples.where("is_train"), margins, tree_counts, "is_early"
        )
        workspace.report(f"boosted_{name}_curve", compute_curve)
        split_counts = sorted(
            zip(feature_names, final_model.split_counts().tolist(), strict=True),
            key=lambda pair: -pair[1],
        )
        workspace.report_figures(f"boosted_{name}_splits", **dict(split_counts))
        probability = final_model.probability("features").alias("probability")
        return examples.where(~F.col("is_train")).select(
            F.lit(name).alias("model"), *HIT_KEY, "target", probability
        )

    tasks = (
        partial(evaluate, *args)
        for args in zip(PAGE_BOOSTING, models[::2], models[1::2], strict=True)
    )
    scored = checkpoint(reduce(DataFrame.union, run_concurrently(spark, *tasks)))
    workspace.report(
        "boosted_test_auc", lambda: auc(scored, "target", "probability", ["model"])
    )
    return scored


@job
def page_boosting_early_stop(
    spark: SparkSession,
    data_dir: str,
    max_trees: int = 20,
    patience: int = 3,
    l1: float = 0.0,
    min_gain: float = 0.0,
    level_feature_share: float = 1.0,
) -> DataFrame:
    """Select the number of boosted trees by early stopping on the validation folds, then refit and compute test AUC.

    The result is empty if any fold or the test set is missing a class.
    """
    params = BoostingParams(
        max_trees,
        6,
        0.3,
        l1=l1,
        min_gain=min_gain,
        level_feature_share=level_feature_share,
    )
    examples = checkpoint(_to_examples(load_model_matrix(spark, data_dir)))
    num_features = len(PAGE_FEATURES)
    schema = "round_no int, train_auc double, validation_auc double, is_best boolean, test_auc double"
    if examples.select(
        PAGE_SPLIT.held_out_from(), "label"
    ).dropna().distinct().count() < 2 * (PAGE_SPLIT.folds + 1):
        return create_summary_table(spark, [], schema)
    curve = dict(
        enumerate(
            boost_with_early_stopping(
                examples, HIT_KEY, num_features, params, PAGE_SPLIT, patience
            ),
            1,
        )
    )
    best_num_trees = max(curve, key=lambda num_trees: curve[num_trees][1])
    (final_model,) = fit_boosted_trees(
        examples,
        HIT_KEY,
        num_features,
        [(replace(params, trees=best_num_trees), F.col("is_train"))],
    )
    test_auc = (
        auc(examples.where(~F.col("is_train")), "label", final_model.margin("features"))
        .first()
        .raw_auc
    )
    summary_rows = [
        (
            num_trees,
            *aucs,
            num_trees == best_num_trees,
            test_auc if num_trees == best_num_trees else None,
        )
        for num_trees, aucs in curve.items()
    ]
    return create_summary_table(spark, summary_rows, schema)


@job
def page_neural_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test hits with a network of 30 sigmoid units, and report a learning curve over 101 epochs.

    The network is trained with full-batch resilient backpropagation (Rprop).
    """
    examples = checkpoint(_load_standardised_examples(spark, data_dir))
    train_examples = examples.where("is_train")

    def compute_curve() -> DataFrame:
        curve_examples = train_examples.withColumn(
            "is_early", _is_before_validation_split(examples, 0.3)
        )
        epoch_models = list(
            train_rprop(
                PAGE_NETWORK, curve_examples.where("is_early"), HIT_KEY, CURVE_EPOCHS
            )
        )
        positive_probabilities = F.filter("chances", lambda _, i: i % 2 == 1)
        scored = predict_with_networks(epoch_models, curve_examples, "chances")
        return learning_curve(
            scored, positive_probabilities, range(1, len(epoch_models) + 1), "is_early"
        )

    network, _ = run_concurrently(
        spark,
        lambda: list(
            train_rprop(PAGE_NETWORK, train_examples, HIT_KEY, NETWORK_EPOCHS)
        )[-1],
        lambda: get_search_results_workspace(spark, data_dir).report(
            "network_curve", compute_curve
        ),
    )
    test_predictions = network.predict(examples.where(~F.col("is_train")))
    return test_predictions.select(
        *HIT_KEY, "target", F.col("probabilities")[1].alias("probability")
    )


def _to_examples(matrix: DataFrame) -> DataFrame:
    features = feature_vector(matrix, PAGE_FEATURES)
    return matrix.withColumns({"features": features, "label": F.col("target")}).drop(
        *PAGE_FEATURES
    )


def _load_standardised_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardise_on_training(
        _to_examples(load_model_matrix(spark, data_dir)), len(PAGE_FEATURES)
    )


def _sample_landmarks(examples: DataFrame, count: int) -> np.ndarray:
    sample = (
        sample_rows(examples.where("is_train"), HIT_KEY, count)
        .select("features")
        .toArrow()
    )
    return to_matrix(sample["features"]).reshape(-1, len(PAGE_FEATURES))


def _is_before_validation_split(
    examples: DataFrame, validation_fraction: float
) -> Column:
    """Flag all training rows except the last `validation_fraction`, which is held out to validate a learning curve."""
    return F.col("row_no") < TrainTestSplit(validation_fraction).training_size(
        examples.where("is_train").count()
    )
