"""Credit card default prediction: feature engineering, splits, model selection and evaluation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import clamp
from emberlab.functions.randomness import DEFAULT_SEED
from emberlab.models.boosting import BoostingParams, fit_boosted_trees
from emberlab.models.decision_tree import DecisionTree
from emberlab.models.linear import Objective
from emberlab.models.scaling import standardise_on_training
from emberlab.models.selection import (
    cross_validate_linear_classifiers,
    predict_out_of_fold_margins,
)
from emberlab.operators.encoding import decode_codes, feature_vector
from emberlab.operators.metrics import (
    summarise_folds,
    auc,
    binary_metrics,
    learning_curve,
    roc_points,
)
from emberlab.operators.partitioning import (
    repartition_across_cores,
    repartition_if_few_files,
)
from emberlab.operators.splits import TrainTestSplit
from emberlab.plans import job
from emberlab.session import run_concurrently
from emberlab.sources.schemas import (
    ACCOUNT_BILL_COLUMNS,
    ACCOUNT_DELAY_COLUMNS,
    ACCOUNT_PAYMENT_COLUMNS,
)
from emberlab.sources.tables import read_table, create_summary_table
from emberlab.storage import Workspace, checkpoint

SUM_COLUMNS = ("delay_sum", "bill_sum", "paid_sum", "not_paid", "remaining")

# Decoded column -> (source column, code-to-label mapping, default label for unmapped codes).
CODE_BOOK = {
    "gender": ("sex", {1: "male", 2: "female"}, None),
    "education_level": (
        "education",
        {1: "graduate school", 2: "university", 3: "high school"},
        "other",
    ),
    "marital_status": ("marriage", {1: "married", 2: "single"}, "other"),
}

_NUMERIC_COLUMNS = (
    *SUM_COLUMNS,
    "limit_bal",
    "age",
    *ACCOUNT_DELAY_COLUMNS,
    *ACCOUNT_BILL_COLUMNS,
    *ACCOUNT_PAYMENT_COLUMNS,
)
_INDICATORS = tuple(
    (name, label)
    for name, (_, labels, default) in CODE_BOOK.items()
    for label in (*labels.values(), default)
    if label
)
# The source column for each element of a model's feature array.
MODEL_INPUTS = (*_NUMERIC_COLUMNS, *(name for name, _ in _INDICATORS))

CREDIT_SPLIT = TrainTestSplit(test_share=0.2, folds=3)
LOGISTIC_GRID = tuple(
    Objective("logistic", c) for c in (0.0001, 0.01, 0.5, 1, 5, 10, 50, 70, 100)
)
SELECTION_BOOSTING = BoostingParams(
    trees=400, depth=4, max_leaves=10, learning_rate=0.03, row_share=0.7, drafts=2
)
CURVE_BOOSTING = BoostingParams(
    trees=1000, depth=3, max_leaves=8, learning_rate=0.03, row_share=0.6, drafts=2
)


def derive_features(accounts: DataFrame) -> DataFrame:
    """Add the decoded categories, the `SUM_COLUMNS`, and a `target` that is 1 for accounts that did not default."""
    monthly_column_groups = (
        ACCOUNT_DELAY_COLUMNS,
        ACCOUNT_BILL_COLUMNS,
        ACCOUNT_PAYMENT_COLUMNS,
    )
    delays, bills, payments = (
        F.expr(" + ".join(columns)) for columns in monthly_column_groups
    )
    sums = (delays, bills, payments, bills - payments, F.col("limit_bal") - payments)
    return accounts.withColumns(
        {
            **{name: decode_codes(*entry) for name, entry in CODE_BOOK.items()},
            **dict(zip(SUM_COLUMNS, sums, strict=True)),
            "target": (F.col("default_next_month") == 0).cast("int"),
        }
    )


@job
def credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the accounts' categories and derive sums, balances and the label for default prediction."""
    accounts = derive_features(read_table(spark, data_dir, "credit_accounts"))
    return accounts.select("account_id", *CODE_BOOK, *SUM_COLUMNS, "target")


@job
def split_and_folds(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the accounts into a training set with folds and a test set, once ordered by ID and once shuffled."""
    split = TrainTestSplit(test_share, folds)
    accounts = read_table(spark, data_dir, "credit_accounts").select("account_id")
    renames = {
        "row_no": "shuffled_no",
        "is_train": "shuffled_is_train",
        "fold": "shuffled_fold",
    }
    shuffled = split.at_random(accounts, ["account_id"], seed).withColumnsRenamed(
        renames
    )
    return split.in_order(shuffled, ["account_id"]).select(
        "account_id", *renames, *renames.values()
    )


@job
def credit_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine logistic regressions and boosted trees by three-fold cross-validated AUC."""
    key_columns = ["account_id"]
    num_features = len(MODEL_INPUTS)
    examples = checkpoint(
        standardise_on_training(_load_examples(spark, data_dir), num_features)
    )

    def cross_validate_logistic() -> DataFrame:
        _, cv_results = cross_validate_linear_classifiers(
            examples, key_columns, num_features, LOGISTIC_GRID, CREDIT_SPLIT
        )
        return cv_results.select(
            F.col("loss").alias("model"), "c", "mean_auc", "sd_auc"
        )

    def cross_validate_boosting() -> DataFrame:
        fit_specs = [
            (SELECTION_BOOSTING, subset)
            for subset in CREDIT_SPLIT.training_subsets()[:-1]
        ]
        scored = predict_out_of_fold_margins(
            fit_boosted_trees(examples, key_columns, num_features, fit_specs),
            examples,
            CREDIT_SPLIT,
        )
        cv_results = summarise_folds(
            auc(scored, "label", "prediction", ["fold"]), "auc"
        )
        return cv_results.select(
            F.lit("boosted"), F.lit(None).cast("double"), "mean_auc", "sd_auc"
        )

    return DataFrame.union(
        *run_concurrently(spark, cross_validate_logistic, cross_validate_boosting)
    )


@job
def credit_boosting_curve(
    spark: SparkSession, data_dir: str, depth: int | None = 3
) -> DataFrame:
    """Compute the training and validation AUC of boosted trees from 50 to 1,000 trees.

    Each tree has at most eight leaves. `depth=None` removes the depth limit but takes about twice as many passes.
    """
    params = replace(CURVE_BOOSTING, depth=depth)
    examples = _load_learning_curve_examples(spark, data_dir)
    tree_counts = (50, *range(100, CURVE_BOOSTING.trees + 1, 100))
    (model,) = fit_boosted_trees(
        examples, ["account_id"], len(MODEL_INPUTS), [(params, F.col("is_train"))]
    )
    curve = learning_curve(
        examples, model.staged_margins("features", tree_counts), tree_counts, "is_train"
    )
    return curve.withColumnRenamed("step", "tree_count")


@job
def credit_feature_importance(
    spark: SparkSession, data_dir: str, depth: int | None = 3
) -> DataFrame:
    """Rank features by their share of total split gain, using 200 boosted trees with the learning curve parameters."""
    params = replace(CURVE_BOOSTING, trees=200, depth=depth)
    examples = _load_learning_curve_examples(spark, data_dir)
    (model,) = fit_boosted_trees(
        examples, ["account_id"], len(MODEL_INPUTS), [(params, F.col("is_train"))]
    )
    gains = model.feature_gains()
    importances = dict.fromkeys(MODEL_INPUTS, 0.0)
    for name, gain in zip(MODEL_INPUTS, gains, strict=True):
        importances[name] += gain / (gains.sum() or 1.0)
    ranked = sorted(importances.items(), key=lambda pair: (-pair[1], pair[0]))
    summary_rows = [(*pair, rank) for rank, pair in enumerate(ranked, 1)]
    return create_summary_table(
        spark, summary_rows, "feature string, importance double, place int"
    )


@job
def credit_default_tree(
    spark: SparkSession, data_dir: str, max_leaves: int = 8
) -> DataFrame:
    """Segment the accounts by default risk using an exact decision tree with at most `max_leaves` leaves."""
    accounts = derive_features(
        repartition_if_few_files(read_table(spark, data_dir, "credit_accounts"))
    )
    raw_features = {
        **{name: F.col(name) for name in _NUMERIC_COLUMNS},
        **_indicator_columns(),
    }
    features = {
        name: F.coalesce(column.cast("long"), F.lit(0))
        for name, column in raw_features.items()
    }
    return DecisionTree(accounts, features, "target", max_leaves).describe()


@job
def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate credit utilisation as a default risk score: AUC, log loss and confusion matrix metrics."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    invalid_labels = accounts.where(
        ~F.coalesce(F.col("default_next_month").isin(0, 1), F.lit(False))
    )
    Workspace.for_inputs(spark, data_dir, "credit_accounts").report(
        "invalid_labels",
        lambda: invalid_labels.select("account_id", "default_next_month"),
    )
    return binary_metrics(
        _with_utilisation(accounts), "default_next_month", "utilisation"
    )


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for credit utilisation as a default risk score."""
    return roc_points(
        _with_utilisation(read_table(spark, data_dir, "credit_accounts")),
        "default_next_month",
        "utilisation",
    )


def _with_utilisation(accounts: DataFrame) -> DataFrame:
    valid_accounts = accounts.where(
        "limit_bal > 0 AND bill_amt1 IS NOT NULL AND default_next_month IN (0, 1)"
    )
    return valid_accounts.withColumn(
        "utilisation", clamp(F.try_divide("bill_amt1", "limit_bal"), 0.0, 1.0)
    )


def _indicator_columns() -> dict[str, Column]:
    return {f"{name}={label}": F.col(name) == label for name, label in _INDICATORS}


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `features`, `label` and `fold` for a random 80% of the labelled accounts; the rest are held out."""
    accounts = derive_features(read_table(spark, data_dir, "credit_accounts")).dropna(
        subset="target"
    )
    indicators = _indicator_columns()
    encoded = accounts.withColumns(indicators)
    features = feature_vector(encoded, [*_NUMERIC_COLUMNS, *indicators])
    examples = encoded.select(
        "account_id", features.alias("features"), F.col("target").alias("label")
    )
    return repartition_across_cores(
        CREDIT_SPLIT.at_random(examples, ["account_id"]).where("is_train"), "account_id"
    )


def _load_learning_curve_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the examples with only a random 30% flagged as `is_train`, to make overfitting clearly visible."""
    examples = checkpoint(_load_examples(spark, data_dir))
    return examples.withColumn(
        "is_train",
        F.col("row_no")
        < TrainTestSplit(test_share=0.7).training_size(examples.count()),
    )
