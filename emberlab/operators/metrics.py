"""Exact classification, regression and ranking metrics, each computed for many groups in one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, column, constant_array
from emberlab.operators.ordering import running_totals, top_per_group


def roc_points(
    rows: DataFrame,
    label: ColumnLike,
    score: ColumnLike,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the cumulative count and fraction of each class at or below each distinct score."""
    return _cumulative_counts_by_score(rows, label, score, group_cols).select(
        *group_cols,
        "score",
        "positives",
        "negatives",
        F.try_divide("positives", "positives_total").alias("positive_share"),
        F.try_divide("negatives", "negatives_total").alias("negative_share"),
    )


def auc(
    rows: DataFrame,
    label: ColumnLike,
    score: ColumnLike,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `raw_auc`, the fraction of correctly ranked positive-negative pairs with ties counted as half,
    and `auc`, the greater of `raw_auc` and 1 - `raw_auc`. Both are null if either class is empty.
    """
    return (
        _cumulative_counts_by_score(rows, label, score, group_cols)
        .groupBy(*group_cols)
        .agg(*_auc_columns())
    )


def learning_curve(
    rows: DataFrame, scores: Column, steps: Sequence[int], is_train: str
) -> DataFrame:
    """Compute (`step`, `train_auc`, `validation_auc`) against `label` from each row's array of per-step scores."""
    staged_scores = rows.select(
        "label", is_train, F.posexplode(scores).alias("stage", "score")
    )
    stage_aucs = auc(staged_scores, "label", "score", ["stage", is_train])
    split_filters = {"train_auc": F.col(is_train), "validation_auc": ~F.col(is_train)}
    by_step = stage_aucs.groupBy(
        constant_array(steps, "int")[F.col("stage")].alias("step")
    )
    return by_step.agg(
        *(
            F.max(F.when(condition, F.col("auc"))).alias(name)
            for name, condition in split_filters.items()
        )
    )


def binary_metrics(
    rows: DataFrame,
    label: ColumnLike,
    probability: ColumnLike,
    threshold: float = 0.5,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute AUC, log loss and confusion matrix metrics, predicting positive strictly above `threshold`."""
    score = F.col("score")
    positives = F.col("tied_positives")
    negatives = F.col("tied_negatives")
    tp, tn, fp, fn = (F.col(name) for name in ("tp", "tn", "fp", "fn"))

    def negative_log_likelihood(p: Column) -> Column:
        return -F.log(F.greatest(p, F.lit(1e-15)))

    def sum_if(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    total_loss = F.sum(
        positives * negative_log_likelihood(score)
        + negatives * negative_log_likelihood(1 - score)
    )
    return (
        _cumulative_counts_by_score(rows, label, probability, group_cols)
        .groupBy(*group_cols)
        .agg(
            _auc_columns()[1],
            F.try_divide(total_loss, F.sum(positives + negatives)).alias("log_loss"),
            sum_if(positives, score > threshold).alias("tp"),
            sum_if(negatives, score <= threshold).alias("tn"),
            sum_if(negatives, score > threshold).alias("fp"),
            sum_if(positives, score <= threshold).alias("fn"),
        )
        .withColumns(
            {
                "accuracy": F.try_divide(tp + tn, tp + tn + fp + fn),
                **_precision_recall_f1(tp, fp, fn),
            }
        )
    )


def multiclass_metrics(
    rows: DataFrame, label_col: str, prediction_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1, skipping classes where a metric is undefined."""
    accuracy = F.try_divide(F.sum("tp"), F.sum(F.col("tp") + F.col("fn"))).alias(
        "accuracy"
    )
    macro_averages = (F.avg(name).alias(name) for name in ("precision", "recall", "f1"))
    return (
        class_metrics(rows, label_col, prediction_col, group_cols)
        .groupBy(*group_cols)
        .agg(accuracy, *macro_averages)
    )


def class_metrics(
    rows: DataFrame, label_col: str, prediction_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `tp`, `fp`, `fn`, `precision`, `recall` and `f1` for each `class`."""
    confusion_matrix = (
        rows.groupBy(*group_cols, label_col, prediction_col)
        .count()
        .withColumn("right", F.col(label_col) == F.col(prediction_col))
    )
    unpivoted = confusion_matrix.unpivot(
        [*group_cols, "right", "count"], [label_col, prediction_col], "side", "class"
    )

    def sum_counts(source_col: str, is_correct: bool) -> Column:
        return F.sum(
            F.when(
                (F.col("side") == source_col) & (F.col("right") == is_correct),
                F.col("count"),
            ).otherwise(0)
        )

    class_counts = unpivoted.groupBy(*group_cols, "class").agg(
        sum_counts(label_col, True).alias("tp"),
        sum_counts(prediction_col, False).alias("fp"),
        sum_counts(label_col, False).alias("fn"),
    )
    return class_counts.withColumns(
        _precision_recall_f1(F.col("tp"), F.col("fp"), F.col("fn"))
    )


def rmse(
    rows: DataFrame,
    label: ColumnLike,
    prediction: ColumnLike,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        F.sqrt(F.avg((column(label) - column(prediction)) ** 2)).alias("rmse")
    )


def summarise_folds(
    fold_metrics: DataFrame, metric_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a metric's mean (`mean_`) and sample standard deviation (`sd_`) across folds, and its test set
    value (`test_`) from the row where `fold` is null.
    """
    fold_value = F.when(F.col("fold").isNotNull(), F.col(metric_col))
    return fold_metrics.groupBy(*group_cols).agg(
        F.avg(fold_value).alias(f"mean_{metric_col}"),
        F.stddev_samp(fold_value).alias(f"sd_{metric_col}"),
        F.max(F.when(F.col("fold").isNull(), F.col(metric_col))).alias(
            f"test_{metric_col}"
        ),
    )


def ndcg(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    relevance_col: str,
    k: int = 30,
) -> DataFrame:
    """Compute discounted cumulative gain at `k` (`dcg`) and its ratio to the ideal DCG (`ndcg`) for each group."""
    discounted_gain = (F.pow(2, relevance_col) - 1) / F.log2(F.col("place") + 1)

    def compute_dcg(ranking: Sequence[ColumnLike], output_col: str) -> DataFrame:
        return (
            top_per_group(rows, group_cols, ranking, k)
            .groupBy(*group_cols)
            .agg(F.sum(discounted_gain).alias(output_col))
        )

    joined = compute_dcg(order_by, "dcg").join(
        compute_dcg([F.desc(relevance_col)], "ideal"), list(group_cols)
    )
    return joined.select(*group_cols, "dcg", F.try_divide("dcg", "ideal").alias("ndcg"))


def mean_precision(
    recommendations: DataFrame, group_cols: Sequence[str], label_col: str
) -> float | None:
    """Return the precision of each group's recommendations, averaged across groups."""
    return (
        recommendations.groupBy(*group_cols)
        .agg(F.avg(label_col).alias("share"))
        .agg(F.avg("share"))
        .first()[0]
    )


def _cumulative_counts_by_score(
    rows: DataFrame, label: ColumnLike, score: ColumnLike, group_cols: Sequence[str]
) -> DataFrame:
    numeric_label = column(label).cast("double")
    is_positive = F.when(numeric_label.isin(0.0, 1.0), numeric_label == 1).otherwise(
        F.raise_error("a label must be 0 or 1")
    )
    score_counts = rows.groupBy(*group_cols, column(score).alias("score")).agg(
        F.count_if(is_positive).alias("tied_positives"),
        F.count_if(~is_positive).alias("tied_negatives"),
    )
    return running_totals(
        score_counts,
        ["score"],
        {"positives": "tied_positives", "negatives": "tied_negatives"},
        group_cols,
    )


def _auc_columns() -> tuple[Column, Column]:
    negative_fraction_below = F.try_divide(
        F.col("negatives") - F.col("tied_negatives") / 2, "negatives_total"
    )
    raw_auc = F.try_divide(
        F.sum(F.col("tied_positives") * negative_fraction_below),
        F.sum("tied_positives"),
    )
    return raw_auc.alias("raw_auc"), F.greatest(raw_auc, 1 - raw_auc).alias("auc")


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return {"precision": precision, "recall": recall, "f1": f1}
