"""Shared classifier training utilities: holdout folds, bounded stratified sampling and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.randomness import uniform
from emberlab.llm.frames import select_versioned_texts, store
from emberlab.operators.partitioning import repartition_across_cores
from emberlab.sources.tables import create_summary_table


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int | None = None
) -> DataFrame:
    """Draw a stratified sample of at most `max_rows` whole documents and `max_bytes` of text.

    Returns (`text`, `label`, `weight`, `draw`).

    `labels` has (`doc_id`, `label`); rows with a null in either are ignored. Both limits are split equally across
    classes so that rare classes are represented, and `weight` restores the class proportions. No class is dropped:
    if all its sampled documents exceed its byte budget, the shortest is kept. Texts are deduplicated within each
    class. Sampling depends only on the ids; sort by `draw` and `text` for a reproducible order.
    """
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), "label").dropna().distinct()
    )
    valid_labels = store(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = uniform("doc_id", purpose="training sample")
    class_stats = valid_labels.groupBy("label").agg(
        F.count("*").alias("count"), F.min(sample_key).alias("luckiest")
    )
    class_stats = class_stats.limit(max_rows + 1).toArrow()
    if len(class_stats) > max_rows:
        raise ValueError(
            f"there are more classes than the {max_rows} rows of the sample"
        )
    spark = documents.sparkSession
    num_classes = max(len(class_stats), 1)

    # Downsample each class to roughly its row quota; the limit enforces a hard cap on the total and the broadcast size.
    draw = sample_key * F.col("count") / (max_rows // num_classes)
    candidates = valid_labels.join(
        F.broadcast(spark.createDataFrame(class_stats)), "label"
    ).withColumn("draw", draw)
    is_class_min = sample_key == F.col("luckiest")
    candidates = (
        candidates.where(is_class_min | (draw < 1))
        .orderBy(~is_class_min, "draw", "label")
        .limit(max_rows)
    )
    texts = (
        select_versioned_texts(documents)
        .join(F.broadcast(candidates), "doc_id")
        .withColumn("text", F.make_valid_utf8("text"))
    )
    distinct = repartition_across_cores(
        texts.groupBy("text", "label", "count").agg(F.min("draw").alias("draw")), "draw"
    )
    sample = store(
        distinct.withColumns(
            {"bytes": F.octet_length("text"), "row": F.monotonically_increasing_id()}
        )
    )

    sizes = sample.drop("text").toArrow().to_pandas().sort_values(["draw", "bytes"])
    if max_bytes is not None:
        sizes["allowed"] = (
            sizes.groupby("label")["bytes"]
            .transform("min")
            .clip(lower=max_bytes // num_classes)
        )
        sizes = sizes[sizes["bytes"] <= sizes["allowed"]]
        sizes = sizes[sizes.groupby("label")["bytes"].cumsum() <= sizes["allowed"]]
    weights = sizes["count"] / sizes.groupby("label")["row"].transform("size")
    row_weights = create_summary_table(
        spark, zip(sizes["row"], weights, strict=True), "row long, weight double"
    )
    return sample.join(F.broadcast(row_weights), "row").select(
        "text", "label", "weight", "draw"
    )


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float | np.ndarray,
    floor: float | np.ndarray = -np.inf,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba) and linear learning rate decay, clipping parameters below at `floor`."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * (1 - (step - 1) / steps) * direction, floor
        )
    return params


def logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
