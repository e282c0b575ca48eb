"""Document quality scoring: a filter combining hard rules with monotonic trees, and an unconstrained classifier.

Both use boosted trees over the same text statistics. Monotonic constraints make the filter behave like a rule set:
more symbols, capitals, exclamation marks or repetition never raise the score, and more words never lower it.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import from_matrix
from emberlab.llm.boosted_trees import BoostingParams, FlatTrees, fit_trees
from emberlab.llm.frames import (
    Fields,
    chunked_struct_udf,
    text_or_empty,
    with_struct_fields,
)
from emberlab.llm.learning import sample_labelled_documents
from emberlab.llm.text_statistics import FEATURES, compute_text_counts, feature_matrix

RULE_DIRECTIONS = {
    "length": 1,
    "symbol_rate": -1,
    "exclamation_rate": -1,
    "capital_share": -1,
    "duplicate_line_share": -1,
    "repeat_share": -1,
    "stutter_share": -1,
}

_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    directions: Mapping[str, int] | None = None,
    max_rows: int = 20_000,
    params: BoostingParams = BoostingParams(),
) -> FlatTrees:
    """Fit a model on the text statistics of at most `max_rows` sampled labelled documents; no text is collected.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad); nulls are ignored. `directions` maps names in
    `FEATURES` to monotonic constraints: 1 for non-decreasing, -1 for non-increasing. With no labels, every text
    scores 0.5.
    """
    directions = directions or {}
    if invalid_features := [
        name
        for name, sign in directions.items()
        if name not in FEATURES or sign not in (-1, 0, 1)
    ]:
        raise ValueError(
            f"not a feature with a direction of -1, 0 or 1: {', '.join(invalid_features)}"
        )
    binary_labels = labels.select(
        "doc_id", F.col("quality").cast("boolean").alias("label")
    )
    sample = sample_labelled_documents(documents, binary_labels, max_rows)
    features = chunked_struct_udf(_describe, "rates array<double>")("text")
    rows = sample.select(
        F.concat(features["rates"], F.array(F.col("label").cast("double"), "weight"))
    ).toArrow()
    train_data = (
        rows[0].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES) + 2)
    )
    train_data = train_data[np.lexsort(train_data.T)]
    weights = train_data[:, -1] * len(train_data) / max(train_data[:, -1].sum(), 1)
    constraints = np.array([directions.get(name, 0) for name in FEATURES])
    return fit_trees(
        train_data[:, :-2], train_data[:, -2], weights, constraints, params
    )


def score_quality(documents: DataFrame, model: FlatTrees) -> DataFrame:
    """Add `score`, the predicted probability that the text is of good quality.

    Only the text is used, so identical texts get the same score. Null or empty text is scored with all statistics at 0.
    """

    def score_texts(texts: pa.Array) -> Fields:
        return {
            "score": model.probabilities(feature_matrix(compute_text_counts(texts)))
        }

    return with_struct_fields(
        documents, chunked_struct_udf(score_texts, "score double")(text_or_empty())
    )


def apply_quality_rules(
    documents: DataFrame,
    model: FlatTrees,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed`, `kept` and `score`.

    A text fails the base rules if it has fewer than `min_words` words or more than `max_repeat_percent` of its words
    are in repeated trigrams. Otherwise it is marked `kept` if it scores at least `min_score`. Only the text
    is used; null or empty text has all counts at 0 and fails.
    """

    def evaluate_rules(texts: pa.Array) -> Fields:
        counts = compute_text_counts(texts)
        n_words = counts["n_words"]
        score = model.probabilities(feature_matrix(counts))
        base_failed = (n_words < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * n_words
        )
        return {
            **counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= min_score),
            "score": score,
        }

    schema = (
        "".join(f"{name} long, " for name in _BASE_COUNT_COLUMNS)
        + "base_failed boolean, kept boolean, score double"
    )
    return with_struct_fields(
        documents, chunked_struct_udf(evaluate_rules, schema)(text_or_empty())
    )


def _describe(texts: pa.Array) -> Fields:
    return {"rates": from_matrix(feature_matrix(compute_text_counts(texts)))}
