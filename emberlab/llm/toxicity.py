"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and word stems, and noisy-OR combines the sentence scores:
P(document) = 1 - prod(1 - P(sentence)). The model learns to identify toxic sentences from document-level labels,
so a toxic sentence counts as much in a long text as in a short one, and its span can be reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.randomness import random_bits
from emberlab.llm.frames import (
    Fields,
    chunked_struct_udf,
    text_or_empty,
    with_struct_fields,
)
from emberlab.llm.learning import minimize_adam, sample_labelled_documents, logistic
from emberlab.llm.ragged import RaggedArray, chunk_slices, is_run_start
from emberlab.llm.words import HashSet, Words, symbol_hashes
from emberlab.storage import Workspace

_SENTENCE_TERMINATORS = [ord(char) for char in ".!?\n。！？"]
_SHORTEST_STEM, _LONGEST_STEM = 3, 8
# Feature selection thresholds: minimum toxic document count, lift over non-toxic documents, and z-score.
_LEAST_DOCUMENTS = 2
_LEAST_LIFT = 3.0
_LEAST_DEVIATIONS = 3.0
_STEPS, _RATE, _START_BIAS = 600, 0.3, -7.0
_L1_PENALTY, _L2_PENALTY = 0.05, 0.01
# Probability of a toxic label that no sentence explains. Without it, label noise would be attributed to text length.
_LEAK_PROBABILITY = 0.003
_FEATURE_BAG_SCHEMA = "n_sentences long, sentences array<int>, cues array<int>"
_PREDICTION_SCHEMA = (
    "score double, toxic_sentences array<struct<start:int, stop:int, score:double>>"
)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 2**26,
) -> ToxicityModel:
    """Fit a model on a sample of at most `max_rows` labelled documents and `max_bytes` of text.

    `labels` has columns `doc_id` and `toxic` (0 or 1); nulls are ignored. Spark counts the sample's words and stems
    by class and selects those associated with toxic documents as features (`cues`). Only their occurrences are
    collected to the driver. If either class is missing, no features are selected and every text scores 0.
    """
    toxic_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").alias("label")
    )
    sample = sample_labelled_documents(documents, toxic_labels, max_rows, max_bytes)
    features = _select_toxic_features(sample)
    if not len(features.hashes):
        return ToxicityModel(features, np.zeros(0), -np.inf)
    initial_model = ToxicityModel(features, np.zeros(len(features.hashes)), _START_BIAS)
    bags = with_struct_fields(
        sample, chunked_struct_udf(initial_model.bags, _FEATURE_BAG_SCHEMA)("text")
    ).withColumn("text", F.xxhash64("text"))
    return initial_model.fit(
        bags.toArrow().sort_by(
            [(name, "ascending") for name in ("draw", "label", "text")]
        )
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `toxic_sentences` (zero-based character spans from first to last word).

    `toxic_sentences` lists sentences scoring at least 0.5, plus the top-scoring sentence of any document scoring at
    least 0.5. Null texts and texts without letters have no sentences and score 0. Only the text column is read.

    Every sentence contributes a small probability, so appending text never lowers the score, and a non-toxic
    book-length text can exceed 0.5. For such texts, use the scores in `toxic_sentences` instead.
    """
    return with_struct_fields(
        documents,
        chunked_struct_udf(model.predict, _PREDICTION_SCHEMA)(
            F.make_valid_utf8(text_or_empty())
        ),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a sentence's log odds are `bias` plus the weights of its features (`cues`)."""

    cues: HashSet
    weights: np.ndarray
    bias: float

    def bags(self, texts: pa.Array) -> Fields:
        """Return each text's sentence count, and the sentence index and feature id of each feature occurrence."""
        sentences, sentence_ids, feature_ids = self._read(Words.of_letters(texts))
        doc_features = RaggedArray(
            feature_ids, np.searchsorted(sentence_ids, sentences.offsets)
        )
        positions = doc_features.holding(sentences.places[sentence_ids])
        return {
            "n_sentences": sentences.lengths,
            "sentences": positions.as_lists(),
            "cues": doc_features.as_lists(),
        }

    def fit(self, bags: pa.Table) -> ToxicityModel:
        """Maximize the noisy-OR likelihood of the document labels, with sparse, non-negative weights."""
        is_toxic, sample_weight, sentence_counts = (
            bags[name].to_numpy() for name in ("label", "weight", "n_sentences")
        )
        feature_ids, positions = (
            RaggedArray.of_lists(bags[name].combine_chunks())
            for name in ("cues", "sentences")
        )
        is_sentence_start = is_run_start(feature_ids.rows, positions.values)
        sentence_ids = np.cumsum(is_sentence_start) - 1
        doc_indices = feature_ids.rows[is_sentence_start]
        num_featureless = sentence_counts - np.bincount(
            doc_indices, minlength=len(bags)
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            bias, weights = params[0], params[1:]
            logits = bias + np.bincount(
                sentence_ids, weights[feature_ids.values], len(doc_indices)
            )
            # Negative log probability that every sentence in a document is non-toxic.
            hazard = np.bincount(
                doc_indices, np.logaddexp(0, logits), len(bags)
            ) + num_featureless * np.logaddexp(0, bias)
            hazard_grad = (
                sample_weight
                / sample_weight.min()
                * np.where(
                    is_toxic,
                    -1 / np.expm1(np.minimum(hazard + _LEAK_PROBABILITY, 50)),
                    1,
                )
            )
            logit_grad = hazard_grad[doc_indices] * logistic(logits)
            weight_grad = (
                np.bincount(feature_ids.values, logit_grad[sentence_ids], len(weights))
                + _L1_PENALTY
                + _L2_PENALTY * weights
            )
            return np.append(
                logit_grad.sum() + hazard_grad @ num_featureless * logistic(bias),
                weight_grad,
            )

        initial_params = np.append(self.bias, self.weights)
        fitted_params = minimize_adam(
            compute_gradient,
            initial_params,
            _STEPS,
            _RATE,
            floor=np.append(-np.inf, np.zeros(len(self.weights))),
        )
        nonzero = np.flatnonzero(fitted_params[1:])
        return ToxicityModel(
            HashSet(self.cues.hashes[nonzero]),
            fitted_params[1:][nonzero],
            fitted_params[0],
        )

    def save(self, workspace: Workspace) -> None:
        workspace.write_arrays(
            "toxicity_model",
            {"cues": self.cues.hashes, "weights": self.weights, "bias": self.bias},
        )

    @classmethod
    def load(cls, workspace: Workspace) -> ToxicityModel:
        arrays = workspace.read_arrays("toxicity_model")
        return cls(HashSet(arrays["cues"]), arrays["weights"], float(arrays["bias"]))

    def predict(self, texts: pa.Array) -> Fields:
        words = Words.of_letters(texts)
        sentences, sentence_ids, feature_ids = self._read(words)
        logits = self.bias + np.bincount(
            sentence_ids, self.weights[feature_ids], len(sentences.values)
        )
        doc_scores = -np.expm1(-sentences.sums(np.logaddexp(0, logits)))
        sentence_scores = logistic(logits)
        thresholds = np.where(
            doc_scores >= 0.5,
            np.minimum(sentences.reduce(np.maximum, sentence_scores, float), 0.5),
            0.5,
        )
        is_flagged = sentence_scores >= thresholds[sentences.rows]
        starts, stops = words.extents()
        last_words = np.append(sentences.values, len(starts))[1:] - 1
        spans = {
            "start": starts[sentences.values[is_flagged]],
            "stop": stops[last_words[is_flagged]],
        }
        return {
            "score": doc_scores,
            "toxic_sentences": sentences.where(is_flagged).as_lists(
                **spans, score=sentence_scores[is_flagged]
            ),
        }

    def _read(self, words: Words) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return each sentence's first word index, grouped by text, and each match's sentence id and feature id."""
        word_ids, vocabulary = words.numbered()
        sentence_ends = np.flatnonzero(
            np.isin(words.text.values, _SENTENCE_TERMINATORS, kind="sort")
        )
        is_sentence_start = is_run_start(
            word_ids.rows, np.searchsorted(sentence_ends, words.starts.values)
        )
        features = _word_features(vocabulary)
        matches, feature_ids = self.cues.find(features.values)
        occurrences = RaggedArray(
            feature_ids, np.searchsorted(matches, features.offsets)
        ).take(word_ids.values)
        sentences = word_ids.holding(np.arange(len(is_sentence_start))).where(
            is_sentence_start
        )
        return (
            sentences,
            (np.cumsum(is_sentence_start) - 1)[occurrences.rows],
            occurrences.values,
        )


def _word_features(vocabulary: RaggedArray) -> RaggedArray:
    """Return the hashes of each word's stems (prefixes), followed by the hash of the whole word."""
    cumulative_hashes = np.cumsum(
        np.append(np.uint64(0), symbol_hashes(vocabulary.values, vocabulary.places))
    )
    prefix_hashes = vocabulary.holding(
        cumulative_hashes[1:]
        - np.repeat(cumulative_hashes[vocabulary.offsets[:-1]], vocabulary.lengths)
    )
    stems = prefix_hashes.where(
        (vocabulary.places >= _SHORTEST_STEM - 1) & (vocabulary.places < _LONGEST_STEM)
    )
    word_hashes = random_bits(prefix_hashes.values[vocabulary.offsets[1:] - 1])
    return RaggedArray.of_lengths(
        np.insert(stems.values, stems.offsets[1:], word_hashes), stems.lengths + 1
    )


def _select_toxic_features(sample: DataFrame) -> HashSet:
    """Select features that are overrepresented in toxic documents, using a two-proportion z-test."""
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return HashSet(np.zeros(0, np.uint64))
    counts = sample.select("text", "label").mapInArrow(
        _count_features, "feature long, toxic long, total long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic = F.col("toxic")
    total = F.col("total")
    base_rate = class_counts[True] / sum(class_counts.values())
    z_score = (toxic - base_rate * total) / F.sqrt(total * base_rate * (1 - base_rate))
    has_min_lift = (
        toxic / class_counts[True]
        >= _LEAST_LIFT * (total - toxic) / class_counts[False]
    )
    selected = counts.where(
        (toxic >= _LEAST_DOCUMENTS) & has_min_lift & (z_score >= _LEAST_DEVIATIONS)
    )
    return HashSet(
        np.sort(
            selected.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
        )
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequency of each feature, per chunk."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            word_ids, vocabulary = Words.of_letters(batch["text"][chunk]).numbered()
            words = word_ids.as_sets()
            word_features = _word_features(vocabulary).take(words.values)
            doc_features = RaggedArray(
                word_features.values.view(np.int64),
                word_features.offsets[words.offsets],
            ).as_sets()
            toxic_features = doc_features.values[
                batch["label"][chunk].to_numpy(zero_copy_only=False)[doc_features.rows]
            ]
            features, total_counts = np.unique(doc_features.values, return_counts=True)
            toxic_counts = np.bincount(
                np.searchsorted(features, np.sort(toxic_features)),
                minlength=len(features),
            )
            yield pa.record_batch(
                {"feature": features, "toxic": toxic_counts, "total": total_counts}
            )
