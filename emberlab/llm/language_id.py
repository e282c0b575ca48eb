"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, character n-grams and lexicon entry; learned transitions encourage adjacent words
to share a label. Forward-backward gives each word a marginal distribution over languages, so code-switched text is
split into spans, and the document is assigned the language with the highest expected fraction of words.
"""

from __future__ import annotations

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
from emberlab.llm.learning import minimize_adam, sample_labelled_documents
from emberlab.llm.ragged import RaggedArray, is_run_start
from emberlab.llm.words import HashSet, Words, row_hashes, symbol_hashes, window_hashes
from emberlab.storage import Workspace

UNDETERMINED = "und"

_NUM_FEATURES = 2**17
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (2, 4)
_MIN_LEXICON_COUNT = 3
# Spacing in words between parallel message-passing start points, and the relative tolerance for convergence.
_WORDS_BETWEEN_STARTS, _SAME_MESSAGE = 64, 1e-6
# Mean length in words of the labelled segments that are spliced together to form the training text.
_SPLICE_SEGMENT_WORDS = 24
_STEPS = 40
_WEIGHT_RATE = 0.05
_TRANSITION_RATE = 0.25
_PENALTY = 1.0
_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start:int, stop:int, lang:string>>"


def fit_language_model(
    labelled: DataFrame, max_rows: int = 1000, max_bytes: int = 2**21
) -> LanguageModel:
    """Fit a model on `text` and non-null `lang`, sampling at most `max_rows` documents and `max_bytes` of text.

    Both limits are split equally across languages, so raise them if there are many; each language gets at least one
    document. Word labels come from splicing documents of known language. With no labelled words, the model is empty.
    """
    sample = sample_labelled_documents(
        labelled,
        labelled.select("doc_id", F.col("lang").alias("label")),
        max_rows,
        max_bytes,
    )
    rows = sample.toArrow().sort_by(
        [(name, "ascending") for name in ("draw", "label", "text")]
    )
    return LanguageModel.fit(rows["text"].combine_chunks(), rows["label"].to_pylist())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` (its expected fraction of words) and `lang_spans` (zero-based character offsets).

    Words are runs of letters with their combining marks, and each text is a single chain regardless of length. If
    the text is null or has no letters, or the model has no languages, the result is `und` with score 0 and no spans.
    Ties are broken by language name, ascending. Only the `text` column is read.
    """
    return with_struct_fields(
        documents,
        chunked_struct_udf(model.predict, _PREDICTION_SCHEMA)(
            F.make_valid_utf8(text_or_empty())
        ),
    )


@dataclass(frozen=True)
class Lexicon:
    """Mapping from each frequent word to the language in which its relative frequency is highest."""

    words: HashSet
    languages: np.ndarray

    @classmethod
    def of(cls, vocabulary: RaggedArray, counts: np.ndarray) -> Lexicon:
        frequent = np.flatnonzero(counts.sum(axis=0) >= _MIN_LEXICON_COUNT)
        hashes, first_idx = np.unique(
            row_hashes(vocabulary)[frequent], return_index=True
        )
        return cls(
            HashSet(hashes),
            (counts / counts.sum(axis=1, keepdims=True)).argmax(axis=0)[
                frequent[first_idx]
            ],
        )

    def look_up(self, vocabulary: RaggedArray) -> np.ndarray:
        """Return each word's language index, or -1 if it is not in the lexicon."""
        matched, entries = self.words.find(row_hashes(vocabulary))
        languages = np.full(len(vocabulary), -1)
        languages[matched] = self.languages[entries]
        return languages


@dataclass(frozen=True)
class LanguageModel:
    """Language identification CRF with log potentials `weights[language, feature]` and `transitions[from, to]`."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[str]) -> LanguageModel:
        """Maximize the L2-regularized conditional log-likelihood of the word labels in spliced text."""
        word_ids, vocabulary = Words.of_letters(texts).numbered()
        languages, label_ids = np.unique(
            np.array(labels, object)[word_ids.lengths > 0], return_inverse=True
        )
        if not (n_langs := len(languages)):
            return cls(
                (),
                Lexicon(HashSet(random_bits(label_ids)), label_ids),
                np.zeros((0, _NUM_FEATURES)),
                np.zeros((0, 0)),
            )
        order = _shuffle_segments(len(word_ids.values))
        sequence = word_ids.values[order]
        targets = np.repeat(label_ids, word_ids.lengths[word_ids.lengths > 0])[order]
        chains = RaggedArray.of_lengths(sequence, [len(sequence)])

        word_counts = np.zeros((n_langs, len(vocabulary)))
        transition_counts = np.zeros((n_langs, n_langs))
        next_idx = np.flatnonzero(chains.places > 0)
        np.add.at(word_counts, (targets, sequence), 1)
        np.add.at(transition_counts, (targets[next_idx - 1], targets[next_idx]), 1)
        lexicon = Lexicon.of(vocabulary, word_counts)
        vocab_idx, features = _word_features(vocabulary, lexicon)

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            scores = _scatter_add(
                params[:, :_NUM_FEATURES], features, vocab_idx, len(vocabulary)
            )
            lattice = Lattice.solve(scores, params[:, _NUM_FEATURES:], chains)
            residuals = (
                np.array([np.bincount(sequence, row) for row in lattice.marginals])
                - word_counts
            )
            grads = (
                _scatter_add(residuals, vocab_idx, features, _NUM_FEATURES),
                lattice.expected_transitions() - transition_counts,
            )
            return np.hstack(grads) + _PENALTY * params

        learning_rates = np.repeat(
            [_WEIGHT_RATE, _TRANSITION_RATE], [_NUM_FEATURES, n_langs]
        )
        fitted = minimize_adam(
            compute_gradient,
            np.zeros((n_langs, _NUM_FEATURES + n_langs)),
            _STEPS,
            learning_rates,
        ).astype(np.float32)
        return cls(
            tuple(languages),
            lexicon,
            fitted[:, :_NUM_FEATURES],
            fitted[:, _NUM_FEATURES:],
        )

    def save(self, workspace: Workspace) -> None:
        lexicon = {
            "words": self.lexicon.words.hashes,
            "word_languages": self.lexicon.languages,
        }
        workspace.write_arrays(
            "language_model",
            {**lexicon, "weights": self.weights, "transitions": self.transitions},
        )
        workspace.write_json("languages", self.languages)

    @classmethod
    def load(cls, workspace: Workspace) -> LanguageModel:
        arrays = workspace.read_arrays("language_model")
        lexicon = Lexicon(HashSet(arrays["words"]), arrays["word_languages"])
        return cls(
            tuple(workspace.read_json("languages")),
            lexicon,
            arrays["weights"],
            arrays["transitions"],
        )

    def predict(self, texts: pa.Array) -> Fields:
        words = Words.of_letters(texts)
        word_ids, vocabulary = words.numbered()
        if not (self.languages and len(vocabulary)):
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "lang_spans": []}
            return {name: [value] * len(texts) for name, value in defaults.items()}
        vocab_idx, features = _word_features(vocabulary, self.lexicon)
        scores = _scatter_add(self.weights, features, vocab_idx, len(vocabulary))
        marginals = Lattice.solve(scores, self.transitions, word_ids).marginals
        fractions = np.array([word_ids.sums(row) for row in marginals]) / np.maximum(
            word_ids.lengths, 1
        )
        names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=0)
        is_span_start = is_run_start(word_ids.rows, labels)
        starts, stops = words.extents()
        return {
            "lang_pred": names.take(
                np.where(
                    word_ids.lengths > 0, fractions.argmax(axis=0), len(self.languages)
                )
            ),
            "score": np.minimum(fractions.max(axis=0), 1).round(5),
            "lang_spans": word_ids.where(is_span_start).as_lists(
                start=starts[is_span_start],
                stop=stops[np.roll(is_span_start, -1)],
                lang=names.take(labels[is_span_start]),
            ),
        }


@dataclass(frozen=True)
class Lattice:
    """Forward-backward results for a batch of chains, indexed by [label, word] in chain order."""

    chains: RaggedArray
    moves: np.ndarray
    forward: np.ndarray
    marginals: np.ndarray

    @classmethod
    def solve(
        cls, scores: np.ndarray, transitions: np.ndarray, chains: RaggedArray
    ) -> Lattice:
        """Run forward-backward on `chains` of word ids; `scores[label, word]` and `transitions` are log potentials."""
        emissions = np.exp(
            np.maximum(scores - scores.max(axis=0), -30), dtype=np.float32
        ).take(chains.values, axis=1)
        transition_matrix = np.exp(transitions - transitions.max(), dtype=np.float32)
        is_first = chains.places == 0
        forward = emissions * _pass_messages(
            emissions, transition_matrix.T, np.roll(is_first, -1), 1
        )
        joint = forward * _pass_messages(emissions, transition_matrix, is_first, -1)
        return cls(
            chains,
            transition_matrix,
            forward / forward.sum(axis=0),
            joint / joint.sum(axis=0),
        )

    def expected_transitions(self) -> np.ndarray:
        prev_forward = self.forward[:, :-1]
        next_marginals = (self.marginals * (self.chains.places > 0))[:, 1:]
        return self.moves * (
            prev_forward @ (next_marginals / (self.moves.T @ prev_forward)).T
        )


def _pass_messages(
    emissions: np.ndarray, transition_matrix: np.ndarray, is_last: np.ndarray, step: int
) -> np.ndarray:
    """Compute each word's incoming message along its chain: forward if `step` is 1, backward if it is -1.

    A sequential pass over a long chain would be slow, so uniform messages start at regular intervals and advance in
    parallel. Each overwrites the stored messages until it matches one within tolerance, since the pass ahead of it
    has already computed the same values from there on.
    """
    is_start = np.roll(is_last, step)
    is_start[::_WORDS_BETWEEN_STARTS] = True
    positions = np.flatnonzero(is_start)
    incoming = np.zeros_like(emissions)
    message = incoming[:, positions] = np.ones(
        (len(transition_matrix), len(positions)), emissions.dtype
    )
    active = ~is_last[positions]
    while active.any():
        positions = positions[active]
        message = transition_matrix @ (
            message.compress(active, axis=1) * emissions.take(positions, axis=1)
        )
        message /= message.sum(axis=0)
        positions += step
        active = (
            np.abs(message - incoming.take(positions, axis=1)) > _SAME_MESSAGE * message
        ).any(axis=0) & ~is_last[positions]
        for stored, row in zip(incoming, message, strict=True):
            stored[positions] = row
    return incoming


def _word_features(
    vocabulary: RaggedArray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return (vocabulary index, hashed feature index) pairs as two parallel arrays."""
    word_ids = np.arange(len(vocabulary))
    positions = vocabulary.places
    remaining_chars = np.repeat(vocabulary.lengths, vocabulary.lengths) - positions
    features = [(word_ids, random_bits(lexicon.look_up(vocabulary)))]
    for length in _NGRAM_LENGTHS:
        starts = np.flatnonzero(remaining_chars >= length)
        features.append(
            (vocabulary.rows[starts], window_hashes(vocabulary.values, length)[starts])
        )
    for distance in (positions + 1, -remaining_chars):
        char_hashes = symbol_hashes(vocabulary.values, distance)
        for length in _AFFIX_LENGTHS:
            features.append(
                (
                    word_ids,
                    vocabulary.reduce(
                        np.add, char_hashes * (abs(distance) <= length), np.uint64
                    ),
                )
            )
    vocab_idx, hashes = map(np.concatenate, zip(*features, strict=True))
    return vocab_idx, hashes.view(np.int64) & (_NUM_FEATURES - 1)


def _scatter_add(
    matrix: np.ndarray, sources: np.ndarray, targets: np.ndarray, width: int
) -> np.ndarray:
    """Sum each row's entries at `sources` into `targets`, equivalent to multiplying by a sparse 0/1 matrix."""
    return np.array([np.bincount(targets, row.take(sources), width) for row in matrix])


def _shuffle_segments(word_count: int) -> np.ndarray:
    """Return a word permutation that shuffles random-length segments, preserving the order within each."""
    segment_ids = np.cumsum(
        random_bits(np.arange(word_count)) % _SPLICE_SEGMENT_WORDS == 0
    )
    return np.argsort(random_bits(segment_ids, 1), kind="stable")
