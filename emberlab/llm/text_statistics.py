"""Text statistics and the features derived from them for the quality models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from emberlab.llm.ragged import RaggedArray, ragged_from_matrix, is_run_start
from emberlab.llm.words import NOT_SPACE, Words, byte_class, span_mask

Counts = dict[str, np.ndarray]

_IS_LINE_BYTE = byte_class(rb"[^\n]")
_REPEAT_WINDOW_WORDS = 3
# Each character is classified and counted by its first UTF-8 byte.
_CHAR_CLASS_PATTERNS = {
    "word_chars": rb"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": rb"[#*$%&|<>]",
    "n_capitals": rb"[A-Z]",
    "n_letters": rb"[A-Za-z\xC0-\xFF]",
    "n_digits": rb"[0-9]",
    "n_exclamations": rb"[!?]",
    "n_stops": rb"[.]",
    "n_commas": rb"[,;:]",
}
_CHAR_CLASS_MASKS = np.array(
    [byte_class(pattern) for pattern in _CHAR_CLASS_PATTERNS.values()], np.int64
)

# Feature name -> (numerator, denominator). A denominator of None gives the raw count.
FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_rate": ("n_symbols", "n_words"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "stop_rate": ("n_stops", "n_words"),
    "comma_rate": ("n_commas", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}


def compute_text_counts(texts: pa.Array) -> Counts:
    """Compute exact counts for each text. Words are split on ASCII whitespace and compared without normalization.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, `n_repeat_words` counts words in any trigram
    that occurs more than once, and `n_stutters` counts words equal to the previous word.
    """
    text = RaggedArray.of_bytes(texts)
    histograms = np.bincount(
        text.rows << 8 | text.values, minlength=256 * len(text)
    ).reshape(-1, 256)
    words, _ = Words.of(text, NOT_SPACE).numbered()
    lines, distinct_lines = Words.of(text, _IS_LINE_BYTE).numbered()
    lines = lines.where(
        distinct_lines.reduce(
            np.logical_or, NOT_SPACE.take(distinct_lines.values), bool
        )[lines.values]
    )
    return {
        **dict(
            zip(_CHAR_CLASS_PATTERNS, _CHAR_CLASS_MASKS @ histograms.T, strict=True)
        ),
        "n_words": words.lengths,
        "n_distinct_words": words.as_sets().lengths,
        "n_stutters": words.sums(~is_run_start(words.rows, words.values)),
        "n_repeat_words": words.sums(_in_repeated_window(words)),
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - lines.as_sets().lengths,
    }


def feature_matrix(counts: Counts) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`, treating 0/0 as 0."""
    return np.column_stack(
        [
            counts[numer] / np.maximum(counts.get(denom, 1), 1)
            for numer, denom in FEATURES.values()
        ]
    )


def _in_repeated_window(words: RaggedArray) -> np.ndarray:
    starts = np.flatnonzero(words.places >= _REPEAT_WINDOW_WORDS - 1) - (
        _REPEAT_WINDOW_WORDS - 1
    )
    columns = [
        words.rows[starts].astype(np.int32),
        *(words.values[starts + offset] for offset in range(_REPEAT_WINDOW_WORDS)),
    ]
    window_ids, _ = ragged_from_matrix(np.column_stack(columns)).distinct_rows()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return span_mask(
        len(words.values), repeated_starts, repeated_starts + _REPEAT_WINDOW_WORDS
    )
