"""Task-local, vectorized extraction of words and shingles, as exact ids or as hashes."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberlab.functions.randomness import random_bits
from emberlab.llm.ragged import RaggedArray

# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_FIRST_COMBINING_MARK = 0x300


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a lookup table marking which of the 256 byte values match a regex character class."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


@cache
def letters() -> np.ndarray:
    """Return a lookup table marking which code points are Unicode letters."""
    return np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def ascii_lower(texts: pa.Array) -> RaggedArray:
    return RaggedArray.of_bytes(pc.ascii_lower(texts))


def lower_code_points(texts: pa.Array) -> RaggedArray:
    return RaggedArray.of_code_points(pc.utf8_lower(texts))


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words.

    `starts` has one row per text, holding its word offsets into the flattened `text`. `spellings` has one row per word.
    """

    text: RaggedArray
    starts: RaggedArray
    spellings: RaggedArray

    @classmethod
    def of(cls, text: RaggedArray, alphabet: np.ndarray) -> Words:
        """Split each text into maximal runs of the symbols marked in the `alphabet` lookup table."""
        return cls._of_runs(text, alphabet.take(text.values))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Extract lowercased runs of Unicode letters and their combining marks. Offsets are in characters."""
        text = lower_code_points(texts)
        in_word = letters().take(text.values)
        non_letters = np.unique(
            text.values[~in_word & (text.values >= _FIRST_COMBINING_MARK)]
        ).tolist()
        if marks := [
            code_point
            for code_point in non_letters
            if unicodedata.category(chr(code_point)).startswith("M")
        ]:
            is_attached = np.isin(text.values, marks) & (text.places > 0)
            in_word = in_word[
                np.maximum.accumulate(np.arange(len(in_word)) * ~is_attached)
            ]
        return cls._of_runs(text, in_word)

    @classmethod
    def _of_runs(cls, text: RaggedArray, in_word: np.ndarray) -> Words:
        starts, stops = runs(text.holding(in_word))
        return cls(
            text,
            starts,
            RaggedArray.of_lengths(
                text.values.compress(in_word), stops - starts.values
            ),
        )

    def extents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and stop offsets, relative to its own text."""
        starts = self.starts.values - self.text.offsets[self.starts.rows]
        return starts, starts + self.spellings.lengths

    def numbered(self) -> tuple[RaggedArray, RaggedArray]:
        """Dictionary-encode the words, returning each text's word ids and the vocabulary."""
        word_ids, vocabulary = self.spellings.distinct_rows()
        return self.starts.holding(word_ids), vocabulary

    def hashed(self) -> RaggedArray:
        """Return each text's word hashes. Unlike word ids, these are consistent across tasks."""
        word_ids, vocabulary = self.numbered()
        return word_ids.holding(row_hashes(vocabulary)[word_ids.values])


def runs(mask: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the starts (grouped by row) and stops of the runs of true values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask.values) + 1, bool)
    continues_run[1:-1] = mask.values[1:] & mask.values[:-1]
    continues_run[mask.offsets] = False
    starts = np.flatnonzero(mask.values & ~continues_run[:-1])
    return (
        RaggedArray(starts, np.searchsorted(starts, mask.offsets)),
        np.flatnonzero(mask.values & ~continues_run[1:]) + 1,
    )


def span_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span."""
    order = np.argsort(starts)
    max_stops = np.maximum.accumulate(stops[order])
    boundaries = np.column_stack(
        [np.maximum(starts[order], np.append(0, max_stops)[:-1]), max_stops]
    ).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def span_lists_to_mask(span_lists: pa.Array, rows: RaggedArray) -> np.ndarray:
    """Mark the values of `rows` covered by their row's (`start`, `stop`) spans. Null lists are treated as empty."""
    spans = span_lists.flatten()
    row_offsets = np.repeat(
        rows.offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return span_mask(
        len(rows.values),
        row_offsets + spans.field("start").to_numpy(),
        row_offsets + spans.field("stop").to_numpy(),
    )


def mask_to_span_lists(mask: RaggedArray) -> pa.ListArray:
    """Convert each row's runs of true values to a list of (`start`, `stop`) spans."""
    starts, stops = runs(mask)
    row_offsets = mask.offsets[starts.rows]
    return starts.as_lists(start=starts.values - row_offsets, stop=stops - row_offsets)


@dataclass(frozen=True)
class HashSet:
    """Distinct 64-bit hashes in ascending order. A bitmap prefilter skips the binary search for most misses."""

    hashes: np.ndarray

    @cached_property
    def _bitmap(self) -> np.ndarray:
        bitmap = np.zeros(2 ** (len(self.hashes).bit_length() + 3), bool)
        bitmap[self.hashes.view(np.int64) & len(bitmap) - 1] = True
        return bitmap

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` found in the set, and their positions in the set."""
        candidates = np.flatnonzero(
            self._bitmap[hashes.view(np.int64) & len(self._bitmap) - 1]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]


def symbol_hashes(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each symbol with its position. Summing the results gives a hash of the sequence."""
    return random_bits(positions << 32 | symbols)


def row_hashes(rows: RaggedArray) -> np.ndarray:
    return rows.reduce(np.add, symbol_hashes(rows.values, rows.places), np.uint64)


def window_hashes(
    values: np.ndarray, width: int, dtype: type = np.uint64
) -> np.ndarray:
    """Hash every sliding window of `width` values. Each step merges two windows into one up to twice as wide.

    A 32-bit `dtype` is much cheaper, and sufficient when a collision only produces an extra candidate.
    """
    hashes = values.astype(dtype)
    current_width = 1
    modulus = np.iinfo(dtype).max + 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            hashes[:-step] * dtype(pow(_HASH_MULTIPLIER, current_width, modulus))
            + hashes[step:]
        )
        current_width += step
    if dtype is np.uint64:
        return random_bits(hashes, width)
    hashes = (hashes ^ hashes >> 16) * dtype(_HASH_MULTIPLIER % modulus)
    return hashes ^ hashes >> 15


def shingle_hashes(
    rows: RaggedArray, width: int, dtype: type = np.uint64
) -> RaggedArray:
    """Hash each row's shingles of `width` values. A non-empty row shorter than `width` yields one shingle."""
    values, is_valid, counts = _pad_short_rows(
        rows, width, np.iinfo(rows.values.dtype).max
    )
    return RaggedArray.of_lengths(window_hashes(values, width, dtype)[is_valid], counts)


def shingle_ids(rows: RaggedArray, width: int) -> RaggedArray:
    """Assign zero-based ids to shingles of small values. Like `shingle_hashes`, but collision-free.

    Each shingle is encoded as the digits of an integer, which is replaced by its dense rank before it can overflow.
    """
    base = int(rows.values.max(initial=0)) + 2
    values, is_valid, counts = _pad_short_rows(rows, width, base - 1)
    codes = np.zeros(len(is_valid), np.int64)
    upper_bound = 1
    for offset in range(width):
        if upper_bound * base > 2**63:
            codes, upper_bound = _dense_ranks(codes), len(codes)
        codes *= base
        codes += values[offset : offset + len(is_valid)]
        upper_bound *= base
    return RaggedArray.of_lengths(_dense_ranks(codes[is_valid]), counts)


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _pad_short_rows(
    rows: RaggedArray, width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the values with short rows padded, a mask of windows that fit within a row, and per-row window counts."""
    is_nonempty = rows.lengths > 0
    lengths = np.maximum(rows.lengths, width) * is_nonempty
    pad_positions = np.append(
        np.repeat(rows.offsets[1:], lengths - rows.lengths), [len(rows.values)] * width
    )
    values = np.insert(rows.values, pad_positions, pad_value)
    is_valid = np.ones(len(values) - width + 1, bool)
    is_valid[np.cumsum(lengths)[is_nonempty, None] - np.arange(1, width)] = False
    is_valid[-1] = False
    return values, is_valid, (lengths - width + 1) * is_nonempty
