"""Task-local ragged arrays that store batches of texts, words or shingles as a flat NumPy array with row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk, sized so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`. Offsets span 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of bytes from a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
                offsets[0] : offsets[-1]
            ],
            offsets - offsets[0],
        )

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        """Build rows of Unicode code points from valid, non-null UTF-8 strings."""
        utf32_bytes = str(cls.of_bytes(texts).values, "utf-8").encode("utf-32-le")
        return cls.of_lengths(
            np.frombuffer(utf32_bytes, np.uint32), pc.utf8_length(texts).to_numpy()
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build rows from numeric Arrow lists, treating null lists as empty."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray, dtype: type) -> np.ndarray:
        """Reduce `values` per row with `ufunc`, returning 0 for empty rows."""
        result = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        result[non_empty] = ufunc.reduceat(
            values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def sums(self, values: np.ndarray) -> np.ndarray:
        return self.reduce(
            np.add, values, np.float64 if values.dtype.kind == "f" else np.int64
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.lengths[rows]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def as_sets(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in np.flatnonzero(self.lengths > 1):
            sorted_rows[row].sort()
        is_first = is_run_start(sorted_rows.values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_rows.where(is_first)

    def as_binaries(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def as_lists(self, **fields: np.ndarray | pa.Array) -> pa.ListArray:
        """Convert the rows to Arrow lists of values, or to lists of structs if `fields` are given."""
        values = (
            pa.StructArray.from_arrays(list(fields.values()), list(fields))
            if fields
            else pa.array(self.values)
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def distinct_rows(self) -> tuple[np.ndarray, RaggedArray]:
        """Dictionary-encode the rows by content, returning each row's dictionary index and the distinct rows."""
        encoded = self.as_binaries().dictionary_encode()
        dictionary = RaggedArray.of_bytes(encoded.dictionary)
        distinct = RaggedArray(
            dictionary.values.view(self.values.dtype),
            dictionary.offsets // self.values.itemsize,
        )
        return encoded.indices.to_numpy(), distinct


def ragged_from_matrix(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(
        np.ascontiguousarray(matrix).ravel(),
        np.arange(len(matrix) + 1) * matrix.shape[1],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    stops = np.cumsum(lengths)
    return np.repeat(starts + lengths - stops, lengths) + np.arange(
        stops[-1] if len(stops) else 0
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first entry and wherever any column differs from its previous value."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return mask


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`; an oversized entry gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), limit)
