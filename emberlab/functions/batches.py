"""Moving between the Arrow batches that Spark hands to a task and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# As Python objects, values and results take several times their size in Arrow, so only so many exist at a time.
_PYTHON_BATCH_SIZE = 256


def arrow_batch_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """A column function that maps Arrow arrays to an Arrow array of the same length."""

    def apply(*columns):
        return function(*columns)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def elementwise_udf(
    function: Callable[[Any], Any], return_type: str
) -> Callable[..., Column]:
    """A column function that applies a small Python helper to each non-null value of an Arrow batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def convert(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if value is None else function(value)
                for value in values.to_pylist()
            ],
            arrow_type,
        )

    def apply(values):
        return pa.concat_arrays(
            [
                convert(values[part])
                for part in batch_slices(max(len(values), 1), _PYTHON_BATCH_SIZE)
            ]
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row each."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = to_numpy(lists.flatten())
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))


def row_dot_products(rows: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """`rows @ directions.T` such that equal rows give equal results to the last bit, which BLAS does not."""
    return np.einsum("ij,kj->ik", rows, np.ascontiguousarray(directions))


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """From every row to every other, by one matrix product."""
    distances = rows @ (-2 * others.T)
    distances += np.einsum("ij,ij->i", rows, rows)[:, None]
    distances += np.einsum("ij,ij->i", others, others)
    return np.maximum(distances, 0.0, out=distances)


def batch_slices(count: int, size: int) -> Iterator[slice]:
    """Consecutive stretches of at most `size` out of `count` rows."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


class SparseRows(NamedTuple):
    """A column of index-to-value maps in compressed-row form."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, maps: pa.MapArray) -> SparseRows:
        return cls(to_numpy(maps.offsets), to_numpy(maps.keys), to_numpy(maps.items))

    @property
    def row_count(self) -> int:
        return len(self.offsets) - 1

    def among(self, columns: np.ndarray) -> SparseRows:
        """The same rows with each index replaced by its place in the ascending `columns`."""
        return self._replace(indices=np.searchsorted(columns, self.indices))

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, index and value of every cell."""
        own = slice(self.offsets[0], self.offsets[-1])
        return (
            np.repeat(np.arange(self.row_count), np.diff(self.offsets)),
            self.indices[own],
            self.values[own],
        )

    def only(self, columns: np.ndarray) -> SparseRows:
        """Like `among`, but without the cells of other columns."""
        kept = np.flatnonzero(np.isin(self.indices, columns))
        return SparseRows(
            np.searchsorted(kept, self.offsets), self.indices[kept], self.values[kept]
        ).among(columns)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        rows, indices, values = self.cells()
        return np.bincount(rows, values * vector[indices], self.row_count)

    def row(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        cells = slice(*self.offsets[number : number + 2])
        return self.indices[cells], self.values[cells]

    def tiles(self, height: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bands of rows as (columns that are not zero, dense matrix over just those columns)."""
        for band in batch_slices(self.row_count, height):
            bounds = self.offsets[band.start : band.stop + 1]
            rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            cells = np.flatnonzero(self.values[bounds[0] : bounds[-1]])
            columns, places = np.unique(
                self.indices[bounds[0] + cells], return_inverse=True
            )
            tile = np.zeros((len(bounds) - 1, len(columns)))
            tile[rows[cells], places] = self.values[bounds[0] + cells]
            yield columns, tile

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a dense matrix. Cells are added in order, so equal rows give equal results."""
        product = np.zeros((self.row_count, matrix.shape[1]))
        lengths = np.diff(self.offsets)
        for band in batch_slices(self.row_count, 512):
            rows = np.arange(band.start, band.stop)
            for cell in range(lengths[band].max()):
                rows = rows[lengths[rows] > cell]
                at = self.offsets[rows] + cell
                product[rows] += self.values[at, None] * matrix[self.indices[at]]
        return product
