"""Arithmetic on dense vectors (`array<double>`) and sparse vectors (`map<bigint,double>`)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberlab.functions.batches import from_matrix, arrow_batch_udf, to_matrix
from emberlab.functions.expressions import ColumnLike, column, let

SPARSE_VECTOR = "map<bigint,double>"


def array_sum(values: ColumnLike) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def dot(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the dot product, or null if the vector lengths differ."""
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))


def unrolled_dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two fixed-length columns, unrolled so that Spark can use codegen."""

    def build_sum_sql(start: int, stop: int) -> str:
        if stop - start == 1:
            return f"`{left}`[{start}] * `{right}`[{start}]"
        middle = (start + stop) // 2
        return f"({build_sum_sql(start, middle)} + {build_sum_sql(middle, stop)})"

    return F.expr(build_sum_sql(0, length)) if length else F.lit(0.0)


def squared_distance(left: ColumnLike, right: ColumnLike) -> Column:
    return array_sum(F.zip_with(left, right, lambda x, y: (x - y) * (x - y)))


def l2_normalize(vector: str) -> Column:
    """Scale the vector to unit L2 norm. A zero vector is returned unchanged."""
    return _with_l2_norm(
        vector, lambda norm: F.transform(vector, lambda value: value / norm), vector
    )


def multiply_by_matrix(
    vector: ColumnLike, matrix: np.ndarray, origin: np.ndarray | float = 0.0
) -> Column:
    """Compute `(vector - origin) @ matrix` for a small constant matrix."""

    def multiply(vectors: pa.Array) -> pa.Array:
        return from_matrix((to_matrix(vectors) - origin) @ matrix)

    return arrow_batch_udf(multiply, "array<double>")(vector)


def euclidean_distances(vector: ColumnLike, points: np.ndarray) -> Column:
    """Return the Euclidean distance to each point in a small constant set."""

    def compute_distances(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        distances = np.zeros((len(matrix), len(points)))
        for i, point in enumerate(points):
            distances[:, i] = np.linalg.norm(matrix - point, axis=1)
        return from_matrix(distances)

    return arrow_batch_udf(compute_distances, "array<double>")(vector)


def reshape(vector: ColumnLike, width: int) -> Column:
    """Reshape a vector into a row-major matrix; the inverse of `flatten`.

    The query fails if the vector length is not a multiple of `width`.
    """
    if width < 1:
        raise ValueError(f"a row holds one element at least, not {width}")

    def split_into_rows(values: Column) -> Column:
        placeholders = F.slice(values, 1, (F.size(values) / width).cast("int"))
        rows = F.transform(
            placeholders, lambda _, i: F.slice(values, i * width + 1, width)
        )
        return F.when(
            F.array_size(values) % width != 0,
            F.raise_error(f"no whole rows of {width}"),
        ).otherwise(rows)

    return let(vector, split_into_rows)


def transpose(matrix: ColumnLike) -> Column:
    """Transpose an array of rows, padding shorter rows with nulls."""

    def extract_columns(rows: Column) -> Column:
        placeholders = F.array_repeat(
            F.lit(0), F.coalesce(F.array_max(F.transform(rows, F.array_size)), F.lit(0))
        )
        columns = F.transform(
            placeholders, lambda _, i: F.transform(rows, lambda row: F.get(row, i))
        )
        return F.when(rows.isNotNull(), columns)

    return let(matrix, extract_columns)


def is_zero(vector: ColumnLike) -> Column:
    return ~F.exists(vector, lambda value: value != 0)


def fill_nulls(vector: ColumnLike) -> Column:
    return F.transform(vector, lambda value: F.coalesce(value, F.lit(0.0)))


def one_hot(index: ColumnLike, size: int) -> Column:
    """Return a dense vector that is 1 at `index` and 0 elsewhere."""
    return F.transform(
        F.array_repeat(F.lit(0), size), lambda _, i: (i == column(index)).cast("double")
    )


def collect_sparse(index: ColumnLike, value: ColumnLike) -> Column:
    """Aggregate the entries of one matrix row into a sparse vector sorted by index, skipping null values."""
    entry = F.when(
        column(value).isNotNull(), F.struct(column(index).cast("long"), column(value))
    )
    return F.map_from_entries(F.sort_array(F.collect_list(entry)))


def indicator_vector(indices: ColumnLike) -> Column:
    """Return a sparse vector that is 1 at the given indices, which must be distinct."""
    return F.map_from_arrays(
        column(indices).cast("array<long>"), F.array_repeat(F.lit(1.0), F.size(indices))
    )


def sparse_or_empty(vector: ColumnLike) -> Column:
    return F.coalesce(column(vector), F.create_map().cast(SPARSE_VECTOR))


def sparse_l2_normalize(vector: str) -> Column:
    def scale(norm: Column) -> Column:
        return F.transform_values(vector, lambda _, value: value / norm)

    return _with_l2_norm(F.map_values(vector), scale, vector)


def sparse_dot(smaller: ColumnLike, larger: ColumnLike) -> Column:
    """Return the dot product of two sparse vectors by looking up each entry of `smaller` in `larger`."""
    return F.aggregate(
        F.map_entries(smaller),
        F.lit(0.0),
        lambda total, entry: total
        + entry["value"]
        * F.coalesce(F.try_element_at(larger, entry["key"]), F.lit(0.0)),
    )


def _with_l2_norm(
    values: ColumnLike, scale: Callable[[Column], Column], if_zero: ColumnLike
) -> Column:
    """Call `scale` with the L2 norm of `values`, or return `if_zero` for a zero norm. `hypot` avoids overflow."""

    def finish(norm: Column) -> Column:
        return F.when(norm > 0, scale(norm)).otherwise(column(if_zero))

    return F.aggregate(
        values, F.lit(0.0), lambda norm, value: F.hypot(norm, value), finish
    )
