"""Tail probabilities for significance tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from emberlab.functions.batches import arrow_batch_udf, to_numpy
from emberlab.functions.expressions import ColumnLike


def student_t_two_sided(t_value: ColumnLike, degrees_of_freedom: ColumnLike) -> Column:
    """Return the two-sided p-value under Student's t-distribution, or null if either argument is null."""

    def two_sided(t_array: pa.Array, dof_array: pa.Array) -> pa.Array:
        abs_t = np.abs(to_numpy(t_array))
        dof = to_numpy(dof_array)
        p_values = _tail_integral(abs_t, dof) / _tail_integral(0 * abs_t, dof)
        return pa.array(p_values, from_pandas=True)

    return arrow_batch_udf(two_sided, "double")(t_value, degrees_of_freedom)


def _tail_integral(lower_bound: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Integrate the unnormalized t density from `lower_bound` to infinity using double-exponential quadrature."""
    grid = np.linspace(-4, 4, 513)
    offsets = np.exp(np.pi / 2 * np.sinh(grid))
    points = lower_bound[:, None] + offsets
    dof = dof[:, None]
    return np.exp(-(dof + 1) / 2 * np.log1p(points**2 / dof)) @ (
        offsets * np.cosh(grid)
    )
