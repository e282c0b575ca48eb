"""Random projection. Each task generates the matrix rows it needs from the seed, so the matrix is never stored or broadcast."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from emberlab.functions.batches import SparseRows, from_matrix, arrow_batch_udf
from emberlab.functions.expressions import ColumnLike
from emberlab.functions.randomness import DEFAULT_SEED, uniform_draws


def random_projection(
    vector: ColumnLike, dimensions: int, seed: int = DEFAULT_SEED
) -> Column:
    """Multiply a sparse vector by a Gaussian random matrix with standard deviation 1 / `dimensions`."""

    def project_at_random(vectors: pa.Array) -> pa.Array:
        sparse_rows = SparseRows.of(vectors)
        columns = np.unique(sparse_rows.indices)
        return from_matrix(
            sparse_rows.among(columns).times(gaussian_rows(columns, dimensions, seed))
        )

    return arrow_batch_udf(project_at_random, "array<double>")(vector)


def gaussian_rows(
    indices: np.ndarray, dimensions: int, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Generate the given rows of the projection matrix using the Box-Muller transform."""
    row_keys = (uniform_draws(indices, seed) * 2.0**53).astype(np.int64)
    keys = row_keys[:, None] + np.arange(dimensions)
    radius = np.sqrt(-2 * np.log1p(-uniform_draws(keys, 0)))
    return radius * np.cos(2 * np.pi * uniform_draws(keys, 1)) / dimensions
