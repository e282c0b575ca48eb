"""PCA for sparse vectors with any number of features. Centring is implicit to preserve sparsity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.vectors import multiply_by_matrix
from emberlab.models.least_squares import compute_moments
from emberlab.models.svd import fit_exact_svd
from emberlab.storage import materialize


@dataclass(frozen=True)
class SparseComponents:
    """PCA result: the components' sample `variances` in descending order, one (`index`, `loadings`) row per feature,
    and each input row's key with its centred `coordinates`.
    """

    variances: np.ndarray
    loadings: DataFrame
    coordinates: DataFrame


def fit_sparse_pca(
    df: DataFrame,
    key_cols: Sequence[str],
    num_features: int,
    num_components: int,
    min_variance: float = 1e-9,
) -> SparseComponents:
    """Compute the top principal components of the sparse `vector`, dropping any with variance below `min_variance`."""
    basis = fit_exact_svd(df, key_cols, num_features, num_components, centred=True)
    projected_df = materialize(
        basis.project(
            df.select(*key_cols, "vector"), key_cols, "vector", "coordinates"
        ).drop("vector")
    )
    (moments,) = compute_moments(
        projected_df, "coordinates", F.lit(0.0), basis.dimensions, [F.lit(True)]
    )
    components = moments.principal_components()
    rotation = components.directions[:, components.variances >= min_variance]
    return SparseComponents(
        components.variances[: rotation.shape[1]],
        basis.as_table(df.sparkSession).select(
            "index", multiply_by_matrix("entries", rotation).alias("loadings")
        ),
        projected_df.withColumn(
            "coordinates",
            multiply_by_matrix("coordinates", rotation, origin=moments.mean[:-1]),
        ),
    )
