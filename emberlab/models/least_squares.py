"""Least squares, ridge, lasso and PCA computed in a single pass over the data.

Means and covariances are sufficient statistics for all of these models and for their errors on held-out data.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import SparseRows, arrow_batch_udf
from emberlab.functions.expressions import ColumnLike, constant_array
from emberlab.functions.vectors import dot
from emberlab.models.scaling import MIN_STDDEV
from emberlab.models.training import Block, ConvergenceWarning, aggregate_single_pass

# Directions with less than this fraction of the largest variance are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFunction:
    weights: np.ndarray
    intercept: float

    def __call__(self, features: ColumnLike) -> Column:
        return dot(features, constant_array(self.weights)) + float(self.intercept)

    def of_sparse(self, vector: ColumnLike) -> Column:
        def weighted_sum(vectors: pa.Array) -> pa.Array:
            return pa.array(
                SparseRows.of(vectors).times(self.weights[:, None])[:, 0]
                + self.intercept
            )

        return arrow_batch_udf(weighted_sum, "double")(vector)


@dataclass(frozen=True)
class Moments:
    """Count, mean and centred scatter matrix of a set of rows. The label is the last coordinate."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        mean = matrix.sum(axis=0) / max(len(matrix), 1)
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred)

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        count = self.count + other.count
        fraction = other.count / max(count, 1)
        delta = other.mean - self.mean
        between_scatter = self.count * fraction * np.outer(delta, delta)
        return Moments(
            count,
            self.mean + fraction * delta,
            self.scatter + other.scatter + between_scatter,
        )

    def projected(self, directions: np.ndarray) -> Moments:
        """Return the moments after multiplying the features by `directions`."""
        projection = np.pad(directions, ((0, 1), (0, 1)))
        projection[-1, -1] = 1.0
        return Moments(
            self.count, self.mean @ projection, projection.T @ self.scatter @ projection
        )

    def standardisation(self) -> np.ndarray:
        """Return the diagonal matrix that scales features to unit variance, leaving near-constant ones unscaled."""
        stddev = np.sqrt(np.diag(self.scatter)[:-1] / max(self.count - 1, 1))
        return np.diag(1 / np.where(stddev >= MIN_STDDEV, stddev, 1.0))

    def baseline(self) -> LinearFunction:
        """Return a model that always predicts the mean label."""
        return self._through_mean(np.zeros(len(self.mean) - 1))

    def ridge(self, reg_param: float = 0.0) -> LinearFunction:
        """Minimise squared error plus `reg_param` times the squared L2 norm of the weights; 0 gives least squares."""
        gram = self.scatter[:-1, :-1] + reg_param * np.eye(len(self.mean) - 1)
        return self._through_mean(
            np.linalg.pinv(gram, _COLLINEARITY_TOLERANCE, hermitian=True)
            @ self.scatter[:-1, -1]
        )

    def lasso(self, reg_params: Sequence[float]) -> list[LinearFunction]:
        """For each value in `reg_params`, minimise squared error plus that value times the L1 norm of the weights."""
        initial = np.zeros((len(reg_params), len(self.mean) - 1))
        penalties = initial + np.array(reg_params)[:, None] / 2
        weights = minimise_with_l1(
            self.scatter[None, :-1, :-1],
            -self.scatter[None, :-1, -1],
            penalties,
            initial,
        )
        return [self._through_mean(row) for row in weights]

    def rmse(self, model: LinearFunction) -> float:
        """Return the root mean squared error of `model` on these rows, or NaN if there are none."""
        residual_weights = np.append(model.weights, -1.0)
        if not self.count:
            return float("nan")
        residual_variance = (
            max(residual_weights @ self.scatter @ residual_weights, 0.0) / self.count
        )
        return float(
            np.sqrt(
                residual_variance
                + (residual_weights @ self.mean + model.intercept) ** 2
            )
        )

    def principal_components(self) -> PrincipalComponents:
        """Return the eigendecomposition of the features' sample covariance matrix."""
        return PrincipalComponents.of(self.scatter[:-1, :-1] / max(self.count - 1, 1))

    def singular_directions(self) -> PrincipalComponents:
        """Return the right singular vectors of the uncentred features, with squared singular values divided by n."""
        mean = self.mean[:-1]
        return PrincipalComponents.of(
            self.scatter[:-1, :-1] / max(self.count, 1) + np.outer(mean, mean)
        )

    def _through_mean(self, weights: np.ndarray) -> LinearFunction:
        return LinearFunction(weights, self.mean[-1] - self.mean[:-1] @ weights)


@dataclass(frozen=True)
class PrincipalComponents:
    """Orthonormal `directions`, one per column, sorted by descending variance."""

    variances: np.ndarray
    directions: np.ndarray

    @classmethod
    def of(cls, covariance: np.ndarray) -> PrincipalComponents:
        variances, directions = np.linalg.eigh(covariance)
        return cls(np.maximum(variances[::-1], 0.0), directions[:, ::-1])

    def cumulative_shares(self) -> np.ndarray:
        return np.cumsum(self.variances) / (self.variances.sum() or 1.0)

    def count_reaching(self, variance_ratio: float) -> int:
        """Return the number of components needed to explain `variance_ratio` of the variance, or 0 if there is none."""
        if not self.variances.any():
            return 0
        return min(
            int(np.searchsorted(self.cumulative_shares(), variance_ratio)) + 1,
            len(self.variances),
        )


def compute_moments(
    df: DataFrame,
    features: ColumnLike,
    label: ColumnLike,
    num_features: int,
    subsets: Sequence[Column],
) -> list[Moments]:
    """Compute the moments of each subset of `df` in a single pass."""

    def compute_block_moments(block: Block) -> list[Moments]:
        matrix = np.column_stack([block["features"], block["label"]])
        return [Moments.of(matrix[mask]) for mask in block["subsets"].T]

    columns = {"features": features, "label": label, "subsets": F.array(*subsets)}
    moments = aggregate_single_pass(
        df, columns, compute_block_moments, size=len(subsets) * (num_features + 2) ** 2
    )
    return moments or [Moments.of(np.zeros((0, num_features + 1)))] * len(subsets)


def minimise_with_l1(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    penalties: np.ndarray,
    initial: np.ndarray,
    max_steps: int = 20_000,
) -> np.ndarray:
    """Minimise `w @ hessian @ w / 2 + linear_term @ w + penalties @ abs(w)` for a batch of problems.

    Uses accelerated proximal gradient (Beck and Teboulle's FISTA) with diagonal scaling and adaptive restart.
    """
    diagonal = np.einsum("mii->mi", hessian)
    diagonal = np.maximum(
        diagonal,
        _COLLINEARITY_TOLERANCE * diagonal.max(axis=1, keepdims=True)
        + np.finfo(float).eps,
    )
    scaled_hessian = hessian / np.sqrt(diagonal[:, :, None] * diagonal[:, None, :])
    step_size = 1 / (
        np.maximum(np.linalg.eigvalsh(scaled_hessian)[:, -1:], 1.0) * diagonal
    )
    weights = initial
    lookahead = initial
    steps_since_restart = np.zeros((len(initial), 1))
    for _ in range(max_steps):
        target = lookahead - step_size * (
            (hessian @ lookahead[:, :, None])[:, :, 0] + linear_term
        )
        previous = weights
        weights = np.sign(target) * np.maximum(
            np.abs(target) - step_size * penalties, 0.0
        )
        if np.all(
            np.abs(weights - lookahead).max(axis=1)
            <= 1e-7 * np.abs(weights).max(axis=1)
        ):
            break
        should_restart = ((lookahead - weights) * (weights - previous) / step_size).sum(
            axis=1, keepdims=True
        ) > 0
        steps_since_restart = np.where(should_restart, 0, steps_since_restart + 1)
        lookahead = weights + steps_since_restart / (steps_since_restart + 3) * (
            weights - previous
        )
    else:
        warnings.warn(
            ConvergenceWarning(
                f"an L1 problem was still moving after {max_steps} steps"
            ),
            stacklevel=2,
        )
    return weights
