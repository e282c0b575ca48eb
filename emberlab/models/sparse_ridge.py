"""Ridge regression on high-dimensional sparse data using the preconditioned conjugate gradient method.

The full Gram matrix is never materialised: each pass multiplies a vector by the design matrix and its transpose.
Centring would densify the data, so it is applied to that product instead. The most frequent features co-occur the most
and would slow convergence, so their small Gram matrix is computed once and inverted as the preconditioner.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.models.least_squares import LinearFunction
from emberlab.models.training import Block, ConvergenceWarning, TrainingRows
from emberlab.operators.partitioning import fits_broadcast

_PRECONDITIONER_COLUMNS = 512


@dataclass(frozen=True)
class RidgeFit:
    """The fitted model, its training RMSE, and the RMSE of a baseline that predicts the mean label."""

    function: LinearFunction
    rmse: float
    baseline_rmse: float
    passes: int


def fit_sparse_ridge(
    df: DataFrame,
    key_cols: Sequence[str],
    width: int,
    reg_param: float,
    tolerance: float = 1e-5,
    max_iter: int = 2000,
) -> RidgeFit:
    """Fit `label` on the sparse `vector`, minimising squared error plus `reg_param` times the sum of squared weights.

    The intercept is not regularised. Iteration stops once the residual guarantees that every weight and the intercept
    are within `tolerance` of the exact solution. A vector of `width` doubles must fit within the broadcast limit.
    """
    if reg_param <= 0:
        raise ValueError(
            "without a positive penalty, rare and collinear columns have no definite weights"
        )
    if width > _PRECONDITIONER_COLUMNS**2 and not fits_broadcast(df, 8 * width):
        raise ValueError(
            f"{width} columns need spark.emberlab.broadcastBytes of {8 * width} or more"
        )
    columns = {"vector": "vector", "label": F.col("label").cast("double")}
    with TrainingRows(
        df, key_cols, columns, least_rows_per_task=2000 + width // 2
    ) as train_data:
        if not (num_rows := train_data.count):
            return RidgeFit(LinearFunction(np.zeros(width), 0.0), np.nan, np.nan, 0)
        sum_x, sum_xx, sum_xy, sum_y = train_data.total(
            _column_sums, width, size=3 * width
        )
        means = sum_x / num_rows
        mean_label = sum_y / num_rows

        def matvec(direction: np.ndarray) -> np.ndarray:
            (product,) = train_data.total(
                _centred_product, (direction, means @ direction), size=width
            )
            return product + reg_param * direction

        # The matrix's smallest eigenvalue is at least `reg_param`, so the residual norm bounds the solution error.
        residual_tol = tolerance * reg_param / max(1.0, np.linalg.norm(means))
        precondition = _build_preconditioner(train_data, means, sum_xx, reg_param)
        weights, num_iter = _solve_conjugate_gradient(
            matvec, precondition, sum_xy - mean_label * sum_x, residual_tol, max_iter
        )
        model = LinearFunction(weights, mean_label - means @ weights)
        baseline = LinearFunction(0 * means, mean_label)
        rmses = np.sqrt(
            np.array(train_data.total(_squared_errors, (model, baseline), size=2))
            / num_rows
        )
    return RidgeFit(model, *rmses.tolist(), num_iter)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    residual_tol: float,
    max_iter: int,
) -> tuple[np.ndarray, int]:
    """Run preconditioned conjugate gradient (Hestenes and Stiefel) and return the solution and iteration count."""
    solution = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    residual = rhs
    rho = 1.0
    for iteration in range(max_iter):
        if np.linalg.norm(residual) <= residual_tol:
            return solution, iteration
        preconditioned_residual = precondition(residual)
        prev_rho = rho
        rho = residual @ preconditioned_residual
        direction = preconditioned_residual + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
    warnings.warn(
        ConvergenceWarning(f"a ridge regression needed over {max_iter} passes"),
        stacklevel=3,
    )
    return solution, max_iter


def _build_preconditioner(
    train_data: TrainingRows, means: np.ndarray, sum_xx: np.ndarray, reg_param: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a preconditioner with a dense block for the highest-variance features and a diagonal for the rest."""
    diagonal = np.maximum(sum_xx - train_data.count * means**2, 0.0) + reg_param
    top = np.sort(np.argsort(-diagonal, kind="stable")[:_PRECONDITIONER_COLUMNS])
    (gram,) = train_data.total_by_task(_partial_gram_matrix, top, size=len(top) ** 2)
    inverse = np.linalg.inv(
        gram
        - train_data.count * np.outer(means[top], means[top])
        + reg_param * np.eye(len(top))
    )

    def precondition(residual: np.ndarray) -> np.ndarray:
        preconditioned_residual = residual / diagonal
        preconditioned_residual[top] = inverse @ residual[top]
        return preconditioned_residual

    return precondition


def _column_sums(block: Block, width: int) -> list:
    row_idx, col_idx, values = block["vector"].cells()
    sums = [
        np.bincount(col_idx, terms, width)
        for terms in (values, values**2, values * block["label"][row_idx])
    ]
    return [*sums, block["label"].sum()]


def _partial_gram_matrix(
    blocks: Iterable[Block], chosen: np.ndarray
) -> list[np.ndarray]:
    gram = np.zeros((len(chosen), len(chosen)))
    for col_idx, tile in (
        tile for block in blocks for tile in block["vector"].only(chosen).tiles(256)
    ):
        gram[np.ix_(col_idx, col_idx)] += tile.T @ tile
    return [gram]


def _centred_product(block: Block, sent: tuple[np.ndarray, float]) -> list[np.ndarray]:
    """Compute one block's contribution to the centred Gram matrix-vector product.

    The centred projections sum to zero over all rows, so the transpose does not need to be centred.
    """
    (row_idx, col_idx, values), (direction, mean_projection) = (
        block["vector"].cells(),
        sent,
    )
    projections = block["vector"].dot(direction) - mean_projection
    return [np.bincount(col_idx, values * projections[row_idx], len(direction))]


def _squared_errors(block: Block, models: Sequence[LinearFunction]) -> list[float]:
    return [
        (
            (block["vector"].dot(model.weights) + model.intercept - block["label"]) ** 2
        ).sum()
        for model in models
    ]
