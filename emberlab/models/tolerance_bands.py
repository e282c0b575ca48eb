"""Linear regression with a fitted tolerance band: the nu-SVR of Schölkopf, Smola, Williamson and Bartlett.

Each row's loss is non-differentiable at both edges of the band, and the minimum lies on many of these points. The loss
is therefore smoothed and minimised by Newton's method while the smoothing decays, using the duality gap to test for
convergence. Each pass aggregates statistics whose size depends only on the model, and all bands in a grid share the passes.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.models.least_squares import LinearFunction, Moments
from emberlab.models.training import Block, ConvergenceWarning, TrainingRows

_STEP_LENGTHS = np.append(0.0, 2.0 ** -np.arange(-1, 16))
_SMOOTHING_DECAY = 0.1


@dataclass(frozen=True)
class ToleranceBand:
    function: LinearFunction
    half_width: float


def fit_tolerance_bands(
    df: DataFrame,
    key_cols: Sequence[str],
    num_features: int,
    nu_values: Sequence[float],
    c: float = 1.0,
    tolerance: float = 1e-5,
    max_steps: int = 200,
) -> list[ToleranceBand]:
    """Fit one band on `features` for each nu, such that about that fraction of the `label` values falls outside it.

    Minimises half the squared norm of the weights plus `c` times the sum over the rows of nu * half_width +
    max(0, |error| - half_width), to within the relative `tolerance`. Returns all-zero bands for empty input.
    """
    if c <= 0 or not all(0 < nu < 1 for nu in nu_values):
        raise ValueError(
            "the weight of the loss must be positive, and a share lie strictly between 0 and 1"
        )
    with TrainingRows(
        df, key_cols, {"features": "features", "label": F.col("label").cast("double")}
    ) as training:
        if not training.count:
            return [
                ToleranceBand(LinearFunction(np.zeros(num_features), 0.0), 0.0)
                for _ in nu_values
            ]
        (moments,) = training.total(_block_moments, size=(num_features + 2) ** 2)
        active_states = states = [_BandState(nu, c, moments) for nu in nu_values]
        for _ in range(max_steps):
            points = [(state.point, state.rounding) for state in active_states]
            band_stats = zip(
                *training.total(
                    _loss_and_derivatives,
                    points,
                    size=len(points) * (num_features + 3) ** 2,
                ),
                strict=True,
            )
            active_states = [
                state
                for state, stats in zip(active_states, band_stats, strict=True)
                if state.aim(*stats, tolerance)
            ]
            if not active_states:
                break
            lines = [
                (state.point, state.direction, state.rounding)
                for state in active_states
            ]
            band_losses = training.total(
                _line_search_losses, lines, size=len(lines) * len(_STEP_LENGTHS)
            )
            for state, losses in zip(active_states, band_losses, strict=True):
                state.move(losses)
        else:
            warnings.warn(
                ConvergenceWarning(
                    f"{len(active_states)} bands needed over {max_steps} steps"
                ),
                stacklevel=2,
            )
    return [state.band() for state in states]


class _BandState:
    """Optimiser state for one band: `point` (weights, intercept, half width) and the smoothing parameter `rounding`."""

    def __init__(self, nu: float, c: float, moments: Moments):
        initial_fit = moments.ridge(max(moments.rmse(moments.baseline()), 1.0) / c)
        self.c = c
        self.rounding = moments.rmse(initial_fit) + 1e-9
        self.point = np.append(
            initial_fit.weights, [initial_fit.intercept, self.rounding]
        )
        self.direction = np.zeros_like(self.point)
        self._penalised = np.append(np.ones(len(initial_fit.weights)), [0.0, 0.0])
        self._price = np.append(
            np.zeros(len(initial_fit.weights) + 1), c * nu * moments.count
        )
        self._noise = 1e-12 * c * moments.count * (1 + abs(moments.mean[-1]))

    def aim(
        self,
        loss: float,
        duality_gap: float,
        loss_gradient: np.ndarray,
        loss_hessian: np.ndarray,
        tolerance: float,
    ) -> bool:
        """Compute the next Newton direction. Return False if the fit has converged."""
        gradient = self.c * loss_gradient + self._penalised * self.point + self._price
        self.direction = -np.linalg.lstsq(
            self.c * loss_hessian + np.diag(self._penalised), gradient
        )[0]
        expected_decrease = -gradient @ self.direction
        if (
            self.c * duality_gap + expected_decrease
            <= tolerance * self._objective(self.point, loss) + self._noise
        ):
            return False
        if expected_decrease <= self.c * duality_gap:
            self.rounding *= _SMOOTHING_DECAY
        return True

    def move(self, losses: np.ndarray) -> None:
        points = self.point + _STEP_LENGTHS[:, None] * self.direction
        self.point = points[self._objective(points, losses).argmin()]

    def band(self) -> ToleranceBand:
        return ToleranceBand(
            LinearFunction(self.point[:-2], self.point[-2]),
            max(float(self.point[-1]), 0.0),
        )

    def _objective(self, points: np.ndarray, losses: np.ndarray | float) -> np.ndarray:
        return points**2 @ self._penalised / 2 + points @ self._price + self.c * losses


def _block_moments(block: Block, _) -> list[Moments]:
    return [Moments.of(np.column_stack([block["features"], block["label"]]))]


def _band_violations(
    block: Block, point: np.ndarray, labels: np.ndarray | float
) -> np.ndarray:
    """Return each row's signed distance below and above the band, with shape (2, rows)."""
    errors = block["features"] @ point[:-2] + point[-2] - labels
    return np.array([errors, -errors]) - point[-1]


def _loss_and_derivatives(
    block: Block, points: list[tuple[np.ndarray, float]]
) -> list[np.ndarray]:
    """Return the block's exact loss and duality gap contribution, and the gradient and Hessian of its smoothed loss."""
    design_matrix = np.column_stack([block["features"], np.ones(len(block["label"]))])
    stats = []
    for point, smoothing in points:
        violations = _band_violations(block, point, block["label"])
        smoothed_abs = np.hypot(violations, smoothing)
        first_deriv = (1 + violations / smoothed_abs) / 2
        second_deriv = smoothing**2 / smoothed_abs**3 / 2
        loss = np.maximum(violations, 0).sum()
        weighted_design = design_matrix * np.sqrt(second_deriv.sum(axis=0))[:, None]
        cross_terms = (second_deriv[1] - second_deriv[0]) @ design_matrix
        hessian = np.block(
            [
                [weighted_design.T @ weighted_design, cross_terms[:, None]],
                [cross_terms, second_deriv.sum()],
            ]
        )
        gradient = np.append(
            (first_deriv[0] - first_deriv[1]) @ design_matrix, -first_deriv.sum()
        )
        stats.append((loss, loss - (first_deriv * violations).sum(), gradient, hessian))
    return [np.array(values) for values in zip(*stats, strict=True)]


def _line_search_losses(
    block: Block, lines: list[tuple[np.ndarray, np.ndarray, float]]
) -> list[np.ndarray]:
    """Evaluate the smoothed loss at all step lengths, so that a line search takes a single pass."""
    losses = []
    for point, direction, smoothing in lines:
        initial_violations = _band_violations(block, point, block["label"])
        delta = _band_violations(block, direction, 0.0)
        violations = initial_violations.ravel() + _STEP_LENGTHS[:, None] * delta.ravel()
        losses.append(
            (violations + np.sqrt(violations**2 + smoothing**2)).sum(axis=1) / 2
        )
    return losses
