"""Kernel classifiers with a support vector budget, so that scoring cost is independent of the training set size.

The classifier maximises the margin subject to a kernel norm of at most 1 and a mean slack of at most nu: the
slack-constrained SVM of Cotter, Shalev-Shwartz and Srebro. The hinge loss is smoothed and majorised by a tangent
quadratic, so every step stays feasible and increases the margin without a line search.

Each pass over the data also samples candidates from the rows that violate the margin. The next pass computes their
gains and adds the best one to the support set (forward selection, following Keerthi, Chapelle and DeCoste).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import arrow_batch_udf, to_matrix
from emberlab.functions.expressions import ColumnLike, constant_array
from emberlab.functions.randomness import DEFAULT_SEED, uniform_draws
from emberlab.models.kernels import Kernel
from emberlab.models.training import Block, TrainingRows

# With this sample size, the best random candidate is in the top 5% overall with 95% probability.
_NUM_CANDIDATES = 59
_FINAL_PASSES = 8
# Hinge smoothing width as a fraction of nu. Without it, a constant model is optimal when classes overlap heavily.
_LOSS_SMOOTHING = 0.5


@dataclass(frozen=True)
class SupportSet:
    """A kernel classifier defined by its support vectors (`points`) and their training row `ids`.

    A row's margin is `bias` plus the dot product of `weights` with its kernel values against `points`.
    `reached` is the margin achieved in training with a mean slack of at most nu.
    """

    ids: np.ndarray
    points: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    reached: float = 0.0

    def margin(self, kernel: Kernel, features: ColumnLike) -> Column:
        def kernel_margins(vectors: pa.Array) -> pa.Array:
            return pa.array(
                kernel(to_matrix(vectors), self.points) @ self.weights + self.bias
            )

        return arrow_batch_udf(kernel_margins, "double")(features)

    def weight(self, row_id: ColumnLike) -> Column:
        """Return the weight for `row_id`, or 0 if the row is not a support vector."""
        weights_by_id = F.map_from_arrays(
            constant_array(self.ids, "bigint"), constant_array(self.weights)
        )
        return F.coalesce(F.try_element_at(weights_by_id, row_id), F.lit(0.0))


def fit_support_sets(
    df: DataFrame,
    id_col: str,
    width: int,
    kernel: Kernel,
    model_specs: Sequence[tuple[float, Column]],
    budget: int,
    seed: int = DEFAULT_SEED,
) -> list[SupportSet]:
    """Fit one classifier with at most `budget` support vectors for each (nu, subset) in `model_specs`.

    `df` must have a `features` array of length `width`, a `label` of 0 or 1 and a unique integer `id_col`.
    All models share the same passes over the data. A single-class subset yields a margin of 0.
    """
    if budget < 1 or min(nu for nu, _ in model_specs) <= 0:
        raise ValueError("the budget and the average miss must be positive")
    subsets = F.array(*(subset for _, subset in model_specs))
    columns = {
        "id": id_col,
        "features": "features",
        "sign": 2.0 * F.col("label") - 1,
        "subsets": subsets,
    }
    states = [_SolverState(nu, width) for nu, _ in model_specs]
    with TrainingRows(
        df.where(F.array_contains(subsets, True)), [id_col], columns, seed
    ) as train_data:
        for step in range(budget + _FINAL_PASSES + 1 if train_data.count else 0):
            size = len(states) * (
                (budget + _NUM_CANDIDATES + 3) ** 2 + _NUM_CANDIDATES * (width + 2)
            )
            stats = train_data.total(
                partial(_compute_block_statistics, kernel=kernel, step=step),
                states,
                size=size,
            )
            for state, bound, class_counts, candidates in zip(
                states, *(stats[i::3] for i in range(3)), strict=True
            ):
                if class_counts.all():
                    state.improve(bound / class_counts.sum(), kernel)
                    state.candidates = (
                        candidates
                        if len(state.model.ids) < budget
                        else candidates.first(0)
                    )
    return [state.model for state in states]


@dataclass(frozen=True)
class _CandidateSample:
    """A bottom-k sample of rows ranked by random draw. Adding two partitions' samples gives that of their union."""

    draws: np.ndarray
    ids: np.ndarray
    points: np.ndarray

    def first(self, count: int) -> _CandidateSample:
        indices = np.argsort(self.draws)[:count]
        return _CandidateSample(*(values[indices] for values in vars(self).values()))

    def __add__(self, other: _CandidateSample) -> _CandidateSample:
        return _CandidateSample(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        ).first(_NUM_CANDIDATES)


class _SolverState:
    """Optimisation state for one classifier. The variables are the target margin, the bias and one weight per point."""

    def __init__(self, nu: float, width: int):
        ids = np.zeros(0, np.int64)
        points = np.zeros((0, width))
        self.nu = nu
        self.candidates = _CandidateSample(np.zeros(0), ids, points)
        self.model = SupportSet(ids, points, np.zeros(0), reached=nu / 2)

    @property
    def points(self) -> np.ndarray:
        return np.vstack([self.model.points, self.candidates.points])

    def improve(self, bound: np.ndarray, kernel: Kernel) -> None:
        """Add the best candidate and refit. With x = (1, variables), the mean slack is at most x' `bound` x."""
        ids = np.append(self.model.ids, self.candidates.ids)
        points = self.points
        gram = np.pad(kernel(points, points), (3, 0))
        active = np.arange(3 + len(self.model.ids))
        solution, multiplier = _maximise_margin(
            bound[np.ix_(active, active)], gram[np.ix_(active, active)], self.nu
        )
        gains = _candidate_gains(bound + multiplier * gram, solution)
        if gains.max(initial=0.0) > 1e-12 * self.nu:
            active = np.append(active, len(active) + gains.argmax())
            solution, _ = _maximise_margin(
                bound[np.ix_(active, active)], gram[np.ix_(active, active)], self.nu
            )
        selected = active[3:] - 3
        self.model = SupportSet(
            ids[selected],
            points[selected],
            solution[3:],
            float(solution[2]),
            float(solution[1]),
        )


def _maximise_margin(
    bound: np.ndarray, gram: np.ndarray, nu: float
) -> tuple[np.ndarray, float]:
    """Find the x = (1, margin, ...) that maximises the margin subject to x' `bound` x <= nu and x' `gram` x <= 1.

    Also returns the norm constraint's Lagrange multiplier, at which the two constraints combine into one ellipsoid.
    """

    def solve(multiplier: float) -> np.ndarray:
        quad = bound + multiplier * gram
        centre, axis = np.linalg.solve(
            quad[1:, 1:], np.column_stack([-quad[0, 1:], np.eye(len(gram) - 1)[0]])
        ).T
        radius_sq = max(nu + multiplier - quad[0, 0] - quad[0, 1:] @ centre, 0.0)
        return np.append(1.0, centre + np.sqrt(radius_sq / axis[0]) * axis)

    def is_feasible(multiplier: float) -> bool:
        return (solution := solve(multiplier)) @ gram @ solution <= 1

    low = 1e-9
    high = low if is_feasible(low) else 1 / low
    while high > (1 + 1e-6) * low:
        mid = np.sqrt(low * high)
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return solve(high), high


def _candidate_gains(quad: np.ndarray, solution: np.ndarray) -> np.ndarray:
    """Return the decrease in the quadratic form `quad` from adding each candidate and refitting bias and weights."""
    free = slice(2, len(solution))
    candidates = slice(len(solution), None)
    cross_terms = quad[free, candidates]
    diag = np.diag(quad)[candidates]
    schur_diag = diag - (
        cross_terms * np.linalg.solve(quad[free, free], cross_terms)
    ).sum(axis=0)
    return (quad[candidates, : len(solution)] @ solution) ** 2 / np.where(
        schur_diag > 1e-8 * diag, schur_diag, np.inf
    )


def _compute_block_statistics(
    block: Block, searches: list[_SolverState], kernel: Kernel, step: int
) -> list:
    """Return a flat list of each solver state's quadratic bound on total slack, class counts and new candidates."""
    stats = []
    draws = uniform_draws(block["draw"], step)
    for state, mask in zip(searches, block["subsets"].T, strict=True):
        model = state.model
        features = block["features"][mask]
        sign = block["sign"][mask]
        kernel_values = kernel(features, state.points)
        smoothing = _LOSS_SMOOTHING * state.nu
        violation = model.reached - sign * (
            kernel_values[:, : len(model.ids)] @ model.weights + model.bias
        )
        # For every m, (m + hypot(m, smoothing)) / 2 <= ((m + smooth_abs)^2 + smoothing^2) / (4 smooth_abs).
        smooth_abs = np.hypot(violation, smoothing)
        terms = np.column_stack(
            [smooth_abs, np.ones(len(sign)), -sign, -sign[:, None] * kernel_values]
        )
        terms /= 2 * np.sqrt(smooth_abs)[:, None]
        bound = terms.T @ terms
        bound[0, 0] += (smoothing**2 / (4 * smooth_abs)).sum()
        violators = np.flatnonzero(mask)[violation > 0]
        candidates = _CandidateSample(
            draws[violators], block["id"][violators], block["features"][violators]
        ).first(_NUM_CANDIDATES)
        stats += [bound, np.bincount(sign > 0, minlength=2), candidates]
    return stats
