"""Logistic regression and linear support vector machines for up to a few hundred dense features.

Newton's method needs about ten passes over the data, shared across the whole grid of objectives and folds. For
high-dimensional sparse features, use `fit_sparse_logistic`.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import (
    from_matrix,
    arrow_batch_udf,
    row_dot_products,
    to_matrix,
    to_numpy,
)
from emberlab.functions.expressions import ColumnLike
from emberlab.models.least_squares import LinearFunction, minimise_with_l1
from emberlab.models.training import Block, ConvergenceWarning, TrainingRows

LOSSES = ("logistic", "squared_hinge", "squared_epsilon")
PENALTIES = ("l1", "l2")

FeatureMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Objective:
    """`c` times the total loss, plus the L1 norm of the weights (l1) or half their squared L2 norm (l2).

    The classification losses expect labels 0 and 1. 'squared_epsilon' is the squared epsilon-insensitive loss for
    regression, which only counts error beyond `epsilon`. The intercept is not penalised.
    """

    loss: str
    c: float
    penalty: str = "l2"
    epsilon: float = 0.0

    def __post_init__(self) -> None:
        if self.loss not in LOSSES or self.penalty not in PENALTIES or self.c <= 0:
            raise ValueError(
                f"{self} needs a loss of {LOSSES}, a penalty of {PENALTIES} and a positive c"
            )

    def derivatives(
        self, margin: np.ndarray, label: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row loss and its first and second derivatives with respect to the margin."""
        if self.loss == "logistic":
            probability = (1 + np.tanh(margin / 2)) / 2
            return (
                np.logaddexp(0, margin) - label * margin,
                probability - label,
                probability * (1 - probability),
            )
        if self.loss == "squared_hinge":
            sign = 1 - 2 * label
            slack = np.maximum(1 + sign * margin, 0.0)
        else:
            sign = np.sign(margin - label)
            slack = np.maximum(np.abs(margin - label) - self.epsilon, 0.0)
        return slack**2, 2 * sign * slack, 2.0 * (slack > 0)


@dataclass(frozen=True)
class LinearModels:
    """`weights[objective, subset]` holds one model's weights, with the intercept last."""

    weights: np.ndarray
    feature_map: FeatureMap | None = None

    def function(self, objective: int = 0, subset: int = 0) -> LinearFunction:
        return LinearFunction(
            self.weights[objective, subset, :-1], self.weights[objective, subset, -1]
        )

    def margins(self, features: ColumnLike, subset: Column) -> Column:
        """Return one decision value per objective, using the models selected by each row's `subset` index."""
        weights = self.weights

        def linear_margins(vectors: pa.Array, subsets: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            subset_ids = to_numpy(subsets)
            matrix = self.feature_map(matrix) if self.feature_map else matrix
            result = np.zeros((len(matrix), len(weights)))
            for subset_id in range(weights.shape[1]):
                mask = subset_ids == subset_id
                result[mask] = (
                    row_dot_products(matrix[mask], weights[:, subset_id, :-1])
                    + weights[:, subset_id, -1]
                )
            return from_matrix(result)

        return arrow_batch_udf(linear_margins, "array<double>")(features, subset)


def fit_linear_models(
    df: DataFrame,
    key_cols: Sequence[str],
    width: int,
    objectives: Sequence[Objective],
    subsets: Sequence[Column],
    feature_map: FeatureMap | None = None,
    tolerance: float = 1e-5,
    max_passes: int = 60,
) -> LinearModels:
    """Fit every objective on every subset of `df`, which must have `features` and `label` columns.

    `width` is the number of features after `feature_map`, which is applied on the executors.
    """
    states = [
        _NewtonState(objective, subset, width)
        for objective in objectives
        for subset in range(len(subsets))
    ]
    columns = {
        "features": "features",
        "label": F.col("label").cast("double"),
        "subsets": F.array(*subsets),
    }
    train_df = df.where(F.array_contains(columns["subsets"], True))
    with TrainingRows(train_df, key_cols, columns, least_rows_per_task=500) as training:
        active = states if training.count else []
        if feature_map:
            training.rewrite(
                lambda block: {**block, "features": feature_map(block["features"])}
            )
        for passes_left in range(max_passes, 0, -1):
            if not active:
                break
            trials = [(state.objective, state.subset, state.trial) for state in active]
            totals = training.total(
                _evaluate_trials,
                trials,
                size=len(trials) * (width + 2) ** 2,
                repeats=passes_left,
            )
            evaluations = zip(active, *totals, strict=True)
            _propose_newton_steps(
                [state for state, *stats in evaluations if state.accepts(*stats)],
                tolerance,
            )
            active = [state for state in active if not state.done]
    if active:
        warnings.warn(
            ConvergenceWarning(
                f"{len(active)} linear models needed over {max_passes} passes"
            ),
            stacklevel=2,
        )
    weights = np.array([state.best for state in states]).reshape(
        len(objectives), len(subsets), -1
    )
    return LinearModels(weights, feature_map)


class _NewtonState:
    """Damped Newton state for one model: the best weights so far and the next trial point to evaluate."""

    def __init__(self, objective: Objective, subset: int, width: int):
        self.objective, self.subset = objective, subset
        penalty_mask = np.append(np.ones(width), 0.0)
        self.l1, self.l2 = (
            penalty_mask * (objective.penalty == name) for name in PENALTIES
        )
        self.best = self.trial = self.gradient = np.zeros(width + 1)
        self.hessian = np.eye(width + 1)
        self.value = np.inf
        self.done = False

    def accepts(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> bool:
        """Accept the trial point and return True if it lowers the objective; otherwise backtrack and return False."""
        c, weights = self.objective.c, self.trial
        value = c * loss + self.l1 @ np.abs(weights) + self.l2 @ weights**2 / 2
        if not value < self.value:
            self.trial = self.best + (weights - self.best) / 3
            return False
        damping = 1e-12 * (1 + c * np.trace(hessian))
        self.best, self.value = weights, value
        self.gradient, self.hessian = (
            c * gradient + self.l2 * weights,
            c * hessian + np.diag(self.l2 + damping),
        )
        return True

    def aim_at(self, target: np.ndarray, tolerance: float) -> None:
        expected_decrease = self.gradient @ (self.best - target) + self.l1 @ (
            np.abs(self.best) - np.abs(target)
        )
        self.trial = target
        self.done = expected_decrease <= tolerance * (self.value + self.objective.c)


def _propose_newton_steps(states: list[_NewtonState], tolerance: float) -> None:
    """Set each state's next trial point to the minimiser of its local quadratic model."""
    for state in states:
        if state.objective.penalty == "l2":
            state.aim_at(
                state.best - np.linalg.solve(state.hessian, state.gradient), tolerance
            )
    if l1_states := [state for state in states if state.objective.penalty == "l1"]:
        problems = [
            (s.hessian, s.gradient - s.hessian @ s.best, s.l1, s.best)
            for s in l1_states
        ]
        targets = minimise_with_l1(*map(np.array, zip(*problems, strict=True)))
        for state, target in zip(l1_states, targets, strict=True):
            state.aim_at(target, tolerance)


def _evaluate_trials(
    block: Block, trials: list[tuple[Objective, int, np.ndarray]]
) -> list[np.ndarray]:
    design_matrix = np.column_stack([block["features"], np.ones(len(block["label"]))])
    subset_data = [
        (design_matrix[mask], block["label"][mask]) for mask in block["subsets"].T
    ]
    evaluations = []
    for objective, subset, weights in trials:
        matrix, label = subset_data[subset]
        loss, gradient, hessian = objective.derivatives(matrix @ weights, label)
        weighted = matrix * np.sqrt(hessian)[:, None]
        evaluations.append((loss.sum(), gradient @ matrix, weighted.T @ weighted))
    return [np.array(values) for values in zip(*evaluations, strict=True)]
