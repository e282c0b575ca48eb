"""Histogram-based gradient-boosted trees for binary classification, stored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emberlab.llm.learning import logistic
from emberlab.storage import Workspace


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. `penalty` is the L2 penalty on leaf values; `least_leaf_rows` is the minimum rows per leaf."""

    trees: int = 80
    depth: int = 4
    rate: float = 0.15
    bins: int = 255
    penalty: float = 1.0
    least_leaf_rows: int = 4


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble stored as flat node arrays. A row moves to node `left`, or to `left + 1` if its `feature`
    exceeds `threshold`. Leaves point to themselves, so all rows traverse all trees in `depth` vectorized steps.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return logistic(self.base + self.value[nodes].sum(axis=1))

    def save(self, workspace: Workspace) -> None:
        workspace.write_arrays("flat_trees", vars(self))

    @classmethod
    def load(cls, workspace: Workspace) -> FlatTrees:
        return cls(**workspace.read_arrays("flat_trees"))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    constraints: np.ndarray,
    params: BoostingParams,
) -> FlatTrees:
    """Fit an ensemble by Newton boosting on log loss; each tree fits the residuals of the preceding trees.

    `constraints` holds a monotonic constraint per feature: 1 for non-decreasing predictions, -1 for non-increasing.
    With no training rows, the model always predicts 0.5.
    """
    builder = _TreeBuilder(features, constraints, params)
    base_margin = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    margins = np.full(len(labels), base_margin)
    roots = []
    for _ in range(params.trees):
        probs = logistic(margins)
        roots.append(len(builder.nodes))
        margins += builder.add_tree(
            weights * (labels - probs), weights * probs * (1 - probs)
        )
    return FlatTrees(
        base_margin,
        params.depth,
        np.array(roots),
        *map(np.array, zip(*builder.nodes, strict=True)),
    )


class _TreeBuilder:
    """Grows trees on binned features and appends each node's (feature, threshold, left, value) to `nodes`."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, params: BoostingParams
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._settings = params
        self._directions = constraints[:, None]
        self._edges = [_bin_edges(column, params.bins) for column in features.T]
        self._bins = np.column_stack(
            [
                np.searchsorted(*pair)
                for pair in zip(self._edges, features.T, strict=True)
            ]
        )
        self._cells = self._bins + np.arange(features.shape[1]) * params.bins

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Grow one tree and return its leaf value for each row."""
        params = self._settings
        values = np.zeros(len(residuals))
        row_stats = np.array([residuals, hessians, np.ones(len(residuals))])
        all_rows = np.arange(len(residuals))
        stack = [
            (
                len(self.nodes),
                all_rows,
                self._histograms(row_stats, all_rows),
                (-np.inf, np.inf),
                0,
            )
        ]
        self.nodes.append(None)
        while stack:
            node, rows, histograms, bounds, depth = stack.pop()
            split = (
                self._best_split(histograms, bounds) if depth < params.depth else None
            )
            if split is None:
                values[rows] = value = (
                    params.rate * self._leaf(histograms[:, 0].sum(axis=1), bounds)[0]
                )
                self.nodes[node] = (0, np.inf, node, value)
                continue
            feature, split_bin, midpoint = split
            goes_left = self._bins[rows, feature] <= split_bin
            left = len(self.nodes)
            self.nodes[node] = (feature, self._edges[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            # Under a monotonic constraint, bound both subtrees at the midpoint so their leaf values cannot cross.
            child_bounds = [(bounds[0], midpoint), (midpoint, bounds[1])]
            direction = self._directions[feature, 0]
            left_bounds, right_bounds = (
                child_bounds[::direction] if direction else (bounds, bounds)
            )
            left_histograms = self._histograms(row_stats, rows[goes_left])
            stack.append(
                (left, rows[goes_left], left_histograms, left_bounds, depth + 1)
            )
            stack.append(
                (
                    left + 1,
                    rows[~goes_left],
                    histograms - left_histograms,
                    right_bounds,
                    depth + 1,
                )
            )
        return values

    def _histograms(self, row_stats: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum `row_stats` over `rows` into histograms indexed by [statistic, feature, bin]."""
        flat_bins = self._cells[rows].ravel()
        n_features = len(self._edges)
        n_bins = self._settings.bins
        sums = [
            np.bincount(
                flat_bins, np.repeat(stat[rows], n_features), n_features * n_bins
            )
            for stat in row_stats
        ]
        return np.reshape(sums, (len(row_stats), n_features, n_bins))

    def _leaf(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within `bounds` and its loss reduction, given residual and Hessian sums."""
        regularized_hessian = sums[1] + self._settings.penalty
        value = np.clip(sums[0] / regularized_hessian, *bounds)
        return value, sums[0] * value - regularized_hessian * value**2 / 2

    def _best_split(
        self, histograms: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the best valid split as (feature, last left bin, mean child value), or None if there is no gain."""
        left = histograms.cumsum(axis=2)
        total = left[:, :, -1:]
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left, bounds
        ), self._leaf(total - left, bounds)
        has_min_rows = np.minimum(left[2], total[2] - left[2]) >= max(
            self._settings.least_leaf_rows, 1
        )
        is_valid = has_min_rows & (self._directions * (right_value - left_value) >= 0)
        gains = np.where(
            is_valid, left_gain + right_gain - self._leaf(total, bounds)[1], 0
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than `n_bins` edges near the quantiles, each midway between two adjacent observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    indices = np.unique(
        np.searchsorted(np.cumsum(counts), np.arange(1, n_bins) / n_bins * len(values))
    )
    indices = (
        indices[indices < len(distinct) - 1]
        if len(distinct) > n_bins
        else np.arange(len(distinct) - 1)
    )
    return (distinct[indices] + distinct[indices + 1]) / 2
