"""Feature binning, gradient histograms and histogram-based split finding.

Bin 0 of a feature holds its lowest values for dense input and its missing values for sparse input. It is never
accumulated, because it equals the node totals minus the other bins. Histograms store only non-empty bins, so
their size scales with the number of stored entries rather than the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from emberlab.functions.batches import SparseRows

NUM_BINS = 32
_BIN_BITS = 6
_MAX_BIN = 2**_BIN_BITS - 1
# Aggregate into a dense array indexed by key if it needs at most this many slots per entry; otherwise sort by key.
_MAX_SLOTS_PER_CELL = 16
# With at least this many dense rows, aggregating one feature at a time is faster than all entries at once.
_LONG_COLUMN_THRESHOLD = 500


@dataclass(frozen=True)
class Binning:
    """Upper bin edges for each feature, padded with infinity."""

    edges: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, features: str, num_features: int, tolerance: float = 0.0
    ) -> Binning:
        """Compute bin edges. Low-cardinality features get one bin per value. Other features are cut at approximate
        quantiles of all rows and above their exact minimum, so that any non-constant feature can be split.

        Edges are offset from their cut values by `tolerance`, so values that differ only by rounding share a bin.
        """
        is_sparse = isinstance(df.schema[features].dataType, MapType)
        values_df = df.select(
            (F.explode if is_sparse else F.posexplode)(features).alias(
                "feature", "value"
            )
        )
        if is_sparse and not values_df.agg(F.min("value") < F.max("value")).first()[0]:
            return cls(np.zeros((num_features, 0)))
        quantiles = F.approx_percentile(
            "value", [i / NUM_BINS for i in range(1, NUM_BINS)]
        )
        top_k = F.expr(f"approx_top_k(value, {NUM_BINS}, {8 * NUM_BINS})")
        stats_df = values_df.groupBy("feature").agg(
            F.count("*"), F.min("value"), F.max("value"), quantiles, top_k
        )
        edges = np.full((num_features, NUM_BINS), np.inf)
        for (
            feature,
            count,
            min_value,
            max_value,
            cuts,
            top_values,
        ) in stats_df.collect():
            has_all_values = sum(frequency for _, frequency in top_values) == count
            cuts = (
                np.unique(
                    [
                        min_value,
                        *(
                            [value for value, _ in top_values]
                            if has_all_values
                            else cuts
                        ),
                    ]
                )
                + tolerance
            )
            # A frequent maximum value gets its own bin.
            cuts = (
                cuts[:-1]
                if has_all_values
                else np.minimum(cuts, np.nextafter(max_value - tolerance, -np.inf))
            )
            edges[feature, : len(cuts)] = cuts
        return cls(edges)

    @property
    def width(self) -> int:
        return len(self.edges)

    def __call__(self, features: np.ndarray | SparseRows) -> BinnedMatrix:
        """Map dense or sparse feature values to bin indices. Runs on executors."""
        if not isinstance(features, SparseRows):
            bins = [
                np.searchsorted(*feature)
                for feature in zip(self.edges, features.T, strict=True)
            ]
            return DenseBinnedMatrix(np.ascontiguousarray(np.array(bins, np.uint8).T))
        rows, columns, values = features.cells()
        bins = 1 + (self.edges[columns] < values[:, None]).sum(axis=1)
        keys = (columns << _BIN_BITS | bins).astype(
            np.min_scalar_type(-self.width << _BIN_BITS)
        )
        order = np.argsort(keys, kind="stable")
        offsets = features.offsets - features.offsets[0]
        return SparseBinnedMatrix(
            self.width, offsets, keys, keys[order], rows[order].astype(np.int32)
        )


@dataclass(frozen=True)
class DenseBinnedMatrix:
    """Dense matrix of bin indices, stored as one byte per row and feature."""

    bins: np.ndarray

    def __len__(self) -> int:
        return len(self.bins)

    def bins_at(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        return self.bins.take(rows * np.int64(self.bins.shape[1]) + features)

    def histogram(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        grad_hess: np.ndarray,
        features: np.ndarray,
    ) -> Histogram:
        """Build gradient and Hessian histograms of `rows` by node. `features` is one shared list or one per node."""
        if features.ndim == 1:
            num_slots = (int(nodes.max(initial=0)) + 1) * self.bins.shape[
                1
            ] << _BIN_BITS
            if len(
                rows
            ) >= _LONG_COLUMN_THRESHOLD and num_slots < _MAX_SLOTS_PER_CELL * len(
                rows
            ) * len(
                features
            ):
                return self._by_columns(rows, nodes, grad_hess, features, num_slots)
            bins = self.bins.take(rows, axis=0).take(features, axis=1)
        else:
            features = features.take(nodes, axis=0)
            bins = self.bins_at(rows[:, None], features)
        keys = (nodes * np.int64(self.bins.shape[1] << _BIN_BITS))[:, None] + (
            features << _BIN_BITS
        )
        keys += bins
        return Histogram.of(keys.ravel(), np.repeat(grad_hess, keys.shape[1], axis=1))

    def _by_columns(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        grad_hess: np.ndarray,
        features: np.ndarray,
        num_slots: int,
    ) -> Histogram:
        """Aggregate feature by feature, packing gradient and Hessian into a complex number to add both at once."""
        bins = self.bins.take(rows, axis=0)
        node_offsets = nodes * np.int64(self.bins.shape[1] << _BIN_BITS)
        packed = grad_hess[0] + 1j * grad_hess[1]
        dense_sums = np.zeros(num_slots, complex)
        for feature in features.tolist():
            np.add.at(
                dense_sums[feature << _BIN_BITS :],
                node_offsets + bins[:, feature],
                packed,
            )
        dense_sums[:: _MAX_BIN + 1] = 0
        nonzero_keys = np.flatnonzero(dense_sums != 0)
        sums = dense_sums.take(nonzero_keys)
        return Histogram(nonzero_keys, np.array([sums.real, sums.imag]))


@dataclass(frozen=True)
class SparseBinnedMatrix:
    """Packed (feature, bin) keys of the stored entries, both in row order and sorted with their row indices."""

    width: int
    offsets: np.ndarray
    keys: np.ndarray
    sorted_keys: np.ndarray
    sorted_rows: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def holders(
        self, features: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each feature, yield the indices of rows whose bin is between `low` and `high`, inclusive."""
        starts, stops = (
            np.searchsorted(
                self.sorted_keys,
                (features << _BIN_BITS | bins).astype(self.keys.dtype),
                side,
            ).tolist()
            for bins, side in ((low, "left"), (high, "right"))
        )
        return (
            self.sorted_rows[start:stop]
            for start, stop in zip(starts, stops, strict=True)
        )

    def histogram(
        self, rows: np.ndarray, nodes: np.ndarray, grad_hess: np.ndarray, _: None = None
    ) -> Histogram:
        """Build gradient and Hessian histograms by node for every feature present in `rows`."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        entry_indices = np.repeat(
            self.offsets[rows] + counts - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        keys = self.keys.take(entry_indices) + np.repeat(
            nodes * np.int64(self.width << _BIN_BITS), counts
        )
        return Histogram.of(keys, np.repeat(grad_hess, counts, axis=1))


class Split(NamedTuple):
    """A split that sends rows right if their `feature` bin is in [`low`, `high`]. Bin 0 always goes left."""

    feature: int
    low: int
    high: int


@dataclass(frozen=True)
class Regularisation:
    """`l1` and `l2` shrink leaf values. A split must reduce the loss by more than `min_gain` and leave each child a
    Hessian sum of at least `min_child_weight`. Methods take gradient and Hessian sums stacked along the first axis.
    """

    l1: float = 0.0
    l2: float = 0.0
    min_gain: float = 0.0
    min_child_weight: float = 1.0

    def step(self, sums: np.ndarray) -> np.ndarray:
        """Return the optimal leaf value."""
        return -self._shrunk(sums[0]) / (np.maximum(sums[1], 1e-12) + self.l2)

    def worth(self, sums: np.ndarray) -> np.ndarray:
        """Return the leaf score: twice the loss reduction at the optimal leaf value."""
        return self._shrunk(sums[0]) ** 2 / (np.maximum(sums[1], 1e-12) + self.l2)

    def worth_of_parts(self, part: np.ndarray, parent: np.ndarray) -> np.ndarray:
        sibling = parent - part
        return (self.worth(part) + self.worth(sibling)) * (
            np.minimum(part[1], sibling[1]) >= self.min_child_weight
        )

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return gradient - np.clip(gradient, -self.l1, self.l1) if self.l1 else gradient


@dataclass(frozen=True)
class Histogram:
    """Packed (node, feature, bin) `keys` in ascending order, with gradient and Hessian `sums` of shape (2, n)."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, grad_hess: np.ndarray, sort_kind: str = "quicksort"
    ) -> Histogram:
        if not len(keys):
            return cls(keys, grad_hess)
        if keys.max() < _MAX_SLOTS_PER_CELL * len(keys):
            gradient, hessian = (np.bincount(keys, weights) for weights in grad_hess)
            is_nonzero = (hessian != 0) | (gradient != 0)
            is_nonzero[:: _MAX_BIN + 1] = False
            nonzero_keys = np.flatnonzero(is_nonzero)
            return cls(
                nonzero_keys,
                np.array([gradient.take(nonzero_keys), hessian.take(nonzero_keys)]),
            )
        included_indices = np.flatnonzero(keys & _MAX_BIN)
        order = included_indices.take(
            np.argsort(keys.take(included_indices), kind=sort_kind)
        )
        starts, lengths = _find_runs(keys.take(order))
        group_ids = np.repeat(np.arange(len(starts)), lengths)
        sums = np.array(
            [np.bincount(group_ids, weights.take(order)) for weights in grad_hess],
            float,
        )
        return cls(keys.take(order.take(starts)), sums)

    @classmethod
    def side_by_side(cls, histograms: list[Histogram], num_features: int) -> Histogram:
        """Concatenate single-node histograms, numbering the nodes in list order."""
        keys = [
            hist.keys + (node * num_features << _BIN_BITS)
            for node, hist in enumerate(histograms)
        ]
        return cls(
            np.concatenate(keys),
            np.concatenate([hist.sums for hist in histograms], axis=1),
        )

    def by_node(self, count: int, num_features: int) -> list[Histogram]:
        offsets = np.arange(count + 1) * num_features << _BIN_BITS
        spans = starmap(slice, pairwise(np.searchsorted(self.keys, offsets)))
        return [
            Histogram(self.keys[span] - offset, self.sums[:, span])
            for span, offset in zip(spans, offsets)
        ]

    def __add__(self, other: Histogram) -> Histogram:
        if np.array_equal(self.keys, other.keys):
            return Histogram(self.keys, self.sums + other.sums)
        # A stable sort merges two ascending runs in linear time.
        return self.of(
            np.append(self.keys, other.keys),
            np.hstack([self.sums, other.sums]),
            "stable",
        )

    def __sub__(self, part: Histogram) -> Histogram:
        """Subtract `part`, the histogram of a subset of the rows, to get the histogram of the remaining rows."""
        sums = self.sums.copy()
        indices = np.searchsorted(self.keys, part.keys)
        for remaining_sums, part_sums in zip(sums, part.sums, strict=True):
            remaining_sums[indices] -= part_sums
        return Histogram(self.keys, sums)

    def best_splits(
        self,
        totals: np.ndarray,
        num_features: int,
        reg: Regularisation,
        mask: np.ndarray | None = None,
        sparse: bool = False,
    ) -> dict[int, tuple[float, Split, np.ndarray]]:
        """Return the gain, best split and right-child sums for each node whose gain exceeds the minimum.

        `totals` has one column per node, and `mask` selects the candidate features. If `sparse` is set, missing
        values are tried with both the low and the high bins to learn their default direction.
        """
        if not len(self.keys):
            return {}
        starts, lengths = _find_runs(self.keys >> _BIN_BITS)
        if (
            sparse
            and not (
                has_min_weight := np.add.reduceat(self.sums[1], starts)
                >= reg.min_child_weight
            ).all()
        ):
            # Most sparse features are too rare within a node to reach `min_child_weight`.
            valid = np.flatnonzero(np.repeat(has_min_weight, lengths))
            return Histogram(self.keys[valid], self.sums[:, valid]).best_splits(
                totals, num_features, reg, mask, sparse
            )
        nodes, features = np.divmod(self.keys.take(starts) >> _BIN_BITS, num_features)
        cumsum = self.sums.cumsum(axis=1)
        parent_sums = np.repeat(totals.take(nodes, axis=1), lengths, axis=1)
        exclusive_cumsum = cumsum - self.sums
        right = (
            np.repeat(cumsum.take(starts + lengths - 1, axis=1), lengths, axis=1)
            - exclusive_cumsum
        )
        scores = reg.worth_of_parts(right, parent_sums)
        is_flipped = np.zeros(len(self.keys), bool)
        if sparse and len(starts) < len(self.keys):
            flipped_right = cumsum - np.repeat(
                exclusive_cumsum.take(starts, axis=1), lengths, axis=1
            )
            flipped_scores = reg.worth_of_parts(flipped_right, parent_sums)
            is_flipped = flipped_scores > (1 + 1e-9) * scores
            scores = np.where(is_flipped, flipped_scores, scores)
            right = np.where(is_flipped, flipped_right, right)
        if mask is not None:
            scores *= np.repeat(mask[features], lengths)

        first_runs, _ = _find_runs(nodes)
        nodes = nodes[first_runs]
        offsets = starts[first_runs]
        maxima = np.maximum.reduceat(scores, offsets)
        gains = (maxima - reg.worth(totals.take(nodes, axis=1))) / 2
        # Treat gains within rounding error as ties and take the first, so the result is independent of row order.
        tied = np.flatnonzero(
            scores
            >= np.repeat(
                maxima - 2e-9 * np.abs(gains), np.diff(offsets, append=len(scores))
            )
        )
        best = tied[np.searchsorted(tied, offsets)]
        run = np.searchsorted(starts, best, "right") - 1
        # Empty bins just below the chosen bin also go right, as if the threshold were the largest value on the left.
        low = np.where(
            is_flipped[best] | (best == starts[run]),
            1,
            (self.keys[best - 1] & _MAX_BIN) + 1,
        )
        high = np.where(is_flipped[best], self.keys[best] & _MAX_BIN, _MAX_BIN)
        splits = map(Split, features[run].tolist(), low.tolist(), high.tolist())
        candidates = zip(
            nodes.tolist(), gains.tolist(), splits, right[:, best].T, strict=True
        )
        return {
            node: (gain, split, sums)
            for node, gain, split, sums in candidates
            if gain > reg.min_gain + 1e-9
        }


BinnedMatrix = DenseBinnedMatrix | SparseBinnedMatrix


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]
