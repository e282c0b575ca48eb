"""Best-first decision tree construction and prediction with additive tree ensembles."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from emberlab.functions.batches import (
    SparseRows,
    from_matrix,
    arrow_batch_udf,
    to_matrix,
)
from emberlab.functions.expressions import ColumnLike, sigmoid
from emberlab.models.histograms import Binning, BinnedMatrix, SparseBinnedMatrix, Split
from emberlab.storage import Workspace

# This bin range is empty, so a leaf routes every row "left", back to itself.
NO_SPLIT = Split(0, 1, 0)
# Up to this many nodes, evaluating every split on all rows is faster than traversing the tree per row.
_SMALL_TREE_NODES = 31


@dataclass(eq=False, slots=True)
class Node:
    """A tree node. `path` is 'T' plus an 'L' or 'R' per level. `gain` is None until the split search has run."""

    path: str
    totals: np.ndarray | None = None
    gain: float | None = None
    split: Any = None
    children: tuple[Node, ...] = ()

    def settle(
        self,
        gain: float = 0.0,
        split: Any = None,
        right_totals: np.ndarray | None = None,
    ) -> None:
        """Record the best split, or that there is none. `TreeBuilder` decides whether to apply it."""
        self.gain, self.split = gain, split
        if split is not None:
            self.children = Node(self.path + "L", self.totals - right_totals), Node(
                self.path + "R", right_totals
            )


@dataclass
class TreeBuilder:
    """Grow a tree by always splitting the leaf with the highest gain, breaking ties by the smaller path.

    One pass over the rows per split would be slow, so each round evaluates the children of all splits that would
    be applied if no better ones were found. Better splits may displace some of them, but the final tree is the same,
    and the number of rounds is roughly its depth.
    """

    max_leaves: int | None = None
    max_depth: int | None = None
    priority: Callable[[float], float] = float
    root: Node = field(default_factory=lambda: Node("T"))

    def splits(self) -> list[Node]:
        """Return the nodes to split, in order, based on the gains known so far."""
        split_nodes = []
        queue = [(0.0, "", self.root)] if self.root.children else []
        while queue and len(split_nodes) + 1 < (self.max_leaves or math.inf):
            split_nodes.append(heapq.heappop(queue)[-1])
            for child in split_nodes[-1].children:
                if child.children:
                    heapq.heappush(
                        queue, (-self.priority(child.gain), child.path, child)
                    )
        return split_nodes

    def open_splits(self) -> list[Node]:
        """Return the splits whose children must be evaluated next; empty once the tree is complete."""
        candidates = self.splits()[: self.max_leaves - 2 if self.max_leaves else None]
        within_depth = (
            node for node in candidates if len(node.path) < (self.max_depth or math.inf)
        )
        return [node for node in within_depth if node.children[0].gain is None]

    def nodes(self) -> list[Node]:
        """Return the root, followed by both children of each split."""
        return [
            self.root,
            *(child for node in self.splits() for child in node.children),
        ]

    def explored(self) -> list[Node]:
        """Like `nodes`, but return all nodes evaluated so far or due next, whether or not they stay in the tree."""
        nodes = [self.root]
        pending_splits = set(self.open_splits())
        for node in nodes:
            if node in pending_splits or (
                node.children and node.children[0].gain is not None
            ):
                nodes += node.children
        return nodes


class Tree(NamedTuple):
    """A tree as arrays with one entry per node, in `TreeBuilder.nodes` order. The right child is at `left + 1`."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: list[Node],
        value_fn: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Tree:
        """Build a tree from `nodes`. `value_fn` maps their totals, one column per node, to predictions."""
        node_indices = {node: index for index, node in enumerate(nodes)}
        entries = [
            (
                (*node.split, node_indices[node.children[0]], node.gain)
                if node.children and node.children[0] in node_indices
                else (*NO_SPLIT, index, 0.0)
            )
            for index, node in enumerate(nodes)
        ]
        columns = map(
            np.array,
            zip(*entries, strict=True),
            (np.int64, np.uint8, np.uint8, np.int64, float),
        )
        return cls(
            *columns,
            (
                value_fn(np.array([node.totals for node in nodes]).T)
                if value_fn
                else np.zeros(len(nodes))
            ),
        )

    def leaves(self, matrix: BinnedMatrix, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of `rows`. Runs inside a task."""
        if isinstance(matrix, SparseBinnedMatrix):
            return self._leaves_by_columns(matrix).take(rows)
        if len(self.left) <= _SMALL_TREE_NODES:
            return self._leaves_by_splits(matrix.bins).take(rows).astype(np.int64)
        leaf_indices = np.zeros(len(rows), np.int64)
        is_split = self.low <= self.high
        active = np.arange(len(rows) * is_split[0])
        nodes = leaf_indices
        while len(active):
            bins = matrix.bins_at(rows, self.feature.take(nodes))
            nodes = self.left.take(nodes) + (
                (bins >= self.low.take(nodes)) & (bins <= self.high.take(nodes))
            )
            still_active = is_split.take(nodes)
            if 2 * np.count_nonzero(still_active) < len(active):
                leaf_indices[active] = nodes
                active = active[still_active]
                nodes = nodes[still_active]
                rows = rows[still_active]
        return leaf_indices

    def predict(self, matrix: BinnedMatrix) -> np.ndarray:
        return self.value.take(self.leaves(matrix, np.arange(len(matrix))))

    def highest_value(
        self, min_bins: np.ndarray, max_bins: np.ndarray, node: int = 0
    ) -> np.ndarray:
        """Return the maximum leaf value reachable by dense rows within the bin bounds, indexed by [feature, row]."""
        if self.left[node] == node:
            return self.value[node]
        left, right = (
            self.highest_value(min_bins, max_bins, self.left[node] + side)
            for side in (0, 1)
        )
        any_right, all_right = (
            bins[self.feature[node]] >= self.low[node] for bins in (max_bins, min_bins)
        )
        return np.where(
            all_right, right, np.where(any_right, np.maximum(left, right), left)
        )

    def _leaves_by_splits(self, bins: np.ndarray) -> np.ndarray:
        """Route every row to its leaf. Parents precede their children, so one pass over the splits is enough."""
        leaf_indices = np.zeros(len(bins), np.uint8)
        for node in np.flatnonzero(self.low <= self.high).tolist():
            feature_bins = np.ascontiguousarray(bins[:, self.feature[node]])
            goes_right = (feature_bins >= self.low[node]) & (
                feature_bins <= self.high[node]
            )
            leaf_indices += (leaf_indices == node) * (
                goes_right + np.uint8(self.left[node] - node)
            )
        return leaf_indices

    def _leaves_by_columns(self, matrix: SparseBinnedMatrix) -> np.ndarray:
        """Route sparse rows to their leaves, visiting only the rows that have each split's feature.

        Each row is tagged with the last right child on its path, so rows that go left need no update.
        """
        row_tags = np.zeros(len(matrix), np.int64)
        tag_by_node = {0: 0}
        leaf_by_tag = np.arange(len(self.left))
        nodes = np.flatnonzero(self.low <= self.high)
        rows_per_split = matrix.holders(
            self.feature[nodes], self.low[nodes], self.high[nodes]
        )
        for node, left, rows in zip(
            nodes.tolist(), self.left[nodes].tolist(), rows_per_split, strict=True
        ):
            row_tags[rows.compress(row_tags.take(rows) == tag_by_node[node])] = left + 1
            tag_by_node[left], tag_by_node[left + 1], leaf_by_tag[tag_by_node[node]] = (
                tag_by_node[node],
                left + 1,
                left,
            )
        return leaf_by_tag.take(row_tags)


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive model: `base` plus the predictions of `trees`. Features must be dense or sparse, as in training.

    If training was monitored, `curve` has one row per tree with the training and validation metrics.
    """

    binning: Binning
    base: float
    trees: Sequence[Tree]
    curve: np.ndarray = field(default_factory=lambda: np.zeros((0, 2)))

    def staged_margins(
        self, features: ColumnLike, tree_counts: Sequence[int]
    ) -> Column:
        """Return the margin of the first n trees for each n in `tree_counts`."""

        def tree_margins(vectors: pa.Array) -> pa.Array:
            matrix = self.binning(
                SparseRows.of(vectors)
                if pa.types.is_map(vectors.type)
                else to_matrix(vectors)
            )
            margin, stages = np.full(len(vectors), self.base), {}
            for count, tree in enumerate(self.trees, 1):
                margin = margin + tree.predict(matrix)
                if count in tree_counts:
                    stages[count] = margin
            return from_matrix(
                np.column_stack([stages.get(count, margin) for count in tree_counts])
            )

        return arrow_batch_udf(tree_margins, "array<double>")(features)

    def margin(self, features: ColumnLike) -> Column:
        """Return the raw score: a regression or forest prediction, log odds under logistic loss, or a ranking score."""
        return self.staged_margins(features, [len(self.trees)])[0]

    def probability(self, features: ColumnLike) -> Column:
        return sigmoid(self.margin(features))

    def highest_probability(self, bound_a: ColumnLike, bound_b: ColumnLike) -> Column:
        """Return an upper bound on `probability` for dense rows whose features all lie between the two bounds."""

        def highest_margins(*bounds: pa.Array) -> pa.Array:
            min_bins, max_bins = np.sort(
                [self.binning(to_matrix(bound)).bins.T for bound in bounds], axis=0
            )
            tree_maxima = (
                tree.highest_value(min_bins, max_bins) for tree in self.trees
            )
            return pa.array(sum(tree_maxima, np.full(len(bounds[0]), self.base)))

        return sigmoid(arrow_batch_udf(highest_margins, "double")(bound_a, bound_b))

    def feature_gains(self) -> np.ndarray:
        """Return the total loss reduction from the splits on each feature."""
        nodes = self._all_nodes()
        return np.bincount(nodes.feature, nodes.gain, self.binning.width)

    def split_counts(self) -> np.ndarray:
        nodes = self._all_nodes()
        return np.bincount(nodes.feature[nodes.gain > 0], minlength=self.binning.width)

    def save(self, folder: Workspace) -> None:
        end_offsets = np.cumsum(
            [len(tree.value) for tree in self.trees], dtype=np.int64
        )
        metadata = {
            "edges": self.binning.edges,
            "base": self.base,
            "curve": self.curve,
            "stops": end_offsets,
        }
        folder.write_arrays("trees", {**metadata, **self._all_nodes()._asdict()})

    @classmethod
    def load(cls, folder: Workspace) -> TreeEnsemble:
        saved = folder.read_arrays("trees")
        trees = map(
            Tree, *(np.split(saved[name], saved["stops"])[:-1] for name in Tree._fields)
        )
        return cls(
            Binning(saved["edges"]), float(saved["base"]), list(trees), saved["curve"]
        )

    def _all_nodes(self) -> Tree:
        return Tree(
            *map(
                np.concatenate, zip(*self.trees or [Tree.of([Node("T")])], strict=True)
            )
        )
