"""Predictions from random forests whose trees are too large to collect to the driver.

A fully grown tree has a node for every few rows, so the forest is many times larger than its training data. As in
PLANET (Panda et al.), only the top levels of each tree (the *trunk*) are built from histograms aggregated by Spark.
Once a node's training rows fit in one task, they are shuffled there along with the rows to score. The task builds the
remaining subtree and emits only its votes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberlab.functions.batches import to_matrix, to_numpy
from emberlab.functions.randomness import random_bits, random_key, uniform_draws
from emberlab.models.forests import ForestParams
from emberlab.models.histograms import NUM_BINS, Binning, DenseBinnedMatrix
from emberlab.models.training import Block, aggregate_single_pass
from emberlab.models.trees import NO_SPLIT, Tree
from emberlab.operators.partitioning import repartition_across_cores
from emberlab.operators.splits import sample_rows
from emberlab.session import get_parallelism, distribute_package
from emberlab.storage import materialize

# As in MLlib, bin edges are quantiles of a sample of this size. All rows are then binned and used.
_BINNING_SAMPLE_SIZE = 10_000
_ROWS_PER_PARTITION = 2**21
# Round votes to multiples of 1 / _VOTE_SCALE so that probability sums are exact in any aggregation order.
_VOTE_SCALE = 2.0**32
_LEAF_CHUNK_SCHEMA = pa.schema(
    {"tree": pa.int32(), "leaf": pa.int32(), "is_final": pa.bool_(), "part": pa.int64()}
    | dict.fromkeys(("learned", "labels", "asked", "ids"), pa.binary())
)


def fit_predict_forests(
    forest: ForestParams,
    df: DataFrame,
    key_cols: Sequence[str],
    subsets: Sequence[Column],
    scored_by: Column,
    max_task_rows: int = 2**17,
) -> DataFrame:
    """Fit one forest per subset and replace each row's `features` with the `prediction` of the forest at index
    `scored_by`. Rows without an index are dropped. A forest with no training rows predicts 0.

    Nodes with at most `max_task_rows` rows are completed in a single task. This affects where the work runs, but not
    the resulting trees.
    """
    spark = df.sparkSession
    label = F.col("label").cast("double")
    columns = {
        "_id": F.monotonically_increasing_id(),
        "_features": F.col("features").cast("array<double>"),
        "_label": label if forest.impurity == "variance" else label == 1,
        "_subsets": F.array(*(F.coalesce(subset, F.lit(False)) for subset in subsets)),
        "_scored_by": F.coalesce(scored_by, F.lit(-1)),
        "_draw": random_key(*key_cols, purpose="forest rows", seed=forest.seed),
    }
    distribute_package(spark)
    prepared_df = materialize(
        repartition_across_cores(df, *key_cols).withColumns(columns).drop("features")
    )
    binning = _fit_binning(
        prepared_df.where(F.array_contains("_subsets", True)), key_cols, forest.seed
    )
    count = prepared_df.count()
    tree_seeds = random_bits(np.arange(forest.trees), forest.seed)
    trunks = [
        _Subtree(forest, binning.width, tree_seed, 0, [count, 0])
        for _ in subsets
        for tree_seed in tree_seeds
    ]
    while binning.width and any(
        map(
            len,
            oversized_nodes := [trunk.newest(max_task_rows + 1) for trunk in trunks],
        )
    ):
        compute_histograms = partial(
            _top_level_histograms,
            binning=binning,
            trunks=trunks,
            crowded=oversized_nodes,
        )
        size = 2 * NUM_BINS * forest.features_per_split * sum(map(len, oversized_nodes))
        histograms = aggregate_single_pass(
            prepared_df, {name: name for name in columns}, compute_histograms, size=size
        )
        for trunk, nodes, histogram in zip(
            trunks, oversized_nodes, histograms, strict=True
        ):
            trunk.split(nodes, histogram)

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _pieces(batch, binning, trunks, max_task_rows)

    def fit_predict_subtree(chunks: pa.Table) -> pa.Table:
        return _subtree_votes(
            trunks[chunks["tree"][0].as_py()].below(chunks["leaf"][0].as_py()), chunks
        )

    num_partitions = max(
        get_parallelism(spark),
        math.ceil(len(trunks) * count * forest.row_share / _ROWS_PER_PARTITION),
    )
    chunks_df = (
        prepared_df.select(*columns)
        .where(F.lit(binning.width > 0))
        .mapInArrow(route_to_leaves, from_arrow_schema(_LEAF_CHUNK_SCHEMA))
    )
    subtree_groups = chunks_df.repartition(
        num_partitions, "tree", "leaf", "part"
    ).groupBy("tree", "leaf", "part")
    votes_df = subtree_groups.applyInArrow(fit_predict_subtree, "_id long, vote double")
    predictions_df = (
        votes_df.groupBy("_id").agg(F.avg("vote").alias("prediction")).hint("merge")
    )
    scored_df = prepared_df.where(F.col("_scored_by") >= 0).join(
        predictions_df, "_id", "left"
    )
    return materialize(scored_df.drop(*columns).fillna(0.0, ["prediction"]))


class _Subtree:
    """A node and its descendants, grown level by level. `totals` holds each node's row count and label sum.

    A node's candidate features are determined by its seed in `draws`, which depends only on the node's path.
    """

    def __init__(
        self,
        forest: ForestParams,
        width: int,
        draw: int,
        depth: int,
        totals: Sequence[float],
    ):
        self.forest, self.width = forest, width
        self.draws = np.array([draw], np.uint64)
        self.depths = np.array([depth])
        self.totals = np.array([totals], float)
        self._links = np.array([[*NO_SPLIT, 0]])
        self._first_new = 0

    def below(self, node: int) -> _Subtree:
        return _Subtree(
            self.forest,
            self.width,
            self.draws[node],
            self.depths[node],
            self.totals[node],
        )

    def leaves(self, binned: DenseBinnedMatrix, rows: np.ndarray) -> np.ndarray:
        return Tree(*np.ascontiguousarray(self._links.T), gain=None, value=None).leaves(
            binned, rows
        )

    def newest(self, min_rows: int) -> np.ndarray:
        """Return the nodes created by the last `split` that have at least `min_rows` rows."""
        return self._first_new + np.flatnonzero(
            self.totals[self._first_new :, 0] >= min_rows
        )

    def within(
        self, nodes: np.ndarray, rows: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose leaf is in `nodes`, along with that leaf's position in `nodes`."""
        positions = np.full(len(self.draws), -1)
        positions[nodes] = np.arange(len(nodes))
        positions = positions.take(leaves)
        return rows[positions >= 0], positions[positions >= 0]

    def histogram(
        self,
        nodes: np.ndarray,
        binned: DenseBinnedMatrix,
        labels: np.ndarray,
        rows: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Compute row counts and label sums by node, candidate feature and bin."""
        features = self._features(nodes)
        num_candidates = features.shape[1]
        keys = (
            positions[:, None] * num_candidates + np.arange(num_candidates)
        ) * NUM_BINS
        keys += binned.bins_at(rows[:, None], features.take(positions, axis=0))
        weights = None, np.repeat(labels.take(rows).astype(float), num_candidates)
        sums = [
            np.bincount(keys.ravel(), weight, features.size * NUM_BINS)
            for weight in weights
        ]
        return np.array(sums, float).reshape(2, *features.shape, NUM_BINS)

    def split(self, nodes: np.ndarray, histogram: np.ndarray) -> None:
        """Add two children to each node in `nodes` that has a valid split reducing its impurity."""
        min_rows = self.forest.least_rows_per_leaf
        bins_per_node = histogram.shape[2] * NUM_BINS
        cumulative = histogram.cumsum(axis=3).reshape(2, len(nodes), bins_per_node)
        totals = cumulative[:, :, -1]
        nonempty = histogram[0].reshape(cumulative[0].shape) > 0
        valid = np.flatnonzero(
            nonempty
            & (cumulative[0] >= min_rows)
            & (cumulative[0] <= totals[0, :, None] - min_rows)
        )
        left = cumulative.reshape(2, cumulative[0].size).take(valid, axis=1)
        node_idx = valid // bins_per_node
        gains = np.zeros(cumulative[0].shape)
        gains.put(
            valid,
            self._purity(left)
            + self._purity(totals[:, node_idx] - left)
            - self._purity(totals)[node_idx],
        )
        to_split = np.flatnonzero(
            (gains.max(axis=1) > 1e-9) & (self.depths[nodes] < self.forest.depth)
        )
        parents = nodes[to_split]
        best = gains.argmax(axis=1)[to_split]
        features = self._features(parents)[np.arange(len(to_split)), best // NUM_BINS]
        left = cumulative[:, to_split, best].T

        self._first_new, self.totals[nodes] = len(self.draws), totals.T
        children = self._first_new + np.arange(2 * len(to_split))
        self._links[parents] = np.column_stack(
            [
                features,
                best % NUM_BINS + 1,
                np.full(len(to_split), NUM_BINS),
                children[::2],
            ]
        )
        self._links = np.vstack(
            [
                self._links,
                np.column_stack([np.tile(NO_SPLIT, (len(children), 1)), children]),
            ]
        )
        self.totals = np.vstack(
            [self.totals, np.hstack([left, self.totals[parents] - left]).reshape(-1, 2)]
        )
        self.depths = np.append(self.depths, np.repeat(self.depths[parents] + 1, 2))
        self.draws = np.append(
            self.draws,
            np.column_stack(
                [random_bits(self.draws[parents], side) for side in (1, 2)]
            ),
        )

    def grow(self, binned: DenseBinnedMatrix, labels: np.ndarray) -> None:
        """Grow the subtree within one task until no node can be split. Requires all of its training rows."""
        rows = np.arange(len(labels))
        leaves = np.zeros(len(labels), np.int64)
        while len(rows) and len(
            nodes := self.newest(2 * self.forest.least_rows_per_leaf)
        ):
            rows, positions = self.within(nodes, rows, leaves)
            self.split(nodes, self.histogram(nodes, binned, labels, rows, positions))
            feature, low, high, left = self._links[nodes].T.take(positions, axis=1)
            bins = binned.bins_at(rows, feature)
            leaves = left + ((bins >= low) & (bins <= high))

    def _features(self, nodes: np.ndarray) -> np.ndarray:
        sort_keys = random_bits(
            self.draws[nodes, None] + np.arange(self.width, dtype=np.uint64)
        )
        return np.argsort(sort_keys)[:, : self.forest.features_per_split]

    def _purity(self, sums: np.ndarray) -> np.ndarray:
        """Return negative total impurity, up to split-invariant terms. Binary Gini is equivalent to variance."""
        count, total = sums
        if self.forest.impurity != "entropy":
            return total**2 / np.maximum(count, 1)
        pos_term, neg_term, count_term = (
            n * np.log(np.maximum(n, 1)) for n in (total, count - total, count)
        )
        return pos_term + neg_term - count_term


def _fit_binning(df: DataFrame, key_cols: Sequence[str], seed: int) -> Binning:
    """Fit one bin per distinct value for low-cardinality features, and quantile bins for the rest."""
    sample = to_matrix(
        sample_rows(df, key_cols, _BINNING_SAMPLE_SIZE, seed)
        .select("_features")
        .toArrow()["_features"]
    )
    edges = np.full((sample.shape[1], NUM_BINS - 1), np.inf)
    for feature_edges, values in zip(edges, sample.T, strict=True):
        cut_points = np.unique(values)
        if len(cut_points) >= NUM_BINS:
            cut_points = np.unique(
                np.quantile(values, np.arange(1, NUM_BINS) / NUM_BINS, method="lower")
            )
        feature_edges[: len(cut_points)] = cut_points
    return Binning(edges)


def _sampled_row_indices(
    block: Block, forest: ForestParams, tree_id: int
) -> np.ndarray:
    subset, tree_idx = divmod(tree_id, forest.trees)
    return np.flatnonzero(
        block["_subsets"][:, subset]
        & (uniform_draws(block["_draw"], tree_idx) < forest.row_share)
    )


def _top_level_histograms(
    block: Block, binning: Binning, trunks: list[_Subtree], crowded: list[np.ndarray]
) -> list:
    binned = binning(block["_features"])
    histograms = []
    for tree_id, (trunk, nodes) in enumerate(zip(trunks, crowded, strict=True)):
        rows = (
            _sampled_row_indices(block, trunk.forest, tree_id)
            if len(nodes)
            else np.zeros(0, np.int64)
        )
        assignments = trunk.within(nodes, rows, trunk.leaves(binned, rows))
        histograms.append(trunk.histogram(nodes, binned, block["_label"], *assignments))
    return histograms


def _pieces(
    batch: pa.RecordBatch, binning: Binning, trunks: list[_Subtree], max_task_rows: int
) -> Iterator[pa.RecordBatch]:
    """Serialise the batch's training and scoring rows into one chunk per trunk leaf."""
    block = {
        name: to_numpy(batch[name]) for name in ("_id", "_label", "_scored_by", "_draw")
    }
    block["_subsets"], binned = to_matrix(batch["_subsets"]), binning(
        to_matrix(batch["_features"])
    )

    def group_by_leaf(trunk: _Subtree, rows: np.ndarray) -> dict[int, np.ndarray]:
        leaves = trunk.leaves(binned, rows).astype(np.min_scalar_type(len(trunk.draws)))
        sizes = np.bincount(leaves)
        groups = np.split(
            rows[np.argsort(leaves, kind="stable")], np.cumsum(sizes[sizes > 0])
        )
        return dict(zip(np.flatnonzero(sizes).tolist(), groups))

    empty = np.zeros(0, np.int64)
    for tree_id, trunk in enumerate(trunks):
        train_by_leaf = group_by_leaf(
            trunk, _sampled_row_indices(block, trunk.forest, tree_id)
        )
        score_by_leaf = group_by_leaf(
            trunk, np.flatnonzero(block["_scored_by"] == tree_id // trunk.forest.trees)
        )
        chunks = []
        for leaf in train_by_leaf.keys() | score_by_leaf.keys():
            # A leaf that is still oversized cannot be split. Its vote is known, so its rows need not be co-located.
            is_final = bool(trunk.totals[leaf, 0] > max_task_rows)
            train_idx = empty if is_final else train_by_leaf.get(leaf, empty)
            score_idx = score_by_leaf.get(leaf, empty)
            arrays = (
                binned.bins[train_idx],
                block["_label"][train_idx],
                binned.bins[score_idx],
                block["_id"][score_idx],
            )
            chunks.append(
                (
                    tree_id,
                    leaf,
                    is_final,
                    int(block["_id"][0] * is_final),
                    *(arr.tobytes() for arr in arrays),
                )
            )
        if chunks:
            yield pa.record_batch(
                list(map(list, zip(*chunks, strict=True))), _LEAF_CHUNK_SCHEMA
            )


def _subtree_votes(subtree: _Subtree, chunks: pa.Table) -> pa.Table:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(chunks[name].to_pylist()), dtype)

    train_bins, score_bins = (
        DenseBinnedMatrix(unpack_column(name, np.uint8).reshape(-1, subtree.width))
        for name in ("learned", "asked")
    )
    labels = unpack_column(
        "labels", float if subtree.forest.impurity == "variance" else bool
    )
    if not chunks["is_final"][0].as_py():
        subtree.totals[0] = len(labels), labels.sum()
        subtree.grow(train_bins, labels)
    count, total = subtree.totals[
        subtree.leaves(score_bins, np.arange(len(score_bins)))
    ].T
    # A tree with no sampled training rows does not vote.
    votes = np.round(total[count > 0] / count[count > 0] * _VOTE_SCALE) / _VOTE_SCALE
    return pa.table({"_id": unpack_column("ids", np.int64)[count > 0], "vote": votes})
