"""Gradient-boosted trees built from per-task histograms that Spark aggregates.

Each tree is fitted to the residuals of all earlier trees. A pass over the data builds a histogram only for the smaller
child of each new split and derives the sibling's by subtraction from the parent. Cross-validation models share these
passes. MLlib's booster has no leaf limit, sparse histograms, per-tree feature sampling, Newton steps or
regularisation, and it takes its split points from a sample.

A tree takes one pass per level unless it has a *draft*: a speculative version grown alongside earlier trees, using
margins that are a few trees stale. Its first pass then builds histograms for all draft nodes at once with the current
gradients, and further passes are needed only below splits that differ from the draft. Drafts affect which histograms
are computed in each pass, but never the resulting tree.

For large fits, each ensemble's split search runs in a task, which also caches the parent histograms for the next
pass. Only the partially built trees are then collected.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from emberlab.functions.randomness import DEFAULT_SEED, uniform_draws
from emberlab.models.histograms import Binning, Histogram, Regularisation
from emberlab.models.training import Block, CompositeStatistic, TrainingRows
from emberlab.models.trees import TreeBuilder, Node, Tree, TreeEnsemble
from emberlab.session import run_concurrently


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one ensemble. `loss` is 'logistic' for 0/1 labels, or 'squared'.

    Tree size is limited by `depth`, by `max_leaves` (which enables best-first growth), or by both. Features are read
    from `column`, optionally restricted to the indices in `features`. Each tree samples a `feature_share` fraction of
    them, and each level samples a `level_feature_share` fraction of the tree's features. `l1` and `l2` regularise leaf
    values, and a split must reduce the loss by more than `min_gain`. `drafts` is the number of upcoming trees to grow
    speculatively; two or three speed up training at low learning rates.
    """

    trees: int
    depth: int | None
    learning_rate: float
    loss: str = "logistic"
    max_leaves: int | None = None
    row_share: float = 1.0
    feature_share: float = 1.0
    level_feature_share: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    min_gain: float = 0.0
    min_child_weight: float = 1.0
    column: str = "features"
    features: range | None = None
    drafts: int = 0

    def __post_init__(self) -> None:
        if self.loss not in _LOSSES:
            raise ValueError(f"unknown loss {self.loss!r}")
        limits = [limit for limit in (self.depth, self.max_leaves) if limit is not None]
        if (
            min(self.trees, *limits or [0]) < 1
            or min(self.l1, self.l2, self.min_gain, self.min_child_weight) < 0
        ):
            raise ValueError(
                "an ensemble needs a tree and a limit to its size, and no penalty may be negative"
            )
        if not all(
            0 < fraction <= 1
            for fraction in (
                self.row_share,
                self.feature_share,
                self.level_feature_share,
            )
        ):
            raise ValueError(
                "shares of rows and features must be above 0 and at most 1"
            )


class Loss(ABC):
    """Objective that an ensemble minimises. `train_mask` selects the training rows of a block."""

    @abstractmethod
    def derivatives(
        self, block: Block, margins: np.ndarray, train_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradients and Hessians for the training rows, with shape (2, rows)."""

    @abstractmethod
    def watch(self, block: Block, margins: np.ndarray, train_mask: np.ndarray) -> Any:
        """Return evaluation statistics that can be summed across blocks."""

    def figures(self, watched: Any) -> np.ndarray:
        """Return the training and validation metrics, with NaN for an empty set."""
        sums, counts = watched
        return sums / np.where(counts > 0, counts, np.nan)

    def before_tree(self, training: TrainingRows, ensemble: EnsembleBuilder) -> Loss:
        """Return the loss with any cross-block state needed to compute the next tree's derivatives."""
        return self


class _SquaredLoss(Loss):
    def base(self, count: int, label_sum: float) -> float:
        return label_sum / max(count, 1)

    def derivatives(
        self, block: Block, margins: np.ndarray, train_mask: np.ndarray
    ) -> np.ndarray:
        errors = (margins - block["label"])[train_mask]
        return np.array([errors, np.ones(len(errors))])

    def watch(
        self, block: Block, margins: np.ndarray, train_mask: np.ndarray
    ) -> np.ndarray:
        return sum_by_train_validation((margins - block["label"]) ** 2, train_mask)


class _LogisticLoss(Loss):
    def base(self, count: int, label_sum: float) -> float:
        return float(np.log((label_sum + 0.5) / (count - label_sum + 0.5)))

    def derivatives(
        self, block: Block, margins: np.ndarray, train_mask: np.ndarray
    ) -> np.ndarray:
        probs = (1 + np.tanh(margins[train_mask] / 2)) / 2
        return np.array([probs - block["label"][train_mask], probs * (1 - probs)])

    def watch(
        self, block: Block, margins: np.ndarray, train_mask: np.ndarray
    ) -> np.ndarray:
        return sum_by_train_validation(
            np.logaddexp(0, margins) - block["label"] * margins, train_mask
        )


_LOSSES = {"squared": _SquaredLoss(), "logistic": _LogisticLoss()}
# Histograms only store bins with a nonzero Hessian, so every row needs a positive one.
_MIN_HESSIAN = 1e-16
# Checkpoint margins and gradients at the start of a tree if the last checkpoint is at least this many passes old.
# Otherwise, each pass recomputes them.
_CHECKPOINT_INTERVAL = 12


def sum_by_train_validation(values: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    """Return the sums and counts of `values` for the training and validation rows."""
    return np.array(
        [np.bincount(~train_mask, values, 2), np.bincount(~train_mask, minlength=2)],
        float,
    )


def fit_boosted_trees(
    df: DataFrame,
    key_cols: Sequence[str],
    num_features: int | Mapping[str, int],
    models: Sequence[tuple[BoostingParams, Column]],
    seed: int = DEFAULT_SEED,
    go_on: Callable[[list[TreeEnsemble]], bool] | None = None,
    watch: bool = False,
) -> list[TreeEnsemble]:
    """Fit one ensemble per (params, subset) pair on `df`, which has `label` and `features` columns.

    Features are a dense array or a sparse map; each split learns a default direction for missing values. If the models
    read different columns, `num_features` maps each column to its feature count. The `go_on` callback receives the
    ensembles after each boosting round and returns false to stop early. With `watch`, each ensemble's `curve` records
    its mean loss on its training subset and on the remaining rows.
    """
    widths = (
        num_features
        if isinstance(num_features, Mapping)
        else {"features": num_features}
    )
    subsets = F.array(*(subset for _, subset in models))
    columns = {
        **{name: name for name in widths},
        "label": F.col("label").cast("double"),
        "subsets": subsets,
    }
    train_df = df.where(F.array_contains(subsets, True))
    binning_jobs = (
        partial(Binning.fit, train_df, name, count) for name, count in widths.items()
    )
    binnings = dict(
        zip(widths, run_concurrently(df.sparkSession, *binning_jobs), strict=True)
    )

    def compute_label_stats(block: Block, _) -> list[np.ndarray]:
        return [block["subsets"].sum(0), block["label"] @ block["subsets"]]

    # Each task returns an entry for every feature it sees, so use fewer tasks for wide rows.
    min_rows = 2000 + sum(widths.values()) // 8
    with TrainingRows(
        df if watch else train_df, key_cols, columns, seed, min_rows, few_tasks=True
    ) as training:
        counts, sums = training.total(
            compute_label_stats, size=2 * len(models)
        ) or np.zeros((2, len(models)))
        ensembles = []
        for model_idx, (params, _) in enumerate(models):
            loss, sparse = _LOSSES[params.loss], isinstance(
                df.schema[params.column].dataType, MapType
            )
            base = loss.base(counts[model_idx], sums[model_idx])
            ensembles.append(
                EnsembleBuilder(
                    params, loss, binnings[params.column], seed, model_idx, base, sparse
                )
            )
        return boost(training, ensembles, go_on, watch)


def boost(
    training: TrainingRows,
    ensembles: Sequence[EnsembleBuilder],
    go_on: Callable[[list[TreeEnsemble]], bool] | None = None,
    watch: bool = False,
) -> list[TreeEnsemble]:
    """Train the ensembles on rows containing their feature columns and one `subsets` flag per ensemble."""
    binnings = {builder.settings.column: builder.binning for builder in ensembles}
    training.rewrite(
        partial(
            _bin_block, binnings=binnings, bases=[builder.base for builder in ensembles]
        )
    )
    max_trees = (
        max(builder.settings.trees for builder in ensembles) if training.count else 0
    )
    for count in range(1, max_trees + 1) if go_on else [max_trees]:
        _grow_ensembles(count, training, ensembles, watch)
        if go_on and not go_on([builder.fitted() for builder in ensembles]):
            break
    if watch and training.count:
        rounds = [builder.next_round() for builder in ensembles]
        stats = training.total(
            lambda block, payload: [r.watch(block) for r in payload],
            rounds,
            size=4 * len(rounds),
        )
        for ensemble, eval_stats in zip(ensembles, stats, strict=True):
            ensemble.note(eval_stats)
    return [builder.fitted() for builder in ensembles]


class EnsembleBuilder:
    """Training state for one ensemble, fitted on the rows where `subsets[number]` is true."""

    def __init__(
        self,
        params: BoostingParams,
        loss: Loss,
        binning: Binning,
        seed: int,
        number: int = 0,
        base: float = 0.0,
        sparse: bool = False,
    ):
        self.settings = params
        self.loss = loss
        self.binning = binning
        self.number = number
        self.base = base
        self.rule = Regularisation(
            params.l1, params.l2, params.min_gain, params.min_child_weight
        )
        self._search = _SplitSearchConfig(
            params,
            self.rule,
            binning.width,
            binning.edges.size + binning.width,
            seed,
            sparse,
        )
        self.trees: list[Tree] = []
        self.watched: Any = None
        self.stored_trees = 0
        self.growing: list[_TreeBuilder] = []
        self._curve: list[np.ndarray] = []

    def next_round(self) -> BoostingRound:
        return BoostingRound(
            self.number,
            self.settings.column,
            self.trees[self.stored_trees :],
            self.loss,
        )

    @property
    def is_between_trees(self) -> bool:
        return not (self.growing and self.growing[0].counted)

    def start_tree(self, training: TrainingRows) -> None:
        """Set `growing` to the next tree, followed by the drafts of subsequent trees."""
        self.loss = self.loss.before_tree(training, self)
        tree_idx = len(self.trees)
        drafts = self.growing[1:]
        lookahead = range(
            tree_idx + len(drafts),
            min(tree_idx + self.settings.drafts + 1, self.settings.trees),
        )
        current, *upcoming = *drafts, *(
            _TreeBuilder(self._search, i, [Node("T")]) for i in lookahead
        )
        self.growing = [
            _TreeBuilder(self._search, tree_idx, current.growth.explored()),
            *upcoming,
        ]

    def unfinished(self) -> list[_TreeBuilder]:
        return [tree for tree in self.growing if tree.counted]

    def adopt(self, updated_trees: dict[int, _TreeBuilder]) -> None:
        """Replace the `unfinished` trees with the results of a pass, keyed by tree index."""
        self.growing = [updated_trees.get(tree.number, tree) for tree in self.growing]
        if self.is_between_trees:
            rate = self.settings.learning_rate
            self.trees.append(
                Tree.of(
                    self.growing[0].growth.nodes(),
                    lambda sums: rate * self.rule.step(sums),
                )
            )

    def note(self, watched: Any) -> None:
        self.watched = watched
        if self.trees:
            self._curve.append(self.loss.figures(watched))

    def fitted(self) -> TreeEnsemble:
        return TreeEnsemble(
            self.binning,
            self.base,
            list(self.trees),
            np.array(self._curve).reshape(-1, 2),
        )


class BoostingRound(NamedTuple):
    """Ensemble state sent to tasks. `latest` holds the trees not yet included in the checkpointed margins."""

    model: int
    column: str
    latest: list[Tree]
    loss: Loss

    def margins(self, block: Block) -> np.ndarray:
        return sum(
            (tree.predict(block[self.column]) for tree in self.latest),
            block["progress"][self.model].margins,
        )

    def watch(self, block: Block, margins: np.ndarray | None = None) -> Any:
        train_mask = block["subsets"][:, self.model]
        return self.loss.watch(
            block, self.margins(block) if margins is None else margins, train_mask
        )

    def progress(self, block: Block) -> _BlockState:
        if (
            not self.latest
            and (cached_state := block["progress"][self.model]).weights is not None
        ):
            return cached_state
        margins = self.margins(block)
        weights = self.loss.derivatives(block, margins, block["subsets"][:, self.model])
        np.maximum(weights[1], _MIN_HESSIAN, out=weights[1])
        return _BlockState(margins, weights)


class _BlockState(NamedTuple):
    """Per-block state for one ensemble: margins for all rows, plus gradients and Hessians for the training rows."""

    margins: np.ndarray
    weights: np.ndarray | None = None


class _HistogramRequest(NamedTuple):
    """Request for the histograms of the nodes in a partial `tree` that have a non-negative entry in `numbers`."""

    tree_no: int
    row_share: float
    tree: Tree
    numbers: np.ndarray
    features: np.ndarray | None

    def answer(
        self, block: Block, boosting_round: BoostingRound, weights: np.ndarray
    ) -> tuple[Histogram, np.ndarray]:
        """Return the block's histogram and the gradient and Hessian sums over all rows sampled for the tree."""
        binned = block[boosting_round.column]
        rows = np.flatnonzero(block["subsets"][:, boosting_round.model])
        if self.row_share < 1:
            sample_mask = (
                uniform_draws(block["draw"].take(rows), self.tree_no) < self.row_share
            )
            rows = rows.compress(sample_mask)
            weights = weights.compress(sample_mask, axis=1)
        nodes = self.numbers.take(self.tree.leaves(binned, rows))
        selected = np.flatnonzero(nodes >= 0)
        histogram_inputs = (
            rows.take(selected),
            nodes.take(selected),
            weights.take(selected, axis=1),
        )
        return binned.histogram(*histogram_inputs, self.features), weights.sum(axis=1)


class _SplitSearchConfig(NamedTuple):
    """Split search configuration for an ensemble. `bins` is the total bin count across all `width` features."""

    settings: BoostingParams
    rule: Regularisation
    width: int
    bins: int
    seed: int
    sparse: bool

    def drawn_features(self, tree_idx: int, level: int | None = None) -> np.ndarray:
        """Sample the candidate split features for a tree or one of its levels."""
        params = self.settings
        selected = (
            np.arange(self.width)
            if params.features is None
            else np.array(params.features, int)
        )
        stages = [(params.feature_share, 0)] + (
            [] if level is None else [(params.level_feature_share, level + 1)]
        )
        for fraction, stream_id in stages:
            if fraction < 1:
                shuffled = np.random.default_rng(
                    [self.seed, tree_idx, stream_id]
                ).permutation(selected)
                selected = shuffled[: max(1, round(fraction * len(selected)))]
        return selected


class _TreeBuilder:
    """Builder for tree `number` of an ensemble, or its draft. The first pass covers the leaves of `draft_nodes`."""

    def __init__(
        self, config: _SplitSearchConfig, number: int, draft_nodes: list[Node]
    ):
        self.search = config
        self.number = number
        self._guess = draft_nodes
        self.growth = TreeBuilder(config.settings.max_leaves, config.settings.depth)
        self.counted = [
            node
            for node in draft_nodes
            if not node.children or node.children[0] not in draft_nodes
        ]
        self._parents: list[Node] = []
        self._features = None if config.sparse else config.drawn_features(number)

    @property
    def size(self) -> int:
        """Upper bound on the number of values in the next histogram."""
        return 3 * len(self.counted) * self.search.bins

    def request(self) -> _HistogramRequest:
        nodes = self._guess or self.growth.nodes()
        slot_by_node = {node: i for i, node in enumerate(self.counted)}
        slots = np.array([slot_by_node.get(node, -1) for node in nodes])
        return _HistogramRequest(
            self.number,
            self.search.settings.row_share,
            Tree.of(nodes),
            slots,
            self._features,
        )

    def deepen(
        self, histogram: Histogram, totals: np.ndarray, kept: dict[str, Histogram]
    ) -> dict[str, Histogram]:
        """Find all splits that the last requested histogram determines, and select the nodes for the next pass.

        Both `kept` and the result map node paths to cached parent histograms that may still be needed for subtraction.
        """
        by_node = dict(
            zip(
                self.counted,
                histogram.by_node(len(self.counted), self.search.width),
                strict=True,
            )
        )
        if self._guess:
            self.growth.root.totals, kept = totals, {}
            self._follow_guess(by_node, kept)
        else:
            for parent, child in zip(self._parents, self.counted, strict=True):
                by_node[parent.children[child is parent.children[0]]] = (
                    kept[parent.path] - by_node[child]
                )
            self._examine(by_node, kept)
        self.counted = [
            min(node.children, key=lambda child: child.totals[1])
            for node in self._parents
        ]
        return kept if self.counted else {}

    def _follow_guess(
        self, histograms: dict[Node, Histogram], kept: dict[str, Histogram]
    ) -> None:
        """Reuse draft histograms while the splits agree, matching each node to the draft node with the same rows."""
        for node in reversed(self._guess):
            if node not in histograms:
                histograms[node] = (
                    histograms[node.children[0]] + histograms[node.children[1]]
                )
        matches, self._guess = {self.growth.root: self._guess[0]}, []
        while matches:
            self._examine(
                {node: histograms[draft_node] for node, draft_node in matches.items()},
                kept,
            )
            confirmed = [
                node
                for node in self._parents
                if node in matches and matches[node].split == node.split
            ]
            pairs = (
                pair
                for node in confirmed
                for pair in zip(node.children, matches[node].children, strict=True)
            )
            matches = {
                child: draft_node
                for child, draft_node in pairs
                if draft_node in histograms
            }

    def _examine(
        self, histograms: dict[Node, Histogram], kept: dict[str, Histogram]
    ) -> None:
        config, width = self.search, self.search.width
        for level, group in groupby(histograms, key=lambda node: len(node.path) - 1):
            nodes, feature_mask = list(group), np.zeros(width, bool)
            feature_mask[config.drawn_features(self.number, level)] = True
            combined = Histogram.side_by_side(
                [histograms[node] for node in nodes], width
            )
            totals = np.array([node.totals for node in nodes]).T
            best_splits = combined.best_splits(
                totals, width, config.rule, feature_mask, config.sparse
            )
            for i, node in enumerate(nodes):
                node.settle(*best_splits.get(i, ()))
                kept.pop(node.path[:-1], None)
        kept.update(
            {
                node.path: histogram
                for node, histogram in histograms.items()
                if node.children
            }
        )
        self._parents = self.growth.open_splits()


def _grow_ensembles(
    count: int,
    training: TrainingRows,
    ensembles: Sequence[EnsembleBuilder],
    watch: bool,
) -> None:
    """Grow each ensemble to at most `count` trees. Each starts its next tree without waiting for the others."""
    checkpoint_age = _CHECKPOINT_INTERVAL
    while active := [
        builder
        for builder in ensembles
        if len(builder.trees) < min(count, builder.settings.trees)
    ]:
        starting = [builder for builder in active if builder.is_between_trees]
        for ensemble in starting:
            ensemble.start_tree(training)
        if starting and checkpoint_age >= _CHECKPOINT_INTERVAL:
            training.advance(
                partial(
                    _update_block_state,
                    rounds={builder.number: builder.next_round() for builder in active},
                )
            )
            checkpoint_age = 0
            for ensemble in active:
                ensemble.stored_trees = len(ensemble.trees)
        eval_ids = {builder.number for builder in starting if watch}
        pending = {
            builder: builder.unfinished() if builder in active else []
            for builder in ensembles
        }
        requests = [
            (builder.next_round(), [tree.request() for tree in trees])
            for builder, trees in pending.items()
        ]
        size = sum(tree.size for trees in pending.values() for tree in trees)
        grow_fns = [partial(_grow_one_level, trees) for trees in pending.values()]
        remaining = max(
            builder.settings.trees - len(builder.trees) for builder in active
        )
        results = training.decide(
            partial(_compute_block_stats, watched=eval_ids),
            requests,
            grow_fns,
            size=size,
            repeats=remaining,
        )
        for ensemble, (eval_stats, updated_trees) in zip(
            ensembles, results, strict=True
        ):
            if ensemble.number in eval_ids:
                ensemble.note(eval_stats)
            if updated_trees:
                ensemble.adopt(updated_trees)
        checkpoint_age += 1


def _bin_block(block: Block, binnings: dict[str, Binning], bases: list[float]) -> Block:
    states = [_BlockState(np.full(len(block["draw"]), base)) for base in bases]
    return {
        **block,
        **{name: binning(block[name]) for name, binning in binnings.items()},
        "progress": states,
    }


def _update_block_state(block: Block, rounds: dict[int, BoostingRound]) -> Block:
    states = enumerate(block["progress"])
    return {
        **block,
        "progress": [
            rounds[i].progress(block) if i in rounds else state for i, state in states
        ],
    }


def _compute_block_stats(
    block: Block,
    requests: list[tuple[BoostingRound, list[_HistogramRequest]]],
    watched: set[int],
) -> list[CompositeStatistic]:
    """Return each ensemble's evaluation statistics (0 if not in `watched`), followed by its histograms and totals."""

    def compute_stats(
        boosting_round: BoostingRound, reqs: list[_HistogramRequest]
    ) -> CompositeStatistic:
        margins, weights = boosting_round.progress(block)
        eval_stats = (
            boosting_round.watch(block, margins)
            if boosting_round.model in watched
            else 0
        )
        return CompositeStatistic(
            [
                eval_stats,
                *(
                    CompositeStatistic(req.answer(block, boosting_round, weights))
                    for req in reqs
                ),
            ]
        )

    return [
        compute_stats(boosting_round, reqs) if reqs else CompositeStatistic([0])
        for boosting_round, reqs in requests
    ]


def _grow_one_level(
    trees: list[_TreeBuilder],
    measured: CompositeStatistic,
    kept: dict[int, dict] | None,
) -> tuple[tuple, dict[int, dict]]:
    """Return one ensemble's evaluation statistics and updated trees, plus the histograms cached for the next pass."""
    (eval_stats, *tree_stats), kept = measured, kept or {}
    for tree, stats in zip(trees, tree_stats, strict=True):
        if parent_histograms := tree.deepen(*stats, kept.pop(tree.number, {})):
            kept[tree.number] = parent_histograms
    return (eval_stats, {tree.number: tree for tree in trees}), kept
