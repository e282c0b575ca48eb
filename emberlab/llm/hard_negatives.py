"""Hard negative mining for contrastive training: rows with a different label that score just below a positive.

Each positive defines a score window, and an anchor's windows overlap. Their upper bounds split the score range into
disjoint buckets, called *slots*. Tasks keep only the top-k rows per slot, and a window's negatives are the top rows of
its own slot followed by those of lower slots. A single scoring pass therefore gives exact results for all windows,
without materializing the full score matrix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import batch_slices
from emberlab.functions.expressions import is_finite
from emberlab.functions.randomness import random_index
from emberlab.llm.frames import store, store_and_clean_up
from emberlab.llm.ragged import RaggedArray, is_run_start
from emberlab.operators.ordering import top_per_group

_CANDIDATE_COLUMNS = ("anchor_id", "slot", "vec_id", "score")
_SCORE_BATCH_SIZE = 2**20
_INT64_MIN = np.iinfo(np.int64).min

# Equal-length arrays, one per column in `_CANDIDATE_COLUMNS`.
Candidates = tuple[np.ndarray, ...]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[float, float] = (0.5, 0.95),
    scale: float = 256,
    block_rows: int = 32_768,
) -> DataFrame:
    """Mine training triplets from rows with an integer `vec_id`, an `embedding` and an integer `label`.

    Returns (`anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`).

    Each component x is quantized to floor(`scale` * x), and a row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top `positives` other rows
    with the same label. Each positive gets the top `negatives` rows with a different label whose score falls within
    `window`, given as inclusive fractions of the positive's score. A positive with a negative score thus gets none.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate ids are resolved by keeping the smallest (label, vector). Other columns are used only by
    `is_anchor`. Empty input gives empty output. Vector norms large enough to overflow a 64-bit score raise an error.
    `block_rows` limits the number of anchors and rows per task and does not affect the result.
    """
    if min(positives, negatives, block_rows) < 1 or not 0 <= window[0] < window[1] <= 1:
        raise ValueError(
            "all counts must be positive, and the window an ascending pair of shares"
        )

    def build_triplets() -> DataFrame:
        rows = store(_filter_valid_vectors(vectors, is_anchor))
        anchors = rows.where("is_anchor")
        tiling = _Tiling.of(rows, block_rows, scale)
        same_label = tiling.search(
            anchors.withColumn("limits", F.array()),
            partial(_top_positives, count=positives),
        )
        windows = store(
            _build_score_windows(_merge_top_k(same_label, positives), *window)
        )
        limits = F.array_append(
            F.col("windows.upper"), F.array_min("windows.lower") - 1
        ).alias("limits")
        queries = anchors.join(
            windows.select(F.col("anchor_id").alias("vec_id"), limits), "vec_id"
        )
        slots = _merge_top_k(
            tiling.search(queries, partial(_top_negatives_per_slot, count=negatives)),
            negatives,
        )
        return _select_negatives(windows.join(slots, "anchor_id"), negatives)

    return store_and_clean_up(vectors.sparkSession, build_triplets)


def _filter_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    rows = vectors.where(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", is_finite)
    )
    content = F.struct(
        F.col("label").cast("long").alias("label"),
        "embedding",
        is_anchor.alias("is_anchor"),
    )
    deduplicated = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(content).alias("content")
    )
    return deduplicated.select("vec_id", "content.*")


def _merge_top_k(candidates: DataFrame, count: int) -> DataFrame:
    """Collect each anchor's top `count` rows per slot across all tiles into `best`, by descending score."""
    top_k = top_per_group(
        candidates, ["anchor_id", "slot"], [F.desc("score"), "vec_id"], count
    )
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("slot", "place", "vec_id", "score"))
    )
    return top_k.groupBy("anchor_id").agg(sorted_candidates.alias("best"))


def _build_score_windows(
    positives: DataFrame, min_ratio: float, max_ratio: float
) -> DataFrame:
    """Build each anchor's `windows` in descending order, each a positive with its `lower` and `upper` score bounds."""

    def floor_multiply(score: Column, ratio: float) -> Column:
        numerator, denominator = (
            Fraction(ratio).limit_denominator(10**6).as_integer_ratio()
        )
        scaled = score.cast("decimal(19,0)") * numerator
        return ((scaled - F.pmod(scaled, F.lit(denominator))) / denominator).cast(
            "long"
        )

    def build_window(positive: Column) -> Column:
        score = positive["score"]
        return F.struct(
            positive["vec_id"].alias("positive_id"),
            score.alias("positive_score"),
            (-floor_multiply(-score, min_ratio)).alias("lower"),
            floor_multiply(score, max_ratio).alias("upper"),
        )

    windows = F.filter(
        F.transform("best", build_window),
        lambda window: window["lower"] <= window["upper"],
    )
    return positives.select("anchor_id", windows.alias("windows")).where(
        F.size("windows") > 0
    )


def _select_negatives(anchors: DataFrame, count: int) -> DataFrame:
    windows = anchors.select(
        "anchor_id", "best", F.posexplode("windows").alias("own_slot", "asked")
    )
    matches = F.filter(
        "best",
        lambda row: (row["slot"] >= F.col("own_slot"))
        & (row["score"] >= F.col("asked.lower")),
    )
    ranked = windows.select(
        "anchor_id",
        "asked.*",
        F.posexplode(F.slice(matches, 1, count)).alias("at", "negative"),
    )
    scores = "positive_score", "negative.score AS negative_score"
    return ranked.selectExpr(
        "anchor_id",
        "positive_id",
        "at + 1 AS rank",
        "negative.vec_id AS negative_id",
        *scores,
    )


@dataclass(frozen=True)
class _TileSide:
    """Task-local arrays for either the anchors or the candidate rows of a tile, sorted by id.

    An anchor's `limits` are in descending order, and slot s covers the score range (`limits[s + 1]`, `limits[s]`].
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> _TileSide:
        return _TileSide(*(values[index] for values in vars(self).values()))

    def scores(self, rows: _TileSide) -> Iterator[tuple[_TileSide, np.ndarray]]:
        """Yield batches of anchors with their scores against all `rows`.

        Uses float64 where possible, since it is faster than int64 and exact below 2 ** 53.
        """
        bound = math.prod(
            np.linalg.norm(side.vectors, axis=1).max(initial=1) for side in (self, rows)
        )
        if not bound < 2**63:
            raise OverflowError("scores may not fit into 64 bits; lower the scale")
        left, right = (
            side.vectors.astype(float if bound < 2**52 else np.int64, copy=False)
            for side in (self, rows)
        )
        for batch in batch_slices(
            len(self.ids), max(1, _SCORE_BATCH_SIZE // max(len(rows.ids), 1))
        ):
            yield self[batch], (left[batch] @ right.T).astype(np.int64, copy=False)


@dataclass(frozen=True)
class _Tiling:
    """Blocked cross join of anchors and `rows`, with one tile per pair of blocks.

    Blocks are assigned by id, so frequent labels do not cause skew.
    """

    rows: DataFrame
    row_blocks: int
    anchor_blocks: int
    scale: float

    @classmethod
    def of(cls, rows: DataFrame, block_rows: int, scale: float) -> _Tiling:
        """Choose few large tiles to limit replication of both sides, but at least one tile per core."""
        row_count, anchor_count = rows.selectExpr(
            "count(*)", "count_if(is_anchor)"
        ).first()
        anchor_blocks = max(1, math.ceil(anchor_count / block_rows))
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            rows,
            math.ceil(max(row_count / block_rows, cores / anchor_blocks)),
            anchor_blocks,
            scale,
        )

    def search(
        self,
        anchors: DataFrame,
        selector: Callable[[_TileSide, _TileSide], Iterator[Candidates]],
    ) -> DataFrame:
        """Apply `selector(anchors, rows)` to every tile and return the candidates it yields."""
        scale = self.scale

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("vec_id")
            vectors = np.floor(scale * _pad_to_matrix(tile["embedding"], 0.0))
            limits = _pad_to_matrix(tile["limits"], _INT64_MIN)
            combined = _TileSide(
                tile["vec_id"].to_numpy(), tile["label"].to_numpy(), vectors, limits
            )
            is_anchor = tile["limits"].is_valid().to_numpy()
            candidates = np.hstack(
                [
                    np.zeros((len(_CANDIDATE_COLUMNS), 0), np.int64),
                    *selector(combined[is_anchor], combined[~is_anchor]),
                ]
            )
            return pa.table(list(candidates), names=_CANDIDATE_COLUMNS)

        def replicate_to_tiles(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            num_blocks = {
                "anchor_block": self.anchor_blocks,
                "row_block": self.row_blocks,
            }
            assigned = df.withColumn(
                block_col,
                random_index(num_blocks[block_col], "vec_id", purpose=block_col),
            )
            assigned = assigned.withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other_block_col] - 1))),
            )
            tile = (
                (F.col("anchor_block") * self.row_blocks + F.col("row_block"))
                .cast("int")
                .alias("tile")
            )
            return assigned.select(
                tile,
                "vec_id",
                "label",
                "embedding",
                F.col("limits").cast("array<long>"),
            )

        tiled_anchors = replicate_to_tiles(anchors, "anchor_block", "row_block")
        tiled_rows = replicate_to_tiles(
            self.rows.withColumn("limits", F.lit(None)), "row_block", "anchor_block"
        )
        tiles = tiled_anchors.union(tiled_rows).repartitionById(
            self.anchor_blocks * self.row_blocks, "tile"
        )
        return tiles.groupBy("tile").applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
        )


def _top_positives(
    anchors: _TileSide, rows: _TileSide, count: int
) -> Iterator[Candidates]:
    """Yield each anchor's top `count` rows with the same label, excluding itself, all in slot 0."""
    for label in np.intersect1d(anchors.labels, rows.labels):
        same_label = rows[rows.labels == label]
        for batch, scores in anchors[anchors.labels == label].scores(same_label):
            scores[batch.ids[:, None] == same_label.ids] = _INT64_MIN
            kth = max(len(same_label.ids) - count, 0)
            anchor, row = np.nonzero(
                scores
                >= np.maximum(np.partition(scores, kth)[:, kth, None], _INT64_MIN + 1)
            )
            yield _top_k_per_group(
                batch.ids[anchor],
                np.zeros_like(row),
                same_label.ids[row],
                scores[anchor, row],
                count,
            )


def _top_negatives_per_slot(
    anchors: _TileSide, rows: _TileSide, count: int
) -> Iterator[Candidates]:
    """Yield the top `count` rows with a different label for each anchor and slot."""
    for batch, scores in anchors.scores(rows):
        lower_bound = batch.limits.min(
            axis=1,
            keepdims=True,
            where=batch.limits > _INT64_MIN,
            initial=-_INT64_MIN - 1,
        )
        in_range = (scores > lower_bound) & (scores <= batch.limits[:, :1])
        anchor, row = np.nonzero(in_range & (batch.labels[:, None] != rows.labels))
        score = scores[anchor, row]
        slot = (score[:, None] <= batch.limits[anchor, 1:]).sum(axis=1)
        yield _top_k_per_group(batch.ids[anchor], slot, rows.ids[row], score, count)


def _top_k_per_group(
    anchor: np.ndarray, slot: np.ndarray, ids: np.ndarray, score: np.ndarray, count: int
) -> Candidates:
    """Return the `count` highest-scoring candidates per anchor and slot, breaking ties by input order."""
    order = np.lexsort((-score, slot, anchor))
    positions = np.arange(len(order))
    top_k = order[
        positions
        - np.maximum.accumulate(positions * is_run_start(anchor[order], slot[order]))
        < count
    ]
    return anchor[top_k], slot[top_k], ids[top_k], score[top_k]


def _pad_to_matrix(lists: pa.ChunkedArray, fill_value: float | int) -> np.ndarray:
    """Right-pad the lists into a matrix with one row per list and the dtype of `fill_value`."""
    rows = RaggedArray.of_lists(lists.combine_chunks())
    matrix = np.full((len(rows), rows.lengths.max(initial=0)), fill_value)
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix
