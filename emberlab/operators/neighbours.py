"""Exact k-nearest-neighbour search over dense vectors. Input tables have a unique `id` and a `vector`.

Tasks compare bounded blocks by matrix multiplication and emit only the top k per query, never all pairs. A
large corpus is partitioned into k-means cells: a query first searches its own cell, and then only those cells that
the triangle inequality cannot prune. Pruning is ineffective for vectors without cluster structure; they fall back to
the tiled brute-force search used for a small corpus, whose cost grows with the product of both table sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlab.functions.batches import (
    arrow_batch_udf,
    batch_slices,
    squared_distances,
    to_matrix,
    to_numpy,
)
from emberlab.functions.randomness import random_index
from emberlab.models.kmeans import fit_kmeans, nearest_centres
from emberlab.operators.ordering import top_per_group
from emberlab.operators.partitioning import (
    broadcast_if_small,
    fits_broadcast,
    repartition_across_cores,
    stream_tiles,
)
from emberlab.session import get_parallelism
from emberlab.storage import checkpoint, materialize

_PAIRS_PER_PRODUCT = 2**21
_MIN_PAIRS_PER_TASK = 2**26
# Near ties can make every pair in a matrix product a candidate, so cap the number of vector values copied at once.
_VALUES_PER_EXACT_BATCH = 2**17
# Maximum number of blocks on each side of a tile in a brute-force search.
_BLOCKS_PER_TILE = 8


@dataclass(frozen=True)
class NeighbourSearch:
    """Find each query's `count` nearest corpus rows.

    Neighbours are ranked by squared Euclidean distance or, if `min_dot` is set, by the dot product of unit vectors,
    which must then be at least `min_dot`. The metric is rounded to `decimals`, and ties go to the smaller id.
    """

    count: int
    exclude_self: bool = False
    min_dot: float | None = None
    decimals: int = 9
    block_rows: int = 8192

    def run(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return (`id`, `neighbour`, `place`, `squared_distance`, `dot`, `cosine`); zero vectors get a null cosine."""
        # Among duplicate vectors, only those with the smallest ids can be returned as neighbours.
        hashed = corpus.withColumn("hash", F.xxhash64("vector"))
        pruned = top_per_group(
            hashed, ["hash", "vector"], ["id"], self.count + 1
        ).select("id", "vector")
        return self.among_distinct(
            materialize(queries.select("id", "vector")), checkpoint(pruned)
        )

    def among_distinct(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Like `run`, for inputs that are cheap to scan and a corpus without large groups of duplicate vectors."""
        id_type, neighbour_type = (
            df.schema["id"].dataType.simpleString() for df in (queries, corpus)
        )
        metric_fields = "place int, squared_distance double, dot double, cosine double"
        schema = f"id {id_type}, neighbour {neighbour_type}, {metric_fields}"
        row_bytes = 8 * F.size("vector") + F.octet_length(F.col("id").cast("string"))
        num_rows, corpus_bytes = corpus.agg(F.count("*"), F.sum(row_bytes)).first()
        queries = queries.select("id", "vector")
        if fits_broadcast(corpus, corpus_bytes or 0):
            matches = self._search_everywhere(queries, corpus, num_rows, schema)
        else:
            matches = self._search_by_cells(
                materialize(queries), corpus, num_rows, schema
            )
        return (
            matches
            if self.min_dot is None
            else matches.where(F.col("dot") >= self.min_dot)
        )

    def _search_block(
        self, queries: pa.Table | pa.RecordBatch, ids: pa.Array, targets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Search one corpus block on an executor. `ids` must be sorted in ascending order."""
        query_vectors = to_matrix(queries["vector"])
        self_indices = np.full(len(query_vectors), -1)
        if self.exclude_self:
            self_indices = to_numpy(pc.index_in(queries["id"], ids).fill_null(-1))
        for rows, columns in self._shortlists(query_vectors, targets, self_indices):
            distances, dots, norms = _exact_pair_metrics(
                query_vectors, rows, targets, columns
            )
            order = np.lexsort(
                (
                    columns,
                    np.round(
                        distances if self.min_dot is None else -dots, self.decimals
                    ),
                    rows,
                )
            )
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
            top_k = order[ranks <= self.count]
            matches = {
                "id": queries["id"].take(rows[top_k]),
                "neighbour": ids.take(columns[top_k]),
                "place": pa.array(ranks[ranks <= self.count], pa.int32()),
                "squared_distance": distances[top_k],
                "dot": dots[top_k],
                "cosine": pa.array(
                    dots[top_k] / np.where(norms > 0, norms, 1.0)[top_k],
                    mask=norms[top_k] == 0,
                ),
            }
            yield from pa.table(matches).to_batches()

    def _shortlists(
        self, query_vectors: np.ndarray, targets: np.ndarray, self_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (query, target) indices that a fast, less precise matrix product cannot prune."""
        half_squared_norms = np.einsum("ij,ij->i", targets, targets) / 2
        num_groups = min(len(targets), 64 * self.count + 1)
        batch_size = max(32, _PAIRS_PER_PRODUCT // len(targets))
        buffer = np.empty(
            (min(batch_size, len(query_vectors)), len(targets)),
            np.result_type(query_vectors, targets),
        )
        for batch in batch_slices(len(query_vectors), batch_size):
            scores = np.matmul(
                query_vectors[batch], targets.T, out=buffer[: batch.stop - batch.start]
            )
            scores -= half_squared_norms
            self_match_rows = np.flatnonzero(self_indices[batch] >= 0)
            scores[self_match_rows, self_indices[batch][self_match_rows]] = -np.inf
            # If `count` groups of targets each reach this score, lower-scoring targets cannot be in the top k.
            grouped = scores[:, : len(targets) // num_groups * num_groups].reshape(
                len(scores), -1, num_groups
            )
            cutoff = np.sort(grouped.max(axis=1))[:, -min(self.count, num_groups)]
            cutoff -= 2 * 10.0**-self.decimals + 1e-12 * (
                np.abs(cutoff) + (query_vectors[batch] ** 2).sum(axis=1)
            )
            rows, columns = np.divmod(
                np.flatnonzero(scores > cutoff[:, None]), len(targets)
            )
            yield batch.start + rows, columns

    def _search_tiles(self, tiles: PandasCogroupedOps, schema: str) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not len(block):
                return arrow_schema.empty_table()
            block = block.sort_by("id")
            matches = self._search_block(
                queries, block["id"].combine_chunks(), to_matrix(block["vector"])
            )
            return pa.Table.from_batches(matches, arrow_schema)

        return tiles.applyInArrow(search_tile, schema)

    def _search_stream(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer one copy of a tile's corpus block on an executor, then stream the query batches against it."""
        ids, targets = [], None
        for batch in batches:
            num_targets = batch["in_lane"].false_count
            if num_targets:
                chunk = to_matrix(batch["vector"][:num_targets])
                targets = np.empty(0, chunk.dtype) if targets is None else targets
                # Resize in place and copy the ids out of the batch to avoid retaining a second copy of the vectors.
                targets.resize(
                    (len(targets) + num_targets, chunk.shape[1]), refcheck=False
                )
                targets[-num_targets:] = chunk
                ids.append(batch["neighbour"].take(np.arange(num_targets)))
            if ids and num_targets < len(batch):
                yield from self._search_block(
                    batch[num_targets:], pa.concat_arrays(ids), targets
                )

    def _search_everywhere(
        self, queries: DataFrame, corpus: DataFrame, num_rows: int, schema: str
    ) -> DataFrame:
        num_queries = queries.count()
        blocks = self._tile_sides(num_rows)
        min_lanes = (
            min(
                get_parallelism(queries.sparkSession),
                num_queries * num_rows // _MIN_PAIRS_PER_TASK,
            )
            // blocks
        )
        lanes = max(self._tile_sides(num_queries), min_lanes)
        targets = corpus.select(F.col("id").alias("neighbour"), "vector")
        matches = stream_tiles(
            queries, "id", lanes, targets, "neighbour", blocks
        ).mapInArrow(self._search_stream, schema)
        return matches if blocks == 1 else self._best(matches)

    def _tile_sides(self, num_rows: int) -> int:
        return max(1, math.ceil(num_rows / (_BLOCKS_PER_TILE * self.block_rows)))

    def _search_by_cells(
        self, queries: DataFrame, corpus: DataFrame, num_rows: int, schema: str
    ) -> DataFrame:
        # With more than sqrt(num_rows) cells, selecting a query's cells would cost more than searching them.
        num_cells = min(
            4 * math.ceil(num_rows / self.block_rows), math.isqrt(num_rows) + 1
        )
        (kmeans,) = fit_kmeans(
            corpus, "vector", [num_cells], starts=1, max_iterations=4
        )

        def assign_cells(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            cell = nearest_centres(matrix, kmeans.centres)
            centre_distance = np.linalg.norm(matrix - kmeans.centres[cell], axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(cell, pa.int32()), centre_distance], ["cell", "gap"]
            )

        assigned = corpus.select(
            "id",
            "vector",
            arrow_batch_udf(assign_cells, "cell int, gap double")("vector").alias("at"),
        )
        corpus = materialize(assigned.select("id", "vector", "at.*"))
        radii = np.full(len(kmeans.centres), -np.inf)
        for cell, radius in corpus.groupBy("cell").agg(F.max("gap")).collect():
            radii[cell] = radius

        def find_extra_cells(
            vectors: pa.Array, primary_cells: pa.Array, search_radii: pa.Array
        ) -> pa.Array:
            inputs = to_matrix(vectors), to_numpy(primary_cells), to_numpy(search_radii)
            batches = batch_slices(len(vectors), 1 + _PAIRS_PER_PRODUCT // len(radii))
            masks = (
                _cells_within_radius(
                    *(arr[batch] for arr in inputs), kmeans.centres, radii
                )
                for batch in batches
            )
            return pa.array(
                [np.flatnonzero(row) for mask in masks for row in mask],
                pa.list_(pa.int32()),
            )

        primary_probes = queries.withColumn("cell", kmeans.nearest("vector"))
        initial_matches = materialize(
            self._best(self._search_cells(primary_probes, corpus, schema))
        )
        bounds = initial_matches.where(F.col("place") == self.count).select(
            "id", "squared_distance"
        )
        max_squared_distance = (
            math.inf if self.min_dot is None else 2 - 2 * self.min_dot
        )
        search_radius = F.sqrt(
            F.least("squared_distance", F.lit(max_squared_distance))
            + 4 * 10.0**-self.decimals
        )
        extra_cells = arrow_batch_udf(find_extra_cells, "array<int>")(
            "vector", "cell", search_radius
        )
        bounded = primary_probes.join(bounds, "id", "left")
        # Each probed cell shuffles another copy of the query, which pays off only if the bounds prune most cells.
        if (bounded.agg(F.avg(F.size(extra_cells))).first()[0] or 0) > max(
            len(radii) / 2, 4 * self._tile_sides(num_rows)
        ):
            return self._search_everywhere(queries, corpus, num_rows, schema)
        extra_probes = bounded.select(
            "id", "vector", F.explode(extra_cells).alias("cell")
        )
        return self._best(
            initial_matches.unionByName(
                self._search_cells(extra_probes, corpus, schema)
            )
        )

    def _search_cells(
        self, probes: DataFrame, corpus: DataFrame, schema: str
    ) -> DataFrame:
        """Search each probed cell, splitting large cells into blocks and large sets of queries into lanes."""
        probes = materialize(probes)
        num_splits = F.ceil(F.count("*") / self.block_rows)
        lane_counts = probes.groupBy("cell").agg(num_splits.alias("lanes"))
        grid = lane_counts.join(
            corpus.groupBy("cell").agg(num_splits.alias("blocks")), "cell"
        )
        grid = broadcast_if_small(checkpoint(grid))

        def group_by_tile(df: DataFrame, split_axis: str, replicate_axis: str):
            tiled = df.join(grid, "cell").select(
                "id",
                "vector",
                "cell",
                random_index(F.col(f"{split_axis}s"), "id", purpose=split_axis).alias(
                    split_axis
                ),
                F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                    replicate_axis
                ),
            )
            return repartition_across_cores(tiled, "cell", "lane", "block").groupBy(
                "cell", "lane", "block"
            )

        return self._search_tiles(
            group_by_tile(probes, "lane", "block").cogroup(
                group_by_tile(corpus, "block", "lane")
            ),
            schema,
        )

    def _best(self, matches: DataFrame) -> DataFrame:
        distance = F.col("squared_distance") if self.min_dot is None else -F.col("dot")
        return top_per_group(
            matches, ["id"], [F.round(distance, self.decimals), "neighbour"], self.count
        )


def _exact_pair_metrics(
    queries: np.ndarray, rows: np.ndarray, targets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the squared distance, dot product and product of norms for each index pair, with shape (3, pairs)."""
    metrics = np.empty((3, len(rows)))
    for batch in batch_slices(
        len(rows), 1 + _VALUES_PER_EXACT_BATCH // max(targets.shape[1], 1)
    ):
        left = queries[rows[batch]]
        right = targets[columns[batch]]
        norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
        metrics[:, batch] = (
            ((left - right) ** 2).sum(axis=1),
            (left * right).sum(axis=1),
            norm_products,
        )
    return metrics


def _cells_within_radius(
    queries: np.ndarray,
    primary_cells: np.ndarray,
    search_radii: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    """Return a (query, cell) mask of the non-primary cells that may contain a row within the query's search radius.

    A cell lies inside the ball around its centre, and beyond the hyperplane halfway to the primary cell's centre.
    """
    rows = np.arange(len(queries))
    sq_distances = squared_distances(queries, centres)
    separation = np.sqrt(squared_distances(centres[primary_cells], centres))
    plane_distances = (sq_distances - sq_distances[rows, primary_cells, None]) / (
        2 * np.where(separation > 0, separation, np.inf)
    )
    tolerance = 1e-6 * (1 + np.linalg.norm(queries, axis=1))
    mask = (
        np.maximum(np.sqrt(sq_distances) - radii, plane_distances)
        <= (search_radii + tolerance)[:, None]
    )
    mask[rows, primary_cells] = False
    return mask
