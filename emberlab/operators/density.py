"""Exact grid-based DBSCAN for low-dimensional points (based on Gan and Tao).

Cells are sized so that all points in a cell are within the radius of each other. A cell with enough rows therefore
contains only core points, and dense regions are connected at cell level without pairwise point comparisons.
Points are compared only around sparse cells where cell-level bounds are inconclusive, and between cell pairs
that remain unconnected. Those pairs are recursively bisected and pruned by bounding box distance, and large
cells are split across tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import to_matrix, to_numpy
from emberlab.operators.graph import connected_components
from emberlab.operators.partitioning import (
    broadcast_if_small,
    join_lookup,
    repartition_across_cores,
)
from emberlab.session import distribute_package
from emberlab.storage import materialize

_CLUSTER_PAIR_COLUMNS = ["cluster_id", "other_cluster_id"]
_POINTS_PER_CHUNK = 100_000
_PAIRS_PER_BATCH = 2**14


def dbscan(df: DataFrame, dimensions: int, radius: float, min_points: int) -> DataFrame:
    """Add `point_role` ('core', 'border' or 'noise') and `cluster_id` to (`id`, `point`) rows.

    A row is core if at least `min_points` rows, including itself, lie within `radius`. The cluster id is the
    smallest id among the cluster's core rows; a border row takes the lowest cluster id of its core neighbours.
    """
    grid = _Grid(dimensions, radius)
    distinct_points = df.groupBy("point").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )
    points = materialize(distinct_points.withColumn("cell", grid.cell("point")))
    cells = materialize(grid.summarise(points))

    sparse_points = grid.by_cell(
        points, cells.where(F.col("weight") < min_points).select("cell")
    )
    lower_bounds = (
        grid.visits(sparse_points, cells)
        .groupBy("probe_id", "probe")
        .agg(F.sum(grid.surely_near()).alias("near"))
    )
    unresolved = materialize(
        lower_bounds.where(F.col("near") < min_points).toDF("id", "point", "near")
    )
    exact_counts = (
        grid.near_points(unresolved, cells, points)
        .groupBy("probe_id", "probe")
        .agg(F.sum("weight").alias("near"))
    )
    non_core = materialize(
        exact_counts.where(F.col("near") < min_points).toDF("id", "point", "near")
    )

    core = points.join(broadcast_if_small(non_core.select("id")), "id", "left_anti")
    core_cells = materialize(_cluster_core_cells(grid, core))
    core = grid.by_cell(core, core_cells.select("cell", "cluster_id"))
    border = (
        grid.near_points(non_core, core_cells, core)
        .groupBy("probe")
        .agg(F.min("cluster_id"))
    )
    roles = core.select("point", "cluster_id", F.lit("core").alias("point_role"))
    roles = roles.union(border.withColumn("point_role", F.lit("border")))
    return df.join(roles, "point", "left").fillna("noise", ["point_role"])


@dataclass(frozen=True)
class _Grid:
    dimensions: int
    radius: float

    @property
    def side(self) -> float:
        return self.radius / math.sqrt(self.dimensions) * (1 - 1e-9)

    def cell(self, point_col: str) -> Column:
        return F.expr(
            f"struct({self._each(f'floor({point_col}[#] / {self.side!r}D)', ', ')})"
        )

    def summarise(self, points: DataFrame) -> DataFrame:
        """Return each cell's total `weight`, bounding box (`low`, `high`) and point with the smallest id."""
        return points.groupBy("cell").agg(
            F.sum("weight").alias("weight"),
            F.min("id").alias("first_id"),
            F.expr(f"array({self._each('min_by(point[#], id)', ', ')})").alias("first"),
            F.expr(f"array({self._each('min(point[#])', ', ')})").alias("low"),
            F.expr(f"array({self._each('max(point[#])', ', ')})").alias("high"),
        )

    def boxes_near(
        self, low: str, high: str, other_low: str, other_high: str
    ) -> Column:
        return self._within_radius(
            f"greatest({low}[#] - {other_high}[#], {other_low}[#] - {high}[#], 0D)"
        )

    def are_near(self, point_col: str, other_col: str) -> Column:
        return self._within_radius(f"({point_col}[#] - {other_col}[#])")

    def near_cells(
        self, boxes: DataFrame, low: str, high: str, cells: DataFrame
    ) -> DataFrame:
        """Join each bounding box to the cells within the radius.

        The join key is a coarser tile that contains a bounded number of cells.
        """
        tile_width = math.ceil(2 * math.sqrt(self.dimensions)) + 1
        padded_radius = self.radius * (1 + 1e-9)

        def to_tile_index(coordinate: Column) -> Column:
            return F.floor(F.floor(coordinate / self.side) / tile_width)

        boxes = repartition_across_cores(boxes)
        tile_cols = [f"tile{axis}" for axis in range(self.dimensions)]
        for axis, name in enumerate(tile_cols):
            tile_range = F.sequence(
                to_tile_index(F.col(low)[axis] - padded_radius),
                to_tile_index(F.col(high)[axis] + padded_radius),
            )
            boxes = boxes.withColumn(name, F.explode(tile_range))
        tile_exprs = {
            name: to_tile_index(F.col("low")[axis])
            for axis, name in enumerate(tile_cols)
        }
        tiled_cells = broadcast_if_small(cells, 64 * self.dimensions).withColumns(
            tile_exprs
        )
        return (
            boxes.join(tiled_cells, tile_cols)
            .where(self.boxes_near(low, high, "low", "high"))
            .drop(*tile_cols)
        )

    def visits(self, probes: DataFrame, cells: DataFrame) -> DataFrame:
        """Join each probe point (`probe_id`, `probe`) to the cells within the radius."""
        renamed_probes = probes.select(
            F.col("id").alias("probe_id"), F.col("point").alias("probe")
        )
        return self.near_cells(renamed_probes, "probe", "probe", cells)

    def surely_near(self) -> Column:
        """Return a lower bound on the probe's neighbour count in a cell, from its bounding box and first point."""
        is_box_within_radius = self._within_radius(
            "greatest(probe[#] - low[#], high[#] - probe[#])"
        )
        return (
            F.when(is_box_within_radius, F.col("weight"))
            .when(self.are_near("probe", "first"), 1)
            .otherwise(0)
        )

    def near_points(
        self, probes: DataFrame, cells: DataFrame, points: DataFrame
    ) -> DataFrame:
        """Join each probe point (`probe_id`, `probe`) to the rows of `points` within the radius."""
        candidate_cells = materialize(
            self.visits(probes, cells).select("probe_id", "probe", "cell")
        )
        return self.by_cell(points, candidate_cells).where(
            self.are_near("probe", "point")
        )

    def by_cell(self, points: DataFrame, lookup: DataFrame) -> DataFrame:
        """Join points to a materialized `lookup` on `cell`, avoiding partition skew from large cells."""
        return join_lookup(points, lookup, ["cell"], 32 * self.dimensions)

    def _within_radius(self, delta_sql: str) -> Column:
        return (
            F.sqrt(F.expr(self._each(f"{delta_sql} * {delta_sql}", " + ")))
            <= self.radius
        )

    def _each(self, template: str, separator: str) -> str:
        """Repeat the SQL `template` for each axis, replacing # with the axis index."""
        return separator.join(
            template.replace("#", str(axis)) for axis in range(self.dimensions)
        )


def _cluster_core_cells(grid: _Grid, core: DataFrame) -> DataFrame:
    """Assign a `cluster_id` to each cell that contains core points."""
    cells = materialize(
        grid.summarise(core).withColumnRenamed("first_id", "cluster_id")
    )

    def add_other_prefix(df: DataFrame) -> DataFrame:
        return df.toDF(*(f"other_{name}" for name in df.columns))

    # Comparing only the first points of face-adjacent cells already connects most of each cluster.
    axes = cells.schema["cell"].dataType.names
    adjacent_keys = (
        F.struct(
            *(
                (F.col(f"cell.{axis}") + int(axis == shift_axis)).alias(axis)
                for axis in axes
            )
        )
        for shift_axis in axes
    )
    adjacent_pairs = cells.withColumn(
        "other_cell", F.explode(F.array(*adjacent_keys))
    ).join(add_other_prefix(cells), "other_cell")
    cells = materialize(
        _merge_clusters(
            cells, adjacent_pairs.where(grid.are_near("first", "other_first"))
        )
    )

    candidate_pairs = grid.near_cells(
        add_other_prefix(cells), "other_low", "other_high", cells
    )
    candidate_pairs = materialize(
        candidate_pairs.where(F.col("cluster_id") < F.col("other_cluster_id"))
    )
    connected_pairs = (
        candidate_pairs.where(grid.are_near("first", "other_first"))
        .select(_CLUSTER_PAIR_COLUMNS)
        .distinct()
    )
    unresolved_pairs = materialize(
        candidate_pairs.join(
            connected_pairs, _CLUSTER_PAIR_COLUMNS, "left_anti"
        ).withColumn("gap", F.monotonically_increasing_id())
    )
    return _merge_clusters(
        cells,
        connected_pairs.union(
            _find_connected_clusters(
                grid, unresolved_pairs, core.select("cell", "point")
            )
        ).distinct(),
    )


def _find_connected_clusters(
    grid: _Grid, cell_pairs: DataFrame, points: DataFrame
) -> DataFrame:
    """Return the cluster ids of the cell pairs connected by two points within the radius.

    Cells are split into chunks, and each chunk is compared with every chunk of the other cell.
    """

    def build_side(prefix: str, opposite_prefix: str) -> DataFrame:
        chunk_counts = (
            F.ceil(F.col(f"{side}weight") / _POINTS_PER_CHUNK).alias(f"{side}pieces")
            for side in (prefix, opposite_prefix)
        )
        box_cols = f"{opposite_prefix}low", f"{opposite_prefix}high"
        pair_lookup = cell_pairs.select(
            "gap",
            *_CLUSTER_PAIR_COLUMNS,
            F.col(f"{prefix}cell").alias("cell"),
            *box_cols,
            *chunk_counts,
        )
        candidates = grid.by_cell(points, pair_lookup).where(
            grid.boxes_near("point", "point", *box_cols)
        )
        chunk_id = F.pmod(F.xxhash64("point"), F.col(f"{prefix}pieces")).alias(
            f"{prefix}piece"
        )
        opposite_chunk_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{opposite_prefix}pieces") - 1)
        ).alias(f"{opposite_prefix}piece")
        return candidates.select(
            "gap",
            *_CLUSTER_PAIR_COLUMNS,
            "point",
            F.lit(bool(prefix)).alias("is_other"),
            chunk_id,
            opposite_chunk_ids,
        )

    def emit_if_connected(group: pa.Table) -> pa.Table:
        coordinates = to_matrix(group["point"]).astype(float)
        is_other = to_numpy(group["is_other"])
        return group.select(_CLUSTER_PAIR_COLUMNS).slice(
            0,
            int(
                _any_within_radius(
                    coordinates[~is_other], coordinates[is_other], grid.radius
                )
            ),
        )

    distribute_package(points.sparkSession)
    group_cols = ("gap", "piece", "other_piece")
    chunked_points = build_side("", "other_").unionByName(build_side("other_", ""))
    return (
        repartition_across_cores(chunked_points, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(
            emit_if_connected, cell_pairs.select(_CLUSTER_PAIR_COLUMNS).schema
        )
    )


def _any_within_radius(left: np.ndarray, right: np.ndarray, radius: float) -> bool:
    """Return whether any point in `left` is within `radius` of a point in `right`. Runs on executors."""

    def is_within_radius(deltas: np.ndarray) -> np.ndarray:
        # Sum one axis at a time to match the floating-point rounding of `_Grid.are_near`.
        return (
            np.sqrt(sum(delta * delta for delta in np.moveaxis(deltas, -1, 0)))
            <= radius
        )

    def prune_by_bounding_box(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (
            points[
                is_within_radius(
                    points - points.clip(targets.min(axis=0), targets.max(axis=0))
                )
            ]
            if len(targets)
            else targets
        )

    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        right = prune_by_bounding_box(right, left)
        smaller, larger = sorted([prune_by_bounding_box(left, right), right], key=len)
        if len(smaller) * len(larger) > _PAIRS_PER_BATCH:
            order = np.argsort(larger[:, np.ptp(larger, axis=0).argmax()])
            stack += [(larger[half], smaller) for half in np.array_split(order, 2)]
        elif is_within_radius(smaller[:, None] - larger).any():
            return True
    return False


def _merge_clusters(cells: DataFrame, connected_pairs: DataFrame) -> DataFrame:
    edges = materialize(
        connected_pairs.select(
            F.col("cluster_id").alias("src"), F.col("other_cluster_id").alias("dst")
        )
    )
    components = connected_components(edges).select(
        F.col("id").alias("cluster_id"), "component"
    )
    joined = cells.join(components, "cluster_id", "left")
    return joined.withColumn("cluster_id", F.coalesce("component", "cluster_id")).drop(
        "component"
    )
