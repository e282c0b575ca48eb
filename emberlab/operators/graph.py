"""Undirected graphs as DataFrames: numeric ids, degrees, PageRank and connected components."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.operators.ordering import add_row_index
from emberlab.operators.partitioning import (
    SaltedRows,
    is_small,
    salted_join,
    repartition_across_cores,
)
from emberlab.operators.union_find import find_roots
from emberlab.storage import Workspace, materialize, materialize_result

_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class Graph:
    """A graph of `nodes` (`name`, `id`) and `edges` (`src`, `dst`, `first_year`) stored in both directions.

    Ids are assigned from 0 in code point order of the names, so ids and names sort identically.
    """

    nodes: DataFrame
    edges: DataFrame

    @staticmethod
    def write(
        links: DataFrame, src_col: str, dst_col: str, workspace: Workspace
    ) -> None:
        """Write a graph from pairs of node names, dropping self-loops and keeping each edge's earliest year."""
        valid_links = links.where(F.col(src_col) != F.col(dst_col))
        names = valid_links.select(
            F.explode(F.array(src_col, dst_col)).alias("name")
        ).distinct()
        nodes = workspace.write("nodes", add_row_index(names, ["name"], "id"))
        resolved = _look_up(
            valid_links, nodes, "name", "id", {"src": src_col, "dst": dst_col}
        )
        pairs = resolved.groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        workspace.write(
            "edges",
            symmetrise_edges(pairs.agg(F.min("first_year").alias("first_year"))),
        )

    @classmethod
    def read(cls, workspace: Workspace) -> Graph:
        nodes = workspace.read("nodes", "name string, id long")
        return cls(nodes, workspace.read("edges", "src long, dst long, first_year int"))

    def with_ids(self, df: DataFrame, **name_cols: str) -> DataFrame:
        """Add a node id column for each `output_col=name_col` argument. Rows with unknown names are dropped."""
        return _look_up(df, self.nodes, "name", "id", name_cols)

    def with_names(self, df: DataFrame, **id_cols: str) -> DataFrame:
        """Add a node name column for each `output_col=id_col` argument."""
        return _look_up(df, self.nodes, "id", "name", id_cols)


def symmetrise_edges(links: DataFrame) -> DataFrame:
    """Emit each (`src`, `dst`) edge in both directions in a single scan."""
    both_directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return links.select(
        F.inline(both_directions),
        *(name for name in links.columns if name not in ("src", "dst")),
    )


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """Return node degrees as (`id`, `neighbours`). Edges must be distinct and stored in both directions."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("neighbours"))


def pagerank(
    edges: DataFrame, iterations: int = 7, reset_prob: float = 0.1
) -> DataFrame:
    """Return (`id`, `pagerank`), with ranks initialised to 1. Edges must be distinct and stored in both directions."""
    salted_edges = SaltedRows(edges.select("src", "dst"), ["src"], spread_by=["dst"])
    ranks = neighbour_counts(edges).withColumn("pagerank", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        contributions = ranks.select(
            F.col("id").alias("src"),
            (F.col("pagerank") / F.col("neighbours")).alias("share"),
        )
        # A node receives one contribution per neighbour, so counting them avoids a join with the degrees.
        ranks = (
            salted_edges.join(contributions)
            .groupBy(F.col("dst").alias("id"))
            .agg(
                F.count("*").alias("neighbours"),
                (reset_prob + (1 - reset_prob) * F.sum("share")).alias("pagerank"),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
    return ranks.select("id", "pagerank")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (`id`, `component`, `component_size`) for each node in the (`src`, `dst`) edges. Each component
    is labelled with its smallest node id.
    """
    roots = materialize_result(
        links.sparkSession,
        lambda: find_roots(
            repartition_across_cores(links.select("src", "dst"), "src", "dst")
        ),
    )
    components = roots.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return salted_join(roots, components, ["root"], ["id"]).drop("root")


def _look_up(
    df: DataFrame,
    nodes: DataFrame,
    key_col: str,
    value_col: str,
    column_mapping: dict[str, str],
) -> DataFrame:
    can_broadcast = is_small(nodes, F.octet_length("name"))
    source_df = df
    for output_col, join_key in column_mapping.items():
        lookup = nodes.select(
            F.col(key_col).alias(join_key), F.col(value_col).alias(output_col)
        )
        if can_broadcast:
            df = df.join(F.broadcast(lookup), join_key)
        else:
            df = SaltedRows(df, [join_key], df.columns, source_df).join(lookup)
    return df
