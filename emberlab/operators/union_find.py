"""Distributed union-find over an edge list too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlab.functions.randomness import random_bits
from emberlab.operators.partitioning import join_lookup
from emberlab.session import distribute_package
from emberlab.storage import materialize


def find_roots(edges: DataFrame, level: int = 0) -> DataFrame:
    """Map each vertex `id` in `edges` (two id columns) to the `root` vertex of its connected component.

    Each task runs union-find on its own edges. A vertex in several local components creates edges between their
    roots, which are merged recursively until every vertex has one root. Roots are randomized at each level, so
    paths shrink by a constant factor regardless of id order. A high-degree vertex shuffles one root per batch
    rather than one per edge.
    """
    distribute_package(edges.sparkSession)
    forests = edges.mapInArrow(
        partial(_union_find_batches, seed=level), "id long, root long"
    )
    root_sets = materialize(
        forests.groupBy("id").agg(F.array_sort(F.collect_set("root")).alias("roots"))
    )
    min_root = F.col("roots")[0]
    labelled = root_sets.select("id", min_root.alias("root"))
    root_edges = root_sets.select(
        min_root.alias("one"), F.explode("roots").alias("other")
    ).where("one != other")
    if root_edges.isEmpty():
        return labelled
    relabelled = join_lookup(
        labelled,
        find_roots(root_edges, level + 1).toDF("root", "new_root"),
        ["root"],
        how="left",
    )
    return materialize(
        relabelled.select("id", F.coalesce("new_root", "root").alias("root"))
    )


def _union_find_batches(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = np.array([column.to_numpy() for column in batch.columns], np.int64)
        _, first_indices, nodes = np.unique(
            random_bits(endpoints, seed), return_index=True, return_inverse=True
        )
        ids = endpoints.ravel()[first_indices]
        parent = np.arange(len(first_indices))
        while ((roots := parent[nodes])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
        yield pa.record_batch({"id": ids, "root": ids[parent]})
