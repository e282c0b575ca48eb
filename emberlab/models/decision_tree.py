"""A single regression tree with exact split thresholds, for interpretable segmentation.

Every distinct value in a leaf is a candidate threshold. Rows are pre-aggregated by value and the cumulative sums are
computed over range partitions, so neither a large leaf nor a frequent value causes task skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from emberlab.models.trees import TreeBuilder, Node
from emberlab.operators.ordering import first_per_group, running_totals
from emberlab.sources.tables import create_summary_table
from emberlab.storage import materialize, scratch

# Gains that are equal when rounded to this many decimal places are treated as ties.
_DECIMALS = 6


class DecisionTree:
    """Regression tree that predicts the mean `target` of each leaf. It grows best-first by reduction in the sum of
    squared errors, until it has `max_leaves` leaves or no split has positive gain.

    `features` maps names to non-null numeric columns. Rows with a missing target are ignored. A row goes left if its
    value is at most the threshold. Ties are broken by path, then feature name, then threshold, all ascending.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Mapping[str, Column],
        target: str,
        max_leaves: int,
    ):
        if max_leaves < 1:
            raise ValueError(f"a tree has at least one leaf, not {max_leaves}")
        self._spark = rows.sparkSession
        self._names = sorted(features)
        self._values = F.array(*(features[name] for name in self._names))
        train_df = rows.select(
            self._values.alias("values"), F.col(target).cast("double").alias("target")
        ).dropna()
        self._value_type = train_df.schema["values"].dataType.elementType.simpleString()
        self._growth = TreeBuilder(
            max_leaves, priority=lambda gain: round(gain, _DECIMALS)
        )
        with scratch(self._spark):
            self._grow(materialize(train_df))

    def leaf(self) -> Column:
        """Return a column expression for each row's leaf path, computed from its features."""
        return self._leaf_of(self._values)

    def describe(self) -> DataFrame:
        """Return each node's `path`, `row_count` and `mean_target`, and its split `feature`, `threshold` and `gain`."""
        split_nodes = set(self._growth.splits())

        def describe_node(node: Node) -> tuple:
            count, total = node.totals
            split = (
                (self._names[node.split[0]], node.split[1], node.gain)
                if node in split_nodes
                else (None, None, None)
            )
            return node.path, int(count), total / count, *split

        schema = f"path string, row_count long, mean_target double, feature string, threshold {self._value_type}"
        records = [
            describe_node(node) for node in self._growth.nodes() if node.totals[0]
        ]
        return create_summary_table(self._spark, records, f"{schema}, gain double")

    def _grow(self, train_df: DataFrame) -> None:
        root = self._growth.root
        root.totals = np.array(
            train_df.agg(F.count("*"), F.sum("target")).fillna(0).first(), float
        )
        frontier = [root]
        while frontier:
            assigned_df = train_df.withColumn("path", self._leaf_of(F.col("values")))
            best_splits = _find_best_splits(
                assigned_df.where(F.col("path").isin([node.path for node in frontier]))
            )
            for node in frontier:
                if best := best_splits.get(node.path):
                    node.settle(
                        best.gain,
                        (best.input, best.value),
                        node.totals - (best.rows, best.targets),
                    )
                else:
                    node.settle()
            frontier = [
                child for node in self._growth.open_splits() for child in node.children
            ]

    def _leaf_of(self, values: Column) -> Column:
        def add_split_expr(exprs: dict[Node, Column], node: Node) -> dict[Node, Column]:
            left, right = (
                exprs.get(child, F.lit(child.path)) for child in node.children
            )
            return {
                **exprs,
                node: F.when(values[node.split[0]] <= node.split[1], left).otherwise(
                    right
                ),
            }

        return reduce(add_split_expr, reversed(self._growth.splits()), {}).get(
            self._growth.root, F.lit(self._growth.root.path)
        )


def _find_best_splits(assigned_df: DataFrame) -> dict[str, Row]:
    """Return the best split per `path`: its `input`, `value` and `gain`, and the left child's `rows` and `targets`."""
    exploded_df = assigned_df.select(
        "path", "target", F.posexplode("values").alias("input", "value")
    )
    stats_df = exploded_df.groupBy("path", "input", "value").agg(
        F.sum(F.lit(1.0)).alias("count"), F.sum("target").alias("sum")
    )
    cumulative_df = running_totals(
        stats_df, ["value"], {"rows": "count", "targets": "sum"}, ["path", "input"]
    )
    gain = "try_divide(pow(targets * rows_total - targets_total * rows, 2), rows_total * rows * (rows_total - rows))"
    splits_df = cumulative_df.withColumn("gain", F.expr(gain)).withColumn(
        "rounded", F.round("gain", _DECIMALS)
    )
    best_df = first_per_group(
        splits_df.where("rounded > 0"), ["path"], [F.desc("rounded"), "input", "value"]
    )
    return {row.path: row for row in best_df.collect()}
