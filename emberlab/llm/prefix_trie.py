"""A trie of shared conversation prefixes, used to measure the savings from prefix caching or tree training.

A *branch* is a conversation whose first turns are replaced by those of a base conversation. Its full text is never
materialised. Instead, each prefix is represented by a product of fingerprints (the base's leading turns and the
branch's later turns) plus a reference to its last stored turn. Prefixes are grouped into nodes by fingerprint, and the
references are used to rule out hash collisions. The number of Spark jobs does not depend on the depth of the trie.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlab.llm.fingerprints import Fingerprints
from emberlab.llm.frames import store, store_and_clean_up, text_or_empty
from emberlab.operators.partitioning import salted_join

_MAX_ATTEMPTS = 8
# Number of text characters in the range-partitioning key; limited because Spark collects a sample of the keys.
_RANGE_CHARS = 32
# These keys identify a *segment*: the part of a conversation in one range, bounded even if the conversation is not.
_RANGE_KEYS = ["conv_id", "range_no"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in `nodes` per distinct conversation prefix, including the empty prefix.

    - `node` is the key, `depth` the turn count, and `turn_ref` references the last turn's `role` and `text` in `turns`.
    - `conv_id` is the lowest id of any conversation with this prefix; `parent_conv_id` is the same for the parent.
    - `n_convs` counts the conversations with this prefix, and `n_children` counts the child nodes.
    - `n_leaves` counts the leaves of the subtree, which includes the node itself. `saved_chars` sums
      (`n_convs` - 1) times the last turn's character count over the nodes of that subtree.

    `endings` maps each `conv_id` to its terminal `node`.
    """

    nodes: DataFrame
    endings: DataFrame
    turns: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    branches: DataFrame | None = None,
    prints: Fingerprints = Fingerprints(),
) -> PrefixTrie:
    """Build a prefix trie from (`conv_id`, `turn`, `role`, `text`) rows.

    Each (`conv_id`, `base_id`, `head_turns`) row in `branches` replaces a conversation's first `head_turns` turns with
    up to that many original turns of the base, or none if the base is missing. A branch needs no turns of its own.
    Rows with a null or a non-positive `head_turns` are ignored. If a conversation has several rows, the one with the
    lowest (`base_id`, `head_turns`) is used.

    Turns are sorted by `turn` (nulls first), then role and text; duplicate rows count as separate turns. A null role or
    text is treated as empty, rows with a null `conv_id` are dropped, and other columns are ignored. With no
    conversations, the trie has no nodes. On a fingerprint collision, the build is retried with a different seed.
    """
    stored = store(_order_turns(turns))
    conversations = store(_build_conversations(stored, branches))
    for attempt in range(_MAX_ATTEMPTS):
        fingerprints = replace(prints, seed=prints.seed + attempt)
        prefixes = store_and_clean_up(
            turns.sparkSession,
            partial(_build_prefixes, stored, conversations, fingerprints),
        )
        groups = store(_group_prefixes(prefixes))
        if _is_collision_free(groups, prefixes, stored):
            terminal_nodes = store(
                prefixes.groupBy("conv_id").agg(F.max("node").alias("node"))
            )
            return PrefixTrie(
                _build_nodes(groups, prefixes, terminal_nodes),
                terminal_nodes,
                stored.select("turn_ref", "role", "text"),
            )
    raise RuntimeError(
        f"fingerprints collided in {_MAX_ATTEMPTS} attempts; give them more lanes"
    )


def _order_turns(turns: DataFrame) -> DataFrame:
    """Range-partition and sort the turns, adding a unique `turn_ref` that increases in sort order."""
    cleaned_cols = (
        F.make_valid_utf8(text_or_empty(name)).alias(name) for name in ("role", "text")
    )
    valid_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", *cleaned_cols
    ).where("conv_id IS NOT NULL")
    partitioned = valid_turns.repartitionByRange(
        "conv_id", "turn", "role", F.substring("text", 1, _RANGE_CHARS)
    )
    position_cols = {
        "range_no": F.spark_partition_id(),
        "turn_ref": F.monotonically_increasing_id(),
    }
    return (
        partitioned.sortWithinPartitions(*valid_turns.columns)
        .withColumns(position_cols)
        .drop("turn")
    )


def _build_conversations(stored: DataFrame, branches: DataFrame | None) -> DataFrame:
    """Return one (`conv_id`, `base_id`, `head_turns`) row per conversation; the last two are null for non-branches."""
    rows = stored.selectExpr(
        "conv_id", "bigint(NULL) AS base_id", "bigint(NULL) AS head_turns"
    )
    if branches is not None:
        rows = rows.union(
            branches.select(*rows.columns).dropna().where("head_turns > 0")
        )
    branch = F.min(
        F.when(F.col("base_id").isNotNull(), F.struct("base_id", "head_turns"))
    )
    return (
        rows.groupBy("conv_id")
        .agg(branch.alias("branch"))
        .select("conv_id", "branch.*")
    )


def _build_prefixes(
    stored: DataFrame, conversations: DataFrame, prints: Fingerprints
) -> DataFrame:
    """Return (`conv_id`, `node`, `parent`, `turn_ref`) for every conversation prefix after applying branches."""
    hashed_turns = stored.select(
        *_RANGE_KEYS, "turn_ref", prints.of_turn("role", "text").alias("turn")
    )
    local_prefixes = store(
        prints.running_products(
            hashed_turns, "turn", Window.partitionBy(*_RANGE_KEYS).orderBy("turn_ref")
        )
    )
    segments = local_prefixes.groupBy(*_RANGE_KEYS).agg(F.max("through").alias("whole"))
    segment_prefixes = prints.running_products(
        segments, "whole", Window.partitionBy("conv_id").orderBy("range_no")
    )

    def prepend_lead(df: DataFrame) -> DataFrame:
        combined_cols = (
            prints.product("lead", name).alias(name) for name in ("through", "before")
        )
        return df.select("conv_id", *combined_cols, "turn_ref")

    original = store(
        prepend_lead(
            local_prefixes.join(
                segment_prefixes.select(*_RANGE_KEYS, F.col("before").alias("lead")),
                _RANGE_KEYS,
            )
        )
    )
    with_depth = original.withColumn("depth", F.col("through.turns"))
    branches = conversations.where("base_id IS NOT NULL")
    lookup_keys = branches.select(
        "conv_id",
        "base_id",
        F.explode(F.sequence(F.lit(1), "head_turns")).alias("depth"),
    )
    inherited = salted_join(
        lookup_keys,
        with_depth.withColumnRenamed("conv_id", "base_id"),
        ["base_id", "depth"],
        ["conv_id"],
    )
    inherited = store(inherited.select(*original.columns))

    # Left-multiplying an original prefix by `lead` replaces the conversation's leading turns with the base's.
    base_heads = inherited.groupBy("conv_id").agg(F.max("through").alias("taken"))
    replaced_heads = with_depth.selectExpr(
        "conv_id", "depth AS head_turns", "through AS given_up"
    )
    replacements = (
        conversations.join(base_heads, "conv_id", "left")
        .join(replaced_heads, ["conv_id", "head_turns"], "left")
        .withColumns(
            {name: F.coalesce(name, prints.empty()) for name in ("taken", "given_up")}
        )
        .withColumn("undone", prints.inverse("given_up"))
        .select(
            "conv_id", "head_turns", prints.product("taken", "undone").alias("lead")
        )
    )
    retained = salted_join(original, replacements, ["conv_id"], ["turn_ref"]).where(
        "through.turns > coalesce(head_turns, 0)"
    )
    roots = conversations.select("conv_id", prints.empty(), F.lit(None), F.lit(None))
    return (
        prepend_lead(retained)
        .union(inherited)
        .union(roots)
        .toDF("conv_id", "node", "parent", "turn_ref")
    )


def _group_prefixes(prefixes: DataFrame) -> DataFrame:
    return prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("parent").alias("parent"),
        F.min("turn_ref").alias("turn_ref"),
        (F.min("turn_ref") < F.max("turn_ref")).alias("has_several_refs"),
    )


def _is_collision_free(
    groups: DataFrame, prefixes: DataFrame, stored: DataFrame
) -> bool:
    """Return whether all prefixes in each group end in identical turns. If so, their parent fingerprints also match
    and, by induction, so do the full prefixes. Text is compared only for groups with differing turn references.
    """
    collision_candidates = salted_join(
        prefixes, groups.where("has_several_refs").select("node"), ["node"], ["conv_id"]
    )
    last_turns = (
        collision_candidates.select("node", "turn_ref")
        .distinct()
        .join(stored, "turn_ref")
    )
    return (
        last_turns.select("node", "role", "text")
        .distinct()
        .groupBy("node")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def _build_nodes(
    groups: DataFrame, prefixes: DataFrame, terminal_nodes: DataFrame
) -> DataFrame:
    """Build the node table, aggregating subtree totals over each node's conversations rather than level by level.

    A conversation shares its first turns with lower-id conversations and has the lowest id at all its later nodes.
    From any of its nodes down, it therefore saves the rest of that shared prefix, and it contributes a leaf if it
    ends at a leaf where it has the lowest id.
    """
    child_counts = groups.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = store(groups.join(child_counts, "node", "left").fillna(0, ["n_children"]))
    owned_nodes = nodes.selectExpr(
        "conv_id",
        "coalesce(parent.chars, 0) AS shared",
        "n_children = 0 AS brings_leaf",
    )
    conv_stats = owned_nodes.union(
        terminal_nodes.select("conv_id", "node.chars", F.lit(False))
    ).groupBy("conv_id")
    conv_stats = conv_stats.agg(
        F.min("shared").alias("shared"), F.max("brings_leaf").alias("brings_leaf")
    )
    saved_chars = F.sum(
        F.expr("greatest(shared - coalesce(parent.chars, 0), 0)")
    ).alias("saved_chars")
    subtrees = salted_join(prefixes, conv_stats, ["conv_id"], ["turn_ref"]).groupBy(
        "node"
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return (
        salted_join(nodes, parents, ["parent"], ["conv_id"], "left")
        .join(
            subtrees.agg(F.count_if("brings_leaf").alias("n_leaves"), saved_chars),
            "node",
        )
        .withColumn("depth", F.col("node.turns"))
        .select(
            *"node conv_id depth parent_conv_id n_convs n_children n_leaves saved_chars turn_ref".split()
        )
    )
