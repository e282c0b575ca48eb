"""Build connected components of similar texts from candidate buckets, without enumerating each bucket's pairs.

1. Near-duplicates share most of their buckets, so buckets are merged into *groups*. Each text is assigned to its
   largest bucket (its primary bucket) and replicated to the larger primary buckets of the texts it shares a bucket
   with. Every candidate pair therefore shares a group.
2. Each group is split into *tiles* of bounded size. A task compares the texts in a tile exactly, skips pairs that are
   already connected, and returns a spanning forest. A few *probe* texts are replicated to every tile of their group
   to connect the forests, so the cost for a group of near-duplicates is linear in its size.
3. In a multi-tile group, texts outside the largest component are *unmatched*. If there are few, they are compared
   with the whole group. If there are many, as with lines generated from one template, an exact prefix filter first
   regroups the texts by their rarest shingles. Neither path loses a connection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlab.functions.randomness import random_index
from emberlab.llm.frames import store
from emberlab.llm.prefix_filter import prefix_buckets
from emberlab.llm.ragged import CHUNK_BYTES, RaggedArray, bounded_slices, is_run_start
from emberlab.operators.partitioning import salted_join, repartition_across_cores
from emberlab.operators.union_find import find_roots

CandidateFilter = Callable[[int, np.ndarray], np.ndarray]

# Bytes of text per tile slot. Longer texts occupy multiple slots.
_BYTES_PER_SLOT = 2048
# Probe texts, which are replicated to every tile of their group, occupy about one in this many slots.
_SLOTS_PER_PROBE = 32
# Up to this many blocks of unmatched texts, comparing them with their whole group is cheaper than regrouping.
_MAX_UNMATCHED_BLOCKS = 4


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two texts are linked if the Jaccard similarity of their shingles is at least `threshold`.

    `shingles` returns collision-free shingle ids, and `hashes` returns shingle hashes that are stable across tasks.
    The optional `screen(texts)` builds a cheap prefilter that selects the candidates worth comparing with a text.
    """

    shingles: Callable[[pa.Array], RaggedArray]
    hashes: Callable[[pa.Array], RaggedArray]
    threshold: float
    screen: Callable[[pa.Array], CandidateFilter] | None = None


def find_similarity_components(
    buckets: DataFrame, texts: DataFrame, similarity: Similarity, tile_size: int
) -> DataFrame:
    """Return (`id`, `root`) for each linked text. Texts in the same connected component share a root.

    `buckets` is a materialized table of distinct (`key`, `id`) rows, and `texts` has columns (`id`, `text`).
    """
    members = _group_members(buckets, texts)
    large_groups = store(_compute_group_sizes(members, tile_size).where("blocks > 1"))
    components = find_roots(
        store(
            _find_edges_in_tiles(
                _build_tiles_with_probes(members, large_groups), similarity
            )
        )
    )
    if large_groups.isEmpty():
        return components
    labeled_members, unmatched_stats = _join_components(
        members, large_groups, components, tile_size
    )
    has_few_unmatched = F.col("stray_blocks") <= _MAX_UNMATCHED_BLOCKS
    tiles = _build_unmatched_tiles(
        labeled_members, unmatched_stats.where(has_few_unmatched)
    )
    if not unmatched_stats.where(~has_few_unmatched).isEmpty():
        members_to_regroup = salted_join(
            labeled_members,
            unmatched_stats.where(~has_few_unmatched),
            ["group"],
            ["id"],
        )
        tiles = tiles.union(
            _regroup_and_build_tiles(
                members_to_regroup, components, similarity, tile_size
            )
        )
    extra_edges = store(_find_edges_in_tiles(tiles, similarity))
    if extra_edges.isEmpty():
        return components
    # These edges connect component roots and texts that are not yet in a component.
    merged_roots = find_roots(extra_edges)
    relabeled = salted_join(
        components, merged_roots.toDF("root", "new_root"), ["root"], ["id"], "left"
    )
    return (
        relabeled.select("id", F.coalesce("new_root", "root").alias("root"))
        .union(merged_roots)
        .distinct()
    )


def _group_members(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (`group`, `id`, `text`, `places`) rows such that any two texts sharing a bucket also share a group."""
    bucket_sizes = buckets.groupBy("key").count().where("count > 1")
    primary_bucket = F.max(F.struct("count", "key")).over(Window.partitionBy("id"))
    assigned = store(
        salted_join(buckets, bucket_sizes, ["key"], ["id"]).select(
            "key", "id", primary_bucket.alias("home")
        )
    )
    primaries_by_key = assigned.select(
        "key", F.col("home").alias("other_home")
    ).distinct()
    replicas = (
        salted_join(assigned, primaries_by_key, ["key"], ["id"])
        .where("other_home > home")
        .select("id", "other_home.key")
    )
    groups = (
        assigned.select("id", "home.key")
        .union(replicas)
        .groupBy("id")
        .agg(F.collect_set("key").alias("groups"))
    )
    num_slots = F.floor(F.octet_length("text") / _BYTES_PER_SLOT) + 1
    candidates = store(groups.join(texts, "id").withColumn("places", num_slots))
    return candidates.select(F.explode("groups").alias("group"), "id", "text", "places")


def _compute_group_sizes(members: DataFrame, tile_size: int) -> DataFrame:
    return members.groupBy("group").agg(
        F.ceil(F.sum("places") / tile_size).alias("blocks"), F.min("id").alias("host")
    )


def _assign_block(num_blocks: Column) -> Column:
    return random_index(num_blocks, "id", purpose="block")


def _all_blocks(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0), num_blocks - 1)


def _build_tiles_with_probes(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_probe = (F.col("id") == F.col("host")) | (
        random_index(num_blocks * _SLOTS_PER_PROBE, "id", purpose="guest") == 0
    )
    block_ids = F.when(is_probe, _all_blocks(num_blocks)).otherwise(
        F.array(_assign_block(num_blocks))
    )
    assigned = salted_join(members, large_groups, ["group"], ["id"], "left").withColumn(
        "block", F.explode(block_ids)
    )
    return assigned.select(F.xxhash64("group", "block"), F.lit(True), "id", "text")


def _join_components(
    members: DataFrame, group_sizes: DataFrame, components: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of the groups in `group_sizes` with their `root`, and stats for groups with unmatched texts.

    The stats are `main`, the root of the largest component, and `stray_blocks`, the number of unmatched blocks.
    """
    labeled_members = salted_join(members, group_sizes, ["group"], ["id"]).join(
        components, "id", "left"
    )
    labeled_members = store(
        labeled_members.withColumn("root", F.coalesce("root", "id"))
    )
    component_sizes = labeled_members.groupBy("group", "root").agg(
        F.sum("places").alias("places")
    )
    group_stats = component_sizes.groupBy("group").agg(
        F.max(F.struct("places", "root"))["root"].alias("main"),
        F.ceil((F.sum("places") - F.max("places")) / tile_size).alias("stray_blocks"),
    )
    return labeled_members, store(group_stats.where("stray_blocks > 0"))


def _regroup_and_build_tiles(
    labeled_members: DataFrame,
    components: DataFrame,
    similarity: Similarity,
    tile_size: int,
) -> DataFrame:
    texts = store(labeled_members.select("id", "root", "text").distinct())
    members = _group_members(
        store(prefix_buckets(texts, similarity.hashes, similarity.threshold)),
        texts.drop("root"),
    )
    return _build_unmatched_tiles(
        *_join_components(
            members, _compute_group_sizes(members, tile_size), components, tile_size
        )
    )


def _build_unmatched_tiles(
    labeled_members: DataFrame, unmatched_stats: DataFrame
) -> DataFrame:
    """Build tiles that pair each block of texts outside a group's largest component with every block of the group."""
    labeled_members = salted_join(labeled_members, unmatched_stats, ["group"], ["id"])
    num_blocks = F.col("blocks")
    num_unmatched_blocks = F.col("stray_blocks")

    def build_entry(unmatched_block: Column, block: Column, is_query: bool) -> Column:
        return F.struct(
            F.xxhash64("group", unmatched_block, block).alias("tile"),
            F.lit(is_query).alias("asks"),
        )

    candidates = F.transform(
        _all_blocks(num_unmatched_blocks),
        lambda i: build_entry(i, _assign_block(num_blocks), False),
    )
    queries = F.transform(
        _all_blocks(num_blocks),
        lambda i: build_entry(_assign_block(num_unmatched_blocks), i, True),
    )
    entries = F.when(F.col("root") == F.col("main"), candidates).otherwise(
        F.concat(candidates, queries)
    )
    return labeled_members.select(F.inline(entries), "root", "text")


def _find_edges_in_tiles(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges between the labels of (`tile`, `asks`, `label`, `text`) rows.

    Each query row (`asks` is true) is compared with the rest of its tile.
    """
    tiles = repartition_across_cores(
        entries.toDF("tile", "asks", "label", "text"), "tile"
    ).sortWithinPartitions("tile", F.desc("asks"))
    return tiles.mapInArrow(
        partial(_generate_tile_edges, similarity=similarity), "one long, other long"
    )


def _generate_tile_edges(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        find_similar = _build_comparator(batch["text"], similarity)
        is_query, labels, edges = (
            batch["asks"].to_pylist(),
            batch["label"].to_pylist(),
            [],
        )
        for start, stop in pairwise(_tile_boundaries(batch).tolist()):
            for row in filter(is_query.__getitem__, range(start, stop - 1)):
                row_label = labels[row]
                candidates = [
                    other
                    for other in range(row + 1, stop)
                    if labels[other] != row_label
                ]
                if matched_labels := {
                    labels[other] for other in find_similar(row, candidates)
                }:
                    edges += [(row_label, label) for label in matched_labels]
                    labels[row:stop] = [
                        row_label if label in matched_labels else label
                        for label in labels[row:stop]
                    ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )


def _build_comparator(
    texts: pa.Array, similarity: Similarity
) -> Callable[[int, list[int]], list[int]]:
    """Return a function that filters candidate row indices of `texts` to those similar to a given row."""
    shingle_sets = similarity.shingles(texts).as_sets()
    prefilter = similarity.screen(texts) if similarity.screen else None
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator(10_000).as_integer_ratio()
    )
    row_shingles = [shingle_sets[row] for row in range(len(shingle_sets))]
    sizes = shingle_sets.lengths.tolist()
    doc_freq = np.bincount(shingle_sets.values)
    max_overlap = shingle_sets.sums(doc_freq[shingle_sets.values] > 1).tolist()
    query_mask = np.zeros(len(doc_freq), bool)

    def meets_threshold(overlap: int, left: int, right: int) -> bool:
        return denominator * overlap >= numerator * (
            sizes[left] + sizes[right] - overlap
        )

    def find_similar(row: int, candidates: list[int]) -> list[int]:
        candidates = [
            other
            for other in candidates
            if meets_threshold(min(max_overlap[row], max_overlap[other]), row, other)
        ]
        if prefilter and candidates:
            candidates = list(
                compress(candidates, prefilter(row, np.array(candidates)))
            )
        if candidates:
            query_mask[row_shingles[row]] = True
            candidates = [
                other
                for other in candidates
                if meets_threshold(
                    np.count_nonzero(query_mask[row_shingles[other]]), row, other
                )
            ]
            query_mask[row_shingles[row]] = False
        return candidates

    return find_similar


def _tile_boundaries(rows: pa.RecordBatch) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start(rows["tile"].to_numpy())), len(rows))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches containing one large tile or several small ones. The input must be sorted by tile."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tile_starts = _tile_boundaries(rows)[:-1]
        tile_bytes = np.add.reduceat(
            pc.binary_length(rows["text"]).to_numpy(), tile_starts
        )
        for chunk in bounded_slices(tile_bytes[:-1], CHUNK_BYTES // 8):
            yield rows[tile_starts[chunk.start] : tile_starts[chunk.stop]]
        pending = [rows[tile_starts[-1] :]]
    yield from pending
