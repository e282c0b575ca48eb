"""Sample whole documents to match target source weights as closely as document lengths allow.

Each source is repeated in full as many times as fits its target. The remaining budget depends only on the histogram
of document lengths: a bounded knapsack sets the quota for each length, and a seeded ordering selects the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.expressions import constant_array
from emberlab.functions.randomness import DEFAULT_SEED, random_bits, random_key
from emberlab.llm.frames import identity, store, text_or_empty, join_document_results
from emberlab.operators.ordering import add_row_index
from emberlab.operators.partitioning import salted_join
from emberlab.sources.tables import create_summary_table

Weights = Mapping[str | None, float] | Sequence[float]

# The knapsack solver fills at least this many words of a budget; the rest is allocated proportionally across lengths.
_KNAPSACK_WORDS = 2**16


def plan_mixture(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return (`doc_id`, `version`, `source`, `size`, `source_size`, `target`, `copies`, `taken`) for every input row.

    The budget is `budget_share` times the total word count and is split across sources by weight. `weights` is either
    a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the sources in code point order.
    A null source is treated as a separate source and sorts last. Each target is capped at `max_copies` times the
    source size, and the excess is redistributed to the other sources.

    Sizes are in words, delimited by ASCII whitespace; null text has zero words. Every row counts, including duplicates
    and rows with a null id. The result depends on `seed` and the rows, not on row order or partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget_share, max_copies) < 0:
        raise ValueError(
            "there must be weights, and neither they nor the limits may be negative"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )
    # Wrap the source in a struct to make it a null-safe join key.
    columns = {
        **identity(),
        "origin": F.struct(F.col("source").cast("string").alias("source")),
        "size": word_count,
    }
    rows = documents.select(*(value.alias(name) for name, value in columns.items()))
    rows = store(rows.withColumn("row", F.monotonically_increasing_id()))

    sampling_key = random_key("doc_id", "version", purpose="mixture", seed=seed)
    indexed = add_row_index(
        rows, ["origin", "size", sampling_key, "doc_id", "row"], "place"
    )
    length_counts = store(
        indexed.groupBy("origin", "size").agg(
            F.count("*").alias("count"), F.min("place").alias("first")
        )
    )
    sources = store(
        _with_source_weights(
            length_counts.groupBy("origin").agg(
                F.expr("sum(size * count) AS source_size")
            ),
            weights,
        )
    )
    targets = sources.select(
        "origin",
        "source_size",
        _target_word_count(sources, budget_share, max_copies).alias("target"),
    )
    histograms = length_counts.join(targets, "origin").withColumn(
        "quota", F.lit(0).cast("long")
    )

    def add_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size").drop_columns("quota")
        sizes, counts, target = (
            histogram[name].to_numpy() for name in ("size", "count", "target")
        )
        return histogram.append_column(
            "quota", [fit_budget(sizes, counts, round(target[0]), seed)]
        )

    quotas = histograms.groupBy("origin").applyInArrow(
        add_quotas, histograms.schema.toNullable()
    )
    copies = F.expr("quota DIV count + INT(place - first < quota % count)").alias(
        "copies"
    )
    plan = salted_join(indexed, quotas, ["origin", "size"], ["place"])
    plan = plan.select(
        "doc_id", "version", "origin.source", "size", "source_size", "target", copies
    )
    return plan.withColumn("taken", F.col("copies") * F.col("size"))


def apply_mixture_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as many times as `plan` specifies, adding `size`, `copies` and a 1-based `copy_no`."""
    totals = plan.groupBy("doc_id", "version").agg(
        F.max("size").alias("size"), F.sum("copies").alias("copies")
    )
    joined = join_document_results(documents, totals, repeats=False)
    return joined.where("copies > 0").withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copies"))
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = DEFAULT_SEED
) -> np.ndarray:
    """Return how many documents to sample per length, including repeats, to get closest to `budget`.

    `lengths` must be sorted ascending. A source of n words has fewer than sqrt(2n) + 1 distinct lengths, and the
    maximum length bounds the size of the knapsack table.
    """
    total_words = int(lengths @ counts)
    if not total_words:
        return np.zeros_like(counts)
    full_passes, remainder = divmod(budget, total_words)
    fraction = max(remainder - max(_KNAPSACK_WORDS, 2 * lengths[-1]), 0) / total_words
    deficit = 0.0
    quotas = np.zeros_like(counts)
    for index in np.flatnonzero(lengths)[::-1]:
        deficit += fraction * lengths[index] * counts[index]
        quotas[index] = min(counts[index], max(deficit // lengths[index], 0))
        deficit -= quotas[index] * lengths[index]
    return (
        full_passes * counts
        + quotas
        + _solve_knapsack(
            lengths, counts - quotas, remainder - int(lengths @ quotas), seed
        )
    )


def _solve_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve bounded subset sum by dynamic programming.

    Return the per-length counts whose total is closest to `budget`, preferring the smaller total on ties.
    """
    reachable = np.arange(2 * budget + 1) == 0
    last_item = np.zeros(2 * budget + 1, np.int32)
    eligible = np.flatnonzero((lengths > 0) & (lengths <= 2 * budget))
    items = [
        (index, n)
        for index in eligible
        for n in _binary_split(min(counts[index], 2 * budget // lengths[index]))
    ]
    for item_index in np.argsort(random_bits(np.arange(len(items)), seed)):
        if reachable[budget]:
            break
        item_words = lengths[items[item_index][0]] * items[item_index][1]
        new_totals = item_words + np.flatnonzero(
            reachable[:-item_words] & ~reachable[item_words:]
        )
        reachable[new_totals], last_item[new_totals] = True, item_index
    totals = np.flatnonzero(reachable)
    total = totals[abs(totals - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        index, count = items[last_item[total]]
        quotas[index] += count
        total -= count * lengths[index]
    return quotas


def _binary_split(count: int) -> Iterator[int]:
    """Split `count` into powers of two and a remainder, so that every integer up to `count` is a subset sum."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, 2 * size


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = create_summary_table(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return sources.join(
            weight_lookup.select(F.struct("source").alias("origin"), "weight"),
            "origin",
            "left",
        ).fillna(0.0)
    ranked = add_row_index(sources, [F.asc_nulls_last("origin.source")], "rank")
    return ranked.withColumn(
        "weight", constant_array(weights)[(F.col("rank") % len(weights)).cast("int")]
    )


def _target_word_count(
    sources: DataFrame, budget_share: float, max_copies: int
) -> Column:
    """Compute targets by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return F.least(cap, level * weight)
        level = next_level
