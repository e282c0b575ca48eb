"""Detect benchmark contamination in a corpus with a prefix-filtered containment join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document can
contain the window only if it contains every shingle, so the rarest shingle is a sufficient prefix. Document
shingles are joined to these prefixes. Each match gives a candidate start position, length and position filters
prune candidates that cannot fit, and the remaining spans are verified word by word.

The benchmark is sent to the executors in size-bounded blocks. Each block requires two corpus scans: one to count
shingles and one to join. With a single block, the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from emberlab.functions.expressions import let
from emberlab.llm.frames import (
    Fields,
    select_versioned_texts,
    chunked_struct_udf,
    store,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)
from emberlab.llm.ragged import RaggedArray, bounded_slices, chunk_slices, concat_ranges
from emberlab.llm.words import (
    HashSet,
    Words,
    ascii_lower,
    byte_class,
    span_mask,
    shingle_ids,
    span_lists_to_mask,
    mask_to_span_lists,
    window_hashes,
)
from emberlab.session import distribute_package

_IS_WORD_BYTE = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 2**20
_SPANS_SCHEMA = "array<struct<start:int, stop:int>>"
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_SCHEMA}, item_ids array<string>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` (0-based word offsets), `item_ids` (sorted as strings) and `contaminated`.

    `benchmark` must have `item_id` and `text` columns. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lowercased. A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    A document word counts as a hit if it falls within an occurrence of a window.

    Documents and items with null text or no words never match. Items with a null ID produce hits but are omitted
    from `item_ids`; rows sharing an ID count as one item. Matching uses only the document text. Each block holds at
    most `block_bytes` of item text, or a single oversized item; the block size does not affect the result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    distribute_package(documents.sparkSession)
    texts_df = select_versioned_texts(documents)
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    matchers = (
        _build_matcher(texts_df, BenchmarkWindows.of(items, window_words))
        for items in _blocks(benchmark, block_bytes)
    )
    matcher, hit_dfs = next(matchers), []
    for next_matcher in matchers:
        hit_dfs.append(
            store(
                with_struct_fields(texts_df, matcher("text", empty_spans))
                .where("n_hit > 0")
                .drop("text")
                .distinct()
            )
        )
        matcher = next_matcher
    if not hit_dfs:
        return with_struct_fields(
            documents,
            _contamination_result(matcher(text_or_empty(), empty_spans), F.array()),
        )
    aggregations = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_spans", "item_ids")
    )
    previous_hits_df = (
        reduce(DataFrame.union, hit_dfs).groupBy("doc_id", "version").agg(*aggregations)
    )
    return join_document_results(
        documents,
        previous_hits_df,
        lambda row: _contamination_result(
            matcher(text_or_empty(), row["hit_spans"]), row["item_ids"]
        ),
    )


@dataclass(frozen=True)
class BenchmarkWindows:
    """The distinct windows in a block of benchmark items. `words` holds all item text as `vocabulary` indices.

    Window `i` spans `lengths[i]` words starting at `starts[i]` and occurs in the items listed in `items[i]`.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: RaggedArray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: list[Row], window_words: int) -> BenchmarkWindows:
        texts = pa.array([item.text for item in items], pa.string())
        words, vocabulary = Words.of(ascii_lower(texts), _IS_WORD_BYTE).numbered()
        windows = shingle_ids(words, window_words)
        _, first_indices, counts = np.unique(
            windows.values, return_index=True, return_counts=True
        )
        item_indices = windows.rows[first_indices]
        return cls(
            vocabulary.as_binaries(),
            words.values,
            words.offsets[item_indices] + windows.places[first_indices],
            np.minimum(words.lengths[item_indices], window_words),
            RaggedArray.of_lengths(windows.rows[np.argsort(windows.values)], counts),
            pa.array([item.item_id for item in items], pa.string()),
        )

    def shingles(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield shingles as (window indices, offset, hashes). A window below the shingle size forms one shingle."""
        for width in self.widths:
            hashes = window_hashes(self.words, width)
            has_width = np.minimum(self.lengths, _SHINGLE_WORDS) == width
            for offset in range(self.lengths[has_width].max() - width + 1):
                window_ids = np.flatnonzero(
                    has_width & (self.lengths >= offset + width)
                )
                yield window_ids, offset, hashes[self.starts[window_ids] + offset]

    @cached_property
    def widths(self) -> list[int]:
        return np.unique(np.minimum(self.lengths, _SHINGLE_WORDS)).tolist()

    @cached_property
    def _spellings(self) -> pd.Index:
        return pd.Index(self.vocabulary.to_pylist(), dtype=object)

    def read(self, texts: pa.Array) -> RaggedArray:
        """Encode documents as vocabulary indices, using -1 for out-of-vocabulary words."""
        words, batch_vocabulary = Words.of(ascii_lower(texts), _IS_WORD_BYTE).numbered()
        batch_terms = pd.Index(
            batch_vocabulary.as_binaries().to_numpy(zero_copy_only=False), dtype=object
        )
        return words.holding(self._spellings.get_indexer(batch_terms)[words.values])

    def occur(
        self, window_ids: np.ndarray, words: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return whether each window matches `words` at the corresponding position in `starts`."""
        lengths = self.lengths[window_ids]
        matches = (
            words[concat_ranges(starts, lengths)]
            == self.words[concat_ranges(self.starts[window_ids], lengths)]
        )
        return RaggedArray.of_lengths(matches, lengths).sums(matches) == lengths


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index of benchmark windows, keyed by each window's rarest shingle (its prefix).

    `postings[i]` lists the windows with prefix `i`; `places[window]` is the prefix's word offset in that window.
    """

    windows: BenchmarkWindows
    prefixes: HashSet
    postings: RaggedArray
    places: np.ndarray

    @classmethod
    def of(
        cls, windows: BenchmarkWindows, shingles: HashSet, frequencies: np.ndarray
    ) -> PrefixIndex:
        count = len(windows.starts)
        min_freqs = np.full(count, np.inf)
        rarest_hashes = np.zeros(count, np.uint64)
        offsets = np.zeros(count, np.int32)
        for window_ids, offset, hashes in windows.shingles():
            frequency = frequencies[shingles.find(hashes)[1]]
            is_rarer = frequency < min_freqs[window_ids]
            updated = window_ids[is_rarer]
            min_freqs[updated], rarest_hashes[updated], offsets[updated] = (
                frequency[is_rarer],
                hashes[is_rarer],
                offset,
            )
        prefixes, counts = np.unique(rarest_hashes, return_counts=True)
        return cls(
            windows,
            HashSet(prefixes),
            RaggedArray.of_lengths(np.argsort(rarest_hashes), counts),
            offsets,
        )

    def match(self, texts: pa.Array, previous_spans: pa.Array) -> Fields:
        words = self.windows.read(texts)
        window_ids, starts = np.hstack(
            [np.zeros((2, 0), np.int64), *self._occurrences(words)]
        )
        hit_mask = span_mask(
            len(words.values), starts, starts + self.windows.lengths[window_ids]
        )
        hit_mask |= span_lists_to_mask(previous_spans, words)
        doc_indices, window_ids = np.unique([words.rows[starts], window_ids], axis=1)
        items = self.windows.items.take(window_ids)
        items = RaggedArray(
            items.values,
            items.offsets[np.searchsorted(doc_indices, np.arange(len(words) + 1))],
        ).as_sets()
        return {
            "n_words": words.lengths,
            "n_hit": words.sums(hit_mask),
            "hit_spans": mask_to_span_lists(words.holding(hit_mask)),
            "item_ids": pa.LargeListArray.from_arrays(
                items.offsets, self.windows.item_ids.take(items.values)
            ),
        }

    def _occurrences(self, words: RaggedArray) -> Iterator[np.ndarray]:
        """Yield verified matches as two-row arrays: window indices and start positions in the flattened `words`."""
        for width in self.windows.widths:
            positions, prefixes = self.prefixes.find(window_hashes(words.values, width))
            for batch in bounded_slices(
                self.postings.lengths[prefixes], _CANDIDATE_BATCH_SIZE
            ):
                candidates = self.postings.take(prefixes[batch])
                window_ids = candidates.values
                prefix_positions = positions[batch][candidates.rows]
                starts = prefix_positions - self.places[window_ids]
                doc_indices = words.rows[prefix_positions]
                stops = starts + self.windows.lengths[window_ids]
                in_bounds = (starts >= words.offsets[doc_indices]) & (
                    stops <= words.offsets[doc_indices + 1]
                )
                window_ids = window_ids[in_bounds]
                starts = starts[in_bounds]
                yield np.array([window_ids, starts])[
                    :, self.windows.occur(window_ids, words.values, starts)
                ]


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Lazily fetch benchmark items to the driver in blocks. Always yields at least one block."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), "text", F.octet_length("text").alias("bytes")
    )
    block, size = [], 0
    for item in items_df.where("bytes > 0").toLocalIterator():
        if block and size + item.bytes > block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += item.bytes
    yield block


def _build_matcher(
    texts_df: DataFrame, windows: BenchmarkWindows
) -> Callable[..., Column]:
    """Count the block's shingles across the corpus and return a UDF that matches windows by their rarest shingle."""
    shingles = HashSet(
        reduce(
            np.union1d,
            (hashes for _, _, hashes in windows.shingles()),
            np.zeros(0, np.uint64),
        )
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shingles.hashes), np.int64)
        for words in (
            windows.read(batch["text"][chunk])
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        ):
            for width in windows.widths:
                np.add.at(
                    counts, shingles.find(window_hashes(words.values, width))[1], 1
                )
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        texts_df.select("text")
        .mapInArrow(count_shingles, "shingle long, count long")
        .groupBy("shingle")
        .sum("count")
        .toArrow()
    )
    frequencies = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(shingles.hashes)
    )
    return chunked_struct_udf(
        PrefixIndex.of(windows, shingles, frequencies).match, _HITS_SCHEMA
    )


def _contamination_result(hits: Column, previous_ids: Column) -> Column:
    def finalize(result: Column) -> Column:
        item_ids = F.array_sort(
            F.array_compact(
                F.array_union(result["item_ids"], F.coalesce(previous_ids, F.array()))
            )
        )
        return result.withField("item_ids", item_ids).withField(
            "contaminated", result["n_hit"] > 0
        )

    return let(hits, finalize)
