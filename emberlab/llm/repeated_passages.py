"""Exact substring deduplication with a distributed sparse suffix array: removes passages seen earlier in the corpus.

A *window* is a substring of `length` bytes. Sorting the suffix of every window would shuffle a hundred times the
corpus size, so only *anchor* suffixes are sorted. No duplicates are missed:

1. A window's anchor is its minimizer: the position whose next `length // 3` bytes (the *head*) have the lowest hash.
   Identical windows have the same anchor, and about `length / 3` consecutive windows share one. An anchor whose head
   is unique in the corpus cannot belong to a duplicate window and is dropped.
2. The remaining anchor suffixes are range-partitioned by their leading bytes using sampled split points. Each includes
   the bytes its windows cover before and after the anchor. Document id and position break ties, so duplicates cause no
   skew. Large bucket counts use two levels of partitioning, sampled separately, so no sample grows with the corpus.
3. Each bucket sorts its suffixes with multikey quicksort. Duplicate windows are found from the longest common
   prefixes (LCP) of adjacent suffixes, forwards and backwards from the anchor.
4. A bucket's first and last heads may also occur in adjacent buckets. Their unresolved windows are compared across
   bucket boundaries; each bucket contributes at most one occurrence per distinct window.

Hashes only select candidates. Every removal is verified by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlab.functions.batches import batch_slices
from emberlab.llm.frames import (
    Fields,
    select_versioned_texts,
    chunked_struct_udf,
    store,
    store_and_clean_up,
    text_or_empty,
    join_document_results,
)
from emberlab.llm.ragged import (
    CHUNK_BYTES,
    RaggedArray,
    chunk_slices,
    ragged_from_matrix,
    is_run_start,
)
from emberlab.llm.shared_keys import Records, find_duplicate_key_records
from emberlab.llm.suffix_sorting import common_prefix_lengths, multikey_quicksort
from emberlab.llm.words import span_lists_to_mask, mask_to_span_lists, window_hashes
from emberlab.session import default_settings, get_parallelism

# An anchor covers the windows that start between `near` and `far` bytes before its position, `place`.
_ANCHOR_SCHEMA = "doc_id long, version int, place int, near short, far short"
_ANCHOR_FIELDS = ("doc_id", "version", "place", "near", "far")
_MATCH_SCHEMA = "doc_id long, version int, start long, stop long, undecided binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start:int, stop:int>>, kept_bytes binary"
_POSITION_BITS = 20
_SUFFIX_BATCH_SIZE = 2**14
# Spark samples three times this many suffixes per bucket to choose split points. Bucket sizes then vary by about 1/7.
_RANGE_SAMPLING_CONF = {
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "16"
}


def remove_repeated_passages(
    documents: DataFrame,
    length: int = 100,
    bucket_size: int = 100_000,
    fan_out: int = 4096,
) -> DataFrame:
    """Add `n_bytes`, `n_removed`, `removed_spans` (maximal removed byte ranges) and `kept_bytes` (the remaining bytes).

    A byte of the UTF-8 text is removed if it lies in a substring of `length` bytes that also occurs earlier: in a
    document with a lower id, or at a lower offset in the same text, including overlaps. Substrings are matched against
    the original input and never span documents. A removal may split a character; use `make_valid_utf8` to convert
    `kept_bytes` back to text.

    Null text is treated as empty. Nothing is removed from rows with a null id, and duplicate rows get the same result.
    Each task sorts about `bucket_size` suffixes, and each sample yields at most about `fan_out` split points, for up to
    `fan_out` squared buckets. Neither setting affects the result.
    """
    if not 1 <= length < 2**15 or min(bucket_size, fan_out) < 1:
        raise ValueError("the length must be from 1 to 32767, and the sizes positive")
    find_spans = partial(
        _find_duplicate_spans,
        documents,
        SparseSuffixArray(length),
        bucket_size,
        fan_out,
    )
    spans = store_and_clean_up(documents.sparkSession, find_spans)
    return join_document_results(
        documents,
        spans,
        lambda row: chunked_struct_udf(_cut, _RESULT_SCHEMA)(
            text_or_empty(), row["spans"]
        ),
    )


def _find_duplicate_spans(
    documents: DataFrame, array: SparseSuffixArray, bucket_size: int, fan_out: int
) -> DataFrame:
    """Return each document's `spans` of windows that also occur earlier in the corpus. Spans may overlap."""
    texts = select_versioned_texts(documents).where("doc_id IS NOT NULL")
    expected_anchors = (
        2
        * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        // (array.reach + 2)
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "version")
    anchors = find_duplicate_key_records(
        sorted_texts, array.anchors, f"key long, {_ANCHOR_SCHEMA}", expected_anchors
    )
    anchors_by_doc = anchors.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct(*_ANCHOR_FIELDS[2:])).alias("anchors")
    )
    texts_with_anchors = texts.join(
        store(anchors_by_doc.withColumn("anchors", F.sort_array("anchors"))),
        ["doc_id", "version"],
    )
    suffixes = store(
        texts_with_anchors.mapInArrow(array.suffixes, f"bytes binary, {_ANCHOR_SCHEMA}")
    )

    n_buckets = max(
        get_parallelism(documents.sparkSession),
        math.ceil(suffixes.count() / bucket_size),
    )
    with default_settings(documents.sparkSession, _RANGE_SAMPLING_CONF):
        parts = [
            store(part.mapInArrow(array.repeats, _MATCH_SCHEMA))
            for part in _partition_suffixes(suffixes, n_buckets, fan_out)
        ]
    matches = reduce(DataFrame.union, parts)

    occurrence_rank = F.rank().over(
        Window.partitionBy("undecided").orderBy("doc_id", "version", "start")
    )
    cross_bucket_duplicates = (
        matches.where("undecided IS NOT NULL")
        .withColumn("turn", occurrence_rank)
        .where("turn > 1")
        .drop("turn")
    )
    duplicates_by_doc = (
        matches.where("undecided IS NULL")
        .union(cross_bucket_duplicates)
        .groupBy("doc_id", "version")
    )
    return duplicates_by_doc.agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )


def _partition_suffixes(
    suffixes: DataFrame, n_buckets: int, fan_out: int
) -> Iterator[DataFrame]:
    """Yield consecutive segments of the suffix array, range-partitioned into one partition per bucket."""
    partition_cols = "bytes", "doc_id", "place"
    if n_buckets <= fan_out:
        yield suffixes.repartitionByRange(n_buckets, *partition_cols)
        return
    # Each file holds one coarse range, so a segment reads only its own files.
    coarse = store(
        suffixes.repartitionByRange(fan_out, *partition_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_sizes = dict(coarse.groupBy("range_no").count().collect())
    bucket_size = max(sum(range_sizes.values()) / n_buckets, 1)
    for ranges in batch_slices(fan_out, max(1, fan_out**2 // n_buckets)):
        segment_size = sum(
            range_sizes.get(range_no, 0)
            for range_no in range(ranges.start, ranges.stop)
        )
        segment = coarse.where(
            F.col("range_no").between(ranges.start, ranges.stop - 1)
        ).drop("range_no")
        yield segment.repartitionByRange(
            max(1, round(segment_size / bucket_size)), *partition_cols
        )


@dataclass(frozen=True)
class SparseSuffixArray:
    """Executor-side suffix array operations for windows of `length` bytes."""

    length: int

    @property
    def head(self) -> int:
        return max(1, self.length // 3)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.length - self.head

    def anchors(self, batch: pa.RecordBatch) -> Iterator[Records]:
        """Yield the anchors of all windows, keyed by head hash."""
        text = RaggedArray.of_bytes(batch["text"])
        boundaries = np.union1d(text.offsets, text.offsets - self.length + 1)
        for chunk in batch_slices(len(text.values) - self.length + 1, CHUNK_BYTES // 4):
            head_hashes = window_hashes(
                text.values[chunk.start : chunk.stop + self.length - 1], self.head
            )
            anchor_positions = _sliding_argmin(head_hashes, self.reach + 1)
            starts_run = is_run_start(anchor_positions)
            starts_run[
                boundaries[
                    slice(*np.searchsorted(boundaries, [chunk.start, chunk.stop]))
                ]
                - chunk.start
            ] = True
            first = np.flatnonzero(starts_run)
            last = np.append(first[1:], len(anchor_positions)) - 1
            row = np.searchsorted(text.offsets, chunk.start + first, "right") - 1
            in_bounds = chunk.start + first + self.length <= text.offsets[row + 1]
            first = first[in_bounds]
            last = last[in_bounds]
            row = row[in_bounds]
            yield {
                "key": head_hashes[anchor_positions[first]].view(np.int64),
                "doc_id": batch["doc_id"].to_numpy()[row],
                "version": batch["version"].to_numpy()[row],
                "place": chunk.start + anchor_positions[first] - text.offsets[row],
                "near": anchor_positions[first] - last,
                "far": anchor_positions[first] - first,
            }

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each anchor's next `length` bytes, then its previous `reach` bytes reversed; zero outside its windows."""
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            text, anchors = (
                RaggedArray.of_bytes(rows["text"]),
                rows["anchors"].flatten(),
            )
            doc_indices = np.repeat(
                np.arange(len(rows)), rows["anchors"].value_lengths().to_numpy()
            )
            contexts = sliding_window_view(
                np.pad(text.values, (self.reach, self.length)), self.reach + self.length
            )
            for chunk in batch_slices(len(anchors), _SUFFIX_BATCH_SIZE):
                position, near, far = (
                    field.to_numpy() for field in anchors[chunk].flatten()
                )
                before, after = np.hsplit(
                    contexts[text.offsets[doc_indices[chunk]] + position], [self.reach]
                )
                after = after * (
                    np.arange(self.length, dtype=np.int16) < self.length - near[:, None]
                )
                before = before[:, ::-1] * (
                    np.arange(self.reach, dtype=np.int16) < far[:, None]
                )
                suffix_bytes = (
                    ragged_from_matrix(np.hstack([after, before]))
                    .as_binaries()
                    .cast(pa.binary())
                )
                doc_keys = (
                    rows.select(["doc_id", "version"]).take(doc_indices[chunk]).columns
                )
                yield pa.record_batch(
                    [suffix_bytes, *doc_keys, position, near, far],
                    ["bytes", *_ANCHOR_FIELDS],
                )

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans within this bucket, plus the windows to compare across bucket boundaries."""
        if non_empty_batches := list(filter(len, batches)):
            bucket = _SuffixBucket(pa.concat_batches(non_empty_batches), self)
            non_empty_batches.clear()
            yield from bucket.repeats()


class _SuffixBucket:
    """One range partition of the suffix array."""

    def __init__(self, suffixes: pa.RecordBatch, shape: SparseSuffixArray):
        self._shape = shape
        self._bytes = RaggedArray.of_bytes(suffixes["bytes"]).values.reshape(
            len(suffixes), -1
        )
        self._doc_id, self._version, self._place, self._near, self._far = (
            suffixes[name].to_numpy() for name in _ANCHOR_FIELDS
        )
        corpus_order = np.lexsort([self._place, self._version, self._doc_id])
        self._turn = np.empty(len(suffixes), np.int64)
        self._turn[corpus_order] = np.cumsum(
            is_run_start(
                self._doc_id[corpus_order],
                self._version[corpus_order],
                self._place[corpus_order],
            )
        )

    def repeats(self) -> Iterator[pa.RecordBatch]:
        order = multikey_quicksort(self._bytes)
        # Most duplicate anchors match in all their windows, so only the first of each group is checked per window.
        differs = common_prefix_lengths(self._bytes[order]) < self._bytes.shape[1]
        is_duplicate = self._is_later(
            order,
            np.cumsum(differs | is_run_start(self._near[order], self._far[order])),
        )
        yield self._spans(
            order[is_duplicate],
            self._near[order[is_duplicate]],
            self._far[order[is_duplicate]],
        )

        rows = order[~is_duplicate]
        head_ids = np.cumsum(
            common_prefix_lengths(self._bytes[rows]) < self._shape.head
        )
        at_boundary = (head_ids == 1) | (head_ids == head_ids[-1])
        is_candidate = at_boundary | (np.bincount(head_ids)[head_ids] > 1)
        yield from self._repeated_windows(rows[is_candidate], at_boundary[is_candidate])

    def _repeated_windows(
        self, rows: np.ndarray, at_boundary: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spans of duplicate windows and of unresolved windows at the bucket boundaries.

        Two windows starting `offset` bytes before their anchors are equal if their suffixes share both a run with
        LCP >= `length - offset` in forward sort order and a run with LCP >= `offset` in backward sort order.
        """
        length = self._shape.length
        after, before = np.hsplit(self._bytes[rows], [length])
        backward_order = multikey_quicksort(before)
        forward_lcp = common_prefix_lengths(after)
        backward_lcp = common_prefix_lengths(before[backward_order])
        near = self._near[rows]
        far = self._far[rows]
        backward_rank = np.argsort(backward_order)
        min_offset = np.full(len(rows), length)
        max_offset = np.full(len(rows), -1)
        for offset in range(self._shape.reach + 1):
            active = np.flatnonzero((near <= offset) & (offset <= far))
            forward_groups = np.cumsum(forward_lcp < length - offset)
            backward_groups = np.cumsum(backward_lcp < offset)
            group_ids = np.unique(
                forward_groups[active] << 32 | backward_groups[backward_rank[active]],
                return_inverse=True,
            )[1]
            is_duplicate = self._is_later(rows[active], group_ids)
            duplicates = active[is_duplicate]
            unresolved = active[~is_duplicate & at_boundary[active]]
            min_offset[duplicates], max_offset[duplicates] = (
                np.minimum(min_offset[duplicates], offset),
                offset,
            )
            if len(unresolved):
                windows = np.hstack(
                    [
                        before[unresolved, :offset][:, ::-1],
                        after[unresolved, : length - offset],
                    ]
                )
                yield self._spans(
                    rows[unresolved],
                    offset,
                    offset,
                    ragged_from_matrix(windows).as_binaries(),
                )
        # All windows of an anchor overlap, so its duplicate windows merge into a single span.
        duplicates = max_offset >= 0
        yield self._spans(
            rows[duplicates], min_offset[duplicates], max_offset[duplicates]
        )

    def _is_later(self, rows: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the `rows` that are preceded in the corpus by another row of the same group."""
        min_rank = np.full(len(rows) + 1, len(self._turn))
        np.minimum.at(min_rank, group_ids, self._turn[rows])
        return self._turn[rows] > min_rank[group_ids]

    def _spans(
        self,
        rows: np.ndarray,
        near: np.ndarray | int,
        far: np.ndarray | int,
        unresolved: pa.Array | None = None,
    ) -> pa.RecordBatch:
        position = self._place[rows].astype(np.int64)
        return pa.record_batch(
            {
                "doc_id": self._doc_id[rows],
                "version": self._version[rows],
                "start": position - far,
                "stop": position - near + self._shape.length,
                "undecided": (
                    pa.nulls(len(rows)) if unresolved is None else unresolved
                ).cast(pa.binary()),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, by high bits only; ties go to the leftmost."""
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.view(np.int64) & 2**_POSITION_BITS - 1


def _cut(texts: pa.Array, spans: pa.Array) -> Fields:
    text = RaggedArray.of_bytes(texts)
    is_removed = span_lists_to_mask(spans, text)
    kept_bytes = text.where(~is_removed)
    return {
        "n_bytes": text.lengths,
        "n_removed": text.lengths - kept_bytes.lengths,
        "removed_spans": mask_to_span_lists(text.holding(is_removed)),
        "kept_bytes": kept_bytes.as_binaries(),
    }
