"""Sequence packing for tokenised documents. Only documents longer than the sequence capacity are split.

A sequence holds at most two pieces longer than a third of its capacity, so packing those is a matching problem with
a greedy solution. The remaining pieces are packed using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is built once per corpus from a histogram of piece lengths,
and its size depends only on the capacity. Each piece looks up its position in the plan by rank.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import arrow_batch_udf
from emberlab.llm.frames import (
    store,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)
from emberlab.llm.ragged import RaggedArray, chunk_slices
from emberlab.llm.tokens import load_encoder
from emberlab.operators.ordering import add_row_index_and_count
from emberlab.session import distribute_package

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Larger chunks contain more repeated words per encoder call.
_ENCODE_CHUNK_BYTES = 2**22


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Pack a corpus into training sequences; see `cut_into_pieces`, `place_pieces` and `assemble_sequences`."""
    return assemble_sequences(
        place_pieces(
            cut_into_pieces(documents, tokenizer_file, capacity, end_id), capacity
        )
    )


def cut_into_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each text, append `end_id` and split the result into pieces of at most `capacity` tokens.

    Returns (`doc_id`, `piece`, `start`, `length`, `ids`), where `ids` holds little-endian uint32 token ids and `start`
    is the piece's token offset in the document. Other columns are dropped. A null or empty text yields only `end_id`.
    Rows with a null id are processed too, as are duplicate rows, which a training mix includes on purpose.
    The tokenizer file only needs to exist on the driver.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    distribute_package(documents.sparkSession)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            encode = load_encoder(tokenizer_broadcast.value)
            for chunk in chunk_slices(batch["text"], _ENCODE_CHUNK_BYTES):
                yield _pieces(
                    batch["doc_id"][chunk],
                    encode(batch["text"][chunk]),
                    capacity,
                    end_id,
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    Requires `doc_id`, `piece` and `length`; other columns pass through. Pieces within a sequence are contiguous.
    Ties on length are broken by `doc_id` and `piece`, so the result does not depend on the partitioning.
    """
    row_id_col = temp_column_name()
    stored = store(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(stored.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    sort_cols = ["length", "doc_id", "piece", row_id_col]
    ranked, _ = add_row_index_and_count(stored.select(*sort_cols), sort_cols, "rank")
    placements = with_struct_fields(
        ranked.select(row_id_col, "rank"),
        PackingPlan(counts, capacity).place(F.col("rank")),
    )
    return stored.join(placements.drop("rank"), row_id_col).drop(row_id_col)


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Build (`sequence_id`, `length`, `ids`, `pieces`) rows; `pieces` holds the boundaries for attention masking."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )

    def concatenate(id_lists: pa.Array) -> pa.Array:
        piece_bytes = RaggedArray.of_bytes(id_lists.flatten())
        sequence_offsets = piece_bytes.offsets[
            np.append(0, np.cumsum(id_lists.value_lengths()))
        ]
        return (
            RaggedArray(piece_bytes.values, sequence_offsets)
            .as_binaries()
            .cast(pa.binary())
        )

    ids = arrow_batch_udf(concatenate, "binary")("parts.ids").alias("ids")
    pieces = F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces")
    return sequences.select("sequence_id", "length", ids, pieces)


class SequenceRun(NamedTuple):
    """A run of consecutive sequences with `each` pieces of the same `length` per sequence, starting at `offset`."""

    length: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


class PackingPlan:
    """A bin-packing plan built from piece counts by length. Identically filled sequences are processed as a group."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[SequenceRun] = []
        # Ranges of partially filled sequences as (free space, first sequence, count), sorted ascending.
        self._open: list[tuple[int, int, int]] = []
        self._match(
            Counter(
                {
                    length: count
                    for length, count in counts.items()
                    if 3 * length > capacity
                }
            )
        )
        for length in sorted(
            (length for length in counts if 3 * length <= capacity), reverse=True
        ):
            self._fit(length, counts[length])

    def locate(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of each piece, given its global rank by length."""
        length, first_sequence, sequences, per_sequence, offset = (
            np.array(sorted(self.runs), np.int64)
            .reshape(-1, len(SequenceRun._fields))
            .T
        )
        run_starts = np.cumsum(sequences * per_sequence) - sequences * per_sequence
        run = np.searchsorted(run_starts, ranks, "right") - 1
        sequence, slot = np.divmod(ranks - run_starts[run], per_sequence[run])
        return first_sequence[run] + sequence, offset[run] + slot * length[run]

    def place(self, rank: Column) -> Column:
        def place_by_rank(ranks: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                self.locate(ranks.to_numpy()), ["sequence_id", "offset"]
            )

        return arrow_batch_udf(place_by_rank, "sequence_id long, offset long")(rank)

    def _match(self, remaining: Counter) -> None:
        """Greedily pair the longest remaining piece with the longest one that fits. This yields a maximum matching."""
        lengths = sorted(+remaining)
        while lengths:
            longest = lengths[-1]
            index = bisect_left(
                lengths,
                self.capacity - longest + 1,
                hi=len(lengths) - (remaining[longest] == 1),
            )
            matched_lengths = [longest, lengths[index - 1]] if index else [longest]
            count = min(
                remaining[length] // matched_lengths.count(length)
                for length in matched_lengths
            )
            first_sequence = self._new_sequences(count)
            offset = 0
            for length in matched_lengths:
                self.runs.append(SequenceRun(length, first_sequence, count, 1, offset))
                offset += length
                remaining[length] -= count
                if not remaining[length]:
                    del lengths[bisect_left(lengths, length)]
            self._keep_open(self.capacity - offset, first_sequence, count)

    def _fit(self, length: int, count: int) -> None:
        """Pack equal-length pieces by best fit. The chosen sequence stays the best fit until it runs out of space."""
        while count:
            index = bisect_left(self._open, (length,))
            if index < len(self._open):
                free_space, first_sequence, available = self._open.pop(index)
            else:
                available = -(-count // (self.capacity // length))
                free_space = self.capacity
                first_sequence = self._new_sequences(available)
            per_sequence = min(free_space // length, count)
            used = min(available, count // per_sequence)
            self.runs.append(
                SequenceRun(
                    length,
                    first_sequence,
                    used,
                    per_sequence,
                    self.capacity - free_space,
                )
            )
            self._keep_open(free_space - per_sequence * length, first_sequence, used)
            self._keep_open(free_space, first_sequence + used, available - used)
            count -= used * per_sequence

    def _new_sequences(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _keep_open(self, free_space: int, first_sequence: int, count: int) -> None:
        if free_space and count:
            insort(self._open, (free_space, first_sequence, count))


def _pieces(
    doc_ids: pa.Array, token_ids: RaggedArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    terminated = RaggedArray.of_lengths(
        np.insert(token_ids.values, token_ids.offsets[1:], end_id),
        token_ids.lengths + 1,
    )
    piece_counts = -(-terminated.lengths // capacity)
    doc_offsets = RaggedArray.of_lengths(
        np.repeat(terminated.offsets[:-1], piece_counts), piece_counts
    )
    starts = doc_offsets.places * capacity
    pieces = RaggedArray(
        terminated.values,
        np.append(doc_offsets.values + starts, len(terminated.values)),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_offsets.rows),
            "piece": doc_offsets.places.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids": pieces.as_binaries().cast(pa.binary()),
        }
    )
