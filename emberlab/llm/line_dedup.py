"""Corpus-wide removal of exact and near-duplicate lines using MinHash LSH.

Each distinct line gets a MinHash signature of its character shingles. Lines that match on a whole band of the
signature become candidate pairs, which are verified by exact Jaccard similarity. Union-find groups the verified
pairs into connected components, and the first line of each component is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.expressions import let
from emberlab.functions.randomness import random_bits
from emberlab.llm.frames import (
    select_versioned_texts,
    store,
    store_and_clean_up,
    text_or_empty,
    join_document_results,
)
from emberlab.llm.linking import Similarity, find_similarity_components
from emberlab.llm.ragged import RaggedArray, chunk_slices
from emberlab.llm.shared_keys import Records, find_duplicate_key_records
from emberlab.llm.words import lower_code_points, shingle_hashes, shingle_ids

# MinHash makes about a hundred passes over the same hashes, so it uses smaller chunks than other steps.
_SIGNATURE_CHUNK_BYTES = 2**17


def remove_repeated_lines(
    documents: DataFrame,
    shingle_chars: int = 7,
    threshold: float = 0.8,
    bands: int = 20,
    band_rows: int = 5,
    tile_size: int = 512,
) -> DataFrame:
    """Remove duplicate lines from `text` and add `n_lines` and `n_removed_lines`, both excluding blank lines.

    Lines are split on \\n and compared after lowercasing and trimming ASCII whitespace; a line shorter than
    `shingle_chars` is a single shingle. Only the first line of each component is kept, ordered by id and then
    position, so duplicates within a document are also removed. Exact duplicates are always found. A pair with
    similarity s is missed with probability (1 - s ** band_rows) ** bands: by default 0.04% at 0.8 and 2e-8 at 0.9.

    Blank lines, null and empty texts, and rows with a null id are preserved. Duplicate rows get the same result.
    `tile_size` limits the number of lines a task compares at once and does not affect the result.
    """
    if not 0 < threshold <= 1 or min(shingle_chars, bands, band_rows, tile_size) < 1:
        raise ValueError("the threshold must be in (0, 1] and all sizes positive")
    hasher = LineHasher(shingle_chars, bands, band_rows)
    lines_to_keep = store_and_clean_up(
        documents.sparkSession,
        lambda: _find_lines_to_keep(documents, hasher, threshold, tile_size),
    )
    return join_document_results(
        documents,
        lines_to_keep,
        lambda result: let(_split_lines(), lambda lines: _rebuild_text(lines, result)),
    )


def _find_lines_to_keep(
    documents: DataFrame, hasher: LineHasher, threshold: float, tile_size: int
) -> DataFrame:
    """Return, per document, the `line_nos` of lines that are the first occurrence in their component."""
    lines = store(_distinct_lines(documents))
    texts = lines.select("id", "text")
    buckets = store(
        find_duplicate_key_records(
            texts, hasher.band_keys, "key long, id long", lines.count() * hasher.bands
        )
    )
    components = find_similarity_components(
        buckets, texts, Similarity(hasher.shingles, hasher.hashes, threshold), tile_size
    )
    representatives = (
        lines.join(components, "id")
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .drop("root")
    )
    retained = (
        lines.join(components, "id", "left_anti").select("first").union(representatives)
    )
    return (
        retained.select("first.*")
        .groupBy("doc_id", "version")
        .agg(F.collect_list("line_no").alias("line_nos"))
    )


@dataclass(frozen=True)
class LineHasher:
    """Computes LSH band keys and full shingle sets for non-blank lines on the executors."""

    shingle_chars: int
    bands: int
    band_rows: int

    def shingles(self, lines: pa.Array) -> RaggedArray:
        return shingle_ids(_normalize_lines(lines), self.shingle_chars)

    def hashes(self, lines: pa.Array) -> RaggedArray:
        hashes = shingle_hashes(_normalize_lines(lines), self.shingle_chars)
        return hashes.holding(hashes.values.view(np.int64))

    def band_keys(self, batch: pa.RecordBatch) -> Iterator[Records]:
        for chunk in chunk_slices(batch["text"], _SIGNATURE_CHUNK_BYTES):
            keys = random_bits(np.arange(self.bands))[:, None]
            for minhashes in (
                self._signatures(batch["text"][chunk])
                .reshape(self.bands, self.band_rows, -1)
                .swapaxes(0, 1)
            ):
                keys = random_bits(keys ^ minhashes)
            yield {
                "key": keys.ravel().view(np.int64),
                "id": np.tile(batch["id"][chunk].to_numpy(), self.bands),
            }

    def _signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute MinHash signatures, indexed by [hash function, line].

        Multiplying by an odd number permutes the 32-bit shingle hashes. The maximum under a permutation is the
        minimum under its reverse, so each multiplier provides two hash functions.
        """
        num_hashes = self.bands * self.band_rows
        shingles = shingle_hashes(
            _normalize_lines(lines), self.shingle_chars, np.uint32
        )
        signatures = np.empty((2, (num_hashes + 1) // 2, len(lines)), np.uint32)
        permuted = np.empty_like(shingles.values)
        multipliers = random_bits(np.arange(signatures.shape[1])).astype(np.uint32) | 1
        for multiplier, min_hashes, max_hashes in zip(
            multipliers, *signatures, strict=True
        ):
            np.multiply(shingles.values, multiplier, out=permuted)
            np.minimum.reduceat(permuted, shingles.offsets[:-1], out=min_hashes)
            np.maximum.reduceat(permuted, shingles.offsets[:-1], out=max_hashes)
        return signatures.reshape(-1, len(lines))[:num_hashes]


def _normalize_lines(lines: pa.Array) -> RaggedArray:
    return lower_code_points(pc.ascii_trim_whitespace(lines))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _is_non_blank(line: Column) -> Column:
    """Return whether the line is non-blank. Checking the first character avoids the regex for most lines."""
    return (F.ascii(line) > 0x20) | line.rlike(r"[^\x20\x09-\x0D]")


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return (`text`, `first`, `id`) for each distinct non-blank line, where `first` locates its first occurrence."""
    texts = select_versioned_texts(documents).where("doc_id IS NOT NULL")
    lines = texts.select(
        "doc_id", "version", F.posexplode(_split_lines()).alias("line_no", "line")
    )
    grouped = lines.where(_is_non_blank(F.col("line"))).groupBy(
        F.make_valid_utf8("line").alias("text")
    )
    first_occurrences = grouped.agg(
        F.min(F.struct("doc_id", "version", "line_no")).alias("first")
    )
    return first_occurrences.withColumn("id", F.monotonically_increasing_id())


def _rebuild_text(lines: Column, dedup_result: Column) -> Column:
    all_indices = F.sequence(F.lit(0), F.size(lines) - 1)

    def build_result(blank_indices: Column) -> Column:
        passthrough_indices = F.when(
            F.col("doc_id").isNull(), F.array_except(all_indices, blank_indices)
        )
        keep_indices = F.coalesce(
            passthrough_indices, dedup_result["line_nos"], F.array()
        )
        text = F.array_join(
            F.transform(
                F.sort_array(F.concat(keep_indices, blank_indices)), lambda i: lines[i]
            ),
            "\n",
        )
        n_lines = (F.size(lines) - F.size(blank_indices)).cast("long")
        return F.struct(
            F.when(F.col("text").isNotNull(), text).alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(keep_indices)).alias("n_removed_lines"),
        )

    return let(F.filter(all_indices, lambda i: ~_is_non_blank(lines[i])), build_result)
