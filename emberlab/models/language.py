"""Language identification by naive Bayes over hashed trigrams of a text's UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.batches import arrow_batch_udf, to_numpy
from emberlab.operators.ordering import add_row_index_and_count
from emberlab.storage import materialize

UNKNOWN_LANGUAGE = "unk"

_PREDICTION_SCHEMA = "struct<cost:double, language:string>"
_BUCKET_BITS = 15
_NUM_BUCKETS = 2**_BUCKET_BITS
# Map every ASCII byte that is not a lowercase letter to a space.
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).islower() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class LanguageDetector:
    """`profiles` is a materialized table of `count` rows: `language`, index (`number`) and trigram counts (`cells`)."""

    profiles: DataFrame
    count: int

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, label_col: str) -> LanguageDetector:
        """Fit a trigram profile for each language, ignoring rows with a null text or label."""
        train_df = df.select(
            F.col(label_col).alias("language"),
            F.lower(text_col).cast("binary").alias("text"),
        ).dropna()
        partial_counts_df = train_df.mapInArrow(
            _count_trigrams, "language string, bucket long, count double"
        )
        counts_df = partial_counts_df.groupBy("language", "bucket").agg(
            F.sum("count").alias("count")
        )
        profiles_df = counts_df.groupBy("language").agg(
            F.collect_list(F.struct("bucket", "count")).alias("cells")
        )
        return cls(*add_row_index_and_count(profiles_df, ["language"], "number"))

    def predict(
        self, df: DataFrame, text_col: str, output_col: str, block_size: int = 500
    ) -> DataFrame:
        """Add `output_col` with the most likely language (ties broken by name), or 'unk' for text with no letters.

        Crawled pages can declare any number of languages, so profiles are broadcast in blocks of `block_size`, at
        128 KiB per language. Each block requires one scan of the data; the block size does not affect the result.
        """
        scored_df = df.withColumn("_guess", F.lit(None).cast(_PREDICTION_SCHEMA))
        for start in range(0, self.count, block_size):
            best = self._best_guess(
                F.lower(text_col).cast("binary"), start, start + block_size - 1
            )
            scored_df = (materialize(scored_df) if start else scored_df).withColumn(
                "_guess", F.least("_guess", best)
            )
        predicted_language = F.when(
            F.col(text_col).rlike(r"\p{L}"), F.col("_guess.language")
        )
        return scored_df.withColumn(
            output_col, F.coalesce(predicted_language, F.lit(UNKNOWN_LANGUAGE))
        ).drop("_guess")

    def _best_guess(self, text: Column, first_index: int, last_index: int) -> Column:
        """Return (cost, language) for the best match in the index range, where cost is the negative log-likelihood."""
        block = (
            self.profiles.where(F.col("number").between(first_index, last_index))
            .toArrow()
            .sort_by("number")
        )
        counts = np.zeros((len(block), _NUM_BUCKETS))
        for profile, entries in zip(counts, block["cells"], strict=True):
            profile[to_numpy(entries.values.field("bucket"))] = to_numpy(
                entries.values.field("count")
            )
        # Interpolate with a uniform distribution so smoothing is independent of each language's training set size.
        smoothed = 0.9 * counts / counts.sum(axis=1, keepdims=True) + 0.1 / _NUM_BUCKETS
        costs_bc = self.profiles.sparkSession.sparkContext.broadcast(
            -np.log(smoothed).astype(np.float32)
        )
        languages = block["language"].to_pylist()

        def predict_language(texts: pa.Array) -> pa.Array:
            costs = (
                costs_bc.value.take(_hash_trigrams(doc or b""), axis=1).sum(1, float)
                for doc in texts.to_pylist()
            )
            predictions = [
                (doc_costs.min(), languages[doc_costs.argmin()]) for doc_costs in costs
            ]
            return pa.array(
                predictions, pa.struct({"cost": pa.float64(), "language": pa.string()})
            )

        return arrow_batch_udf(predict_language, _PREDICTION_SCHEMA)(text)


def _hash_trigrams(text: bytes) -> np.ndarray:
    words = b" ".join([b"", *text.translate(_LETTER_TRANSLATION_TABLE).split(), b""])
    codes = np.frombuffer(words, np.uint8).astype(np.uint32)
    packed = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (packed * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            if language not in counts:
                counts[language] = np.zeros(_NUM_BUCKETS)
            np.add.at(counts[language], _hash_trigrams(text), 1.0)
    for language, profile in counts.items():
        buckets = np.flatnonzero(profile)
        languages = pa.array([language] * len(buckets), pa.string())
        yield pa.record_batch(
            {"language": languages, "bucket": buckets, "count": profile[buckets]}
        )
