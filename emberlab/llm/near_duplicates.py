"""Near-duplicate documents by bottom-k MinHash.

One hash function maps a document's word shingles to numbers, and its sketch retains the k smallest. The k smallest
values of two united sketches are a uniform sample of the union of both sets, so the share of them that both
sketches hold estimates the Jaccard similarity. Inverted lists of the retained values bring documents with
overlapping sketches together, the estimate filters them, and their full shingle sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlab.llm.frames import (
    Fields,
    select_versioned_texts,
    chunked_struct_udf,
    store,
    store_and_clean_up,
    join_document_results,
)
from emberlab.llm.linking import CandidateFilter, Similarity, find_similarity_components
from emberlab.llm.ragged import RaggedArray
from emberlab.llm.shared_keys import Records, find_duplicate_key_records
from emberlab.llm.words import (
    NOT_SPACE,
    Words,
    ascii_lower,
    shingle_hashes,
    shingle_ids,
)
from emberlab.operators.partitioning import salted_join

# The chance that the sketches hide a link whose similarity is exactly the threshold; less for closer texts.
FALSE_NEGATIVE_RATE = 1e-9
_EMPTY_HASH = np.iinfo(np.int64).max


def mark_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    tile_size: int = 512,
    repeats: bool = True,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id that links reach) and `kept` (it is the document's own).

    Words are the runs between ASCII white space, with A-Z in lower case. A text of fewer than `shingle_words`
    words is one shingle. Documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. A null or wordless text has no shingles and no links, and a row without an id has a null
    component; all these are kept. Repeated rows get the same result, or become one row without `repeats`.
    `tile_size` bounds the texts that a task compares at once and does not change the result.
    """
    if not 0 < threshold <= 1 or min(shingle_words, sketch_size, tile_size) < 1:
        raise ValueError("the threshold must be in (0, 1] and all sizes positive")
    sketcher = BottomKSketcher(shingle_words, threshold, sketch_size)
    found = store_and_clean_up(
        documents.sparkSession, lambda: _components(documents, sketcher, tile_size)
    )
    return join_document_results(documents, found, repeats=repeats)


def _components(
    documents: DataFrame, sketcher: BottomKSketcher, tile_size: int
) -> DataFrame:
    texts = select_versioned_texts(documents).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    sketch = chunked_struct_udf(sketcher.sketch, "n_shingles long, sketch array<long>")(
        "text"
    )
    sketched = store(
        texts.select("doc_id", "version", "digest", F.inline(F.array(sketch)))
    )

    # Exact copies are represented by their first document, however many there are.
    takes_part = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    copies = sketched.where(takes_part).groupBy("digest")
    originals = copies.agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
    )
    originals = store(originals.withColumn("id", F.monotonically_increasing_id()))

    lists = store(_build_inverted_index(originals, sketcher))
    wanted = (
        originals.join(lists, "id", "left_semi")
        .join(texts, ["doc_id", "digest"])
        .select("id", "text")
        .distinct()
    )
    similarity = Similarity(
        sketcher.shingles, sketcher.hashes, sketcher.threshold, sketcher.screen
    )
    classes = find_similarity_components(lists, wanted, similarity, tile_size)

    rooted = store(
        originals.join(classes, "id", "left").selectExpr(
            "digest", "doc_id", "coalesce(root, id) AS root"
        )
    )
    firsts = rooted.groupBy("root").agg(F.min("doc_id").alias("first_id"))
    components = salted_join(rooted, firsts, ["root"], ["digest"]).select(
        "digest", "first_id"
    )
    component = (
        F.when(takes_part, F.col("first_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id")
    )
    found = salted_join(sketched, components, ["digest"], ["doc_id"], "left")
    found = found.select("doc_id", "version", "n_shingles", component).dropDuplicates(
        ["doc_id", "version"]
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


@dataclass(frozen=True)
class BottomKSketcher:
    """What tasks compute from texts: sketches of `size` values, estimates from them, and full shingle sets."""

    shingle_words: int
    threshold: float
    size: int

    @property
    def least_shared(self) -> int:
        """Similar documents share at least so many values of a full union sketch, but for `MISS_CHANCE`."""
        chances = (
            math.comb(self.size, shared)
            * self.threshold**shared
            * (1 - self.threshold) ** (self.size - shared)
            for shared in range(self.size + 1)
        )
        return max(1, sum(tail <= FALSE_NEGATIVE_RATE for tail in accumulate(chances)))

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return shingle_ids(
            Words.of(ascii_lower(texts), NOT_SPACE).numbered()[0], self.shingle_words
        )

    def hashes(self, texts: pa.Array) -> RaggedArray:
        hashes = shingle_hashes(
            Words.of(ascii_lower(texts), NOT_SPACE).hashed(), self.shingle_words
        )
        return hashes.holding(hashes.values.view(np.int64))

    def sketch(self, texts: pa.Array) -> Fields:
        sets = self.hashes(texts).as_sets()
        return {
            "n_shingles": sets.lengths,
            "sketch": sets.where(sets.places < self.size).as_lists(),
        }

    def screen(self, texts: pa.Array) -> CandidateFilter:
        """Tells for one text and some others whether their union sketches allow a similarity at the threshold."""
        retained = RaggedArray.of_lists(self.sketch(texts)["sketch"])
        sketches = np.full((len(texts), self.size), _EMPTY_HASH)
        sketches[retained.rows, retained.places] = retained.values
        least_shared = self.least_shared

        def plausible(row: int, others: np.ndarray) -> np.ndarray:
            united = np.sort(
                np.hstack([sketches[others], sketches[np.full(len(others), row)]])
            )
            in_both = (united[:, 1:] == united[:, :-1]) & (united[:, 1:] != _EMPTY_HASH)
            shared = (in_both & (np.cumsum(~in_both, axis=1) < self.size)).sum(axis=1)
            union = (
                retained.lengths[row] + retained.lengths[others] - in_both.sum(axis=1)
            )
            return shared * self.size >= least_shared * np.minimum(union, self.size)

        return plausible


def _build_inverted_index(originals: DataFrame, sketcher: BottomKSketcher) -> DataFrame:
    """(`key`, `id`): the lists of retained values in which any two sketches that pass the screen meet.

    Sketches that must share n values share one outside the n - 1 most frequent of each. Leaving those out keeps
    ordinary documents off the long lists of boilerplate, and loses nothing.
    """
    sketches = originals.select("id", "sketch")
    expected = originals.count() * sketcher.size
    postings = store(
        find_duplicate_key_records(
            sketches, _generate_postings, "key long, id long, retained int", expected
        )
    )
    counted = salted_join(postings, postings.groupBy("key").count(), ["key"], ["id"])
    by_frequency = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "key")
    )
    must_share = F.least(
        F.lit(sketcher.least_shared), F.floor(F.col("retained") * sketcher.threshold)
    )
    return (
        counted.withColumn("place", by_frequency)
        .where(F.col("place") >= must_share)
        .select("key", "id")
    )


def _generate_postings(batch: pa.RecordBatch) -> Iterator[Records]:
    sketches = RaggedArray.of_lists(batch["sketch"])
    owners = sketches.rows
    yield {
        "key": sketches.values,
        "id": batch["id"].to_numpy()[owners],
        "retained": sketches.lengths[owners],
    }
