"""Parse fetched pages into documents and build inverted index postings."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, pushdown_barrier
from emberlab.functions.pages import extract_page_content
from emberlab.functions.text import normalize_punctuation, token_counts

TEXT_FIELDS = ("title", "body_text", "all_headers", "h1", "h2", "h3")

# During sorting, postings take about ten times the size of their source text.
_TEXT_BYTES_PER_RUN = 8 * 2**20


def extract_documents(pages: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Parse each page's `html` into `TEXT_FIELDS`, `header_count`, `link_count` and `declared_language`.

    Frameset pages have no body and are dropped. Malformed HTML is parsed as in a browser and never raises.
    """
    parsed = pages.select(
        *passthrough_cols, pushdown_barrier(extract_page_content("html")).alias("page")
    ).where(F.col("page").isNotNull())
    return parsed.select(*passthrough_cols, "page.*").withColumn(
        "body_text", normalize_punctuation("body_text")
    )


def index_terms(text: ColumnLike) -> Column:
    """Tokenize text on spaces and newlines, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(r"[^ \n]+"), 0)


def field_postings(
    documents: DataFrame, key_col: str, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return (`key_col`, `field_name`, `field_length`, `term`, `tf`) for the `index_terms` of each field."""
    field_texts = documents.unpivot([key_col], list(fields), "field_name", "text")
    tokenized = field_texts.withColumn(
        "terms", pushdown_barrier(index_terms("text"))
    ).withColumn("length", pushdown_barrier(F.size("terms")))
    term_frequencies = F.inline(token_counts("terms")).alias("term", "tf")
    return tokenized.select(
        key_col,
        "field_name",
        F.col("length").cast("long").alias("field_length"),
        term_frequencies,
    )


def sorted_field_postings(documents: DataFrame, key_col: str) -> DataFrame:
    """Return the `field_postings` of materialized documents, sorted by field and term within each partition.

    A compressed file split can contain any amount of text, so partitions are sized by uncompressed text bytes.
    """
    text_bytes = sum(
        filter(
            None,
            documents.agg(
                *(F.sum(F.octet_length(name)) for name in TEXT_FIELDS)
            ).first(),
        )
    )
    if (num_partitions := math.ceil(text_bytes / _TEXT_BYTES_PER_RUN)) > 1:
        documents = documents.repartition(
            max(num_partitions, documents.sparkSession.sparkContext.defaultParallelism),
            key_col,
        )
    return field_postings(documents, key_col).sortWithinPartitions("field_name", "term")
