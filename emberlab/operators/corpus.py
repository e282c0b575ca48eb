"""Build a tokenised corpus from web archive records and compute its TF-IDF weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlab.functions.expressions import pushdown_barrier
from emberlab.functions.text import is_blank, tokenize, trim_whitespace
from emberlab.functions.web import http_body
from emberlab.models.tfidf import join_by_token
from emberlab.operators.documents import extract_documents
from emberlab.operators.partitioning import repartition_if_few_files

MAX_PAYLOAD_BYTES = 5_000_000
MIN_HTML_LENGTH = 101
MIN_DF = 100
ASSUMED_DOCUMENTS = 1_000_000


def find_unusable_records(records: DataFrame) -> DataFrame:
    """Return the records that have a URL but are skipped before parsing, with the `reason`."""
    reason = F.when(F.length("payload") > MAX_PAYLOAD_BYTES, "oversized").when(
        http_body("payload").isNull(), "no body"
    )
    return (
        records.where(~is_blank("url"))
        .select("record_id", "url", reason.alias("reason"))
        .dropna(subset="reason")
    )


def tokenise_pages(records: DataFrame) -> DataFrame:
    """Return (`record_id`, `url`, `body_text`, `declared_language`, `tokens`) for records with a usable page.

    `tokens` holds the body's tokens separated by spaces. Pages without tokens are dropped.
    """
    valid_records = repartition_if_few_files(
        records.where(~is_blank("url") & (F.length("payload") <= MAX_PAYLOAD_BYTES))
    )
    pages = valid_records.withColumn(
        "html", pushdown_barrier(trim_whitespace(http_body("payload")))
    )
    documents = extract_documents(
        pages.where(F.length("html") >= MIN_HTML_LENGTH), ["record_id", "url"]
    )
    tokens = pushdown_barrier(F.array_join(tokenize("body_text"), " ")).alias("tokens")
    return documents.select(
        "record_id", "url", "body_text", "declared_language", tokens
    ).where(F.col("tokens") != "")


def add_tfidf_weights(token_counts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add a `weight` column: `tf` times the IDF for a corpus of `ASSUMED_DOCUMENTS` documents.

    The stored `dictionary` holds the document frequency (`df`) of frequent tokens; all others default to `MIN_DF`.
    """
    idf = F.log(F.lit(ASSUMED_DOCUMENTS)) - F.log(F.coalesce("df", F.lit(MIN_DF)))
    return join_by_token(token_counts, dictionary, "left").select(
        *token_counts.columns, (F.col("tf") * idf).alias("weight")
    )


def format_weights(token_weights: DataFrame, document_cols: Sequence[str]) -> DataFrame:
    """Format each document's `weights` as space-separated 'token:weight' pairs, in token order with five decimals."""

    def format_entry(entry: Column) -> Column:
        return F.concat(
            entry["token"],
            F.lit(":"),
            entry["weight"].cast("decimal(18,5)").cast("string"),
        )

    entries = F.sort_array(F.collect_list(F.struct("token", "weight")))
    return token_weights.groupBy(*document_cols).agg(
        F.array_join(F.transform(entries, format_entry), " ").alias("weights")
    )
