"""One job per operator. Each reads full tables, applies production settings and returns row-level results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.llm.decontamination import find_contamination
from emberlab.llm.hard_negatives import mine_hard_negatives
from emberlab.llm.language_id import fit_language_model, identify_languages
from emberlab.llm.learning import in_fold
from emberlab.llm.line_dedup import remove_repeated_lines
from emberlab.llm.main_text import extract_main_text
from emberlab.llm.mixing import plan_mixture
from emberlab.llm.near_duplicates import mark_near_duplicates
from emberlab.llm.packing import cut_into_pieces, pack_documents, place_pieces
from emberlab.llm.prefix_trie import build_prefix_trie
from emberlab.llm.quality import (
    RULE_DIRECTIONS,
    apply_quality_rules,
    fit_quality_model,
    score_quality,
)
from emberlab.llm.repeated_passages import remove_repeated_passages
from emberlab.llm.toxicity import fit_toxicity_model, score_toxicity
from emberlab.operators.partitioning import repartition_if_few_files
from emberlab.plans import job
from emberlab.sources.tables import read_table

MIXTURE_PARAMS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_copies": 2}
TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(read_table(spark, data_dir, "documents"))


@job
def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    marked = mark_near_duplicates(
        read_documents(spark, data_dir), shingle_words, threshold
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic sentences, holding out a fifth of the labels."""
    documents = read_documents(spark, data_dir)
    scored = score_toxicity(
        documents, fit_toxicity_model(documents, _read_training_labels(spark, data_dir))
    )
    return scored.select(*_prediction_columns(0.5), "toxic_sentences")


@job
def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each document using hard rules on its statistics and monotonic boosted trees."""
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(
        documents, _read_training_labels(spark, data_dir), RULE_DIRECTIONS
    )
    return apply_quality_rules(documents.select("doc_id", "text"), model).drop("text")


@job
def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document in a training mixture with target source weights."""
    plan = plan_mixture(read_documents(spark, data_dir), **MIXTURE_PARAMS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


@job
def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, holding out a third of the documents."""
    documents = read_documents(spark, data_dir).withColumn("held_out", in_fold(3, 1))
    predictions = identify_languages(
        documents, fit_language_model(documents.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


@job
def passage_deduplication(
    spark: SparkSession, data_dir: str, length: int = 100
) -> DataFrame:
    """Find the byte spans in each document that duplicate a long substring from earlier in the corpus."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir), length)
    summary_cols = F.size("removed_spans").cast("long").alias("n_spans"), F.sha2(
        "kept_bytes", 256
    ).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", *summary_cols, "removed_spans"
    )


@job
def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 10
) -> DataFrame:
    """Find the word spans in each document that match a passage of a benchmark item."""
    matches = find_contamination(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window_words,
    )
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return matches.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "hit_spans"
    )


@job
def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = repartition_if_few_files(read_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality with boosted trees, holding out a fifth of the labels."""
    documents = read_documents(spark, data_dir)
    scored = score_quality(
        documents, fit_quality_model(documents, _read_training_labels(spark, data_dir))
    )
    return scored.select(*_prediction_columns(0.3))


@job
def packing_layout(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Assign each tokenized document chunk a position in a training sequence, with a checksum of its token ids."""
    chunks = cut_into_pieces(
        read_documents(spark, data_dir),
        tokenizer_file or _default_tokenizer_path(),
        capacity,
    )
    return place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


@job
def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Tokenize all documents and pack them into training sequences."""
    return pack_documents(
        read_documents(spark, data_dir),
        tokenizer_file or _default_tokenizer_path(),
        capacity,
    )


@job
def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with its last turn and the amount of text saved by sharing it."""
    trie = build_prefix_trie(read_table(spark, data_dir, "conversations"))
    return trie.nodes.join(trie.turns, "turn_ref", "left").drop("node", "turn_ref")


@job
def training_triplets(
    spark: SparkSession, data_dir: str, anchors: str = "vec_id % 50 = 0"
) -> DataFrame:
    """Mine the nearest positives and hard negatives for embeddings that match the SQL predicate `anchors`."""
    return mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.expr(anchors)
    )


def _default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def _is_held_out() -> Column:
    return in_fold(5, 0)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~_is_held_out())


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
