"""Plain text documents: document frequencies, TF-IDF weights, language identification and similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.randomness import uniform
from emberlab.functions.text import STOP_WORDS, token_counts, tokenize
from emberlab.models.language import LanguageDetector
from emberlab.models.tfidf import Vocabulary, count_tokens, document_frequencies
from emberlab.operators.corpus import MIN_DF, format_weights, add_tfidf_weights
from emberlab.operators.partitioning import repartition_if_few_files
from emberlab.operators.search import matches_above
from emberlab.plans import job
from emberlab.sources.files import read_dictionary, write_keyed_lines
from emberlab.sources.tables import read_table
from emberlab.storage import Workspace, materialize


@job
def corpus_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequencies, and write the tokens found in at least 100 documents to a dictionary file."""
    workspace = Workspace.for_inputs(spark, data_dir, "documents")

    def write_dictionary(path: str) -> None:
        doc_token_counts = _load_token_counts(spark, data_dir)
        doc_tokens = doc_token_counts.select(F.explode("counts.token").alias("token"))
        write_keyed_lines(document_frequencies(doc_tokens, MIN_DF), "token", "df", path)
        workspace.report_figures("documents_read", documents=doc_token_counts.count())

    return read_dictionary(spark, workspace.publish("dictionary", write_dictionary))


@job
def corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each document's tokens, and also write them as one line per document."""
    # inline_outer keeps a null row for a document without tokens, so it still gets an output line.
    counts = _load_token_counts(spark, data_dir).select(
        "doc_id", F.inline_outer("counts")
    )
    weighted = add_tfidf_weights(counts, corpus_document_frequency(spark, data_dir))

    def write_lines(path: str) -> None:
        write_keyed_lines(
            format_weights(weighted, ["doc_id"]), "doc_id", "weights", path
        )

    Workspace.for_inputs(spark, data_dir, "documents").publish(
        "tfidf_lines", write_lines
    )
    return weighted.where(F.col("token").isNotNull())


@job
def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on a random 80% of the labelled documents and predict every document's language."""
    is_labelled = F.col("text").isNotNull() & F.col("lang").isNotNull()
    documents = repartition_if_few_files(read_table(spark, data_dir, "documents"))
    documents = documents.withColumn(
        "is_train", is_labelled & (uniform("doc_id", purpose="language split") < 0.8)
    )
    detector = LanguageDetector.fit(documents.where("is_train"), "text", "lang")
    return detector.predict(documents, "text", "predicted_lang").select(
        "doc_id", "is_train", "predicted_lang"
    )


@job
def simple_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text in the `benchmark` table, find all documents with a TF-IDF cosine similarity of at least 0.2."""
    documents = read_table(spark, data_dir, "documents")
    doc_token_counts = materialize(
        count_tokens(
            repartition_if_few_files(documents),
            ["doc_id"],
            tokenize("text", STOP_WORDS),
        )
    )
    vocabulary = Vocabulary.fit(doc_token_counts, documents.count(), min_df=2)
    query_token_counts = count_tokens(
        read_table(spark, data_dir, "benchmark"),
        ["item_id"],
        tokenize("text", STOP_WORDS),
    )
    query_vectors = vocabulary.vectors(query_token_counts, ["item_id"])
    doc_vectors = vocabulary.vectors(doc_token_counts, ["doc_id"])
    return matches_above(query_vectors, doc_vectors, "item_id", "doc_id", min_score=0.2)


def _load_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the persisted token `counts` per document, from which the dictionary and all weights are derived."""

    def build_token_counts() -> DataFrame:
        documents = repartition_if_few_files(read_table(spark, data_dir, "documents"))
        return documents.select(
            "doc_id", token_counts(tokenize("text")).alias("counts")
        )

    return Workspace.for_inputs(spark, data_dir, "documents").table(
        "token_counts", build_token_counts
    )
