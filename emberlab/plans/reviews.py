"""Labelled review jobs: loading, stemming and sentiment classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import sigmoid
from emberlab.functions.stemming import stem
from emberlab.functions.text import (
    ANY_TAG,
    STOP_WORDS,
    normalize_to_ascii,
    strip_tags,
    tokenize,
)
from emberlab.functions.vectors import sparse_or_empty
from emberlab.models.sparse_logistic import fit_sparse_logistic
from emberlab.models.tfidf import Vocabulary, count_tokens, join_by_token
from emberlab.operators.metrics import auc
from emberlab.operators.partitioning import repartition_if_few_files
from emberlab.plans import job
from emberlab.sources.labelled_files import select_reviews
from emberlab.sources.tables import read_table
from emberlab.storage import Workspace, checkpoint, materialize


@job
def review_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews, parse the split, label and ID from each file path, and strip markup."""
    return select_reviews(
        repartition_if_few_files(read_table(spark, data_dir, "labelled_files"))
    )


@job
def review_unicode_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert typographic, invisible and control characters in the reviews to ASCII, and decode named HTML entities."""
    return review_files_load(spark, data_dir).select(
        "file_path", normalize_to_ascii("content").alias("plain_text")
    )


@job
def review_stem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply Porter stemming to the reviews and count occurrences, distinct word forms and reviews per stem."""
    counts, stem_lookup = _compute_stem_counts(review_files_load(spark, data_dir))
    totals = counts.groupBy("stem").agg(
        F.sum("tf").alias("occurrences"), F.count("*").alias("review_count")
    )
    form_counts = stem_lookup.groupBy("stem").agg(F.count("*").alias("word_forms"))
    return totals.join(form_counts, "stem").select(
        "stem", "occurrences", "word_forms", "review_count"
    )


@job
def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L1 logistic regression on TF-IDF vectors of the stemmed training reviews and score the test reviews."""
    reviews = review_files_load(spark, data_dir)
    counts = materialize(
        _compute_stem_counts(reviews)[0].withColumnRenamed("stem", "token")
    )
    vocabulary = Vocabulary.fit(
        counts.where("is_train"), reviews.where("is_train").count(), min_df=10
    )
    labelled = reviews.select(
        "file_path", "is_train", "is_positive", F.col("is_positive").alias("label")
    )
    features_df = labelled.join(
        vocabulary.vectors(counts, ["file_path"]), "file_path", "left"
    )
    features_df = materialize(
        features_df.withColumn("vector", sparse_or_empty("vector"))
    )
    model = fit_sparse_logistic(features_df.where("is_train"), vocabulary.size)
    probability = sigmoid(model.of_sparse("vector")).alias("probability")
    scored = checkpoint(
        features_df.where(~F.col("is_train")).select(
            "file_path", "is_positive", probability
        )
    )
    workspace = Workspace.for_inputs(spark, data_dir, "labelled_files")
    workspace.report("sentiment", lambda: auc(scored, "is_positive", "probability"))
    return scored


def _compute_stem_counts(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return term frequencies per review and stem, and a token-to-stem lookup. Each distinct token is stemmed once."""
    tokens = tokenize(strip_tags("content", ANY_TAG), STOP_WORDS)
    token_counts = materialize(count_tokens(reviews, ["file_path", "is_train"], tokens))
    stem_lookup = checkpoint(
        token_counts.select("token").distinct().withColumn("stem", stem("token"))
    )
    stemmed = join_by_token(token_counts, stem_lookup)
    return (
        stemmed.groupBy("file_path", "is_train", "stem").agg(F.sum("tf").alias("tf")),
        stem_lookup,
    )
