"""Word co-occurrence statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlab.models.tfidf import join_by_token
from emberlab.operators.graph import symmetrise_edges
from emberlab.operators.ordering import add_row_index_and_count
from emberlab.operators.partitioning import broadcast_if_small, repartition_across_cores


def frequent_words(
    sentences: DataFrame, document_col: str, min_df: int
) -> tuple[DataFrame, int]:
    """Return the vocabulary of `tokens` that occur in at least `min_df` documents, and its size.

    Output columns are `token`, `token_index` and `occurrences`.
    """
    grouped_tokens = sentences.select(
        document_col, F.explode("tokens").alias("token")
    ).groupBy("token")
    token_counts = grouped_tokens.agg(
        F.count("*").alias("occurrences"), F.count_distinct(document_col).alias("df")
    )
    return add_row_index_and_count(
        token_counts.where(F.col("df") >= min_df).drop("df"), ["token"], "token_index"
    )


def positive_pmi(
    sentences: DataFrame,
    document_col: str,
    vocabulary: DataFrame,
    window_size: int,
    smoothing: float,
) -> DataFrame:
    """Compute smoothed pointwise mutual information (PMI) for ordered word pairs, keeping positive values.

    `sentences` has `tokens` per `document_col` and `sentence_no`. Tokens not in `vocabulary` are removed first; two
    tokens in a sentence then co-occur if they are at most `window_size` apart. Output columns are `token`,
    `token_index`, `other_token`, `other_index`, `pair_count` and `pmi`.
    """
    vocab_size, total_occurrences = vocabulary.agg(
        F.count("*"), F.sum("occurrences")
    ).first()
    positions = repartition_across_cores(sentences, document_col, "sentence_no").select(
        document_col, "sentence_no", F.posexplode("tokens").alias("position", "token")
    )
    indexed_tokens = join_by_token(
        positions, vocabulary.select("token", F.col("token_index").alias("src"))
    )
    sentence_window = Window.partitionBy(document_col, "sentence_no").orderBy(
        "position"
    )
    following = F.array(
        *(
            F.lead("src", distance).over(sentence_window)
            for distance in range(1, window_size + 1)
        )
    )
    forward_pairs = indexed_tokens.select("src", following.alias("following")).select(
        "src", F.explode("following").alias("dst")
    )
    pairs = symmetrise_edges(forward_pairs.where(F.col("dst").isNotNull()))
    pair_counts = (
        pairs.groupBy("src", "dst")
        .count()
        .toDF("token_index", "other_index", "pair_count")
    )
    weights = vocabulary.select(
        "token_index", "token", F.log(F.col("occurrences") + smoothing).alias("weight")
    )
    # Each word has at most one pair per other word, so these joins have no hot keys.
    weights = broadcast_if_small(weights, F.octet_length("token"))
    log_numerator = F.log(F.col("pair_count") + smoothing) + F.log(
        F.lit((total_occurrences or 0) + smoothing * vocab_size)
    )
    return (
        pair_counts.join(weights, "token_index")
        .join(weights.toDF("other_index", "other_token", "other_weight"), "other_index")
        .withColumn("pmi", log_numerator - (F.col("weight") + F.col("other_weight")))
        .where(F.col("pmi") > 0)
        .drop("weight", "other_weight")
    )
