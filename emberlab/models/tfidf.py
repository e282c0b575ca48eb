"""Vocabularies and TF-IDF vectors.

Vectors come in two formats: long-format (key, token, weight) rows for joins and aggregations, and one sparse map
per row for model input. The vocabulary is a DataFrame of any size and is joined, never collected.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, column
from emberlab.functions.text import token_counts
from emberlab.functions.vectors import collect_sparse, sparse_l2_normalize
from emberlab.operators.ordering import add_row_index_and_count
from emberlab.operators.partitioning import is_small, join_lookup, bloom_prefilter
from emberlab.storage import Workspace


def count_tokens(
    documents_df: DataFrame, keep_cols: Sequence[ColumnLike], tokens: ColumnLike
) -> DataFrame:
    """Return one row per distinct token in each document, with `keep_cols`, `token` and `tf`."""
    return documents_df.select(*keep_cols, F.inline(token_counts(tokens)))


def join_by_token(
    tokens_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a materialized `lookup_df` of any size on `token`, spreading skewed tokens across tasks."""
    token_bytes = 2 * F.octet_length("token")
    if is_small(lookup_df, token_bytes):
        return tokens_df.join(F.broadcast(lookup_df), "token", how)
    candidates_df = (
        bloom_prefilter(tokens_df, lookup_df, "token") if how == "inner" else tokens_df
    )
    return join_lookup(candidates_df, lookup_df, ["token"], token_bytes, how)


def document_frequencies(counts_df: DataFrame, min_df: int = 1) -> DataFrame:
    """Return (`token`, `df`) for tokens in at least `min_df` documents. Expects one row per document and token."""
    return (
        counts_df.groupBy("token")
        .agg(F.count("*").alias("df"))
        .where(F.col("df") >= min_df)
    )


def smoothed_idf(document_frequency: ColumnLike, document_count: int) -> Column:
    return F.log((document_count + 1) / (column(document_frequency) + 1))


def logarithmic_tf(tf: ColumnLike) -> Column:
    return 1 + F.log(tf)


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary. `terms` is materialized, with `token`, `token_index` (contiguous from 0), `df` and `idf`."""

    terms: DataFrame
    size: int

    @classmethod
    def fit(
        cls,
        counts_df: DataFrame,
        document_count: int,
        min_df: int = 1,
        rarest_first: bool = False,
    ) -> Vocabulary:
        """Index the tokens found in at least `min_df` documents, in code point order or by ascending `df`."""
        sort_cols = ["df", "token"] if rarest_first else ["token"]
        terms_df, size = add_row_index_and_count(
            document_frequencies(counts_df, min_df), sort_cols, "token_index"
        )
        return cls(
            terms_df.select(
                "token",
                "token_index",
                "df",
                smoothed_idf("df", document_count).alias("idf"),
            ),
            size,
        )

    def save(self, workspace: Workspace) -> None:
        workspace.write("vocabulary", self.terms)

    @classmethod
    def load(cls, workspace: Workspace) -> Vocabulary:
        terms_df = workspace.read("vocabulary")
        return cls(terms_df, terms_df.count())

    def weigh(
        self,
        counts_df: DataFrame,
        key_cols: Sequence[str],
        use_idf: bool = True,
        log_tf: bool = True,
        unit_length: bool = True,
    ) -> DataFrame:
        """Add `token_index` and `weight` to the token counts of any documents, dropping out-of-vocabulary tokens."""
        entries_df = join_by_token(counts_df, self.terms)
        weight = logarithmic_tf("tf") if log_tf else F.col("tf").cast("double")
        entries_df = entries_df.select(
            *counts_df.columns,
            "token_index",
            (weight * F.col("idf") if use_idf else weight).alias("weight"),
        )
        if not unit_length:
            return entries_df
        l2_norm = F.sqrt(
            F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*key_cols))
        )
        has_key = reduce(operator.and_, map(F.isnotnull, key_cols), F.lit(True))
        keyed_df = entries_df.where(has_key).select(
            *key_cols, *(name for name in entries_df.columns if name not in key_cols)
        )
        return keyed_df.withColumn(
            "weight", F.coalesce(F.try_divide("weight", l2_norm), F.lit(0.0))
        )

    def vectors(self, counts_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return a sparse, L2-normalized `vector` of log TF times IDF for each document with an in-vocabulary token."""
        by_document = self.weigh(counts_df, key_cols, unit_length=False).groupBy(
            *key_cols
        )
        unnormalized_df = by_document.agg(
            collect_sparse("token_index", "weight").alias("vector")
        )
        return unnormalized_df.withColumn("vector", sparse_l2_normalize("vector"))
