"""Operators for tagged text, stored as one row of `token`, `lemma`, `pos_tag` and `ner_tag` per `text_id`,
`sentence_no` and `token_no`.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlab.functions.text import STOP_WORDS, is_word
from emberlab.operators.ordering import top_per_group, with_rank
from emberlab.storage import checkpoint

NO_ENTITY = "O"
ADJECTIVE = "JJ"
NOUNS = ("NN", "NNS", "NNP")

MergePredicate = Callable[[Column, Column], Column]


def clean_lemma_sentences(
    tokens: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return each sentence as lowercase `lemmas`, dropping punctuation, stop words and very short lemmas."""
    is_stop_word = F.col("token").isin(*stop_words) | F.col("lemma").isin(*stop_words)
    filtered = tokens.where(is_word("token") & (F.length("lemma") > 2) & ~is_stop_word)
    ordered = F.sort_array(
        F.collect_list(F.struct("token_no", F.lower("lemma").alias("lemma")))
    )
    return filtered.groupBy("text_id", "sentence_no").agg(
        F.array_join(ordered["lemma"], " ").alias("lemmas")
    )


def index_lemmas(
    tokens: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Filter out punctuation and stop words, and add the lowercase lemma as `term`."""
    return tokens.where(
        is_word("token") & ~F.col("token").isin(*stop_words)
    ).withColumn("term", F.lower("lemma"))


def resolve_unique_keys(
    df: DataFrame, key: str, value: str, strict: bool = False
) -> DataFrame:
    """Return each `key` with its distinct value count (`entry_count`, including null), `is_unique` flag and `value`.

    Conflicting values resolve to null. If `strict`, a conflict raises a ValueError that names the key.
    """
    counts = (
        df.select(key, value)
        .distinct()
        .groupBy(key)
        .agg(F.count("*").alias("entry_count"), F.min(value))
    )
    key_stats = counts.toDF(key, "entry_count", value).withColumn(
        "is_unique", F.col("entry_count") == 1
    )
    if strict and (conflict := key_stats.where("NOT is_unique").orderBy(key).first()):
        raise ValueError(
            f"the {key} {conflict[key]!r} has {conflict.entry_count} different values of {value}"
        )
    return key_stats.select(
        key,
        "entry_count",
        "is_unique",
        F.when(F.col("is_unique"), F.col(value)).alias(value),
    )


def group_entities(tokens: DataFrame) -> DataFrame:
    """Merge adjacent tokens with the same entity tag into one `phrase`. Untagged tokens are not merged."""
    tag = F.coalesce("ner_tag", F.lit(NO_ENTITY))
    runs = merge_runs(
        tokens, tag, lambda prev, curr: (prev == curr) & (curr != NO_ENTITY), " "
    )
    return runs.select(
        "text_id",
        "start.*",
        F.col("last_tag").alias("ner_tag"),
        "token_count",
        "phrase",
    )


def find_noun_phrases(tokens: DataFrame) -> DataFrame:
    """Find the leftmost-longest matches of zero or more adjectives followed by one or more nouns."""

    def should_merge(prev: Column, curr: Column) -> Column:
        return F.when(curr == ADJECTIVE, prev == ADJECTIVE).when(
            curr.isin(*NOUNS), prev.isin(ADJECTIVE, *NOUNS)
        )

    runs = merge_runs(tokens, F.col("pos_tag"), should_merge, "_")
    return runs.where(F.col("last_tag").isin(*NOUNS)).select(
        "text_id", "start.*", "token_count", "phrase"
    )


def merge_runs(
    tokens: DataFrame, tag: Column, should_merge: MergePredicate, separator: str
) -> DataFrame:
    """Merge consecutive tokens of a text into runs wherever `should_merge(previous_tag, current_tag)` is true.

    Returns `text_id`, the `start` position, `last_tag`, `token_count` and the concatenated lemmas as `phrase`.
    Runs are built within range partitions first and then merged across partition boundaries, so a very long
    text is distributed across tasks.
    """
    partial_runs = tokens.repartitionByRange(
        "text_id", "sentence_no", "token_no"
    ).select(
        "text_id",
        F.spark_partition_id().alias("slice"),
        F.struct("sentence_no", "token_no").alias("start"),
        tag.alias("first_tag"),
        tag.alias("last_tag"),
        F.lit(1).alias("token_count"),
        F.coalesce("lemma", "token").alias("phrase"),
    )
    partition_window = Window.partitionBy("text_id", "slice").orderBy("start")
    flags = {
        "opens": F.lag("start").over(partition_window).isNull(),
        "closes": F.lead("start").over(partition_window).isNull(),
        "joins": should_merge(
            F.lag("last_tag").over(partition_window), F.col("first_tag")
        ),
    }
    runs = checkpoint(
        _merge_partial_runs(
            partial_runs.withColumns(flags), ["text_id", "slice"], separator
        )
    )

    at_boundary = F.col("opens") | F.col("closes")
    text_window = Window.partitionBy("text_id").orderBy("start")
    spans_boundary = F.col("opens") & should_merge(
        F.lag("last_tag").over(text_window), F.col("first_tag")
    )
    merged = _merge_partial_runs(
        runs.where(at_boundary).withColumn("joins", spans_boundary),
        ["text_id"],
        separator,
    )
    return (
        runs.where(~at_boundary)
        .unionByName(merged)
        .drop("first_tag", "opens", "closes")
    )


def profile_tags(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Summarize (`pos_tag`, `token`, `token_count`) per tag: counts, mean length, rank, longest and shortest words."""
    length = F.length("token")
    tag_stats = counts.groupBy("pos_tag").agg(
        F.sum("token_count").alias("token_count"),
        F.count("*").alias("distinct_tokens"),
        (F.sum(length * F.col("token_count")) / F.sum("token_count")).alias(
            "mean_length"
        ),
    )
    profile = with_rank(tag_stats, [F.desc("token_count"), F.asc_nulls_last("pos_tag")])
    for name, order in (("longest", length.desc()), ("shortest", length)):
        top_tokens = top_per_group(
            counts, ["pos_tag"], [order, "token"], top_n
        ).groupBy(F.col("pos_tag").alias("tag"))
        token_lists = top_tokens.agg(
            F.sort_array(F.collect_list(F.struct("place", "token")))["token"].alias(
                name
            )
        )
        profile = profile.join(
            token_lists, F.col("pos_tag").eqNullSafe(F.col("tag"))
        ).drop("tag")
    return profile


def _merge_partial_runs(
    partial_runs: DataFrame, partition_cols: list[str], separator: str
) -> DataFrame:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_id = F.count_if(~F.coalesce("joins", F.lit(False))).over(running_window)
    parts = F.sort_array(
        F.collect_list(F.struct("start", "first_tag", "last_tag", "phrase"))
    )
    return (
        partial_runs.withColumn("run", run_id)
        .groupBy(*partition_cols, "run")
        .agg(
            parts.alias("parts"),
            F.sum("token_count").cast("int").alias("token_count"),
            F.max("opens").alias("opens"),
            F.max("closes").alias("closes"),
        )
        .select(
            "text_id",
            F.col("parts")[0]["start"].alias("start"),
            F.col("parts")[0]["first_tag"].alias("first_tag"),
            F.element_at("parts", -1)["last_tag"].alias("last_tag"),
            "token_count",
            F.array_join("parts.phrase", separator).alias("phrase"),
            "opens",
            "closes",
        )
    )
