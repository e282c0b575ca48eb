"""Lemmatization, part-of-speech tagging and entity tagging with decision lists (Yarowsky) learned from tagged text.

A rule predicts a token's label from a context: the word itself, its shape and suffix, or those of its neighbours.
Rules are learned from frequency counts, and each token uses the matching rule with the highest confidence. Lemmas
are learned as suffix edits, so they generalize to unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberlab.functions.batches import to_numpy
from emberlab.functions.expressions import pushdown_barrier
from emberlab.functions.randomness import random_index
from emberlab.functions.text import is_blank
from emberlab.operators.partitioning import is_small
from emberlab.operators.tagged_text import NO_ENTITY
from emberlab.session import get_parallelism

TAGS = ("lemma", "pos_tag", "ner_tag")

# Each context lists the features it matches on. The empty context matches every token.
WORD_CONTEXTS = (
    (),
    ("shape",),
    ("shape", "end1"),
    ("shape", "end2"),
    ("shape", "end3"),
    ("shape", "end4"),
    ("token",),
)
SENTENCE_CONTEXTS = (
    *WORD_CONTEXTS,
    ("shape", "end2", "before_shape", "after_shape"),
    ("shape", "before_shape", "after_shape", "beyond_shape"),
    ("shape", "end1", "after_word"),
    ("shape", "end1", "before_end"),
    ("shape", "after_shape", "beyond_word"),
)

_NEIGHBOUR_OFFSETS = {"before": -1, "after": 1, "beyond": 2}
# Titles and other abbreviations whose full stop does not end a sentence.
_ABBREVIATIONS = r"Dr|Jr|Mr|Mrs|Ms|Prof|Sr|St|vs"
_SENTENCE_END_PATTERN = rf"(?<=[.!?])(?<!\b(?:{_ABBREVIATIONS})\.) +|\n"
_TOKEN_PATTERN = rf"[0-9]+(?:[.,][0-9]+)++|(?:{_ABBREVIATIONS})\.|[\p{{L}}\p{{M}}\p{{N}}_]+|'s\b|\.\.\.|\S"
# Smoothing pseudocounts, counted as extra failures in the confidence of word rules and pattern rules respectively.
_WORD_DOUBT, _PATTERN_DOUBT = 0.2, 1.0
_BYTES_PER_RULE = 64
_TOKENS_PER_BLOCK = 250_000
_BYTES_PER_TOKEN = 5


def split_tokens(
    texts: DataFrame, keep_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return one row per `token` with `keep_cols`, 1-based `sentence_no` and `token_no`, and in-sentence neighbours.

    A newline always ends a sentence.
    """
    sentences = F.filter(
        F.split(text_col, _SENTENCE_END_PATTERN), lambda sentence: ~is_blank(sentence)
    )
    df = texts.select(
        *keep_cols, F.posexplode(sentences).alias("sentence_no", "sentence")
    )
    df = df.select(
        *keep_cols,
        "sentence_no",
        pushdown_barrier(
            F.regexp_extract_all("sentence", F.lit(_TOKEN_PATTERN), 0)
        ).alias("tokens"),
    )

    def to_struct(token: Column, index: Column) -> Column:
        neighbours = (
            F.get("tokens", index + offset).alias(name)
            for name, offset in _NEIGHBOUR_OFFSETS.items()
        )
        return F.struct(
            (index + 1).alias("token_no"), token.alias("token"), *neighbours
        )

    return df.select(
        *keep_cols,
        (F.col("sentence_no") + 1).alias("sentence_no"),
        F.inline(F.transform("tokens", to_struct)),
    )


def with_neighbours(tokens: DataFrame) -> DataFrame:
    """Add the neighbour columns that `split_tokens` produces to already tagged tokens."""
    window = Window.partitionBy("text_id", "sentence_no").orderBy("token_no")
    return tokens.withColumns(
        {
            name: F.lead("token", offset).over(window)
            for name, offset in _NEIGHBOUR_OFFSETS.items()
        }
    )


def learn_rules(
    tagged: DataFrame, contexts: Sequence[tuple[str, ...]] = SENTENCE_CONTEXTS
) -> DataFrame:
    """Learn a confidence (`trust`) and a label (`answer`) for each of `TAGS` in every observed `context`.

    Word rules count occurrences. All other rules count distinct words, so that a frequent irregular
    word does not determine how unseen words are tagged. Null tags are ignored.
    """
    tags = F.create_map(*(part for name in TAGS for part in (F.lit(name), F.col(name))))
    examples = (
        _with_token_features(with_neighbours(tagged))
        .withColumn("lemma", pushdown_barrier(_encode_lemma_edit()))
        .select(
            "token",
            *TAGS,
            F.posexplode(F.array(*_context_keys(contexts))).alias("kind", "context"),
        )
        .select("token", "kind", "context", F.explode(tags).alias("tag", "answer"))
    )
    is_word_rule = F.col("kind").isin(
        [index for index, features in enumerate(contexts) if "token" in features]
    )
    is_default = F.col("kind").isin(
        [index for index, features in enumerate(contexts) if not features]
    )
    word_counts = (
        examples.dropna().groupBy("kind", "context", "tag", "answer", "token").count()
    )
    vote_weight = F.when(is_word_rule, F.col("count")).otherwise(1)
    votes = word_counts.groupBy("kind", "context", "tag", "answer").agg(
        F.sum(vote_weight).alias("votes")
    )
    best = F.max(F.struct("votes", "answer"))
    vote_share = best["votes"] / (
        F.sum("votes") + F.when(is_word_rule, _WORD_DOUBT).otherwise(_PATTERN_DOUBT)
    )
    # A known word's lemma takes precedence over all pattern rules; the default rule has the lowest priority.
    confidence = (
        F.when(is_word_rule & (F.col("tag") == "lemma"), 1.0)
        .when(is_default, 0.0)
        .otherwise(vote_share)
    )
    rule = F.struct(confidence.alias("trust"), best["answer"].alias("answer"))
    rules = votes.groupBy("kind", "context", "tag").agg(rule.alias("rule"))
    return rules.groupBy("context").pivot("tag", list(TAGS)).agg(F.max("rule"))


@dataclass(frozen=True)
class Tagger:
    """Applies the persisted `rules` that were learned for `contexts`.

    If the rules are too large to broadcast, tokens are partitioned into blocks of bounded size, and each block receives
    the rules for its distinct contexts. A frequent context is therefore shuffled once per block, not once per token.
    """

    rules: DataFrame
    contexts: Sequence[tuple[str, ...]] = SENTENCE_CONTEXTS

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Replace the neighbour columns of distinct rows with `TAGS`.

        If no rule matches, the token is used as its own lemma and tagged as a noun.
        """
        if is_small(self.rules, _BYTES_PER_RULE):
            return self._tag_by_broadcast(tokens)
        return self._tag_in_blocks(
            tokens, _passthrough_columns(tokens), tokens.count(), lambda df: df
        )

    def tag_texts(
        self, texts: DataFrame, keep_cols: Sequence[str], text_col: str
    ) -> DataFrame:
        """Tokenize and tag persisted `texts`. Only whole texts are shuffled, never their tokens."""
        if is_small(self.rules, _BYTES_PER_RULE):
            return self._tag_by_broadcast(split_tokens(texts, keep_cols, text_col))
        token_estimate = (
            texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        ) // _BYTES_PER_TOKEN
        key_cols = [*keep_cols, text_col]
        passthrough = [*keep_cols, "_block"]
        return self._tag_in_blocks(
            texts,
            key_cols,
            token_estimate,
            lambda df: split_tokens(df, passthrough, text_col),
        )

    def _tag_by_broadcast(self, tokens: DataFrame) -> DataFrame:
        keep_cols = _passthrough_columns(tokens)
        df = _with_token_features(tokens)
        join_keys = _context_keys(self.contexts)
        rules = F.broadcast(self.rules.select("context", F.struct(*TAGS)))
        rule_cols = [f"rule{index}" for index in range(len(join_keys))]
        for name, join_key in zip(rule_cols, join_keys, strict=True):
            df = df.withColumn("context", join_key).join(
                rules.toDF("context", name), "context", "left"
            )
        best_rules = (
            F.array_max(F.array(*(f"{name}.{tag}" for name in rule_cols))).alias(tag)
            for tag in TAGS
        )
        return _apply_rules(df.select(*keep_cols, *best_rules))

    def _tag_in_blocks(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        token_count: int,
        tokenize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        num_blocks = max(
            get_parallelism(df.sparkSession), math.ceil(token_count / _TOKENS_PER_BLOCK)
        )
        with_block_ids = df.withColumn(
            "_block", random_index(num_blocks, *key_cols, purpose="block").cast("int")
        )
        tokens = tokenize(with_block_ids.repartitionById(num_blocks, "_block"))
        keep_cols = _passthrough_columns(tokens.drop("_block"))
        contexts = F.array(*_context_keys(self.contexts))
        blocks = _with_token_features(tokens).select(
            "_block", *keep_cols, contexts.alias("_contexts")
        )
        lookup_keys = blocks.select(
            F.col("_block").alias("destination"),
            F.explode("_contexts").alias("context"),
        ).distinct()
        rules = lookup_keys.join(self.rules.hint("merge"), "context").repartitionById(
            num_blocks, "destination"
        )
        schema = StructType(
            [*tokens.select(keep_cols).schema, *self.rules.select(*TAGS).schema]
        ).toNullable()
        return _apply_rules(
            blocks.groupBy("_block")
            .cogroup(rules.groupBy("destination"))
            .applyInArrow(_best, schema)
        )


def _passthrough_columns(tokens: DataFrame) -> list[str]:
    return [name for name in tokens.columns if name not in _NEIGHBOUR_OFFSETS]


def _best(block: pa.Table, rules: pa.Table) -> pa.Table:
    """Select the highest-confidence matching rule for each token and tag. Runs on the executors."""
    contexts = block["_contexts"].combine_chunks()
    result = block.drop_columns(["_block", "_contexts"])
    rule_indices = to_numpy(
        pc.index_in(contexts.flatten(), rules["context"].combine_chunks()).fill_null(-1)
    )
    offsets = to_numpy(contexts.offsets)[:-1] - contexts.offsets[0].as_py()
    for tag in TAGS:
        confidence, label = (
            pc.struct_field(rules[tag], name) for name in ("trust", "answer")
        )
        sort_keys = pa.table({"trust": confidence.fill_null(-1.0), "answer": label})
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        ranks = np.append(np.argsort(to_numpy(order)), -1).astype(np.int32)
        best_ranks = np.maximum.reduceat(ranks[rule_indices], offsets)
        result = result.append_column(
            tag, rules[tag].take(order.take(pa.array(best_ranks, mask=best_ranks < 0)))
        )
    return result


def _apply_rules(df: DataFrame) -> DataFrame:
    """Replace the selected rule in each of the `TAGS` columns with its prediction."""
    lemma_edit, pos_tag, ner_tag = (F.col(f"{tag}.answer") for tag in TAGS)
    defaults = F.col("token"), F.lit("NN"), F.lit(NO_ENTITY)
    predictions = map(
        F.coalesce, (_apply_lemma_edit(lemma_edit), pos_tag, ner_tag), defaults
    )
    return df.withColumns(dict(zip(TAGS, predictions, strict=True)))


def _with_token_features(tokens: DataFrame) -> DataFrame:
    def word_shape(name: str) -> Column:
        patterns = {
            "capital": r"\A\p{Lu}",
            "word": r"\A\p{L}",
            "number": r"\A\p{N}",
            "sign": "",
        }
        return F.coalesce(
            *(
                F.when(F.col(name).rlike(pattern), shape)
                for shape, pattern in patterns.items()
            )
        )

    features = {
        "token": F.col("token"),
        "shape": word_shape("token"),
        **{
            f"end{length}": F.lower(F.right("token", F.lit(length)))
            for length in (1, 2, 3, 4)
        },
        **{f"{name}_shape": word_shape(name) for name in _NEIGHBOUR_OFFSETS},
        **{f"{name}_word": F.col(name) for name in _NEIGHBOUR_OFFSETS},
        "before_end": F.lower(F.right("before", F.lit(3))),
    }
    struct = F.struct(
        *(
            F.coalesce(feature, F.lit("")).alias(name)
            for name, feature in features.items()
        )
    )
    return tokens.withColumn("traits", pushdown_barrier(struct))


def _context_keys(contexts: Sequence[tuple[str, ...]]) -> list[Column]:
    return [
        F.xxhash64(F.lit(" ".join(names)), *(f"traits.{name}" for name in names))
        for names in contexts
    ]


def _encode_lemma_edit() -> Column:
    """Encode the edit from `token` to `lemma` as '<lowercase flag> <suffix length to strip> <suffix to append>'."""
    is_lower = F.col("lemma") == F.lower("lemma")
    word = F.when(is_lower, F.lower("token")).otherwise(F.col("token"))
    mismatches = F.zip_with(
        F.split(word, ""),
        F.split("lemma", ""),
        lambda left, right: ~left.eqNullSafe(right),
    )
    prefix_length = (F.array_position(F.array_append(mismatches, True), True) - 1).cast(
        "int"
    )
    edit = F.concat_ws(
        " ",
        is_lower,
        F.length(word) - prefix_length,
        F.substr("lemma", prefix_length + 1),
    )
    return F.when(F.col("lemma").isNotNull(), edit)


def _apply_lemma_edit(edit: Column) -> Column:
    """Apply an encoded edit to `token`, returning null if the result is empty."""
    is_lower, strip_length, suffix = (
        F.split(edit, " ", 3)[index] for index in range(3)
    )
    word = F.when(is_lower.cast("boolean"), F.lower("token")).otherwise(F.col("token"))
    return F.nullif(
        F.concat(F.left(word, F.length(word) - strip_length.cast("int")), suffix),
        F.lit(""),
    )
