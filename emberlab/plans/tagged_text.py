"""Tagged text jobs: POS and NER tagging, lemmatised sentences, entities, noun phrases and tag profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlab.models.tfidf import document_frequencies, join_by_token
from emberlab.operators.metrics import class_metrics
from emberlab.operators.partitioning import repartition_across_cores
from emberlab.operators.splits import TrainTestSplit
from emberlab.operators.tagged_text import (
    clean_lemma_sentences,
    find_noun_phrases,
    group_entities,
    index_lemmas,
    resolve_unique_keys,
    profile_tags,
)
from emberlab.operators.tagging import (
    SENTENCE_CONTEXTS,
    TAGS,
    WORD_CONTEXTS,
    Tagger,
    learn_rules,
    split_tokens,
    with_neighbours,
)
from emberlab.plans import job
from emberlab.plans.pages import load_parsed_pages
from emberlab.sources.tables import read_table
from emberlab.storage import Workspace, materialize

_CONTEXTS_BY_SCOPE = {"sentence": SENTENCE_CONTEXTS, "word": WORD_CONTEXTS}
_TOKEN_KEY = ["text_id", "sentence_no", "token_no"]


@job
def page_token_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored pages into sentences and tokens, and assign lemmas, POS tags and NER tags with learned rules."""

    def tag_pages() -> DataFrame:
        return _load_tagger(spark, data_dir).tag_texts(
            load_parsed_pages(spark, data_dir), ["url"], "body_text"
        )

    return Workspace.for_inputs(spark, data_dir, "page_store", "tagged_tokens").table(
        "tagged_pages", tag_pages
    )


@job
def page_lexicon_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the stored pages using only each word and its suffix, so that tags do not depend on context."""
    return _load_tagger(spark, data_dir, "word").tag_texts(
        load_parsed_pages(spark, data_dir), ["url"], "body_text"
    )


@job
def tagger_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the page tagger on 80% of the tagged texts and evaluate it on the rest, by tag and entity type."""
    tokens = read_table(spark, data_dir, "tagged_tokens")
    texts = TrainTestSplit(test_share=0.2).at_random(
        tokens.select("text_id").distinct(), ["text_id"]
    )
    train_df, test_df = (
        tokens.join(texts.where("is_train"), "text_id", how)
        for how in ("left_semi", "left_anti")
    )
    tagger_input = with_neighbours(
        test_df.select(*_TOKEN_KEY, "token", F.struct(*TAGS).alias("given"))
    )
    prediction_cols = (
        F.col(name).alias(f"predicted_{name.removesuffix('_tag')}") for name in TAGS
    )
    tagged = Tagger(materialize(learn_rules(train_df))).tag(tagger_input)
    predictions = materialize(
        tagged.select(*_TOKEN_KEY, "token", "given.*", *prediction_cols)
    )

    workspace = Workspace.for_inputs(spark, data_dir, "tagged_tokens")
    accuracy_exprs = (
        "avg(int(lemma = predicted_lemma)) AS lemmas",
        "avg(int(pos_tag = predicted_pos)) AS word_classes",
    )
    workspace.report("tagger_accuracy", lambda: predictions.selectExpr(*accuracy_exprs))
    entities = predictions.dropna(subset="ner_tag")
    workspace.report(
        "tagger_entities", lambda: class_metrics(entities, "ner_tag", "predicted_ner")
    )
    return predictions


@job
def page_lemma_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of page lemmas, unless a complete one exists. Lemmatised titles are stored as well."""

    def build_index(index: Workspace) -> None:
        pages = load_parsed_pages(spark, data_dir)
        titles = index_lemmas(
            _load_tagger(spark, data_dir).tag(split_tokens(pages, ["url"], "title"))
        )
        ordered_terms = F.sort_array(
            F.collect_list(F.struct("sentence_no", "token_no", "term"))
        )["term"]
        titles = titles.groupBy("url").agg(
            F.array_join(ordered_terms, " ").alias("title")
        )
        index.write(
            "documents", pages.select("url").join(titles, "url", "left").fillna("")
        )

        terms = index_lemmas(page_token_tagging(spark, data_dir)).select(
            "url", F.col("term").alias("token")
        )
        counts = (
            repartition_across_cores(terms, "url")
            .groupBy("url", "token")
            .agg(F.count("*").alias("tf"))
        )
        counts = materialize(
            counts.withColumn(
                "page_length", F.sum("tf").over(Window.partitionBy("url"))
            )
        )
        postings = join_by_token(
            counts, materialize(document_frequencies(counts))
        ).withColumnRenamed("token", "term")
        index.write(
            "postings",
            postings.select(
                "url", "term", "tf", "page_length", "df"
            ).sortWithinPartitions("term"),
        )

    workspace = Workspace.for_inputs(spark, data_dir, "page_store", "tagged_tokens")
    return workspace.bundle("lemma_index", build_index).read("postings")


@job
def token_unique_lookup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build a token-to-POS lookup. Tokens with multiple tags are flagged, or raise an error if `strict` is set."""
    return resolve_unique_keys(
        read_table(spark, data_dir, "tagged_tokens"), "token", "pos_tag", strict
    )


@job
def lemma_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert tagged texts to sentences of cleaned lemmas for indexing and embedding."""
    return clean_lemma_sentences(read_table(spark, data_dir, "tagged_tokens"))


@job
def entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent tokens with the same NER tag, so that a multi-word entity becomes one row."""
    return group_entities(read_table(spark, data_dir, "tagged_tokens"))


@job
def noun_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract noun phrases (sequences of adjectives followed by nouns) from tagged texts."""
    return find_noun_phrases(read_table(spark, data_dir, "tagged_tokens"))


@job
def tag_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences per POS tag and lowercased token, and persist the counts for lookup by either key."""

    def build_counts() -> DataFrame:
        grouped = read_table(spark, data_dir, "tagged_tokens").groupBy(
            "pos_tag", F.lower("token").alias("token")
        )
        return grouped.agg(F.count("*").alias("token_count"))

    return Workspace.for_inputs(spark, data_dir, "tagged_tokens").table(
        "tag_token_counts", build_counts
    )


@job
def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tokens of each POS tag: counts, mean length and the ten longest and shortest tokens."""
    profile = profile_tags(tag_token_counts(spark, data_dir))
    return profile.select(
        "pos_tag",
        "place",
        "token_count",
        "distinct_tokens",
        "mean_length",
        "longest",
        "shortest",
    )


def _load_tagger(spark: SparkSession, data_dir: str, scope: str = "sentence") -> Tagger:
    def build_rules() -> DataFrame:
        return learn_rules(
            read_table(spark, data_dir, "tagged_tokens"), _CONTEXTS_BY_SCOPE[scope]
        )

    rules = Workspace.for_inputs(spark, data_dir, "tagged_tokens").table(
        f"{scope}_rules", build_rules
    )
    return Tagger(rules, _CONTEXTS_BY_SCOPE[scope])
