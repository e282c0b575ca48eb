"""Web page and search result jobs: text extraction, feature engineering and exploratory statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.web import url_features
from emberlab.operators.documents import TEXT_FIELDS, extract_documents
from emberlab.operators.partitioning import repartition_if_few_files
from emberlab.operators.relevance import deduplicate_hits, add_hit_features
from emberlab.operators.splits import TrainTestSplit
from emberlab.operators.statistics import (
    PERCENTILES,
    box_plot,
    column_means,
    describe,
    histogram,
)
from emberlab.plans import job
from emberlab.session import run_concurrently, limit_arrow_batch_size
from emberlab.sources.tables import read_table
from emberlab.storage import Workspace, checkpoint

PAGE_MEASURES = (
    "title_length",
    "body_length",
    "query_in_title",
    "header_count",
    "link_count",
)
PAGE_FEATURES = (
    *PAGE_MEASURES,
    "url_length",
    "is_https",
    "has_com",
    "has_net",
    "has_org",
    "slash_count",
)
PAGE_SPLIT = TrainTestSplit(test_share=0.2, folds=3)

_RANKED_PAGE_SCHEMA = (
    "query_text string, url string, result_page int, result_position int, title_length int, "
    "body_length int, query_in_title boolean, header_count int, link_count int"
)


def get_page_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_inputs(spark, data_dir, "page_store")


def get_search_results_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    return Workspace.for_inputs(spark, data_dir, "page_store", "search_results")


def load_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the parsed pages. Parsing is the most expensive step of the page jobs, so it runs once and is persisted."""

    def write_parsed_pages(path: str) -> None:
        with limit_arrow_batch_size(spark):
            extract_documents(
                repartition_if_few_files(read_table(spark, data_dir, "page_store")),
                ["url"],
            ).write.parquet(path)

    return spark.read.parquet(
        get_page_workspace(spark, data_dir).publish("documents", write_parsed_pages)
    )


@job
def page_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, body text (one line per block) and headers from the stored HTML pages."""
    return load_parsed_pages(spark, data_dir).select("url", *TEXT_FIELDS)


@job
def ranked_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join search results to their pages, compute features per ranked page and persist them as JSON Lines."""
    workspace = get_search_results_workspace(spark, data_dir)

    def write_features(path: str) -> None:
        hits = deduplicate_hits(read_table(spark, data_dir, "search_results"))
        documents = load_parsed_pages(spark, data_dir)
        run_concurrently(
            spark,
            lambda: add_hit_features(hits, documents).write.json(path),
            lambda: workspace.report(
                "dropped_hits", lambda: hits.join(documents, "url", "left_anti")
            ),
        )

    return spark.read.json(
        workspace.publish("ranked_pages", write_features), _RANKED_PAGE_SCHEMA
    )


@job
def ranked_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise body length, title length and header count: moments, min/max, zero counts and exact percentiles."""
    measure_cols = ["body_length", "title_length", "header_count"]
    unpivoted = ranked_page_features(spark, data_dir).unpivot(
        [], measure_cols, "measure", "value"
    )
    return describe(unpivoted, "value", ["measure"])


@job
def body_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact body length percentiles per result page, excluding empty bodies."""
    stats = describe(
        _get_non_empty_pages(spark, data_dir), "body_length", ["result_page"]
    )
    return stats.select("result_page", "n", "minimum", *PERCENTILES, "maximum")


@job
def ranked_page_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each page measure per result page, and write a pivoted report."""
    means = checkpoint(
        column_means(
            ranked_page_features(spark, data_dir), PAGE_MEASURES, ["result_page"]
        )
    )
    workspace = get_search_results_workspace(spark, data_dir)
    workspace.report(
        "page_means", lambda: means.groupBy("measure").pivot("result_page").max("mean")
    )
    return means.select("measure", "result_page", "mean")


@job
def header_count_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the header count of non-empty pages for each result page."""
    return box_plot(
        _get_non_empty_pages(spark, data_dir), "header_count", ["result_page"]
    )


@job
def header_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 150-bin density histogram of the header count of non-empty pages for each result page."""
    return histogram(
        _get_non_empty_pages(spark, data_dir), "header_count", ["result_page"], bins=150
    )


@job
def page_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist the model matrix for predicting first-page hits: features, target, train/test split and folds.

    The split is ordered by query, so almost no query appears in both the training and test sets.
    """
    return load_model_matrix(spark, data_dir).drop("row_no")


def load_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model matrix, including `row_no`, the row number in the ordering used for the split."""

    def build_matrix() -> DataFrame:
        pages = PAGE_SPLIT.in_order(
            ranked_page_features(spark, data_dir),
            ["query_text", "result_position", "url"],
        )
        labelled = pages.withColumns(
            {**url_features("url"), "target": (F.col("result_page") == 0).cast("int")}
        )
        return labelled.select(
            "query_text", "url", *PAGE_FEATURES, "target", "is_train", "fold", "row_no"
        )

    return get_search_results_workspace(spark, data_dir).table(
        "model_matrix", build_matrix
    )


def _get_non_empty_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_page_features(spark, data_dir).where(F.col("body_length") > 0)
