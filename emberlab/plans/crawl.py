"""Crawler data processing: build the crawl frontier, update the page store, and parse fetched responses.

The `write_` functions are the pipeline stages from fetched result pages to hit features. Each reads the persisted
output of its upstream stages, so it can run independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.operators.crawl import (
    PageStore,
    find_missing_urls,
    rank_leaderboards,
    scrape_hits,
    extract_starred_repositories,
    get_successful_fetches,
    find_unscraped_queries,
)
from emberlab.operators.documents import extract_documents
from emberlab.operators.partitioning import salted_join, repartition_across_cores
from emberlab.operators.relevance import add_hit_features
from emberlab.plans import job
from emberlab.session import limit_arrow_batch_size
from emberlab.sources.delimited import read_headerless_tsv, write_headerless_tsv
from emberlab.sources.schemas import SEARCH_RESULTS_SCHEMA
from emberlab.sources.tables import read_table
from emberlab.storage import Workspace, checkpoint, materialize

RESULT_PAGE_PREFIX = "https://search.example/search?"

_CRAWLED_PAGE_SCHEMA = (
    "query_text string, url string, result_page int, result_position int, is_new boolean, title_length int, "
    "body_length int, query_in_title boolean, header_count int, link_count int"
)


def write_hits(records: DataFrame, output_path: str) -> int:
    """Stage 1: scrape hits from fetched result pages to TSV. Return the number of duplicate URLs removed."""
    hits = checkpoint(scrape_hits(records, RESULT_PAGE_PREFIX))
    write_headerless_tsv(hits.drop("repeats"), output_path)
    return hits.agg(F.sum("repeats")).first()[0] or 0


def write_page_store(
    hits_path: str, pages: DataFrame, records: DataFrame, output_path: str
) -> None:
    """Stage 2: initialise a `PageStore` from `pages` and merge the first successful fetch of each missing hit URL."""
    store = PageStore(Workspace(pages.sparkSession, output_path))
    store.start(pages)
    missing_urls = find_missing_urls(
        read_headerless_tsv(pages.sparkSession, hits_path, SEARCH_RESULTS_SCHEMA),
        store.pages(),
    )
    store.merge(get_successful_fetches(records, missing_urls))


def write_ranked_pages(
    spark: SparkSession, hits_path: str, store_path: str, output_path: str
) -> None:
    """Stage 3: write hit features to `pages` and dropped hits with their `reason` to `dropped`, as JSON Lines."""
    hits = read_headerless_tsv(spark, hits_path, SEARCH_RESULTS_SCHEMA)
    stored_pages = PageStore(Workspace(spark, store_path)).pages()
    hit_pages = stored_pages.join(hits.select("url").distinct(), "url").withColumn(
        "is_new", F.col("segment") > 0
    )
    with limit_arrow_batch_size(hit_pages.sparkSession):
        documents = materialize(
            extract_documents(
                repartition_across_cores(hit_pages, "url"), ["url", "is_new"]
            )
        )
    add_hit_features(hits, documents, "is_new").write.json(f"{output_path}/pages")
    page_status = stored_pages.select("url", "segment").join(
        documents.select("url", "is_new"), "url", "left"
    )
    dropped = salted_join(hits, page_status, ["url"], ["query_text"], "left").where(
        "is_new IS NULL"
    )
    reason = (
        F.when(F.col("segment").isNull(), "no_page")
        .otherwise("no_body")
        .alias("reason")
    )
    dropped.select(*hits.columns, reason).write.json(f"{output_path}/dropped")


def run_crawl_pipeline(
    pages: DataFrame, records: DataFrame, workspace: Workspace
) -> DataFrame:
    """Run the three stages, skipping those already completed in `workspace`, and return the hit features."""
    spark = workspace.spark
    hits_path = workspace.publish("hits", lambda path: write_hits(records, path))
    store_path = workspace.publish(
        "page_store", lambda path: write_page_store(hits_path, pages, records, path)
    )
    ranked_path = workspace.publish(
        "ranked_pages",
        lambda path: write_ranked_pages(spark, hits_path, store_path, path),
    )
    workspace.report(
        "dropped_hits",
        spark.read.json(f"{ranked_path}/dropped", "reason string")
        .groupBy("reason")
        .count,
    )
    return spark.read.json(f"{ranked_path}/pages", _CRAWLED_PAGE_SCHEMA)


@job
def crawl_to_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrape hits from fetched result pages, update the page store and compute hit features, persisting each stage."""
    tables = "page_store", "archive_records"
    workspace = Workspace.for_inputs(spark, data_dir, *tables).child("crawl")
    return run_crawl_pipeline(
        *(read_table(spark, data_dir, name) for name in tables), workspace
    )


@job
def result_page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search log queries that have no fetched result page yet, with the URL to fetch."""
    queries, records = (
        read_table(spark, data_dir, name)
        for name in ("search_feedback", "archive_records")
    )
    return find_unscraped_queries(queries, records, RESULT_PAGE_PREFIX)


@job
def result_page_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse fetched search result pages into a ranked hit list per query, persisted as TSV."""
    workspace = Workspace.for_inputs(spark, data_dir, "archive_records")

    def scrape(path: str) -> None:
        duplicate_count = write_hits(
            read_table(spark, data_dir, "archive_records"), path
        )
        workspace.report_figures("repeated_hits", removed=duplicate_count)

    return read_headerless_tsv(
        spark, workspace.publish("scraped_hits", scrape), SEARCH_RESULTS_SCHEMA
    )


@job
def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search result URLs that are not in the page store yet."""
    return find_missing_urls(
        read_table(spark, data_dir, "search_results"),
        read_table(spark, data_dir, "page_store"),
    )


@job
def page_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first successful fetch of each missing URL into the page store, and list the stored pages.

    Stored pages are never overwritten, so the merge is safe to rerun after an interrupted crawl.
    """
    workspace = Workspace.for_inputs(
        spark, data_dir, "page_store", "search_results", "archive_records"
    )
    results = read_table(spark, data_dir, "search_results")
    store = PageStore(workspace.child("page_store"))
    store.start(read_table(spark, data_dir, "page_store"))
    missing_urls = find_missing_urls(results, store.pages())
    store.merge(
        get_successful_fetches(
            read_table(spark, data_dir, "archive_records"), missing_urls
        )
    )
    pages = store.pages()
    workspace.report("unfetched_urls", lambda: find_missing_urls(results, pages))
    return pages.select(
        "url", (F.col("segment") > 0).alias("is_new"), F.md5("html").alias("html_md5")
    )


@job
def leaderboard_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the team scores from the leaderboard tables of fetched pages and rank them per page."""
    return rank_leaderboards(read_table(spark, data_dir, "archive_records"))


@job
def json_repository_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract starred Java repositories from nested JSON responses, and report malformed responses."""
    responses = checkpoint(
        extract_starred_repositories(
            read_table(spark, data_dir, "archive_records"), "Java"
        )
    )
    workspace = Workspace.for_inputs(spark, data_dir, "archive_records")
    workspace.report(
        "invalid_json", lambda: responses.where(F.col("names").isNull()).drop("names")
    )
    return responses.select("record_id", F.explode("names").alias("full_name"))
