"""Extract data from crawl records and maintain a store of fetched pages.

Records have `record_id`, `record_type`, `url`, `fetched_at` and an HTTP message as `payload`.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlab.functions.batches import elementwise_udf
from emberlab.functions.expressions import parse_decimal
from emberlab.functions.pages import extract_leaderboard_rows, extract_result_links
from emberlab.functions.text import is_blank
from emberlab.functions.web import http_body, http_status, query_parameter
from emberlab.operators.ordering import first_per_group, running_totals
from emberlab.operators.partitioning import repartition_if_few_files
from emberlab.storage import Workspace, checkpoint


def filter_responses(records: DataFrame) -> DataFrame:
    return records.where(F.col("record_type") == "response")


def get_successful_fetches(records: DataFrame, urls: DataFrame) -> DataFrame:
    """Return (`url`, `html`) from the earliest HTTP 200 response with a body, for each of the distinct `urls`."""
    ok_responses = (
        filter_responses(records)
        .join(urls, "url", "left_semi")
        .where(http_status("payload") == "200")
    )
    pages = ok_responses.select(
        "url", "fetched_at", "record_id", http_body("payload").alias("html")
    ).dropna(subset="html")
    return first_per_group(pages, ["url"], ["fetched_at", "record_id"]).select(
        "url", "html"
    )


def find_missing_urls(requested_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct non-empty URLs in `requested_urls` that are not in `pages`."""
    return (
        requested_urls.where(F.col("url") != "")
        .select("url")
        .distinct()
        .join(pages, "url", "left_anti")
    )


class PageStore:
    """An append-only table of (`url`, `html`). Each merge adds one segment atomically.

    Supports one writer at a time and any number of readers.
    """

    _SCHEMA = "url string, html string"

    def __init__(self, folder: Workspace):
        self.folder = folder

    def start(self, pages: DataFrame) -> None:
        """Initialise the store with `pages` as segment 0, unless it already exists."""
        self._add_segment(0, pages)

    def pages(self) -> DataFrame:
        """Return all pages with their `segment` number."""
        return self.folder.read(".", f"{self._SCHEMA}, segment int")

    def merge(self, fetched_pages: DataFrame) -> None:
        """Append the pages not yet in the store. Expects one row per URL and never updates existing pages."""
        new_pages = checkpoint(fetched_pages.join(self.pages(), "url", "left_anti"))
        if not new_pages.isEmpty():
            self._add_segment(len(self.folder.names()), new_pages)

    def _add_segment(self, segment_id: int, pages: DataFrame) -> None:
        self.folder.publish(
            f"segment={segment_id}", pages.select("url", "html").write.parquet
        )


def get_result_pages(records: DataFrame, url_prefix: str) -> DataFrame:
    """Return the fetched search result pages, with `query_text` and the offset `first` parsed from the URL."""
    offset = query_parameter("url", "first")
    return (
        filter_responses(records)
        .where(F.col("url").startswith(url_prefix))
        .withColumn("query_text", query_parameter("url", "q"))
        .withColumn(
            "first",
            F.when(offset.rlike(r"\A[+-]?[0-9]+\z"), offset.try_cast("decimal(38,0)")),
        )
        .dropna(subset=["query_text", "first"])
    )


def find_unscraped_queries(
    queries: DataFrame, records: DataFrame, url_prefix: str
) -> DataFrame:
    """Return each distinct `query_text` that has no fetched result page, with the `url` of its first page."""
    distinct_queries = (
        queries.where(~is_blank("query_text")).select("query_text").distinct()
    )
    url = F.concat(
        F.lit(f"{url_prefix}q="), F.url_encode("query_text"), F.lit("&first=1")
    )
    return distinct_queries.join(
        get_result_pages(records, url_prefix), "query_text", "left_anti"
    ).withColumn("url", url)


def scrape_hits(records: DataFrame, url_prefix: str) -> DataFrame:
    """Extract each query's ranked hits from the latest fetch of each result page, deduplicated by URL.

    Output columns are `query_text`, `result_page` (0-based), `result_position` (1-based), `url` and `repeats`,
    the number of later duplicates removed.
    """
    result_pages = get_result_pages(records, url_prefix)
    latest_fetches = first_per_group(
        result_pages,
        ["query_text", "first"],
        [F.desc("fetched_at"), F.desc("record_id")],
    )
    pages = checkpoint(
        latest_fetches.select(
            "query_text",
            "first",
            extract_result_links(http_body("payload")).alias("urls"),
        )
    )
    pages_with_counts = pages.withColumns(
        {"one": F.lit(1), "hits": F.coalesce(F.array_size("urls"), F.lit(0))}
    )
    pages_with_totals = running_totals(
        pages_with_counts,
        ["first"],
        {"pages_so_far": "one", "hits_so_far": "hits"},
        ["query_text"],
    )
    hit_position = F.struct(
        (F.col("pages_so_far") - 1).cast("int").alias("result_page"),
        (F.col("hits_so_far") - F.col("hits") + F.col("on_page") + 1)
        .cast("int")
        .alias("result_position"),
    )
    return (
        pages_with_totals.select("*", F.posexplode("urls").alias("on_page", "url"))
        .groupBy("query_text", "url")
        .agg(F.min(hit_position).alias("spot"), (F.count("*") - 1).alias("repeats"))
        .select("query_text", "spot.*", "url", "repeats")
    )


def rank_leaderboards(records: DataFrame) -> DataFrame:
    """Return (`record_id`, `team`, `score`, `place`) from leaderboard tables, using each team's last valid row."""
    candidates = filter_responses(records).where(
        F.contains("payload", F.lit(b"leaderboard-table"))
    )
    tables = repartition_if_few_files(candidates).select(
        "record_id", extract_leaderboard_rows(http_body("payload")).alias("rows")
    )
    rows = tables.select("record_id", F.posexplode_outer("rows").alias("row_no", "row"))
    scores = rows.select(
        "record_id", "row_no", "row.team", parse_decimal("row.score").alias("score")
    )
    valid_scores = scores.where((F.col("team") != "") & F.col("score").isNotNull())
    team_scores = valid_scores.groupBy("record_id", "team").agg(
        F.max_by("score", "row_no").alias("score")
    )
    rank_window = Window.partitionBy("record_id").orderBy(F.desc("score"), "team")
    return team_scores.withColumn("place", F.row_number().over(rank_window))


def extract_starred_repositories(records: DataFrame, language: str) -> DataFrame:
    """Extract the `names` of starred repositories in `language` from each repository listing response.

    Objects match at any nesting depth, which Spark's JSON paths cannot express. `names` is null for invalid JSON.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def starred_names(body: str) -> list[str] | None:
        names = []

        def visit(obj: dict) -> None:
            name = obj.get("full_name")
            stars = obj.get("stargazers_count")
            if (
                obj.get("language") == language
                and isinstance(name, str)
                and isinstance(stars, float)
                and stars > 0
            ):
                names.append(name.encode(errors="replace").decode())

        try:
            json.loads(
                body, object_hook=visit, parse_int=float, parse_constant=reject_constant
            )
        except (ValueError, RecursionError):
            return None
        return names

    listings = repartition_if_few_files(
        filter_responses(records).where(F.col("url").endswith("/repos"))
    )
    repo_names = elementwise_udf(starred_names, "array<string>")(http_body("payload"))
    return listings.select("record_id", "url", repo_names.alias("names"))
