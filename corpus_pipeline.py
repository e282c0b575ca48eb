"""Build a training mix from raw documents: language ID, line dedup, near-dedup, decontamination and mixing.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns, and all of them accept an empty DataFrame. Usage:
`spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import let
from emberlab.llm.decontamination import find_contamination
from emberlab.llm.frames import store_and_clean_up
from emberlab.llm.jobs import MIXTURE_PARAMS
from emberlab.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from emberlab.llm.line_dedup import remove_repeated_lines
from emberlab.llm.mixing import apply_mixture_plan, plan_mixture
from emberlab.llm.near_duplicates import mark_near_duplicates
from emberlab.operators.partitioning import repartition_if_few_files
from emberlab.session import create_session
from emberlab.sources.tables import read_table
from emberlab.storage import Workspace, scratch

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no language covering at least half their words, and fill in missing languages.

    If there are no labeled documents to train on, the input is returned unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(_wrap_passthrough_columns(docs), model)
    accepted = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return _unwrap_passthrough_columns(
        accepted, lang=F.coalesce("given.lang", "lang_pred")
    )


def drop_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    stub_share: float = 0.5,
    boilerplate_lines: int = 3,
) -> DataFrame:
    """Deduplicate lines across the corpus and recompute `n_chars`. Null and empty texts are kept.

    Documents that lose all their lines are dropped. So are stubs: remnants of near-duplicates that the next stage could
    no longer detect. A stub has lost more than `boilerplate_lines` distinct lines and retains at most `stub_share` of
    its text. Lines repeated within a document count once.
    """
    cleaned = remove_repeated_lines(
        _wrap_passthrough_columns(docs).withColumn("before", _distinct_line_stats())
    )
    before = F.col("before")
    after = _distinct_line_stats()
    is_stub = (before["lines"] - after["lines"] > boilerplate_lines) & (
        after["bytes"] <= stub_share * before["bytes"]
    )
    remaining = cleaned.where(
        F.expr("n_removed_lines = 0") | (F.expr("n_removed_lines < n_lines") & ~is_stub)
    )
    return _unwrap_passthrough_columns(
        remaining, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and one copy of any duplicate rows.

    Uses the operator's default similarity threshold of 0.8 on five-word shingles. Null and empty texts are all kept.
    """
    return _unwrap_passthrough_columns(
        mark_near_duplicates(_wrap_passthrough_columns(docs), repeats=False).where(
            "kept"
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    flagged = find_contamination(
        _wrap_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_passthrough_columns(flagged.where("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, adding `size`, `copies` and `copy_no`.

    Existing columns with these names are overwritten. Null and empty texts have size 0, and a null source is treated
    as its own source.
    """
    return apply_mixture_plan(
        docs, plan_mixture(repartition_if_few_files(docs), **MIXTURE_PARAMS)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory.

    Each output is deleted as soon as the next one is complete, so at most two exist at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return store_and_clean_up(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def run_resumable(sf_dir: str, workspace: Workspace) -> DataFrame:
    """Like `run`, but keep every output in `workspace` so an interrupted run resumes after the last completed stage.

    Per-stage document and character counts are written to `reports/`. Use a separate workspace for each input.
    """
    docs = read_table(workspace.spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(name, partial(stage, workspace.spark, docs, sf_dir))
        workspace.report(
            name,
            partial(
                docs.selectExpr,
                "count(*) AS documents",
                "sum(length(text)) AS characters",
            ),
        )
    return docs


def _distinct_line_stats() -> Column:
    """Return a struct with the number of distinct `lines` in the text and their total size in `bytes`."""

    def compute_stats(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("lines"),
            F.octet_length(F.array_join(lines, "")).alias("bytes"),
        )

    return let(F.array_distinct(F.split("text", "\n")), compute_stats)


def _wrap_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest the input columns in `given` so operators cannot overwrite them."""
    return repartition_if_few_files(docs).select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )


def _unwrap_passthrough_columns(df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the input columns in their original order, applying the operator's `text` and any `overrides`."""
    overrides = {"doc_id": F.col("doc_id"), "text": F.col("text"), **overrides}
    column_names = df.schema["given"].dataType.names
    return df.select(
        *(
            overrides.get(name, F.col("given")[name]).alias(name)
            for name in column_names
        )
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixed corpus")
    parser.add_argument(
        "--stages",
        help="a shared folder that keeps each stage's result, so that a rerun resumes",
    )
    options = parser.parse_args()
    session = create_session()
    with scratch(session):
        if options.stages:
            mix = run_resumable(options.tables, Workspace(session, options.stages))
        else:
            mix = run(session, options.tables)
        mix.write.parquet(options.output)
