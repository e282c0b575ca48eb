"""Command-line interface: import raw files as tables, run a job, or run all or part of the tf-idf or crawl pipeline."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from emberlab.plans import all_jobs, archive, crawl
from emberlab.session import create_session
from emberlab.sources.delimited import write_headerless_tsv
from emberlab.sources.tables import RAW_READERS
from emberlab.storage import Workspace, scratch

_WRITERS = {
    "parquet": lambda df, path: df.write.parquet(path),
    "json": lambda df, path: df.write.json(path),
    "tsv": write_headerless_tsv,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("emberlab").setLevel(logging.INFO)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="emberlab", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", help="a new folder for the result; without it, some rows are shown"
    )
    run_parser.add_argument("--format", choices=_WRITERS, default="parquet")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="PARAMETER=VALUE",
    )
    run_parser.set_defaults(action=_run_job, error=run_parser.error)

    import_parser = subparsers.add_parser(
        "import", help="turn raw files into a Parquet table"
    )
    import_parser.add_argument("table", choices=RAW_READERS)
    import_parser.add_argument("input")
    import_parser.add_argument("output")
    import_parser.set_defaults(action=_import_files)

    tfidf_stages = {
        "tfidf": (
            _run_tfidf_pipeline,
            "all three stages into one folder, resuming behind finished ones",
            ["records"],
        ),
        "corpus": (
            _write_corpus,
            "archive records to lines of url and tokens",
            ["records"],
        ),
        "dictionary": (
            _write_dictionary,
            "a corpus to lines of token and document count",
            ["corpus"],
        ),
        "weights": (
            _write_tfidf_weights,
            "a corpus and its dictionary to lines of weights",
            ["corpus", "dictionary"],
        ),
    }
    crawl_stages = {
        "crawl": (
            _run_crawl_pipeline,
            "all three stages into one folder, resuming behind finished ones",
            ["pages", "records"],
        ),
        "hits": (_write_hits, "archive records to tab-separated hits", ["records"]),
        "store": (
            _write_page_store,
            "stored pages completed by the fetches of the hits",
            ["hits", "pages", "records"],
        ),
        "measures": (
            _write_ranked_pages,
            "hits and a completed store to JSON lines of measures",
            ["hits", "store"],
        ),
    }
    for pipeline, stages in {"tf-idf": tfidf_stages, "crawl": crawl_stages}.items():
        for name, (action, description, inputs) in stages.items():
            stage_parser = subparsers.add_parser(
                name, help=f"{pipeline} chain: {description}"
            )
            for path_arg in (*inputs, "output"):
                stage_parser.add_argument(path_arg)
            stage_parser.set_defaults(action=action)
    subparsers.choices["corpus"].add_argument(
        "--language", help="keep only pages in this language, such as en"
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _parse_json_or_string(text: str) -> Any:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _get_session(options: argparse.Namespace) -> SparkSession:
    return create_session(options.master, dict(options.conf))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    params = {name: _parse_json_or_string(value) for name, value in options.set}
    valid_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := [name for name in params if name not in valid_params]:
        options.error(
            f"{options.job} has no parameter {unknown_params[0]}; it takes: {', '.join(valid_params) or 'none'}"
        )
    spark = _get_session(options)
    with scratch(spark):
        result = job(spark, options.data, **params)
        if options.output:
            _WRITERS[options.format](result, options.output)
        else:
            result.show(truncate=60)


def _import_files(options: argparse.Namespace) -> None:
    RAW_READERS[options.table](_get_session(options), options.input).write.parquet(
        options.output
    )


def _run_tfidf_pipeline(options: argparse.Namespace) -> None:
    spark = _get_session(options)
    archive.run_tfidf_chain(
        spark.read.parquet(options.records), Workspace(spark, options.output)
    )


def _write_corpus(options: argparse.Namespace) -> None:
    records = _get_session(options).read.parquet(options.records)
    archive.write_corpus(
        archive.token_corpus(records, options.language), options.output
    )


def _write_dictionary(options: argparse.Namespace) -> None:
    archive.write_dictionary(_get_session(options), options.corpus, options.output)


def _write_tfidf_weights(options: argparse.Namespace) -> None:
    archive.write_weights(
        _get_session(options), options.corpus, options.dictionary, options.output
    )


def _run_crawl_pipeline(options: argparse.Namespace) -> None:
    spark = _get_session(options)
    crawl.run_crawl_pipeline(
        *map(spark.read.parquet, (options.pages, options.records)),
        Workspace(spark, options.output),
    )


def _write_hits(options: argparse.Namespace) -> None:
    crawl.write_hits(
        _get_session(options).read.parquet(options.records), options.output
    )


def _write_page_store(options: argparse.Namespace) -> None:
    pages, records = map(
        _get_session(options).read.parquet, (options.pages, options.records)
    )
    crawl.write_page_store(options.hits, pages, records, options.output)


def _write_ranked_pages(options: argparse.Namespace) -> None:
    spark = _get_session(options)
    with scratch(spark):
        crawl.write_ranked_pages(spark, options.hits, options.store, options.output)
