"""Job registry. Each job takes a SparkSession and the directory of its input tables, and returns a DataFrame.

Jobs persist tables, models and reports in a workspace under `spark.checkpoint.dir`. Later jobs and
runs reuse them as long as the input files are unchanged.
"""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for module in pkgutil.iter_modules(__path__):
        importlib.import_module(f"{__name__}.{module.name}")
    return dict(sorted(_jobs.items()))


def load_sql_definition(name: str) -> str:
    """Load the DuckDB query that defines a job's output in terms of its input tables. Not every job has one.

    In the files under `sql/`, an `{other}` placeholder expands to the definition of that name as a subquery.
    """
    template = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{([a-z][a-z0-9_]+)\}",
        lambda match: f"({load_sql_definition(match[1])})",
        template,
    )
