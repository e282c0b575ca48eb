"""Read input tables from a data directory. Each is stored as `NAME.parquet` or as raw files under `NAME`."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlab.sources import schemas
from emberlab.sources.delimited import read_csv, read_headerless_tsv
from emberlab.sources.files import read_file_tree, read_lines, read_numbered_lines
from emberlab.sources.warc import read_archive
from emberlab.storage import Workspace, materialize

log = logging.getLogger(__name__)


def _read_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    records = materialize(read_archive(spark, folder))
    if corrupt_count := records.where("problem IS NOT NULL").count():
        log.warning("skipped %d damaged records or files in %s", corrupt_count, folder)
    return records.where("problem IS NULL").drop("problem")


RAW_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "archive_records": _read_valid_records,
    "coauthor_lines": read_lines,
    "complaints": partial(
        read_csv, types=schemas.COMPLAINT_COLUMN_TYPES, multiline=True
    ),
    "credit_accounts": partial(read_csv, types=schemas.ACCOUNT_COLUMN_TYPES),
    "labelled_files": read_file_tree,
    "machine_runs": partial(read_csv, types=schemas.RUN_COLUMN_TYPES),
    "people_lines": read_numbered_lines,
    "search_results": partial(
        read_headerless_tsv, schema=schemas.SEARCH_RESULTS_SCHEMA
    ),
    "word_vectors": read_numbered_lines,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from Parquet if available, falling back to its raw files."""
    if raw_path := _find_raw_path(spark, data_dir, name):
        return RAW_READERS[name](spark, raw_path)
    return spark.read.parquet(table_path(data_dir, name))


def infer_column_types(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Return a table's column types, read from its Parquet schema or inferred from its CSV files."""
    raw_path = _find_raw_path(spark, data_dir, name)
    return dict(
        (
            read_csv(spark, raw_path) if raw_path else read_table(spark, data_dir, name)
        ).dtypes
    )


def create_summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a fitted model's summary. NaN is converted to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows, strict=True)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema))


def _find_raw_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    inputs = Workspace(spark, data_dir)
    return (
        inputs.path(name)
        if name in RAW_READERS
        and not inputs.has(f"{name}.parquet")
        and inputs.has(name)
        else None
    )
