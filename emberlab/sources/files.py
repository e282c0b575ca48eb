"""Read and write plain files as DataFrames: whole files, numbered lines, and tab-separated key-value lines."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, column
from emberlab.operators.ordering import add_row_index

# Escape sequences for characters in a key that would break the tab-separated line format.
_KEY_ESCAPES = (("\\", "\\5c"), ("\t", "\\09"), ("\n", "\\0a"), ("\r", "\\0d"))


def read_file_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in `folder` as `file_path` (relative to `folder`) and `file_bytes`."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files.select(
        relative_path(spark, "path", folder).alias("file_path"),
        files.content.alias("file_bytes"),
    )


def relative_path(spark: SparkSession, path: ColumnLike, folder: str) -> Column:
    """Convert a fully qualified file `path` to a path relative to `folder`."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    prefix = (
        root.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(root)
        .toString()
    )
    return F.substr(path, F.lit(len(prefix.rstrip("/")) + 2))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files into a `raw_line` column."""
    return spark.read.text(path).toDF("raw_line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in a directory as `file_name`, `line_no` (1-based) and `raw_line`."""
    lines = spark.read.text(path).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("raw_line"),
    )
    indexed_lines = add_row_index(
        lines, ["block", "read_order"], "line_no", within=["file_name"]
    )
    return indexed_lines.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), "raw_line"
    )


def write_keyed_lines(
    df: DataFrame,
    key: ColumnLike,
    text: ColumnLike,
    path: str,
    compression: str = "none",
) -> None:
    """Write each row as a line with the escaped `key` and the `text`, separated by a tab."""
    escaped_key = _replace_all(column(key).cast("string"), _KEY_ESCAPES)
    df.select(F.concat_ws("\t", escaped_key, column(text).cast("string"))).write.text(
        path, compression
    )


def read_keyed_lines(
    spark: SparkSession, path: str, key_col: str, text_col: str
) -> DataFrame:
    """Read `write_keyed_lines` output into `key_col` and `text_col`. Lines without a tab are skipped."""
    fields = F.split("value", "\t")
    unescaped_key = _replace_all(
        fields[0], [(escape, char) for char, escape in reversed(_KEY_ESCAPES)]
    )
    lines = spark.read.text(path, lineSep="\n").where(F.col("value").contains("\t"))
    return lines.select(unescaped_key.alias(key_col), fields[1].alias(text_col))


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated tokens and document frequencies as (`token`, `df`), skipping malformed lines."""
    return (
        read_keyed_lines(spark, path, "token", "df")
        .withColumn("df", F.col("df").try_cast("long"))
        .dropna()
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        replacements,
        text,
    )
