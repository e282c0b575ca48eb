"""CSV and TSV readers and writers following RFC 4180."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlab.functions.expressions import ColumnLike, column

# Options for a lossless round trip: escape quotes by doubling them and preserve whitespace.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADERLESS_TSV_OPTIONS = {
    **_LOSSLESS_CSV_OPTIONS,
    "sep": "\t",
    "header": False,
    "lineSep": "\n",
}


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header row, casting columns by name to `types`. Values that fail the cast become null.

    Without `types` the schema is inferred, which takes an extra pass. `multiline` allows newlines in quoted fields,
    but makes the files non-splittable.
    """
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, header=True, enforceSchema=False, multiLine=multiline
    )
    if types is None:
        return reader.csv(path, inferSchema=True)
    df = reader.csv(path)
    return df.selectExpr(
        *(
            f"try_cast(`{name}` AS {types.get(name, 'string')}) `{name}`"
            for name in df.columns
        )
    )


def write_headerless_tsv(rows: DataFrame, path: str) -> None:
    rows.write.options(**_HEADERLESS_TSV_OPTIONS).csv(path)


def read_headerless_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless TSV files, matching fields to `schema` by position. Empty string fields are '', never null."""
    return (
        spark.read.options(**_HEADERLESS_TSV_OPTIONS, multiLine=True)
        .csv(path, schema=schema)
        .fillna("")
    )


def split_record(line: ColumnLike, separator: str, trim: bool = False) -> Column:
    """Parse a line into an array of unquoted fields, or null if a quoted field does not end with its closing quote.

    Spark's CSV reader parses such lines leniently instead of flagging them as malformed. With `trim`, spaces
    around a field are stripped, while those inside its quotes are preserved.
    """
    padding = " *+" if trim else ""
    field_pattern = (
        rf'{separator}{padding}("(?:[^"]++|"")*+"|(?!")[^{separator}]*+){padding}'
    )
    record = F.concat(F.lit(separator), column(line))

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unquoted).otherwise(
            F.rtrim(field) if trim else field
        )

    fields = F.transform(F.regexp_extract_all(record, F.lit(field_pattern), 1), unquote)
    return F.when(record.rlike(rf"\A(?:{field_pattern})++\z"), fields)
