"""Storing intermediate tables, and handing results back to the rows they belong to."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from emberlab.llm.ragged import chunk_slices
from emberlab.session import default_settings, distribute_package
from emberlab.storage import materialize, materialize_result

Fields = Mapping[str, np.ndarray | pa.Array]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder and let Spark drop the shuffle files behind them, which nothing needs now."""
    distribute_package(rows.sparkSession)
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def store_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """`store(build())`, after which the tables that `build` stored are removed."""
    distribute_package(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(spark, build)


def text_or_empty(name: str = "text") -> Column:
    """The text column with null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def identity() -> dict[str, Column]:
    """What tells documents apart: the id, and a hash of the text in case an id was given out twice."""
    return {"doc_id": F.col("doc_id").cast("long"), "version": F.hash(text_or_empty())}


def select_versioned_texts(documents: DataFrame) -> DataFrame:
    """(`doc_id`, `version`, `text`) of every row."""
    return documents.select(
        *(value.alias(name) for name, value in identity().items()),
        text_or_empty().alias("text"),
    )


def join_document_results(
    documents: DataFrame,
    findings: DataFrame,
    result: Callable[[Column], Column] | None = None,
    repeats: bool = True,
) -> DataFrame:
    """Add the fields of the struct `result(found)`, where `found` is the document's row of `findings` or null.

    By default these are the findings' own columns. Without `repeats`, each document keeps just one row.
    """
    key, name = temp_column_name(), temp_column_name()
    # Inside a struct, null ids equal each other.
    keyed = documents.withColumn(
        key, F.struct(*(value.alias(field) for field, value in identity().items()))
    )
    found = findings.select(F.struct(*identity()).alias(key), F.struct("*").alias(name))
    joined = (keyed if repeats else keyed.dropDuplicates([key])).join(
        found, key, "left"
    )
    return with_struct_fields(
        joined, result(F.col(name)) if result else F.col(name).dropFields(*identity())
    ).drop(key, name)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, in place of any that have their names.

    The struct passes through a generator, so a later filter on its fields does not compute it a second time.
    """
    distribute_package(rows.sparkSession)
    name = temp_column_name()
    computed = rows.withColumn(name, F.explode(F.array(struct)))
    return (
        computed.drop(*computed.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def chunked_struct_udf(
    function: Callable[..., Fields], schema: str
) -> Callable[..., Column]:
    """A column function that gives a struct. `function` gets Arrow arrays, the first a bounded amount of text."""
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def as_struct(found: Fields) -> pa.StructArray:
        columns = [pa.array(found[field.name]).cast(field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def apply(*columns):
        parts = [
            as_struct(function(*(each[rows] for each in columns)))
            for rows in chunk_slices(columns[0])
        ]
        return pa.concat_arrays(parts or [pa.array([], arrow_type)])

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)


def temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
