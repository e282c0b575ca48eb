"""Encode categorical and mixed-type columns as numeric features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from emberlab.functions.expressions import ColumnLike, column
from emberlab.functions.randomness import random_index
from emberlab.operators.ordering import add_row_index_and_count, add_row_index
from emberlab.operators.partitioning import broadcast_if_small
from emberlab.storage import checkpoint


def decode_codes(
    code: ColumnLike, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map a numeric code to its label, using `default` for unknown and null codes."""
    cases = (F.when(column(code) == value, label) for value, label in labels.items())
    return F.coalesce(*cases, F.lit(default))


def feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Assemble columns into an array of doubles, mapping true to 1 and null, NaN and infinity to 0.

    Raises TypeError if a column is neither numeric nor boolean.
    """
    schema = df.schema
    invalid_cols = [
        name
        for name in feature_cols
        if not isinstance(schema[name].dataType, NumericType | BooleanType)
    ]
    if invalid_cols:
        raise TypeError(
            f"features must be numeric or boolean, which these are not: {', '.join(invalid_cols)}"
        )
    cast_exprs = (f"double(`{name}`)" for name in feature_cols)
    return F.expr(
        "array({})".format(
            ", ".join(f"if(abs({x}) < double('inf'), {x}, 0D)" for x in cast_exprs)
        )
    )


def index_by_first_appearance(
    df: DataFrame, category_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Label-encode `category_col`, including null, as `output_col`, by first appearance in `order_by` order."""
    first_occurrences = df.groupBy(F.col(category_col).alias("_value")).agg(
        F.min(F.struct(*order_by)).alias("_first")
    )
    codes = _broadcast_lookup_if_small(
        add_row_index(first_occurrences, ["_first"], output_col).drop("_first"),
        "_value",
    )
    return df.join(codes, F.col(category_col).eqNullSafe(F.col("_value"))).drop(
        "_value"
    )


def merge_rare_categories(
    df: DataFrame, columns: Sequence[str], min_count: int, replacement: str = "OTHER"
) -> DataFrame:
    """Replace values that occur fewer than `min_count` times in their column. Nulls are first filled with 'null'."""
    filled = df.fillna("null", list(columns))
    counts = (
        filled.unpivot([], list(columns), "_column", "_value")
        .groupBy("_column", "_value")
        .count()
    )
    frequent_values = _broadcast_lookup_if_small(
        checkpoint(counts.where(F.col("count") >= min_count).drop("count")), "_value"
    )
    for name in columns:
        filled = (
            filled.withColumns({"_column": F.lit(name), "_value": F.col(name)})
            .join(
                frequent_values.withColumn("_kept", F.col("_value")),
                ["_column", "_value"],
                "left",
            )
            .withColumn(name, F.coalesce("_kept", F.lit(replacement)))
            .select(*df.columns)
        )
    return filled


def category_features(columns: Sequence[str], separator: str = "_") -> Column:
    """Build an array of feature names by joining each column's name and value, using 'null' for nulls."""
    return F.array(
        *(
            F.concat(F.lit(name + separator), F.coalesce(name, F.lit("null")))
            for name in columns
        )
    )


def one_hot_encode(
    df: DataFrame, key_col: str, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the one-hot matrix's non-zero entries (`key_col`, `feature`, `feature_index`) and the feature count.

    Features from the same column get consecutive indices.
    """
    entries = df.select(
        key_col, F.posexplode(category_features(columns)).alias("column_no", "feature")
    )
    features = entries.select("column_no", "feature").distinct()
    vocabulary, num_features = add_row_index_and_count(
        features, ["column_no", "feature"], "feature_index"
    )
    indexed = entries.join(
        _broadcast_lookup_if_small(vocabulary, "feature"), ["column_no", "feature"]
    )
    return indexed.select(key_col, "feature", "feature_index"), num_features


def hashed_buckets(columns: Sequence[str], num_buckets: int) -> Column:
    """Hash a row's categorical features to distinct bucket indices in ascending order. Needs no vocabulary."""
    buckets = F.transform(
        category_features(columns),
        lambda feature: random_index(num_buckets, feature, purpose="bucket").cast(
            "int"
        ),
    )
    return F.sort_array(F.array_distinct(buckets))


def _broadcast_lookup_if_small(lookup: DataFrame, text_col: str) -> DataFrame:
    return broadcast_if_small(lookup, F.coalesce(F.octet_length(text_col), F.lit(0)))
