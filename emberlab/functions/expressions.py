"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def column(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def let(value: ColumnLike, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark re-evaluates an expression referenced inside a lambda for every array element, which turns a
    linear pass over a long array into a quadratic one.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a column that blocks predicate pushdown.

    Spark otherwise inlines the column's expression into every filter on it, which repeats expensive parsing.
    """
    return F.explode(F.array(value))


def is_finite(value: ColumnLike) -> Column:
    """Return true for finite numbers, and false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept 'NaN', '1f' and '0x1p3'."""
    number = column(text).try_cast("double")
    return F.when(
        column(text).rlike(rf"\A{DECIMAL_NUMBER}\z") & is_finite(number), number
    )


def parse_digits(text: ColumnLike, prefix: str = "") -> Column:
    """Parse `prefix` followed by ASCII digits as a 32-bit integer, or return null."""
    return F.regexp_extract(text, rf"\A\Q{prefix}\E([0-9]+)\z", 1).try_cast("int")


def clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def sigmoid(margin: ColumnLike) -> Column:
    return 1.0 / (1.0 + F.exp(-column(margin)))


def constant_array(
    values: Sequence | np.ndarray, element_type: str = "double"
) -> Column:
    """Build an array literal, sending the values to the JVM in one call instead of one per element."""
    elements = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return F.from_json(F.lit(json.dumps(elements)), f"array<{element_type}>")
