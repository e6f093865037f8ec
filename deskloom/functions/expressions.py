"""Helpers for column expressions and aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_number,
    lit,
    min_by,
    struct,
    transform,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, regardless of how often `body` references it.

    Spark does not eliminate common subexpressions inside array functions or across `when` branches.
    """
    return transform(array(value), lambda x: body(x))[0]


def total(value: ColumnOrName) -> Column:
    """Sum `value` over a group, treating nulls as 0."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum `value` over the rows in a group that match `condition`, returning 0 if none match."""
    return total(when(as_column(condition), as_column(value)))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null `value` with the highest `count`, breaking ties in code point order."""
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), struct(-as_column(count), value)))


def percent_text(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio as a percentage with two decimals, rounding half to even.

    For example, 1/32 gives `3.12%`. Return null if the denominator is 0.
    """
    return concat(format_number(try_divide(numerator, denominator) * 100, 2), lit("%"))
