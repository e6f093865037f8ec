"""Parse typed values from CSV cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    when,
)

from deskloom.functions.expressions import ColumnOrName, as_column

# Strings treated as null when they match the entire cell.
NULL_MARKERS = ("", "n/a", "N/A", "NA", "#N/A", "None", "null", "NULL", "NaN", "nan")

# A cast alone would also accept padding, type suffixes and words such as "Infinity".
_NUMERIC_PATTERNS = {
    "bigint": r"\A[+-]?\d+\z",
    "double": r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z",
}


def cell_value(cell: ColumnOrName, data_type: str = "string") -> Column:
    """Cast a cell to `data_type`, returning null for null markers and malformed values."""
    cell = as_column(cell)
    if data_type in _NUMERIC_PATTERNS:
        return regexp_extract(cell, _NUMERIC_PATTERNS[data_type], 0).try_cast(data_type)
    return when(~cell.isin(*NULL_MARKERS), cell).try_cast(data_type)


def required_cell_value(cell: ColumnOrName, data_type: str, field_name: str) -> Column:
    """Cast a cell like `cell_value`, but fail the job if a non-missing value cannot be parsed."""
    value = cell_value(cell, data_type)
    error_message = concat(lit(f"{field_name} should be a {data_type}, not: "), cell)
    return when(
        cell_value(cell).isNotNull(), coalesce(value, raise_error(error_message))
    )
