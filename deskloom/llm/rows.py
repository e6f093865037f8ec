"""Helpers for passing input columns through an operator without name collisions, and for deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

from deskloom.functions.expressions import ColumnOrName
from deskloom.functions.names import column_refs

ROW = "row"


def packed(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all columns of `df` into the struct column `row`, and add `extra_cols` alongside it."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return df.select(struct(*column_refs(df)).alias(ROW), *aliased_cols)


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the `row` struct and append `result_cols`, which replace any packed columns of the same name."""
    replaced_names = {name.lower() for name in df.select(*result_cols).columns}
    passthrough_names = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in replaced_names
    ]
    return df.select(
        *(col(ROW)[name].alias(name) for name in passthrough_names), *result_cols
    )


def deterministic_uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Hash `seed` and `columns` to a uniform value in [0, 1), so a retried task produces the same result."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
