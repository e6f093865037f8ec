"""Schema-agnostic column operations that support arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from deskloom.functions.names import column_refs, quoted


def move_after(df: DataFrame, anchor: str, columns: Sequence[str]) -> DataFrame:
    """Move `columns` directly after the `anchor` column."""
    remaining = [name for name in df.columns if name not in columns]
    insert_at = remaining.index(anchor) + 1
    return df.select(
        *map(quoted, [*remaining[:insert_at], *columns, *remaining[insert_at:]])
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any null. Unlike `na.drop`, this filter is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in column_refs(df)))


def map_text_columns(df: DataFrame, transform: Callable[[Column], Column]) -> DataFrame:
    """Apply `transform` to every string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: transform(col(quoted(name))) for name in string_columns}
    )
