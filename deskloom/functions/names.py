"""Escape column names that come from file headers and may contain any character."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def column_refs(df: DataFrame) -> list[str]:
    return [quoted(name) for name in df.columns]
