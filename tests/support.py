"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskloom.sources.filesystem import FileSystem
from deskloom.sources.store import MARKERS, Store
from deskloom.sources.tables import SCHEMAS, ddl

START_TIME = datetime(2025, 6, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, name: str, rows: list, **defaults) -> DataFrame:
    """Create a DataFrame with a declared schema. Dict rows get `defaults` and a row number in the first column."""
    first_column = next(iter(SCHEMAS[name]))
    rows_with_defaults = [
        {first_column: row_no, **defaults, **row} if isinstance(row, dict) else row
        for row_no, row in enumerate(rows, start=1)
    ]
    return make_df(spark, ddl(name), rows_with_defaults)


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    return _to_sorted_rows((rows.select(*columns) if columns else rows).toArrow())


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_scored_predictions(data_dir: str) -> list[dict]:
    """Read the stored predictions and derive `prediction` and `is_match` without Spark."""
    rows = read_table_rows(data_dir, "predictions")
    for row in rows:
        label = row["level_2_category_2"]
        row["prediction"] = "OOS" if label == "OOS (OUT OF STOCK)" else label
        row["is_match"] = (
            label is not None and row["prediction"] == row["gt_category_2"]
        )
    return rows


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def read_csv_records(
    store: Store, dataset: str, subdir: str = ""
) -> list[dict[str, str]]:
    """Read a CSV dataset's records in file order without Spark."""
    records = []
    for folder in store.folders(dataset):
        for path in sorted((local_path(folder) / subdir).glob("*.csv")):
            with path.open(newline="", encoding="utf-8") as file:
                records += csv.DictReader(file)
    return records


def count_written_rows(store: Store, dataset: str) -> int:
    """Count rows in a dataset's Parquet and CSV files, including superseded ones, which a store never deletes."""
    dataset_dir = local_path(store.root) / dataset
    row_count = sum(
        pq.read_metadata(path).num_rows for path in dataset_dir.rglob("*.parquet")
    )
    for path in dataset_dir.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            row_count += len(list(csv.DictReader(file)))
    return row_count


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(statement).arrow())


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    assert [_field_signature(field) for field in actual_table.schema] == [
        _field_signature(f) for f in expected.schema
    ]
    assert_same_rows(_to_sorted_rows(actual_table), _to_sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(left) == len(right) and all(map(_close, left, right)), (left, right)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def crash_before_commit(after: int = 0) -> AbstractContextManager:
    """Allow `after` commits to succeed, then crash the job with the next one written but uncommitted."""
    return _inject_crash(after, complete=False)


def crash_after_commit() -> AbstractContextManager:
    """Crash the job immediately after its first commit completes."""
    return _inject_crash(0, complete=True)


@contextmanager
def _inject_crash(after: int, complete: bool) -> Iterator[None]:
    original_touch = FileSystem.touch
    commit_counter = count()

    def touch_or_crash(fs: FileSystem, path: str) -> None:
        should_crash = f"/{MARKERS}/" in path and next(commit_counter) == after
        if complete or not should_crash:
            original_touch(fs, path)
        if should_crash:
            raise OSError("stopped for the test")

    with patch.object(FileSystem, "touch", touch_or_crash):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _field_signature(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def _to_sorted_rows(rows: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in rows.columns)), key=_row_sort_key
    )


def _row_sort_key(row: tuple) -> list:
    def normalize(value):
        if isinstance(value, float):
            return math.inf if math.isnan(value) else float(f"{value:.8g}")
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is not None, normalize(value)) for value in row]


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
