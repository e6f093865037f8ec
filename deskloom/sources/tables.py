"""Schemas and Parquet loading for the support desk tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, dict[str, str]] = {
    "tickets": {
        "row_no": "bigint",
        "ticket_id": "bigint",
        "created_at": "timestamp",
        "text": "string",
        "new_category_1": "string",
        "new_category_2": "string",
        "new_department": "string",
        "old_category_2": "string",
    },
    "predictions": {
        "row_no": "bigint",
        "source_file": "string",
        "run_at": "timestamp",
        "prompt_name": "string",
        "ticket_id": "bigint",
        "gt_category_1": "string",
        "gt_department": "string",
        "text": "string",
        "summary": "string",
        "gt_category_2": "string",
        "level_2": "string",
        "level_2_category_2": "string",
        "level_1": "string",
        "token_count": "bigint",
        "level_1_confidence": "double",
        "level_2_confidence": "double",
    },
    "reviewed_errors": {
        "row_no": "bigint",
        "ticket_id": "bigint",
        "gt_category_1": "string",
        "gt_department": "string",
        "gt_category_2": "string",
        "text": "string",
        "summary": "string",
        "token_count": "bigint",
        "wrong_gt": "string",
    },
    "model_calls": {
        "call_id": "bigint",
        "run_id": "string",
        "ticket_id": "bigint",
        "stage": "string",
        "model": "string",
        "created": "bigint",
        "received": "bigint",
        "token_usage": "struct<completion_tokens:bigint,prompt_tokens:bigint,total_tokens:bigint>",
        "answer": "string",
        "error_code": "string",
    },
    "chat_turns": {
        "message_id": "bigint",
        "ticket_id": "bigint",
        "sent_at": "timestamp",
        "speaker": "string",
        "text": "string",
    },
    "result_files": {
        "file_path": "string",
        "modified_at": "timestamp",
        "body": "string",
    },
    "taxonomy_sheet": {
        "ordinal": "bigint",
        "level_1": "string",
        "level_1_description": "string",
        "level_2": "string",
        "level_2_description": "string",
    },
    "label_descriptions": {
        "ordinal": "bigint",
        "label_level": "int",
        "label_name": "string",
        "description": "string",
    },
    "label_edges": {"ordinal": "bigint", "parent": "string", "child": "string"},
    "label_aliases": {"model_label": "string", "canonical_label": "string"},
    "business_labels": {
        "ordinal": "bigint",
        "parent": "string",
        "subgroup": "string",
        "leaf": "string",
    },
    "lookup_files": {"file_path": "string", "kind": "string", "body": "string"},
}
# Columns of `predictions` that are only present for runs that use a scored prompt.
CONFIDENCE_COLUMNS = ("level_1_confidence", "level_2_confidence")


class MissingColumnError(ValueError):
    """Raised when an input is missing required columns."""


def ddl(table: str) -> str:
    """Return the declared schema of `table` as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> DataFrame:
    """Return `df` unchanged, failing fast if any of `columns` is missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(
            f"{input_name} lacks the columns: {', '.join(missing)}"
        )
    return df


def conform(df: DataFrame, table: str, optional: Collection[str] = ()) -> DataFrame:
    """Select and cast the declared columns of `table`, filling missing `optional` columns with nulls."""
    schema = SCHEMAS[table]
    require_columns(df, [name for name in schema if name not in optional], table)
    present = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in present else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` with its declared schema.

    The file's columns are validated first, since Spark would silently fill missing ones with nulls.
    """
    return conform(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)
