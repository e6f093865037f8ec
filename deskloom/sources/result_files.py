"""Parse result CSV files that differ in columns, quoting and line terminators.

Spark's CSV reader aligns columns by position and assumes one line terminator for all files, so it would
silently misparse this input. This module matches each record against its own file's header instead.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_position,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from deskloom.functions.cells import cell_value
from deskloom.sources import csv_grammar
from deskloom.sources.csv_files import column_name, file_header
from deskloom.sources.folders import is_top_level_csv

RESULT_COLUMNS = {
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
}
STANDARD_HEADER = [file_header(name) for name in RESULT_COLUMNS]
REQUIRED_COLUMNS = ("gt_category_2", "level_2_category_2")


def split_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data record, or a single row with a null `record_no` for a file with no records.

    Each row includes its file's `status` (`ignored`, `empty`, `rejected` or `ok`) and `header`. Valid
    records have `cells`; malformed records have a `problem` and the `raw_record`.
    """
    should_read = is_top_level_csv(col("file_path"))
    records = csv_grammar.records(
        when(should_read, regexp_replace("body", "\\A\ufeff", ""))
    )
    header = col("header")
    status = (
        when(~should_read, "ignored")
        .when(header.isNull(), "empty")
        .when(size(array_except(lit(list(REQUIRED_COLUMNS)), header)) > 0, "rejected")
        .otherwise("ok")
    )
    has_unclosed_quote = csv_grammar.has_unclosed_quote(col("record"))
    has_wrong_cell_count = size("cells") != size(header)
    parse_error = when(has_unclosed_quote, "unclosed_quote").when(
        has_wrong_cell_count, "wrong_cell_count"
    )
    is_valid = col("problem").isNull()
    is_split = "records_before" in files_df.columns
    record_offset = col("records_before") if is_split else lit(0)
    raw_df = (
        files_df.select(
            "file_path",
            record_offset.cast("bigint").alias("before"),
            records.alias("records"),
        )
        .withColumn("header", csv_grammar.cells(get("records", 0)))
        .select(
            "file_path",
            status.alias("status"),
            "header",
            "before",
            posexplode_outer(F.slice("records", 2, size("records"))).alias(
                "place", "record"
            ),
        )
    )
    return (
        # Splits are already small and distributed across tasks, but an unsplit file may be very large.
        (raw_df if is_split else raw_df.hint("rebalance"))
        .withColumn("cells", csv_grammar.cells(col("record")))
        .withColumn("problem", when(col("record").isNotNull(), parse_error))
        .select(
            "file_path",
            "status",
            "header",
            (col("before") + col("place") + 1).alias("record_no"),
            "problem",
            when(is_valid, col("cells")).alias("cells"),
            when(~is_valid, col("record")).alias("raw_record"),
        )
    )


def file_report(records_df: DataFrame) -> DataFrame:
    """Summarize `split_records` output per file: status, missing standard columns and record counts."""
    missing_columns = array_join(array_except(lit(STANDARD_HEADER), "header"), ",")
    has_header = col("missing_columns").isNotNull()
    return (
        records_df.groupBy(
            "file_path", "status", missing_columns.alias("missing_columns")
        )
        .agg(F.count("record_no").alias("records"), F.count("problem").alias("broken"))
        .select(
            "file_path",
            "status",
            "missing_columns",
            when(has_header, col("records") - col("broken")).alias("good_records"),
            when(has_header, col("broken")).alias("bad_records"),
        )
    )


def rejects(records_df: DataFrame) -> DataFrame:
    """Return the skipped files and malformed records from `split_records` output, each with a `reason`."""
    file_reason = (
        when(col("status") == "ignored", "not_a_top_level_csv")
        .when(col("status") == "empty", "no_header")
        .when(col("status") == "rejected", "label_column_missing")
    )
    file_errors_df = records_df.select(
        "file_path", file_reason.alias("reason")
    ).distinct()
    record_errors_df = records_df.select(
        "file_path", col("problem").alias("reason"), "record_no", "raw_record"
    )
    return record_errors_df.unionByName(
        file_errors_df, allowMissingColumns=True
    ).filter(col("reason").isNotNull())


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Filter `split_records` output to well-formed records from files with status `ok`."""
    return records_df.filter(
        (col("status") == "ok") & isnull("problem") & isnotnull("record_no")
    )


def with_labels(records_df: DataFrame) -> DataFrame:
    """Add the ground-truth and predicted labels to `split_records` output, located via each file's header."""
    return records_df.withColumns(
        {name: _get_cell_by_name(name) for name in REQUIRED_COLUMNS}
    )


def parse_result_rows(records_df: DataFrame) -> DataFrame:
    """Parse valid records from accepted files into typed columns, aligned by name.

    Returns `source_file`, `record_no`, the standard columns (null if missing from a file), then any extra
    columns as strings. Extra columns with blank or case-insensitively conflicting names get a numeric suffix.
    """
    valid_df = filter_valid_records(records_df)
    columns = [
        _get_cell_by_name(file_header(name), 0, data_type).alias(name)
        for name, data_type in RESULT_COLUMNS.items()
    ]
    columns += [
        _get_cell_by_name(*header_ref).alias(name)
        for name, header_ref in _find_extra_columns(valid_df).items()
    ]
    return valid_df.select(col("file_path").alias("source_file"), "record_no", *columns)


def _get_cell_by_name(
    name: str, occurrence: int = 0, data_type: str = "string"
) -> Column:
    matching_indices = transform("header", lambda header, i: when(header == name, i))
    cell_index = (
        get(array_compact(matching_indices), occurrence)
        if occurrence
        else array_position("header", name) - 1
    )
    return cell_value(get("cells", cell_index.cast("int")), data_type)


def _find_extra_columns(records_df: DataFrame) -> dict[str, tuple[str, int]]:
    """Map each extra output column to its header name and the zero-based occurrence of that name."""
    header_names_df = (
        records_df.select("header")
        .distinct()
        .select(xxhash64("header").alias("id"), explode("header"))
    )
    max_counts_df = (
        header_names_df.groupBy("id", "col").count().groupBy("col").max("count")
    )
    used_names = {
        "",
        "source_file",
        "record_no",
        "row_no",
        *RESULT_COLUMNS,
        *STANDARD_HEADER,
    }
    extra_columns = {}
    for header, max_count in sorted(max_counts_df.collect()):
        for occurrence in range(header in STANDARD_HEADER, max_count):
            candidates = (
                f"{header}_{suffix}" if suffix > 1 else header for suffix in count(1)
            )
            name = next(
                name for name in candidates if not _get_name_variants(name) & used_names
            )
            used_names |= _get_name_variants(name)
            extra_columns[name] = header, occurrence
    return extra_columns


def _get_name_variants(name: str) -> set[str]:
    return {name.lower(), file_header(name).lower(), column_name(name).lower()}
