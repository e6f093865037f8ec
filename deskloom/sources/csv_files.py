"""Read and write RFC 4180 CSV, preserving quotes, surrounding whitespace and line endings in chat text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    url_decode,
    when,
)

from deskloom.functions.expressions import let
from deskloom.sources import csv_grammar
from deskloom.sources.filesystem import FileSystem
from deskloom.sources.folders import COMPRESSED, read_csv_splits

# Map column names to the headers used in help-desk exports, result files and the taxonomy sheet.
FILE_HEADERS = {
    "ticket_id": "ticket.id",
    "new_category_1": "new-category-1",
    "new_category_2": "new-category-2",
    "new_department": "new-department",
    "old_category_2": "old-category-2",
}
SHEET_HEADERS = {
    "level_1": "Level 1",
    "level_1_description": "Level 1 Description",
    "level_2": "Level 2 (MH)",
    "level_2_description": "Level 2 Description",
}
_HEADER_TO_COLUMN = {
    header: name for name, header in (FILE_HEADERS | SHEET_HEADERS).items()
}

# Most tools cannot split a file with multiline fields, so exports are written as multiple files.
ROWS_PER_FILE = 100_000
SPLIT_COLUMN = "_piece"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BINARY_FILE_COLUMNS = "path", "modificationTime", "length", "content"


def file_header(column: str) -> str:
    return FILE_HEADERS.get(column, column)


def column_name(header: str) -> str:
    return _HEADER_TO_COLUMN.get(header, header)


def contains_csv(fs: FileSystem, path: str) -> bool:
    """Return whether `path` is or contains a plain or compressed CSV file, recursing into its first partition."""
    names = fs.names(path)
    if any(
        re.search(rf"\.csv(?:{COMPRESSED})?$", name.lower()) for name in names or [path]
    ):
        return True
    partition = next(
        (name for name in names if "=" in name and not name.startswith(("_", "."))),
        None,
    )
    return partition is not None and contains_csv(fs, f"{path}/{partition}")


def write_csv(
    df: DataFrame,
    path: str,
    quote_all: bool = False,
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write `df` to a new directory of CSV files, each with a header. Nulls are written as empty fields."""
    writer = df.toDF(*map(file_header, df.columns)).write.partitionBy(*partition_by)
    writer.option("maxRecordsPerFile", rows_per_file).csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        quoteAll=quote_all,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    columns: Sequence[str] | None = None,
    with_piece: bool = False,
) -> DataFrame:
    """Read CSV files with a common header into string columns, treating empty fields as null.

    Large files are split across tasks without affecting the result, even with multiline fields. Row order
    is preserved within each split. `with_piece` adds `SPLIT_COLUMN`, a sort key for the splits of all
    files.

    Compression is inferred from the file extension. In a compressed file, a trailing CR ends the last record.
    Partition directories (`name=value`) under a single path each add a string column, unless the header
    already contains that name.

    If `columns` is given, the header must match it; otherwise the header is taken from one of the files.
    The read fails on a header mismatch, a record with the wrong field count or an unclosed quote.
    Use `deskloom.sources.result_files` for directories whose files have different schemas.
    """
    splits_df = read_csv_splits(spark, paths).withColumn(
        "body", regexp_replace("body", "\\A\ufeff", "")
    )
    header = (
        list(map(file_header, columns)) if columns else _read_first_header(splits_df)
    )
    header_lower = [name.lower() for name in header]
    column_names = [
        (
            column_name(name)
            if name and name != SPLIT_COLUMN and header_lower.index(name.lower()) == i
            else f"_c{i}"
        )
        for i, name in enumerate(header)
    ]
    split_key = struct("file_path", "records_before").alias(SPLIT_COLUMN)
    records_df = splits_df.select(
        split_key, explode(_parse_and_validate_records(header)).alias("cells")
    )
    output_columns = [
        nullif(get("cells", i), lit("")).alias(name)
        for i, name in enumerate(column_names)
    ]
    output_columns += _partition_values(spark, paths, taken=column_names)
    return (
        records_df.select(*output_columns, SPLIT_COLUMN)
        if with_piece
        else records_df.select(output_columns)
    )


def _partition_values(
    spark: SparkSession, paths: str | list[str], taken: Sequence[str]
) -> list[Column]:
    """Extract partition values as strings from each split's path. Spark's type inference would read 007 as 7."""

    def percent_decode(text: Column) -> Column:
        return url_decode(
            replace(
                regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25"), lit("+"), lit("%2B")
            )
        )

    def extract_value(header: str) -> Column:
        # Decode twice: directory names are escaped once by the writer and again in the URI.
        escaped_segments = regexp_extract_all(
            col(SPLIT_COLUMN)["file_path"], lit("([^/=]*=[^/]*)/")
        )
        segments = transform(
            escaped_segments, lambda segment: percent_decode(percent_decode(segment))
        )
        matches = F.filter(segments, lambda segment: segment.startswith(f"{header}="))
        return nullif(
            substr(try_element_at(matches, lit(-1)), lit(len(header) + 2)),
            lit(_NULL_PARTITION),
        )

    headers = spark.read.load(paths, "binaryFile").drop(*_BINARY_FILE_COLUMNS).columns
    names = map(column_name, headers)
    existing = {name.lower() for name in taken}
    return [
        extract_value(header).alias(name)
        for header, name in zip(headers, names)
        if name.lower() not in existing
    ]


def _read_first_header(splits_df: DataFrame) -> list[str]:
    headers_df = splits_df.filter("records_before = 0").select(
        csv_grammar.header(col("body"))
    )
    return next((header for (header,) in headers_df.na.drop().take(1)), [])


def _parse_and_validate_records(header: list[str]) -> Column:
    """Parse and validate a split's data records in a single expression, so filters do not repeat the parsing."""

    def raise_read_error(*message_parts: Column) -> Column:
        return raise_error(
            concat(lit("cannot read "), "file_path", lit(": "), *message_parts)
        )

    def parse_record(record: Column, index: Column) -> Column:
        record_number = (col("records_before") + index + 1).cast("string")
        field_count_error = raise_read_error(
            lit("wrong_cell_count in record "), record_number
        )
        fields = csv_grammar.cells(record)
        return let(
            fields,
            lambda values: when(size(values) == len(header), values).otherwise(
                field_count_error
            ),
        )

    def parse_split(records: Column) -> Column:
        headers = csv_grammar.cells(get(records, 0)), lit(header).cast("array<string>")
        actual, expected = (transform(names, lower) for names in headers)
        is_truncated = csv_grammar.has_unclosed_quote(try_element_at(records, lit(-1)))
        return (
            when(
                actual != expected,
                raise_read_error(
                    lit(f"its header does not conform to {','.join(header)}")
                ),
            )
            .when(
                is_truncated, raise_read_error(lit("unclosed_quote in its last record"))
            )
            .otherwise(transform(F.slice(records, 2, size(records)), parse_record))
        )

    return let(csv_grammar.records(col("body")), parse_split)
