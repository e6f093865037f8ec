"""Readers that load job inputs from Parquet, CSV, JSON or a store."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from deskloom.functions.cells import cell_value, required_cell_value
from deskloom.functions.names import quoted
from deskloom.operators.joins import join_streamed
from deskloom.operators.ordering import with_running_totals
from deskloom.operators.sheet import taxonomy_from_entries
from deskloom.operators.taxonomy import Taxonomy
from deskloom.sources.csv_files import SPLIT_COLUMN, contains_csv, read_csv
from deskloom.sources.filesystem import FileSystem
from deskloom.sources.lookup_files import (
    ALIAS_FILE,
    FILE_NAMES,
    parse_lookups,
    read_lookup_files,
)
from deskloom.sources.scratch import stage
from deskloom.sources.store import Store
from deskloom.sources.tables import SCHEMAS, conform, load

POSITION_COLUMNS = ("row_no", "ordinal")
MEASURE_COLUMNS = ("token_count", "level_1_confidence", "level_2_confidence")


def read_input(
    spark: SparkSession, path: str, table: str, numbered_as: str | None = None
) -> DataFrame:
    """Read a Parquet file, a plain or compressed CSV file, a folder of them, or a store dataset from `path`.

    Columns in the schema of `table` are cast to their declared types, and others pass through. CSV rows
    missing their `row_no` or `ordinal` are numbered in file order, under that name or `numbered_as`.
    Each job validates its own required columns.
    """
    store, dataset, folders = _resolve_dataset(spark, path)
    schema = SCHEMAS[table]
    if not contains_csv(store.files, folders[0]):
        rows = store.read(dataset) if store.has(dataset) else spark.read.parquet(path)
        return rows.withColumns(
            {c: col(c).cast(schema[c]) for c in rows.columns if c in schema}
        )

    rows = read_csv_table(spark, path, table)
    position_column = next(iter(schema))
    if position_column in rows.columns or position_column not in POSITION_COLUMNS:
        return rows.drop(SPLIT_COLUMN)
    return number_in_file_order(rows, numbered_as or position_column)


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV records with their `SPLIT_COLUMN`, cast to the schema of `table`. Missing values become null."""
    raw_records = read_csv(spark, _resolve_dataset(spark, path)[2], with_piece=True)
    schema = SCHEMAS[table]
    typed_columns = (
        _cast_column(name, schema.get(name, "string")).alias(name)
        for name in raw_records.columns
        if name != SPLIT_COLUMN
    )
    return raw_records.select(*typed_columns, SPLIT_COLUMN)


def number_in_file_order(records: DataFrame, column_name: str) -> DataFrame:
    """Number the rows from `read_csv_table` in file order, starting at 1. Only one count per split is shuffled."""
    rows = stage(records.withColumn("_line", monotonically_increasing_id()))
    split_stats = rows.groupBy(SPLIT_COLUMN).agg(
        count("*").alias("_rows"), F.max("_line").alias("_last")
    )
    cumulative_counts = with_running_totals(
        split_stats, {"_end": "_rows"}, [SPLIT_COLUMN]
    )
    offsets = cumulative_counts.select(
        SPLIT_COLUMN, (col("_end") - col("_last")).alias("_shift")
    )
    numbered = join_streamed(rows, offsets, [SPLIT_COLUMN]).withColumn(
        column_name, col("_line") + col("_shift")
    )
    return numbered.drop(SPLIT_COLUMN, "_line", "_shift")


def read_taxonomy(
    spark: SparkSession,
    path: str,
    aliases_path: str | None = None,
    file_names: Mapping[str, str] = FILE_NAMES,
) -> Taxonomy:
    """Read a taxonomy from the folder `path`, using its three Parquet tables or the JSON files in `file_names`.

    Aliases are read from the same folder unless `aliases_path` is given.
    """
    store, _, (folder, *_) = _resolve_dataset(spark, path)
    if file_names["level_1"] not in store.files.names(folder):
        tables = load(spark, folder, "label_descriptions"), load(
            spark, folder, "label_edges"
        )
        return Taxonomy(
            *tables,
            read_aliases(spark, aliases_path or f"{folder}/label_aliases.parquet"),
        )
    files = {lookup: f"{folder}/{name}" for lookup, name in file_names.items()}
    kinds_by_path = {
        file: "edges" if lookup == "edge" else "dictionary"
        for lookup, file in files.items()
    }
    lookup_cases = (
        when(col("file_path") == file, lookup) for lookup, file in files.items()
    )
    entries = _read_json_entries(spark, kinds_by_path).withColumn(
        "lookup", coalesce(*lookup_cases)
    )
    return taxonomy_from_entries(
        entries, read_aliases(spark, aliases_path or f"{folder}/{ALIAS_FILE}")
    )


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read `label_aliases` from a table or a JSON dictionary."""
    if not path.endswith(".json"):
        return conform(read_input(spark, path, "label_aliases"), "label_aliases")
    entries = _read_json_entries(spark, {path: "dictionary"})
    return entries.select("entry_key", "entry_value").toDF(*SCHEMAS["label_aliases"])


def read_business_labels(
    spark: SparkSession, path: str, three_levels: bool = False
) -> DataFrame:
    """Read `business_labels` from a table or a two- or three-level JSON tree."""
    if not path.endswith(".json"):
        return conform(
            read_input(spark, path, "business_labels"), "business_labels", ["subgroup"]
        )
    entries = _read_json_entries(spark, {path: "deep_tree" if three_levels else "tree"})
    return entries.drop("file_path").toDF(*SCHEMAS["business_labels"])


def _cast_column(name: str, data_type: str) -> Column:
    """Cast a CSV column. Unparseable ids and timestamps raise, since a null would silently invalidate the row."""
    if data_type == "string":
        return cell_value(quoted(name))
    # Tools that store nullable integers as floats write 12 as 12.0.
    cell = (
        regexp_replace(name, r"(?<=\d)\.0+\z", "")
        if data_type == "bigint"
        else col(name)
    )
    return (
        cell_value(cell, data_type)
        if name in MEASURE_COLUMNS
        else required_cell_value(cell, data_type, name)
    )


def _resolve_dataset(spark: SparkSession, path: str) -> tuple[Store, str, list[str]]:
    """Resolve `path` to a store, a dataset name and its current folders, using `[path]` if it is not a dataset."""
    root, _, dataset = FileSystem(spark, path).qualified(path).rpartition("/")
    store = Store(spark, root)
    return store, dataset, store.folders(dataset) or [path]


def _read_json_entries(
    spark: SparkSession, kinds_by_path: Mapping[str, str]
) -> DataFrame:
    entries, parse_errors = parse_lookups(read_lookup_files(spark, kinds_by_path))
    first_error = parse_errors.first()
    if first_error:
        raise ValueError(
            f"{first_error.file_path} is not a readable {first_error.kind} file: {first_error.reason}"
        )
    return stage(entries)
