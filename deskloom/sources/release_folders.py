"""Read archived lookup releases, each stored as a subdirectory of four JSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    regexp_replace,
    size,
    sort_array,
    substring_index,
    when,
)

from deskloom.sources.folders import read_whole_files
from deskloom.sources.lookup_files import (
    ALIAS_FILE,
    FILE_NAMES,
    parse_lookups,
    parse_routing_edges,
)
from deskloom.sources.scratch import stage

RELEASE_FILES = {**FILE_NAMES, "alias": ALIAS_FILE}


def get_lookup_name(file_path: Column) -> Column:
    """Return the `RELEASE_FILES` key for `file_path`, or null if there is no match."""
    return coalesce(
        *(
            when(file_path.endswith(f"/{name}"), lookup)
            for lookup, name in RELEASE_FILES.items()
        )
    )


def get_lookup_kind(lookup: Column) -> Column:
    return when(lookup == "edge", "edges").when(lookup.isNotNull(), "dictionary")


def read_releases(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the entries of all readable lookups with their `release_name`, and a per-release report.

    A release is named after its subdirectory path; subdirectories starting with `_` or `.` are skipped.
    Its `status` is `incomplete` if it has `missing_files`, else `unreadable` if it has `unreadable_files`,
    else `ok`.
    """
    path = col("file_path")
    files_df = read_whole_files(
        spark, folder, lambda file_path: get_lookup_name(file_path).isNotNull()
    )
    body = regexp_replace("body", "\\A\ufeff", "")
    files_df = stage(
        files_df.withColumns(
            {"kind": get_lookup_kind(get_lookup_name(path)), "body": body}
        )
    )
    entries_df, unreadable_df = parse_lookups(files_df)
    edge_files_df = files_df.filter(col("kind") == "edges").join(
        unreadable_df, "file_path", "left_anti"
    )
    entries_df = (
        entries_df.filter(get_lookup_name(path) != "edge")
        .drop("subgroup")
        .unionByName(parse_routing_edges(edge_files_df))
    )

    release_name = regexp_replace(path, r"/[^/]*\z", "").alias("release_name")
    file_name = substring_index(path, "/", -1)
    missing_files = array_except(
        lit(list(RELEASE_FILES.values())), collect_list(file_name)
    )
    unreadable_files = sort_array(collect_list(concat(file_name, lit(": "), "reason")))
    status = when(size("missing_files") > 0, "incomplete").when(
        size("unreadable_files") > 0, "unreadable"
    )
    report_df = (
        files_df.join(unreadable_df.drop("kind"), "file_path", "left")
        .groupBy(release_name)
        .agg(
            missing_files.alias("missing_files"),
            unreadable_files.alias("unreadable_files"),
        )
        .withColumn("status", status.otherwise("ok"))
    )
    return (
        entries_df.select(
            release_name,
            get_lookup_name(path).alias("lookup"),
            "entry_no",
            "entry_key",
            "entry_value",
        ),
        report_df,
    )
