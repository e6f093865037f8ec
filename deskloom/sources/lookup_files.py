"""Read and write JSON lookup files, preserving entry order because it determines option order."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    first,
    get,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from deskloom.functions.labels import normalize_parent
from deskloom.functions.strict_json import (
    children,
    member,
    parse_object,
    string_value,
    value_type,
)
from deskloom.sources.filesystem import FileSystem
from deskloom.sources.scratch import materialize

# Root key that holds the parents in a three-level tree.
TREE_ROOT = "Ticket Categories"

# Expected JSON types along the path from a top-level member to an entry, for each file kind:
#   dictionary  {label: text}
#   edges       {parent: [child]}
#   tree        {parent: {leaf: {}}}
#   deep_tree   {root: {parent: {subgroup: [leaf] or {leaf: anything}}}}
ENTRY_PATHS = (
    "dictionary/string",
    "edges/array/string",
    "tree/object/object",
    "deep_tree/object/array/string",
    *(
        f"deep_tree/object/object/{leaf_type}"
        for leaf_type in ("object", "array", "string", "other")
    ),
)
_BRANCH_PATHS = sorted(
    {
        path.rsplit("/", levels_up)[0]
        for path in ENTRY_PATHS
        for levels_up in range(1, path.count("/") + 1)
    }
)
_MAX_DEPTH = max(path.count("/") for path in ENTRY_PATHS)

FILE_NAMES = {
    "level_1": "parents.json",
    "level_2": "leaves.json",
    "edge": "children.json",
}
ALIAS_FILE = "aliases.json"
PRETTY_JSON_OPTIONS = {"pretty": "true"}


def read_lookup_files(
    spark: SparkSession, kind_by_path: Mapping[str, str]
) -> DataFrame:
    """Read the JSON files in `kind_by_path` as rows of the `lookup_files` table."""
    body = regexp_replace("value", "\\A\ufeff", "").alias("body")
    file_dfs = (
        spark.read.text(path, wholetext=True).select(
            lit(path).alias("file_path"), lit(kind).alias("kind"), body
        )
        for path, kind in kind_by_path.items()
    )
    return reduce(DataFrame.unionByName, file_dfs)


def parse_lookups(
    files_df: DataFrame, tree_root: str = TREE_ROOT
) -> tuple[DataFrame, DataFrame]:
    """Return the lookup entries numbered in document order, and the unreadable files with a `reason`.

    A duplicate key within an object keeps its first position and its last value. A file that is
    invalid JSON or does not match the schema for its kind yields no entries.
    """
    kind = col("kind")
    type_path = col("type_path")
    top_level_members = parse_object("body")
    root = member(top_level_members, tree_root)
    root_children = when(kind != "deep_tree", top_level_members).when(
        value_type(root) == "object", children(root)
    )
    nodes_df = files_df.withColumn("below", root_children).select(
        "file_path",
        "kind",
        when(col("below").isNotNull(), kind).otherwise("").alias("type_path"),
        array().cast("array<int>").alias("position"),
        array().cast("array<string>").alias("names"),
        lit(None).cast("string").alias("value"),
        "below",
    )
    for _ in range(_MAX_DEPTH):
        nodes_df = _expand_branches(nodes_df).withColumn(
            "below", children(col("value"))
        )
    nodes_df = materialize(nodes_df.drop("below"))

    reason = (
        when(
            ~kind.isin(*{entry_path.partition("/")[0] for entry_path in ENTRY_PATHS}),
            "unknown_kind",
        )
        .when(type_path == "", "no_json_object")
        .when(~type_path.isin(*ENTRY_PATHS), "wrong_shape")
        .when((kind == "tree") & (size(children(col("value"))) > 0), "wrong_shape")
    )
    unreadable_df = (
        nodes_df.select("file_path", "kind", reason.alias("reason"))
        .na.drop()
        .distinct()
    )
    top_level_key = get("names", 0)
    leaf_name = try_element_at("names", lit(-1))
    entries_df = nodes_df.join(unreadable_df, "file_path", "left_anti").select(
        "file_path",
        row_number()
        .over(Window.partitionBy("file_path").orderBy("position"))
        .alias("entry_no"),
        when(kind == "edges", normalize_parent(top_level_key))
        .otherwise(top_level_key)
        .alias("entry_key"),
        when(kind == "deep_tree", get("names", 1)).alias("subgroup"),
        when(kind == "dictionary", string_value(col("value")))
        .otherwise(leaf_name)
        .alias("entry_value"),
    )
    return entries_df, unreadable_df


def parse_routing_edges(files_df: DataFrame) -> DataFrame:
    """Parse readable `edges` files into the entries used to route answers, in the format of `parse_lookups`.

    Parents are deduplicated by upper-cased name, keeping the children of the last occurrence. A parent
    with an empty list yields one entry with a null value, since it still routes to a second-level choice.
    """
    members_df = files_df.select(
        "file_path", posexplode(parse_object("body")).alias("place", "member")
    )
    parents_df = members_df.select(
        "file_path",
        string_value(col("member.key")).alias("key"),
        "place",
        "member.value",
    )
    dedup_aggs = F.min("place").alias("place"), max_by("value", "place").alias("value")
    for key in (col("key"), normalize_parent("key")):
        parents_df = parents_df.groupBy("file_path", key.alias("key")).agg(*dedup_aggs)
    return parents_df.withColumn("child", explode_outer(children(col("value")))).select(
        "file_path",
        (col("place") + 1).alias("entry_no"),
        col("key").alias("entry_key"),
        string_value(col("child.value")).alias("entry_value"),
    )


def _expand_branches(nodes_df: DataFrame) -> DataFrame:
    """Replace each branch node with its children, leaving entries and malformed nodes unchanged."""
    child_index = col("place")
    key = col("child.key")
    value = col("value")
    is_branch = col("type_path").isin(*_BRANCH_PATHS)
    expanded_df = (
        nodes_df.select(
            "*", posexplode_outer(when(is_branch, col("below"))).alias("place", "child")
        )
        .filter(~is_branch | child_index.isNotNull())
        .groupBy(
            "file_path",
            "kind",
            "type_path",
            "position",
            "names",
            key.alias("key"),
            when(key.isNull(), child_index).alias("item"),
        )
        .agg(
            F.min(child_index).alias("place"),
            when(is_branch, max_by("child.value", child_index))
            .otherwise(first(value))
            .alias("value"),
        )
    )
    child_columns = {
        "type_path": concat_ws("/", "type_path", value_type(value)),
        "position": array_append("position", child_index),
        "names": array_append("names", string_value(coalesce("key", value))),
    }
    return expanded_df.withColumns(
        {
            name: when(is_branch, expr).otherwise(col(name))
            for name, expr in child_columns.items()
        }
    ).drop("key", "item", "place")


def write_lookups(
    entries_df: DataFrame, folder: str, file_names: Mapping[str, str] = FILE_NAMES
) -> None:
    """Write `lookup_entries` to a new directory as two dictionaries and a parent-to-children mapping.

    Keys within a lookup are ordered by `key_no`, and each parent's children by `entry_no`.
    """

    def collect_ordered(value: Column, order_by: str) -> Column:
        return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]

    def build_json_object(value: Column) -> Column:
        return to_json(
            map_from_entries(collect_ordered(struct("entry_key", value), "key_no")),
            PRETTY_JSON_OPTIONS,
        )

    grouped_df = entries_df.groupBy("lookup", "entry_key").agg(
        F.min("key_no").alias("key_no"),
        collect_ordered(col("entry_value"), "entry_no").alias("values"),
    )
    values = col("values")
    body = when(col("lookup") == "edge", build_json_object(values)).otherwise(
        build_json_object(values[0])
    )
    spark = entries_df.sparkSession
    all_lookups_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(file_names))).alias("lookup")
    )
    bodies_df = all_lookups_df.join(
        grouped_df.groupBy("lookup").agg(body.alias("body")), "lookup", "left"
    )
    bodies_df.na.fill("{}").write.partitionBy("lookup").text(f"{folder}/_parts")

    fs = FileSystem(spark, folder)
    for lookup, file_name in file_names.items():
        partition_dir = f"{folder}/_parts/lookup={lookup}"
        (part_file,) = [
            name for name in fs.names(partition_dir) if name.startswith("part-")
        ]
        fs.rename(f"{partition_dir}/{part_file}", f"{folder}/{file_name}")
