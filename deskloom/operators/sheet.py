"""Build lookup tables from the manually maintained taxonomy sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from deskloom.functions.labels import normalize_leaf, normalize_parent
from deskloom.operators.ordering import forward_fill, with_row_number
from deskloom.operators.taxonomy import Taxonomy
from deskloom.sources.tables import conform


def forward_fill_parents(sheet: DataFrame) -> DataFrame:
    """Return rows that have a leaf and a description, with the parent forward-filled in two ways.

    The sheet only sets a parent on the first row of its block. `parent_drop_first` fills from leaf
    rows only, so it misses a parent that is on its own row; `parent_fill_first` fills from
    all rows.
    """
    has_leaf = col("level_2").isNotNull() & col("level_2_description").isNotNull()
    parent = normalize_parent("level_1")
    parent_exprs = {
        "parent_drop_first": when(has_leaf, parent),
        "parent_fill_first": parent,
    }
    with_parents = conform(sheet, "taxonomy_sheet").withColumns(parent_exprs)
    return (
        forward_fill(with_parents, list(parent_exprs), ["ordinal"])
        .filter(has_leaf)
        .select(
            "ordinal",
            normalize_leaf("level_2").alias("leaf"),
            col("level_2_description").alias("description"),
            *parent_exprs,
        )
    )


def sheet_leaves(sheet: DataFrame, fill_first: bool = False) -> DataFrame:
    """Return `ordinal`, `parent` (nullable), `leaf` and `description` for each leaf row."""
    parent = col("parent_fill_first" if fill_first else "parent_drop_first")
    return forward_fill_parents(sheet).select(
        "ordinal", parent.alias("parent"), "leaf", "description"
    )


def find_fill_conflicts(sheet: DataFrame) -> DataFrame:
    """Return each leaf row with both candidate parents and a flag for whether they differ."""
    differs = ~col("parent_drop_first").eqNullSafe(col("parent_fill_first"))
    return (
        forward_fill_parents(sheet).drop("description").withColumn("differs", differs)
    )


def build_lookup_entries(sheet: DataFrame, leaves: DataFrame) -> DataFrame:
    """Build the `level_1`, `level_2` and `edge` lookup entries from a sheet and its `sheet_leaves`.

    Duplicate labels keep their last description. Parents are numbered by first appearance, leaves
    in code point order, and each parent's children in sheet order, including duplicates. Keys
    within a lookup are ordered by their minimum `key_no`.
    """

    def select_entries(
        df: DataFrame, lookup: str, key: Column, value_col: str, sort_key: Column
    ) -> DataFrame:
        return df.select(
            lit(lookup).alias("lookup"),
            key.alias("entry_key"),
            col(value_col).alias("entry_value"),
            "ordinal",
            sort_key.alias("place"),
        ).na.drop()

    ordinal = col("ordinal")
    descriptions = (
        select_entries(
            sheet,
            "level_1",
            normalize_parent("level_1"),
            "level_1_description",
            ordinal,
        )
        .unionByName(
            select_entries(leaves, "level_2", col("leaf"), "description", lit(0))
        )
        .groupBy("lookup", "entry_key")
        .agg(
            max_by("entry_value", ordinal).alias("entry_value"),
            F.min("place").alias("place"),
        )
    )
    edges = select_entries(leaves, "edge", col("parent"), "leaf", ordinal).drop(
        "ordinal"
    )
    entries = descriptions.withColumn("list", lit("")).unionByName(
        edges.withColumn("list", col("entry_key"))
    )
    position = col("position")
    return with_row_number(entries, ["place", "entry_key"], ["lookup", "list"]).select(
        "lookup",
        "entry_key",
        position.cast("int").alias("entry_no"),
        "entry_value",
        when(col("lookup") == "edge", col("place")).otherwise(position).alias("key_no"),
    )


def taxonomy_from_entries(entries: DataFrame, aliases: DataFrame) -> Taxonomy:
    """Build a classification taxonomy from rows with the `lookup_entries` schema."""
    ordinal = col("entry_no").cast("bigint").alias("ordinal")
    descriptions = entries.filter(col("lookup").isin("level_1", "level_2")).select(
        ordinal,
        when(col("lookup") == "level_1", 1).otherwise(2).alias("label_level"),
        col("entry_key").alias("label_name"),
        col("entry_value").alias("description"),
    )
    edges = entries.filter(col("lookup") == "edge").select(
        ordinal, col("entry_key").alias("parent"), col("entry_value").alias("child")
    )
    return Taxonomy(descriptions, edges, aliases)
