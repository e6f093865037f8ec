"""Map predicted labels to the business hierarchy, which differs from the model's taxonomy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, max_by, min_by

from deskloom.functions.labels import label_key, labels_match
from deskloom.operators.columns import move_after
from deskloom.operators.evaluation import LABEL_COLUMNS, with_match_flag
from deskloom.operators.joins import broadcast_if_small
from deskloom.sources.tables import require_columns


def with_parent(
    rows: DataFrame, business_labels: DataFrame, label: str, name: str = "ai_category_1"
) -> DataFrame:
    """Add the parent of `label`, ignoring case and punctuation. Duplicates resolve to the lowest `ordinal`."""
    parents = business_labels.groupBy(label_key("leaf").alias("_leaf")).agg(
        min_by("parent", "ordinal").alias(name)
    )
    return _join_leaf_lookup(rows, label_key(label), parents)


def with_ancestor(
    rows: DataFrame, business_labels: DataFrame, label: str, name: str = "ai_category_1"
) -> DataFrame:
    """Add the lowercased root ancestor of `label`, ignoring case only. Duplicates resolve to the highest `ordinal`."""
    ancestors = business_labels.groupBy(lower("leaf").alias("_leaf")).agg(
        max_by(lower("parent"), "ordinal").alias(name)
    )
    return _join_leaf_lookup(rows, lower(label), ancestors)


def _join_leaf_lookup(
    rows: DataFrame, join_key: Column, lookup: DataFrame
) -> DataFrame:
    return rows.join(broadcast_if_small(lookup), join_key == col("_leaf"), "left").drop(
        "_leaf"
    )


def enrich(
    predictions: DataFrame, business_labels: DataFrame, use_ancestors: bool = False
) -> DataFrame:
    """Insert `ai_category_1` and `ai_category_2` after the stored prediction column, and append `match`."""
    prediction_col = "level_2_category_2"
    rows = require_columns(predictions, LABEL_COLUMNS).drop(
        "ai_category_1", "ai_category_2", "match"
    )
    add_category = with_ancestor if use_ancestors else with_parent
    enriched = add_category(rows, business_labels, prediction_col).withColumns(
        {
            "ai_category_2": col(prediction_col),
            "match": labels_match("gt_category_2", prediction_col),
        }
    )
    return move_after(enriched, prediction_col, ["ai_category_1", "ai_category_2"])


def parent_confusions(predictions: DataFrame, business_labels: DataFrame) -> DataFrame:
    """Count rows per ground-truth and predicted parent, to separate within-parent from cross-parent errors."""
    label_counts = (
        with_match_flag(predictions)
        .groupBy("gt_category_1", "prediction")
        .agg(count("*").alias("rows"), count_if("is_match").alias("matches"))
    )
    # Each ground-truth parent has at most one row per business parent, so window partitions stay small.
    parent_total = F.sum("row_count").over(Window.partitionBy("gt_category_1"))
    return (
        with_parent(label_counts, business_labels, "prediction")
        .groupBy("gt_category_1", "ai_category_1")
        .agg(F.sum("rows").alias("row_count"), F.sum("matches").alias("label_matches"))
        .withColumn("share", col("row_count") / parent_total)
        .withColumn("same_parent", labels_match("gt_category_1", "ai_category_1"))
    )
