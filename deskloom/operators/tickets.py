"""Eligibility checks and metrics for the ticket export and its human labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    date_from_unix_date,
    lit,
    try_divide,
    unix_seconds,
    when,
)

from deskloom.functions.expressions import most_frequent, total, sum_where
from deskloom.functions.names import column_refs, quoted
from deskloom.functions.times import epoch_day
from deskloom.operators.columns import drop_incomplete
from deskloom.operators.joins import broadcast_if_small, latest_per_key, with_membership
from deskloom.sources.scratch import materialize

# Maps the export's corrected label columns to their ground truth column names.
GROUND_TRUTH_RENAMES = {
    "new_category_1": "gt_category_1",
    "new_department": "gt_department",
    "new_category_2": "gt_category_2",
}


def _alias_targets(aliases: DataFrame) -> DataFrame:
    return aliases.select(col("canonical_label").alias("new_category_2"))


def eligible(tickets: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return complete rows whose label is an alias target, meaning the model can predict it."""
    targets = broadcast_if_small(_alias_targets(aliases))
    eligible_tickets = drop_incomplete(tickets).join(
        targets, "new_category_2", "left_semi"
    )
    return eligible_tickets.select(*column_refs(tickets))


def screen(tickets: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `missing_columns` and a `status`: `incomplete`, `unmapped_label` or `eligible`."""
    null_col_names = [
        when(col(quoted(name)).isNull(), name) for name in tickets.columns
    ]
    status = (
        when(col("missing_columns") != "", "incomplete")
        .when(~col("_mapped"), "unmapped_label")
        .otherwise("eligible")
    )
    return (
        with_membership(tickets, _alias_targets(aliases), "_mapped")
        .withColumn("missing_columns", concat_ws(",", *null_col_names))
        .withColumn("status", status)
        .drop("_mapped")
    )


def as_ground_truth(tickets: DataFrame) -> DataFrame:
    """Select the columns needed for classification and rename the corrected labels to `gt_*`."""
    selected = tickets.select("row_no", "ticket_id", *GROUND_TRUTH_RENAMES, "text")
    return selected.withColumnsRenamed(GROUND_TRUTH_RENAMES)


def latest_ticket_rows(tickets: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each ticket's latest row, dropping rows with a null `ticket_id`."""
    valid_tickets = tickets.filter(col("ticket_id").isNotNull()).select(
        "ticket_id", "row_no", *columns
    )
    return latest_per_key(valid_tickets, ["ticket_id"], ["row_no"])


def filter_unflagged(reviews: DataFrame) -> DataFrame:
    """Return reviews that don't flag the human label. Any non-null `wrong_gt`, even `0`, is a flag."""
    return reviews.filter(col("wrong_gt").isNull())


def review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return one row per reviewed ticket, `flagged` if any review marked its human label as wrong."""
    return (
        reviews.filter(col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(bool_or(col("wrong_gt").isNotNull()).alias("flagged"))
    )


def relabel_agreement(tickets: DataFrame) -> DataFrame:
    """Compute agreement with the original label per corrected label, plus a null-label total row."""
    old_label = col("old_category_2")
    new_label = col("new_category_2")
    pair_counts = materialize(
        tickets.filter(old_label.isNotNull() & new_label.isNotNull())
        .groupBy(new_label, when(old_label != new_label, old_label).alias("replaced"))
        .agg(count("*").alias("rows"))
    )
    agg_exprs = [
        total("rows").alias("row_count"),
        sum_where(col("replaced").isNull(), "rows").alias("agreed"),
        most_frequent("replaced", "rows").alias("top_old_label"),
    ]
    overall = (
        pair_counts.groupBy("replaced").agg(F.sum("rows").alias("rows")).agg(*agg_exprs)
    )
    with_total = (
        pair_counts.groupBy(new_label)
        .agg(*agg_exprs)
        .unionByName(overall, allowMissingColumns=True)
    )
    agreement = try_divide("agreed", "row_count").alias("agreement")
    return with_total.select(
        new_label, "row_count", "agreed", agreement, "top_old_label"
    )


def flag_volume_spikes(
    tickets: DataFrame, min_tickets: int = 10, factor: float = 3, baseline_days: int = 7
) -> DataFrame:
    """Count tickets per label and UTC day, flagging spikes relative to the trailing average.

    The first `baseline_days` days of the export are never flagged because their baseline is incomplete.
    """
    with_day = tickets.withColumn("day", epoch_day(unix_seconds("created_at")))
    daily_counts = materialize(
        drop_incomplete(latest_ticket_rows(with_day, "day", "new_category_2"))
        .groupBy("new_category_2", "day")
        .agg(count("*").alias("tickets"))
    )
    label_window = Window.partitionBy("new_category_2").orderBy("day")
    trailing_sum = coalesce(
        F.sum("tickets").over(label_window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    is_spike = (
        (col("tickets") >= min_tickets)
        & (col("tickets") * baseline_days >= col("earlier") * factor)
        & (col("day") >= daily_counts.select(F.min("day")).scalar() + baseline_days)
    )
    return daily_counts.withColumn("earlier", trailing_sum).select(
        "new_category_2",
        date_from_unix_date("day").alias("ticket_day"),
        "tickets",
        (col("earlier") / baseline_days).alias("baseline"),
        is_spike.alias("is_spike"),
    )
