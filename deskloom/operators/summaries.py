"""Clean stored text and extract customer sentiment and contributing factors from summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    length,
    lower,
)

from deskloom.functions.summaries import (
    HEADINGS,
    NOT_AVAILABLE,
    parse_bullet_items,
    section,
    extract_sentiment,
    summary_field,
)
from deskloom.functions.text import compact_lines, unescape_quotes, quote_escape_depth
from deskloom.operators.columns import drop_incomplete
from deskloom.operators.joins import latest_per_key, repartition_if_small, with_share
from deskloom.operators.ordering import top_n_per_group


def with_compact_text(df: DataFrame) -> DataFrame:
    """Add `compact_text` (line endings normalized, padding removed) and a `removed_chars` count."""
    removed_chars = (length("text") - length("compact_text")).cast("bigint")
    return df.withColumn("compact_text", compact_lines("text")).withColumn(
        "removed_chars", removed_chars
    )


def repair_quotes(
    df: DataFrame, columns: Sequence[str] = ("text", "summary")
) -> DataFrame:
    """Unescape repeatedly doubled quotes in `columns`, recording the depth in `<column>_halvings`."""
    with_depths = df.withColumns(
        {f"{name}_halvings": quote_escape_depth(name) for name in columns}
    )
    return with_depths.withColumns(
        {name: unescape_quotes(name, f"{name}_halvings") for name in columns}
    )


def with_summary_fields(
    df: DataFrame, sections: Sequence[str] = tuple(HEADINGS)
) -> DataFrame:
    """Extract each of the given `sections` of `summary` into its own column."""
    return df.select("*", *(summary_field("summary", name) for name in sections))


def sentiment_by_label(predictions: DataFrame) -> DataFrame:
    """Count tickets per human label and sentiment, using each ticket's latest summary."""
    order_cols = ["run_at", "row_no"]
    sentiments = drop_incomplete(
        predictions.select("ticket_id", "gt_category_2", "summary", *order_cols)
    )
    sentiments = sentiments.withColumn("sentiment", extract_sentiment("summary")).drop(
        "summary"
    )
    counts = (
        latest_per_key(sentiments, ["ticket_id"], order_cols)
        .groupBy("gt_category_2", "sentiment")
        .agg(count("*").alias("tickets"))
    )
    return with_share(counts, "tickets", ["gt_category_2"])


def top_factors(predictions: DataFrame, per_department: int = 5) -> DataFrame:
    """Return each department's top contributing factors from summaries, by distinct ticket count."""
    summaries = repartition_if_small(
        drop_incomplete(predictions.select("gt_department", "ticket_id", "summary"))
    )
    counts = (
        summaries.withColumn(
            "item",
            explode(parse_bullet_items(section("summary", "contributing_factors"))),
        )
        .withColumn("factor", lower("item"))
        .filter(col("factor") != NOT_AVAILABLE)
        .groupBy("gt_department", "factor")
        .agg(count_distinct("ticket_id").alias("tickets"))
    )
    ranked = top_n_per_group(
        counts, per_department, [desc("tickets"), "factor"], ["gt_department"]
    )
    return ranked.select(
        *counts.columns, col("position").cast("int").alias("factor_rank")
    )
