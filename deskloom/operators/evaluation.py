"""Evaluate predictions against ground-truth labels: match flags, label pair counts and accuracy reports.

Every report is built from `pair_counts`, a single aggregation that benefits from map-side combining.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from deskloom.functions.expressions import percent_text, total, sum_where
from deskloom.functions.labels import (
    LABEL_PATCHES,
    pair_label,
    patch_label,
    labels_match,
)
from deskloom.operators.joins import broadcast_if_small, with_share
from deskloom.operators.ordering import top_n_per_group, with_row_number
from deskloom.sources.scratch import materialize
from deskloom.sources.tables import CONFIDENCE_COLUMNS, require_columns

LABEL_COLUMNS = ("gt_category_2", "level_2_category_2")
PAIR_COLUMNS = ["gt_category_2", "prediction"]
TOP_PAIRS = 50


def apply_label_patches(
    predictions: DataFrame, patches: Mapping[str, str] = LABEL_PATCHES
) -> DataFrame:
    """The predictions with `patches` applied to `level_2_category_2` in place."""
    df = require_columns(predictions, LABEL_COLUMNS)
    return df.withColumn(
        "level_2_category_2", patch_label("level_2_category_2", patches)
    )


def with_match_flag(
    predictions: DataFrame, patches: Mapping[str, str] = LABEL_PATCHES
) -> DataFrame:
    """Add `prediction` (the patched label) and `is_match`. A null label counts as a mismatch."""
    return (
        require_columns(predictions, LABEL_COLUMNS)
        .withColumn("prediction", patch_label("level_2_category_2", patches))
        .withColumn("is_match", labels_match(*PAIR_COLUMNS))
    )


def filter_by_verdict(predictions: DataFrame, verdict: str) -> DataFrame:
    """Filter to `match` or `mismatch` rows, based on the stored label without patches."""
    if verdict not in ("match", "mismatch"):
        raise ValueError(f"verdict must be 'match' or 'mismatch', not {verdict!r}")
    is_match = labels_match(*LABEL_COLUMNS)
    df = require_columns(predictions, LABEL_COLUMNS)
    return df.filter(is_match if verdict == "match" else ~is_match)


def pair_counts(
    predictions: DataFrame,
    by: Sequence[str] = (),
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> DataFrame:
    """Return `row_count` and `is_match` per ground-truth label and prediction, including null labels."""
    counts = (
        with_match_flag(predictions, patches)
        .groupBy(*by, *PAIR_COLUMNS)
        .agg(count("*").alias("row_count"))
    )
    return counts.select(
        *by, *PAIR_COLUMNS, labels_match(*PAIR_COLUMNS).alias("is_match"), "row_count"
    )


def pair_frequency_order() -> list[Column]:
    return [desc("row_count"), *map(asc, PAIR_COLUMNS)]


def pair_shares(counts: DataFrame) -> DataFrame:
    """Drop pairs with a null label and add each pair's `percentage` of the matches or mismatches."""
    pairs = counts.na.drop(subset=PAIR_COLUMNS)
    totals_by_match = pairs.groupBy("is_match").agg(
        F.sum("row_count").alias("side_rows")
    )
    percentage = (col("row_count") * 100 / col("side_rows")).alias("percentage")
    return pairs.join(broadcast(totals_by_match), "is_match").select(
        *pairs.columns, percentage
    )


def ranked_pairs(counts: DataFrame) -> DataFrame:
    """Return `pair_shares` with a formatted `pair` and its `pair_rank` among matches or mismatches."""
    ranked = with_row_number(
        counts.na.drop(subset=PAIR_COLUMNS),
        pair_frequency_order(),
        ["is_match"],
        "pair_rank",
    )
    pair = pair_label(*PAIR_COLUMNS).alias("pair")
    return pair_shares(ranked).select(
        *PAIR_COLUMNS, "is_match", pair, "row_count", "percentage", "pair_rank"
    )


def top_confusions(counts: DataFrame, max_pairs: int | None = TOP_PAIRS) -> DataFrame:
    """Return the most frequent mismatched pairs with their `pair_rank`, or all of them if `max_pairs` is None."""
    mismatches = counts.filter(col("gt_category_2") != col("prediction")).select(
        *PAIR_COLUMNS, "row_count"
    )
    if max_pairs is None:
        return with_row_number(mismatches, pair_frequency_order(), name="pair_rank")
    return top_n_per_group(
        mismatches, max_pairs, pair_frequency_order(), name="pair_rank"
    )


def accuracy_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `records`, `matches` and `mismatches`. Pooling sums row counts, so larger files carry more weight."""
    return counts.groupBy(*by).agg(
        total("row_count").alias("records"),
        sum_where("is_match", "row_count").alias("matches"),
        sum_where(~col("is_match"), "row_count").alias("mismatches"),
    )


def accuracy_summary(predictions: DataFrame, by: str = "source_file") -> DataFrame:
    """Return numeric totals and percentages per value of `by`, plus a grand total row where `by` is null."""
    group_totals = materialize(
        accuracy_totals(
            with_match_flag(predictions).withColumn("row_count", lit(1)), [by]
        )
    )
    grand_totals = group_totals.agg(
        *(total(name).alias(name) for name in group_totals.columns[1:])
    )
    count_cols = {"match_percentage": "matches", "mismatch_percentage": "mismatches"}
    percentages = {
        name: try_divide(count_col, "records") * 100
        for name, count_col in count_cols.items()
    }
    return group_totals.unionByName(grand_totals, allowMissingColumns=True).withColumns(
        percentages
    )


def file_reports(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the `match`, `mismatch` and five-line `summary` sections for one file, or per file identified by `by`."""
    summary_lines = {
        "Total Records": col("records").cast("string"),
        "Total Mismatches": col("mismatches").cast("string"),
        "Mismatch Percentage": percent_text("mismatches", "records"),
        "Total Matches": col("matches").cast("string"),
        "Match Percentage": percent_text("matches", "records"),
    }
    summary_cols = {
        item: [value.alias("value_text")] for item, value in summary_lines.items()
    }
    return _build_report(counts, list(by), summary_cols)


def pooled_report(counts: DataFrame) -> DataFrame:
    """Build the `match`, `mismatch` and three-line `summary` sections across all `counts`."""
    summary_lines = {
        "Total Records": ("records", lit(None).cast("string")),
        "Total Mismatches": ("mismatches", percent_text("mismatches", "records")),
        "Total Matches": ("matches", percent_text("matches", "records")),
    }
    summary_cols = {
        item: [col(count_col).alias("row_count"), percent.alias("percent_text")]
        for item, (count_col, percent) in summary_lines.items()
    }
    return _build_report(counts, [], summary_cols)


def _build_report(
    counts: DataFrame, by: list[str], summary_cols: Mapping[str, list[Column]]
) -> DataFrame:
    """Union the pair sections and the summary section into one table. `line_no` orders the summary."""
    section = when(col("is_match"), "match").otherwise("mismatch").alias("section")
    item_counts = (
        counts.na.drop(subset=PAIR_COLUMNS)
        .groupBy(*by, section, pair_label(*PAIR_COLUMNS).alias("item"))
        .agg(F.sum("row_count").alias("row_count"))
    )
    summary_lines = [
        struct(lit(item).alias("item"), *columns, lit(line_no).alias("line_no"))
        for line_no, (item, columns) in enumerate(summary_cols.items(), start=1)
    ]
    totals = accuracy_totals(counts, by).select(
        *by, lit("summary").alias("section"), inline(array(*summary_lines))
    )
    pairs = with_share(item_counts, "row_count", [*by, "section"], "percentage", 100)
    return pairs.unionByName(totals, allowMissingColumns=True)


def build_review_queue(
    predictions: DataFrame,
    confusions: DataFrame,
    row_order: Sequence[str] = ("row_no",),
) -> DataFrame:
    """Return the predictions for each pair in `top_confusions`, ranked by ascending confidence.

    Expects `predictions` from `apply_label_patches`. Adds `pair_rank`, `pair_rows` and `review_rank`.
    Missing confidence columns are treated as null, and `row_order` breaks ties.
    """
    missing_cols = [
        name for name in CONFIDENCE_COLUMNS if name not in predictions.columns
    ]
    df = predictions.withColumns(
        {name: lit(None).cast("double") for name in missing_cols}
    )
    pairs = confusions.withColumnsRenamed(
        {"prediction": "level_2_category_2", "row_count": "pair_rows"}
    )
    misclassified = df.join(broadcast_if_small(pairs), list(LABEL_COLUMNS))
    order = [
        *map(asc_nulls_last, ["level_2_confidence", "level_1_confidence"]),
        *row_order,
    ]
    return with_row_number(misclassified, order, ["pair_rank"], "review_rank")
