"""Confidence calibration, and thresholds for accepting predictions without review."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    posexplode,
    struct,
    when,
)

from deskloom.functions.answers import confidence_band, valid_confidence
from deskloom.operators.evaluation import (
    CONFIDENCE_COLUMNS,
    PAIR_COLUMNS,
    with_match_flag,
)
from deskloom.operators.metrics import accuracy_measures
from deskloom.operators.ordering import with_running_totals


def accuracy_by_band(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per prompt, level and confidence band. Band 0 holds missing and invalid values."""
    per_level = with_match_flag(predictions).select(
        "prompt_name",
        "is_match",
        posexplode(array(*CONFIDENCE_COLUMNS)).alias("place", "confidence"),
    )
    return per_level.groupBy(
        "prompt_name",
        (col("place") + 1).alias("label_level"),
        coalesce(confidence_band("confidence"), lit(0)).alias("band"),
    ).agg(
        *accuracy_measures(),
        avg(valid_confidence("confidence")).alias("mean_confidence"),
    )


def _cumulative_counts_by_threshold(df: DataFrame, group_key: str) -> DataFrame:
    """Count the rows and matches at or above each distinct confidence, per group.

    Rows without a valid confidence sort last, with a null `threshold`.
    """
    counts = df.groupBy(
        group_key, valid_confidence("level_2_confidence").alias("threshold")
    ).agg(count("*").alias("step_rows"), count_if("is_match").alias("step_matches"))
    sum_columns = {"accepted": "step_rows", "matches": "step_matches"}
    return with_running_totals(
        counts, sum_columns, [desc_nulls_last("threshold")], [group_key]
    )


def coverage_accuracy_curve(predictions: DataFrame) -> DataFrame:
    """Compute the coverage and accuracy of auto-accepted predictions per prompt and threshold."""
    labelled = with_match_flag(predictions).filter(col("gt_category_2").isNotNull())
    curve = _cumulative_counts_by_threshold(labelled, "prompt_name")
    prompt_totals = curve.groupBy("prompt_name").agg(
        F.sum("step_rows").alias("prompt_rows")
    )
    return (
        curve.filter(col("threshold").isNotNull())
        .join(prompt_totals, "prompt_name")
        .select(
            "prompt_name",
            "threshold",
            "accepted",
            "matches",
            (col("matches") / col("accepted")).alias("accuracy"),
            (col("accepted") / col("prompt_rows")).alias("coverage"),
        )
    )


def auto_accept_thresholds(
    predictions: DataFrame, min_precision: float = 0.9, min_rows: int = 20
) -> DataFrame:
    """Find the lowest confidence threshold per predicted label that meets `min_precision` and `min_rows`."""
    scored = with_match_flag(predictions).na.drop(subset=PAIR_COLUMNS)
    curve = _cumulative_counts_by_threshold(
        scored.filter(valid_confidence("level_2_confidence").isNotNull()), "prediction"
    )
    # Use decimal arithmetic so that a label with exactly the required precision qualifies.
    required_matches = col("accepted") * lit(Decimal(str(min_precision)))
    qualifies = (col("accepted") >= min_rows) & (col("matches") >= required_matches)
    lowest_qualifying = F.min(
        when(qualifies, struct("threshold", "accepted", "matches"))
    )
    return curve.groupBy("prediction").agg(
        F.sum("step_rows").alias("row_count"),
        lowest_qualifying["threshold"].alias("threshold"),
        coalesce(lowest_qualifying["accepted"], lit(0)).alias("accepted"),
        coalesce(lowest_qualifying["matches"], lit(0)).alias("matches"),
    )
