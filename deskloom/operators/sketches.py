"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    to_json,
    when,
)

from deskloom.functions.expressions import total
from deskloom.operators.calls import deduplicate_calls
from deskloom.operators.evaluation import PAIR_COLUMNS, with_match_flag

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
TICKET_SKETCH_COLUMNS = ("tickets", "wrong_tickets")


def call_quantiles(calls: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p95 and p99 duration and token usage of successful calls, per model and stage."""
    metrics = ["duration", "total_tokens"]
    successful_calls = calls.filter(col("error_code").isNull())
    quantiles = percentile_approx(
        "value", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        deduplicate_calls(successful_calls, "model", "stage", *metrics)
        .unpivot(["model", "stage"], metrics, "metric", "value")
        .filter(col("value") >= 0)
        .groupBy("model", "stage", "metric")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def build_ticket_sketches(
    predictions: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Build HyperLogLog sketches of all tickets and misclassified tickets, per file and human label.

    At 14 bits of precision, a sketch is at most 16 KiB and has a standard error of 0.8%.
    """
    misclassified_id = when(~col("is_match"), col("ticket_id"))
    return (
        with_match_flag(predictions)
        .filter(col("ticket_id").isNotNull() & col("gt_category_2").isNotNull())
        .groupBy("source_file", "gt_category_2")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("ticket_id", precision_bits).alias("tickets"),
            hll_sketch_agg(misclassified_id, precision_bits).alias("wrong_tickets"),
        )
    )


def merge_ticket_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ticket counts per label, plus a grand total row with a null label."""
    agg_exprs = [
        total("row_count").alias("row_count"),
        *(hll_union_agg(name, True).alias(name) for name in TICKET_SKETCH_COLUMNS),
    ]
    per_label = sketches.groupBy("gt_category_2").agg(*agg_exprs)
    with_total = per_label.unionByName(
        per_label.agg(*agg_exprs), allowMissingColumns=True
    )
    return with_total.withColumns(
        {name: hll_sketch_estimate(name) for name in TICKET_SKETCH_COLUMNS}
    )


def frequent_confusions(
    predictions: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find confusion pairs with at least `min_share` of all errors, in one pass with bounded memory.

    Counts are accurate to within `max_error` times the total error count, regardless of input order.
    Pairs up to `2 * max_error` below `min_share` may also be returned.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    # A frequent-items sketch with m counters has an error bound of 3.5 / m times the input size.
    num_counters = math.ceil(4 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    sketch = expr(f"approx_top_k(pair, {top_k}, {max(num_counters, top_k)})")
    return (
        with_match_flag(predictions)
        .filter(col("gt_category_2") != col("prediction"))
        .select(to_json(struct(*PAIR_COLUMNS)).alias("pair"))
        .agg(sketch.alias("heavy"), count("*").alias("total_errors"))
        .select(inline("heavy"), "total_errors")
        .filter(col("count") >= col("total_errors") * (min_share - max_error))
        .withColumn(
            "pair", from_json("item", "gt_category_2 string, prediction string")
        )
        .select("pair.*", col("count").alias("estimated_rows"), "total_errors")
    )
