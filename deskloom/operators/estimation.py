"""Statistical estimates of accuracy confidence intervals and the true label distribution."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    percentile,
    pmod,
    sequence,
)

from deskloom.operators.evaluation import PAIR_COLUMNS, with_match_flag, pair_counts
from deskloom.operators.joins import with_share
from deskloom.sources.scratch import materialize, stage

RESAMPLES_PER_TASK = 250
# Maximum number of confusion matrix cells per task. Each cell takes a few tens of bytes.
MAX_CELLS_IN_MEMORY = 1_000_000
LABELS_PER_LIST = 1_000


def bootstrap_accuracy(
    predictions: DataFrame,
    num_resamples: int = 2000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Compute each prompt's accuracy with a percentile bootstrap interval, resampling by ticket.

    Tickets with the same row and match counts are interchangeable. Each resample is therefore one
    multinomial draw over those few ticket groups, and its cost is independent of the ticket count.
    """
    ticket_groups = materialize(
        with_match_flag(predictions)
        .where(col("ticket_id").isNotNull())
        .groupBy("prompt_name", "ticket_id")
        .agg(count("*").alias("rows"), count_if("is_match").alias("matches"))
        .groupBy("prompt_name", "rows", "matches")
        .agg(count("*").alias("tickets"))
    )

    def resample(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        prompt, block = key
        group = group.sort_values(["rows", "matches"])
        ticket_counts = group["tickets"].to_numpy()
        rng = np.random.default_rng(
            [seed, int(block), zlib.crc32(str(prompt).encode())]
        )
        samples = (
            rng.multinomial(ticket_counts.sum(), ticket_counts / ticket_counts.sum())
            for _ in range(
                min(RESAMPLES_PER_TASK, num_resamples - block * RESAMPLES_PER_TASK)
            )
        )
        match_counts = group["matches"].to_numpy()
        row_counts = group["rows"].to_numpy()
        accuracies = [
            sample @ match_counts / (sample @ row_counts) for sample in samples
        ]
        return pd.DataFrame({"prompt_name": prompt, "resampled": accuracies})

    blocks = sequence(lit(0), lit(math.ceil(num_resamples / RESAMPLES_PER_TASK) - 1))
    tail_probability = (1 - confidence_level) / 2
    intervals = (
        ticket_groups.withColumn("block", explode(blocks))
        .groupBy("prompt_name", "block")
        .applyInPandas(resample, "prompt_name string, resampled double")
        .groupBy("prompt_name")
        .agg(
            percentile("resampled", tail_probability).alias("lower_bound"),
            percentile("resampled", 1 - tail_probability).alias("upper_bound"),
        )
    )
    row_count = F.sum(col("rows") * col("tickets"))
    point_estimates = ticket_groups.groupBy("prompt_name").agg(
        F.sum("tickets").alias("tickets"),
        row_count.alias("row_count"),
        (F.sum(col("matches") * col("tickets")) / row_count).alias("accuracy"),
    )
    return point_estimates.join(intervals, "prompt_name")


def corrected_label_shares(
    predictions: DataFrame, iterations: int = 20, max_cells: int = MAX_CELLS_IN_MEMORY
) -> DataFrame:
    """Estimate the `share` of each ground-truth label per file from that file's predictions alone.

    Uses expectation maximization with confusion rates pooled across all files (Saerens, Latinne and
    Decaestecker, 2002). Files are independent, so each file's counts are processed in memory if the
    confusion matrix has at most `max_cells` cells. Larger matrices fall back to iterative joins.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    counts = materialize(
        pair_counts(predictions, ["source_file"]).na.drop(subset=PAIR_COLUMNS)
    )
    pooled_counts = counts.groupBy(
        col("gt_category_2").alias("label_name"), "prediction"
    ).agg(F.sum("row_count").alias("pooled"))
    rates = materialize(
        with_share(pooled_counts, "pooled", ["label_name"], "rate").drop("pooled")
    )
    observed_counts = counts.groupBy("source_file", "prediction").agg(
        F.sum("row_count").alias("rows")
    )
    cells = observed_counts.join(rates, "prediction")
    cell_count = rates.count()
    run_em = _iterate_in_memory if cell_count <= max_cells else _iterate_by_joins
    shares = run_em(cells, iterations)
    grid = _label_grid(
        counts.select("source_file"), rates.select("label_name"), cell_count
    )
    return grid.join(shares, ["source_file", "label_name"], "left").na.fill(
        {"share": 0.0}
    )


def _label_grid(files: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    """Return one row per file and label, hashing labels into buckets to limit array sizes."""
    num_buckets = max(math.ceil(max_labels / LABELS_PER_LIST), 1)
    label_buckets = labels.groupBy(
        pmod(F.hash("label_name"), lit(num_buckets)).alias("list_no")
    ).agg(collect_set("label_name").alias("labels"))
    return (
        files.distinct()
        .withColumn("list_no", explode(sequence(lit(0), lit(num_buckets - 1))))
        .join(label_buckets, "list_no")
        .select("source_file", explode("labels").alias("label_name"))
    )


def _iterate_in_memory(cells: DataFrame, iterations: int) -> DataFrame:
    def estimate_shares(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        label_ids, label_names = pd.factorize(group["label_name"])
        pred_ids, _ = pd.factorize(group["prediction"])
        rates = group["rate"].to_numpy()
        row_counts = group["rows"].to_numpy()
        shares = np.ones(len(label_names))
        for _ in range(iterations):
            weights = shares[label_ids] * rates
            expected_counts = np.bincount(
                label_ids,
                row_counts * weights / np.bincount(pred_ids, weights)[pred_ids],
            )
            shares = expected_counts / expected_counts.sum()
        return pd.DataFrame(
            {"source_file": key[0], "label_name": label_names, "share": shares}
        )

    schema = "source_file string, label_name string, share double"
    return cells.groupBy("source_file").applyInPandas(estimate_shares, schema)


def _iterate_by_joins(cells: DataFrame, iterations: int) -> DataFrame:
    """Run expectation maximization using distributed joins.

    Only the ratios between a file's shares matter, so they are normalized once, at the end.
    """
    join_keys = ["source_file", "label_name"]
    cells = materialize(cells)
    expected_counts = (
        cells.select(*join_keys).distinct().withColumn("assigned", lit(1.0))
    )
    for _ in range(iterations):
        weights = cells.join(expected_counts, join_keys).withColumn(
            "claim", col("assigned") * col("rate")
        )
        posteriors = with_share(
            weights, "claim", ["source_file", "prediction"], "portion"
        )
        weighted_count = F.sum(col("portion") * col("rows"))
        expected_counts = stage(
            posteriors.groupBy(*join_keys).agg(weighted_count.alias("assigned"))
        )
    return with_share(expected_counts, "assigned", ["source_file"]).drop("assigned")
