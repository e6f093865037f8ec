"""Queries for approximate aggregates and statistical estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskloom.operators import estimation, sketches
from deskloom.plans import estimates
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load


def approx_call_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency and token usage per model and stage, for timeouts and budgets."""
    return sketches.call_quantiles(load(spark, data_dir, "model_calls"))


def approx_tickets_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of evaluated and misclassified tickets per label across all runs."""
    predictions = load(spark, data_dir, "predictions")
    return estimates.track_label_coverage(
        predictions, new_scratch_path(spark, "coverage")
    ).rows


def approx_frequent_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confusion pairs that account for at least 1% of all errors, using bounded memory."""
    return sketches.frequent_confusions(load(spark, data_dir, "predictions"))


def bootstrap_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each prompt's accuracy, resampling by ticket."""
    return estimation.bootstrap_accuracy(load(spark, data_dir, "predictions"))


def corrected_label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each result file's true label distribution, correcting for known misclassification rates."""
    return estimation.corrected_label_shares(load(spark, data_dir, "predictions"))
