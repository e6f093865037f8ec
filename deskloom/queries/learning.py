"""Queries that train models on human labels and stored predictions, then score held-out tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskloom.plans import learn
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load


def learn_ticket_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on human labels and return its predictions for held-out tickets."""
    tickets = load(spark, data_dir, "tickets")
    aliases = load(spark, data_dir, "label_aliases")
    return learn.learn_labels(
        tickets, aliases, new_scratch_path(spark, "classifier")
    ).rows


def learn_two_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hierarchical classifier and predict each held-out ticket's parent category, then its label."""
    tickets = load(spark, data_dir, "tickets")
    labels = load(spark, data_dir, "business_labels")
    return learn.learn_two_levels(
        tickets, labels, new_scratch_path(spark, "two-levels")
    ).rows


def learn_confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability of a correct prediction for each held-out confidence score."""
    predictions = load(spark, data_dir, "predictions")
    return learn.learn_calibration(
        predictions, new_scratch_path(spark, "calibration")
    ).rows


def learn_error_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error probability of each held-out prediction to prioritize manual review."""
    predictions = load(spark, data_dir, "predictions")
    return learn.learn_error_risk(
        predictions, new_scratch_path(spark, "error-risk")
    ).rows


def learn_token_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out row's token count from its chat and prompt."""
    predictions = load(spark, data_dir, "predictions")
    return learn.learn_token_cost(
        predictions, new_scratch_path(spark, "token-cost")
    ).rows


def discover_error_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each misclassified summary to find themes the taxonomy separates poorly."""
    predictions = load(spark, data_dir, "predictions")
    return learn.discover_error_topics(
        predictions, new_scratch_path(spark, "topics")
    ).rows
