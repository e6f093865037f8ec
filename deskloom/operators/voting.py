"""Ensemble voting over predictions from multiple runs for the same ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, max_by, struct, when

from deskloom.functions.answers import valid_confidence
from deskloom.functions.expressions import most_frequent
from deskloom.functions.labels import patch_label
from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.tickets import latest_ticket_rows, review_verdicts
from deskloom.sources.scratch import materialize

# Row count threshold for broadcasting the file weights in each iteration.
MAX_BROADCAST_WEIGHTS = 200_000


def _valid_predictions(predictions: DataFrame) -> DataFrame:
    with_label = predictions.withColumn("label_name", patch_label("level_2_category_2"))
    return with_label.filter(
        col("ticket_id").isNotNull() & col("level_2_category_2").isNotNull()
    )


def cast_votes(predictions: DataFrame) -> DataFrame:
    """Return the latest predicted `label_name` for each result file and ticket."""
    return (
        _valid_predictions(predictions)
        .groupBy("ticket_id", "source_file")
        .agg(max_by("label_name", "row_no").alias("label_name"))
    )


def majority_vote(votes: DataFrame) -> DataFrame:
    """Return the label with the most votes for each ticket, with vote counts and a tie flag."""
    top_label = most_frequent("label_name", "count")
    last_top_label = F.max(struct("count", "label_name"))["label_name"]
    vote_counts = votes.groupBy("ticket_id", "label_name").count()
    return vote_counts.groupBy("ticket_id").agg(
        top_label.alias("voted_label"),
        F.sum("count").alias("votes"),
        F.max("count").alias("winning_votes"),
        count("*").alias("distinct_labels"),
        (top_label != last_top_label).alias("tied"),
    )


def file_weights(votes: DataFrame, iterations: int = 10) -> DataFrame:
    """Weight each file by its agreement with the weighted consensus, without using human labels.

    Weights start at 1. Each iteration sets a file's `weight` to the mean `belief` of its votes, over
    tickets with at least two votes. Votes are pre-aggregated by ticket and label before the shuffle
    and the beliefs are joined back, so a hot key (a ticket in every file) is spread across tasks.
    """
    initial_weights = materialize(
        votes.select("source_file").distinct().withColumn("weight", lit(1.0))
    )
    should_broadcast = initial_weights.count() <= MAX_BROADCAST_WEIGHTS
    multi_vote_tickets = broadcast_if_small(
        votes.groupBy("ticket_id").count().filter(col("count") > 1)
    )
    overlapping_votes = materialize(
        votes.join(multi_vote_tickets, "ticket_id", "left_semi")
    )
    weights = initial_weights
    for _ in range(iterations):
        label_beliefs = materialize(
            beliefs(
                overlapping_votes, broadcast(weights) if should_broadcast else weights
            )
        )
        scored_votes = overlapping_votes.join(
            label_beliefs, ["ticket_id", "label_name"]
        )
        weights = materialize(
            scored_votes.groupBy("source_file").agg(avg("belief").alias("weight"))
        )
    return weights.unionByName(
        initial_weights.join(weights, "source_file", "left_anti")
    )


def beliefs(votes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the vote count (`votes`) and weighted vote share (`belief`) per ticket and label."""
    label_totals = (
        votes.join(weights, "source_file")
        .groupBy("ticket_id", "label_name")
        .agg(count("*").alias("votes"), F.sum("weight").alias("weight"))
    )
    belief = col("weight") / F.sum("weight").over(Window.partitionBy("ticket_id"))
    return label_totals.select(
        "ticket_id", "label_name", "votes", belief.alias("belief")
    )


def suspect_human_labels(
    predictions: DataFrame,
    tickets: DataFrame,
    reviews: DataFrame,
    confidence_threshold: float = 80,
    min_files: int = 2,
) -> DataFrame:
    """Find tickets where all runs agree against the human label, at least `min_files` confidently."""
    is_confident = valid_confidence("level_2_confidence") > confidence_threshold
    unanimous = (
        _valid_predictions(predictions)
        .select(
            "ticket_id",
            "label_name",
            when(is_confident, col("source_file")).alias("backer"),
        )
        .distinct()
        .groupBy("ticket_id")
        .agg(
            F.min("label_name").alias("model_label"),
            F.max("label_name").alias("last_label"),
            count("backer").alias("confident_files"),
        )
        .filter(col("model_label") == col("last_label"))
        .filter(col("confident_files") >= min_files)
    )
    human_labels = latest_ticket_rows(tickets, "new_category_2").withColumnRenamed(
        "new_category_2", "human_label"
    )
    is_flagged = col("flagged")
    status = (
        when(is_flagged, "flagged")
        .when(~is_flagged, "confirmed")
        .otherwise("unreviewed")
    )
    return (
        unanimous.join(human_labels, "ticket_id")
        .filter(col("human_label") != col("model_label"))
        .join(review_verdicts(reviews), "ticket_id", "left")
        .withColumn("review_status", status)
        .select(
            "ticket_id",
            "human_label",
            "model_label",
            "confident_files",
            "review_status",
        )
    )
