"""Fuzzy matching of misspelled model answers to known labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    upper,
)

from deskloom.functions.expressions import sum_where
from deskloom.operators.joins import broadcast_if_small
from deskloom.sources.scratch import materialize


def nearest_labels(
    answers: DataFrame, labels: DataFrame, max_distance: int
) -> DataFrame:
    """Return the nearest `model_label` within `max_distance` edits of each `answer`, with its `distance`.

    If a label is split into `max_distance + 1` segments, at least one must appear unchanged in a
    matching answer, near its original offset (Li, Deng, Wang and Feng, VLDB 2011). Joining on
    segments finds every match without a cross join.
    """
    segment_indices = explode(sequence(lit(0), lit(max_distance)))
    label_length = col("size")
    segment_index = col("piece_no")

    def segment_offset(index: Column) -> Column:
        return floor(index * label_length / (max_distance + 1)).cast("int")

    start = segment_offset(segment_index)
    width = segment_offset(segment_index + 1) - segment_offset(segment_index)
    label_segments = (
        labels.select("model_label", length("model_label").alias("size"))
        .withColumn("piece_no", segment_indices)
        .withColumn("piece", substr("model_label", start + 1, width))
    )
    answer_length = length("answer")
    # At least one unchanged segment has at most `piece_no` edits before it and the rest after it.
    is_valid_shift = (
        F.abs(answer_length - label_length - col("shift"))
        <= max_distance - segment_index
    )
    answer_segments = (
        answers.withColumn(
            "size",
            explode(
                sequence(answer_length - max_distance, answer_length + max_distance)
            ),
        )
        .withColumn("piece_no", segment_indices)
        .withColumn("shift", explode(sequence(-segment_index, segment_index)))
        .filter(is_valid_shift & (label_length >= 0))
        .withColumn("piece", substr("answer", start + col("shift") + 1, width))
    )
    return (
        answer_segments.join(
            broadcast_if_small(label_segments), ["size", "piece_no", "piece"]
        )
        .withColumn("distance", levenshtein("answer", "model_label"))
        .filter(col("distance") <= max_distance)
        .groupBy("answer")
        .agg(F.min(struct("distance", "model_label")).alias("nearest"))
        .select("answer", "nearest.*")
    )


def suggest_aliases(
    predictions: DataFrame, aliases: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Suggest the nearest alias for each unmapped answer and count the rows it would correct."""
    known_labels = aliases.select(col("model_label").alias("level_2"))
    unmapped_counts = materialize(
        predictions.filter(col("level_2").isNotNull())
        .join(broadcast_if_small(known_labels), "level_2", "left_anti")
        .groupBy("level_2", "gt_category_2")
        .count()
        .withColumn("answer", upper("level_2"))
    )
    nearest = nearest_labels(
        unmapped_counts.select("answer").distinct(), aliases, max_distance
    )
    would_match = col("gt_category_2") == col("canonical_label")
    suggestion_cols = ["model_label", "canonical_label", "distance"]
    return (
        unmapped_counts.join(nearest.join(aliases, "model_label"), "answer", "left")
        .groupBy("level_2", *suggestion_cols)
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(would_match, "count").alias("would_match"),
        )
        .select(
            col("level_2").alias("answer"), "row_count", *suggestion_cols, "would_match"
        )
    )
