"""Accuracy metrics by label, run, prompt, department and chat length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from deskloom.functions.expressions import most_frequent, total, sum_where
from deskloom.functions.labels import labels_match
from deskloom.operators.evaluation import PAIR_COLUMNS, with_match_flag, pair_counts
from deskloom.operators.joins import latest_per_key
from deskloom.operators.ordering import with_row_number
from deskloom.operators.tickets import review_verdicts

ROLLUP_LEVELS = ("gt_department", "gt_category_1", "gt_category_2")


def accuracy_measures() -> list[Column]:
    """Return the `row_count`, `matches` and `accuracy` aggregates for rows with an `is_match` flag."""
    row_count = count("*")
    matches = count_if("is_match")
    return [
        row_count.alias("row_count"),
        matches.alias("matches"),
        (matches / row_count).alias("accuracy"),
    ]


def accuracy_rollup(predictions: DataFrame) -> DataFrame:
    """Compute accuracy overall (`depth` 0), per department, per parent category and per label."""
    label_metrics = (
        with_match_flag(predictions).groupBy(*ROLLUP_LEVELS).agg(*accuracy_measures())
    )
    rollup_totals = label_metrics.rollup(*ROLLUP_LEVELS).agg(
        (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("row_count").alias("row_count"),
        F.sum("matches").alias("matches"),
    )
    accuracy = (col("matches") / col("row_count")).alias("accuracy")
    return rollup_totals.select(
        "depth", *ROLLUP_LEVELS, "row_count", "matches", accuracy
    )


def accuracy_by_length(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and token cost per prompt, with chat lengths bucketed by powers of two."""
    text_length = length("text")
    power_of_two = F.pow(lit(2), length(F.bin(text_length)) - 1)
    min_chars = when(text_length > 0, power_of_two).otherwise(0).cast("bigint")
    return (
        with_match_flag(predictions)
        .groupBy("prompt_name", min_chars.alias("min_chars"))
        .agg(*accuracy_measures(), avg("token_count").alias("mean_tokens"))
    )


def _aggregate_per_label(
    counts: DataFrame, by: list[str], *measures: Column
) -> DataFrame:
    """Aggregate `support`, `predicted` and `correct` per `label_name`, counting each pair toward both labels."""
    is_truth = col("is_truth")
    label = when(is_truth, col("gt_category_2")).otherwise(col("prediction"))
    return (
        counts.withColumn("is_truth", explode(lit([True, False])))
        .groupBy(*by, label.alias("label_name"))
        .agg(
            sum_where(is_truth, "row_count").alias("support"),
            sum_where(~is_truth, "row_count").alias("predicted"),
            sum_where(is_truth & labels_match(*PAIR_COLUMNS), "row_count").alias(
                "correct"
            ),
            *measures,
        )
    )


def precision_recall(predictions: DataFrame) -> DataFrame:
    """Compute each label's precision, recall, F1 and most frequent misclassification."""
    incorrect_prediction = when(col("is_truth") & ~col("is_match"), col("prediction"))
    mistaken_for = most_frequent(incorrect_prediction, "row_count").alias(
        "mistaken_for"
    )
    label_metrics = _aggregate_per_label(pair_counts(predictions), [], mistaken_for)
    return label_metrics.filter(col("label_name").isNotNull()).select(
        "label_name",
        "support",
        "predicted",
        "correct",
        try_divide("correct", "predicted").alias("precision"),
        try_divide("correct", "support").alias("recall"),
        (2 * col("correct") / (col("support") + col("predicted"))).alias("f1"),
        "mistaken_for",
    )


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Rank result files by accuracy, with macro recall, Cohen's kappa and tokens per match."""
    counts = (
        with_match_flag(predictions)
        .groupBy("source_file", *PAIR_COLUMNS)
        .agg(count("*").alias("row_count"), total("token_count").alias("tokens"))
    )
    label_metrics = _aggregate_per_label(
        counts, ["source_file"], sum_where("is_truth", "tokens").alias("tokens")
    )
    has_label = col("label_name").isNotNull()
    row_count = F.sum("support")
    matches = F.sum("correct")
    # Cast to double because the square of a row count can overflow a bigint.
    marginal_product_sum = sum_where(
        has_label, col("support").cast("double") * col("predicted")
    )
    expected_agreement = marginal_product_sum / (row_count.cast("double") * row_count)
    file_metrics = label_metrics.groupBy("source_file").agg(
        row_count.alias("row_count"),
        matches.alias("matches"),
        (matches / row_count).alias("accuracy"),
        avg(when(has_label, try_divide("correct", "support"))).alias("macro_recall"),
        try_divide(
            matches / row_count - expected_agreement, 1 - expected_agreement
        ).alias("kappa"),
        try_divide(F.sum("tokens"), matches).alias("tokens_per_match"),
    )
    numbered = with_row_number(file_metrics, [desc("accuracy"), "source_file"])
    ranks = numbered.groupBy("accuracy").agg(F.min("position").alias("accuracy_rank"))
    return numbered.join(ranks, "accuracy").select(
        *file_metrics.columns, "accuracy_rank"
    )


def weighted_accuracy(predictions: DataFrame, population: DataFrame) -> DataFrame:
    """Compute each file's accuracy, weighting labels by their row counts in `population`.

    A stratified sample overrepresents rare labels; reweighting estimates accuracy on real traffic.
    """
    weights = population.groupBy("gt_category_2").agg(count("*").alias("weight"))
    total_weight = weights.select(F.sum("weight")).scalar()
    return (
        with_match_flag(predictions)
        .groupBy("source_file", "gt_category_2")
        .agg(*accuracy_measures())
        .join(weights, "gt_category_2", "left")
        .groupBy("source_file")
        .agg(
            (F.sum("matches") / F.sum("row_count")).alias("sample_accuracy"),
            count("weight").alias("covered_labels"),
            (F.sum(col("accuracy") * col("weight")) / F.sum("weight")).alias(
                "weighted_accuracy"
            ),
            total("weight").alias("covered_weight"),
        )
        .withColumn("covered_share", try_divide("covered_weight", total_weight))
        .drop("covered_weight")
    )


def accuracy_without_flagged(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each file's accuracy with and without tickets whose ground-truth label was flagged as incorrect."""
    flagged_tickets = review_verdicts(reviews).filter("flagged")
    is_unflagged = col("flagged").isNull()
    trusted_accuracy = try_divide(
        sum_where(is_unflagged, "matches"), sum_where(is_unflagged, "row_count")
    )
    return (
        with_match_flag(predictions)
        .groupBy("source_file", "ticket_id")
        .agg(*accuracy_measures())
        .join(flagged_tickets, "ticket_id", "left")
        .groupBy("source_file")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_where("flagged", "row_count").alias("flagged_rows"),
            (F.sum("matches") / F.sum("row_count")).alias("accuracy"),
            trusted_accuracy.alias("trusted_accuracy"),
        )
    )


def compare_prompts(predictions: DataFrame) -> DataFrame:
    """Compute the contingency table and McNemar's statistic for each pair of prompts on their shared tickets.

    Tickets with the same pattern of correctness and agreement are aggregated first, so prompts
    are paired once per pattern rather than once per ticket.
    """
    answers = with_match_flag(predictions).filter(col("ticket_id").isNotNull())
    latest_answers = latest_per_key(
        answers.select(
            "ticket_id", "prompt_name", "run_at", "row_no", "prediction", "is_match"
        ),
        ["ticket_id", "prompt_name"],
        ["run_at", "row_no"],
    )
    sorted_answers = sort_array(
        collect_list(struct("prompt_name", "is_match", "prediction"))
    )

    def encode_prediction(answer: Column) -> Column:
        first_position = array_position(col("answers.prediction"), answer["prediction"])
        return answer.withField("prediction", first_position)

    patterns = (
        latest_answers.groupBy("ticket_id")
        .agg(sorted_answers.alias("answers"))
        .select(transform("answers", encode_prediction).alias("pattern"))
        .groupBy("pattern")
        .agg(count("*").alias("alike"))
    )
    remaining_answers = F.slice("pattern", col("place") + 2, size("pattern"))
    pairs = patterns.select("*", posexplode("pattern").alias("place", "a")).select(
        "alike", "a", explode(remaining_answers).alias("b")
    )
    a_correct = col("a.is_match")
    b_correct = col("b.is_match")
    only_a, only_b = col("only_a"), col("only_b")
    return (
        pairs.groupBy(
            col("a.prompt_name").alias("prompt_a"),
            col("b.prompt_name").alias("prompt_b"),
        )
        .agg(
            F.sum("alike").alias("tickets"),
            sum_where(a_correct & b_correct, "alike").alias("both_right"),
            sum_where(a_correct & ~b_correct, "alike").alias("only_a"),
            sum_where(~a_correct & b_correct, "alike").alias("only_b"),
            sum_where(~a_correct & ~b_correct, "alike").alias("both_wrong"),
            sum_where(labels_match("a.prediction", "b.prediction"), "alike").alias(
                "same_prediction"
            ),
        )
        .withColumn("mcnemar", try_divide(F.pow(only_a - only_b, 2), only_a + only_b))
    )
