"""Accuracy breakdowns by label, run, prompt, business area, chat length and confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskloom.operators import confidence, hierarchy, metrics, tickets
from deskloom.queries import sql_parts as sql
from deskloom.sources.tables import load


def accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy overall, per department, per parent category and per label, in one table."""
    return metrics.accuracy_rollup(load(spark, data_dir, "predictions"))


ACCURACY_ROLLUP_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE}
SELECT (3 - grouping(gt_department) - grouping(gt_category_1) - grouping(gt_category_2))::INT AS depth,
       gt_department, gt_category_1, gt_category_2, {sql.ACCURACY_AGGREGATES}
FROM judged GROUP BY ROLLUP (gt_department, gt_category_1, gt_category_2) HAVING count(*) > 0"""


def accuracy_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean token cost by prompt and chat length bucket."""
    return metrics.accuracy_by_length(load(spark, data_dir, "predictions"))


ACCURACY_BY_LENGTH_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE}
SELECT prompt_name,
       CASE WHEN text <> '' THEN 2 ** floor(log2(length(text))) ELSE 0 END::BIGINT AS min_chars,
       {sql.ACCURACY_AGGREGATES}, avg(token_count) AS mean_tokens
FROM judged GROUP BY ALL"""


def label_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's precision, recall and F1, and the label it is most often misclassified as."""
    return metrics.precision_recall(load(spark, data_dir, "predictions"))


LABEL_PRECISION_RECALL_SQL = f"""
WITH {sql.LABEL_PAIRS_CTES},
counted AS (
    SELECT label_name, (SELECT count(*) FROM judged WHERE gt_category_2 = label_name) AS support,
           (SELECT count(*) FROM judged WHERE prediction = label_name) AS predicted,
           (SELECT count(*) FROM judged WHERE prediction = label_name AND is_match) AS correct
    FROM (SELECT gt_category_2 AS label_name FROM judged UNION SELECT prediction FROM judged)
    WHERE label_name IS NOT NULL)
SELECT *, correct / nullif(predicted, 0) AS "precision", correct / nullif(support, 0) AS recall,
       2 * correct / (support + predicted) AS f1,
       (SELECT first(prediction ORDER BY row_count DESC, prediction) FROM pairs
        WHERE gt_category_2 = label_name AND NOT is_match) AS mistaken_for
FROM counted"""


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs by accuracy, with macro recall, kappa and tokens per correct prediction."""
    return metrics.leaderboard(load(spark, data_dir, "predictions"))


RUN_LEADERBOARD_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
files AS (
    SELECT source_file, {sql.ACCURACY_AGGREGATES}, coalesce(sum(token_count), 0) AS tokens
    FROM judged GROUP BY ALL),
truths AS (
    SELECT source_file, gt_category_2 AS label, {sql.ACCURACY_AGGREGATES}
    FROM judged WHERE label IS NOT NULL GROUP BY ALL),
guesses AS (SELECT source_file, prediction AS label, count(*) AS guessed FROM judged GROUP BY ALL),
per_file AS (
    SELECT source_file, avg(accuracy) AS macro_recall, sum(row_count * guessed) AS by_chance
    FROM truths LEFT JOIN guesses USING (source_file, label) GROUP BY ALL)
SELECT source_file, row_count, matches, accuracy, macro_recall,
       (accuracy - expected) / nullif(1 - expected, 0) AS kappa,
       tokens / nullif(matches, 0) AS tokens_per_match,
       rank() OVER (ORDER BY accuracy DESC) AS accuracy_rank
FROM (SELECT *, coalesce(by_chance, 0) / (row_count * row_count) AS expected
      FROM files LEFT JOIN per_file USING (source_file))"""


def weighted_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's accuracy on real traffic, weighting labels by their eligible ticket counts."""
    eligible = tickets.eligible(
        load(spark, data_dir, "tickets"), load(spark, data_dir, "label_aliases")
    )
    predictions = load(spark, data_dir, "predictions")
    return metrics.weighted_accuracy(predictions, tickets.as_ground_truth(eligible))


WEIGHTED_ACCURACY_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE}, {sql.ELIGIBLE_TICKETS_CTE},
weights AS (SELECT new_category_2 AS gt_category_2, count(*) AS weight FROM eligible GROUP BY ALL),
per_label AS (SELECT source_file, gt_category_2, {sql.ACCURACY_AGGREGATES} FROM judged GROUP BY ALL)
SELECT source_file, sum(matches) / sum(row_count) AS sample_accuracy, count(weight) AS covered_labels,
       sum(accuracy * weight) / sum(weight) AS weighted_accuracy,
       coalesce(sum(weight), 0) / (SELECT sum(weight) FROM weights) AS covered_share
FROM per_label LEFT JOIN weights USING (gt_category_2) GROUP BY source_file"""


def accuracy_without_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's accuracy, excluding tickets whose human label was flagged as wrong."""
    return metrics.accuracy_without_flagged(
        load(spark, data_dir, "predictions"), load(spark, data_dir, "reviewed_errors")
    )


ACCURACY_WITHOUT_FLAGGED_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
marked AS (
    SELECT *, EXISTS (FROM reviewed_errors r
                      WHERE r.ticket_id = judged.ticket_id AND wrong_gt IS NOT NULL) AS flagged
    FROM judged)
SELECT source_file, count(*) AS row_count, count(*) FILTER (flagged) AS flagged_rows,
       avg(is_match::INT) AS accuracy, avg(is_match::INT) FILTER (NOT flagged) AS trusted_accuracy
FROM marked GROUP BY source_file"""


def compare_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prompts pairwise on their shared tickets, with McNemar's statistic for the difference."""
    return metrics.compare_prompts(load(spark, data_dir, "predictions"))


COMPARE_PROMPTS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
newest AS (
    FROM judged WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, prompt_name
                               ORDER BY run_at DESC, row_no DESC) = 1)
SELECT a.prompt_name AS prompt_a, b.prompt_name AS prompt_b, count(*) AS tickets,
       count(*) FILTER (a.is_match AND b.is_match) AS both_right,
       count(*) FILTER (a.is_match AND NOT b.is_match) AS only_a,
       count(*) FILTER (NOT a.is_match AND b.is_match) AS only_b,
       count(*) FILTER (NOT a.is_match AND NOT b.is_match) AS both_wrong,
       count(*) FILTER (a.prediction = b.prediction) AS same_prediction,
       (only_a - only_b) ** 2 / nullif(only_a + only_b, 0) AS mcnemar
FROM newest a JOIN newest b ON a.ticket_id = b.ticket_id AND a.prompt_name < b.prompt_name
GROUP BY prompt_a, prompt_b"""


def parent_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of business parents, to separate within-parent from cross-parent errors."""
    return hierarchy.parent_confusions(
        load(spark, data_dir, "predictions"), load(spark, data_dir, "business_labels")
    )


PARENT_CONFUSION_MATRIX_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
parents AS (
    SELECT {sql.label_key("leaf")} AS key, arg_min(parent, ordinal) AS ai_category_1
    FROM business_labels GROUP BY ALL)
SELECT gt_category_1, ai_category_1, count(*) AS row_count, count(*) FILTER (is_match) AS label_matches,
       count(*) / sum(count(*)) OVER (PARTITION BY gt_category_1) AS share,
       coalesce(gt_category_1 = ai_category_1, false) AS same_parent
FROM judged LEFT JOIN parents ON key = {sql.label_key("prediction")}
GROUP BY gt_category_1, ai_category_1"""


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per confidence band, to check how well the reported confidence is calibrated."""
    return confidence.accuracy_by_band(load(spark, data_dir, "predictions"))


CONFIDENCE_BANDS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
stated AS (
    SELECT *, 1 AS label_level, level_1_confidence AS confidence FROM judged
    UNION ALL SELECT *, 2, level_2_confidence FROM judged)
SELECT prompt_name, label_level,
       CASE WHEN confidence BETWEEN 1 AND 100 THEN ceil(confidence / 20) ELSE 0 END::INT AS band,
       {sql.ACCURACY_AGGREGATES}, avg(confidence) FILTER (confidence BETWEEN 1 AND 100) AS mean_confidence
FROM stated GROUP BY ALL"""


def confidence_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and accuracy of auto-accepted predictions per prompt and confidence threshold."""
    return confidence.coverage_accuracy_curve(load(spark, data_dir, "predictions"))


CONFIDENCE_TRADEOFF_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
used AS (
    SELECT *, count(*) OVER (PARTITION BY prompt_name) AS prompt_rows
    FROM judged WHERE gt_category_2 IS NOT NULL)
SELECT DISTINCT prompt_name, level_2_confidence AS threshold, count(*) OVER above AS accepted,
       count(*) FILTER (is_match) OVER above AS matches,
       matches / accepted AS accuracy, accepted / prompt_rows AS coverage
FROM used WHERE level_2_confidence BETWEEN 1 AND 100
WINDOW above AS (PARTITION BY prompt_name ORDER BY level_2_confidence DESC)"""


def auto_accept_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest confidence at which predictions can skip review, for each predicted label."""
    return confidence.auto_accept_thresholds(load(spark, data_dir, "predictions"))


AUTO_ACCEPT_THRESHOLDS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
curve AS (
    SELECT prediction, level_2_confidence, count(*) OVER above AS kept,
           count(*) FILTER (is_match) OVER above AS correct,
           kept >= 20 AND correct * 10 >= kept * 9 AS good
    FROM judged
    WHERE gt_category_2 IS NOT NULL AND prediction IS NOT NULL AND level_2_confidence BETWEEN 1 AND 100
    WINDOW above AS (PARTITION BY prediction ORDER BY level_2_confidence DESC))
SELECT prediction, count(*) AS row_count, min(level_2_confidence) FILTER (good) AS threshold,
       coalesce(max(kept) FILTER (good), 0) AS accepted,
       coalesce(max(correct) FILTER (good), 0) AS matches
FROM curve GROUP BY prediction"""
