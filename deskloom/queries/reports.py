"""Label-pair reports over stored predictions and raw result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskloom.operators import evaluation
from deskloom.plans import evaluate
from deskloom.queries import sql_parts as sql
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load


def confusion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank label pairs by frequency across all runs, with each pair's share of matches or mismatches."""
    return evaluation.ranked_pairs(
        evaluation.pair_counts(load(spark, data_dir, "predictions"))
    )


CONFUSION_PAIRS_SQL = f"WITH {sql.LABEL_PAIRS_CTES} {sql.RANKED_PAIRS_SELECT}"


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent confusion pairs without sorting the long tail of rare pairs."""
    return evaluation.top_confusions(
        evaluation.pair_counts(load(spark, data_dir, "predictions"))
    )


TOP_CONFUSIONS_SQL = f"""
WITH {sql.LABEL_PAIRS_CTES}
SELECT gt_category_2, prediction, row_count, pair_rank FROM ({sql.RANKED_PAIRS_SELECT})
WHERE NOT is_match AND pair_rank <= 50"""


def accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric record, match and mismatch metrics per result file and overall."""
    return evaluation.accuracy_summary(load(spark, data_dir, "predictions"))


ACCURACY_SUMMARY_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE}
SELECT source_file, count(*) AS records, count(*) FILTER (is_match) AS matches,
       records - matches AS mismatches, 100 * matches / nullif(records, 0) AS match_percentage,
       100 * mismatches / nullif(records, 0) AS mismatch_percentage
FROM judged GROUP BY ROLLUP (source_file)"""


def evaluate_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatched pairs, matched pairs and five summary metrics for each result file."""
    predictions = load(spark, data_dir, "predictions")
    return evaluate.evaluate_files(
        predictions, new_scratch_path(spark, "file-reports")
    ).rows


EVALUATE_FILE_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
items AS (
    SELECT source_file, if(is_match, 'match', 'mismatch') AS section,
           gt_category_2 || ' ; ' || prediction AS item, count(*) AS row_count
    FROM judged WHERE item IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT source_file, count(*)::VARCHAR AS "Total Records",
           (count(*) FILTER (NOT is_match))::VARCHAR AS "Total Mismatches",
           printf('%.2f%%', count(*) FILTER (NOT is_match) / count(*) * 100) AS "Mismatch Percentage",
           (count(*) FILTER (is_match))::VARCHAR AS "Total Matches",
           printf('%.2f%%', count(*) FILTER (is_match) / count(*) * 100) AS "Match Percentage"
    FROM judged GROUP BY source_file)
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY source_file, section) AS percentage,
       NULL::VARCHAR AS value_text
FROM items
UNION ALL
SELECT source_file, 'summary', item, NULL, NULL, value_text
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE source_file) INTO NAME item VALUE value_text)"""


def evaluate_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate label pairs and accuracy across a folder of raw result files."""
    files = load(spark, data_dir, "result_files")
    return evaluate.evaluate_folder(
        files, new_scratch_path(spark, "folder-report")
    ).rows


def combine_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all valid records from the raw result files into one export and read it back."""
    files = load(spark, data_dir, "result_files")
    return evaluate.combine_files(files, new_scratch_path(spark, "combined")).rows


def validate_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the read status, missing columns and malformed records of each raw result file."""
    files = load(spark, data_dir, "result_files")
    return evaluate.validate_files(files, new_scratch_path(spark, "file-check")).rows


def folder_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for the top 50 confusion pairs, read directly from the raw result files."""
    files = load(spark, data_dir, "result_files")
    review_queue = evaluate.drill_down_folder(
        files, new_scratch_path(spark, "folder-drill-down")
    ).rows
    rank_columns = ("pair_rank", "pair_rows", "review_rank")
    return review_queue.select(
        *rank_columns, "source_file", "record_no", *evaluate.REVIEW_COLUMNS
    )


def error_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions for the top 50 confusion pairs, ranked by ascending confidence per pair."""
    predictions = load(spark, data_dir, "predictions")
    review_queue = evaluate.drill_down(
        predictions, new_scratch_path(spark, "drill-down")
    ).rows
    pair_rank = col("pair_rank").cast("int")
    return review_queue.select(
        pair_rank, "pair_rows", "review_rank", "row_no", *evaluate.REVIEW_COLUMNS
    )


ERROR_DRILLDOWN_SQL = f"""
WITH {sql.LABEL_PAIRS_CTES}, ranked AS ({sql.RANKED_PAIRS_SELECT})
SELECT pair_rank::INT AS pair_rank, row_count AS pair_rows,
       row_number() OVER (PARTITION BY pair_rank ORDER BY level_2_confidence NULLS LAST,
                          level_1_confidence NULLS LAST, row_no) AS review_rank,
       row_no, ticket_id, summary, gt_category_2, prediction AS level_2_category_2, token_count, text,
       gt_department, gt_category_1, level_1, level_1_confidence, level_2, level_2_confidence
FROM judged JOIN ranked USING (gt_category_2, prediction, is_match)
WHERE NOT is_match AND pair_rank <= 50"""
