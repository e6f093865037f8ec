"""Queries that enrich, merge and export stored predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from deskloom.operators.evaluation import with_match_flag, filter_by_verdict
from deskloom.plans import exports, ingest
from deskloom.queries import sql_parts as sql
from deskloom.sources.run_archive import RunArchive
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load

RUN_COLUMNS = ("source_file", "run_at", "prompt_name")

_ENRICHED_COLUMNS = """row_no, ticket_id, gt_category_1, gt_department, text, summary, gt_category_2,
       level_2, level_2_category_2, ai_category_1, level_2_category_2 AS ai_category_2, level_1,
       token_count, level_1_confidence, level_2_confidence,
       coalesce(gt_category_2 = level_2_category_2, false) AS match"""


def enrich_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each prediction with its label's parent business category and a match flag."""
    predictions = load(spark, data_dir, "predictions")
    labels = load(spark, data_dir, "business_labels")
    output_path = new_scratch_path(spark, "parents")
    return exports.export_enriched(predictions, labels, output_path).rows.drop(
        *RUN_COLUMNS
    )


ENRICH_PARENTS_SQL = f"""
SELECT {_ENRICHED_COLUMNS}
FROM predictions
LEFT JOIN (SELECT {sql.label_key("leaf")} AS key, arg_min(parent, ordinal) AS ai_category_1
           FROM business_labels GROUP BY ALL) ON key = {sql.label_key("level_2_category_2")}"""


def enrich_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each prediction with its label's top-level ancestor and a match flag."""
    predictions = load(spark, data_dir, "predictions")
    labels = load(spark, data_dir, "business_labels")
    output_path = new_scratch_path(spark, "ancestors")
    return exports.export_enriched(
        predictions, labels, output_path, ancestors=True
    ).rows.drop(*RUN_COLUMNS)


ENRICH_ANCESTORS_SQL = f"""
SELECT {_ENRICHED_COLUMNS}
FROM predictions
LEFT JOIN (SELECT lower(leaf) AS key, lower(arg_max(parent, ordinal)) AS ai_category_1
           FROM business_labels GROUP BY ALL) ON key = lower(level_2_category_2)"""


def export_incorrect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export incorrect predictions as a review sheet, with an empty `wrong_gt` column for reviewers."""
    predictions = load(spark, data_dir, "predictions")
    return exports.export_errors(predictions, new_scratch_path(spark, "errors")).rows


EXPORT_INCORRECT_ROWS_SQL = """
SELECT row_no, ticket_id, gt_category_1, gt_department, text, summary, gt_category_2, level_2,
       level_2_category_2, level_1, token_count, NULL::VARCHAR AS wrong_gt
FROM predictions WHERE (gt_category_2 = level_2_category_2) IS NOT TRUE"""


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correctly classified summaries as reference examples for error review."""
    matched_df = filter_by_verdict(load(spark, data_dir, "predictions"), "match")
    return matched_df.select("row_no", "ticket_id", "gt_category_2", "summary")


MATCHED_ROWS_SQL = """
SELECT row_no, ticket_id, gt_category_2, summary FROM predictions
WHERE gt_category_2 = level_2_category_2"""


def remap_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap stored predictions with the current aliases and report label and match status changes."""
    predictions = load(spark, data_dir, "predictions")
    aliases = load(spark, data_dir, "label_aliases")
    remapped_df = exports.remap_predictions(
        predictions, aliases, new_scratch_path(spark, "remap")
    ).rows
    new_label = col("level_2_category_2").alias("new_label")
    return remapped_df.select(
        "row_no", "old_label", new_label, "changed", "was_match", "is_match"
    )


REMAP_STORED_LABELS_SQL = """
SELECT row_no, level_2_category_2 AS old_label, coalesce(canonical_label, level_2) AS new_label,
       old_label IS DISTINCT FROM new_label AS changed,
       coalesce(old_label = gt_category_2, false) AS was_match,
       coalesce(new_label = gt_category_2, false) AS is_match
FROM predictions LEFT JOIN label_aliases ON level_2 = model_label"""


def render_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a batch of classification requests for a hosted model and return their sizes and hashes."""
    tables = (
        load(spark, data_dir, t)
        for t in ("predictions", "label_descriptions", "label_edges")
    )
    requests = exports.export_requests(
        *tables, new_scratch_path(spark, "requests")
    ).rows
    return requests.select("row_no", "label_level", "prompt_chars", "request_hash")


RENDER_REQUESTS_SQL = f"""
WITH {sql.OPTION_LISTS_CTES},
asked AS (
    SELECT row_no, summary, unnest([1, 2]) AS label_level, unnest(['', level_1]) AS parent
    FROM predictions WHERE summary IS NOT NULL),
systems AS (
    SELECT *, 'Pick one label.' || chr(10) || option_text || 'Reply with its name.' AS message
    FROM option_lists)
SELECT row_no, label_level, length(message) + length(summary) AS prompt_chars,
       sha256(message || chr(10) || summary) AS request_hash
FROM asked JOIN systems USING (label_level, parent)"""


def publish_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all runs, republish the latest one and return the archive contents."""
    predictions = load(spark, data_dir, "predictions")
    archive = RunArchive(spark, new_scratch_path(spark, "archive"))
    archive.publish(predictions)
    for latest_run_id in archive.run_ids()[-1:]:
        started_at = to_timestamp(lit(f"{latest_run_id}Z"), "yyyyMMdd_HHmmssX")
        archive.publish(predictions.filter(col("run_at") >= started_at))
    return archive.contents()


PUBLISH_RUNS_SQL = """
SELECT strftime(make_timestamp(epoch_us(run_at)), '%Y%m%d_%H%M%S') AS run_id, count(*) AS row_count,
       count(DISTINCT source_file) AS files, count(DISTINCT ticket_id) AS tickets,
       coalesce(sum(token_count), 0)::BIGINT AS tokens
FROM predictions GROUP BY ALL"""


def merge_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all results in two batches and return the latest non-null prediction per ticket."""
    output_path = new_scratch_path(spark, "latest")
    for batch in ingest.split_into_batches(load(spark, data_dir, "predictions"), 2):
        latest_df = ingest.merge_predictions(batch, output_path).rows
    return with_match_flag(latest_df).select(
        "ticket_id",
        "row_no",
        "source_file",
        "run_at",
        "gt_category_2",
        "prediction",
        "is_match",
    )


MERGE_LATEST_PREDICTIONS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE}
SELECT ticket_id, row_no, source_file, run_at, gt_category_2, prediction, is_match
FROM judged WHERE ticket_id IS NOT NULL AND prediction IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY run_at DESC, row_no DESC) = 1"""
