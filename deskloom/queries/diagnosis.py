"""Queries for error analysis and agreement across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskloom.operators import diagnosis, voting
from deskloom.plans import estimates
from deskloom.queries import sql_parts as sql
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load


def error_stage_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each prompt's errors to a stage: taxonomy, level 1, level 2 or alias mapping."""
    table_names = ("predictions", "label_edges", "label_aliases")
    return diagnosis.attribute_errors(
        *(load(spark, data_dir, name) for name in table_names)
    )


ERROR_STAGE_ATTRIBUTION_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE}, {sql.ROUTES_CTE},
paths AS (
    SELECT parent, child, coalesce(canonical_label, child) AS target
    FROM routes LEFT JOIN label_aliases ON child = model_label),
causes AS (
    SELECT prompt_name, CASE
        WHEN gt_category_2 IS NULL OR prediction IS NULL THEN 'missing_label'
        WHEN coalesce(canonical_label, level_2) = gt_category_2 THEN 'stale_alias'
        WHEN NOT EXISTS (FROM paths WHERE target = gt_category_2) THEN 'unreachable'
        WHEN NOT EXISTS (FROM paths WHERE parent = level_1) THEN 'invalid_level_1'
        WHEN NOT EXISTS (FROM paths WHERE parent = level_1 AND target = gt_category_2)
            THEN 'wrong_level_1'
        WHEN NOT EXISTS (FROM paths WHERE parent = level_1 AND child = level_2) THEN 'invalid_level_2'
        ELSE 'wrong_level_2' END AS cause
    FROM judged LEFT JOIN label_aliases ON level_2 = model_label WHERE NOT is_match)
SELECT prompt_name, cause, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY prompt_name) AS share
FROM causes GROUP BY prompt_name, cause"""


def confusion_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the summary terms that distinguish each frequent confusion pair from correct predictions."""
    return diagnosis.confusion_terms(load(spark, data_dir, "predictions"))


CONFUSION_TERMS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
used AS (FROM judged WHERE gt_category_2 IS NOT NULL AND prediction IS NOT NULL AND summary IS NOT NULL),
studied AS (
    SELECT gt_category_2, prediction, count(*) AS pair_rows FROM used WHERE NOT is_match
    GROUP BY ALL ORDER BY pair_rows DESC, gt_category_2, prediction LIMIT 50),
controls AS (SELECT gt_category_2, count(*) AS control_rows FROM used WHERE is_match GROUP BY ALL),
held AS (SELECT gt_category_2, prediction, is_match, unnest({sql.terms("summary")}) AS term FROM used),
in_wrong AS (SELECT gt_category_2, prediction, term, count(*) AS wrong_rows FROM held GROUP BY ALL),
in_right AS (SELECT gt_category_2, term, count(*) AS holders FROM held WHERE is_match GROUP BY ALL)
SELECT gt_category_2, prediction, term, wrong_rows, coalesce(holders, 0) AS right_rows,
       row_number() OVER (
           PARTITION BY gt_category_2, prediction
           ORDER BY wrong_rows * coalesce(control_rows, 1) - right_rows * pair_rows DESC, term
       )::INT AS term_rank
FROM studied JOIN in_wrong USING (gt_category_2, prediction)
LEFT JOIN in_right USING (gt_category_2, term) LEFT JOIN controls USING (gt_category_2)
QUALIFY term_rank <= 10"""


def confusion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently confused labels to find candidates for merging or rewording."""
    return diagnosis.confusion_clusters(load(spark, data_dir, "predictions"))


CONFUSION_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.LABEL_PAIRS_CTES},
known AS (
    SELECT gt_category_2 AS label, count(*) AS support FROM judged WHERE label IS NOT NULL GROUP BY ALL),
links AS (
    SELECT unnest([label, prediction]) AS a, unnest([prediction, label]) AS b
    FROM pairs JOIN known ON label = gt_category_2
    WHERE row_count >= 2 AND row_count * 10 >= support AND prediction IN (SELECT label FROM known)),
reach(label_name, other) AS (
    SELECT label, label FROM known UNION SELECT label_name, b FROM reach JOIN links ON other = a)
SELECT label_name, cluster, len(members) AS cluster_size,
       (SELECT coalesce(sum(row_count), 0)::BIGINT FROM pairs
        WHERE NOT is_match AND gt_category_2 IN members AND prediction IN members) AS inner_errors
FROM (SELECT label_name, min(other) AS cluster, list(other) AS members FROM reach GROUP BY ALL)"""


def majority_vote_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's majority-vote label across all runs, with agreement statistics."""
    return voting.majority_vote(voting.cast_votes(load(spark, data_dir, "predictions")))


MAJORITY_VOTE_LABELS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
cast_votes AS (
    SELECT ticket_id, source_file, arg_max(prediction, row_no) AS label FROM judged
    WHERE ticket_id IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL),
tally AS (
    SELECT ticket_id, label, count(*) AS n, n = max(n) OVER (PARTITION BY ticket_id) AS leads
    FROM cast_votes GROUP BY ticket_id, label)
SELECT ticket_id, min(label) FILTER (leads) AS voted_label, sum(n)::BIGINT AS votes,
       max(n) AS winning_votes, count(*) AS distinct_labels, count(*) FILTER (leads) > 1 AS tied
FROM tally GROUP BY ticket_id"""


def consensus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticket's candidate labels, weighting runs by their agreement with each other."""
    predictions = load(spark, data_dir, "predictions")
    return estimates.find_consensus(
        predictions, new_scratch_path(spark, "consensus")
    ).rows


def suspect_human_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely human labelling errors, where multiple runs confidently agree on a different label."""
    table_names = ("predictions", "tickets", "reviewed_errors")
    return voting.suspect_human_labels(
        *(load(spark, data_dir, name) for name in table_names)
    )


SUSPECT_HUMAN_LABELS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
agreed AS (
    SELECT ticket_id, min(prediction) AS model_label,
           count(DISTINCT source_file) FILTER (level_2_confidence > 80 AND level_2_confidence <= 100)
               AS confident_files
    FROM judged WHERE prediction IS NOT NULL GROUP BY ticket_id HAVING count(DISTINCT prediction) = 1),
human AS (SELECT ticket_id, arg_max_null(new_category_2, row_no) AS human_label FROM tickets GROUP BY ALL),
reviews AS (
    SELECT ticket_id, if(count(wrong_gt) > 0, 'flagged', 'confirmed') AS verdict
    FROM reviewed_errors GROUP BY ALL)
SELECT ticket_id, human_label, model_label, confident_files,
       coalesce(verdict, 'unreviewed') AS review_status
FROM agreed JOIN human USING (ticket_id) LEFT JOIN reviews USING (ticket_id)
WHERE human_label <> model_label AND confident_files >= 2"""
