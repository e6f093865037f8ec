"""Queries that classify chats and summaries using the stub models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from deskloom.models import KeywordModel, OutlineModel
from deskloom.models.prompts import ROUTING
from deskloom.operators.calls import explode_call_log, usage_report
from deskloom.operators.evaluation import pair_counts, ranked_pairs
from deskloom.operators.summaries import with_summary_fields
from deskloom.operators.taxonomy import Taxonomy
from deskloom.plans import classify, evaluate, publish, refine
from deskloom.queries import sql_parts as sql
from deskloom.queries.reports import EVALUATE_FILE_SQL
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load

RESULT_COLUMNS = ("row_no", *classify.PREDICTION_COLUMNS, "calls")

_LABELLED_SAMPLE_CTES = f"""{sql.STRATIFIED_SAMPLE_CTES},
summarized AS (SELECT *, row_no AS id, {sql.summary()} AS summary FROM sampled),
{sql.labelled()}"""


def classify_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: sample 3,000 eligible tickets, then summarize and classify them at both levels."""
    tickets = load(spark, data_dir, "tickets")
    taxonomy = Taxonomy.load(spark, data_dir)
    output_path = new_scratch_path(spark, "classify")
    result = classify.classify_sample(tickets, taxonomy, output_path, KeywordModel())
    return result.rows.select(*RESULT_COLUMNS)


# Excludes `token_count`, which depends on the wording of the prompts.
SAMPLE_LABELS_SQL = f"""
WITH {_LABELLED_SAMPLE_CTES}
SELECT row_no, ticket_id, new_category_1 AS gt_category_1, new_department AS gt_department, text,
       summary, new_category_2 AS gt_category_2, level_2, level_2_category_2, level_1,
       if(routed, 3, 2) AS calls
FROM labelled"""


def classify_tickets_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with the routing summary prompt, adding its six sections as columns."""
    tickets = load(spark, data_dir, "tickets")
    taxonomy = Taxonomy.load(spark, data_dir)
    model = OutlineModel.for_descriptions(taxonomy.descriptions)
    output_path = new_scratch_path(spark, "routing")
    result = classify.classify_sample(tickets, taxonomy, output_path, model, ROUTING)
    return with_summary_fields(
        result.rows.select(*RESULT_COLUMNS), ROUTING.summary.sections
    )


def sample_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on the ticket export and rank the resulting label pairs."""
    return ranked_pairs(pair_counts(classify_tickets(spark, data_dir), patches={}))


SAMPLE_CONFUSIONS_SQL = f"""
WITH {_LABELLED_SAMPLE_CTES},
pairs AS (
    SELECT new_category_2 AS gt_category_2, level_2_category_2 AS prediction,
           new_category_2 = level_2_category_2 AS is_match, count(*) AS row_count
    FROM labelled GROUP BY ALL)
{sql.RANKED_PAIRS_SELECT}"""


def sample_call_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the main job and report per-stage usage from its call log, for cost estimation."""
    tickets = load(spark, data_dir, "tickets")
    taxonomy = Taxonomy.load(spark, data_dir)
    result = classify.classify_sample(
        tickets, taxonomy, new_scratch_path(spark, "calls"), KeywordModel()
    )
    return usage_report(explode_call_log(result.rows, run_id="sample"))


def classify_pending_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all eligible tickets, reusing stored predictions for unchanged chats."""
    return classify.classify_pending(
        load(spark, data_dir, "tickets"),
        load(spark, data_dir, "predictions"),
        Taxonomy.load(spark, data_dir),
        new_scratch_path(spark, "pending"),
        KeywordModel(),
    ).rows.drop("error")


CLASSIFY_PENDING_TICKETS_SQL = f"""
WITH {sql.ELIGIBLE_TICKETS_CTE},
newest AS (FROM eligible QUALIFY row_no = max(row_no) OVER (PARTITION BY ticket_id)),
kept AS (
    SELECT ticket_id, true AS reused, level_1, level_2, level_2_category_2
    FROM predictions SEMI JOIN newest USING (ticket_id, text) WHERE level_2_category_2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY run_at DESC, row_no DESC) = 1),
summarized AS (
    SELECT ticket_id AS id, {sql.summary()} AS summary FROM newest ANTI JOIN kept USING (ticket_id)),
{sql.labelled()}
FROM kept UNION ALL SELECT id, false, level_1, level_2, level_2_category_2 FROM labelled"""


def classify_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored runs and a new run on all eligible tickets; return each ticket's latest label."""
    output_path = new_scratch_path(spark, "cycle")
    publish.publish_predictions(load(spark, data_dir, "predictions"), output_path)
    tickets = load(spark, data_dir, "tickets")
    taxonomy = Taxonomy.load(spark, data_dir)
    run_metadata = "new_run.csv", datetime(2025, 7, 1, tzinfo=UTC)
    latest_df = publish.classify_and_publish(
        tickets, taxonomy, output_path, KeywordModel(), *run_metadata
    ).rows
    base_columns = (
        "ticket_id",
        "row_no",
        "source_file",
        "run_at",
        "prompt_name",
        "gt_category_2",
    )
    return latest_df.select(
        *base_columns, "prediction", "is_match", "previous_prediction", "stored_rows"
    )


CLASSIFY_AND_PUBLISH_SQL = f"""
WITH {sql.ELIGIBLE_TICKETS_CTE},
summarized AS (SELECT *, row_no AS id, {sql.summary()} AS summary FROM eligible),
{sql.labelled()},
archived AS (
    SELECT *, if(level_2_category_2 = 'OOS (OUT OF STOCK)', 'OOS', level_2_category_2) AS prediction,
           count(*) OVER (PARTITION BY ticket_id) AS stored_rows
    FROM (SELECT ticket_id, row_no, source_file, run_at, prompt_name, gt_category_2, level_2_category_2,
                 false AS is_new
          FROM predictions
          UNION ALL
          SELECT ticket_id, row_no, 'new_run.csv', TIMESTAMPTZ '2025-07-01 00:00:00+00', 'cause_first',
                 new_category_2, level_2_category_2, true
          FROM labelled)),
usable AS (FROM archived WHERE ticket_id IS NOT NULL AND prediction IS NOT NULL),
earlier AS (
    SELECT ticket_id, last(prediction ORDER BY run_at, row_no) AS previous_prediction
    FROM usable WHERE NOT is_new GROUP BY ticket_id)
SELECT ticket_id, row_no, source_file, run_at, prompt_name, gt_category_2, prediction,
       coalesce(prediction = gt_category_2, false) AS is_match, previous_prediction, stored_rows
FROM usable LEFT JOIN earlier USING (ticket_id)
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY run_at DESC, is_new DESC, row_no DESC) = 1"""


def classify_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify stored summaries, with a confidence score for each predicted label."""
    predictions = load(spark, data_dir, "predictions")
    taxonomy = Taxonomy.load(spark, data_dir)
    output_path = new_scratch_path(spark, "scored")
    return classify.classify_scored(
        predictions, taxonomy, output_path, KeywordModel()
    ).rows.select(
        "row_no",
        "level_1",
        "level_1_confidence",
        "level_2",
        "level_2_confidence",
        "level_2_category_2",
        "band",
    )


CLASSIFY_SCORED_SQL = f"""
WITH summarized AS (SELECT row_no AS id, summary FROM predictions WHERE summary IS NOT NULL),
{sql.labelled()}
SELECT id AS row_no, level_1, level_1_confidence, level_2, level_2_confidence, level_2_category_2,
       ceil(coalesce(level_2_confidence, level_1_confidence) / 20)::INT AS band
FROM labelled"""


def classify_live_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify new chats directly from the message feed."""
    turns = load(spark, data_dir, "chat_turns")
    taxonomy = Taxonomy.load(spark, data_dir)
    result = classify.classify_chats(
        turns, taxonomy, new_scratch_path(spark, "chats"), KeywordModel()
    )
    return result.rows.select("ticket_id", "summary", *classify.PREDICTED_LABEL_COLUMNS)


CLASSIFY_LIVE_CHATS_SQL = f"""
WITH {sql.MESSAGES_CTE},
chats AS (SELECT ticket_id, {sql.TRANSCRIPT_EXPR} AS text FROM messages GROUP BY ticket_id),
summarized AS (SELECT ticket_id AS id, {sql.summary()} AS summary FROM chats),
{sql.labelled()}
SELECT id AS ticket_id, summary, level_1, level_2, level_2_category_2 FROM labelled"""


def retest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify the stored summaries of reviewed errors, excluding rows flagged with `wrong_gt`."""
    reviewed_errors = load(spark, data_dir, "reviewed_errors")
    taxonomy = Taxonomy.load(spark, data_dir)
    result = classify.retest(
        reviewed_errors, taxonomy, new_scratch_path(spark, "retest"), KeywordModel()
    )
    return result.rows.select(*RESULT_COLUMNS)


# Excludes `token_count`, which depends on the wording of the prompts.
RETEST_LABELS_SQL = f"""
WITH summarized AS (SELECT *, row_no AS id FROM reviewed_errors WHERE wrong_gt IS NULL),
{sql.labelled()}
SELECT row_no, ticket_id, gt_category_1, gt_department, text, summary, gt_category_2, level_2,
       level_2_category_2, level_1, if(routed, 2, 1) AS calls
FROM labelled"""


def retest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a retest, reporting how many reviewed errors now match and which confusion pairs remain."""
    return evaluate.evaluate_files(
        retest_errors(spark, data_dir), new_scratch_path(spark, "retested")
    ).rows


RETEST_REPORT_SQL = f"""
WITH predictions AS (SELECT 'retest' AS source_file, * FROM ({RETEST_LABELS_SQL}))
SELECT * EXCLUDE source_file FROM ({EVALUATE_FILE_SQL})"""


def resummarize_and_retest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retest reviewed errors with regenerated summaries and count fixes and regressions per label."""
    reviewed_errors = load(spark, data_dir, "reviewed_errors")
    taxonomy = Taxonomy.load(spark, data_dir)
    output_path = new_scratch_path(spark, "repair")
    return classify.resummarize_and_retest(
        reviewed_errors, taxonomy, output_path, KeywordModel()
    ).rows


RESUMMARIZE_AND_RETEST_SQL = f"""
WITH usable AS (
    FROM reviewed_errors WHERE wrong_gt IS NULL AND text IS NOT NULL AND gt_category_2 IS NOT NULL),
summarized AS (
    SELECT 'stored' || row_no AS id, false AS is_fresh, row_no, gt_category_2, summary FROM usable
    UNION ALL SELECT 'fresh' || row_no, true, row_no, gt_category_2, {sql.summary()} FROM usable),
{sql.labelled()},
verdicts AS (
    SELECT gt_category_2, bool_or(NOT is_fresh AND gt_category_2 = level_2_category_2) AS was_right,
           bool_or(is_fresh AND gt_category_2 = level_2_category_2) AS is_right
    FROM labelled GROUP BY row_no, gt_category_2)
SELECT gt_category_2, count(*) AS row_count, count(*) FILTER (was_right) AS stored_right,
       count(*) FILTER (is_right) AS fresh_right,
       count(*) FILTER (is_right AND NOT was_right) AS repaired,
       count(*) FILTER (was_right AND NOT is_right) AS broken
FROM verdicts GROUP BY gt_category_2"""


def evaluate_draft_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all eligible tickets with the draft taxonomy and return the label pair counts."""
    return classify.evaluate_draft(
        load(spark, data_dir, "taxonomy_sheet"),
        load(spark, data_dir, "tickets"),
        load(spark, data_dir, "label_aliases"),
        new_scratch_path(spark, "draft"),
        KeywordModel(),
    ).rows


EVALUATE_DRAFT_TAXONOMY_SQL = f"""
WITH {sql.ELIGIBLE_TICKETS_CTE}, {sql.SHEET_ENTRIES_CTES},
drafted AS (
    SELECT entry_no AS ordinal, if(lookup = 'level_1', 1, 2) AS label_level,
           entry_key AS label_name, entry_value AS description
    FROM entries WHERE lookup <> 'edge'),
summarized AS (SELECT row_no AS id, new_category_2, {sql.summary()} AS summary FROM eligible),
{sql.labelled("drafted", sql.DRAFT_ROUTES_CTE)},
pairs AS (
    SELECT new_category_2 AS gt_category_2, level_2_category_2 AS prediction,
           new_category_2 = level_2_category_2 AS is_match, count(*) AS row_count
    FROM labelled GROUP BY ALL)
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY is_match) AS percentage FROM pairs"""


def refine_label_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively refine label descriptions and return them with held-out accuracy before and after."""
    return refine.refine_descriptions(
        load(spark, data_dir, "tickets"),
        load(spark, data_dir, "reviewed_errors"),
        Taxonomy.load(spark, data_dir),
        new_scratch_path(spark, "refine"),
        KeywordModel(),
    ).rows
