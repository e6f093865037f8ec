"""Queries that generate, clean and analyze transcripts and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskloom.functions import text
from deskloom.functions.summaries import HEADINGS
from deskloom.models import KeywordModel
from deskloom.operators import summaries, transcripts
from deskloom.operators.columns import map_text_columns
from deskloom.operators.joins import repartition_if_small
from deskloom.plans import summarize
from deskloom.queries import sql_parts as sql
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.tables import load

FIRST_RUN_ROWS = 1077


def assemble_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each chat's messages into the transcript used as model input."""
    return transcripts.transcripts(load(spark, data_dir, "chat_turns"))


ASSEMBLE_TRANSCRIPTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT ticket_id, {sql.TRANSCRIPT_EXPR} AS transcript, count(*) AS turns,
       count(*) FILTER (speaker = 'user') AS user_turns,
       min(sent_at) AS started_at, max(sent_at) AS ended_at
FROM messages GROUP BY ticket_id"""


def compact_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse line breaks and trim each line of the ticket text to reduce model call costs."""
    texts_df = repartition_if_small(
        load(spark, data_dir, "tickets").select("row_no", "text")
    )
    return summaries.with_compact_text(texts_df).drop("text")


COMPACT_TRANSCRIPTS_SQL = r"""
SELECT row_no,
       array_to_string([regexp_replace(line, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$',
                                       '', 'g')
                        FOR line IN regexp_split_to_array(text, '[\r\n]+')], chr(10)) AS compact_text,
       length(text) - length(compact_text) AS removed_chars
FROM tickets"""


def repair_doubled_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unescape the doubled quotes that repeated exports left in stored texts and summaries."""
    predictions_df = load(spark, data_dir, "predictions").select(
        "row_no", "text", "summary"
    )
    return summaries.repair_quotes(predictions_df)


def sanitize_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize line endings in stored texts and summaries so spreadsheets do not read them as new rows."""
    predictions_df = load(spark, data_dir, "predictions").select(
        "row_no", "text", "summary"
    )
    return map_text_columns(predictions_df, text.sanitize_newlines)


SANITIZE_NEWLINES_SQL = r"""
SELECT row_no, replace(regexp_replace(COLUMNS('text|summary'), '\r\n', chr(10), 'g'), chr(13), '\r')
FROM predictions"""


def summary_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sections and bullet lists of each stored summary into columns."""
    summaries_df = repartition_if_small(
        load(spark, data_dir, "predictions").select("row_no", "summary")
    )
    return summaries.with_summary_fields(summaries_df).select("row_no", *HEADINGS)


SUMMARY_FIELDS_SQL = f"""
SELECT row_no,
       {sql.section("Customer sentiment")} AS sentiment,
       {sql.section("Cause of issue")} AS cause_of_issue,
       {sql.section("Primary Issue")} AS primary_issue,
       {sql.section("Primary Concern")} AS primary_concern,
       {sql.section("Identified Problem")} AS identified_problem,
       {sql.split_bullets(sql.section("Contributing Factors"))} AS contributing_factors,
       {sql.section("Resolution Offered")} AS resolution_offered,
       {sql.split_bullets(sql.section("Potential Relevant Departments/Persons"))} AS departments,
       {sql.section("Overall Summary")} AS overall_summary
FROM predictions"""


def sentiment_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer sentiment distribution for each ground-truth label."""
    return summaries.sentiment_by_label(load(spark, data_dir, "predictions"))


SENTIMENT_BY_LABEL_SQL = r"""
WITH newest AS (
    SELECT gt_category_2, regexp_extract(summary, '(?i)Customer sentiment:[ \t]*(\p{L}*)', 1) AS word
    FROM predictions WHERE ticket_id IS NOT NULL AND gt_category_2 IS NOT NULL AND summary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY run_at DESC, row_no DESC) = 1),
counted AS (
    SELECT gt_category_2, if(word = '', 'unknown', lower(word)) AS sentiment, count(*) AS tickets
    FROM newest GROUP BY ALL)
SELECT *, tickets / sum(tickets) OVER (PARTITION BY gt_category_2) AS share FROM counted"""


def top_contributing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent contributing factors in each department's summaries."""
    return summaries.top_factors(load(spark, data_dir, "predictions"))


TOP_CONTRIBUTING_FACTORS_SQL = f"""
WITH named AS (
    SELECT gt_department, ticket_id,
           lower(unnest({sql.split_bullets(sql.section("Contributing Factors"))})) AS factor
    FROM predictions WHERE ticket_id IS NOT NULL AND gt_department IS NOT NULL)
SELECT gt_department, factor, count(DISTINCT ticket_id) AS tickets,
       row_number() OVER (PARTITION BY gt_department ORDER BY tickets DESC, factor)::INT AS factor_rank
FROM named WHERE factor <> 'n/a' GROUP BY gt_department, factor QUALIFY factor_rank <= 5"""


def resummarize_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate the summary and token count for each reviewed error with non-null text."""
    errors_df = load(spark, data_dir, "reviewed_errors")
    result = summarize.resummarize(
        errors_df, new_scratch_path(spark, "resummarize"), KeywordModel()
    )
    return result.rows.select("row_no", *summarize.SUMMARY_COLUMNS)


RESUMMARIZE_ERRORS_SQL = f"""
SELECT *, ceil((length(text) + length(summary)) / 4)::BIGINT AS token_count
FROM (SELECT row_no, ticket_id, gt_category_1, gt_department, gt_category_2, text,
             {sql.summary()} AS summary
      FROM reviewed_errors WHERE text IS NOT NULL)"""


def resume_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the export in two runs: one with a row limit, then one that resumes with the remaining rows."""
    tickets_df = load(spark, data_dir, "tickets")
    output_path = new_scratch_path(spark, "summaries")
    summarize.summarize_tickets(
        tickets_df, output_path, KeywordModel(), max_rows=FIRST_RUN_ROWS
    )
    summaries_df = summarize.summarize_tickets(
        tickets_df, output_path, KeywordModel()
    ).rows
    return summaries_df.select(
        "row_no", "ticket_id", "summary", "token_count", "run_no"
    )


RESUME_SUMMARIES_SQL = f"""
SELECT row_no, ticket_id, summary, ceil((length(text) + length(summary)) / 4)::BIGINT AS token_count,
       if(row_number() OVER (ORDER BY row_no) <= {FIRST_RUN_ROWS}, 1, 2) AS run_no
FROM (SELECT *, {sql.summary()} AS summary FROM tickets WHERE text IS NOT NULL)"""
