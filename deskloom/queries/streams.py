"""Queries that replay stored data through the streaming jobs and return the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskloom.models import KeywordModel
from deskloom.operators.evaluation import LABEL_COLUMNS
from deskloom.operators.taxonomy import Taxonomy
from deskloom.plans.classify import PREDICTED_LABEL_COLUMNS
from deskloom.queries import sql_parts as sql
from deskloom.queries.calls import USAGE_ROLLUP_SQL
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.store import Store
from deskloom.sources.tables import load
from deskloom.streaming import accuracy, chats, classify, usage
from deskloom.streaming.feeds import replay


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all eligible tickets in micro-batches."""
    store = Store(spark, new_scratch_path(spark, "live-labels"))
    tickets_stream = replay(load(spark, data_dir, "tickets"))
    taxonomy = Taxonomy.load(spark, data_dir)
    classify.classify_stream(
        tickets_stream, taxonomy, store, KeywordModel()
    ).awaitTermination()
    predictions_df = store.read("predictions")
    return predictions_df.select(
        "row_no",
        "ticket_id",
        "gt_category_2",
        "summary",
        *PREDICTED_LABEL_COLUMNS,
        "is_match",
    )


STREAM_CLASSIFY_SQL = f"""
WITH {sql.ELIGIBLE_TICKETS_CTE},
summarized AS (SELECT *, row_no AS id, {sql.summary()} AS summary FROM eligible),
{sql.labelled()}
SELECT row_no, ticket_id, new_category_2 AS gt_category_2, summary, level_1, level_2,
       level_2_category_2, new_category_2 = level_2_category_2 AS is_match
FROM labelled"""


def stream_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the confusion matrix and overall accuracy from a prediction stream."""
    store = Store(spark, new_scratch_path(spark, "live-confusions"))
    predictions_stream = replay(
        load(spark, data_dir, "predictions").select(*LABEL_COLUMNS)
    )
    accuracy.track_confusions(predictions_stream, store).awaitTermination()
    return accuracy.confusion_report(store)


STREAM_CONFUSIONS_SQL = f"""
WITH {sql.LABEL_PAIRS_CTES}
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY is_match) AS percentage,
       100 * row_count / (SELECT count(*) FROM predictions) AS percent_of_all
FROM pairs"""


def stream_rescore_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy against the latest human labels, streaming both predictions and labels."""
    store = Store(spark, new_scratch_path(spark, "live-scores"))
    predictions_df = load(spark, data_dir, "predictions").select(
        "source_file", "ticket_id", *LABEL_COLUMNS
    )
    tickets_df = load(spark, data_dir, "tickets").select(
        "row_no", "ticket_id", "new_category_2"
    )
    accuracy.track_corrected_scores(
        replay(predictions_df), replay(tickets_df), store
    ).awaitTermination()
    return store.read("scores")


STREAM_RESCORE_CORRECTIONS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS_CTE},
newest AS (
    SELECT ticket_id, arg_max(new_category_2, row_no) AS label FROM tickets
    WHERE new_category_2 IS NOT NULL GROUP BY ALL)
SELECT source_file, count(*) AS row_count, count(label) AS labelled,
       count(label) FILTER (label IS DISTINCT FROM gt_category_2) AS corrected,
       count(*) FILTER (label = prediction) AS matches, matches / nullif(labelled, 0) AS accuracy
FROM judged LEFT JOIN newest USING (ticket_id) GROUP BY source_file"""


def stream_usage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures and tokens per model in five-minute tumbling windows, including late data."""
    store = Store(spark, new_scratch_path(spark, "live-usage"))
    usage.track_usage_windows(
        replay(load(spark, data_dir, "model_calls")), store
    ).awaitTermination()
    return store.read("usage_windows")


STREAM_USAGE_WINDOWS_SQL = f"""
WITH {sql.MODEL_CALLS_CTE}
SELECT model, floor(created / 300)::BIGINT * 300 AS window_start, count(*) AS calls,
       count(error_code) AS failures, coalesce(sum(token_usage.total_tokens), 0)::BIGINT AS total_tokens
FROM calls GROUP BY ALL"""


def stream_ticket_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate elapsed time and tokens per ticket from a stream of model calls."""
    store = Store(spark, new_scratch_path(spark, "live-tickets"))
    usage.track_ticket_usage(
        replay(load(spark, data_dir, "model_calls")), store
    ).awaitTermination()
    return store.read("ticket_usage")


STREAM_TICKET_USAGE_SQL = USAGE_ROLLUP_SQL


def stream_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the message stream on gaps of over 30 minutes and build each session's transcript."""
    store = Store(spark, new_scratch_path(spark, "live-sessions"))
    chats.track_sessions(
        replay(load(spark, data_dir, "chat_turns")), store
    ).awaitTermination()
    sessions_df = store.read("sessions")
    return sessions_df.select(
        "ticket_id", "started_at", "ended_at", "turns", "transcript"
    )


STREAM_CHAT_SESSIONS_SQL = f"""
WITH {sql.MESSAGES_CTE},
paused AS (
    SELECT *, epoch_us(sent_at) - epoch_us(lag(sent_at) OVER in_time) > 1800000000 AS reopens
    FROM messages WINDOW in_time AS (PARTITION BY ticket_id ORDER BY sent_at, message_id)),
numbered AS (
    SELECT *, count(*) FILTER (reopens) OVER (PARTITION BY ticket_id ORDER BY sent_at) AS session_no
    FROM paused)
SELECT ticket_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS turns,
       {sql.TRANSCRIPT_EXPR} AS transcript
FROM numbered GROUP BY ticket_id, session_no"""
