"""Queries over the model call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskloom.operators import calls
from deskloom.queries import sql_parts as sql
from deskloom.sources.tables import load

_PARSED_ANSWERS_CTE = f"""{sql.MODEL_CALLS_CTE},
objects AS (
    SELECT *, CASE WHEN json_valid(answer) THEN if(json_type(answer) = 'OBJECT', answer, NULL) END AS body
    FROM calls),
answers AS (
    SELECT *, if(json_type(body, 'category') = 'VARCHAR', body ->> 'category', NULL) AS category,
           coalesce(category, answer) AS label
    FROM objects)"""


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call count, duration, token usage and model for each run and ticket."""
    return calls.ticket_usage(load(spark, data_dir, "model_calls"))


USAGE_ROLLUP_SQL = f"""
WITH {sql.MODEL_CALLS_CTE}
SELECT run_id, ticket_id, count(*) AS calls, min(created) AS created, max(received) AS received,
       max(received) - min(created) AS duration,
       coalesce(sum(token_usage.completion_tokens), 0)::BIGINT AS completion_tokens,
       coalesce(sum(token_usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(token_usage.total_tokens), 0)::BIGINT AS total_tokens,
       first(model ORDER BY created, call_id) AS model
FROM calls GROUP BY run_id, ticket_id"""


def call_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures, latency and token usage by run, model and stage."""
    return calls.usage_report(load(spark, data_dir, "model_calls"))


CALL_USAGE_REPORT_SQL = f"""
WITH {sql.MODEL_CALLS_CTE},
usage AS (
    SELECT run_id, model, stage, count(*) AS calls, count(error_code) AS failures,
           count(DISTINCT ticket_id) AS tickets,
           avg(received - created) FILTER (received >= created) AS mean_duration,
           max(received - created) FILTER (received >= created) AS max_duration,
           coalesce(sum(token_usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(token_usage.completion_tokens), 0)::BIGINT AS completion_tokens,
           coalesce(sum(token_usage.total_tokens), 0)::BIGINT AS total_tokens
    FROM calls GROUP BY ALL)
SELECT *, total_tokens / nullif(sum(total_tokens) OVER (PARTITION BY run_id), 0) AS token_share
FROM usage"""


def rate_limit_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak calls and tokens in a 60-second window per model and day, for sizing rate limits."""
    return calls.peak_load_report(load(spark, data_dir, "model_calls"))


RATE_LIMIT_PEAKS_SQL = f"""
WITH {sql.MODEL_CALLS_CTE},
loads AS (
    SELECT *, count(*) OVER last_minute AS n,
           coalesce(sum(token_usage.total_tokens) OVER last_minute, 0)::BIGINT AS tokens
    FROM calls
    WINDOW last_minute AS (PARTITION BY model ORDER BY created RANGE 59 PRECEDING))
SELECT model, make_timestamp(created * 1000000)::DATE AS call_day,
       max(n) AS peak_calls, first(created ORDER BY n DESC, created) AS peak_calls_at,
       max(tokens) AS peak_tokens, first(created ORDER BY tokens DESC, created) AS peak_tokens_at,
       count(*) FILTER (error_code = 'rate_limit') AS rate_limited
FROM loads GROUP BY ALL"""


def parse_scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged answers into category, confidence and band, flagging malformed answers."""
    return calls.scored_answers(load(spark, data_dir, "model_calls"))


PARSE_SCORED_ANSWERS_SQL = rf"""
WITH {_PARSED_ANSWERS_CTE},
numbers AS (
    SELECT *, body ->> 'confidence' AS stated,
           if(json_type(body, 'confidence') <> 'VARCHAR' OR stated ~ '\d+(\.\d+)?',
              try_cast(stated AS DOUBLE), NULL) AS number,
           if(number BETWEEN 1 AND 100, number, NULL) AS confidence
    FROM answers WHERE stage IN ('level_1', 'level_2') AND answer IS NOT NULL)
SELECT call_id,
       CASE WHEN body IS NULL THEN 'not_json' WHEN category IS NULL THEN 'no_category'
            WHEN confidence IS NULL THEN 'no_confidence' ELSE 'ok' END AS status,
       category, confidence, ceil(confidence / 20)::INT AS band
FROM numbers"""


def replay_logged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild predictions from logged answers and the current lookup tables, without calling the model."""
    table_names = ("model_calls", "label_edges", "label_aliases")
    return calls.replay_answers(*(load(spark, data_dir, name) for name in table_names))


REPLAY_LOGGED_ANSWERS_SQL = f"""
WITH {_PARSED_ANSWERS_CTE}, {sql.ROUTES_CTE},
last_answers AS (
    SELECT run_id, ticket_id,
           last(label ORDER BY created, call_id) FILTER (stage = 'level_1') AS level_1,
           last(label ORDER BY created, call_id) FILTER (stage = 'level_2') AS second_answer
    FROM answers WHERE error_code IS NULL AND answer IS NOT NULL GROUP BY ALL),
chosen AS (
    SELECT run_id, ticket_id, level_1, routed, if(routed, second_answer, level_1) AS level_2
    FROM (SELECT *, level_1 IN (SELECT parent FROM routes) AS routed FROM last_answers)
    WHERE level_1 IS NOT NULL)
SELECT chosen.*, EXISTS (FROM routes WHERE parent = level_1 AND child = level_2) AS in_options,
       coalesce(canonical_label, level_2) AS level_2_category_2
FROM chosen LEFT JOIN label_aliases ON level_2 = model_label"""


def unfinished_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfinished tickets from interrupted runs and the stage to resume each from."""
    return calls.unfinished_tickets(
        load(spark, data_dir, "model_calls"), load(spark, data_dir, "label_edges")
    )


UNFINISHED_TICKETS_SQL = f"""
WITH {_PARSED_ANSWERS_CTE}, {sql.ROUTES_CTE},
last_calls AS (
    SELECT run_id, ticket_id,
           CASE WHEN error_code IS NOT NULL THEN stage WHEN stage = 'summary' THEN 'level_1'
                WHEN stage = 'level_1' AND label IN (SELECT parent FROM routes) THEN 'level_2'
           END AS next_stage,
           if(error_code IS NULL, 'stopped', 'failed') AS reason,
           coalesce(sum(token_usage.total_tokens) OVER (PARTITION BY run_id, ticket_id), 0)::BIGINT
               AS spent_tokens
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY created DESC, call_id DESC) = 1)
FROM last_calls WHERE next_stage IS NOT NULL"""
