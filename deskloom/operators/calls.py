"""Reports on the model call log: token usage, load, answers and unfinished tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    substring_index,
    try_divide,
    when,
    xxhash64,
)

from deskloom.functions.answers import answer_label, confidence_band, scored_answer
from deskloom.functions.expressions import ColumnOrName, total
from deskloom.functions.times import epoch_day, period_start
from deskloom.operators.joins import with_membership
from deskloom.operators.taxonomy import routes, with_canonical_label

TOKEN_FIELDS = ("completion_tokens", "prompt_tokens", "total_tokens")
LABEL_STAGES = ("level_1", "level_2")
RUN_TICKET_KEY = ["run_id", "ticket_id"]


def explode_call_log(results: DataFrame, run_id: str) -> DataFrame:
    """Explode the `call_log` of a job's saved results into a `model_calls` table for reporting.

    Returns one row per attempt, including failed attempts.
    """
    return results.select(
        "ticket_id", "row_hash", "request_hash", inline("call_log")
    ).select(
        xxhash64(lit(run_id), "row_hash", "request_hash", "stage", "attempt").alias(
            "call_id"
        ),
        lit(run_id).alias("run_id"),
        "ticket_id",
        "stage",
        "model",
        "created",
        "received",
        when(col("error").isNull(), struct(*TOKEN_FIELDS)).alias("token_usage"),
        "answer",
        substring_index("error", ":", 1).alias("error_code"),
    )


def deduplicate_calls(calls: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per call, with `call_id` and the selected columns. Supports streaming.

    `columns` may also include the derived `failed`, `duration` and three token count columns.
    Redelivered rows are exact duplicates, so deduplicating after the projection is sufficient.
    """
    derived_columns = {
        "failed": col("error_code").isNotNull(),
        "duration": col("received") - col("created"),
        **{field: col("token_usage")[field] for field in TOKEN_FIELDS},
    }
    return calls.withColumns(derived_columns).select("call_id", *columns).distinct()


def ticket_usage(calls: DataFrame) -> DataFrame:
    """Aggregate calls, elapsed time, tokens and first model per run and ticket. Supports streaming."""
    first_created = F.min("created")
    last_received = F.max("received")
    return (
        deduplicate_calls(
            calls, *RUN_TICKET_KEY, "model", "created", "received", *TOKEN_FIELDS
        )
        .groupBy(*RUN_TICKET_KEY)
        .agg(
            count("*").alias("calls"),
            first_created.alias("created"),
            last_received.alias("received"),
            (last_received - first_created).alias("duration"),
            *(total(field).alias(field) for field in TOKEN_FIELDS),
            min_by("model", struct("created", "call_id")).alias("model"),
        )
    )


def usage_windows(calls: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Aggregate calls, failures and tokens per model and tumbling window. Supports streaming."""
    window_start = period_start("created", window_seconds).alias("window_start")
    return (
        deduplicate_calls(calls, "model", window_start, "failed", "total_tokens")
        .groupBy("model", "window_start")
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failures"),
            total("total_tokens").alias("total_tokens"),
        )
    )


def usage_report(calls: DataFrame) -> DataFrame:
    """Aggregate calls, failures, latency and tokens per run, model and stage."""
    group_keys = ["run_id", "model", "stage"]
    valid_duration = when(col("duration") >= 0, col("duration"))
    run_tokens = F.sum("total_tokens").over(Window.partitionBy("run_id"))
    return (
        deduplicate_calls(
            calls, *group_keys, "ticket_id", "failed", "duration", *TOKEN_FIELDS
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("failures"),
            count_distinct("ticket_id").alias("tickets"),
            avg(valid_duration).alias("mean_duration"),
            F.max(valid_duration).alias("max_duration"),
            total("prompt_tokens").alias("prompt_tokens"),
            total("completion_tokens").alias("completion_tokens"),
            total("total_tokens").alias("total_tokens"),
        )
        .withColumn("token_share", try_divide("total_tokens", run_tokens))
    )


def peak_load_report(calls: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Return the peak call and token counts over a sliding window, per model and UTC day.

    Calls are pre-aggregated per second, and each day's last seconds are replicated into the next
    day so that windows can span midnight. Each window partition therefore holds at most one row
    per second of one day plus that overlap, regardless of call volume.
    """
    per_second = (
        deduplicate_calls(calls, "model", "created", "total_tokens", "error_code")
        .groupBy("model", "created")
        .agg(
            count("*").alias("calls"),
            total("total_tokens").alias("tokens"),
            count_if(col("error_code") == "rate_limit").alias("rate_limited"),
        )
    )
    created = col("created")
    spanned_days = sequence(
        epoch_day(created), epoch_day(created + (window_seconds - 1))
    )
    sliding_window = (
        Window.partitionBy("model", "day")
        .orderBy(created)
        .rangeBetween(1 - window_seconds, 0)
    )

    def aggregate_peak(metric: str) -> list[Column]:
        first_peak_at = max_by(created, struct(metric, -created))
        return [
            F.max(metric).alias(f"peak_{metric}"),
            first_peak_at.alias(f"peak_{metric}_at"),
        ]

    return (
        per_second.withColumn("day", explode(spanned_days))
        .withColumns(
            {
                metric: F.sum(metric).over(sliding_window)
                for metric in ("calls", "tokens")
            }
        )
        .filter(col("day") == epoch_day(created))
        .groupBy("model", "day")
        .agg(
            *aggregate_peak("calls"),
            *aggregate_peak("tokens"),
            F.sum("rate_limited").alias("rate_limited"),
        )
        .withColumn("day", date_from_unix_date("day"))
        .withColumnRenamed("day", "call_day")
    )


def scored_answers(calls: DataFrame) -> DataFrame:
    """Parse each answered labelling call into its status, category, confidence and band."""
    answered_calls = calls.filter(
        col("stage").isin(*LABEL_STAGES) & col("answer").isNotNull()
    )
    return (
        deduplicate_calls(answered_calls, "answer")
        .select("call_id", scored_answer("answer").alias("parsed"))
        .select("call_id", "parsed.*")
        .withColumn("band", confidence_band("confidence"))
    )


def replay_answers(calls: DataFrame, edges: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rebuild each ticket's prediction from its latest logged answers and the given lookups."""

    def get_latest_answer(stage: str) -> Column:
        sort_key = when(col("stage") == stage, struct("created", "call_id"))
        return max_by("answer", sort_key).alias(stage)

    answers = (
        calls.filter(col("error_code").isNull() & col("answer").isNotNull())
        .filter(col("stage").isin(*LABEL_STAGES))
        .groupBy(*RUN_TICKET_KEY)
        .agg(*map(get_latest_answer, LABEL_STAGES))
        .filter(col("level_1").isNotNull())
        .withColumns({stage: answer_label(stage) for stage in LABEL_STAGES})
    )
    valid_routes = routes(edges)
    routed_answers = with_membership(
        answers, valid_routes.select("level_1"), "routed"
    ).withColumn(
        "level_2", when(col("routed"), col("level_2")).otherwise(col("level_1"))
    )
    return with_canonical_label(
        with_membership(routed_answers, valid_routes, "in_options"), aliases
    ).select(
        *RUN_TICKET_KEY,
        "level_1",
        "routed",
        "level_2",
        "in_options",
        "level_2_category_2",
    )


def unfinished_tickets(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """Return tickets whose latest call failed or needs a follow-up call, with the next stage to run."""
    level_1_answer = when(col("stage") == "level_1", col("answer")).alias(
        "first_choice"
    )
    latest_call = max_by(
        struct("stage", "failed", "first_choice"), struct("created", "call_id")
    )
    tickets = (
        deduplicate_calls(
            calls,
            *RUN_TICKET_KEY,
            "stage",
            "created",
            "failed",
            "total_tokens",
            level_1_answer,
        )
        .groupBy(*RUN_TICKET_KEY)
        .agg(latest_call.alias("last"), total("total_tokens").alias("spent_tokens"))
        .select("*", "last.*")
        .withColumn("level_1", answer_label("first_choice"))
    )
    next_stage = (
        when(col("failed"), col("stage"))
        .when(col("stage") == "summary", "level_1")
        .when(col("routed"), "level_2")
    )
    reason = when(col("failed"), "failed").otherwise("stopped")
    return (
        with_membership(tickets, routes(edges).select("level_1"), "routed")
        .select(
            *RUN_TICKET_KEY,
            next_stage.alias("next_stage"),
            reason.alias("reason"),
            "spent_tokens",
        )
        .filter(col("next_stage").isNotNull())
    )
