"""Build transcripts from a feed of individual messages.

Messages are first sorted and concatenated into partial transcripts, one per chat and time bucket.
This spreads very long chats across tasks, so the final aggregation only concatenates the partials.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
)

from deskloom.functions.times import period_start

SPEAKERS = ("user", "agent")
SESSION_GAP = timedelta(minutes=30)


def filter_transcript_turns(turns: DataFrame) -> DataFrame:
    """Return user and agent messages with non-null text."""
    return turns.filter(col("speaker").isin(*SPEAKERS) & col("text").isNotNull())


def transcripts(turns: DataFrame) -> DataFrame:
    """Build one `speaker: text` transcript per ticket, deduplicated and ordered by send time."""
    return (
        _build_partial_transcripts(turns, SESSION_GAP)
        .groupBy("ticket_id")
        .agg(*_transcript_aggregates())
    )


def sessions(turns: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Build one transcript per session. Inactivity longer than `gap` starts a new session.

    A time bucket of length `gap` cannot contain a session boundary, so sessions are derived from
    each bucket's first and last timestamps, without shuffling any text.
    """
    ticket_window = Window.partitionBy("ticket_id").orderBy("stretch")
    idle_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(ticket_window)
    )
    bucket_sessions = (
        _group_by_time_bucket(turns, gap)
        .agg(F.min("sent_at").alias("started_at"), F.max("sent_at").alias("ended_at"))
        .withColumn("reopened", idle_micros > _to_micros(gap))
        .select(
            "ticket_id",
            "stretch",
            count_if("reopened").over(ticket_window).alias("session"),
        )
    )
    return (
        _build_partial_transcripts(turns, gap)
        .join(bucket_sessions, ["ticket_id", "stretch"])
        .groupBy("ticket_id", "session")
        .agg(*_transcript_aggregates())
        .drop("session")
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _group_by_time_bucket(turns: DataFrame, bucket_size: timedelta) -> GroupedData:
    bucket_start = period_start(unix_micros("sent_at"), _to_micros(bucket_size))
    return filter_transcript_turns(turns).groupBy(
        "ticket_id", bucket_start.alias("stretch")
    )


def _build_partial_transcripts(turns: DataFrame, bucket_size: timedelta) -> DataFrame:
    messages = sort_array(
        collect_set(struct("sent_at", "message_id", "speaker", "text"))
    )
    lines = transform(
        "messages", lambda msg: concat(msg["speaker"], lit(": "), msg["text"])
    )
    user_turns = F.filter("messages.speaker", lambda speaker: speaker == "user")
    return (
        _group_by_time_bucket(turns, bucket_size)
        .agg(messages.alias("messages"))
        .select(
            "ticket_id",
            "stretch",
            array_join(lines, "\n").alias("passage"),
            size("messages").alias("turns"),
            size(user_turns).alias("user_turns"),
            array_min("messages.sent_at").alias("started_at"),
            array_max("messages.sent_at").alias("ended_at"),
        )
    )


def _transcript_aggregates() -> list[Column]:
    sorted_partials = sort_array(collect_list(struct("stretch", "passage")))
    return [
        array_join(sorted_partials["passage"], "\n").alias("transcript"),
        F.sum("turns").alias("turns"),
        F.sum("user_turns").alias("user_turns"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
