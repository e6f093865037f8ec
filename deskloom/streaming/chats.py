"""Incremental sessionization of chat messages that may arrive out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from deskloom.operators.transcripts import (
    SESSION_GAP,
    sessions,
    filter_transcript_turns,
)
from deskloom.sources.scratch import materialize
from deskloom.sources.store import Commit, Store
from deskloom.streaming.feeds import commit_batches

SESSION_KEY = ["ticket_id", "started_at"]


def track_sessions(
    turns: DataFrame,
    store: Store,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch to `messages` and upsert the `sessions` that it starts, extends or merges.

    A late message can merge two sessions at any time. Spark's session windows would have to drop
    it or re-emit all sessions after every batch, so the history is kept in tables instead. Each
    batch reads only as far back as the sessions within `gap` of its own messages.
    """

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        messages = commit.append("messages", batch_df)
        affected_sessions = None
        if store.has("sessions"):
            sent_at = col("sent_at")
            gap_intervals = messages.select("ticket_id", sent_at - gap, sent_at + gap)
            existing_sessions = store.read("sessions").select(*SESSION_KEY, "ended_at")
            affected_sessions = materialize(
                _filter_overlapping(
                    existing_sessions, "started_at", "ended_at", gap_intervals
                )
            )
            existing_messages = _filter_overlapping(
                store.read("messages"), "sent_at", "sent_at", affected_sessions
            )
            messages = messages.unionByName(existing_messages)
        commit.upsert(
            "sessions", sessions(messages, gap), SESSION_KEY, removed=affected_sessions
        )

    return commit_batches(
        filter_transcript_turns(turns), store, write_batch, every=every
    )


def _filter_overlapping(
    df: DataFrame, start_col: str, end_col: str, intervals: DataFrame
) -> DataFrame:
    """Keep rows that overlap the overall time range of their ticket's (ticket, since, until) `intervals`."""
    time_ranges = (
        intervals.toDF("ticket", "since", "until")
        .groupBy("ticket")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    # Use the earliest timestamp as a literal so predicate pushdown can skip older files.
    min_start_micros = intervals.agg(unix_micros(F.min(intervals[1]))).first()[0]
    recent_df = df.filter(
        col(end_col) >= timestamp_micros(lit(min_start_micros).cast("bigint"))
    )
    overlaps = (col(end_col) >= col("since")) & (col(start_col) <= col("until"))
    return recent_df.join(
        time_ranges, (col("ticket_id") == col("ticket")) & overlaps, "left_semi"
    )
