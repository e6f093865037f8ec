"""Incremental model usage metrics from the streaming call log.

There is no watermark: a call may arrive days late or be duplicated, and must be counted exactly once.
State therefore grows by one small entry per call, and is partitioned by call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deskloom.operators.calls import RUN_TICKET_KEY, ticket_usage, usage_windows
from deskloom.sources.store import Commit, Store
from deskloom.streaming.feeds import commit_batches

WINDOW_KEY = ["model", "window_start"]


def track_usage_windows(
    calls: DataFrame, store: Store, seconds: int = 300, every: str | None = None
) -> StreamingQuery:
    """Upsert the per-model time windows changed by each batch into `usage_windows`."""

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert("usage_windows", batch_df, WINDOW_KEY)

    return commit_batches(
        usage_windows(calls, seconds), store, write_batch, "update", every
    )


def track_ticket_usage(
    calls: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the (run, ticket) usage aggregates changed by each batch into `ticket_usage`."""

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.upsert("ticket_usage", batch_df, RUN_TICKET_KEY)

    return commit_batches(ticket_usage(calls), store, write_batch, "update", every)
