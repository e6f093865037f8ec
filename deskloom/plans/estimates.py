"""Estimation jobs that persist their weights and sketches for reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskloom.operators.sketches import merge_ticket_sketches, build_ticket_sketches
from deskloom.operators.voting import beliefs, cast_votes, file_weights
from deskloom.plans.result import JobResult
from deskloom.sources.scratch import stage
from deskloom.sources.store import Store


def find_consensus(
    predictions: DataFrame, output: str, iterations: int = 10
) -> JobResult:
    """Save each result file's weight to `file_weights` and return the weighted voting results."""
    store = Store(predictions.sparkSession, output)
    votes = stage(cast_votes(predictions))
    with store.commit() as commit:
        weights = commit.replace("file_weights", file_weights(votes, iterations))
    return JobResult(store, beliefs(votes, weights))


def track_label_coverage(predictions: DataFrame, output: str) -> JobResult:
    """Upsert the `sketches` for these result files and estimate the ticket count per label.

    The estimate covers every file added so far and is computed from the sketches alone.
    """
    store = Store(predictions.sparkSession, output)
    with store.commit() as commit:
        commit.upsert("sketches", build_ticket_sketches(predictions), ["source_file"])
    return JobResult(store, merge_ticket_sketches(store.read("sketches")))
