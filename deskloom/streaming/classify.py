"""Streaming ticket classification."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from deskloom.functions.labels import labels_match
from deskloom.models.base import Models
from deskloom.models.prompts import CAUSE_FIRST, Prompts
from deskloom.operators.evaluation import LABEL_COLUMNS
from deskloom.operators.labelling import full_call_log, reset_call_log
from deskloom.operators.taxonomy import Taxonomy
from deskloom.operators.tickets import as_ground_truth, eligible
from deskloom.plans.classify import build_classification_steps
from deskloom.plans.parallel import run_concurrently
from deskloom.plans.saved_waves import failed, unresolved_failures, filter_succeeded
from deskloom.plans.waves import save_in_waves
from deskloom.sources.scratch import materialize
from deskloom.sources.store import Commit, Store
from deskloom.streaming.feeds import start_query


def classify_stream(
    tickets: DataFrame,
    taxonomy: Taxonomy,
    store: Store,
    model: Models,
    prompts: Prompts = CAUSE_FIRST,
    every: str | None = None,
) -> StreamingQuery:
    """Append each eligible ticket to `predictions` exactly once, and also append mismatches to `errors`.

    Each batch is saved in waves. Tickets with failed model calls are logged in `failures` and retried
    from the failed call on the next batch or restart; `unlabelled` lists those still unresolved.
    Small waves are compacted as they accumulate, so a low-volume stream leaves few folders to read.
    """
    steps = build_classification_steps(taxonomy, model, prompts)
    columns = reset_call_log(as_ground_truth(tickets)).columns
    pending_retries: list[DataFrame] = []
    may_be_replayed = store.has("predictions")

    def write_wave(wave_df: DataFrame, commit: Commit) -> None:
        results_df = materialize(
            wave_df.withColumn("is_match", labels_match(*LABEL_COLUMNS))
        )
        *_, all_succeeded = run_concurrently(
            store.spark,
            lambda: commit.append("predictions", filter_succeeded(results_df)),
            lambda: commit.append(
                "errors", filter_succeeded(results_df).filter(~col("is_match"))
            ),
            lambda: failed(results_df).isEmpty(),
        )
        if not all_succeeded:
            pending_retries.append(commit.append("failures", failed(results_df)))

    def classify_pending(*incoming_dfs: DataFrame) -> None:
        retry_columns = {"call_log": full_call_log(), "error": lit(None).cast("string")}
        retry_dfs = [
            df.withColumns(retry_columns).select(*columns) for df in pending_retries
        ]
        pending_retries.clear()
        input_df = reduce(DataFrame.unionByName, [*incoming_dfs, *retry_dfs])
        save_in_waves(
            input_df, steps, store, write_wave, even_empty=not store.has("predictions")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replayed
        incoming_df = reset_call_log(
            as_ground_truth(eligible(batch_df, taxonomy.aliases))
        )
        # Only the first batch after a restart can already have been saved, fully or partially.
        for saved_df in (
            [store.read("predictions"), *pending_retries] if may_be_replayed else []
        ):
            incoming_df = incoming_df.join(saved_df, "row_no", "left_anti")
        classify_pending(incoming_df)
        may_be_replayed = False
        for dataset in ("predictions", "errors"):
            store.merge_small_parts(dataset)

    if (unresolved_df := unlabelled(store)) is not None:
        pending_retries.append(unresolved_df)
        classify_pending()
    return start_query(tickets, store, process_batch, every=every)


def unlabelled(store: Store) -> DataFrame | None:
    """Return tickets with unresolved call failures and their latest `error`, or None if no call ever failed."""
    if not store.has("failures"):
        return None
    return unresolved_failures(
        store.read("failures"), store.read("predictions"), "row_no"
    )
