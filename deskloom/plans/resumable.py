"""Resumable execution of model steps, checkpointing completed calls so they are not paid for twice."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.labelling import full_call_log, reset_call_log
from deskloom.operators.ordering import top_n_per_group
from deskloom.plans.saved_waves import (
    Export,
    SavedWaves,
    failed,
    unresolved_failures,
    filter_succeeded,
)
from deskloom.plans.waves import Step, initial_wave_size, save_in_waves
from deskloom.sources.store import Store


class FailedCallsError(RuntimeError):
    """Raised when some rows have no result because their model calls failed."""


def require_complete(df: DataFrame, store: Store) -> DataFrame:
    """Return `df`, or raise if any row failed, so partial results are not treated as complete."""
    if count := failed(df).count():
        raise FailedCallsError(
            f"the model failed on {count} rows; continue {store.root} to retry them"
        )
    return df


def run_steps(
    input_df: DataFrame,
    steps: Sequence[Step],
    store: Store,
    dataset: str,
    key: str = "row_no",
    max_rows: int | None = None,
    exports: Mapping[str, Export] | None = None,
) -> DataFrame:
    """Run `steps` on the rows of `input_df` missing from `dataset`, and return the results for `input_df`.

    Rows are committed in waves (batches), together with the `exports` of successful rows, so an
    interruption loses at most one wave. A saved row is reused while its `request_hash` (model input,
    models, prompts and lookups) is unchanged; changes to other columns are applied without a model call.
    A failed row is saved with its `error`, and the next run resumes from the failed call. Each export
    always has exactly one record per successful row.

    Each run or retry writes a row once, regardless of the run's length. An update rewrites the wave
    containing the row. Only undersized waves, left by small incremental runs, are compacted.

    `run_no` identifies the run that saved a row. `max_rows` limits the rows processed in this run,
    ordered by `key`, which must be unique and non-null.
    """
    fingerprint = lit("\n".join(step.fingerprint for step in steps))
    passthrough_json = to_json(struct(*input_df.drop(steps[0].reads).columns))
    hashes = {
        "request_hash": xxhash64(fingerprint, steps[0].reads),
        "row_hash": xxhash64(passthrough_json),
    }
    requests = input_df.withColumns(hashes)
    saved_waves = SavedWaves(store, dataset, key, exports or {})
    pending = reset_call_log(requests)
    existing_waves = saved_waves.index()
    if overlaps := existing_waves and saved_waves.reached_by(input_df, existing_waves):
        saved_waves.apply_edits(requests, overlaps)
        in_range = col(key).between(
            min(wave.first_key for wave in overlaps),
            max(wave.last_key for wave in overlaps),
        )
        pending = _get_pending_rows(pending, store.read(dataset).filter(in_range), key)
    if max_rows is not None:
        selected_keys = top_n_per_group(pending.select(key), max_rows, [key]).select(
            key
        )
        pending = pending.join(
            broadcast_if_small(selected_keys), key, "left_semi"
        ).select(*pending.columns)

    pending = pending.withColumn(
        "run_no", lit(max((wave.last_run for wave in existing_waves), default=0) + 1)
    )
    save_in_waves(
        pending, steps, store, saved_waves.save, key, even_empty=not store.has(dataset)
    )
    if not existing_waves:
        return store.read(dataset)
    saved_waves.tidy(initial_wave_size(store.spark, steps))
    results = store.read(dataset)
    return results.join(
        broadcast_if_small(input_df.select(key)), key, "left_semi"
    ).select(*results.columns)


def _get_pending_rows(requests: DataFrame, saved: DataFrame, key: str) -> DataFrame:
    """Return the `requests` that have not succeeded yet, with their call logs from previous attempts."""
    failures = unresolved_failures(failed(saved), filter_succeeded(saved), key)
    call_logs = broadcast_if_small(failures.select(key, full_call_log().alias("_log")))
    pending = requests.join(filter_succeeded(saved), key, "left_anti").join(
        call_logs, key, "left"
    )
    return pending.withColumn("call_log", coalesce("_log", "call_log")).select(
        *requests.columns
    )
