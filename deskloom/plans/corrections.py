"""An append-only prediction log: each corrected export adds entries, and existing ones are never rewritten."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from deskloom.models.base import Models
from deskloom.models.prompts import CAUSE_FIRST, Prompts
from deskloom.operators.joins import broadcast_if_small, with_membership
from deskloom.operators.labelling import reset_call_log
from deskloom.operators.taxonomy import Taxonomy
from deskloom.operators.tickets import (
    GROUND_TRUTH_RENAMES,
    as_ground_truth,
    latest_ticket_rows,
    screen,
)
from deskloom.plans.classify import (
    PREDICTED_LABEL_COLUMNS,
    PREDICTION_COLUMNS,
    TICKET_COLUMNS,
    build_classification_steps,
)
from deskloom.plans.result import JobResult
from deskloom.plans.waves import save_in_waves
from deskloom.sources.csv_files import write_csv
from deskloom.sources.scratch import stage
from deskloom.sources.store import Commit, Store
from deskloom.sources.tables import CONFIDENCE_COLUMNS, SCHEMAS, require_columns

LABELLED = "labelled"
FAILED = "failed"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"
# Model output columns, which are carried forward to corrected entries.
ANSWER_COLUMNS = ("summary", *PREDICTED_LABEL_COLUMNS, *CONFIDENCE_COLUMNS)


def append_corrections(
    export: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    prompts: Prompts = CAUSE_FIRST,
) -> JobResult:
    """Detect changes in each ticket's latest row in `export` and append them to `entries` and `entries_csv`.

    Handles both the initial load and incremental runs, adding at most one entry per ticket:

    - `labelled`: an eligible chat that is new, changed or previously failed, or whose model, prompts or
      lookups have changed. Recorded as `failed` if a model call fails.
    - `corrected`: the ground truth has changed, or the ticket is eligible again. The prediction is reused.
    - `withdrawn`: the ticket has an existing entry but is no longer eligible.

    Only the first case calls the model. Tickets missing from `export` are unchanged, so it may contain
    just a delta, and an interrupted run can safely be rerun. Rows without a ticket id are written to
    `quarantine` only once. Returns the result of `read_all_entries`.
    """
    require_columns(export, TICKET_COLUMNS, "tickets")
    store = Store(export.sparkSession, output)
    steps = build_classification_steps(taxonomy, model, prompts)
    config_hash = hashlib.sha256(
        "\n".join(step.fingerprint for step in steps).encode()
    ).hexdigest()
    digest = unhex(sha2(concat(lit(config_hash), "text"), 256))
    null_answers = {
        name: lit(None).cast(SCHEMAS["predictions"][name]) for name in ANSWER_COLUMNS
    }
    rows = reset_call_log(as_ground_truth(export)).withColumn("request_digest", digest)
    existing = store.read(
        "entries",
        like=rows.withColumns({"run_no": lit(0), "action": lit(""), **null_answers}),
    )

    def append_entries(entries: DataFrame, commit: Commit) -> None:
        missing_columns = {
            name: null
            for name, null in null_answers.items()
            if name not in entries.columns
        }
        action = when(col("error").isNull(), col("action")).otherwise(FAILED)
        appended = commit.append(
            "entries",
            entries.withColumns({**missing_columns, "action": action}).select(
                existing.columns
            ),
        )
        write_csv(
            appended.select("run_no", "action", *PREDICTION_COLUMNS),
            commit.folder("entries_csv"),
        )

    pending = stage(
        _plan_pending_actions(screen(export, taxonomy.aliases), digest, existing)
    )
    rows = rows.withColumn(
        "run_no", lit((existing.agg(F.max("run_no")).first()[0] or 0) + 1)
    )
    _quarantine_rows(export.filter(col("ticket_id").isNull()), store)
    if not (metadata_updates := pending.filter(col("action") != LABELLED)).isEmpty():
        with store.commit() as commit:
            append_entries(
                rows.join(
                    broadcast_if_small(_with_saved_answers(metadata_updates, existing)),
                    "row_no",
                ),
                commit,
            )
    to_classify = broadcast_if_small(
        pending.filter(col("action") == LABELLED).select("row_no", "action")
    )
    save_in_waves(
        rows.join(to_classify, "row_no"),
        steps,
        store,
        append_entries,
        even_empty=not store.has("entries"),
    )
    return JobResult(store, read_all_entries(store))


def read_all_entries(store: Store) -> DataFrame:
    """Read all entries, flagging each ticket's latest as `is_last`, and as `is_current` if it has a prediction."""
    entries = store.read("entries")
    runs = entries.groupBy("ticket_id").agg(collect_list("run_no").alias("runs"))
    outdated = runs.select(
        "ticket_id", explode(array_remove("runs", array_max("runs"))).alias("run_no")
    )
    is_last = ~col("outdated")
    flags = {
        "is_last": is_last,
        "is_current": is_last & col("level_2_category_2").isNotNull(),
    }
    return (
        with_membership(entries, outdated, "outdated")
        .withColumns(flags)
        .drop("outdated")
    )


def read_current_predictions(store: Store) -> DataFrame:
    """Return one row per ticket that has a current prediction, with its latest ground truth labels."""
    return read_all_entries(store).filter("is_current").drop("is_last", "is_current")


def _plan_pending_actions(
    screened: DataFrame, digest: Column, existing: DataFrame
) -> DataFrame:
    """Determine the `action` for each ticket's latest row and which run's prediction to reuse, without shuffling text."""
    tracked_columns = {"labels": array(*GROUND_TRUTH_RENAMES), "digest": digest}
    latest_rows = latest_ticket_rows(
        screened.withColumns(tracked_columns), "status", *tracked_columns
    )
    answer_run_no = when(col("action").isin(LABELLED, CORRECTED), col("run_no"))
    history = existing.groupBy("ticket_id").agg(
        max_by(
            struct("action", array(*GROUND_TRUTH_RENAMES.values()).alias("labels")),
            "run_no",
        ).alias("last"),
        max_by(struct("request_digest", "run_no"), answer_run_no).alias("answer"),
    )
    last_entry = col("last")
    last_answer = col("answer")
    action = (
        when(
            col("status") != "eligible",
            when(last_entry["action"] != WITHDRAWN, WITHDRAWN),
        )
        .when(
            (last_entry["action"] == FAILED)
            | ~last_answer["request_digest"].eqNullSafe(col("digest")),
            LABELLED,
        )
        .when(
            (last_entry["action"] == WITHDRAWN)
            | (last_entry["labels"] != col("labels")),
            CORRECTED,
        )
    )
    return (
        latest_rows.join(history, "ticket_id", "left")
        .withColumn("action", action)
        .filter(col("action").isNotNull())
        .select(
            "ticket_id",
            "row_no",
            "action",
            when(col("action") == CORRECTED, last_answer["run_no"]).alias("run_no"),
        )
    )


def _with_saved_answers(pending: DataFrame, existing: DataFrame) -> DataFrame:
    corrected = broadcast_if_small(pending.filter(col("action") == CORRECTED))
    answers = existing.select("ticket_id", "run_no", *ANSWER_COLUMNS).join(
        corrected, ["ticket_id", "run_no"]
    )
    withdrawn = pending.filter(col("action") == WITHDRAWN)
    return answers.unionByName(withdrawn, allowMissingColumns=True).drop(
        "ticket_id", "run_no"
    )


def _quarantine_rows(invalid_rows: DataFrame, store: Store) -> None:
    existing = store.read("quarantine", like=invalid_rows)
    new_rows = invalid_rows.join(existing.select("row_no"), "row_no", "left_anti")
    if not store.has("quarantine") or not new_rows.isEmpty():
        with store.commit() as commit:
            commit.append("quarantine", new_rows)
