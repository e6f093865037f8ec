"""Jobs that ingest ticket exports and result files, and maintain the latest row per ticket."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    max_by,
    raise_error,
    struct,
    to_json,
    when,
    xxhash64,
)

from deskloom.functions.cells import cell_value
from deskloom.functions.names import column_refs
from deskloom.operators.joins import broadcast_if_small, distinct_keys, latest_per_key
from deskloom.operators.tickets import GROUND_TRUTH_RENAMES, screen
from deskloom.plans.parallel import run_concurrently
from deskloom.plans.result import JobResult
from deskloom.sources import result_files
from deskloom.sources.csv_files import file_header
from deskloom.sources.folders import read_folder
from deskloom.sources.scratch import stage
from deskloom.sources.store import Store
from deskloom.sources.tables import (
    CONFIDENCE_COLUMNS,
    SCHEMAS,
    conform,
    require_columns,
)

# The columns of the help desk's CSV export, in order.
EXPORT_COLUMNS = (
    "row_no",
    "ticket_id",
    "text",
    "new_category_1",
    "new_category_2",
    "new_department",
    "old_category_2",
)
TICKET = ["ticket_id"]
# 1-based row index column for batches without `row_no`.
PLACE_IN_BATCH = "place_in_batch"
# Prediction batches below this threshold are always upserted incrementally.
LARGE_BATCH_ROWS = 100_000


def import_tickets(spark: SparkSession, export: str, output: str) -> JobResult:
    """Load a ticket CSV export into the typed `tickets` table, overwriting any previous import.

    `export` is a `.csv` file or a folder of them; large files are split across tasks. A header mismatch,
    malformed record or unsupported file type fails the job and leaves the previous import intact.
    """
    expected_header = [file_header(name) for name in EXPORT_COLUMNS]
    error_message = (
        when(col("status") == "ignored", "it is no top-level .csv file")
        .when(
            col("header") != lit(expected_header),
            f"its header does not conform to {','.join(expected_header)}",
        )
        .otherwise(
            concat("problem", lit(" in record "), col("record_no").cast("string"))
        )
    )
    is_record = when(error_message.isNull(), isnotnull("record_no"))
    validation_error = raise_error(
        concat(lit("cannot import "), "file_path", lit(": "), error_message)
    )
    records = result_files.split_records(read_folder(spark, export)).filter(
        is_record.otherwise(validation_error)
    )
    cells = {name: get("cells", index) for index, name in enumerate(EXPORT_COLUMNS)}
    tickets = records.select(
        *(
            cell_value(cells[name], SCHEMAS["tickets"][name]).alias(name)
            for name in cells
        )
    )
    store = Store(spark, output)
    with store.commit() as commit:
        return JobResult(store, commit.replace("tickets", tickets))


def scan_folder(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Load a folder's CSV files into one raw `records` table, regardless of their schemas.

    Each record has a `source_file`, a `record_no` within that file, the file's `header` and a `status`.
    Records with status `ok` also have `cells`. Malformed records (with their raw text) and ignored or
    empty files are listed in `rejects` with a reason.
    """
    records = stage(result_files.split_records(read_folder(spark, folder)))
    problem = col("problem")
    status = when(problem == "unclosed_quote", "open_quote").otherwise(
        coalesce(problem, lit("ok"))
    )
    raw_records = records.filter(isnotnull("record_no")).select(
        col("file_path").alias("source_file"),
        "record_no",
        status.alias("status"),
        "header",
        "cells",
    )
    store = Store(spark, output)
    with store.commit() as commit:
        commit.replace(
            "rejects",
            result_files.rejects(records).filter("reason != 'label_column_missing'"),
        )
        return JobResult(store, commit.replace("records", raw_records))


def validate_tickets(tickets: DataFrame, aliases: DataFrame, output: str) -> JobResult:
    """Split an export into `eligible` rows with `gt_` labels and `quarantine` rows with rejection reasons."""
    screened = screen(tickets, aliases)
    is_eligible = col("status") == "eligible"
    store = Store(tickets.sparkSession, output)
    with store.commit() as commit:
        eligible_tickets = commit.replace(
            "eligible",
            screened.filter(is_eligible).withColumnsRenamed(GROUND_TRUTH_RENAMES),
        )
        quarantined = commit.replace("quarantine", screened.filter(~is_eligible))
    return JobResult(
        store, quarantined.unionByName(eligible_tickets.toDF(*screened.columns))
    )


def upsert_tickets(batch: DataFrame, output: str) -> JobResult:
    """Upsert a batch of export rows into `tickets`, keeping the row with the highest `row_no` per ticket.

    `versions` counts a ticket's rows and `relabelled` indicates whether their labels differ. Processed row
    numbers are tracked in `applied`, so batches may overlap, be replayed or arrive out of order. Rows
    without a ticket id go to `quarantine`. Only the tickets in the batch are written.

    A batch without `row_no` must have `place_in_batch`, and is treated as newer than all previous rows.
    It is identified by a content hash, so replaying it is also idempotent.

    Exports may add or drop columns. Columns missing from a ticket's latest row are null.
    """
    store = Store(batch.sparkSession, output)
    if "row_no" not in batch.columns:
        batch = _assign_batch_row_numbers(
            require_columns(batch, [PLACE_IN_BATCH]), store
        )
    new_rows = _filter_unapplied_rows(batch, store)
    has_id = col("ticket_id").isNotNull()
    label = col("new_category_2")
    history_columns = {
        "versions": lit(1).cast("bigint"),
        "least_label": label,
        "greatest_label": label,
    }
    incoming = store.fitted(
        "tickets", new_rows.filter(has_id).withColumns(history_columns)
    )
    existing = store.read("tickets", among=distinct_keys(batch, TICKET), like=incoming)
    latest_row = max_by(
        struct(*column_refs(incoming.drop("ticket_id", *history_columns))), "row_no"
    )
    merged = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy("ticket_id")
        .agg(
            latest_row.alias("newest"),
            F.sum("versions").alias("versions"),
            F.min("least_label").alias("least_label"),
            F.max("greatest_label").alias("greatest_label"),
        )
        .select("ticket_id", "newest.*", "versions", "least_label", "greatest_label")
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            lambda: commit.upsert("tickets", merged, TICKET),
            lambda: commit.append("quarantine", new_rows.filter(~has_id)),
            lambda: commit.append("applied", new_rows.select("row_no")),
        )
    is_relabelled = ~col("least_label").eqNullSafe(col("greatest_label"))
    current_tickets = store.read("tickets").withColumn("relabelled", is_relabelled)
    return JobResult(store, current_tickets.drop("least_label", "greatest_label"))


def _assign_batch_row_numbers(batch: DataFrame, store: Store) -> DataFrame:
    """Assign `row_no` from the range stored in `batches` for this content hash, reserving one for a new batch."""
    batch_size, digest = batch.agg(
        F.count("*"), bit_xor(xxhash64(to_json(struct("*"))))
    ).first()
    entry = store.spark.range(1).select(
        *(lit(value).cast("bigint") for value in (digest, batch_size))
    )
    entry = entry.toDF("digest", "row_no")
    batches = store.read("batches", like=entry)
    reservation = batches.filter(col("digest").eqNullSafe(digest))
    if reservation.isEmpty():
        allocated = batches.select("row_no").union(
            store.read("applied", like=entry.select("row_no"))
        )
        with store.commit() as commit:
            reservation = commit.append(
                "batches",
                entry.withColumn("row_no", col("row_no") + _row_range(allocated)[1]),
            )
    row_no = col(PLACE_IN_BATCH) + (reservation.first().row_no - batch_size)
    return batch.withColumn("row_no", row_no).drop(PLACE_IN_BATCH)


def _filter_unapplied_rows(batch: DataFrame, store: Store) -> DataFrame:
    """Drop already applied rows. `row_no` increases over time, so the range filter skips nearly all older files."""
    if not store.has("applied"):
        return batch
    min_row_no, max_row_no = _row_range(batch)
    applied = store.read("applied").filter(
        col("row_no").between(min_row_no, max_row_no)
    )
    return batch.join(broadcast_if_small(applied), "row_no", "left_anti")


def _row_range(rows: DataFrame) -> tuple[int, int]:
    min_row_no, max_row_no = rows.agg(F.min("row_no"), F.max("row_no")).first()
    return (0, 0) if min_row_no is None else (min_row_no, max_row_no)


def merge_predictions(
    batch: DataFrame, output: str, wins_ties: bool = False
) -> JobResult:
    """Merge a batch of predictions into `latest`, keeping the latest valid prediction per ticket.

    Rows are ordered by `run_at` and then `row_no`, so late-arriving files from older runs and replayed
    batches replace nothing. If `wins_ties` is set, the batch takes precedence over others with the same `run_at`.
    Rows without a ticket id or a label are saved to `unusable`.

    A large batch with at least as many rows as the stored table triggers a full rewrite of `latest`, so
    each text is shuffled and written only once. Other batches upsert only their own tickets.
    """
    store = Store(batch.sparkSession, output)
    batch = conform(batch, "predictions", CONFIDENCE_COLUMNS)
    is_valid = col("ticket_id").isNotNull() & col("level_2_category_2").isNotNull()
    incoming = batch.filter(is_valid).withColumn("wins_ties", lit(wins_ties))
    incoming_count = incoming.count()
    parts = store.parts("latest")
    should_rewrite = incoming_count >= LARGE_BATCH_ROWS and (
        not parts or incoming_count >= store.read_parts("latest", parts).count()
    )
    existing = store.read(
        "latest",
        among=None if should_rewrite else distinct_keys(batch, TICKET),
        like=incoming,
    )
    combined = incoming.withColumn("arrived", lit(True)).unionByName(
        existing.withColumn("arrived", lit(False))
    )
    merged = latest_per_key(
        combined, TICKET, ["run_at", "wins_ties", "row_no", "arrived"]
    ).drop("arrived")
    with store.commit() as commit:
        save = (
            partial(commit.replace_base, most_rows=2 * incoming_count)
            if should_rewrite
            else commit.upsert
        )
        run_concurrently(
            store.spark,
            lambda: save("latest", merged, TICKET),
            lambda: commit.upsert(
                "unusable", batch.filter(~is_valid), ["source_file", "row_no"]
            ),
        )
    return JobResult(store, store.read("latest"))


def split_into_batches(rows: DataFrame, count: int) -> Iterator[DataFrame]:
    """Split a backlog into at most `count` consecutive `row_no` ranges for incremental merging."""
    min_row_no, max_row_no = _row_range(rows)
    stride = (max_row_no - min_row_no) // count + 1
    for start in range(min_row_no, max_row_no + 1, stride):
        yield rows.filter(
            col("row_no").between(start, min(start + stride - 1, max_row_no))
        )
