"""Tests for updating a run with append-only corrections. All chats are synthetic."""

from __future__ import annotations

from deskloom.plans.corrections import append_corrections, read_current_predictions
from tests.scripted_model import LABELS
from tests.support import (
    START_TIME,
    read_csv_records,
    count_written_rows,
    crash_before_commit,
    table,
    collect_sorted,
)


def export(spark, *rows: dict):
    return table(
        spark,
        "tickets",
        list(rows),
        created_at=START_TIME,
        old_category_2="Old",
        text="MONEY>REFUND",
        **LABELS,
    )


def test_each_export_appends_only_changed_records(spark, taxonomy, board, output):
    initial_rows = [
        *({"ticket_id": n} for n in (1, 2, 3, 4, None)),
        {"ticket_id": 5, "text": "VANS>LOST"},
    ]
    updates = [
        {"ticket_id": 2, "new_category_2": "Lost"},
        {"ticket_id": 3, "text": "NONE>"},
        {"ticket_id": 4, "new_department": None},
        {"ticket_id": 6, "new_category_2": "Unknown"},
    ]
    append_corrections(
        export(spark, *initial_rows),
        taxonomy,
        output,
        board.model(refuses="LOST", attempts=1),
    )
    for _ in range(2):
        store, entries_df = append_corrections(
            export(spark, *initial_rows, *updates), taxonomy, output, board.model()
        )
    columns = "ticket_id", "action", "level_2_category_2", "calls", "is_current"
    assert collect_sorted(
        entries_df.filter("run_no = 2 OR ticket_id = 5"), *columns
    ) == [
        (2, "corrected", "Refund", 0, True),
        (3, "labelled", "NONE", 2, True),
        (4, "withdrawn", None, 0, False),
        (5, "failed", None, 3, False),
        (5, "labelled", "Lost", 3, True),
    ]
    assert [
        count_written_rows(store, name)
        for name in ("entries", "entries_csv", "quarantine")
    ] == [9, 9, 1]

    append_corrections(
        export(spark, {"row_no": 99, "ticket_id": 4}), taxonomy, output, board.model()
    )
    assert collect_sorted(
        read_current_predictions(store),
        "ticket_id",
        "run_no",
        "gt_category_2",
        "summary",
    ) == [
        (1, 1, "Refund", "MONEY>REFUND"),
        (2, 2, "Lost", "MONEY>REFUND"),
        (3, 2, "Refund", "NONE>"),
        (4, 3, "Refund", "MONEY>REFUND"),
        (5, 2, "Refund", "VANS>LOST"),
    ]
    assert len(board.calls()) == 15 + 5


def test_restart_appends_only_missing_entries(spark, taxonomy, board, output):
    model = board.model(rows_per_task=2, wave_seconds=0)
    assert append_corrections(export(spark), taxonomy, output, model).rows.isEmpty()
    job_args = (
        export(spark, *({"ticket_id": n} for n in range(4))),
        taxonomy,
        output,
        model,
    )
    with crash_before_commit(after=1):
        append_corrections(*job_args)
    store, entries_df = append_corrections(*job_args)
    assert collect_sorted(entries_df, "ticket_id", "run_no") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert len(read_csv_records(store, "entries_csv")) == 4
