"""Tests that streaming jobs recover from crashes around commits and match the batch result."""

from __future__ import annotations

import os
from functools import partial

import pyarrow.parquet as pq
import pytest

from deskloom.models import KeywordModel
from deskloom.operators.taxonomy import Taxonomy
from deskloom.queries import streams
from deskloom.sources import store as store_module
from deskloom.sources.store import Store
from deskloom.sources.tables import load
from deskloom.streaming import accuracy, chats, classify, usage
from deskloom.streaming.feeds import STREAM_SETTINGS, read_feed, replay
from tests.support import (
    assert_same_table,
    at,
    make_df,
    run_sql,
    crash_after_commit,
    crash_before_commit,
    table,
    collect_sorted,
)

# Maps each output dataset to its source tables, streaming job and SQL for the expected final state.
JOBS = {
    "predictions": (["tickets"], classify.classify_stream, streams.STREAM_CLASSIFY_SQL),
    "report": (
        ["predictions"],
        accuracy.track_confusions,
        streams.STREAM_CONFUSIONS_SQL,
    ),
    "scores": (
        ["predictions", "tickets"],
        accuracy.track_corrected_scores,
        streams.STREAM_RESCORE_CORRECTIONS_SQL,
    ),
    "usage_windows": (
        ["model_calls"],
        usage.track_usage_windows,
        streams.STREAM_USAGE_WINDOWS_SQL,
    ),
    "ticket_usage": (
        ["model_calls"],
        usage.track_ticket_usage,
        streams.STREAM_TICKET_USAGE_SQL,
    ),
    "sessions": (
        ["chat_turns"],
        chats.track_sessions,
        streams.STREAM_CHAT_SESSIONS_SQL,
    ),
}


@pytest.mark.parametrize("dataset", JOBS)
def test_input_is_processed_exactly_once_after_empty_first_batch_and_restarts(
    spark, awkward_dir, tmp_path, output, dataset
):
    source_tables, job, expected_sql = JOBS[dataset]
    if job is classify.classify_stream:
        job = partial(
            job, taxonomy=Taxonomy.load(spark, awkward_dir), model=KeywordModel()
        )
    store = Store(spark, output)
    settings_before = {name: spark.conf.get(name, None) for name in STREAM_SETTINGS}

    def write_batch(offset: int, count: int) -> None:
        for name in source_tables:
            (tmp_path / name).mkdir(exist_ok=True)
            batch = pq.read_table(f"{awkward_dir}/{name}.parquet").slice(offset, count)
            pq.write_table(batch, tmp_path / name / f"{offset}-{count}.parquet")

    def run_stream() -> None:
        feeds = [read_feed(spark, str(tmp_path / name), name) for name in source_tables]
        job(*feeds, store=store).awaitTermination()

    write_batch(0, 0)
    run_stream()
    assert store.read(dataset).isEmpty()
    write_batch(0, 250)
    with crash_after_commit():
        run_stream()
    write_batch(250, 10_000)
    with crash_before_commit():
        run_stream()
    run_stream()

    expected = run_sql(expected_sql, awkward_dir)
    actual_df = (
        accuracy.confusion_report(store) if dataset == "report" else store.read(dataset)
    )
    assert_same_table(actual_df.select(expected.column_names), expected)
    assert len(store.commit_ids()) == 3
    assert settings_before == {
        name: spark.conf.get(name, None) for name in STREAM_SETTINGS
    }
    if dataset == "predictions":
        assert collect_sorted(store.read("errors")) == collect_sorted(
            store.read(dataset).filter("NOT is_match")
        )


def test_small_micro_batches_are_compacted_and_store_each_ticket_once(
    spark, awkward_dir, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_TO_MERGE", 2)
    store = Store(spark, output)
    feed = replay(load(spark, awkward_dir, "tickets"), batches=6)
    classify.classify_stream(
        feed, Taxonomy.load(spark, awkward_dir), store, KeywordModel()
    ).awaitTermination()
    expected = run_sql(streams.STREAM_CLASSIFY_SQL, awkward_dir)
    predictions_df = store.read("predictions")
    assert_same_table(predictions_df.select(expected.column_names), expected)
    assert collect_sorted(store.read("errors"), "row_no") == collect_sorted(
        predictions_df.filter("NOT is_match"), "row_no"
    )
    assert (
        len(store.commit_ids()) > 6
        and max(map(len, map(store.parts, ("predictions", "errors")))) <= 2
    )


def test_late_message_merges_two_sessions(spark, tmp_path, output):
    store = Store(spark, output)
    feed_path = str(tmp_path / "turns")

    def ingest_and_collect_transcripts(*minutes: int) -> list[tuple]:
        # Synthetic messages whose text is the minute at which they were sent.
        turns = [
            (minute, 1, at(minutes=minute), "user", str(minute)) for minute in minutes
        ]
        table(spark, "chat_turns", turns).write.mode("append").parquet(feed_path)
        chats.track_sessions(
            read_feed(spark, feed_path, "chat_turns"), store
        ).awaitTermination()
        return collect_sorted(store.read("sessions"), "transcript")

    assert ingest_and_collect_transcripts(0, 60, 91) == [
        ("user: 0",),
        ("user: 60",),
        ("user: 91",),
    ]
    assert ingest_and_collect_transcripts(30, 60) == [
        ("user: 0\nuser: 30\nuser: 60",),
        ("user: 91",),
    ]
    assert ingest_and_collect_transcripts(-30) == [
        ("user: -30\nuser: 0\nuser: 30\nuser: 60",),
        ("user: 91",),
    ]
    delta_df = spark.read.parquet(store.folders("sessions")[-1])
    assert collect_sorted(delta_df, "started_at", "turns") == [
        (at(minutes=-30), 4),
        (at(minutes=0), None),
    ]


def test_unknown_predictions_are_grouped_under_invalid_label(spark, output):
    answers = ["OOS (OUT OF STOCK)", "made up", "also made up", None]
    predictions_df = table(
        spark,
        "predictions",
        [{"level_2_category_2": a} for a in answers],
        gt_category_2="OOS",
    )
    store = Store(spark, output)
    known_labels_df = make_df(spark, "label string", [("OOS",)])
    accuracy.track_confusions(
        replay(predictions_df, batches=2), store, known_labels=known_labels_df
    ).awaitTermination()
    report = collect_sorted(
        accuracy.confusion_report(store), "prediction", "row_count", "percent_of_all"
    )
    assert report == [(accuracy.INVALID_LABEL, 2, 50), ("OOS", 1, 25)]
    assert len(store.commit_ids()) == 2


def make_batched_feed(spark, folder, table_name: str, batches: list[list[dict]]):
    """Create a file stream for a declared table that emits the given micro-batches in order."""
    (folder / table_name).mkdir()
    for index, rows in enumerate(batches):
        pq.write_table(
            table(spark, table_name, rows).toArrow(),
            folder / table_name / f"{index}.parquet",
        )
        os.utime(folder / table_name / f"{index}.parquet", (1_700_000_000 + index,) * 2)
    return read_feed(spark, str(folder / table_name), table_name, files_per_batch=1)


def test_count_rows_written_per_batch_do_not_grow_with_history(spark, tmp_path, output):
    batches = [
        [
            {"gt_category_2": "A", "level_2_category_2": label}
            for label in ("A", f"new {n}")
        ]
        for n in range(20)
    ]
    store = Store(spark, output)
    accuracy.track_confusions(
        make_batched_feed(spark, tmp_path, "predictions", batches), store
    ).awaitTermination()
    delta_folders = [
        folder
        for folder in store.superseded("report") + store.folders("report")
        if "_full" not in folder
    ]
    # The first batch created the base, and the seventeenth was compacted into it.
    assert [pq.read_table(folder).num_rows for folder in delta_folders] == [4] * 18
    assert collect_sorted(
        accuracy.confusion_report(store), "row_count", "percent_of_all"
    ) == [(1, 2.5)] * 20 + [(20, 50)]


def test_predictions_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, output, monkeypatch
):
    scanned_row_counts = []
    original_earlier_answers = accuracy._earlier_answers

    def spy_earlier_answers(*args, **kwargs):
        df = original_earlier_answers(*args, **kwargs)
        scanned_row_counts.append(
            sum(
                pq.read_table(file.removeprefix("file://")).num_rows
                for file in df.inputFiles()
            )
        )
        return df

    monkeypatch.setattr(accuracy, "_earlier_answers", spy_earlier_answers)
    # Each batch predicts and labels five tickets; every second batch also corrects a ticket from the previous one.
    prediction_batches, label_batches = [], []
    for n in range(20):
        ticket_ids = range(5 * n, 5 * n + 5)
        prediction_batches.append(
            [
                {"ticket_id": t, "source_file": f"{n}.csv", "level_2_category_2": "A"}
                for t in ticket_ids
            ]
        )
        label_batches.append(
            [{"ticket_id": t, "row_no": n, "new_category_2": "A"} for t in ticket_ids]
        )
        label_batches[-1] += [
            {"ticket_id": ticket_ids[0] - 1, "row_no": n, "new_category_2": "B"}
        ] * (n % 2)
    feeds = [
        make_batched_feed(spark, tmp_path, *feed)
        for feed in (("predictions", prediction_batches), ("tickets", label_batches))
    ]
    store = Store(spark, output)
    accuracy.track_corrected_scores(*feeds, store).awaitTermination()
    assert scanned_row_counts == [0, 5] * 10
    assert (
        collect_sorted(store.read("scores"), "labelled", "matches")
        == [(5, 4)] * 10 + [(5, 5)] * 10
    )


@pytest.mark.parametrize("first", ["predictions", "tickets"])
def test_prediction_and_ticket_join_in_either_arrival_order(
    spark, tmp_path, output, first
):
    rows_by_table = {
        "predictions": [
            {
                "ticket_id": 1,
                "source_file": "a.csv",
                "gt_category_2": "B",
                "level_2_category_2": "A",
            }
        ],
        "tickets": [{"ticket_id": 1, "new_category_2": "A"}],
    }
    batches = {
        name: [rows, []] if name == first else [[], rows]
        for name, rows in rows_by_table.items()
    }
    store = Store(spark, output)
    feeds = [make_batched_feed(spark, tmp_path, *feed) for feed in batches.items()]
    accuracy.track_corrected_scores(*feeds, store).awaitTermination()
    assert collect_sorted(store.read("scores")) == [("a.csv", 1, 1, 1, 1, 1.0)]


def test_stream_rejects_store_written_by_another_job(spark, awkward_dir, output):
    store = Store(spark, output)
    with store.commit():
        pass
    with pytest.raises(ValueError, match="no checkpoint"):
        chats.track_sessions(read_feed(spark, awkward_dir, "chat_turns"), store)
