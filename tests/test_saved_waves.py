"""Tests for write amplification in runs, edits and retries. All chats are synthetic."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.functions import coalesce, col, lit, when

from deskloom.models import PRESETS, KeywordModel
from deskloom.models.prompts import ROOT_CAUSE
from deskloom.plans import classify, saved_waves, summarize
from deskloom.plans.inputs import read_input
from deskloom.plans.saved_waves import SavedWaves
from deskloom.sources.store import Store
from tests.scripted_model import reviewed, tickets
from tests.support import (
    read_csv_records,
    count_written_rows,
    crash_before_commit,
    collect_sorted,
)

THREE_ROW_WAVE_OPTIONS = {"rows_per_task": 3, "wave_seconds": 0}
MODEL = KeywordModel(max_tasks=1, **THREE_ROW_WAVE_OPTIONS)


def chats(spark, count: int = 9):
    return reviewed(
        spark,
        *({"text": f"refund {n}", "summary": "MONEY>REFUND"} for n in range(count)),
    )


def with_cell(df, row_no: int, column: str, value: str):
    return df.withColumn(
        column, when(col("row_no") == row_no, value).otherwise(col(column))
    )


def test_forty_wave_run_writes_each_prediction_and_record_once(spark, taxonomy, output):
    job_args = tickets(spark, *["my parcel"] * 120), taxonomy, output, MODEL
    for _ in range(2):
        store, result_df = classify.classify_sample(
            *job_args, sample_size=None, run_stamp="a"
        )
    assert (result_df.count(), len(store.commit_ids())) == (120, 40)
    assert {
        name: count_written_rows(store, name) for name in store.datasets()
    } == dict.fromkeys(["errors", "errors_csv", "predictions", "predictions_csv"], 120)


def test_single_edit_rewrites_one_wave_and_its_export(spark, output):
    def run_and_count_writes(input_df) -> int:
        store, result_df = summarize.resummarize(input_df, output, MODEL, run_stamp="a")
        expected = collect_sorted(input_df, "text", coalesce("gt_department", lit("")))
        assert (
            sorted(
                (row["text"], row["gt_department"])
                for row in read_csv_records(store, "summaries_csv")
            )
            == expected
        )
        assert collect_sorted(result_df, *classify.REVIEWED_COLUMNS) == collect_sorted(
            input_df, *classify.REVIEWED_COLUMNS
        )
        assert count_written_rows(store, "summaries") == count_written_rows(
            store, "summaries_csv"
        )
        return count_written_rows(store, "summaries")

    chats_df = chats(spark)
    assert run_and_count_writes(chats_df) == 9
    assert (
        run_and_count_writes(
            chats_df := with_cell(chats_df, 5, "gt_department", "Vans")
        )
        == 9 + 3
    )
    assert (
        run_and_count_writes(chats_df := with_cell(chats_df, 5, "text", "another chat"))
        == 9 + 3 + 3
    )
    assert run_and_count_writes(chats_df) == 9 + 3 + 3


def test_retry_writes_only_failed_row_and_preserves_export_parts(
    spark, taxonomy, board, output
):
    chats_df = with_cell(chats(spark), 5, "summary", "VANS>LOST")
    failing_model = board.model(refuses="LOST", attempts=1, **THREE_ROW_WAVE_OPTIONS)
    store = classify.retest(
        chats_df, taxonomy, output, failing_model, run_stamp="a"
    ).store
    parts_before = store.parts("predictions_csv")
    assert (
        count_written_rows(store, "predictions"),
        count_written_rows(store, "predictions_csv"),
    ) == (9, 8)
    classify.retest(
        chats_df, taxonomy, output, board.model(**THREE_ROW_WAVE_OPTIONS), run_stamp="a"
    )
    assert (
        count_written_rows(store, "predictions"),
        count_written_rows(store, "predictions_csv"),
    ) == (10, 9)
    assert (
        store.parts("predictions_csv")[:-1] == parts_before
        and len(read_csv_records(store, "predictions_csv")) == 9
    )
    assert collect_sorted(store.read("predictions"), "row_no", "error") == [
        (n, None) for n in range(1, 10)
    ]


def test_repeatedly_failing_row_is_not_duplicated(spark, taxonomy, board, output):
    chats_df = reviewed(spark, {"summary": "VANS>LOST"}, {"summary": "MONEY>LOST"})
    for input_df in (chats_df, chats_df.filter("row_no = 1")):
        store = classify.retest(
            input_df,
            taxonomy,
            output,
            board.model(refuses="LOST", attempts=1),
            run_stamp="a",
        ).store
    assert collect_sorted(store.read("predictions"), "row_no", "calls") == [
        (1, 3),
        (2, 2),
    ]


def test_crash_between_wave_rewrites_keeps_one_record_per_row(spark, output):
    store = summarize.resummarize(chats(spark), output, MODEL, run_stamp="a").store
    updated_df = chats(spark).withColumn("gt_department", lit("Vans"))
    with crash_before_commit(after=1):
        summarize.resummarize(updated_df, output, MODEL, run_stamp="a")
    assert (
        sorted(row["gt_department"] for row in read_csv_records(store, "summaries_csv"))
        == [""] * 6 + ["Vans"] * 3
    )
    summarize.resummarize(updated_df, output, MODEL, run_stamp="a")
    assert [
        row["gt_department"] for row in read_csv_records(store, "summaries_csv")
    ] == ["Vans"] * 9


def test_prompt_change_invalidates_all_waves_without_copying_rows(spark, output):
    for prompt in (ROOT_CAUSE.summary, replace(ROOT_CAUSE.summary, text="Hi.")):
        store, result_df = summarize.resummarize(
            chats(spark), output, MODEL, prompt, run_stamp="a"
        )
    assert collect_sorted(result_df, "run_no") == [(2,)] * 9
    assert (
        count_written_rows(store, "summaries"),
        len(read_csv_records(store, "summaries_csv")),
    ) == (18, 9)


def test_correction_affects_only_waves_in_its_key_range(spark, output):
    chats_df = chats(spark, 12)
    waves = SavedWaves(
        summarize.resummarize(chats_df, output, MODEL).store, "summaries", "row_no", {}
    )
    assert [(wave.first_key, wave.last_key) for wave in waves.index()] == [
        (1, 3),
        (4, 6),
        (7, 9),
        (10, 12),
    ]
    assert (
        waves.reached_by(chats_df.filter("row_no IN (6, 7)"), waves.index())
        == waves.index()[1:3]
    )
    assert waves.reached_by(chats_df.limit(0), waves.index()) == []


def test_only_small_waves_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(saved_waves, "MAX_FOLDERS_TO_MERGE", 2)
    store = Store(spark, f"{output}/a")
    for count in (6, 7, 8, 9):
        summarize.resummarize(chats(spark, count), output, MODEL, run_stamp="a")
    assert (
        store.parts("summaries")
        == store.parts("summaries_csv")
        == [*store.commit_ids()[:2], store.commit_ids()[-1]]
    )
    assert (
        count_written_rows(store, "summaries"),
        len(read_csv_records(store, "summaries_csv")),
    ) == (9 + 3, 9)


def test_export_header_is_consistent_after_prompts_change_schema(
    spark, taxonomy, output
):
    for prompts in (PRESETS["cause_first"], PRESETS["scored"]):
        job_args = (
            tickets(spark, "my parcel", "my refund"),
            taxonomy,
            output,
            MODEL,
            prompts,
        )
        store = classify.classify_sample(
            *job_args, sample_size=None, run_stamp="a"
        ).store
    exported_df = read_input(spark, f"{store.root}/predictions_csv", "predictions")
    assert exported_df.count() == 2 and "level_2_confidence" in exported_df.columns
