"""Check that input edits, failed calls and waves cause no duplicate calls, data loss or partial publishes. All chats are synthetic."""

from __future__ import annotations

import time
from dataclasses import replace
from unittest.mock import patch

import pytest

from deskloom.models import KeywordModel, LabelPrompt, StepModels
from deskloom.models.prompts import CAUSE_FIRST, ROOT_CAUSE
from deskloom.operators.calls import explode_call_log, usage_report
from deskloom.plans import classify, publish, refine, summarize, waves
from deskloom.plans.resumable import FailedCallsError
from deskloom.sources.filesystem import FileSystem
from deskloom.sources.run_archive import RunArchive
from deskloom.sources.store import Store
from deskloom.streaming.classify import classify_stream, unlabelled
from deskloom.streaming.feeds import read_feed
from tests.scripted_model import reviewed, tickets
from tests.support import (
    START_TIME,
    read_csv_records,
    setting,
    crash_before_commit,
    table,
    collect_sorted,
)


def test_label_correction_makes_no_model_call_and_csv_keeps_one_record_per_row(
    spark, board, output
):
    def run_export(*rows: tuple[str, str], prompt=ROOT_CAUSE.summary) -> list[tuple]:
        input_df = reviewed(
            spark,
            *({"text": text, "gt_department": department} for text, department in rows),
        )
        store, result_df = summarize.resummarize(
            input_df, output, board.model(), prompt, run_stamp="monday"
        )
        assert collect_sorted(result_df, "summary", "gt_department") == sorted(rows)
        return sorted(
            (row["summary"], row["gt_department"])
            for row in read_csv_records(store, "summaries_csv")
        )

    for rows, call_count in [
        ([("a", "X"), ("b", "X")], 2),
        ([("a", "Y"), ("b", "X")], 2),
        ([("a", "Y"), ("c", "X")], 3),
    ]:
        assert run_export(*rows) == rows and len(board.calls()) == call_count
    assert (
        run_export(*rows, prompt=replace(ROOT_CAUSE.summary, text="Hi.")) == rows
        and len(board.calls()) == 5
    )


def test_retest_reprocesses_only_rows_with_changed_summary(
    spark, taxonomy, board, output
):
    before_df = reviewed(
        spark, {"summary": "NONE>", "text": "old"}, {"summary": "MONEY>REFUND"}
    )
    after_df = reviewed(
        spark,
        {"summary": "NONE>", "text": "new", "gt_category_2": "Lost"},
        {"summary": "VANS>LOST"},
    )
    for df in (before_df, after_df):
        store = classify.retest(
            df, taxonomy, output, board.model(), run_stamp="monday"
        ).store
    records = [
        (row["text"], row["gt_category_2"], row["level_2"])
        for row in read_csv_records(store, "predictions_csv")
    ]
    assert sorted(records) == [("", "Refund", "LOST"), ("new", "Lost", "NONE")]
    assert len(board.calls()) == 1 + 2 + 2


def test_failed_row_resumes_from_failed_call_and_counts_every_attempt(
    spark, taxonomy, board, output
):
    job_args = tickets(spark, "MONEY>REFUND", "VANS>LOST"), taxonomy, output
    for model in (
        board.model(refuses="LOST", attempts=2),
        board.model(),
        board.model(),
    ):
        store, result_df = classify.classify_sample(
            *job_args, model, sample_size=None, run_stamp="monday"
        )
    assert len(board.calls()) == 3 + 4 + 1
    assert collect_sorted(
        result_df, "row_no", "summary", "level_2", "calls", "token_count"
    ) == [
        (1, "MONEY>REFUND", "REFUND", 3, 30),
        (2, "VANS>LOST", "LOST", 5, 30),
    ]
    call_log_df = (
        result_df.filter("row_no = 2")
        .selectExpr("inline(call_log)")
        .filter("stage = 'level_2'")
    )
    assert collect_sorted(call_log_df, "attempt", "answer") == [
        (1, None),
        (2, None),
        (3, "LOST"),
    ]
    usage = collect_sorted(
        usage_report(explode_call_log(result_df, "monday")),
        "stage",
        "calls",
        "failures",
    )
    assert usage == [("level_1", 2, 0), ("level_2", 4, 2), ("summary", 2, 0)]
    assert (
        store.read("predictions").count()
        == len(read_csv_records(store, "predictions_csv"))
        == 2
    )
    assert (
        len(set(collect_sorted(result_df, "source_file", "run_at", "prompt_name"))) == 1
    )


def test_each_step_can_have_its_own_model_and_prompt(spark, taxonomy, board, output):
    models = StepModels(
        replace(board.model(), name="small"),
        KeywordModel(),
        replace(board.model(), name="large"),
    )
    prompts = replace(CAUSE_FIRST, leaf_label=LabelPrompt("Which leaf?\n{context}"))
    df = classify.classify_sample(
        tickets(spark, "invoice>REFUND"), taxonomy, output, models, prompts, None
    ).rows
    assert collect_sorted(df, "call_log.model", "level_1", "level_2") == [
        (["small", "keyword", "large"], "MONEY", "REFUND")
    ]
    assert board.calls()[-1]["system"].startswith("Which leaf?")


@pytest.mark.parametrize("job", ["draft", "repair", "refine"])
def test_failed_calls_block_report_publishing(spark, taxonomy, board, output, job):
    chats = ["MONEY>REFUND", "VANS>LOST"]

    def run_job(model):
        if job == "draft":
            sheet_df = table(
                spark, "taxonomy_sheet", [(1, "Vans", "vans", "lost", "parcel")]
            )
            tables = sheet_df, tickets(spark, *chats), taxonomy.aliases
            return classify.evaluate_draft(*tables, output, model, run_stamp="a")
        if job == "repair":
            reviewed_df = reviewed(
                spark, *({"text": chat, "summary": chat} for chat in chats)
            )
            return classify.resummarize_and_retest(
                reviewed_df, taxonomy, output, model, run_stamp="a"
            )
        tables = tickets(spark, *chats), reviewed(spark), taxonomy
        return refine.refine_descriptions(
            *tables,
            output,
            model,
            reword=lambda old, _: old.descriptions,
            run_stamp="a",
        )

    with pytest.raises(FailedCallsError, match="failed on 1 rows"):
        run_job(board.model(refuses="LOST", attempts=1))
    assert not {"report", "descriptions", "history"} & set(
        Store(spark, f"{output}/a").datasets()
    )
    store, result_df = run_job(board.model())
    assert (
        store.has("history")
        if job == "refine"
        else sum(count for (count,) in collect_sorted(result_df, "row_count")) == 2
    )


def test_publishing_requires_complete_run_and_is_idempotent(
    spark, taxonomy, board, output
):
    previous_run = {
        "run_at": START_TIME,
        "source_file": "old.csv",
        "prompt_name": "routing",
        "level_2_category_2": "Old",
    }
    publish.publish_predictions(
        table(spark, "predictions", [{"row_no": 9, "ticket_id": 101}], **previous_run),
        output,
    )
    job_args = tickets(spark, "MONEY>REFUND", "VANS>LOST"), taxonomy, output
    with pytest.raises(FailedCallsError):
        publish.classify_and_publish(
            *job_args, board.model(refuses="LOST", attempts=1), "new.csv", START_TIME
        )
    assert collect_sorted(
        RunArchive(spark, f"{output}/archive").read(), "source_file"
    ) == [("old.csv",)]
    for _ in range(2):
        current_df = publish.classify_and_publish(
            *job_args, board.model(), "new.csv", START_TIME
        ).rows
        actual = collect_sorted(
            current_df, "ticket_id", "prediction", "previous_prediction", "stored_rows"
        )
        assert actual == [(101, "Refund", "Old", 2), (102, "Lost", None, 1)]
        assert len(board.calls()) == 7


def test_stream_retries_failed_tickets_in_next_batch_and_on_restart(
    spark, taxonomy, board, tmp_path
):
    feed_dir = str(tmp_path / "feed")
    store = Store(spark, str(tmp_path / "store"))
    tickets(spark, "VANS>LOST", "MONEY>LOST").coalesce(1).write.option(
        "maxRecordsPerFile", 1
    ).parquet(feed_dir)

    def run_stream(model) -> None:
        classify_stream(
            read_feed(spark, feed_dir, "tickets", files_per_batch=1),
            taxonomy,
            store,
            model,
        ).awaitTermination()

    run_stream(board.model(refuses="LOST", attempts=1))
    assert (
        collect_sorted(unlabelled(store), "calls") == [(3,), (4,)]
        and store.read("predictions").isEmpty()
    )
    run_stream(board.model())
    assert collect_sorted(store.read("predictions"), "row_no", "level_2") == [
        (1, "LOST"),
        (2, "LOST"),
    ]
    assert (
        unlabelled(store).isEmpty()
        and store.read("errors").count() == 2
        and len(board.calls()) == 7 + 2
    )


def test_interrupted_run_keeps_partial_results_for_review(
    spark, taxonomy, board, output
):
    tickets_df = tickets(spark, *["NONE>"] * 5)
    model = board.model(rows_per_task=2, wave_seconds=0)
    with crash_before_commit(after=1):
        classify.classify_sample(
            tickets_df, taxonomy, output, model, sample_size=None, run_stamp="a"
        )
    store = Store(spark, f"{output}/a")
    assert (
        store.read("errors").count() == len(read_csv_records(store, "errors_csv")) == 2
    )
    assert len(read_csv_records(store, "predictions_csv")) == 2


def test_waves_grow_with_fast_model_and_span_files_without_data_loss(
    spark, board, output, monkeypatch
):
    monkeypatch.setattr(waves, "BACKLOG_ROWS_PER_FILE", 7)
    monkeypatch.setattr(waves, "MAX_GROWTH", 6)
    tickets_df = tickets(spark, *map(str, range(300)))
    store, result_df = summarize.summarize_tickets(
        tickets_df, output, board.model(rows_per_task=2, wave_seconds=3600)
    )
    assert (
        collect_sorted(result_df, "row_no") == collect_sorted(tickets_df, "row_no")
        and len(board.calls()) == 300
    )
    assert [
        spark.read.parquet(folder).count() for folder in store.folders("summaries")
    ] == [2, 12, 72, 214]


def test_directory_listing_count_is_independent_of_wave_count(spark, board, tmp_path):
    def count_listings(num_rows: int) -> int:
        model = KeywordModel(rows_per_task=1, wave_seconds=0, max_tasks=1)
        with patch.object(
            FileSystem, "names", autospec=True, side_effect=FileSystem.names
        ) as mock_names:
            store, df = summarize.summarize_tickets(
                tickets(spark, *["chat"] * num_rows), f"{tmp_path}/{num_rows}", model
            )
        assert (
            df.count(),
            len(store.commit_ids()),
            len(store.folders("summaries")),
        ) == (num_rows, num_rows, num_rows)
        return mock_names.call_count

    assert count_listings(3) == count_listings(18)


def test_steps_do_not_overlap_in_task_with_multiple_arrow_batches(
    spark, taxonomy, board, output
):
    def respond_with_delay(request):
        time.sleep(0.01)
        return "MONEY"

    model = board.model(respond_with_delay, max_in_flight=2, threads_per_task=2)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        classify.classify_sample(
            tickets(spark, *["chat"] * 40), taxonomy, output, model, sample_size=None
        )
    system_prompts = [
        call["system"]
        for call in sorted(board.calls(), key=lambda call: call["started"])
    ]
    assert (
        system_prompts == sorted(system_prompts, key=system_prompts.index)
        and len(system_prompts) == 120
    )
