"""Test routing, retries and restarts with a scripted model. All chats are synthetic."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from string import ascii_lowercase
from types import SimpleNamespace

import pytest

from deskloom.functions.summaries import HEADINGS
from deskloom.models import KeywordModel, LabelPrompt, OutlineModel, Request
from deskloom.models.client import call_with_retries, chat_completions_client
from deskloom.models.prompts import CAUSE_FIRST, PRESETS, ROUTING
from deskloom.operators.calls import explode_call_log, replay_answers, ticket_usage
from deskloom.operators.labelling import Summarizer
from deskloom.operators.taxonomy import Taxonomy
from deskloom.plans import classify, refine, summarize
from deskloom.queries import labelling
from deskloom.sources.store import Store
from deskloom.sources.tables import MissingColumnError, conform, load
from tests.scripted_model import reviewed, tickets
from tests.support import (
    START_TIME,
    at,
    read_csv_records,
    run_sql,
    crash_before_commit,
    table,
    collect_sorted,
)


def test_routing_calls_and_outputs(spark, taxonomy, board, output):
    tickets_df = tickets(
        spark,
        "MONEY>REFUND",
        "MONEY>LOST",
        "MONEY >REFUND",
        "REFUND>",
        "BARE>made up",
        None,
    )
    store, result_df = classify.classify_sample(
        tickets_df, taxonomy, output, board.model()
    )
    assert collect_sorted(
        result_df,
        "row_no",
        *classify.PREDICTED_LABEL_COLUMNS,
        "routed",
        "in_options",
        "calls",
        "token_count",
    ) == [
        (1, "MONEY", "REFUND", "Refund", True, True, 3, 30),
        (2, "MONEY", "LOST", "Lost", True, False, 3, 30),
        (3, "MONEY ", "MONEY ", "MONEY ", False, False, 2, 20),
        (4, "REFUND", "REFUND", "Refund", False, False, 2, 20),
        (5, "BARE", "made up", "made up", True, False, 3, 30),
    ]
    (log_entry,) = result_df.filter("row_no = 1").first()["call_log"][:1]
    assert (
        log_entry.stage,
        log_entry.model,
        log_entry.prompt_tokens,
        log_entry.completion_tokens,
    ) == ("summary", "scripted", 7, 3)
    assert log_entry.created <= log_entry.received <= time.time()

    assert collect_sorted(store.read("errors"), "row_no") == [(2,), (3,), (5,)]
    assert sorted(
        row["ticket.id"] for row in read_csv_records(store, "errors_csv")
    ) == ["102", "103", "105"]
    exported = read_csv_records(store, "predictions_csv")
    assert [list(row) for row in exported] == [
        ["ticket.id", *classify.PREDICTION_COLUMNS[1:]]
    ] * 5

    assert len(board.calls()) == 13
    summary_call, level_1_call, level_2_call = (
        call for call in board.calls() if call["user"] == "MONEY>REFUND"
    )
    template = CAUSE_FIRST.label.template
    assert summary_call["system"] == CAUSE_FIRST.summary.text
    assert level_1_call["system"] == template.format(
        context="1. VANS:parcel courier\n\n2. MONEY:refund invoice\n\n"
    )
    assert level_2_call["system"] == template.format(
        context="1. REFUND\n\trefund\n\n2. INVOICE\n\tinvoice\n\n"
    )
    assert (level_1_call["temperature"], level_1_call["max_tokens"]) == (0, 100)


def test_call_log_reproduces_token_usage_and_predictions(
    spark, taxonomy, board, output
):
    tickets_df = tickets(spark, "MONEY>REFUND", "MONEY>LOST", "NONE>")
    result_df = classify.classify_sample(
        tickets_df, taxonomy, output, board.model(), sample_size=None
    ).rows
    call_log_df = conform(explode_call_log(result_df, "monday"), "model_calls")
    usage = collect_sorted(
        ticket_usage(call_log_df), "ticket_id", "calls", "total_tokens"
    )
    assert usage == collect_sorted(result_df, "ticket_id", "calls", "token_count")
    replayed_df = replay_answers(call_log_df, taxonomy.edges, taxonomy.aliases).drop(
        "run_id"
    )
    assert collect_sorted(replayed_df) == collect_sorted(
        result_df, *replayed_df.columns
    )


def test_interrupted_run_resumes_and_repeats_only_uncommitted_batch(
    spark, taxonomy, board, output
):
    tickets_df = tickets(spark, *(f"NONE>{number}" for number in range(6))).coalesce(1)
    job_args = (
        tickets_df,
        taxonomy,
        output,
        board.model(rows_per_task=2, wave_seconds=0),
    )
    with crash_before_commit(after=2):
        classify.classify_sample(*job_args, sample_size=None, run_stamp="monday")
    committed_rows = collect_sorted(
        Store(spark, f"{output}/monday").read("predictions"), "row_no", "run_no"
    )
    assert (len(committed_rows), len(board.calls())) == (4, 12)
    for _ in range(2):
        result_df = classify.classify_sample(
            *job_args, sample_size=None, run_stamp="monday"
        ).rows
        assert collect_sorted(result_df, "row_no") == [
            (number,) for number in range(1, 7)
        ]
        assert (
            collect_sorted(result_df.filter("run_no = 1"), "row_no", "run_no")
            == committed_rows
        )
        assert len(board.calls()) == 16


def test_crashed_task_is_retried_without_duplicating_rows(
    spark, taxonomy, board, output, tmp_path
):
    def crash_once(request):
        if request.user == "chat 7" and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)
        return "NONE"

    tickets_df = tickets(spark, *(f"chat {number}" for number in range(20)))
    model = board.model(crash_once, threads_per_task=1)
    result_df = classify.classify_sample(
        tickets_df, taxonomy, output, model, sample_size=None
    ).rows
    assert (tmp_path / "died").exists()
    assert collect_sorted(result_df, "row_no", "level_2") == [
        (number, "NONE") for number in range(1, 21)
    ]


def test_missing_column_raises_before_any_model_call(spark, taxonomy, board, output):
    with pytest.raises(MissingColumnError, match="new_department"):
        classify.classify_sample(
            tickets(spark, "a").drop("new_department"), taxonomy, output, board.model()
        )
    with pytest.raises(MissingColumnError, match="text"):
        summarize.resummarize(reviewed(spark, {}).drop("text"), output, board.model())
    assert board.calls() == []


def test_failures_are_retried_recorded_and_reprocessed_on_next_run(
    spark, board, output
):
    def respond_after_timeouts(request):
        if request.attempt <= int(request.user):
            raise TimeoutError("too slow")
        return "done"

    tickets_df = tickets(spark, "0", "2", "3")
    first_run_df = summarize.summarize_tickets(
        tickets_df, output, board.model(respond_after_timeouts)
    ).rows
    assert collect_sorted(
        first_run_df, "row_no", "status", "attempts", "summary", "error"
    ) == [
        (1, "ok", 1, "done", None),
        (2, "ok", 3, "done", None),
        (3, "failed", 3, None, "TimeoutError: too slow"),
    ]
    second_run_df = summarize.summarize_tickets(tickets_df, output, board.model()).rows
    assert collect_sorted(second_run_df, "row_no", "status", "run_no") == [
        (1, "ok", 1),
        (2, "ok", 1),
        (3, "ok", 2),
    ]
    assert len(board.calls()) == 8


def test_failed_step_skips_remaining_calls_for_row_and_is_not_a_misclassification(
    spark, taxonomy, board, output
):
    model = board.model(lambda request: None, attempts=1)
    store, result_df = classify.classify_sample(
        tickets(spark, "a"), taxonomy, output, model, sample_size=None
    )
    assert collect_sorted(
        result_df, *classify.PREDICTED_LABEL_COLUMNS, "calls", "token_count"
    ) == [(None, None, None, 1, 0)]
    assert len(board.calls()) == 1
    assert (
        collect_sorted(store.read("errors"))
        == read_csv_records(store, "predictions_csv")
        == []
    )


def test_changed_text_or_prompt_invalidates_stored_summary(spark, board, output):
    model, prompt = board.model(), CAUSE_FIRST.summary
    summarize.summarize_tickets(tickets(spark, "a", "b", "c"), output, model, prompt)
    result_df = summarize.summarize_tickets(
        tickets(spark, "a", "B"), output, model, prompt
    ).rows
    assert collect_sorted(result_df, "row_no", "summary", "run_no") == [
        (1, "a", 1),
        (2, "B", 2),
    ]
    result_df = summarize.summarize_tickets(
        tickets(spark, "a"), output, model, replace(prompt, text="Hi.")
    ).rows
    assert collect_sorted(result_df, "row_no", "run_no") == [(1, 3)]


def test_calls_run_concurrently_within_max_in_flight(spark, taxonomy, board, output):
    def respond_with_delay(request):
        time.sleep(0.02)
        return "MONEY"

    model = board.model(respond_with_delay, max_in_flight=5, threads_per_task=2)
    classify.classify_sample(
        tickets(spark, *["chat"] * 60), taxonomy, output, model, sample_size=None
    )
    calls = board.calls()
    intervals = [(call["started"], call["ended"]) for call in calls]
    peak_concurrency = max(
        sum(start <= timestamp < end for start, end in intervals)
        for timestamp, _ in intervals
    )
    assert len(calls) == 180 and 2 <= peak_concurrency <= 5


def test_retest_labels_stored_summaries_of_unflagged_rows_only(
    spark, taxonomy, board, output
):
    reviewed_df = reviewed(
        spark,
        {"text": "never sent", "summary": "MONEY>REFUND"},
        {"summary": None},
        {"summary": "VANS>LOST", "wrong_gt": "0"},
        {"summary": "VANS>LOST", "wrong_gt": ""},
    )
    classify.retest(
        reviewed_df.filter("row_no = 1"),
        taxonomy,
        output,
        board.model(),
        run_stamp="monday",
    )
    store, result_df = classify.retest(
        reviewed_df, taxonomy, output, board.model(), run_stamp="monday"
    )
    assert collect_sorted(result_df, "row_no", "summary", "calls", "token_count") == [
        (1, "MONEY>REFUND", 2, 20),
        (2, None, 1, 10),
    ]
    assert [call["user"] for call in board.calls()] == [
        "MONEY>REFUND",
        "MONEY>REFUND",
        "",
    ]
    assert [
        row["token_count"] for row in read_csv_records(store, "predictions_csv")
    ] == ["20", "10"]


def test_new_summaries_are_appended_to_csv_with_quotes_escaped_once(
    spark, board, output
):
    reviewed_df = reviewed(
        spark, {"text": ' say "hi"\r\n'}, {"text": "second"}, {"text": None}
    )
    summarize.resummarize(
        reviewed_df.filter("row_no = 1"), output, board.model(), run_stamp="monday"
    )
    store = summarize.resummarize(
        reviewed_df, output, board.model(), run_stamp="monday"
    ).store
    assert [row["summary"] for row in read_csv_records(store, "summaries_csv")] == [
        ' say "hi"\r\n',
        "second",
    ]
    assert len(board.calls()) == 2


def test_classify_pending_calls_model_only_for_new_or_changed_tickets(
    spark, taxonomy, board, output
):
    tickets_df = tickets(spark, "same", "VANS>LOST", "MONEY>REFUND")
    existing_predictions = [
        {
            "ticket_id": 101,
            "text": "same",
            "level_2_category_2": "Newer",
            "run_at": at(days=2),
        },
        {
            "ticket_id": 101,
            "text": "same",
            "level_2_category_2": "Older",
            "run_at": at(days=1),
        },
        {
            "ticket_id": 102,
            "text": "since changed",
            "level_2_category_2": "Stale",
            "run_at": START_TIME,
        },
    ]
    predictions_df = table(spark, "predictions", existing_predictions)
    for _ in range(2):
        result_df = classify.classify_pending(
            tickets_df, predictions_df, taxonomy, output, board.model()
        ).rows
        assert collect_sorted(
            result_df, "ticket_id", "reused", "level_2_category_2"
        ) == [
            (101, True, "Newer"),
            (102, False, "Lost"),
            (103, False, "Refund"),
        ]
        assert len(board.calls()) == 6


def test_scored_answers_are_validated(spark, taxonomy, board, output):
    answers = [
        '{"category": "MONEY", "confidence": "20.5"}',
        '{"category": "X", "confidence": 500}',
        "VANS",
    ]
    predictions_df = table(
        spark, "predictions", [{"summary": answer} for answer in answers]
    )
    result_df = classify.classify_scored(
        predictions_df, taxonomy, output, board.model(lambda request: request.user)
    ).rows
    validation_columns = (
        "level_1_status",
        "level_2_status",
        "level_2_confidence",
        "band",
    )
    assert collect_sorted(result_df, "row_no", "level_1", *validation_columns) == [
        (1, "MONEY", "ok", "ok", 20.5, 2),
        (2, "X", "no_confidence", None, None, None),
        (3, "VANS", "not_json", "not_json", None, None),
    ]


def test_evaluate_draft_skips_completed_stages_on_rerun(spark, taxonomy, board, output):
    sheet_df = table(
        spark, "taxonomy_sheet", [(1, "Cash", "money", "refund", "money back")]
    )
    job_args = (
        sheet_df,
        tickets(spark, "CASH>REFUND", "MONEY>REFUND"),
        taxonomy.aliases,
        output,
        board.model(),
    )
    with crash_before_commit(after=2):
        classify.evaluate_draft(*job_args, run_stamp="draft")
    for _ in range(2):
        store, report_df = classify.evaluate_draft(*job_args, run_stamp="draft")
        assert collect_sorted(report_df) == [
            ("Refund", "MONEY", False, 1, 100),
            ("Refund", "Refund", True, 1, 100),
        ]
        assert (len(store.commit_ids()), len(board.calls())) == (3, 5)


def test_keyword_summary_is_truncated_at_output_limit(spark):
    words = [
        f"word{first}{second}"
        for first in ascii_lowercase
        for second in ascii_lowercase
    ]
    result_df = Summarizer(KeywordModel(), CAUSE_FIRST.summary)(
        tickets(spark, " ".join(words), None)
    )
    assert collect_sorted(result_df, "row_no", "summary", "calls") == [
        (1, " ".join(words[:400]), 1),
        (2, None, 0),
    ]


def test_outline_model_populates_routing_sections(spark, taxonomy):
    chat = "user: my refund\r\nis late, again agent: Sorry. user: ok\nuser: wrong invoice\nagent: Sent now."
    model = OutlineModel.for_descriptions(taxonomy.descriptions)
    result_df = Summarizer(model, ROUTING.summary)(tickets(spark, chat, ""))
    (_, chat_summary), (_, empty_chat_summary) = collect_sorted(
        result_df, "row_no", "summary"
    )
    assert chat_summary.split("\n") == [
        "Primary Concern: my refund is late, again",
        "Identified Problem: refund again wrong invoice",
        "Contributing Factors:",
        "- wrong invoice",
        "Customer sentiment: Impatient",
        "Resolution Offered: Sent now.",
        "Potential Relevant Departments/Persons:",
        "- MONEY",
    ]
    assert empty_chat_summary.count("n/a") == 5


def test_outline_model_lists_all_contributing_factors(spark):
    factors = [f"- wrong invoice {number}" for number in range(8)]
    chat = "user: hello " + " ".join(factor.replace("-", "user:") for factor in factors)
    ((summary,),) = collect_sorted(
        Summarizer(OutlineModel(), ROUTING.summary)(tickets(spark, chat)), "summary"
    )
    assert [line for line in summary.split("\n") if line.startswith("-")] == factors


def test_model_rejects_option_list_exceeding_max_option_chars(taxonomy):
    with pytest.raises(ValueError, match="max_option_chars"):
        classify.build_classification_steps(
            taxonomy, KeywordModel(max_option_chars=10), CAUSE_FIRST
        )


def test_routing_accuracy_is_close_to_baseline_on_same_sample(spark, usual_dir):
    baseline_rows = run_sql(labelling.SAMPLE_LABELS_SQL, usual_dir).to_pylist()
    routed_rows = (
        labelling.classify_tickets_routing(spark, usual_dir).toArrow().to_pylist()
    )

    def count_matches(rows) -> int:
        return sum(row["gt_category_2"] == row["level_2_category_2"] for row in rows)

    assert sorted(row["row_no"] for row in routed_rows) == sorted(
        row["row_no"] for row in baseline_rows
    )
    assert count_matches(routed_rows) >= 0.95 * count_matches(baseline_rows)
    assert sum(
        bool(row["departments"] and row["primary_concern"]) for row in routed_rows
    ) > 0.9 * len(routed_rows)


def test_dry_run_counts_calls_per_stage(spark, awkward_dir):
    call_counts = run_sql(labelling.SAMPLE_LABELS_SQL, awkward_dir)["calls"].to_pylist()
    assert collect_sorted(
        labelling.sample_call_usage(spark, awkward_dir), "stage", "calls", "failures"
    ) == [
        ("level_1", len(call_counts), 0),
        ("level_2", call_counts.count(3), 0),
        ("summary", len(call_counts), 0),
    ]


def test_refinement_improves_holdout_accuracy_and_stops_on_plateau(
    spark, usual_dir, output
):
    tables = load(spark, usual_dir, "tickets"), load(
        spark, usual_dir, "reviewed_errors"
    )
    store, result_df = refine.refine_descriptions(
        *tables, Taxonomy.load(spark, usual_dir), output, KeywordModel()
    )
    *accepted_rounds, (_, last_score, _, last_accepted) = collect_sorted(
        store.read("history")
    )
    _, selection_scores, accuracies, _ = zip(*accepted_rounds)
    assert (
        list(selection_scores) == sorted(set(selection_scores))
        and last_score <= selection_scores[-1]
        and not last_accepted
    )
    assert accuracies[-1] > accuracies[0] + 0.03
    assert set(collect_sorted(result_df, "accuracy_before", "accuracy_after")) == {
        (accuracies[0], accuracies[-1])
    }
    assert collect_sorted(result_df, "ordinal", "old_description") == collect_sorted(
        load(spark, usual_dir, "label_descriptions"), "ordinal", "description"
    )


@pytest.mark.parametrize("prompts", PRESETS.values(), ids=PRESETS)
def test_label_prompt_references_only_sections_in_summary_prompt(prompts):
    referenced_headings = [
        heading for heading in HEADINGS.values() if heading in prompts.label.template
    ]
    assert referenced_headings and all(
        heading in prompts.summary.text for heading in referenced_headings
    )


def test_label_prompt_requires_context_placeholder():
    with pytest.raises(ValueError, match="context"):
        LabelPrompt("Pick one.")


def test_chat_completions_client_wraps_sdk():
    def create(model, messages, temperature, max_tokens):
        message = SimpleNamespace(
            content=" / ".join(f"{m['role']}: {m['content']}" for m in messages)
        )
        usage = SimpleNamespace(prompt_tokens=5, completion_tokens=2)
        choices = [SimpleNamespace(message=message)]
        return SimpleNamespace(
            choices=choices, usage=usage, model=f"{model}-v2", created=1000
        )

    sdk = SimpleNamespace(
        chat=SimpleNamespace(completions=SimpleNamespace(create=create))
    )
    client = chat_completions_client(sdk)
    (response,) = call_with_retries(
        client, Request("Be brief.", "Hi", "small", 0, 100), 1, 0
    )
    assert response["answer"] == "system: Be brief. / user: Hi"
    assert (response["model"], response["created"], response["total_tokens"]) == (
        "small-v2",
        1000,
        7,
    )
