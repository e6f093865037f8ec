"""Tests for reports against hand-calculated values, and for the files written by report and export jobs."""

from __future__ import annotations

import gzip
import hashlib
import json

import pytest

from deskloom.models import LabelPrompt
from deskloom.operators import confidence, evaluation, tickets
from deskloom.plans import evaluate, exports, ingest
from deskloom.sources.tables import MissingColumnError, load
from tests.scripted_model import make_small_taxonomy
from tests.support import (
    at,
    read_csv_records,
    make_df,
    local_path,
    table,
    collect_sorted,
)


def labelled(spark, *label_pairs):
    return make_df(
        spark, "gt_category_2 string, level_2_category_2 string", list(label_pairs)
    )


def lines(store, dataset: str) -> list[list[str]]:
    records = read_csv_records(store, dataset)
    return [list(records[0]), *(list(record.values()) for record in records)]


def test_single_file_report_counts_null_labels_as_mismatches_but_excludes_them_from_pairs(
    spark, output
):
    mismatches = [*[("B", "A")] * 3, ("A", "B"), ("A", None), (None, None)]
    df = labelled(spark, ("OOS", "OOS (OUT OF STOCK)"), *mismatches)
    store = evaluate.evaluate_files(df, output).store
    assert lines(store, "mismatch_csv") == [
        ["Concatenation", "Count", "Percentage"],
        ["B ; A", "3", "75.0"],
        ["A ; B", "1", "25.0"],
    ]
    assert lines(store, "match_csv")[1:] == [["OOS ; OOS", "1", "100.0"]]
    assert lines(store, "summary_csv") == [
        ["Metric", "Value"],
        ["Total Records", "7"],
        ["Total Mismatches", "6"],
        ["Mismatch Percentage", "85.71%"],
        ["Total Matches", "1"],
        ["Match Percentage", "14.29%"],
    ]


def test_reports_reject_missing_label_columns_and_unknown_verdict(spark, output):
    df = labelled(spark, ("A", "A"))
    with pytest.raises(MissingColumnError, match="gt_category_2"):
        evaluate.evaluate_files(df.drop("gt_category_2"), output)
    with pytest.raises(MissingColumnError, match="level_2_category_2"):
        exports.export_enriched(
            df.drop("level_2_category_2"), table(spark, "business_labels", []), output
        )
    with pytest.raises(ValueError, match="'match' or 'mismatch'"):
        evaluation.filter_by_verdict(df, "wrong")


def test_review_csv_is_partitioned_by_pair_and_sorted_by_review_rank(
    spark, awkward_dir, output
):
    predictions_df = load(spark, awkward_dir, "predictions")
    store, queue_df = evaluate.drill_down(predictions_df, output, pairs=3)
    for rank in (1, 2, 3):
        records = read_csv_records(store, "review_csv", f"pair_rank={rank}")
        expected = collect_sorted(
            queue_df.filter(f"pair_rank = {rank}"), "review_rank", "text"
        )
        assert [record["text"] for record in records] == [
            text or "" for _, text in expected
        ]
        assert list(records[0]) == ["ticket.id", *evaluate.REVIEW_COLUMNS[1:]]
    assert read_csv_records(store, "review_csv", "pair_rank=4") == []
    assert len(read_csv_records(store, "combined_csv")) == predictions_df.count()
    assert lines(store, "mismatch_csv")[0] == [
        "Composite by pair",
        "Occurrence",
        "% AVG",
    ]
    assert lines(store, "summary_csv")[:2] == [
        ["Metric", "Value", "Percentage"],
        ["Total Records", "600", ""],
    ]


def test_all_pairs_can_be_reviewed_without_confidence_columns(spark, output):
    rows = [{"level_2_category_2": label} for label in ("C", "B", "B", "A", None)]
    predictions_df = table(spark, "predictions", rows, gt_category_2="A").drop(
        *evaluation.CONFIDENCE_COLUMNS
    )
    queue_df = evaluate.drill_down(predictions_df, output, pairs=None).rows
    assert collect_sorted(
        queue_df, "pair_rank", "review_rank", "row_no", "level_2_confidence"
    ) == [
        (1, 1, 2, None),
        (1, 2, 3, None),
        (2, 1, 1, None),
    ]


def test_auto_accept_precision_target_is_inclusive(spark):
    def make_rows(match_count: int, mismatch_count: int, confidence_score: float):
        labels = ["A"] * match_count + ["B"] * mismatch_count
        return [
            {"gt_category_2": label, "level_2_confidence": confidence_score}
            for label in labels
        ]

    rows = [*make_rows(17, 3, 90), *make_rows(46, 4, 70), *make_rows(0, 1, 50)]
    thresholds_df = confidence.auto_accept_thresholds(
        table(spark, "predictions", rows, level_2_category_2="A")
    )
    assert collect_sorted(thresholds_df) == [("A", 71, 70, 70, 63)]


def test_spike_requires_three_times_baseline_volume_and_full_week_of_history(spark):
    daily_counts = {0: 28, 7: 12, 20: 9}
    days = [day for day, count in daily_counts.items() for _ in range(count)]
    rows = [
        {"ticket_id": ticket_id, "created_at": at(days=day)}
        for ticket_id, day in enumerate(days)
    ]
    spikes_df = tickets.flag_volume_spikes(
        table(spark, "tickets", rows, new_category_2="A")
    )
    assert collect_sorted(spikes_df, "tickets", "baseline", "is_spike") == [
        (9, 0, False),
        (12, 4, True),
        (28, 0, False),
    ]


def test_error_csv_uses_minimal_quoting(spark, output):
    raw_labels = {"gt_category_2": "OOS", "level_2_category_2": "OOS (OUT OF STOCK)"}
    rows = [{"text": ' a "b" ', "summary": " padded ", **raw_labels}]
    store = exports.export_errors(
        table(spark, "predictions", rows).coalesce(1), output
    ).store
    (path,) = local_path(store.folders("errors_csv")[0]).glob("*.csv")
    assert (
        path.read_text().splitlines()[1]
        == '1,,,," a ""b"" ", padded ,OOS,,OOS (OUT OF STOCK),,,'
    )


def test_enriched_export_replaces_previous_export(spark, output):
    hierarchy_df = table(
        spark,
        "business_labels",
        [(1, "First", "g", "Late!"), (2, "Second", "g", "late")],
    )
    df = labelled(spark, ("Late", "LATE")).selectExpr("*", "'x' AS `a.note`")
    for use_ancestors, expected_parent in ((False, "First"), (True, "second")):
        store = exports.export_enriched(df, hierarchy_df, output, use_ancestors).store
        assert lines(store, "enriched_csv") == [
            [
                "gt_category_2",
                "level_2_category_2",
                "ai_category_1",
                "ai_category_2",
                "a.note",
                "match",
            ],
            ["Late", "LATE", expected_parent, "LATE", "x", "false"],
        ]


def test_remapping_preserves_previous_version(spark, output):
    predictions_df = table(
        spark, "predictions", [{"level_2": "A", "level_2_category_2": "Old"}]
    )
    stores = [
        exports.remap_predictions(
            predictions_df, table(spark, "label_aliases", [("A", target)]), output
        ).store
        for target in ("First", "Second")
    ]
    saved_labels = [
        collect_sorted(store.read("predictions"), "level_2_category_2")
        for store in stores
    ]
    assert saved_labels == [[("First",)], [("Second",)]]


def test_requests_export_as_json_lines_with_system_and_user_messages(spark, output):
    taxonomy = make_small_taxonomy(spark)
    predictions_df = table(
        spark, "predictions", [{"summary": "é\n", "level_1": "VANS"}]
    )
    prompt = LabelPrompt("{a} {context}!")
    store = exports.export_requests(
        predictions_df, taxonomy.descriptions, taxonomy.edges, output, prompt
    ).store
    files = local_path(store.folders("requests_json")[0]).glob("*.gz")
    content = b"".join(gzip.decompress(path.read_bytes()) for path in files)
    requests = list(map(json.loads, content.splitlines()))
    system_prompt = "{a} 1. LOST\n\tparcel\n\n!"
    assert len(requests) == 2
    assert requests[1] == {
        "row_no": 1,
        "label_level": 2,
        "request_hash": hashlib.sha256(f"{system_prompt}\né\n".encode()).hexdigest(),
        "messages": [
            {"role": "system", "content": system_prompt},
            {"role": "user", "content": "é\n"},
        ],
        "temperature": 0,
        "max_tokens": 100,
    }


def test_validation_routes_every_row_to_eligible_or_quarantine(
    spark, awkward_dir, output
):
    tickets_df = load(spark, awkward_dir, "tickets")
    aliases_df = load(spark, awkward_dir, "label_aliases")
    store = ingest.validate_tickets(tickets_df, aliases_df, output).store
    eligible_rows = collect_sorted(store.read("eligible"), "row_no", "gt_category_2")
    assert eligible_rows == collect_sorted(
        tickets.eligible(tickets_df, aliases_df), "row_no", "new_category_2"
    )
    quarantine_reasons = collect_sorted(store.read("quarantine"), "status")
    assert set(quarantine_reasons) == {("incomplete",), ("unmapped_label",)}
    assert len(eligible_rows) + len(quarantine_reasons) == tickets_df.count()
