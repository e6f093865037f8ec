"""End-to-end CLI tests using typical support team files. All chats are synthetic."""

from __future__ import annotations

import json

import pytest

from deskloom.cli import main
from deskloom.plans.inputs import read_csv_table, read_input
from deskloom.queries.labelling import RETEST_LABELS_SQL
from deskloom.sources.run_archive import RunArchive
from deskloom.sources.store import Store
from deskloom.streaming.accuracy import confusion_report
from tests.support import assert_same_table, read_csv_records, run_sql, collect_sorted
from tests.test_queries_match_sql import STATEMENTS
from tests.test_backtest import RELEASE

FILES = {
    "sheet.csv": (
        "Level 1,Level 1 Description,Owner,Level 2 (MH),Level 2 Description\r\n"
        "Money,refund invoice,,late_refund,refund\r\n"
        ",,,wrong_invoice,invoice\r\n"
        "Vans,parcel,,lost_parcel,parcel\r\n"
    ),
    "tickets.csv": (
        "ticket.id,text,new-category-1,new-category-2,new-department,channel\n"
        '11,"user: my ""refund""\nagent: sorry",Cash,Late refund,Desk,web\n'
        "12,user: where is my parcel,Cash,Late refund,Desk,web\n"
        "13,user: where is my parcel,Fleet,Lost parcel,Desk,\n"
    ),
    "aliases.json": json.dumps(
        {"LATE REFUND": "Late refund", "LOST PARCEL": "Lost parcel"}
    ),
    "tree.json": json.dumps(
        {"Cash": {"Late refund!": {}}, "Fleet": {"Lost parcel": {}}}
    ),
    "prompt.txt": "Choose:\n{context}",
}


@pytest.fixture
def run(spark, capsys):
    def run_command(name: str, *args: str, **options) -> dict[str, list[str]]:
        flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        main([name, *args, *flags])
        stdout_rows = [
            line.split("\t") for line in capsys.readouterr().out.splitlines()
        ]
        return {dataset: folders for dataset, *folders in stdout_rows}

    return run_command


def test_pipeline_from_taxonomy_sheet_to_enriched_results(spark, run, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content.encode())
    run("build-taxonomy", input=tmp_path / "sheet.csv", output=tmp_path / "taxonomy")
    classify_outputs = run(
        "classify",
        input=tmp_path / "tickets.csv",
        lookups=tmp_path / "taxonomy/lookups",
        aliases=tmp_path / "aliases.json",
        label_prompt=tmp_path / "prompt.txt",
        sample_size=10,
        seed=1,
        output=tmp_path / "labels",
    )
    (predictions_dir,) = classify_outputs["predictions_csv"]
    run(
        "drill-down-folder",
        input=predictions_dir,
        output=tmp_path / "report",
        run_stamp="now",
    )
    report_store = Store(spark, tmp_path / "report/now")
    assert [
        row["Percentage"] for row in read_csv_records(report_store, "summary_csv")
    ] == ["", "50.00%", "50.00%"]
    assert [
        row["ticket.id"]
        for row in read_csv_records(report_store, "review_csv", "pair_rank=1")
    ] == ["12"]

    combined_dir = tmp_path / "report/now/combined_csv"
    run(
        "enrich",
        input=combined_dir,
        hierarchy=tmp_path / "tree.json",
        output=tmp_path / "final",
    )
    enriched = read_csv_records(Store(spark, tmp_path / "final"), "enriched_csv")
    assert sorted(
        (row["text"], row["ai_category_1"], row["match"]) for row in enriched
    ) == [
        ('user: my "refund"\nagent: sorry', "Cash", "true"),
        ("user: where is my parcel", "Fleet", "false"),
    ]


def test_append_corrections_then_backtest_releases(spark, run, tmp_path, output):
    release_dir = tmp_path / "releases/june"
    tickets_path = tmp_path / "tickets.csv"
    release_dir.mkdir(parents=True)
    for name, body in (RELEASE | {"aliases": '{"REFUND": "Late refund"}'}).items():
        (release_dir / f"{name}.json").write_text(body)
    for export in (
        FILES["tickets.csv"],
        FILES["tickets.csv"].replace("parcel,Cash", "parcel,Fleet"),
    ):
        tickets_path.write_text(export)
        run(
            "append-corrections", input=tickets_path, lookups=release_dir, output=output
        )
    entries = [
        (row["ticket.id"], row["action"])
        for row in read_csv_records(Store(spark, output), "entries_csv")
    ]
    assert sorted(entries) == [
        ("11", "labelled"),
        ("12", "corrected"),
        ("12", "labelled"),
    ]
    (accuracy_dir,) = run(
        "backtest-releases",
        input=tickets_path,
        releases=release_dir.parent,
        output=tmp_path / "test",
    )["accuracy"]
    assert collect_sorted(
        spark.read.parquet(accuracy_dir), "release_name", "row_count", "accuracy"
    ) == [("june", 2, 0.5)]


def test_upsert_is_idempotent_for_csv_batches_without_row_numbers(
    spark, run, tmp_path, output
):
    batches = {
        "monday.csv": "1,hello,Refund\n2,hi,Lost\n",
        "tuesday.csv": "2,hi,Refund\n3,hey,Lost\n",
    }
    for name, records in batches.items():
        (tmp_path / name).write_text(f"ticket.id,text,new-category-2\n{records}")
    run("upsert-tickets", input=tmp_path / "monday.csv", output=output)
    for name in ("tuesday.csv", "monday.csv", "tuesday.csv"):
        run("upsert-tickets", input=tmp_path / name, output=output)
        current_rows = collect_sorted(
            Store(spark, output).read("tickets"),
            "ticket_id",
            "new_category_2",
            "versions",
        )
        assert current_rows == [(1, "Refund", 1), (2, "Refund", 2), (3, "Lost", 1)]


def test_downstream_jobs_accept_classify_output(spark, run, awkward_dir, tmp_path):
    input_options = {"input": f"{awkward_dir}/tickets.parquet", "lookups": awkward_dir}
    run(
        "classify",
        **input_options,
        output=tmp_path / "labels",
        sample_size="all",
        run_stamp="june",
    )
    predictions_dir = tmp_path / "labels/june/predictions"
    columns = ("row_no", "ticket_id", "level_2_category_2")
    predictions = collect_sorted(
        Store(spark, predictions_dir.parent).read("predictions"), *columns
    )

    run("publish", input=predictions_dir, output=tmp_path / "archive")
    assert (
        collect_sorted(RunArchive(spark, tmp_path / "archive").read(), *columns)
        == predictions
        != []
    )
    run("merge-predictions", input=predictions_dir, output=tmp_path / "current")
    latest_by_ticket = {row[1]: row for row in predictions}
    assert collect_sorted(
        Store(spark, tmp_path / "current").read("latest"), *columns
    ) == sorted(latest_by_ticket.values())
    run(
        "classify-pending",
        **input_options,
        predictions=predictions_dir,
        output=tmp_path / "pending",
    )
    assert Store(spark, tmp_path / "pending").read("predictions").isEmpty()


def test_patches_option_remaps_labels(spark, run, tmp_path, output):
    (tmp_path / "one.csv").write_text(
        "gt_category_2,level_2_category_2\nA,a\nOOS,OOS (OUT OF STOCK)\nB,A\n"
    )
    for name in ("evaluate-file", "evaluate-folder", "drill-down-folder"):
        run(
            name,
            input=tmp_path / "one.csv",
            output=output,
            run_stamp=name,
            patches='{"a": "A", "A": "B"}',
        )
        matches_df = (
            Store(spark, f"{output}/{name}").read("report").filter("section = 'match'")
        )
        assert collect_sorted(matches_df, "item") == [("A ; A",), ("B ; B",)]


def build_expected_sql(query_name: str, columns: str = "*", where: str = "true") -> str:
    return f"SELECT {columns} FROM ({STATEMENTS[query_name]}) WHERE {where}"


# Cases for the remaining commands: (input table, extra inputs, output dataset, SQL for the columns to compare).
LOOKUPS = {"lookups": ""}
ALIASES = {"aliases": "label_aliases.parquet"}
HELD_OUT_SQL = "SELECT DISTINCT ticket_id FROM tickets WHERE ticket_id % 5 = 0 AND text IS NOT NULL AND new_category_2 IN"
COMMAND_CASES = {
    "upsert-tickets": (
        "tickets",
        {},
        "tickets",
        build_expected_sql("upsert_tickets", "* EXCLUDE relabelled"),
    ),
    "screen": ("tickets", ALIASES, "eligible", build_expected_sql("eligible_tickets")),
    "classify-pending": (
        "tickets",
        {"predictions": "predictions.parquet", **LOOKUPS},
        "predictions",
        build_expected_sql("classify_pending_tickets", where="NOT reused"),
    ),
    "classify-and-publish --source-file=new_run.csv --run-at=2025-07-01": (
        "tickets",
        LOOKUPS,
        "latest",
        build_expected_sql(
            "classify_and_publish",
            "ticket_id, row_no, run_at",
            "source_file = 'new_run.csv'",
        ),
    ),
    "classify-chats": (
        "chat_turns",
        LOOKUPS,
        "labelled_chats",
        build_expected_sql("classify_live_chats"),
    ),
    "classify-scored": (
        "predictions",
        LOOKUPS,
        "predictions",
        build_expected_sql("classify_scored", "* EXCLUDE band"),
    ),
    "summarize": (
        "tickets",
        {},
        "summaries",
        build_expected_sql("resume_summaries", "* EXCLUDE run_no"),
    ),
    "retest --step-models outline keyword keyword": (
        "reviewed_errors",
        LOOKUPS,
        "predictions",
        RETEST_LABELS_SQL,
    ),
    "resummarize-and-retest": (
        "reviewed_errors",
        LOOKUPS,
        "report",
        build_expected_sql("resummarize_and_retest"),
    ),
    "evaluate-draft": (
        "tickets",
        {"sheet": "taxonomy_sheet.parquet", **ALIASES},
        "report",
        build_expected_sql("evaluate_draft_taxonomy"),
    ),
    "refine": (
        "tickets",
        {"reviewed": "reviewed_errors.parquet", **LOOKUPS},
        "descriptions",
        "SELECT ordinal, label_name, description AS old_description FROM label_descriptions",
    ),
    "evaluate-file": ("predictions", {}, "report", build_expected_sql("evaluate_file")),
    "drill-down": (
        "predictions",
        {},
        "review_csv",
        build_expected_sql("error_drilldown", "ticket_id, token_count"),
    ),
    "export-errors": (
        "predictions",
        {},
        "errors_csv",
        build_expected_sql("export_incorrect_rows", "row_no, ticket_id"),
    ),
    "remap": (
        "predictions",
        ALIASES,
        "predictions",
        build_expected_sql("remap_stored_labels", "row_no, changed, is_match"),
    ),
    "score-aliases": (
        "predictions",
        {"lookup_files": "lookup_files.parquet"},
        "scores",
        "SELECT 'release_' || unnest([0, 1, 9]) AS release_name, count(*) AS row_count FROM predictions",
    ),
    "export-requests": (
        "predictions",
        LOOKUPS,
        "requests_json",
        build_expected_sql("render_requests", "row_no"),
    ),
    "publish": ("predictions", {}, "runs", "FROM predictions"),
    "merge-predictions": (
        "predictions",
        {},
        "latest",
        build_expected_sql("merge_latest_predictions", "ticket_id, row_no"),
    ),
    "import-lookups": (
        "lookup_files",
        {},
        "unreadable",
        "SELECT file_path FROM lookup_files WHERE kind NOT IN ('dictionary', 'edges', 'tree', 'deep_tree')",
    ),
    "learn-labels": (
        "tickets",
        ALIASES,
        "held_out",
        f"{HELD_OUT_SQL} (SELECT canonical_label FROM label_aliases)",
    ),
    "learn-two-levels": (
        "tickets",
        {"hierarchy": "business_labels.parquet"},
        "held_out",
        f"{HELD_OUT_SQL} (SELECT leaf FROM business_labels)",
    ),
    "study token-cost": (
        "predictions",
        {},
        "held_out",
        "SELECT row_no, token_count FROM predictions WHERE ticket_id % 5 = 0 AND text || token_count IS NOT NULL",
    ),
    "stream-classify": (
        "tickets*",
        LOOKUPS,
        "predictions",
        build_expected_sql("stream_classify"),
    ),
    "stream-confusions": (
        "predictions*",
        {},
        "report",
        build_expected_sql("stream_confusions"),
    ),
    "stream-scores": (
        "predictions*",
        {"tickets": "tickets*.parquet"},
        "scores",
        build_expected_sql("stream_rescore_corrections"),
    ),
    "stream-usage": (
        "model_calls*",
        {},
        "usage_windows",
        build_expected_sql("stream_usage_windows"),
    ),
    "stream-ticket-usage": (
        "model_calls*",
        {},
        "ticket_usage",
        build_expected_sql("stream_ticket_usage"),
    ),
    "stream-sessions": (
        "chat_turns*",
        {},
        "sessions",
        build_expected_sql("stream_chat_sessions"),
    ),
}


def read_output_rows(spark, command: str, dataset_dir: str):
    if command == "stream-confusions":
        return confusion_report(Store(spark, dataset_dir.rpartition("/")[0]))
    if command == "export-requests":
        return spark.read.json(dataset_dir)
    if command == "drill-down":
        return read_csv_table(spark, f"{dataset_dir}/*/*/*.csv", "predictions")
    df = read_input(spark, dataset_dir, "predictions")
    return df.filter("reason = 'unknown_kind'") if command == "import-lookups" else df


@pytest.mark.parametrize("name", COMMAND_CASES)
def test_command_writes_expected_rows(spark, run, awkward_dir, output, name):
    input_table, extra_inputs, dataset, expected_sql = COMMAND_CASES[name]
    paths = {option: f"{awkward_dir}/{file}" for option, file in extra_inputs.items()}
    (output_dir,) = run(
        *name.split(),
        input=f"{awkward_dir}/{input_table}.parquet",
        output=output,
        **paths,
    )[dataset]
    expected = run_sql(expected_sql, awkward_dir)
    assert expected.num_rows
    actual_df = read_output_rows(spark, name, output_dir.partition("/commit=")[0])
    assert_same_table(actual_df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "name, dataset",
    [
        ("validate", "file_report"),
        ("combine", "combined_csv"),
        ("evaluate-folder", "report"),
        ("scan-folder", "records"),
    ],
)
def test_folder_commands_accept_single_file(run, tmp_path, output, name, dataset):
    (tmp_path / "one.csv").write_text("gt_category_2,level_2_category_2\nA,B\n")
    assert dataset in run(name, input=tmp_path / "one.csv", output=output)


@pytest.mark.parametrize("name", ["resummarize", "summarize-file"])
def test_summary_commands_support_skip_and_escape_twice(
    spark, run, tmp_path, output, name
):
    header = "ticket.id,gt_category_1,gt_department,gt_category_2,text"
    (tmp_path / "errors.csv").write_text(
        f'{header}\n1,,,,\n2,,,,skipped\n3,,,,"a ""parcel"""\n'
    )
    run(
        name,
        "--escape-twice",
        input=tmp_path / "errors.csv",
        output=output,
        skip=1,
        run_stamp="a",
    )
    (record,) = read_csv_records(Store(spark, f"{output}/a"), "summaries_csv")
    assert (record["text"], record["summary"]) == ('a ""parcel""', "parcel")


def test_builtin_query_result_is_saved_under_query_name(
    spark, run, awkward_dir, output
):
    run("query", "accuracy_rollup", input=awkward_dir, output=output)
    assert collect_sorted(
        Store(spark, output).read("accuracy_rollup").filter("depth = 0"), "row_count"
    ) == [(600,)]


def test_failed_model_calls_exit_with_error(run, awkward_dir, output, capsys):
    # This client factory returns a plain object, so every model call fails.
    model_options = {"client": "builtins:object", "model": "broken", "max_rows": 2}
    with pytest.raises(SystemExit):
        run(
            "summarize",
            input=f"{awkward_dir}/tickets.parquet",
            output=output,
            **model_options,
        )
    assert "failed on 2 rows" in capsys.readouterr().err


def test_invalid_arguments_exit_with_error_message(run, awkward_dir, output, capsys):
    wrong_table_options = {"input": f"{awkward_dir}/tickets.parquet", "output": output}
    for args, message in [
        (["query", "no_such_query"], "accuracy_rollup"),
        (["summarize", "--model", "large"], "needs both"),
        (["evaluate-file"], "lacks the columns: gt_category_2"),
    ]:
        with pytest.raises(SystemExit):
            run(*args, **wrong_table_options)
        assert message in capsys.readouterr().err


def test_stream_folder_processes_new_files_incrementally(spark, run, tmp_path, output):
    (results_dir := tmp_path / "results").mkdir()
    for name in ("monday.csv", "tuesday.csv"):
        (results_dir / name).write_text("level_2_category_2,gt_category_2\nlate,Late\n")
        run(
            "stream-folder",
            input=results_dir,
            output=output,
            patches='{"late": "Late"}',
        )
    assert collect_sorted(confusion_report(Store(spark, output))) == [
        ("Late", "Late", True, 2, 100, 100)
    ]
