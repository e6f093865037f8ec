"""Tests for streaming evaluation of a folder of raw result files."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from deskloom.sources import folders, result_files
from deskloom.sources.store import Store
from deskloom.sources.tables import load
from deskloom.streaming.accuracy import confusion_report
from deskloom.streaming.result_folder import track_result_folder
from tests.support import (
    assert_same_rows,
    crash_after_commit,
    crash_before_commit,
    read_table_rows,
    collect_sorted,
)
from tests.test_result_files import LABEL_HEADER, iter_valid_records


def write_input_files(folder: Path, files: list[dict]) -> None:
    for file in files:
        (folder / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["file_path"]).write_bytes(file["body"].encode())


def test_stream_matches_batch_report_after_empty_first_batch_and_crashes(
    spark, awkward_dir, tmp_path, output
):
    folder, store = tmp_path / "results 100% #1", Store(spark, output)
    files = [
        file
        for file in read_table_rows(awkward_dir, "result_files")
        if not file["file_path"].startswith(("_", "."))
    ]
    nonempty_paths = [file["file_path"] for file in files if file["body"]]

    def run_stream() -> None:
        track_result_folder(str(folder), store).awaitTermination()

    write_input_files(folder, [{"file_path": "nothing yet.csv", "body": ""}])
    run_stream()
    assert confusion_report(store).isEmpty()
    write_input_files(folder, files[::2])
    with crash_after_commit():
        run_stream()
    write_input_files(folder, files[1::2])
    with crash_before_commit():
        run_stream()
    run_stream()

    pairs = [
        tuple(map(cells.get, LABEL_HEADER.split(",")))
        for path, cells in iter_valid_records(awkward_dir)
        if path in nonempty_paths
    ]
    expected = [
        (*pair, n, 100 * n / len(pairs))
        for pair, n in Counter(pairs).items()
        if None not in pair
    ]
    actual = collect_sorted(
        confusion_report(store),
        "gt_category_2",
        "prediction",
        "row_count",
        "percent_of_all",
    )
    assert expected and len(store.commit_ids()) == 3
    assert_same_rows(actual, expected)
    files_df = load(spark, awkward_dir, "result_files")
    records_df = result_files.split_records(
        files_df.filter(files_df["file_path"].isin(nonempty_paths))
    )
    assert collect_sorted(store.read("file_report")) == collect_sorted(
        result_files.file_report(records_df)
    )
    assert (
        collect_sorted(store.read("rejects"))
        == collect_sorted(result_files.rejects(records_df))
        != []
    )


def test_large_file_is_ingested_after_rename_and_processed_files_are_skipped(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(folders, "ONE_TASK_BYTES", 100)
    monkeypatch.setattr(folders, "LINES_PER_PIECE", 7)
    folder = tmp_path / "results"
    store = Store(spark, output)

    def run_and_collect_counts() -> list[tuple]:
        track_result_folder(str(folder), store).awaitTermination()
        return collect_sorted(
            confusion_report(store), "gt_category_2", "prediction", "row_count"
        )

    # Synthetic results.
    large_body = f"text,{LABEL_HEADER}\n" + '"user: a\nA,C\nagent: b",A,B\n' * 500
    write_input_files(
        folder,
        [
            {"file_path": "a.csv", "body": f"{LABEL_HEADER}\nA,A\n"},
            {"file_path": "_b.csv", "body": large_body},
        ],
    )
    assert run_and_collect_counts() == [("A", "A", 1)]
    (folder / "a.csv").write_text(f"{LABEL_HEADER}\nnever,read\n")
    (folder / "_b.csv").rename(folder / "b [1].csv")
    assert run_and_collect_counts() == [("A", "A", 1), ("A", "B", 500)]
