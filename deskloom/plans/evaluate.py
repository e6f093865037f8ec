"""Jobs that evaluate result files and write human-readable reports.

The `patches` argument maps predicted labels to the spelling used for evaluation.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from deskloom.functions.cells import cell_value
from deskloom.functions.labels import LABEL_PATCHES
from deskloom.functions.text import sanitize_newlines
from deskloom.operators.columns import map_text_columns
from deskloom.operators.evaluation import (
    LABEL_COLUMNS,
    TOP_PAIRS,
    file_reports,
    pair_counts,
    apply_label_patches,
    pooled_report,
    build_review_queue,
    top_confusions,
)
from deskloom.plans.parallel import run_concurrently
from deskloom.plans.result import JobResult
from deskloom.sources import result_files
from deskloom.sources.csv_files import read_csv, write_csv
from deskloom.sources.scratch import materialize, stage
from deskloom.sources.store import Commit, open_run

# CSV headers for the pair and summary tables of the per-file and pooled reports.
FILE_PAIR_HEADERS = {
    "item": "Concatenation",
    "row_count": "Count",
    "percentage": "Percentage",
}
FILE_SUMMARY_HEADERS = {"item": "Metric", "value_text": "Value"}
POOLED_PAIR_HEADERS = {
    "item": "Composite by pair",
    "row_count": "Occurrence",
    "percentage": "% AVG",
}
POOLED_SUMMARY_HEADERS = {
    "item": "Metric",
    "row_count": "Value",
    "percent_text": "Percentage",
}

# Review sheet columns, in display order.
REVIEW_COLUMNS = (
    "ticket_id",
    "summary",
    "gt_category_2",
    "level_2_category_2",
    "token_count",
    "text",
    "gt_department",
    "gt_category_1",
    "level_1",
    "level_1_confidence",
    "level_2",
    "level_2_confidence",
)


def validate_files(
    files: DataFrame, output: str, run_stamp: str | None = None
) -> JobResult:
    """Validate a result folder before evaluation: write a `file_report` and quarantine the `rejects`."""
    run = open_run(files.sparkSession, output, run_stamp)
    records = stage(result_files.split_records(files).drop("cells"))
    with run.commit() as commit:
        commit.replace("rejects", result_files.rejects(records))
        return JobResult(
            run, commit.replace("file_report", result_files.file_report(records))
        )


def combine_files(
    files: DataFrame,
    output: str,
    run_stamp: str | None = None,
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> JobResult:
    """Combine a folder of result files into one fully quoted CSV export, then read it back and return it."""
    run = open_run(files.sparkSession, output, run_stamp)
    with run.commit() as commit:
        rows = apply_label_patches(
            _load_valid_rows(files, commit).drop("record_no"), patches
        )
        _write_combined(rows, commit)
    exported = read_csv(run.spark, run.folders("combined_csv"), rows.columns)
    typed_columns = (
        cell_value(name, data_type).alias(name)
        for name, data_type in result_files.RESULT_COLUMNS.items()
    )
    return JobResult(run, exported.select("source_file", *typed_columns))


def evaluate_files(
    predictions: DataFrame,
    output: str,
    run_stamp: str | None = None,
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> JobResult:
    """Write mismatch, match and summary tables for each `source_file`.

    If that column is missing, all rows are treated as a single result file.
    """
    group_by = ["source_file"] if "source_file" in predictions.columns else []
    report = file_reports(
        materialize(pair_counts(predictions, group_by, patches)), group_by
    )
    run = open_run(predictions.sparkSession, output, run_stamp)
    with run.commit() as commit:
        saved_report = _write_report(
            report, commit, FILE_PAIR_HEADERS, FILE_SUMMARY_HEADERS, *group_by
        )
    return JobResult(run, saved_report)


def evaluate_folder(
    files: DataFrame,
    output: str,
    run_stamp: str | None = None,
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> JobResult:
    """Report the pooled label pairs and accuracy of a result folder, and export its combined rows."""
    run = open_run(files.sparkSession, output, run_stamp)
    with run.commit() as commit:
        rows = apply_label_patches(
            _load_valid_rows(files, commit).drop("record_no"), patches
        )
        report, _ = run_concurrently(
            run.spark,
            lambda: _write_pooled_report(
                materialize(pair_counts(rows, patches={})), commit
            ),
            lambda: _write_combined(rows, commit),
        )
    return JobResult(run, report)


def drill_down(
    predictions: DataFrame,
    output: str,
    pairs: int | None = TOP_PAIRS,
    run_stamp: str | None = None,
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> JobResult:
    """Write the pooled report, the combined export, and a review sheet for each top confusion pair.

    `review_csv` is partitioned by `pair_rank`, with each file sorted by ascending confidence.
    If `pairs` is None, all confusion pairs are included. The predictions are scanned twice: once for
    the export, and once for all labels and the text of the misclassified rows.
    """
    run = open_run(predictions.sparkSession, output, run_stamp)
    with run.commit() as commit:
        return JobResult(
            run,
            _write_drill_down(
                apply_label_patches(predictions, patches), ["row_no"], pairs, commit
            ),
        )


def drill_down_folder(
    files: DataFrame,
    output: str,
    pairs: int | None = TOP_PAIRS,
    run_stamp: str | None = None,
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> JobResult:
    """Write the `drill_down` outputs for a folder of raw result files, and quarantine the `rejects`."""
    run = open_run(files.sparkSession, output, run_stamp)
    with run.commit() as commit:
        rows = apply_label_patches(_load_valid_rows(files, commit), patches)
        return JobResult(
            run, _write_drill_down(rows, ["source_file", "record_no"], pairs, commit)
        )


def _load_valid_rows(files: DataFrame, commit: Commit) -> DataFrame:
    records = stage(result_files.split_records(files))
    commit.replace("rejects", result_files.rejects(records))
    return result_files.parse_result_rows(records)


def _write_combined(rows: DataFrame, commit: Commit) -> None:
    cleaned = map_text_columns(rows, sanitize_newlines)
    write_csv(cleaned, commit.folder("combined_csv", replace=True), quote_all=True)


def _write_pooled_report(counts: DataFrame, commit: Commit) -> DataFrame:
    return _write_report(
        pooled_report(counts), commit, POOLED_PAIR_HEADERS, POOLED_SUMMARY_HEADERS
    )


def _write_report(
    report: DataFrame,
    commit: Commit,
    pair_headers: dict,
    summary_headers: dict,
    *group_by: str,
) -> DataFrame:
    """Save a report as one table, and export each of its sections as sorted CSV."""
    saved_report = commit.replace("report", report)

    def export_section(section: str, headers: dict[str, str]) -> None:
        section_rows = saved_report.filter(col("section") == section)
        sorted_rows = section_rows.orderBy(
            *group_by, "line_no", desc("row_count"), "item"
        )
        folder = commit.folder(f"{section}_csv", replace=True)
        write_csv(
            sorted_rows.select(*group_by, *headers).withColumnsRenamed(headers), folder
        )

    sections = {
        "mismatch": pair_headers,
        "match": pair_headers,
        "summary": summary_headers,
    }
    run_concurrently(
        report.sparkSession,
        *(partial(export_section, *section) for section in sections.items()),
    )
    return saved_report.drop("line_no")


def _write_drill_down(
    rows: DataFrame, row_order: list[str], pairs: int | None, commit: Commit
) -> DataFrame:
    def write_review_sheets(staged_rows: DataFrame, counts: DataFrame) -> DataFrame:
        queue = build_review_queue(
            staged_rows, top_confusions(counts, pairs), row_order
        )
        sorted_rows = queue.sortWithinPartitions("pair_rank", "review_rank")
        folder = commit.folder("review_csv", replace=True)
        write_csv(
            sorted_rows.select("pair_rank", *REVIEW_COLUMNS),
            folder,
            partition_by=["pair_rank"],
        )
        return queue

    def write_reports() -> DataFrame:
        is_mismatch = col("gt_category_2") != col("level_2_category_2")
        detail_columns = [
            name
            for name in rows.drop(*LABEL_COLUMNS).columns
            if name in (*row_order, *REVIEW_COLUMNS)
        ]
        staged_rows = stage(
            rows.select(
                *LABEL_COLUMNS,
                *(when(is_mismatch, col(c)).alias(c) for c in detail_columns),
            )
        )
        counts = materialize(pair_counts(staged_rows, patches={}))
        writers = partial(write_review_sheets, staged_rows, counts), partial(
            _write_pooled_report, counts, commit
        )
        return run_concurrently(rows.sparkSession, *writers)[0]

    return run_concurrently(
        rows.sparkSession, write_reports, partial(_write_combined, rows, commit)
    )[0]
