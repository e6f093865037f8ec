"""Tests for raw result file parsing, using Python's csv module as the reference."""

from __future__ import annotations

import csv
import io
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import url_decode

from deskloom.plans import evaluate, ingest
from deskloom.queries import reports
from deskloom.sources.folders import read_folder, build_record_splits
from deskloom.sources.result_files import (
    RESULT_COLUMNS,
    STANDARD_HEADER,
    file_report,
    split_records,
)
from deskloom.sources.tables import load
from tests.support import (
    START_TIME,
    assert_same_rows,
    read_csv_records,
    setting,
    read_table_rows,
    table,
    collect_sorted,
)

NULL_VALUES = {"", "n/a", "N/A", "NA", "#N/A", "None", "null", "NULL", "NaN", "nan"}
LABEL_HEADER = "gt_category_2,level_2_category_2"


def reference_parse_file(
    path: str, body: str
) -> tuple[str, list[str], list[list[str]], int]:
    """Return a file's status, header, valid records and malformed record count."""
    if "/" in path or not path.endswith(".csv"):
        return "ignored", [], [], 0
    records, unclosed_quote_count = [], 0
    try:
        records.extend(
            filter(None, csv.reader(io.StringIO(body, newline=""), strict=True))
        )
    except csv.Error:
        unclosed_quote_count = 1
    if not records:
        return "empty", [], [], 0
    header, *data = records
    valid_records = [record for record in data if len(record) == len(header)]
    status = "ok" if set(LABEL_HEADER.split(",")) <= set(header) else "rejected"
    return (
        status,
        header,
        valid_records,
        len(data) - len(valid_records) + unclosed_quote_count,
    )


def iter_valid_records(data_dir: str):
    for file in read_table_rows(data_dir, "result_files"):
        status, header, valid_records, _ = reference_parse_file(
            file["file_path"], file["body"]
        )
        for record in valid_records if status == "ok" else []:
            cells = {name: record[header.index(name)] for name in header}
            cells = {
                name: cell for name, cell in cells.items() if cell not in NULL_VALUES
            }
            if cells.get("level_2_category_2") == "OOS (OUT OF STOCK)":
                cells["level_2_category_2"] = "OOS"
            yield file["file_path"], cells


def test_file_report(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "result_files"):
        status, header, valid_records, malformed_count = reference_parse_file(
            file["file_path"], file["body"]
        )
        missing_columns = ",".join(
            name for name in STANDARD_HEADER if name not in header
        )
        stats = (
            (missing_columns, len(valid_records), malformed_count)
            if header
            else (None, None, None)
        )
        expected.append((file["file_path"], status, *stats))
    assert_same_rows(
        collect_sorted(reports.validate_result_files(spark, data_dir)), expected
    )


def typed(cell: str | None, kind: str):
    if cell is None:
        return None
    if kind == "string":
        return cell.replace("\r\n", "\n").replace("\r", "\\r")
    if kind == "bigint":
        return int(cell) if re.fullmatch(r"-?\d{1,18}", cell) else None
    return float(cell) if re.fullmatch(r"-?\d+(\.\d+)?", cell) else None


def test_combined_export_round_trips_cleaned_records(spark, data_dir):
    expected = [
        (path, *map(typed, map(cells.get, STANDARD_HEADER), RESULT_COLUMNS.values()))
        for path, cells in iter_valid_records(data_dir)
    ]
    assert_same_rows(
        collect_sorted(reports.combine_result_files(spark, data_dir)), expected
    )


def test_folder_report(spark, data_dir):
    pairs = [
        tuple(map(cells.get, LABEL_HEADER.split(",")))
        for _, cells in iter_valid_records(data_dir)
    ]
    sections = {"match": Counter(), "mismatch": Counter()}
    for ground_truth, prediction in filter(all, pairs):
        sections["match" if ground_truth == prediction else "mismatch"][
            f"{ground_truth} ; {prediction}"
        ] += 1
    expected = [
        (section, item, count, 100 * count / counts.total(), None)
        for section, counts in sections.items()
        for item, count in counts.items()
    ]
    match_count = sections["match"].total()
    expected.append(("summary", "Total Records", len(pairs), None, None))
    for item, count in {
        "Total Matches": match_count,
        "Total Mismatches": len(pairs) - match_count,
    }.items():
        expected.append(
            ("summary", item, count, None, f"{count / len(pairs) * 100:.2f}%")
        )
    assert_same_rows(collect_sorted(reports.evaluate_folder(spark, data_dir)), expected)


def test_folder_drilldown(spark, data_dir):
    mismatches_by_pair = defaultdict(list)
    for path, cells in iter_valid_records(data_dir):
        pair = tuple(map(cells.get, LABEL_HEADER.split(",")))
        if all(pair) and pair[0] != pair[1]:
            confidences = [
                typed(cells.get(f"level_{level}_confidence"), "double")
                for level in (2, 1)
            ]
            mismatches_by_pair[pair].append(
                (
                    [(value is None, value) for value in confidences],
                    path,
                    cells.get("text"),
                )
            )
    top_pairs = sorted(
        mismatches_by_pair, key=lambda pair: (-len(mismatches_by_pair[pair]), pair)
    )[:50]
    expected = [
        (pair_rank, len(mismatches_by_pair[pair]), review_rank, path, text)
        for pair_rank, pair in enumerate(top_pairs, start=1)
        for review_rank, (_, path, text) in enumerate(
            sorted(mismatches_by_pair[pair], key=lambda row: row[:2]), start=1
        )
    ]
    drilldown_df = reports.folder_drilldown(spark, data_dir)
    assert (
        collect_sorted(
            drilldown_df, "pair_rank", "pair_rows", "review_rank", "source_file", "text"
        )
        == expected
    )


@pytest.mark.parametrize("one_task_bytes", [1_000_000, 300], ids=["whole", "in pieces"])
def test_read_folder_matches_result_files_table(
    spark, awkward_dir, tmp_path, one_task_bytes
):
    folder = tmp_path / "results 100% #1"
    for file in read_table_rows(awkward_dir, "result_files"):
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["body"].encode())
    expected_df = split_records(load(spark, awkward_dir, "result_files"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        actual_df = split_records(
            read_folder(spark, str(folder), one_task_bytes, lines_per_piece=3)
        )
    assert collect_sorted(file_report(actual_df)) == collect_sorted(
        file_report(expected_df)
    )
    assert collect_sorted(actual_df.na.drop(subset="cells")) == collect_sorted(
        expected_df.na.drop(subset="cells")
    )


def fuzzed_bodies() -> dict[str, str]:
    """Generate random file contents keyed by file name, most of them malformed CSV."""
    rng = random.Random(0)
    tokens = ["a", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\"]
    return {
        f"{n}.csv": f"{LABEL_HEADER}\n" + "".join(rng.choices(tokens, k=n % 20))
        for n in range(4000)
    }


@pytest.mark.parametrize("lines_per_piece", [1, 2, 5, 5000])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, lines_per_piece):
    rng = random.Random(lines_per_piece)
    bodies = fuzzed_bodies()
    for index, length in enumerate([200_000] + [30] * 500):
        prefix = rng.choice(["", "\ufeff"]) if index else "x,y\n"
        bodies[f"wild {index}.csv"] = prefix + "".join(
            rng.choices('a🙂,,""\n\n\r', k=length)
        )
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    expected_df = split_records(
        table(
            spark,
            "result_files",
            [(path, START_TIME, body) for path, body in bodies.items()],
        )
    )
    small_partitions = setting(spark, "spark.sql.files.maxPartitionBytes", "50k")
    with small_partitions, setting(spark, "spark.sql.files.openCostInBytes", "1"):
        lines_df = spark.read.text(str(tmp_path), lineSep="\n")
        actual_df = split_records(
            build_record_splits(
                lines_df, url_decode("_metadata.file_name"), lines_per_piece
            )
        )
    assert collect_sorted(actual_df.na.drop(subset="record_no")) == collect_sorted(
        expected_df.na.drop(subset="record_no")
    )


def test_split_records_matches_python_csv_reader_on_fuzzed_input(spark):
    bodies, expected = fuzzed_bodies(), []
    for path, body in bodies.items():
        *records, last_record = filter(
            None, csv.reader(io.StringIO(body + "\nend", newline=""))
        )
        cells = [record if len(record) == 2 else None for record in records[1:]]
        cells += [] if last_record == ["end"] else [None]
        expected += [
            (path, record_no, record) for record_no, record in enumerate(cells, start=1)
        ]
    files_df = table(
        spark,
        "result_files",
        [(path, START_TIME, body) for path, body in bodies.items()],
    )
    actual_df = split_records(files_df).na.drop(subset="record_no")
    assert_same_rows(
        collect_sorted(actual_df, "file_path", "record_no", "cells"), expected
    )


def test_rejects_have_reasons_and_extra_columns_are_preserved(spark, output):
    # Synthetic files, intentionally malformed.
    bodies = {
        "a.csv": f'{LABEL_HEADER},note,TEXT\nA,A,"say ""hi""",loud\nA\nA,B,"open',
        "b.csv": "text\nhello\n",
        "c.csv": "",
        "d.txt": "notes",
    }
    files_df = table(
        spark,
        "result_files",
        [(path, START_TIME, body) for path, body in bodies.items()],
    )
    store = evaluate.combine_files(files_df, output).store
    assert collect_sorted(
        store.read("rejects"), "file_path", "reason", "record_no", "raw_record"
    ) == [
        ("a.csv", "unclosed_quote", 3, 'A,B,"open'),
        ("a.csv", "wrong_cell_count", 2, "A"),
        ("b.csv", "label_column_missing", None, None),
        ("c.csv", "no_header", None, None),
        ("d.txt", "not_a_top_level_csv", None, None),
    ]
    (record,) = read_csv_records(store, "combined_csv")
    assert record["note"] == 'say "hi"'
    assert (record["text"], record["TEXT_2"]) == ("", "loud")


def test_wide_file_exports_all_extra_columns(spark, output):
    extra_columns = {f"extra {index}": str(index) for index in range(150)}
    body = f"{LABEL_HEADER},{','.join(extra_columns)},,extra 0,gt_category_2\nA,B,{','.join(extra_columns.values())},blank,again,other\n"
    store, combined_df = evaluate.combine_files(
        table(spark, "result_files", [("wide.csv", START_TIME, body)]), output
    )
    (record,) = read_csv_records(store, "combined_csv")
    renamed_columns = {"_2": "blank", "extra 0_2": "again", "gt_category_2_2": "other"}
    assert {
        name: record[name] for name in list(record)[len(combined_df.columns) :]
    } == extra_columns | renamed_columns
    assert collect_sorted(combined_df, *LABEL_HEADER.split(",")) == [("A", "B")]


def test_scan_folder_reads_top_level_csvs_and_reports_rejects(spark, tmp_path, output):
    # Synthetic files with unusual names, some intentionally malformed.
    bodies = {
        "_b.csv": "x\n1\n",
        ".c.csv": '\ufeff"x"\r\n\r\n2',
        "d [1]+.csv": 'x,y\na 5" pot,3\nshort\n4,"open',
        "empty.csv": "",
        "upper.CSV": "x\n5\n",
        "k=v/below.csv": "x\n6\n",
    }
    for name, body in bodies.items():
        (tmp_path / "in [x]" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in [x]" / name).write_bytes(body.encode())
    store, records_df = ingest.scan_folder(spark, str(tmp_path / "in [x]"), output)
    assert collect_sorted(records_df) == [
        (".c.csv", 1, "ok", ["x"], ["2"]),
        ("_b.csv", 1, "ok", ["x"], ["1"]),
        ("d [1]+.csv", 1, "ok", ["x", "y"], ['a 5" pot', "3"]),
        ("d [1]+.csv", 2, "wrong_cell_count", ["x", "y"], None),
        ("d [1]+.csv", 3, "open_quote", ["x", "y"], None),
    ]
    assert collect_sorted(
        store.read("rejects"), "file_path", "reason", "raw_record"
    ) == [
        ("d [1]+.csv", "unclosed_quote", '4,"open'),
        ("d [1]+.csv", "wrong_cell_count", "short"),
        ("empty.csv", "no_header", None),
        ("k=v/below.csv", "not_a_top_level_csv", None),
        ("upper.CSV", "not_a_top_level_csv", None),
    ]


def test_million_character_cell_is_not_truncated(spark, output):
    text = 'a"\n,' * 250_000
    body = f'{LABEL_HEADER},text\nA,A,"' + text.replace('"', '""') + '"\n'
    files_df = table(spark, "result_files", [("long.csv", START_TIME, body)])
    assert collect_sorted(evaluate.combine_files(files_df, output).rows, "text") == [
        (text,)
    ]


@pytest.mark.parametrize(
    "files",
    [[], [("a.csv", START_TIME, f"{LABEL_HEADER}\n")]],
    ids=["no files", "no records"],
)
def test_folder_without_records_has_zero_counts_and_null_percentages(
    spark, output, files
):
    report_df = evaluate.evaluate_folder(
        table(spark, "result_files", files), output
    ).rows
    assert collect_sorted(report_df, "row_count", "percent_text") == [(0, None)] * 3
