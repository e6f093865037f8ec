"""Tests for backtesting a folder of releases against one ticket CSV. All chats and lookups are synthetic."""

from __future__ import annotations

import csv
import json
from itertools import groupby

import pytest

from deskloom.functions.cells import NULL_MARKERS
from deskloom.models import KeywordModel, StepModels
from deskloom.plans.backtest import backtest_releases
from deskloom.plans.ingest import EXPORT_COLUMNS
from deskloom.sources.csv_files import file_header
from deskloom.sources.tables import MissingColumnError
from tests.scripted_model import LABELS
from tests.support import collect_sorted

RELEASE = {
    "parents": '{"MONEY": "refund invoice", "VANS": "parcel"}',
    "leaves": '{"INVOICE": "invoice refund", "REFUND": "refund", "LOST": "parcel"}',
    "aliases": '{"REFUND": "Refund", "LOST": "Lost"}',
    "children": '{"Money": ["REFUND"], "Vans": ["LOST"]}',
}
RELEASES = {
    "sound": RELEASE,
    "2024/shadowed": RELEASE
    | {
        "children": '{"money": ["X"], "Money": ["INVOICE"], "money": ["REFUND"], "Vans": []}'
    },
    "blank": RELEASE
    | {
        "parents": "{}",
        "leaves": "{}",
        "children": "{}",
        "aliases": '{"UNKNOWN": "Lost"}',
    },
    "cut off": RELEASE | {"leaves": '{"LOST": "par', "aliases": ""},
    "partial": {"parents": "{}"},
}
FILES = {
    f"{name}/{lookup}.json": body
    for name, bodies in RELEASES.items()
    for lookup, body in bodies.items()
}


def terms(text: str) -> list[str]:
    words = (
        "".join(chars)
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    )
    return list(dict.fromkeys(word for word in words if len(word) >= 5))


def choice(descriptions: dict[str, str], summary_terms: set[str]) -> str:
    overlap = {
        label: len(summary_terms.intersection(terms(description)))
        for label, description in descriptions.items()
    }
    return max(overlap, key=overlap.get) if any(overlap.values()) else "UNKNOWN"


def reference_backtest(tickets: list[dict], files: dict[str, str]) -> list[tuple]:
    rows = []
    for release in {path.rpartition("/")[0] for path in files}:
        try:
            parents, leaves, aliases, children = (
                json.loads(files[f"{release}/{name}.json"]) for name in RELEASE
            )
            "".join(
                [
                    *parents.values(),
                    *leaves.values(),
                    *aliases.values(),
                    *sum(children.values(), []),
                ]
            )
        except (KeyError, ValueError, TypeError, AttributeError):
            continue
        children = {
            parent.upper(): {c: leaves[c] for c in leaves if c in names}
            for parent, names in children.items()
        }
        for row_no, ticket in enumerate(tickets, start=1):
            gt_label = ticket["new_category_2"]
            if gt_label in aliases.values() and all(
                ticket[c] not in (None, *NULL_MARKERS) for c in EXPORT_COLUMNS
            ):
                summary_terms = set(terms(ticket["text"])[:400])
                level_1 = choice(parents, summary_terms)
                level_2 = (
                    choice(children[level_1], summary_terms)
                    if level_1 in children
                    else level_1
                )
                label = aliases.get(level_2, level_2)
                rows.append(
                    (
                        release,
                        row_no,
                        ticket["ticket_id"],
                        gt_label,
                        level_1,
                        level_2,
                        label,
                        label == gt_label,
                    )
                )
    return sorted(rows)


def test_backtest_reuses_summaries_across_valid_releases(
    spark, board, tmp_path, output
):
    chats = [
        ('a "refund",\r\nplease', "Refund"),
        (None, None),
        ("my parcel", "Lost"),
        ("hello", "Other"),
    ]
    tickets = [
        {
            **LABELS,
            "row_no": 0,
            "ticket_id": 7,
            "text": text,
            "new_category_2": label,
            "old_category_2": "Old",
        }
        for text, label in chats
    ]
    with (tmp_path / "tickets.csv").open("w", newline="") as file:
        records = ([ticket[name] for name in EXPORT_COLUMNS[1:]] for ticket in tickets)
        csv.writer(file).writerows([map(file_header, EXPORT_COLUMNS[1:]), *records])
    for path, body in FILES.items():
        (tmp_path / "releases" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "releases" / path).write_text(body)

    models = StepModels(board.model(), KeywordModel(), KeywordModel())
    store, result_df = backtest_releases(
        spark, f"{tmp_path}/tickets.csv", f"{tmp_path}/releases", output, models
    )
    assert (
        collect_sorted(result_df) == reference_backtest(tickets, FILES)
        and len(board.calls()) == 2
    )
    assert collect_sorted(
        store.read("accuracy"),
        "release_name",
        "row_count",
        "accuracy",
        "common_row_count",
    ) == [
        ("2024/shadowed", 2, 0, 1),
        ("blank", 1, 1, 1),
        ("sound", 2, 1, 1),
    ]
    assert collect_sorted(store.read("releases").filter("status != 'ok'")) == [
        (
            "cut off",
            [],
            ["aliases.json: no_json_object", "leaves.json: no_json_object"],
            "unreadable",
        ),
        ("partial", ["leaves.json", "children.json", "aliases.json"], [], "incomplete"),
    ]


def test_missing_column_fails_fast(spark, tmp_path, output):
    (tmp_path / "tickets.csv").write_text("ticket.id,text\n1,hi\n")
    with pytest.raises(MissingColumnError, match="new_category_2"):
        backtest_releases(
            spark, f"{tmp_path}/tickets.csv", str(tmp_path), output, KeywordModel()
        )
