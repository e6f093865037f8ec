"""Tests for JSON lookup files, using Python's json module as the reference parser."""

from __future__ import annotations

import json
import random

import pytest

from deskloom.plans import inputs, lookups
from deskloom.plans.result import JobResult
from deskloom.sources.tables import MissingColumnError, load
from tests.support import (
    assert_same_rows,
    local_path,
    read_table_rows,
    table,
    collect_sorted,
)


def reference_entries(kind: str, body: str) -> list[tuple] | None:
    """Return (key, subgroup, value) tuples in document order, or None if the file is unreadable."""

    def require_type(value, *types):
        if not isinstance(value, types):
            raise ValueError("wrong shape")
        return value

    def validate_leaf(value):
        if value != {}:
            raise ValueError("wrong shape")
        return True

    def get_items(value):
        return require_type(value, dict).items()

    try:
        document = require_type(json.loads(body), dict)
        if kind == "dictionary":
            return [
                (key, None, require_type(text, str))
                for key, text in get_items(document)
            ]
        if kind == "edges":
            return [
                (parent.upper(), None, require_type(child, str))
                for parent, children in get_items(document)
                for child in require_type(children, list)
            ]
        if kind == "tree":
            return [
                (parent, None, leaf)
                for parent, leaves in get_items(document)
                for leaf, subtree in get_items(leaves)
                if validate_leaf(subtree)
            ]
        if kind == "deep_tree":
            return [
                (parent, subgroup, require_type(leaf, str))
                for parent, subgroups in get_items(document.get("Ticket Categories"))
                for subgroup, leaves in get_items(subgroups)
                for leaf in require_type(leaves, list, dict)
            ]
    except ValueError:
        pass
    return None


def check_import(result: JobResult, files: list[tuple[str, str, str]]) -> None:
    entries_by_path = {
        path: reference_entries(kind, body) for path, kind, body in files
    }
    expected = [
        (path, ordinal, *entry)
        for path, entries in entries_by_path.items()
        for ordinal, entry in enumerate(entries or [], start=1)
    ]
    assert_same_rows(collect_sorted(result.rows), expected)
    unreadable = [
        (path,) for path, entries in entries_by_path.items() if entries is None
    ]
    assert_same_rows(
        collect_sorted(result.store.read("unreadable"), "file_path"), unreadable
    )


def test_import_parses_entries_and_reports_unreadable_files(spark, data_dir, output):
    result = lookups.import_lookup_files(load(spark, data_dir, "lookup_files"), output)
    check_import(
        result,
        [tuple(file.values()) for file in read_table_rows(data_dir, "lookup_files")],
    )


def test_import_handles_random_documents_with_duplicate_keys_and_invalid_values(
    spark, output
):
    rng = random.Random(0)

    def generate_json(shape: str) -> str:
        """Generate random JSON that usually nests according to `shape` (o: object, a: array, s: string)."""
        if rng.random() < 0.04:
            return rng.choice(["null", "1", '"x"', "[]", "{}", "[[]]"])
        if shape == "s":
            return json.dumps(rng.choice(["", "a", 'é"\\', "{}", "$"]))
        parts = [
            generate_json(shape[1:])
            for _ in range(rng.randint(0, 3) if shape[1:] else 0)
        ]
        if shape[0] == "a":
            return f"[{', '.join(parts)}]"
        return "{" + ", ".join(f'"{rng.choice("zab")}": {part}' for part in parts) + "}"

    shapes = [("dictionary", "os"), ("edges", "oas"), ("tree", "ooo")]
    shapes += [("deep_tree", "ooas"), ("deep_tree", "oooo")]
    files = []
    for index, (kind, shape) in enumerate(shapes * 200):
        wrapper = '{"Ticket Categories": %s}' if kind == "deep_tree" else "%s"
        files.append((f"{index}.json", kind, wrapper % generate_json(shape)))
    check_import(
        lookups.import_lookup_files(table(spark, "lookup_files", files), output), files
    )


def check_release_scores(
    result: JobResult, predictions: list[dict], files: list[tuple]
) -> None:
    entries_by_path = {
        path: reference_entries(kind, body)
        for path, kind, body in files
        if kind == "dictionary"
    }
    releases = {
        path.removesuffix("/aliases.json"): {key: value for key, _, value in entries}
        for path, entries in entries_by_path.items()
        if path.endswith("/aliases.json") and entries is not None
    }

    def find_matching_rows(aliases: dict) -> set[int]:
        labels = {
            row["row_no"]: aliases.get(row["level_2"], row["level_2"])
            for row in predictions
        }
        labels = {
            row_no: "OOS" if label == "OOS (OUT OF STOCK)" else label
            for row_no, label in labels.items()
        }
        return {
            row["row_no"]
            for row in predictions
            if labels[row["row_no"]] == row["gt_category_2"] is not None
        }

    expected = []
    previous = find_matching_rows({})
    count = len(predictions)
    for name in sorted(releases, key=lambda name: (len(name), name)):
        current = find_matching_rows(releases[name])
        aliased_count = sum(row["level_2"] in releases[name] for row in predictions)
        scores = (
            len(current),
            len(current) / count if count else None,
            len(current - previous),
            len(previous - current),
        )
        expected.append((name, len(releases[name]), count, aliased_count, *scores))
        previous = current
    assert expected
    assert_same_rows(collect_sorted(result.rows), expected)


def test_alias_releases_are_scored_against_previous_release(spark, data_dir, output):
    result = lookups.score_alias_releases(
        *(load(spark, data_dir, n) for n in ("predictions", "lookup_files")), output
    )
    files = [tuple(file.values()) for file in read_table_rows(data_dir, "lookup_files")]
    check_release_scores(result, read_table_rows(data_dir, "predictions"), files)


@pytest.mark.parametrize(
    "answers", [[], ["A", "A", "B", "OOS", "OOS (OUT OF STOCK)", None]]
)
def test_scoring_handles_empty_unreadable_and_chained_alias_releases(
    spark, output, answers
):
    bodies = {
        "r9": '{"A": "B", "B": "OOS", "OOS": "x"}',
        "r10": "{}",
        "r11": '{"A": "cut off',
        "old/r12": '{"A": "x", "A": "OOS (OUT OF STOCK)"}',
    }
    files = [
        (f"{name}/aliases.json", "dictionary", body) for name, body in bodies.items()
    ]
    rows = [
        {"row_no": n, "level_2": answer, "gt_category_2": "OOS"}
        for n, answer in enumerate(answers)
    ]
    tables = table(spark, "predictions", rows), table(spark, "lookup_files", files)
    result = lookups.score_alias_releases(*tables, output)
    check_release_scores(result, rows, files)
    assert collect_sorted(result.store.read("unreadable"), "file_path") == [
        ("r11/aliases.json",)
    ]


SHEET = [
    (1, None, None, "stray", "no parent yet"),
    (2, "Zeta", "first", "z_leaf", "old"),
    (3, "Alpha", 'says "é"', None, None),
    (4, None, None, "a_leaf", "a"),
    (5, "zeta", "last", "z_leaf", "new"),
]


def read_written_lookups(store) -> dict[str, list]:
    (folder,) = store.folders("lookups")
    files = local_path(folder).glob("*.json")
    return {
        path.name: list(json.loads(path.read_text("utf-8")).items()) for path in files
    }


def test_build_taxonomy_writes_ordered_lookups_and_orphans(spark, output):
    store = lookups.build_taxonomy(table(spark, "taxonomy_sheet", SHEET), output).store
    assert read_written_lookups(store) == {
        "parents.json": [("ZETA", "last"), ("ALPHA", 'says "é"')],
        "leaves.json": [("A LEAF", "a"), ("STRAY", "no parent yet"), ("Z LEAF", "new")],
        "children.json": [("ZETA", ["Z LEAF", "A LEAF", "Z LEAF"])],
    }
    assert collect_sorted(store.read("orphans"), "ordinal", "leaf") == [(1, "STRAY")]


def test_rerun_replaces_files_and_fill_first_keeps_parent_only_row(spark, output):
    lookups.build_taxonomy(table(spark, "taxonomy_sheet", SHEET[:2]), output)
    store = lookups.build_taxonomy(
        table(spark, "taxonomy_sheet", SHEET), output, fill_first=True
    ).store
    assert read_written_lookups(store)["children.json"] == [
        ("ZETA", ["Z LEAF", "Z LEAF"]),
        ("ALPHA", ["A LEAF"]),
    ]


def test_empty_sheet_produces_empty_lookups(spark, output):
    store = lookups.build_taxonomy(table(spark, "taxonomy_sheet", []), output).store
    assert read_written_lookups(store) == {
        "parents.json": [],
        "leaves.json": [],
        "children.json": [],
    }


def test_build_taxonomy_rejects_sheet_with_missing_column(spark, output):
    with pytest.raises(MissingColumnError, match="level_1_description"):
        lookups.build_taxonomy(
            table(spark, "taxonomy_sheet", SHEET).drop("level_1_description"), output
        )


def test_read_aliases_rejects_malformed_lookup(spark, tmp_path):
    path = tmp_path / "aliases.json"
    path.write_text('{"A": ["not", "text"]}')
    with pytest.raises(ValueError, match="wrong_shape"):
        inputs.read_aliases(spark, str(path))
