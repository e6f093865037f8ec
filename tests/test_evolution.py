"""Test schema evolution across commits."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from deskloom.plans.ingest import upsert_tickets
from deskloom.sources import store as store_module
from deskloom.sources.evolution import SchemaConflictError
from deskloom.sources.store import Store
from tests.support import make_df, table, collect_sorted


def save(store: Store, write_mode: str, schema: str, *rows: tuple) -> None:
    with store.commit() as commit:
        if write_mode == "append":
            commit.append("rows", make_df(store.spark, schema, list(rows)))
        else:
            commit.upsert("rows", make_df(store.spark, schema, list(rows)), ["id"])


@pytest.mark.parametrize("way", ["append", "upsert"])
def test_columns_can_be_added_omitted_reordered_and_widened(
    spark, output, monkeypatch, way
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_TO_MERGE", 3)
    store = Store(spark, output)
    save(store, way, "id bigint, n int, note string", (1, 1, "first"))
    save(store, way, "`a.b` string, N bigint, id int", ("new", 1 << 40, 2))
    save(store, way, "id bigint")
    expected = [(1, 1, "first", None), (2, 1 << 40, None, "new")]
    assert collect_sorted(store.read("rows")) == expected
    save(store, way, "id bigint, n smallint, last boolean", (3, 3, True))
    assert store.read("rows").columns == ["id", "n", "note", "a.b", "last"]
    assert collect_sorted(store.read("rows")) == [
        *((*row, None) for row in expected),
        (3, 3, None, None, True),
    ]


@pytest.mark.parametrize(
    "way, schema, row",
    [
        ("append", "id int, n string", (2, "two")),
        ("upsert", "id int, n double", (2, 2.5)),
        # Widening the key type would hash keys to different buckets than the existing rows.
        ("upsert", "id bigint, n bigint", (2, 2)),
    ],
)
def test_incompatible_type_change_is_rejected_and_existing_rows_stay_readable(
    spark, output, way, schema, row
):
    store = Store(spark, output)
    save(store, way, "id int, n bigint", (1, 1))
    with pytest.raises(SchemaConflictError, match="is stored as .* and cannot become"):
        save(store, way, schema, row)
    assert (collect_sorted(store.read("rows")), len(store.commit_ids())) == (
        [(1, 1)],
        1,
    )


def test_replace_overwrites_schema(spark, output):
    store = Store(spark, output)
    save(store, "append", "id int, n bigint", (1, 1))
    with store.commit() as commit:
        commit.replace("rows", make_df(spark, "id string", [("a",)]))
    save(store, "append", "id string", ("b",))
    assert collect_sorted(store.read("rows")) == [("a",), ("b",)]


def test_upsert_tickets_handles_added_and_dropped_columns(spark, output):
    ids = [1, 2, None, 2, 3, None]
    tickets_df = table(
        spark,
        "tickets",
        [{"ticket_id": ticket_id} for ticket_id in ids],
        old_category_2="old",
    )
    upsert_tickets(tickets_df.filter("row_no <= 3"), output)
    updates_df = (
        tickets_df.filter("row_no > 3")
        .drop("old_category_2")
        .withColumn("via.channel", lit("web"))
    )
    store, current_df = upsert_tickets(updates_df, output)
    changed_columns = "old_category_2", "`via.channel`"
    assert collect_sorted(current_df, "ticket_id", "versions", *changed_columns) == [
        (1, 1, "old", None),
        (2, 2, None, "web"),
        (3, 1, None, "web"),
    ]
    assert collect_sorted(store.read("quarantine"), "row_no", *changed_columns) == [
        (3, "old", None),
        (6, None, "web"),
    ]
