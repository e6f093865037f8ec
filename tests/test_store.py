"""Tests for atomic commits, upserts and the shared checkpoint directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from deskloom.plans import ingest
from deskloom.plans.estimates import track_label_coverage
from deskloom.sources import store as store_module
from deskloom.sources.buckets import bucket_count
from deskloom.sources.run_archive import RunArchive
from deskloom.sources.scratch import materialize, new_scratch_path, get_checkpoint_dir
from deskloom.sources.store import Store, open_run
from deskloom.sources.tables import MissingColumnError, load
from tests.support import (
    at,
    make_df,
    setting,
    crash_before_commit,
    table,
    collect_sorted,
)


def pairs(spark, *rows):
    return make_df(spark, "key int, value string", list(rows))


def test_appends_accumulate_until_replaced(spark, output):
    store = Store(spark, output)
    for value in "ab":
        with store.commit() as commit:
            commit.append("rows", pairs(spark, (1, value)))
    assert collect_sorted(store.read("rows")) == [(1, "a"), (1, "b")]
    folders_before = store.folders("rows")
    with store.commit() as commit:
        commit.replace("rows", pairs(spark))
    assert collect_sorted(store.read("rows")) == []
    assert store.superseded("rows") == folders_before


def test_interrupted_commit_leaves_datasets_unchanged(spark, output):
    store = Store(spark, output)
    with store.commit() as commit:
        commit.replace("rows", pairs(spark, (1, "kept")))
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.replace("rows", pairs(spark, (1, "lost")))
        commit.append("other", pairs(spark, (1, "lost")))
        raise KeyboardInterrupt
    with store.commit() as commit:
        commit.append("rows", pairs(spark, (2, "new")))
    assert collect_sorted(store.read("rows")) == [(1, "kept"), (2, "new")]
    assert store.datasets() == ["rows"]
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_upserts_replace_all_rows_for_key_and_are_periodically_compacted(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_TO_MERGE", 2)
    store, expected = Store(spark, output), {}
    for change in [{1: "ab", 2: "c"}, {1: "d"}, {3: "ef", 2: ""}, {1: "", 2: "g"}]:
        updates_df = pairs(
            spark, *((key, value) for key in change for value in change[key])
        )
        deletes_df = pairs(spark, *((key, None) for key in change if not change[key]))
        with store.commit() as commit:
            commit.upsert("rows", updates_df, ["key"], deletes_df)
        expected |= change
        assert collect_sorted(store.read("rows")) == [
            (k, v) for k in sorted(expected) for v in expected[k]
        ]
    assert len(store.folders("rows")) == 2


def test_compaction_merges_small_parts_atomically_and_skips_full_parts(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_TO_MERGE", 2)
    monkeypatch.setattr(store_module, "FULL_PART_BYTES", 50_000)
    store = Store(spark, output)
    for id_range in [(0, 50_000), (0, 0), (0, 1), (0, 2)]:
        store.merge_small_parts("rows")
        with store.commit() as commit:
            commit.append("rows", spark.range(*id_range))
    parts_before = store.parts("rows")
    rows_before = collect_sorted(store.read("rows"))
    with crash_before_commit():
        store.merge_small_parts("rows")
    assert store.parts("rows") == parts_before and len(parts_before) == 4
    store.merge_small_parts("rows")
    assert (
        store.parts("rows")[:-1] == parts_before[:1]
        and collect_sorted(store.read("rows")) == rows_before
    )


def test_runs_started_in_same_second_get_distinct_roots(spark, output):
    roots = set()
    for _ in range(3):
        store = open_run(spark, output)
        with store.commit():
            roots.add(store.root)
    assert len(roots) == 3


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_materialized_dataframe_can_be_joined_with_its_source(spark, awkward_dir):
    edges_df = load(spark, awkward_dir, "label_edges")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            edges_df.join(
                materialize(edges_df.groupBy("parent").count()), "parent"
            ).count()
            == edges_df.count()
        )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_load_raises_on_missing_schema_column(spark, tmp_path):
    pairs(spark, (1, "a")).toDF("ordinal", "parent").write.parquet(
        str(tmp_path / "label_edges.parquet")
    )
    with pytest.raises(MissingColumnError, match="child"):
        load(spark, str(tmp_path), "label_edges")


@pytest.mark.parametrize(
    "merge, source, main, aside",
    [
        (ingest.upsert_tickets, "tickets", "tickets", "quarantine"),
        (ingest.merge_predictions, "predictions", "latest", "unusable"),
    ],
)
def test_merge_is_unaffected_by_batch_order_overlap_and_crashes(
    spark, awkward_dir, output, merge, source, main, aside
):
    source_df = load(spark, awkward_dir, source)
    single_batch_result = merge(source_df, f"{output}/at-once")
    later_df = source_df.filter("row_no > 2000")
    earlier_df = source_df.filter("row_no < 3000")
    store = merge(later_df, output).store
    rows_before = collect_sorted(store.read(main))
    with crash_before_commit():
        merge(earlier_df, output)
    assert collect_sorted(store.read(main)) == rows_before
    merge(later_df, output)
    assert collect_sorted(merge(earlier_df, output).rows) == collect_sorted(
        single_batch_result.rows
    )
    assert (
        collect_sorted(store.read(aside))
        == collect_sorted(single_batch_result.store.read(aside))
        != []
    )


def test_republishing_run_overwrites_only_its_partition(spark, output):
    rows = [
        {"run_at": at(hours=1)},
        {"run_at": at(hours=2)},
        {"run_at": at(hours=2, microseconds=5)},
    ]
    predictions_df = table(
        spark, "predictions", rows, source_file="a.csv", prompt_name="p"
    )
    archive = RunArchive(spark, output)
    assert collect_sorted(archive.contents()) == []
    archive.publish(predictions_df)
    first_run_files = archive.read("20250601_010000").inputFiles()
    archive.publish(predictions_df.filter(col("row_no") == 3))
    with crash_before_commit():
        archive.publish(predictions_df)
    assert collect_sorted(archive.read(), "row_no", "run_id") == [
        (1, "20250601_010000"),
        (3, "20250601_020000"),
    ]
    assert archive.read().columns == [*predictions_df.columns, "run_id"]
    assert archive.read("20250601_010000").inputFiles() == first_run_files
    assert all("run_id=20250601_010000" in path for path in first_run_files)


def test_retire_removes_parts_atomically_and_preserves_others(spark, output):
    store = Store(spark, output)
    for value in "abc":
        with store.commit() as commit:
            commit.append_apart(
                "rows",
                pairs(spark, (1, value), (2, value)),
                aside=expr("key = 2 AND value = 'c'"),
            )
    first_part, second_part, third_part, isolated_part = store.parts("rows")
    with crash_before_commit(), store.commit() as commit:
        commit.retire("rows", [first_part])
    with store.commit() as commit:
        commit.append("rows", pairs(spark, (1, "new")))
        commit.retire("rows", [second_part, isolated_part])
    assert store.parts("rows") == [first_part, third_part, commit.id]
    assert collect_sorted(store.read("rows")) == [
        (1, "a"),
        (1, "c"),
        (1, "new"),
        (2, "a"),
    ]
    assert store.superseded("rows") == [
        store.folder("rows", part) for part in (second_part, isolated_part)
    ]


def test_empty_first_upsert_preserves_schema(spark, output):
    for batch in ([], [], [(1, "a")]):
        with Store(spark, output).commit() as commit:
            commit.upsert("rows", pairs(spark, *batch), ["key"])
        stored_df = Store(spark, output).read("rows")
        assert (stored_df.dtypes, collect_sorted(stored_df)) == (
            [("key", "int"), ("value", "string")],
            batch,
        )


def noise(spark, start_id: int, count: int, version: int = 0):
    return spark.range(start_id, start_id + count, numPartitions=1).selectExpr(
        "id", f"md5(id || '-{version}') AS value"
    )


@pytest.mark.parametrize("earlier_batches", [0, 1])
def test_bucket_count_scales_with_load_size(
    spark, output, monkeypatch, earlier_batches
):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 50_000)
    store = Store(spark, output)
    for count in [0] * earlier_batches + [20_000]:
        with store.commit() as commit:
            commit.upsert("rows", noise(spark, 0, count), ["id"])
    (base_folder,) = store.folders("rows")
    assert bucket_count(spark, base_folder) > 3 * spark.sparkContext.defaultParallelism
    assert store.files.size(base_folder) / bucket_count(
        spark, base_folder
    ) == pytest.approx(50_000, rel=0.3)
    assert store.read("rows").count() == 20_000


def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 200_000)
    monkeypatch.setattr(store_module, "MAX_FOLDERS_TO_MERGE", 4)
    store, expected = Store(spark, output), {}
    for version, count in enumerate([20_000, 2_000, *[3] * 6]):
        updates_df = noise(spark, 2 * version, count, version)
        deletes_df = noise(spark, 2 * version - 1, 1)
        with store.commit() as commit:
            commit.upsert("rows", updates_df, ["id"], deletes_df)
        expected |= dict(collect_sorted(updates_df))
        expected.pop(2 * version - 1, None)
        assert len(store.parts("rows")) <= 4
    assert collect_sorted(store.read("rows")) == sorted(expected.items())
    assert [int(part[:10]) for part in store.parts("rows")[:2]] == [0, 1]


@pytest.mark.parametrize(
    "merge, source, first_batch",
    [
        (ingest.upsert_tickets, "tickets", "false"),
        (ingest.upsert_tickets, "tickets", "ticket_id IS NULL"),
        (ingest.merge_predictions, "predictions", "false"),
        (track_label_coverage, "predictions", "false"),
    ],
)
def test_first_batch_without_valid_rows_does_not_affect_result(
    spark, awkward_dir, output, merge, source, first_batch
):
    source_df = load(spark, awkward_dir, source)
    merge(source_df.filter(first_batch), output)
    assert collect_sorted(merge(source_df, output).rows) == collect_sorted(
        merge(source_df, f"{output}/at-once").rows
    )


def test_twenty_valid_prediction_batches_produce_no_rejects(spark, output):
    for day in range(20):
        batch = [
            {
                "row_no": day,
                "ticket_id": day % 3,
                "run_at": at(days=day),
                "level_2_category_2": str(day),
            }
        ]
        store, latest_df = ingest.merge_predictions(
            table(spark, "predictions", batch, source_file="a.csv"), output
        )
    assert collect_sorted(latest_df, "ticket_id", "level_2_category_2") == [
        (0, "18"),
        (1, "19"),
        (2, "17"),
    ]
    assert store.read("unusable").isEmpty()
