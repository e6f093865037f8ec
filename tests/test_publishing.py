"""Tests for shuffles and write amplification when publishing a large run."""

from __future__ import annotations

from deskloom.plans import ingest
from deskloom.sources import run_archive
from deskloom.sources.buckets import bucket_count
from deskloom.sources.run_archive import RunArchive
from tests.support import at, local_path, count_written_rows, table, collect_sorted


def make_run_predictions(spark, hour: int, ticket_ids):
    rows = [{"ticket_id": ticket_id} for ticket_id in ticket_ids]
    return table(
        spark,
        "predictions",
        rows,
        run_at=at(hours=hour),
        source_file=str(hour),
        level_2_category_2="Lost",
    )


def test_merge_writes_new_base_for_large_batch_and_delta_for_small_batch(
    spark, output, monkeypatch
):
    monkeypatch.setattr(ingest, "LARGE_BATCH_ROWS", 2)
    ingest.merge_predictions(make_run_predictions(spark, 2, range(10)), output)
    store, _ = ingest.merge_predictions(
        make_run_predictions(spark, 1, [*range(5, 40), 39, None]), output
    )
    (base_dir,) = store.folders("latest")
    assert len(list(local_path(base_dir).glob("*.parquet"))) == bucket_count(
        spark, base_dir
    )
    _, latest_df = ingest.merge_predictions(
        make_run_predictions(spark, 3, [0, 1, 2]), output
    )
    assert collect_sorted(latest_df, "ticket_id", "source_file") == list(
        enumerate("3" * 3 + "2" * 7 + "1" * 30)
    )
    assert collect_sorted(latest_df.filter("ticket_id = 39"), "row_no") == [(36,)]
    assert (
        count_written_rows(store, "latest") == 10 + 40 + 3
        and store.read("unusable").count() == 1
    )


def test_archive_compacts_only_runs_that_would_write_small_files(
    spark, output, monkeypatch
):
    monkeypatch.setattr(run_archive, "LEAST_ROWS_PER_FILE", 10)
    archive = RunArchive(spark, output)
    for run_id, row_count, file_count in [("large", 30, 3), ("small", 9, 1)]:
        archive.publish(
            make_run_predictions(spark, 1, range(row_count)).repartition(3), run_id
        )
        assert (
            archive.read(run_id).count(),
            len(archive.read(run_id).inputFiles()),
        ) == (row_count, file_count)
