"""Aggregate report over a folder of raw result CSV files, updated incrementally as runs add files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskloom.functions.labels import LABEL_PATCHES
from deskloom.operators.evaluation import with_match_flag
from deskloom.operators.joins import broadcast_if_small
from deskloom.plans.parallel import run_concurrently
from deskloom.sources import result_files
from deskloom.sources.folders import read_listed_files
from deskloom.sources.scratch import stage
from deskloom.sources.store import Commit, Store
from deskloom.streaming.accuracy import aggregate_report_counts
from deskloom.streaming.feeds import stream_file_paths, commit_batches

FILE = ["file_path"]


def track_result_folder(
    folder: str,
    store: Store,
    every: str | None = None,
    patches: Mapping[str, str] = LABEL_PATCHES,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Add the valid records of each new file in `folder` to the `report` that `confusion_report` reads.

    Files may differ in columns, quoting and record delimiters, and large files are split across tasks. Each
    file gets a row in `file_report`; skipped files and all malformed records are listed in `rejects`.
    The three datasets are updated atomically and exactly once per file, even if the job is interrupted.

    Each file is read once, so it must be complete when it appears: write it under a name starting with `_`
    or `.`, which is ignored, and then rename it. Zero-byte files are also ignored.
    """

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        # Safe to collect: a batch holds at most `files_per_batch` paths and no file contents.
        files = read_listed_files(
            store.spark, folder, [path for (path,) in batch_df.collect()]
        )
        records = stage(
            result_files.with_labels(result_files.split_records(files)).drop("cells")
        )
        new_counts = stage(
            aggregate_report_counts(
                with_match_flag(result_files.filter_valid_records(records), patches)
            )
        )
        existing_counts = store.read(
            "report",
            among=broadcast_if_small(new_counts.select("line")),
            like=new_counts,
        )
        grouped = existing_counts.unionByName(new_counts).groupBy(
            new_counts.drop("row_count").columns
        )
        run_concurrently(
            store.spark,
            lambda: commit.upsert(
                "report", grouped.agg(F.sum("row_count").alias("row_count")), ["line"]
            ),
            lambda: commit.upsert(
                "file_report", result_files.file_report(records), FILE
            ),
            lambda: commit.upsert("rejects", result_files.rejects(records), FILE),
        )

    return commit_batches(
        stream_file_paths(store.spark, folder, files_per_batch),
        store,
        write_batch,
        every=every,
    )
