"""Adaptive batching of model calls. Each batch, called a wave, is saved in its own commit.

The first wave is small. Each later wave is sized from the previous wave's throughput to match the
model's target duration. This limits uncommitted work for slow models and commit overhead for fast
ones.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from deskloom.operators.labelling import Summarizer, TwoLevelLabeller
from deskloom.sources.filesystem import literal_path
from deskloom.sources.scratch import TEXT_CODEC, new_scratch_path
from deskloom.sources.store import Commit, Store

Step = Summarizer | TwoLevelLabeller

# Maximum growth factor between waves, in case the previous wave was unusually fast.
MAX_GROWTH = 100
# Tasks buffer rows between steps and before writing, so cap the wave size to avoid spilling.
MAX_ROWS_PER_TASK = 200_000
BACKLOG_ROWS_PER_FILE = 10_000
# With at least this many backlog files per task, partitions are balanced enough without a shuffle.
EVEN_FILES_PER_TASK = 4


def initial_wave_size(spark: SparkSession, steps: Sequence[Step]) -> int:
    """Return the row count of the first wave. Only the last wave of a run can be smaller."""
    return _task_count(spark, steps) * min(
        model.rows_per_task for step in steps for model in step.models
    )


def save_in_waves(
    pending: DataFrame,
    steps: Sequence[Step],
    store: Store,
    save: Callable[[DataFrame, Commit], None],
    key: str = "row_no",
    even_empty: bool = False,
) -> None:
    """Run `steps` on `pending` and write each wave's results with `save`, which must evaluate them only once.

    If the input is stored sorted by `key`, each wave covers a narrow key range.
    """
    num_tasks = _task_count(store.spark, steps)
    min_rows = initial_wave_size(store.spark, steps)
    target_seconds = min(model.wave_seconds for step in steps for model in step.models)

    pending_count = pending.count()
    if not pending_count and not even_empty:
        return
    sizes = _adaptive_wave_sizes(
        min_rows, num_tasks * MAX_ROWS_PER_TASK, target_seconds
    )
    waves = (
        [(pending, 0)]
        if pending_count <= min_rows
        else _split_into_waves(pending, key, sizes)
    )
    for commit_number, (wave, num_files) in enumerate(waves, start=store.next_number()):
        # Call cost scales with rows rather than bytes, so repartition waves with few files to avoid skew.
        df = (
            wave.coalesce(num_tasks)
            if num_files >= num_tasks * EVEN_FILES_PER_TASK
            else wave.repartition(num_tasks)
        )
        for step in steps:
            df = step(df)
        with store.commit(commit_number) as commit:
            save(df, commit)


def _task_count(spark: SparkSession, steps: Sequence[Step]) -> int:
    limits = (
        model.max_tasks for step in steps for model in step.models if model.max_tasks
    )
    return min(limits, default=spark.sparkContext.defaultParallelism)


def _adaptive_wave_sizes(
    min_rows: int, most_rows: int, seconds: float
) -> Iterator[int]:
    """Yield wave sizes, treating the time between `next()` calls as the previous wave's duration."""
    wave_size = min_rows
    while True:
        start_time = time.monotonic()
        yield wave_size
        growth_factor = seconds / max(time.monotonic() - start_time, 1e-3)
        wave_size = max(
            min(int(wave_size * min(growth_factor, MAX_GROWTH)), most_rows), min_rows
        )


def _split_into_waves(
    pending: DataFrame, key: str, sizes: Iterator[int]
) -> Iterator[tuple[DataFrame, int]]:
    """Split `pending` into consecutive waves of the given sizes, yielding each with its file count.

    Each wave scans only the files that contain its rows.
    """
    spark = pending.sparkSession
    folder = new_scratch_path(spark, "backlog")
    pending.write.option("maxRecordsPerFile", BACKLOG_ROWS_PER_FILE).parquet(
        folder, compression=TEXT_CODEC
    )
    reader = spark.read.schema(pending.schema)
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")

    def read_wave(files: list[str], start: int, end: int) -> tuple[DataFrame, int]:
        in_range = ((file_path != files[0]) | (row_index >= start)) & (
            (file_path != files[-1]) | (row_index < end)
        )
        return reader.parquet(*map(literal_path, files)).filter(in_range), len(files)

    files, start, rows_needed = [], 0, next(sizes)
    file_stats = (
        reader.parquet(folder)
        .groupBy(file_path)
        .agg(count("*"), F.min(key).alias("first"))
    )
    for file, row_count, _ in file_stats.orderBy("first").toLocalIterator():
        offset = 0
        while row_count - offset >= rows_needed:
            offset += rows_needed
            yield read_wave([*files, file], start, offset)
            files, start, rows_needed = [], offset % row_count, next(sizes)
        if offset < row_count:
            files.append(file)
            rows_needed -= row_count - offset
    if files:
        yield read_wave(files, start, BACKLOG_ROWS_PER_FILE)
