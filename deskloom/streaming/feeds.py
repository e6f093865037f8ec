"""Streaming file sources and a sink that commits each micro-batch exactly once."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deskloom.session import is_local
from deskloom.sources.scratch import new_scratch_path
from deskloom.sources.store import Commit, Store
from deskloom.sources.tables import ddl

# Default streaming configs, applied unless already set on the session.
STREAM_SETTINGS = {
    # Unlike Spark's default, this type has the min/max statistics that let scans skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep state off-heap so it can grow with the feed.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_stream_start_lock = threading.Lock()


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving in `folder` with the declared schema of `table`."""
    return _read_parquet_stream(spark, folder, ddl(table), files_per_batch)


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the `path` of each file arriving under `folder`, recursively, without reading file contents."""
    # By default Spark ignores files over a week older than the newest one, which can affect moved files.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **options
    ).select("path")


def replay(df: DataFrame, batches: int = 3) -> DataFrame:
    """Replay `df` as a stream of roughly `batches` micro-batches, to run a streaming job on historical data."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        folder
    )
    num_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return _read_parquet_stream(
        spark, folder, df.schema, math.ceil(num_files / batches)
    )


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def commit_batches(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that saves each micro-batch as one commit to `store` using `write_batch`.

    The batch ID is used as the commit number, which keeps writes idempotent when Spark replays
    a batch after a restart.
    """
    first_uncommitted_id = store.next_number()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < first_uncommitted_id:
            # Already committed, but the query's state only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch_id) as commit:
            write_batch(batch_df, commit)

    return start_query(stream, store, process_batch, output_mode, every)


def start_query(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query checkpointed in `store`. It triggers at interval `every` if given, or stops once caught up."""
    checkpoint = f"{store.root}/_checkpoint"
    if store.commit_ids() and not store.files.is_folder(checkpoint):
        raise ValueError(
            f"{store.root} holds commits but no checkpoint; give the stream a new folder"
        )
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _stream_start_lock, _stream_settings(stream.sparkSession):
        return writer.start(checkpointLocation=checkpoint)


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults. A query copies the session config when it starts."""
    settings = dict(STREAM_SETTINGS)
    if is_local(spark):
        # Spark never coalesces state partitions, and the default of 200 is too many for a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
