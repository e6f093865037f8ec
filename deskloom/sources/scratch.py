"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from deskloom.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Codec for Parquet files that are mostly chat text, which zstd compresses much better than Spark's default.
TEXT_CODEC = "zstd"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may leave it unset. It gets a folder of its own, which goes when the program ends.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="deskloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving partitions and row order."""
    get_checkpoint_dir(df.sparkSession)
    # Without fresh attribute IDs, Spark may fail to analyze a join back to the source DataFrame.
    return df.toDF(*df.columns).checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so that downstream reads can use column pruning and predicate pushdown."""
    return materialize_to_parquet(new_scratch_path(df.sparkSession, "stage"), df)


def materialize_to_parquet(path: str, df: DataFrame) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back to avoid recomputation."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: on-disk size for a scan, but far too high after a join or aggregation."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
