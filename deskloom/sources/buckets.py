"""Read and write bucketed Parquet directories so that joins on the bucket key avoid a shuffle.

Spark tracks bucketing metadata only in its catalog, so each directory is temporarily registered as an
external table during a write or while planning a read. Registering or dropping it does not affect the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskloom.functions.names import quoted
from deskloom.sources.filesystem import FileSystem

_BUCKET_MARKER_PREFIX = "_buckets-"


def write_bucketed(
    df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    num_buckets: int,
    shuffle: bool = True,
    **options: str,
) -> None:
    """Write `df` to a new directory with one file per bucket.

    With `shuffle=False`, each task writes one file per bucket in its partition, which suits a few large rows.
    """
    fs = FileSystem(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as table_name:
        writer = (
            df.repartition(num_buckets, *key_columns) if shuffle else df
        ).write.bucketBy(num_buckets, *key_columns)
        # Qualify the path because the catalog resolves relative paths against the warehouse directory.
        writer.saveAsTable(
            table_name, format="parquet", path=fs.qualified(path), **options
        )
    fs.touch(f"{path}/{_BUCKET_MARKER_PREFIX}{num_buckets}")


def bucket_count(spark: SparkSession, path: str) -> int:
    """Return the bucket count recorded by `write_bucketed`, or 0 if the directory has no bucket marker."""
    markers = FileSystem(spark, path).matches(path, f"{_BUCKET_MARKER_PREFIX}*")
    return int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX)) if markers else 0


def read_bucketed(
    spark: SparkSession, path: str, key_columns: Sequence[str], schema: StructType
) -> DataFrame:
    """Read a Parquet directory, preserving any bucketing. Empty buckets have no file."""
    fs = FileSystem(spark, path)
    num_buckets = bucket_count(spark, path)
    if not num_buckets:
        return spark.read.schema(schema).parquet(path)
    location = fs.qualified(path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(map(quoted, key_columns))}) INTO {num_buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"deskloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
