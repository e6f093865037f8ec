"""Helpers for using Arrow batches and broadcast models in Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

from deskloom.functions.expressions import ColumnOrName, as_column

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

Model = TypeVar("Model")


class ModelBroadcast(Generic[Model]):
    """Broadcasts a bounded-size model along with its class definition, which a plain broadcast omits."""

    def __init__(self, spark: SparkSession, model: Model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
        self._model = model

    def __getstate__(self) -> dict:
        return {"_pickled": self._pickled, "_model": None}

    @property
    def value(self) -> Model:
        if self._model is None:
            self._model = cloudpickle.loads(self._pickled.value)
        return self._model


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utf8(text: ColumnOrName) -> Column:
    """Cast text to binary so that even invalid UTF-8 can be passed to Python. Nulls become empty bytes."""
    return coalesce(as_column(text).cast("string"), lit("")).cast("binary")


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based offsets and a zero-copy view of the data for a binary array without nulls."""
    _, offsets_buffer, data = array.buffers()
    if not len(array):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    dtype = np.int64 if pa.types.is_large_binary(array.type) else np.int32
    offsets = np.frombuffer(offsets_buffer, dtype, array.offset + len(array) + 1)[
        array.offset :
    ].astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Yield each value of the sorted column `key` with an iterator of its batches, without buffering a full group."""

    def iter_runs() -> Iterator[tuple[Any, pa.RecordBatch]]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            for start, end in pairwise([0, *run_ends]):
                yield batch[key][start].as_py(), batch.slice(start, end - start)

    for value, runs in groupby(iter_runs(), key=itemgetter(0)):
        yield value, map(itemgetter(1), runs)
