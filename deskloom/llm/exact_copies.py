"""Exact duplicate detection: flag rows with the same text as a row with a smaller id.

Full texts are compared using radix tries. Each task first deduplicates its own rows, so a duplicate group
of any size is shuffled as one text. The remaining texts are range-partitioned by prefixes just long enough
to balance the ranges, and each range is deduplicated in one trie.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import cycle

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    octet_length,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_digest

from deskloom.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    shuffle_partitions,
    iter_sorted_groups,
    utf8,
)
from deskloom.llm.radix_trie import RadixTrie
from deskloom.llm.rows import deterministic_uniform
from deskloom.operators.ordering import with_row_number
from deskloom.sources.scratch import stage

TRIE_BYTES = 32 << 20
# Texts that share more than PREFIX_BYTES are ordered by hash, so a range boundary can still fall between
# them. Together the two limits bound the size of the prefix broadcast; past MAX_RANGES, ranges grow instead.
PREFIX_BYTES, MAX_RANGES = 120, 1 << 20

_SAMPLES_PER_RANGE = 16
_ROW_BYTES = 400
# Matches the seed of Spark's built-in `xxhash64`.
_SEED = 42


def flag_exact_duplicates(df: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Flag duplicate texts, returning `doc_id`, `tag`, `is_copy` and a `rows` count.

    The input has `doc_id`, `text` and an arbitrary `tag` string. Null text is treated as empty. Rows with
    the same id and text are not duplicates of each other, and a null id is neither smaller nor larger than
    any other. Each task holds about `trie_bytes` of text in memory at a time.
    """
    spark = df.sparkSession
    limit_arrow_batch_size(spark)
    df = df.select(
        utf8("text").alias("text"), "doc_id", "tag", lit(1).cast("bigint").alias("rows")
    )
    prefixes = spark.sparkContext.broadcast(compute_range_boundaries(df, trie_bytes))
    schema = df.withColumns({"is_copy": lit(True), "range": lit(0)}).schema.toNullable()
    deduplicate = partial(
        _deduplicate_partition,
        prefixes=prefixes,
        limit=trie_bytes,
        schema=to_arrow_schema(schema),
    )
    return (
        df.mapInArrow(deduplicate, schema)
        .repartition("range")
        .sortWithinPartitions("range")
        .mapInArrow(
            partial(_deduplicate_ranges, schema=to_arrow_schema(schema)), schema
        )
        .drop("text", "range")
    )


def compute_range_boundaries(df: DataFrame, range_bytes: int) -> list[bytes]:
    """Return the shortest prefixes that split the distinct binary texts of `df` into ranges of similar byte size.

    The boundaries come from a length-weighted sample and affect only partition balance, not correctness.
    """
    size = octet_length("text") + lit(_ROW_BYTES).cast("bigint")
    digest = xxhash64("text")
    key = concat(
        substring("text", 1, PREFIX_BYTES), unhex(lpad(F.hex(digest), 16, "0"))
    )
    keys = stage(df.select(key.alias("key"), size.alias("size")))
    total_bytes = keys.agg(F.sum("size")).first()[0] or 1
    n_ranges = min(
        max(
            math.ceil(total_bytes / range_bytes),
            4 * shuffle_partitions(df.sparkSession),
        ),
        MAX_RANGES,
    )
    sample = keys.where(
        deterministic_uniform(_SEED, "key")
        < col("size") * (_SAMPLES_PER_RANGE * n_ranges / total_bytes)
    )
    offset = col("position") % _SAMPLES_PER_RANGE
    neighbours = with_row_number(sample.select("key").distinct(), ["key"]).where(
        (offset <= 1) & (col("position") > 1)
    )
    bounds = sorted(neighbours.select("key").toArrow()["key"].to_pylist())
    return [
        upper[: len(os.path.commonprefix([lower, upper])) + 1]
        for lower, upper in zip(bounds[::2], bounds[1::2])
    ]


def _insert(
    trie: RadixTrie, text: bytes, doc_id: object, tag: str, row_count: int
) -> Iterator[tuple]:
    """Insert a row into the trie and yield any rows whose duplicate status is now final, without their text."""
    if doc_id is None:
        yield None, doc_id, tag, row_count, False
        return
    node = trie.terminal(text)
    if node.holders and doc_id > node.least_id:
        yield None, doc_id, tag, row_count, True
        return
    if doc_id != node.least_id:
        yield from (
            (None, node.least_id, *tag_count, True)
            for tag_count in (node.holders or {}).items()
        )
        node.least_id, node.holders = doc_id, Counter()
    node.holders[tag] += row_count


def _iter_retained_rows(trie: RadixTrie) -> Iterator[tuple]:
    for text, node in trie.terminals():
        yield from (
            (text, node.least_id, *tag_count, False)
            for tag_count in node.holders.items()
        )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
    prefixes: Broadcast,
    limit: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    round_robin = cycle(range(len(prefixes.value) + 1))

    def iter_flagged_rows() -> Iterator[tuple]:
        trie = RadixTrie()
        for row in _rows(batches):
            yield from _insert(trie, *row)
            if trie.size >= limit:
                yield from _iter_retained_rows(trie)
                trie = RadixTrie()
        yield from _iter_retained_rows(trie)

    def assign_range(text: bytes | None) -> int:
        if text is None:
            return next(round_robin)
        return bisect_right(
            prefixes.value, text[:PREFIX_BYTES] + xxh64_digest(text, _SEED)
        )

    return _to_record_batches(
        ((*row, assign_range(row[0])) for row in iter_flagged_rows()), schema
    )


def _deduplicate_ranges(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def iter_flagged_rows() -> Iterator[tuple]:
        for _, chunks in iter_sorted_groups(batches, "range"):
            trie = RadixTrie()
            for *row, is_duplicate, _ in _rows(chunks):
                yield from (
                    [(*row, is_duplicate)] if row[0] is None else _insert(trie, *row)
                )
            yield from _iter_retained_rows(trie)

    return _to_record_batches(
        ((None, *row[1:], None) for row in iter_flagged_rows()), schema
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        if (size := size + _ROW_BYTES + len(row[0] or b"")) >= BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
