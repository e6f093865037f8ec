"""Assign rows to balanced shards by minimax partitioning, without splitting any group.

Groups are ordered by hash, and a binary search finds the smallest capacity at which greedy packing
fits them into the shards. The search never collects all groups. It works on the totals of buckets
(hash ranges), and initially assumes that a bucket can be split anywhere. Spark then refines the
buckets that contain a shard boundary, until every boundary lies between two groups. A capacity that
is infeasible under this relaxation is also infeasible without it, so the result is the exact optimum.

All row-level processing uses built-in DataFrame functions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from deskloom.functions.expressions import ColumnOrName, as_column
from deskloom.llm.rows import packed, unpack_rows
from deskloom.operators.ordering import with_row_number
from deskloom.sources.scratch import materialize

# Each pass collects the totals of about this many refined buckets around each unresolved boundary.
BUCKETS_PER_BOUNDARY = 1024

_HASH_BITS = 63
_INITIAL_PREFIX_BITS = 12
_SPLIT_BITS = 8


class HashBucket(NamedTuple):
    """Totals for the rows whose hashes, from `low` to `high`, share all but the last `open_bits` bits."""

    low: int
    high: int
    size: int
    rows: int
    open_bits: int

    @property
    def is_one_group(self) -> bool:
        return self.low == self.high


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: ColumnOrName,
    group_key: ColumnOrName,
    order: ColumnOrName,
) -> DataFrame:
    """Add `shard`, from 0 to `num_shards` - 1, and `slot`, the row's zero-based position in its shard.

    Rows with the same `group_key`, including null, share a shard. The largest shard by total `size` is
    minimized over all contiguous partitions of the groups. A group that exceeds the capacity gets its own
    shard, and its rows are numbered in `order` across multiple tasks; the rest are still split evenly.

    A size that is null or below 1 counts as 1. Duplicate rows get consecutive slots. With fewer groups than
    shards, the last shards stay empty. Empty input gives empty output. Existing `shard` and `slot` columns
    are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = packed(
        df,
        hash=shiftrightunsigned(xxhash64(group_key), 64 - _HASH_BITS),
        size=greatest(as_column(size).cast("bigint"), lit(1)),
        order=as_column(order),
    )
    boundaries = find_minimax_boundaries(
        materialize(keyed_df.select("hash", "size")), num_shards
    )
    sharded_df = with_row_number(
        keyed_df.withColumn("shard", _shard_for_hash(boundaries)),
        ["hash", "order"],
        ["shard"],
        "slot",
    )
    return unpack_rows(sharded_df.withColumn("slot", col("slot") - 1), "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet directory, partitioned by `shard`, each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_minimax_boundaries(
    sizes_df: DataFrame, num_shards: int, cells_per_cut: int = BUCKETS_PER_BOUNDARY
) -> list[int]:
    """Return the starting hash of every shard after the first, given rows with a `hash` and a positive `size`."""
    buckets = _aggregate_buckets(sizes_df, lit(_HASH_BITS - _INITIAL_PREFIX_BITS))
    while True:
        offsets = [0, *accumulate(bucket.size for bucket in buckets)]
        capacity = _find_min_capacity(buckets, offsets, num_shards)
        unresolved_boundaries = set(
            _pack_greedily(buckets, offsets, capacity, num_shards)
        ).difference(offsets)
        if not unresolved_boundaries:
            return [
                buckets[idx].low
                for idx in _balance_boundaries(buckets, capacity, num_shards)
            ]
        split_indices = {
            bisect_right(offsets, boundary) - 1 for boundary in unresolved_boundaries
        }
        to_refine = {
            bucket
            for idx in split_indices
            for bucket in _select_nearby_buckets(buckets, idx, cells_per_cut)
        }
        buckets = sorted(
            [
                *(set(buckets) - to_refine),
                *_aggregate_buckets(sizes_df, _refined_suffix_bits(to_refine)),
            ]
        )


def _aggregate_buckets(sizes_df: DataFrame, suffix_bits: Column) -> list[HashBucket]:
    """Aggregate rows by hash prefix, dropping the last `suffix_bits` bits. Rows where it is null are skipped."""
    totals = (
        sizes_df.withColumn("open_bits", suffix_bits)
        .filter(isnotnull("open_bits"))
        .groupBy(expr("shiftright(hash, open_bits)"), "open_bits")
        .agg(F.min("hash"), F.max("hash"), F.sum("size"), count("*"))
    )
    return sorted(HashBucket(*stats, bits) for _, bits, *stats in totals.collect())


def _find_min_capacity(
    buckets: Sequence[HashBucket], offsets: Sequence[int], num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return _pack_greedily(buckets, offsets, capacity, num_shards)[-1] == offsets[-1]

    return bisect_left(range(offsets[-1] + 1), True, lo=1, key=is_feasible)


def _pack_greedily(
    buckets: Sequence[HashBucket],
    offsets: Sequence[int],
    capacity: int,
    num_shards: int,
) -> list[int]:
    """Return the shard boundary offsets under greedy packing. A group above the capacity gets its own shard."""
    boundaries = [0]
    while len(boundaries) <= num_shards and boundaries[-1] < offsets[-1]:
        end = min(boundaries[-1] + capacity, offsets[-1])
        idx = bisect_right(offsets, end) - 1
        if idx < len(buckets) and buckets[idx].is_one_group:
            end = offsets[idx] if offsets[idx] > boundaries[-1] else offsets[idx + 1]
        boundaries.append(end)
    return boundaries


def _select_nearby_buckets(
    buckets: Sequence[HashBucket], center_idx: int, budget: int
) -> list[HashBucket]:
    """Select the bucket at `center_idx` and neighbours its boundary may move to, up to about `budget` sub-buckets."""
    nearby_indices = range(
        max(center_idx - budget, 0), min(center_idx + budget + 1, len(buckets))
    )
    selected = []
    for idx in sorted(nearby_indices, key=lambda idx: abs(idx - center_idx)):
        if not buckets[idx].is_one_group:
            selected.append(buckets[idx])
        budget -= (
            1 if buckets[idx].is_one_group else min(buckets[idx].rows, 1 << _SPLIT_BITS)
        )
        if budget <= 0:
            break
    return selected


def _refined_suffix_bits(buckets: set[HashBucket]) -> Column:
    """Return the refined hash suffix length for rows in `buckets`. Small buckets split into individual groups."""
    prefixes = defaultdict(list)
    for bucket in buckets:
        refined_bits = (
            max(bucket.open_bits - _SPLIT_BITS, 0)
            if bucket.rows > 1 << _SPLIT_BITS
            else 0
        )
        prefixes[bucket.open_bits, refined_bits].append(
            f"{bucket.low >> bucket.open_bits}L"
        )
    cases = (
        f"WHEN shiftright(hash, {bits}) IN ({', '.join(values)}) THEN {refined_bits}"
        for (bits, refined_bits), values in prefixes.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def _balance_boundaries(
    buckets: Sequence[HashBucket], capacity: int, num_shards: int
) -> list[int]:
    """Choose each boundary to split the remaining size as evenly as `capacity` allows.

    Greedy boundaries would leave all unused capacity in the last shards.
    """
    offsets = [0, *accumulate(min(bucket.size, capacity) for bucket in buckets)]
    num_shards = min(num_shards, len(buckets))
    earliest_starts = [len(buckets)]
    for _ in range(num_shards - 1):
        earliest_starts.append(
            bisect_left(offsets, offsets[earliest_starts[-1]] - capacity)
        )
    boundaries = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = offsets[boundaries[-1]]
        min_idx = max(earliest_starts[remaining_shards], boundaries[-1] + 1)
        max_idx = min(
            bisect_right(offsets, start + capacity) - 1, len(buckets) - remaining_shards
        )
        target = start + (offsets[-1] - start) / (remaining_shards + 1)
        boundaries.append(
            min(range(min_idx, max_idx + 1), key=lambda idx: abs(offsets[idx] - target))
        )
    return boundaries[1:]


def _shard_for_hash(boundaries: Sequence[int], first_shard: int = 0) -> Column:
    """Build a binary search expression that counts the `boundaries` at or below `hash`."""
    if not boundaries:
        return lit(first_shard)
    mid = len(boundaries) // 2
    left = _shard_for_hash(boundaries[:mid], first_shard)
    right = _shard_for_hash(boundaries[mid + 1 :], first_shard + mid + 1)
    return when(col("hash") < boundaries[mid], left).otherwise(right)
