"""Join and aggregation helpers that tolerate key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    try_divide,
)

from deskloom.functions.names import column_refs
from deskloom.sources.scratch import estimate_size_bytes, materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# Spark estimates a Parquet table by its compressed size; allow for this expansion factor in memory.
_COMPRESSION_MARGIN = 16
_MORE_THAN_ANY_PARTITIONS = 1 << 24
_SMALL_TASK_BYTES = 2 * 1024 * 1024


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive text processing. Large inputs are unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimate_size_bytes(rows) < parallelism * _SMALL_TASK_BYTES
        else rows
    )


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Mark `lookup` for broadcast if it is within `limit_bytes`; otherwise prepare it for a shuffle join.

    Spark greatly overestimates the size of join and aggregation results, so such a lookup is
    materialized and measured. This avoids shuffling the other side, which contains the chat text.
    """
    lookup, size_bytes = _with_size_estimate(lookup, limit_bytes)
    return broadcast(lookup) if size_bytes <= limit_bytes else hide_partitioning(lookup)


def join_streamed(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Hash join wide `rows` to a much smaller `lookup`, streaming the rows. They must not be skewed on `key`.

    A lookup that is too large to broadcast is split into partitions of at most roughly the broadcast limit
    for a shuffle hash join. By default Spark would sort the rows instead, with parallelism capped by the
    session's shuffle partition count.
    """
    lookup, size_bytes = _with_size_estimate(lookup, BROADCAST_LIMIT_BYTES)
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), list(key), how)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    build_side = lookup.repartition(
        max(math.ceil(size_bytes / BROADCAST_LIMIT_BYTES), shuffle_partitions), *key
    )
    return rows.join(build_side.hint("shuffle_hash"), list(key), how)


def _with_size_estimate(lookup: DataFrame, limit_bytes: int) -> tuple[DataFrame, int]:
    """Return `lookup` and its size in bytes, measured unless Spark's estimate is safely within `limit_bytes`."""
    if (
        estimated_bytes := estimate_size_bytes(lookup) * _COMPRESSION_MARGIN
    ) <= limit_bytes:
        return lookup, estimated_bytes
    lookup = materialize(lookup)
    # Coalesce to one partition per core, since most partitions of a small lookup are nearly empty.
    coalesced = lookup.coalesce(lookup.sparkSession.sparkContext.defaultParallelism)
    size_bytes = (
        coalesced.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (coalesced if size_bytes <= limit_bytes else lookup), size_bytes


def hide_partitioning(lookup: DataFrame) -> DataFrame:
    """Hide the partitioning of `lookup` from the planner, for a shuffle join whose other side may be skewed.

    Spark applies skew join optimization only when it shuffles both sides, and it skips the shuffle
    for an aggregate or checkpoint that is already partitioned by the join key.
    """
    return lookup.coalesce(_MORE_THAN_ANY_PARTITIONS)


def distinct_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys of `rows`, broadcast if small, to filter a larger table without shuffling it."""
    return broadcast_if_small(rows.select(*key).distinct())


def null_safe_join(rows: DataFrame, lookup: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left join `rows` to `lookup` on the `by` columns, treating null keys as equal."""
    aliases = {name: f"_group_{name}" for name in by}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    joined = rows.join(lookup.withColumnsRenamed(aliases), join_conditions, "left")
    return joined.drop(*aliases.values())


def with_share(
    counts: DataFrame,
    count: str,
    by: Sequence[str],
    name: str = "share",
    scale: int = 1,
) -> DataFrame:
    """Add each row's share of its group's total `count`, multiplied by `scale`.

    The totals are joined back because a window would send an entire group to one task.
    """
    totals = counts.groupBy(*by).agg(F.sum(count).alias("_total"))
    share = try_divide(col(count) * scale, col("_total"))
    return null_safe_join(counts, totals, by).withColumn(name, share).drop("_total")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the latest row by `order`. Aggregates map-side before the shuffle."""
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order)).alias("_latest")
    return (
        rows.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*rows.columns)
    )


def with_membership(rows: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Flag rows that have a match in `lookup` on all of its columns, without duplicating rows."""
    lookup_keys = broadcast_if_small(lookup.distinct().withColumn(name, lit(True)))
    flagged = rows.join(lookup_keys, lookup.columns, "left")
    return flagged.select(*column_refs(rows), col(name).isNotNull().alias(name))
