"""Route requests from blocks to shards in batched messages that stay large at any block or shard count.

Direct routing needs blocks x shards messages, which degrade to one item each. Instead, a sender writes to at
most `fan_out` shard ranges. A relay merges about one shard's worth of a range's messages, deduplicates the
items, forwards them to narrower ranges, and keeps routing records for returning responses to their senders.

A response is a packed header and a set of columns. The header holds the delta-encoded positions of its
items at the sender; omitted trailing deltas default to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, xxhash64

from deskloom.llm.parcels import pack, unpack
from deskloom.sources.scratch import stage

MESSAGE_SCHEMA = "shard bigint, block bigint, parcel binary"


class MergedRequests(NamedTuple):
    """The messages (`parcels`) that a relay forwards to shard `ranges`. For each incoming message,
    `headers` holds its response header and `asked` holds the indices of the merged items it requested.
    """

    ranges: np.ndarray
    parcels: list[bytes]
    headers: Sequence[np.ndarray]
    asked: Sequence[np.ndarray]


class Route(NamedTuple):
    """The messages delivered to the shards (`parcels`) and each relay level's routing records (`slips`), in order."""

    parcels: DataFrame
    slips: list[DataFrame]

    def back(self, responses_df: DataFrame) -> DataFrame:
        """Route shard responses (`block`, `parcel`) back through the relays, giving the same result as direct requests."""
        for routing_df in reversed(self.slips):
            incoming_df = responses_df.select(col("block").alias("relay"), "parcel")
            grouped_by_relay = routing_df.unionByName(
                incoming_df, allowMissingColumns=True
            ).groupBy("relay")
            responses_df = grouped_by_relay.applyInArrow(
                _route_responses, "block bigint, parcel binary"
            )
        return responses_df


def route(
    build_requests: Callable[[int], DataFrame],
    merge: Callable[[pa.Table, int], MergedRequests],
    n_shards: int,
    fan_out: int,
) -> Route:
    """Route requests to `n_shards` shards through as many relay levels as `fan_out` requires.

    `build_requests` returns the blocks' messages in `MESSAGE_SCHEMA`, and `merge` returns those of one relay.
    Both take a range width and address each item to its shard number divided by that width.
    """
    if fan_out < 2:
        raise ValueError(f"fan_out must be at least 2, not {fan_out}")
    width = 1
    while width * fan_out < n_shards:
        width *= fan_out
    requests_df = build_requests(width)
    routing_dfs = []
    while width > 1:
        relayed_df = _relay_requests(requests_df, merge, width, width // fan_out)
        routing_dfs.append(relayed_df.filter(isnull("shard")).drop("shard"))
        requests_df = relayed_df.filter(isnotnull("shard")).select(
            "shard", col("relay").alias("block"), "parcel"
        )
        width //= fan_out
    return Route(requests_df, routing_dfs)


def _relay_requests(
    requests_df: DataFrame,
    merge: Callable[[pa.Table, int], MergedRequests],
    width: int,
    next_width: int,
) -> DataFrame:
    """Return each relay's forwarded messages (with `shard` set) and routing records (with the requesting `block` set)."""

    def merge_and_forward(incoming: pa.Table) -> pa.Table:
        merged = merge(incoming, next_width)
        n_forwarded = len(merged.parcels)
        routing_records = list(map(pack, merged.headers, merged.asked))
        columns = {
            "relay": pa.repeat(
                incoming["relay"][0], n_forwarded + len(routing_records)
            ),
            "shard": pa.array(
                merged.ranges.tolist() + [None] * len(routing_records), pa.int64()
            ),
            "block": pa.array(
                [None] * n_forwarded + incoming["block"].to_pylist(), pa.int64()
            ),
        }
        return pa.table(
            columns
            | {"parcel": pa.array(merged.parcels + routing_records, pa.binary())}
        )

    # Each range has one relay per shard, so a relay handles about as much data as a shard.
    relay_id = col("shard") * width + pmod(xxhash64("block"), lit(width))
    return stage(
        requests_df.withColumn("relay", relay_id)
        .groupBy("relay")
        .applyInArrow(merge_and_forward, f"relay bigint, {MESSAGE_SCHEMA}")
    )


def _route_responses(rows: pa.Table) -> pa.Table:
    routing_records = rows.filter(rows["block"].is_valid())
    responses = rows["parcel"].filter(rows["block"].is_null())
    headers, *columns = zip(*map(unpack, responses.to_pylist()))
    order = np.argsort(
        np.concatenate(list(map(_decode_positions, headers, map(len, columns[0])))),
        kind="stable",
    )
    values = np.array([np.concatenate(column)[order] for column in columns])
    outgoing = [
        pack(header, *values[:, item_indices])
        for header, item_indices in map(unpack, routing_records["parcel"].to_pylist())
    ]
    return pa.table(
        {"block": routing_records["block"], "parcel": pa.array(outgoing, pa.binary())}
    )


def _decode_positions(header: np.ndarray, count: int) -> np.ndarray:
    return np.cumsum(np.concatenate([header, np.ones(count, np.int64)])[:count])
