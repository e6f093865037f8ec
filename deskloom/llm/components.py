"""Find connected components of a near-duplicate graph by contracting bounded-size blocks of edges.

Each task merges the nodes connected by its local edges. Nodes that appear in multiple blocks then
connect their local roots, producing a much smaller graph for the next iteration. Each iteration picks
roots with a different hash function, so long chains also shrink geometrically.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode

from deskloom.operators.joins import broadcast_if_small, hide_partitioning
from deskloom.sources.scratch import materialize

EDGES_PER_BLOCK = 500_000


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add `component_id` to `nodes`: the minimum `least_id` in each node's connected component.

    `nodes` has one row per bigint `node` id, and `edges` has two columns of node ids.
    """
    root_mappings = []
    edges = materialize(edges.toDF("a", "b").filter("a != b"))
    while num_edges := edges.count():
        # Read directly from a checkpoint so that a retried task sees the same blocks.
        blocks_df = edges.coalesce(math.ceil(num_edges / links_per_block))
        factor = random.Random(len(root_mappings)).getrandbits(64) | 1
        contract = partial(_contract_blocks, size=links_per_block, factor=factor)
        roots_by_node = blocks_df.mapInArrow(
            contract, "node bigint, root bigint"
        ).groupBy("node")
        roots_df = materialize(
            roots_by_node.agg(
                F.min("root").alias("root"), collect_set("root").alias("roots")
            )
        )
        root_mappings.append(roots_df.select("node", "root"))
        edges = roots_df.select(
            col("root").alias("a"), explode("roots").alias("b")
        ).filter("a != b")
    if not root_mappings:
        return nodes.withColumn("component_id", col("least_id"))
    linked_df = materialize(
        nodes.select("node", "least_id").join(
            reduce(_propagate_roots, reversed(root_mappings)), "node"
        )
    )
    components_df = broadcast_if_small(
        linked_df.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    labeled_df = nodes.join(
        linked_df.join(components_df, "root").select("node", "component_id"),
        "node",
        "left",
    )
    return labeled_df.withColumn("component_id", coalesce("component_id", "least_id"))


def spanning_stars(
    src: np.ndarray, dst: np.ndarray, factor: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of edges `src[i]`-`dst[i]` and their roots (each component's lowest-hash node).

    Nodes are hashed by multiplying by the odd `factor`, which is a bijection on 64-bit integers.
    """
    hashes = np.concatenate([src, dst]).view(np.uint64) * np.uint64(factor)
    hashes, endpoints = np.unique(hashes, return_inverse=True)
    nodes = (hashes * np.uint64(pow(factor, -1, 2**64))).view(np.int64)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], size: int, factor: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            buffer.append(batch.slice(start, size))
            num_rows += buffer[-1].num_rows
            if num_rows >= size:
                yield _contract(buffer, factor)
                buffer, num_rows = [], 0
    if buffer:
        yield _contract(buffer, factor)


def _contract(block: list[pa.RecordBatch], factor: int) -> pa.RecordBatch:
    src, dst = (column.to_numpy() for column in pa.Table.from_batches(block).columns)
    return pa.record_batch(
        list(spanning_stars(src, dst, factor)), names=["node", "root"]
    )


def _propagate_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve the roots from an `earlier` iteration to the final roots assigned by `later` iterations."""
    joined_df = earlier.join(
        hide_partitioning(later.toDF("root", "final")), "root", "left"
    )
    return joined_df.select("node", coalesce("final", "root").alias("root"))
