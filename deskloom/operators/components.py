"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from deskloom.sources.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by the component's smallest node.

    `nodes` has one column of distinct node IDs, and `edges` has two columns of node IDs. Each
    iteration merges every node into its lowest-hash neighbour, so even a long chain converges in a
    logarithmic number of iterations.
    """
    representatives = nodes.toDF("node").withColumn("owner", col("node"))
    remaining_edges = materialize(edges.toDF("a", "b").filter(col("a") != col("b")))
    for iteration in count():
        if remaining_edges.isEmpty():
            break
        endpoints = [
            struct(xxhash64(c, lit(iteration)), col(c).alias("node"))
            for c in ("a", "b")
        ]
        merges = materialize(
            remaining_edges.select(
                explode(array("a", "b")).alias("owner"),
                least(*endpoints).alias("lowest"),
            )
            .groupBy("owner")
            .agg(F.min("lowest")["node"].alias("into"))
        )
        representatives = representatives.join(merges, "owner", "left").select(
            "node", coalesce("into", "owner").alias("owner")
        )
        remaining_edges = materialize(
            remaining_edges.join(merges.toDF("a", "new_a"), "a")
            .join(merges.toDF("b", "new_b"), "b")
            .filter(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )
    component_ids = representatives.groupBy("owner").agg(
        F.min("node").alias("component")
    )
    return materialize(
        representatives.join(component_ids, "owner").select("node", "component")
    )
