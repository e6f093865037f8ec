from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from deskloom.llm.components import assign_component_ids, spanning_stars
from tests.llm.corpus import reference_connected_components
from tests.support import make_df, collect_sorted

NODES = st.sampled_from([-(2**63), -5, -1, 0, 1, 2, 3, 4, 77, 2**63 - 1])


@given(st.lists(st.tuples(NODES, NODES)), st.integers(0, 2**62))
def test_spanning_stars_preserve_connected_components(edges, half_factor):
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    nodes, roots = (
        values.tolist() for values in spanning_stars(a, b, 2 * half_factor + 1)
    )
    assert sorted(nodes) == sorted({node for edge in edges for node in edge})
    assert reference_connected_components(
        nodes, zip(nodes, roots)
    ) == reference_connected_components(nodes, edges)


def test_merges_long_chain_and_hub_across_small_blocks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(600)] + [
        (1000, node) for node in range(700, 1000)
    ]
    edges += [
        (rng.randrange(1100, 1500), rng.randrange(1100, 1500)) for _ in range(250)
    ]
    rng.shuffle(edges)
    nodes_df = spark.range(1600).selectExpr("id AS node", "id AS least_id")
    components_df = assign_component_ids(
        nodes_df,
        make_df(spark, "a bigint, b bigint", edges).repartition(8),
        links_per_block=150,
    )
    assert dict(
        collect_sorted(components_df, "node", "component_id")
    ) == reference_connected_components(range(1600), edges)
