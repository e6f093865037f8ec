from __future__ import annotations

import math

import numpy as np
import pytest

from deskloom.llm import queries
from deskloom.llm.kmeans_tree import KMeansTree
from deskloom.llm.neighbours import TreeIndex, nearest_neighbours
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_conflicting_columns
from tests.support import assert_same_rows, make_df, read_table_rows, collect_sorted

COLUMNS = "query_id", "rank", "vec_id", "score"


def brute_force_neighbours(vectors: np.ndarray, step: int, k: int = 10) -> list[tuple]:
    """Return the exact `k` nearest neighbours of every `step`-th vector, using array indices as IDs."""
    vectors, rows = vectors.astype(np.float64), []
    for query_id in range(0, len(vectors), step):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = [
            int(vec_id)
            for vec_id in np.argsort(distances, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest[:k], 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = 2 * rng.standard_normal((40, 16))
    return (
        centroids[rng.integers(40, size=count)] + rng.standard_normal((count, 16))
    ).astype(np.float32)


def table(spark, vectors: np.ndarray):
    return make_df(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    ).repartition(3)


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf_once():
    points = make_clustered_vectors(1000).astype(np.float64)
    tree = KMeansTree.fit(points, branching=4, leaf_points=10, seed=0)
    assert np.bincount(tree.leaf_of(points)).max() <= 10
    for point, leaf in zip(points[:20], tree.leaf_of(points[:20])):
        order = list(tree.best_bins_first(point))
        assert order[0] == leaf and sorted(order) == list(range(len(tree.leaves)))


def test_ten_nearest_meets_recall_target_with_exact_distances(spark, usual_dir):
    rows = sorted(
        read_table_rows(usual_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    actual = collect_sorted(queries.ten_nearest(spark, usual_dir), *COLUMNS)
    expected = brute_force_neighbours(vectors, 100)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.95
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[vec_id]), rel=1e-12
        )


def test_recall_calibrated_on_query_sample_generalizes_with_few_leaf_probes(spark):
    vectors = make_clustered_vectors(6000)
    vectors_df = table(spark, vectors)
    index = TreeIndex.build(vectors_df, sample_rows=1500)
    queries_df = index.usable_queries(vectors_df.filter("vec_id % 10 = 0"))
    num_probes, sample_recall = index.calibrate(
        queries_df, k=10, recall=0.95, trials=100
    )
    assert (
        index.leaf_rows.sum() == len(vectors)
        and num_probes < len(index.leaf_rows) / 5
        and sample_recall >= 0.95
    )
    assert (
        recall(
            collect_sorted(index.search(queries_df, 10, num_probes)),
            brute_force_neighbours(vectors, 10),
        )
        >= 0.9
    )


@pytest.mark.parametrize("sample_rows", [20, 1500])
def test_exhaustive_search_is_exact_with_many_duplicate_vectors(spark, sample_rows):
    vectors = make_clustered_vectors(1500) + np.float32(1000)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, vectors)
    index = TreeIndex.build(vectors_df, sample_rows=sample_rows)
    neighbours_df = index.search(
        index.usable_queries(vectors_df.filter("vec_id % 50 = 0")),
        10,
        10**6,
        block_rows=100,
    )
    assert_same_rows(collect_sorted(neighbours_df), brute_force_neighbours(vectors, 50))


def test_handles_invalid_vectors_duplicates_ties_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (None, [1.0, 0.0]),
    ]
    rows = with_conflicting_columns(
        make_df(
            spark, EMBEDDINGS_SCHEMA, rows + list(enumerate(invalid_vectors, start=10))
        )
    )
    actual = collect_sorted(
        nearest_neighbours(rows, rows.filter("vec_id IS NULL OR vec_id != 2")), *COLUMNS
    )
    assert actual == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (3, 1, 1, 2.0),
        (3, 2, 1, 2.0),
        (3, 3, 2, 4.0),
    ]


@pytest.mark.parametrize("sample_rows", [1, 1000])
def test_finds_neighbours_for_vectors_with_rare_dimension(spark, sample_rows):
    rare_dim_rows = [
        (100, [1.0, 2.0, 3.0]),
        (101, [1.0, 2.0, 3.0]),
        (102, [1.0, 2.0, 5.0]),
    ]
    vectors_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(n, [n + 1.0, 0.0]) for n in range(60)] + rare_dim_rows,
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=2, sample_rows=sample_rows
    )
    assert collect_sorted(neighbours_df, *COLUMNS) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 2.0),
        (100, 1, 101, 0.0),
        (100, 2, 102, 2.0),
    ]


def test_empty_input_or_empty_queries_return_no_rows(spark):
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df).collect() == []
    assert (
        nearest_neighbours(table(spark, make_clustered_vectors(20)), empty_df).collect()
        == []
    )
