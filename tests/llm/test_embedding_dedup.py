from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest

from deskloom.llm import (
    cap_filters,
    embedding_dedup,
    queries,
    residual_shells,
    sign_sketches,
)
from deskloom.llm.embedding_dedup import find_near_duplicate_vectors
from deskloom.llm.vectors import l2_normalize
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import make_df, read_table_rows, collect_sorted


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_topic_vectors(
    n_rows: int,
    dimensions: int,
    mean_cosine: float,
    rng: np.random.Generator,
    n_topics: int = 1,
) -> np.ndarray:
    """Generate unit vectors around `n_topics` centroids, with within-topic cosine similarity near `mean_cosine`."""
    centroids = l2_normalize(rng.standard_normal((n_topics, dimensions)))[
        rng.integers(n_topics, size=n_rows)
    ]
    noise = rng.standard_normal((n_rows, dimensions)) / math.sqrt(dimensions)
    return l2_normalize(
        math.sqrt(mean_cosine) * centroids + math.sqrt(1 - mean_cosine) * noise
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of vectors that each search shuffles into tiles."""
    counts = []
    original_tiles = embedding_dedup._tiles

    def spy_on_tiles(assignments_df, slice_rows):
        tiles_df = original_tiles(assignments_df, slice_rows)
        counts.append(tiles_df.selectExpr("explode(members)").count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_on_tiles)
    return counts


def brute_force_dedup(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)))
    )
    return sorted(
        (i, int(n_matches) - 1, components[i], components[i] == i)
        for i, n_matches in zip(ids, adjacency.sum(axis=1))
    )


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    rng = np.random.default_rng(0)
    code = cap_filters.random_code(blocks=3, width=16, words=12, random=rng)
    unit_vectors = l2_normalize(rng.standard_normal((200, 48)))
    scores = code.block_scores(unit_vectors)
    all_scores = reduce(
        lambda left, right: (left[:, :, None] + right[:, None, :]).reshape(
            len(unit_vectors), -1
        ),
        scores,
    )
    assert sorted(zip(*code.decode(unit_vectors, 0.3))) == sorted(
        zip(*np.nonzero(all_scores >= 0.3))
    )


@pytest.mark.parametrize(
    "dimensions, vectors", [(3, 100), (64, 50_000), (64, 10**8), (384, 10**6)]
)
def test_pairs_at_threshold_share_a_filter(dimensions, vectors):
    rng = np.random.default_rng(1)
    filters = cap_filters.design_filters(
        dimensions, vectors, cosine=0.9, recall=0.999, seed=7
    )
    anchors = l2_normalize(rng.standard_normal((2000, dimensions)))
    sides = (anchors, make_vectors_at_cosine(anchors, 0.9, rng))
    left, right = (set(zip(*filters.passed_by(side))) for side in sides)
    assert len({row for row, _ in left & right}) >= 0.995 * len(anchors)


def test_mean_filters_per_vector_is_bounded():
    unit_vectors = l2_normalize(np.random.default_rng(4).standard_normal((1000, 64)))
    row_indices, _ = cap_filters.design_filters(
        64, 50_000, cosine=0.9, recall=0.999, seed=7
    ).passed_by(unit_vectors)
    assert len(row_indices) < 30 * len(unit_vectors)


@pytest.mark.parametrize("dimensions", [64, 768])
def test_sketches_keep_pairs_at_threshold_and_reject_unrelated_pairs(dimensions):
    rng = np.random.default_rng(5)
    sketches = sign_sketches.design_sketches(
        dimensions, cosine=0.9, recall=0.9999, seed=7
    )
    anchors = l2_normalize(rng.standard_normal((500, dimensions)))
    a, b = sign_sketches.find_near_pairs(
        sketches.of(np.vstack([anchors, make_vectors_at_cosine(anchors, 0.9, rng)])),
        sketches.radius,
    )
    assert list(zip(a, b)) == [(row, row + len(anchors)) for row in range(len(anchors))]


def test_recall_is_high_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(6)
    anchors = l2_normalize(rng.standard_normal((4000, 64)))
    vectors = np.vstack([anchors, make_vectors_at_cosine(anchors, 0.9001, rng)])
    actual = collect_sorted(
        find_near_duplicate_vectors(
            make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
        )
    )
    assert all(row[1:3] in [(1, row[0] % len(anchors)), (0, row[0])] for row in actual)
    assert sum(n_links for _, n_links, *_ in actual) >= 0.997 * len(vectors)


def test_chains_duplicates_and_sliced_dense_cluster_match_brute_force(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((400, 48)))
    neighbors = make_vectors_at_cosine(anchors[:40], 0.93, rng)
    rows_by_cosine = {0.95: 50, 0.975: 50, 0.999: 300}
    cluster = np.vstack(
        [
            make_vectors_at_cosine(
                np.repeat(anchors[50:51], n_rows, axis=0), cosine, rng
            )
            for cosine, n_rows in rows_by_cosine.items()
        ]
    )
    near_misses = make_vectors_at_cosine(anchors[100:140], 0.895, rng)
    duplicates = np.repeat(np.vstack([anchors[60], cluster[0]]), 30, axis=0)
    parts = [
        anchors,
        neighbors,
        make_vectors_at_cosine(neighbors, 0.93, rng),
        cluster,
        near_misses,
        duplicates,
        3 * anchors[70:75],
    ]
    vectors = np.vstack(parts).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, list(zip(ids, vectors.tolist()))
    ).repartition(3)
    assert collect_sorted(
        find_near_duplicate_vectors(embeddings_df, slice_rows=40)
    ) == brute_force_dedup(ids, vectors)


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, compared
):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.standard_normal((9000, 64)))
    vectors[:3000] = make_vectors_at_cosine(
        np.repeat(vectors[:1], 3000, axis=0), 0.999, rng
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))),
        slice_rows=50,
    )
    assert (
        collect_sorted(result_df, "n_links", "component_id")
        == [(0, n) for n in range(3000, 9000)] + [(2999, 0)] * 3000
    )
    assert compared[0] < 3 * len(vectors)


@pytest.mark.parametrize(
    "dimensions, topics", [(64, 0), (64, 1), (64, 5), (768, 1), (768, 12)]
)
def test_estimates_principal_axes_from_projected_moments(dimensions, topics):
    rng = np.random.default_rng(8)
    unit_vectors = make_topic_vectors(
        4000, dimensions, 0.5 if topics else 0, rng, max(topics, 1)
    )
    projection = np.linalg.qr(
        rng.standard_normal((dimensions, residual_shells.MAX_AXES))
    ).Q
    axes = residual_shells.estimate_principal_axes(
        unit_vectors.T @ (unit_vectors @ projection) / len(unit_vectors),
        projection,
        0.9,
    )
    residuals = l2_normalize(residual_shells.compute_residuals(unit_vectors, axes))
    assert axes.shape == (dimensions, topics) and np.allclose(
        axes.T @ axes, np.eye(topics)
    )
    assert (
        np.linalg.eigvalsh(residuals.T @ residuals / len(residuals))[-1]
        < 2 / dimensions + 0.01
    )


@pytest.mark.parametrize(
    "dimensions, n_axes, cosine", [(3, 1, 0.9), (5, 2, 0.9), (4, 1, 0.99), (4, 1, 0.3)]
)
def test_every_similar_pair_meets_angle_bound_in_some_shell(dimensions, n_axes, cosine):
    unit_vectors = l2_normalize(
        np.random.default_rng(9).standard_normal((2000, dimensions))
    )
    axes = np.eye(dimensions, n_axes)
    shells = residual_shells.build_shells(
        residual_shells.length_counts(unit_vectors, axes), cosine
    )
    is_missed = unit_vectors @ unit_vectors.T >= cosine
    min_cosines = np.cos(residual_shells.max_residual_angles(cosine))
    for shell, (row_indices, directions, angle_bins) in zip(
        shells, residual_shells.DominantSubspace(axes, shells).split(unit_vectors)
    ):
        bounds = (
            np.maximum(min_cosines[np.ix_(angle_bins, angle_bins)], shell.cosine)
            if shell is not shells[-1]
            else cosine
        )
        is_missed[np.ix_(row_indices, row_indices)] &= (
            directions @ directions.T < bounds - 1e-12
        )
    assert not is_missed.any() and (len(shells) > 2) == (cosine > 0.5)


def test_low_similarity_pairs_share_a_filter_with_reused_codebooks():
    rng = np.random.default_rng(10)
    filters = cap_filters.design_filters(64, 10**6, cosine=0.6, recall=0.999, seed=7)
    anchors = l2_normalize(rng.standard_normal((1000, 64)))
    left, right = (
        set(zip(*filters.passed_by(side)))
        for side in (anchors, make_vectors_at_cosine(anchors, 0.6, rng))
    )
    assert len({row for row, _ in left & right}) >= 0.995 * len(anchors)
    assert len({id(code.codebooks) for code in filters.codes}) < len(filters.codes) / 2


def test_search_scales_near_linearly_on_anisotropic_vectors(spark, compared):
    for n_rows in (10_000, 20_000):
        rng = np.random.default_rng(11)
        n_injected = n_rows // 10
        anchors = make_topic_vectors(n_rows - n_injected, 64, 0.5, rng)
        vectors = np.vstack(
            [anchors, make_vectors_at_cosine(anchors[:n_injected], 0.9001, rng)]
        ).astype(np.float32)
        unit_vectors = l2_normalize(vectors.astype(np.float64))
        expected = np.concatenate(
            [
                (block @ unit_vectors.T >= 0.9).sum(axis=1) - 1
                for block in np.split(unit_vectors, 20)
            ]
        )
        result_df = find_near_duplicate_vectors(
            make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
        )
        n_links = np.array(collect_sorted(result_df, "vec_id", "n_links"))[:, 1]
        assert (n_links <= expected).all() and n_links.sum() >= 0.997 * expected.sum()
        n_extra_candidates = compared[-1] - 2 * n_injected
        assert n_extra_candidates < 0.02 * n_rows
    assert compared[1] <= 2.5 * compared[0]


def test_cross_shell_pairs_with_multiple_topics_match_brute_force(spark):
    rng = np.random.default_rng(12)
    # Reuse the seed so that every group has the same two centroids, with increasing spread around them.
    rows_by_cosine = {0.93: 60, 0.8: 100, 0.65: 300, 0.5: 1500, 0: 300}
    anchors = np.vstack(
        [
            make_topic_vectors(n_rows, 48, cosine, np.random.default_rng(13), 2)
            for cosine, n_rows in rows_by_cosine.items()
        ]
    )
    vectors = np.vstack(
        [
            anchors,
            make_vectors_at_cosine(anchors[::3], 0.93, rng),
            -anchors[:200],
            anchors[::50],
        ]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        *zip(ids, vectors.tolist()),
        (9000, [math.nan] * 48),
        (9001, [1.0] * 40),
        (9002, [2.0] * 40),
    ]
    result_df = find_near_duplicate_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, rows).repartition(3),
        recall=0.99999,
        slice_rows=100,
    )
    expected_edge_cases = [
        (9000, 0, 9000, True),
        (9001, 1, 9001, True),
        (9002, 1, 9001, False),
    ]
    assert (
        collect_sorted(result_df)
        == brute_force_dedup(ids, vectors) + expected_edge_cases
    )


def test_embeddings_table_matches_brute_force(spark, usual_dir):
    rows = read_table_rows(usual_dir, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert collect_sorted(queries.embedding_duplicates(spark, usual_dir)) == expected


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [0.0, 0.0, 0.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, start=10))
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [2e30, 2.1e30]),
        (None, [1.0, 1.0]),
        (3, [-1.0, -1.0]),
    ]
    actual = collect_sorted(
        find_near_duplicate_vectors(
            with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
        )
    )
    assert actual[:5] == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 0, 3, True),
    ]
    assert actual[5:] == [(vec_id, 0, vec_id, True) for vec_id in range(10, 24)]


def test_vectors_match_only_within_same_dimensionality(spark):
    rng = np.random.default_rng(7)
    rows = []
    expected = []
    for dimensions, count in {1: 3, 2: 40, 3: 2, 35: 5, 48: 30, 5000: 1}.items():
        anchors = l2_normalize(rng.standard_normal((count, dimensions)))
        vectors = np.vstack(
            [anchors, anchors, anchors + 0.01 * rng.standard_normal(anchors.shape)]
        ).astype(np.float32)
        ids = list(range(len(rows), len(rows) + len(vectors)))
        rows = rows + list(zip(ids, vectors.tolist()))
        expected = expected + brute_force_dedup(ids, vectors)
    result_df = find_near_duplicate_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, [*rows, (999, [1.0] * 7)]), slice_rows=60
    )
    assert collect_sorted(result_df) == [*expected, (999, 0, 999, True)]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).count() == 0
    )
