from __future__ import annotations

import random
from collections import Counter

import pytest

from deskloom.llm import queries
from deskloom.llm.mixing import (
    MixConfig,
    PivotalCandidate,
    assign_cyclic_weights,
    mix_sources,
    pivot,
    pivot_large_first,
    plan_mix,
    word_count,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support import make_df, read_table_rows, collect_sorted

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: float = 1.5) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while pending := [source for source in sizes if source not in targets]:
        allocations = {
            source: remaining * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            source: 2 * sizes[source]
            for source in pending
            if allocations[source] > 2 * sizes[source]
        }
        targets |= capped or allocations
        remaining -= sum(capped.values())
    return targets


def assert_meets_targets(plan_df, weights: dict) -> None:
    rows = collect_sorted(plan_df, "source", "size", "source_size", "target", "copies")
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size, _, _, copies in rows:
        sizes[source] += size
        sampled_sizes[source] += size * copies
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_targets(sizes, weights)
    for source, _, source_size, target, copies in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(copies - target / source_size) < 1
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


def test_source_mix_meets_targets(spark, usual_dir):
    rows = read_table_rows(usual_dir, "documents")
    plan_df = queries.source_mix(spark, usual_dir)
    assert collect_sorted(plan_df, "doc_id", "size") == sorted(
        (r["doc_id"], len(r["text"].encode().split())) for r in rows
    )
    assert plan_df.filter("taken != size * copies").isEmpty()
    sources = sorted({row["source"] for row in rows})
    assert_meets_targets(
        plan_df, {source: (3, 1, 2)[index % 3] for index, source in enumerate(sources)}
    )


def test_skewed_source_meets_targets_with_deep_merge_tree_regardless_of_partitioning(
    spark,
):
    rng = random.Random(0)
    weights = {"hot": 1.0, "b": 3.0, "c": 0.5, None: 20.0}
    sources = rng.choices(list(weights), [60, 30, 8, 2], k=3000)
    docs_df = make_df(
        spark,
        SIZES_SCHEMA,
        [(n, source, rng.randint(1, 300)) for n, source in enumerate(sources)],
    )
    single_partition_df, multi_partition_df = (
        plan_mix(
            docs_df.repartition(num_partitions),
            make_df(spark, WEIGHTS_SCHEMA, list(weights.items())),
            "size",
            MixConfig(1.5, fan_in=16),
        )
        for num_partitions in (1, 7)
    )
    assert_meets_targets(single_partition_df, weights)
    assert collect_sorted(single_partition_df) == collect_sorted(multi_partition_df)


@pytest.mark.parametrize("decide", [pivot, pivot_large_first])
def test_pivotal_sampling_preserves_total_mass_and_inclusion_probabilities(decide):
    random_values = iter(random.Random(1).random, None)
    sizes = [1, 5, 40, 3, 200, 17]
    trials = 20_000
    inclusions = Counter()
    for _ in range(trials):
        selected, residual = decide(
            [PivotalCandidate(row, size, 0.3 * size) for row, size in enumerate(sizes)],
            random_values,
        )
        inclusions.update(candidate.row for candidate in selected)
        inclusions[residual.row] += residual.mass / residual.size
        assert (
            abs(
                sum(candidate.size for candidate in selected)
                + residual.mass
                - 0.3 * sum(sizes)
            )
            < 1e-9
        )
    assert [inclusions[row] / trials for row in range(len(sizes))] == pytest.approx(
        [0.3] * len(sizes), abs=0.015
    )


def test_large_document_is_never_the_residual_candidate():
    candidates = [
        PivotalCandidate(row, size, size / 2)
        for row, size in enumerate([100] * 60 + [3000])
    ]
    random_values = iter(random.Random(2).random, None)
    assert {
        pivot_large_first(candidates, random_values)[1].size for _ in range(200)
    } == {100}


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark,
        "source string",
        [(name,) for name in ["b", None, "é", "B", "b", "", "🙂", "￿"]],
    )
    expected = {"": 3, "B": 1, "b": 2, "é": 3, "￿": 1, "🙂": 2, None: 3}
    assert dict(collect_sorted(assign_cyclic_weights(docs_df, (3, 1, 2)))) == expected


def test_word_count_handles_nulls_unusual_whitespace_and_long_texts(spark):
    docs_df = documents(spark, [None, "", " \n", "a\xa0b\x0bc", "word " * 500_000])
    assert [
        count
        for _, count in collect_sorted(docs_df.select("doc_id", word_count("text")))
    ] == [0, 0, 0, 2, 500_000]


def test_handles_nulls_duplicates_unweighted_sources_and_conflicting_columns(spark):
    rows = [
        (1, "a b", None, "small"),
        (None, "c", None, "small"),
        (2, None, None, "small"),
    ]
    rows += [(3, "d e f", None, None)] * 2 + [
        (4, "", None, "wordless"),
        (5, "g " * 50, None, "unweighted"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [("small", 1.0), (None, 1.0), ("wordless", 5.0), ("absent", 9.0)],
    )
    mixed_df = mix_sources(docs_df, weights_df, word_count("text"))
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_sorted(mixed_df, "doc_id", "copies")) == {
        (doc_id, "mine"): copies
        for doc_id, copies in {1: 2, None: 2, 2: 2, 3: 4}.items()
    }


def test_null_ids_and_duplicate_rows_meet_targets_regardless_of_partitioning(spark):
    rows = [(None, f"{n} " * 10, None, "nameless") for n in range(200)] + [
        (7, "word " * 10, None, "repeated")
    ] * 200
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    weights_df = assign_cyclic_weights(docs_df, [1])
    single_partition_df, multi_partition_df = (
        plan_mix(
            docs_df.repartition(n), weights_df, word_count("text"), MixConfig(1.25)
        )
        for n in (1, 5)
    )
    assert collect_sorted(single_partition_df) == collect_sorted(multi_partition_df)
    assert collect_sorted(
        single_partition_df.groupBy("source", "target").sum("copies")
    ) == [("nameless", 2500, 250), ("repeated", 2500, 250)]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_df(spark, SIZES_SCHEMA, [])
    assert (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)), "size").collect() == []
    )
