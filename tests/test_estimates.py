"""Test iterative and approximate algorithms against pure-Python references and their documented error bounds."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from deskloom.operators import estimation, sketches
from deskloom.operators.components import connected_components
from deskloom.plans.estimates import find_consensus, track_label_coverage
from deskloom.queries import estimates
from deskloom.sources.tables import load
from tests.support import (
    assert_same_rows,
    make_df,
    read_scored_predictions,
    read_table_rows,
    collect_sorted,
)


def test_consensus_weights_and_beliefs(spark, data_dir, output):
    votes_by_ticket = defaultdict(dict)
    for row in sorted(read_scored_predictions(data_dir), key=lambda row: row["row_no"]):
        if row["ticket_id"] is not None and row["prediction"] is not None:
            votes_by_ticket[row["ticket_id"]][row["source_file"]] = row["prediction"]
    weights = {file: 1.0 for votes in votes_by_ticket.values() for file in votes}

    def compute_belief(votes: dict, label: str) -> float:
        return sum(weights[f] for f in votes if votes[f] == label) / sum(
            weights[f] for f in votes
        )

    for _ in range(10):
        weights = {
            file: mean(
                [
                    compute_belief(v, v[file])
                    for v in votes_by_ticket.values()
                    if file in v and len(v) > 1
                ]
                or [weight]
            )
            for file, weight in weights.items()
        }
    expected = [
        (ticket_id, label, count, compute_belief(votes, label))
        for ticket_id, votes in votes_by_ticket.items()
        for label, count in Counter(votes.values()).items()
    ]
    store, beliefs_df = find_consensus(load(spark, data_dir, "predictions"), output)
    assert_same_rows(collect_sorted(beliefs_df), expected)
    assert_same_rows(collect_sorted(store.read("file_weights")), list(weights.items()))


def expected_shares(data_dir: str, iterations: int) -> list[tuple]:
    rows = [
        r
        for r in read_scored_predictions(data_dir)
        if None not in (r["gt_category_2"], r["prediction"])
    ]
    support = Counter(row["gt_category_2"] for row in rows)
    confusion_counts = Counter(
        (row["gt_category_2"], row["prediction"]) for row in rows
    )
    result = []
    for file in {row["source_file"] for row in rows}:
        prediction_counts = Counter(
            row["prediction"] for row in rows if row["source_file"] == file
        )
        shares = dict.fromkeys(support, 1 / len(support))
        for _ in range(iterations):
            updated_shares = dict.fromkeys(support, 0.0)
            for prediction, count in prediction_counts.items():
                joint_probs = {
                    g: shares[g] * confusion_counts[g, prediction] / support[g]
                    for g in support
                }
                marginal_prob = sum(joint_probs.values())
                for label, joint_prob in joint_probs.items():
                    updated_shares[label] += (
                        count * joint_prob / marginal_prob / prediction_counts.total()
                    )
            shares = updated_shares
        result += [(file, label, share) for label, share in shares.items()]
    return result


def test_corrected_shares(spark, data_dir):
    shares_df = estimates.corrected_label_shares(spark, data_dir)
    assert_same_rows(collect_sorted(shares_df), expected_shares(data_dir, 20))


def test_corrected_shares_match_reference_when_confusion_matrix_exceeds_max_cells(
    spark, awkward_dir
):
    predictions_df = load(spark, awkward_dir, "predictions")
    shares_df = estimation.corrected_label_shares(
        predictions_df, iterations=3, max_cells=1
    )
    assert_same_rows(collect_sorted(shares_df), expected_shares(awkward_dir, 3))


def test_bootstrap_interval_is_deterministic_and_matches_numpy_resampling(
    spark, data_dir, usual_dir
):
    intervals = collect_sorted(estimates.bootstrap_accuracy(spark, data_dir))
    repartitioned_df = load(spark, data_dir, "predictions").repartition(3)
    assert intervals == collect_sorted(estimation.bootstrap_accuracy(repartitioned_df))
    rows = [
        row for row in read_scored_predictions(data_dir) if row["ticket_id"] is not None
    ]
    assert [prompt for prompt, *_ in intervals] == sorted(
        {row["prompt_name"] for row in rows}
    )
    for prompt, ticket_count, row_count, accuracy, lower, upper in intervals:
        matches_by_ticket = defaultdict(list)
        for row in rows:
            if row["prompt_name"] == prompt:
                matches_by_ticket[row["ticket_id"]].append(row["is_match"])
        assert (ticket_count, row_count) == (
            len(matches_by_ticket),
            sum(map(len, matches_by_ticket.values())),
        )
        assert accuracy == pytest.approx(
            sum(map(sum, matches_by_ticket.values())) / row_count
        )
        assert 0 <= lower <= accuracy <= upper <= 1
        counts = np.array([(sum(v), len(v)) for v in matches_by_ticket.values()])
        sample_indices = np.random.default_rng(0).integers(
            ticket_count, size=(10_000, ticket_count)
        )
        resampled_accuracies = np.divide(*counts[sample_indices].sum(axis=1).T)
        for bound, probability in ((lower, 0.025), (upper, 0.975)):
            min_bound, max_bound = np.quantile(
                resampled_accuracies, [probability - 0.0125, probability + 0.0125]
            )
            assert min_bound <= bound <= max_bound
        # The normal approximation is a valid reference only when no single ticket dominates the sample.
        if data_dir == usual_dir:
            std_error = (
                math.hypot(
                    *(sum(v) - accuracy * len(v) for v in matches_by_ticket.values())
                )
                / row_count
            )
            assert lower == pytest.approx(
                accuracy - 1.96 * std_error, abs=0.3 * std_error
            )
            assert upper == pytest.approx(
                accuracy + 1.96 * std_error, abs=0.3 * std_error
            )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for call in {
        call["call_id"]: call for call in read_table_rows(data_dir, "model_calls")
    }.values():
        duration = (
            None if call["received"] is None else call["received"] - call["created"]
        )
        metrics = {
            "duration": duration,
            "total_tokens": (call["token_usage"] or {}).get("total_tokens"),
        }
        for metric, value in metrics.items():
            if call["error_code"] is None and value is not None and value >= 0:
                groups[call["model"], call["stage"], metric].append(value)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted(estimates.approx_call_quantiles(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for group, (count, *quantiles) in actual.items():
        values = groups[group]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles):
            assert quantile in values
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.005) * count - 1
            )
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.005) * count + 1
            )


def test_incremental_sketches_estimate_distinct_ticket_counts(spark, data_dir, output):
    predictions_df = load(spark, data_dir, "predictions")
    is_first_file = col("source_file") == predictions_df.first().source_file
    for predicate in (is_first_file, ~is_first_file, is_first_file):
        result_df = track_label_coverage(predictions_df.filter(predicate), output).rows
    rows = [
        r
        for r in read_scored_predictions(data_dir)
        if None not in (r["ticket_id"], r["gt_category_2"])
    ]
    actual = collect_sorted(result_df)
    assert {label for label, *_ in actual} == {
        None,
        *(row["gt_category_2"] for row in rows),
    }
    for label, row_count, ticket_count, misclassified_count in actual:
        label_rows = [row for row in rows if label in (None, row["gt_category_2"])]
        assert row_count == len(label_rows)
        for estimate, source_rows in (
            (ticket_count, label_rows),
            (misclassified_count, [r for r in label_rows if not r["is_match"]]),
        ):
            exact_count = len({row["ticket_id"] for row in source_rows})
            assert estimate == pytest.approx(
                exact_count, rel=0.05, abs=2 if exact_count else 0
            )


def test_label_coverage_returns_total_row_for_empty_input(spark, awkward_dir, output):
    empty_df = load(spark, awkward_dir, "predictions").filter("row_no < 0")
    assert collect_sorted(track_label_coverage(empty_df, output).rows) == [
        (None, 0, 0, 0)
    ]


def assert_heavy_hitters(actual: list[tuple], exact_counts: Counter) -> None:
    error_count = exact_counts.total()
    assert {row[:2] for row in actual} >= {
        pair for pair, n in exact_counts.items() if n >= 0.01 * error_count
    }
    for true_label, prediction, estimate, total_errors in actual:
        assert total_errors == error_count
        assert exact_counts[true_label, prediction] >= 0.008 * error_count
        assert (
            abs(estimate - exact_counts[true_label, prediction]) <= 0.002 * error_count
        )


def test_frequent_confusions(spark, data_dir):
    pairs = [
        (r["gt_category_2"], r["prediction"])
        for r in read_scored_predictions(data_dir)
        if not r["is_match"]
    ]
    exact_counts = Counter(pair for pair in pairs if None not in pair)
    assert_heavy_hitters(
        collect_sorted(estimates.approx_frequent_confusions(spark, data_dir)),
        exact_counts,
    )


def test_frequent_confusions_when_cardinality_far_exceeds_sketch_size(spark):
    row_count = 200_000
    heavy_count = 2_000
    light_count = 1_500
    row_id = col("id")
    prediction = when(row_id < heavy_count, "heavy").when(
        row_id >= row_count - light_count, "light"
    )
    predictions_df = spark.range(row_count).select(
        lit("A").alias("gt_category_2"),
        coalesce(prediction, row_id.cast("string")).alias("level_2_category_2"),
    )
    exact_counts = Counter({("A", "heavy"): heavy_count, ("A", "light"): light_count})
    exact_counts.update(
        ("A", str(n)) for n in range(heavy_count, row_count - light_count)
    )
    assert_heavy_hitters(
        collect_sorted(sketches.frequent_confusions(predictions_df)), exact_counts
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [(node, node + 1) for node in range(100, 199)]
    star = [(leaf, 50) for leaf in range(1, 40)] + [(50, 1), (50, 50)]
    edges = random.Random(0).sample(chain + star, len(chain + star))
    expected = {
        0: 0,
        50: 1,
        **dict.fromkeys(range(1, 40), 1),
        **dict.fromkeys(range(100, 200), 100),
    }
    nodes_df = make_df(spark, "node int", [(node,) for node in expected])
    assert (
        dict(
            collect_sorted(
                connected_components(nodes_df, make_df(spark, "a int, b int", edges))
            )
        )
        == expected
    )
