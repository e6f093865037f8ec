"""Tests that the fuzzy join on label substrings matches a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from deskloom.operators.spelling import nearest_labels
from deskloom.queries.taxonomy import suggest_aliases
from tests.support import assert_same_rows, make_df, read_table_rows, collect_sorted


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_nearest_labels_matches_brute_force_on_random_strings(spark, limit):
    rng = random.Random(limit)
    answers, labels = (
        {"".join(rng.choices("AB 😀", k=rng.randint(0, 11))) for _ in range(count)}
        for count in (800, 60)
    )
    nearest_matches = [
        (text, *min((edit_distance(text, label), label) for label in labels))
        for text in answers
    ]
    actual_df = nearest_labels(
        make_df(spark, "answer string", list(zip(answers))),
        make_df(spark, "model_label string", list(zip(labels))),
        limit,
    )
    assert_same_rows(
        collect_sorted(actual_df), [row for row in nearest_matches if row[1] <= limit]
    )


def test_suggested_aliases(spark, data_dir):
    aliases = {
        row["model_label"]: row["canonical_label"]
        for row in read_table_rows(data_dir, "label_aliases")
    }
    ground_truth_by_answer = defaultdict(list)
    for row in read_table_rows(data_dir, "predictions"):
        if row["level_2"] is not None and row["level_2"] not in aliases:
            ground_truth_by_answer[row["level_2"]].append(row["gt_category_2"])
    expected = []
    for answer, labels in ground_truth_by_answer.items():
        distance, alias = min(
            (edit_distance(answer.upper(), alias), alias) for alias in aliases
        )
        suggestion = alias, aliases[alias], distance, labels.count(aliases[alias])
        expected.append(
            (
                answer,
                len(labels),
                *(suggestion if distance <= 3 else (None, None, None, 0)),
            )
        )
    assert_same_rows(collect_sorted(suggest_aliases(spark, data_dir)), expected)
