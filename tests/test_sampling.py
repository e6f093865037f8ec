from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from deskloom.operators import sampling
from tests.support import make_df, collect_sorted


def labelled_rows(spark, **label_counts: int):
    labels = [label for label, count in label_counts.items() for _ in range(count)]
    return make_df(spark, "row_no bigint, label string", list(enumerate(labels)))


@pytest.mark.parametrize(
    "size, quota, drawn",
    [
        (9, 3, {"quota": 7, "top_up": 2}),
        (20, 6, {"quota": 11, "top_up": 4}),
        (2, 0, {"top_up": 2}),
    ],
)
def test_quota_and_top_up_give_exact_sample_size_without_duplicates(
    spark, size, quota, drawn
):
    sample = sampling.sample_stratified(
        labelled_rows(spark, a=10, b=4, c=1), "label", size
    )
    sampled_rows = collect_sorted(sample.picks)
    assert sample.quota == quota
    assert Counter(drawn_by for _, drawn_by in sampled_rows) == drawn
    assert len(dict(sampled_rows)) == len(sampled_rows)


def test_large_quota_on_skewed_label_follows_hash_order_after_repartition(spark):
    def take_by_hash(row_numbers, salt: str, count: int) -> set[int]:
        return set(
            sorted(
                row_numbers,
                key=lambda n: hashlib.md5(f"{salt}{n}".encode()).hexdigest(),
            )[:count]
        )

    quota_rows = take_by_hash(range(6000), "7:", 1500) | set(range(6000, 6010))
    expected = quota_rows | take_by_hash(set(range(6010)) - quota_rows, "7:top:", 1490)
    df = labelled_rows(spark, hot=6000, rare=10).repartition(7)
    assert (
        set(
            dict(
                collect_sorted(
                    sampling.sample_stratified(df, "label", 3000, seed=7).picks
                )
            )
        )
        == expected
    )


def test_empty_input_returns_empty_sample(spark):
    assert (
        collect_sorted(sampling.sample_stratified(labelled_rows(spark), "label").picks)
        == []
    )


def test_smaller_random_sample_is_prefix_of_larger_sample(spark):
    df = labelled_rows(spark, a=50)
    small_sample, large_sample = (
        collect_sorted(sampling.sample_random(df, size), "draw_no", "row_no")
        for size in (5, 80)
    )
    assert small_sample == large_sample[:5]
    assert [draw_no for draw_no, _ in large_sample] == list(range(1, 51))


def test_per_label_sample_includes_label_row_counts(spark):
    sample_df = sampling.draw_per_label(
        labelled_rows(spark, a=10, b=1), "label", size=2
    )
    assert collect_sorted(sample_df, "label_rows") == [(1,), (10,), (10,)]
