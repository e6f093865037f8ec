"""Tests for distributed ranking, running totals and forward fill, and for joins with skew or large lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    last,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from deskloom.operators import ordering
from deskloom.operators.joins import broadcast_if_small, with_membership
from tests.support import make_df, get_physical_plan, setting, collect_sorted


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Prevent AQE from coalescing the small test dataset into a single partition."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with two thirds of the rows in one group, a null group and long runs of null values."""
    id_col = col("id")
    return spark.range(3000, numPartitions=5).select(
        "id",
        when(id_col % 3 > 0, 99).when(id_col % 7 > 0, id_col % 5).alias("group"),
        pmod(F.hash("id"), lit(50)).alias("score"),
        when(id_col.isin(4, 9, 2900), id_col).alias("value"),
    )


@pytest.mark.parametrize("by", [[], ["group"]], ids=["whole table", "per group"])
class TestAgainstPlainWindows:
    def test_row_number(self, rows, by):
        order_by = [desc("score"), "id"]
        expected_df = rows.withColumn(
            "position", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        assert collect_sorted(
            ordering.with_row_number(rows, order_by, by)
        ) == collect_sorted(expected_df)

    @pytest.mark.parametrize("count", [0, 3, 1500, 10_000])
    def test_top_n_per_group(self, rows, by, count):
        order_by = ["score", "id"]
        expected_df = rows.withColumn(
            "position", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        )
        top_n_df = ordering.top_n_per_group(rows, count, order_by, by)
        assert collect_sorted(top_n_df) == collect_sorted(
            expected_df.filter(col("position") <= count)
        )

    def test_running_totals(self, rows, by):
        window = Window.partitionBy(*by).orderBy("id")
        sum_cols = {"scores": "score", "values": "value"}
        expected_df = rows.withColumns(
            {name: F.sum(column).over(window) for name, column in sum_cols.items()}
        )
        assert collect_sorted(
            ordering.with_running_totals(rows, sum_cols, ["id"], by)
        ) == collect_sorted(expected_df)

    def test_forward_fill(self, rows, by):
        last_non_null = last("value", ignorenulls=True).over(
            Window.partitionBy(*by).orderBy("id")
        )
        filled_df = ordering.forward_fill(rows, ["value"], ["id"], by)
        assert collect_sorted(filled_df) == collect_sorted(
            rows.withColumn("value", last_non_null)
        )


def test_row_number_spreads_skewed_group_across_partitions(rows):
    ranked_df = ordering.with_row_number(rows, ["id"], ["group"]).withColumn(
        "task", spark_partition_id()
    )
    assert len(set(collect_sorted(ranked_df.filter("group = 99"), "task"))) >= 3


def test_top_n_applies_limit_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_physical_plan(
        ordering.top_n_per_group(rows, 3, ["id"], ["group"])
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        ordering.top_n_per_group(rows, 3, ["score", "id"])
    )


def test_skip_rows(rows):
    assert collect_sorted(ordering.skip_rows(rows, 1077, ["id"])) == collect_sorted(
        rows.filter("id >= 1077")
    )


def test_broadcast_hint_is_added_only_within_size_limit(rows):
    def has_broadcast_hint(lookup_df) -> bool:
        return "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()

    small_df = rows.groupBy("group").count()
    assert has_broadcast_hint(broadcast_if_small(small_df, limit_bytes=1000))
    assert not has_broadcast_hint(broadcast_if_small(rows, limit_bytes=1000))


def test_membership_does_not_duplicate_rows_or_match_null_keys(spark):
    df = make_df(spark, "label string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "label string", [("a",), ("a",), (None,)])
    assert collect_sorted(with_membership(df, lookup_df, "known")) == [
        (None, False),
        ("a", True),
        ("b", False),
    ]
