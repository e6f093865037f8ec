"""Tests for the scans and shuffles in physical query plans."""

from __future__ import annotations

import re
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import lit

from deskloom.cli import discover_queries
from deskloom.models import KeywordModel
from deskloom.models.prompts import CAUSE_FIRST
from deskloom.operators import voting
from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.taxonomy import Taxonomy
from deskloom.plans import evaluate
from deskloom.plans.classify import build_classification_steps, reusable_labels
from deskloom.sources.store import Store
from deskloom.sources.tables import load
from tests.support import get_physical_plan, setting

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "10000"):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "accuracy_rollup",
        "accuracy_summary",
        "accuracy_without_flagged",
        "approx_frequent_confusions",
        "auto_accept_thresholds",
        "bootstrap_accuracy",
        "compare_prompts",
        "confidence_bands",
        "confidence_tradeoff",
        "confusion_pairs",
        "label_precision_recall",
        "label_volume_spikes",
        "majority_vote_labels",
        "parent_confusion_matrix",
        "rate_limit_peaks",
        "relabel_agreement",
        "run_leaderboard",
        "suspect_human_labels",
        "top_confusions",
        "usage_rollup",
    ],
)
def test_reports_prune_text_columns_and_aggregate_before_shuffle(
    spark, usual_dir, monkeypatch, name
):
    # Checkpointing truncates the lineage, which would hide the table scan.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    plan = get_physical_plan(QUERIES[name](spark, usual_dir))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert schemas and not any(
        re.search(r"\b(text|summary|answer):", schema) for schema in schemas
    )
    for plan_above_scan in plan.split("FileScan")[:-1]:
        *_, exchange, map_side_plan = re.split(r"(\w*Exchange)", plan_above_scan)
        assert exchange == "BroadcastExchange" or "Aggregate" in map_side_plan


def test_eligibility_filter_is_pushed_down(spark, usual_dir):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]",
        get_physical_plan(QUERIES["eligible_tickets"](spark, usual_dir)),
    )
    assert (
        "IsNotNull(text)" in pushed_filters[0]
        and "IsNotNull(old_category_2)" in pushed_filters[0]
    )


def test_labelling_avoids_shuffle_and_tokenizes_each_text_once(spark, usual_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        summarize, label = build_classification_steps(
            Taxonomy.load(spark, usual_dir), KeywordModel(), CAUSE_FIRST
        )
        plan = get_physical_plan(
            load(spark, usual_dir, "tickets").transform(summarize).transform(label)
        )
    assert not re.search(r"\bExchange|Python", plan)
    assert plan.count("regexp_extract_all") == 2


@pytest.fixture
def no_broadcasts(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            yield


def find_plan_nodes(df, node_name: str) -> list:
    """Return the physical plan nodes with the given name."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return [node for node in nodes if node.nodeName() == node_name]


def test_drill_down_scans_predictions_twice(spark, usual_dir, output, no_broadcasts):
    predictions_df = load(spark, usual_dir, "predictions")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    evaluate.drill_down(
        predictions_df.mapInArrow(count_rows, predictions_df.schema), output
    ).rows.collect()
    assert rows_scanned.value == 2 * predictions_df.count()


def test_reusable_labels_does_not_shuffle_text(spark, usual_dir, no_broadcasts):
    labels_df = reusable_labels(
        load(spark, usual_dir, "tickets"), load(spark, usual_dir, "predictions")
    )
    shuffle_schemas = [
        node.schema().catalogString() for node in find_plan_nodes(labels_df, "Exchange")
    ]
    assert shuffle_schemas and not any("text" in schema for schema in shuffle_schemas)


def test_reading_upserted_dataset_does_not_shuffle_or_sort_base(
    spark, output, no_broadcasts
):
    store = Store(spark, output)
    for key_count in (1000, 10, 20):
        with store.commit() as commit:
            commit.upsert(
                "rows",
                spark.range(key_count).withColumn("version", lit(key_count)),
                ["id"],
            )
    df = store.read("rows")
    subplans = [
        node.toString()
        for name in ("Exchange", "Sort")
        for node in find_plan_nodes(df, name)
    ]
    assert (
        "_full" in get_physical_plan(df)
        and subplans
        and not any("_full" in subplan for subplan in subplans)
    )
    assert sorted(map(tuple, df.groupBy("version").count().collect())) == [
        (20, 20),
        (1000, 980),
    ]


def test_consensus_avoids_window_over_individual_votes(
    spark, usual_dir, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    weights_df = voting.file_weights(
        voting.cast_votes(load(spark, usual_dir, "predictions")), iterations=1
    )
    assert not any(
        "source_file" in node.schema().catalogString()
        for node in find_plan_nodes(weights_df, "Window")
    )


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(setting(spark, f"spark.sql.{name}", value))
        joined_df = skewed_df.join(
            broadcast_if_small(skewed_df.groupBy("key").count(), limit_bytes=0), "key"
        )
        assert len(joined_df.collect()) == 200_000 and "skew=true" in get_physical_plan(
            joined_df
        )
