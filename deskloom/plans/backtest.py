"""Backtest every archived lookup release against current tickets to compare their accuracy."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from deskloom.functions.labels import labels_match
from deskloom.models.base import Models
from deskloom.models.prompts import CAUSE_FIRST, Prompts
from deskloom.operators.evaluation import LABEL_COLUMNS
from deskloom.operators.joins import broadcast_if_small, with_membership
from deskloom.operators.labelling import Summarizer, TwoLevelLabeller
from deskloom.operators.sheet import taxonomy_from_entries
from deskloom.operators.tickets import as_ground_truth, eligible
from deskloom.plans.classify import PREDICTED_LABEL_COLUMNS, TICKET_COLUMNS
from deskloom.plans.inputs import number_in_file_order, read_csv_table
from deskloom.plans.result import JobResult
from deskloom.plans.resumable import require_complete, run_steps
from deskloom.sources.release_folders import read_releases
from deskloom.sources.store import open_run
from deskloom.sources.tables import require_columns

_PREDICTIONS_SCHEMA = (
    "release_name string, record_no bigint, ticket_id bigint, gt_category_2 string, "
    + ", ".join(
        [*(f"{name} string" for name in PREDICTED_LABEL_COLUMNS), "is_match boolean"]
    )
)


def backtest_releases(
    spark: SparkSession,
    ticket_csv: str,
    releases_dir: str,
    output_dir: str,
    model: Models,
    prompts: Prompts = CAUSE_FIRST,
    run_stamp: str | None = None,
) -> JobResult:
    """Classify a ticket CSV of any size with each complete release in `releases_dir`.

    A record is eligible for a release if it has no missing values and its label is an alias target in that
    release. Each record is summarized once, regardless of the number of releases. The run writes
    `predictions`, with each record's `record_no` in the source file; `accuracy` per release, on both its
    eligible records and those common to all releases; and `releases`, with the reason any release was skipped.

    Model calls are checkpointed per release, so resuming with the same `run_stamp` after adding a release only
    incurs calls for the new one. If failed calls remain, the job raises an error and produces no result.
    """
    records = require_columns(
        read_csv_table(spark, ticket_csv, "tickets"), TICKET_COLUMNS[1:], ticket_csv
    )
    run = open_run(spark, output_dir, run_stamp)
    entries, report = read_releases(spark, releases_dir)
    with run.commit() as commit:
        valid_releases = (
            commit.replace("releases", report)
            .filter("status = 'ok'")
            .select("release_name")
        )
        entries = commit.replace(
            "entries", entries.join(valid_releases, "release_name")
        )

    eligible_tickets = as_ground_truth(
        eligible(number_in_file_order(records, "row_no"), _extract_aliases(entries))
    )
    summaries = require_complete(
        run_steps(
            eligible_tickets, [Summarizer(model, prompts.summary)], run, "summaries"
        ),
        run,
    )

    def classify_with_release(release: str) -> DataFrame:
        release_entries = entries.filter(col("release_name") == release)
        labeller = TwoLevelLabeller(
            taxonomy_from_entries(release_entries, _extract_aliases(release_entries)),
            model,
            prompts.label,
            prompts.leaf_label,
        )
        input_df = summaries.join(
            broadcast_if_small(_extract_alias_targets(release_entries)),
            "gt_category_2",
            "left_semi",
        )
        input_df = input_df.select("row_no", "ticket_id", "gt_category_2", "summary")
        dataset = f"calls_{hashlib.sha256(release.encode()).hexdigest()[:16]}"
        labelled_df = require_complete(
            run_steps(input_df, [labeller], run, dataset), run
        )
        return labelled_df.select(
            lit(release),
            "row_no",
            "ticket_id",
            "gt_category_2",
            *PREDICTED_LABEL_COLUMNS,
            labels_match(*LABEL_COLUMNS),
        )

    predictions = spark.createDataFrame([], _PREDICTIONS_SCHEMA).limit(0)
    for (release,) in (release_names := sorted(valid_releases.collect())):
        predictions = predictions.union(classify_with_release(release))
    common_labels = (
        _extract_alias_targets(entries)
        .groupBy("gt_category_2")
        .count()
        .filter(col("count") == len(release_names))
        .drop("count")
    )
    with run.commit() as commit:
        saved_predictions = commit.replace("predictions", predictions)
        commit.replace(
            "accuracy",
            release_accuracy(saved_predictions, valid_releases, common_labels),
        )
    return JobResult(run, saved_predictions)


def release_accuracy(
    predictions: DataFrame, releases: DataFrame, common_labels: DataFrame
) -> DataFrame:
    """Compute row count, matches and accuracy per release. `common_*` columns cover labels shared by all releases."""
    counts = predictions.groupBy("release_name", "gt_category_2").agg(
        count("*").alias("row_count"), count_if("is_match").alias("matches")
    )
    overall_aggs = [F.sum(name).alias(name) for name in ("row_count", "matches")]
    common_aggs = [
        F.sum(when(col("common"), col(name))).alias(f"common_{name}")
        for name in ("row_count", "matches")
    ]
    totals = (
        with_membership(counts, common_labels, "common")
        .groupBy("release_name")
        .agg(*overall_aggs, *common_aggs)
    )
    accuracy_exprs = {
        f"{prefix}accuracy": try_divide(f"{prefix}matches", f"{prefix}row_count")
        for prefix in ("", "common_")
    }
    return (
        releases.join(totals, "release_name", "left")
        .na.fill(0)
        .withColumns(accuracy_exprs)
    )


def _extract_aliases(entries: DataFrame) -> DataFrame:
    return entries.filter("lookup = 'alias'").selectExpr(
        "entry_key AS model_label", "entry_value AS canonical_label"
    )


def _extract_alias_targets(entries: DataFrame) -> DataFrame:
    return (
        entries.filter("lookup = 'alias'")
        .selectExpr("release_name", "entry_value AS gt_category_2")
        .distinct()
    )
