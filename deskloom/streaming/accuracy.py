"""Incremental accuracy metrics over streams of result files and label corrections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from deskloom.functions.labels import LABEL_PATCHES, labels_match
from deskloom.operators.evaluation import PAIR_COLUMNS, with_match_flag
from deskloom.operators.joins import broadcast_if_small, distinct_keys, with_membership
from deskloom.plans.parallel import run_concurrently
from deskloom.sources.scratch import materialize
from deskloom.sources.store import Commit, Store
from deskloom.streaming.feeds import commit_batches

INVALID_LABEL = "(invalid)"
SCORES = ("row_count", "labelled", "corrected", "matches")


def track_confusions(
    predictions: DataFrame,
    store: Store,
    every: str | None = None,
    known_labels: DataFrame | None = None,
    patches: Mapping[str, str] = LABEL_PATCHES,
) -> StreamingQuery:
    """Upsert the counts changed by each batch into `report`, without rereading old files.

    The report has one row per label pair, plus rows with null labels for the `matches`, `mismatches`
    and `unpaired` totals. `confusion_report` converts these counts to percentages.

    Hallucinated labels make the number of pairs unbounded. Pass a single-column `known_labels` to
    count all other non-null predictions under `INVALID_LABEL`, which keeps the state small.
    """
    rows = with_match_flag(predictions, patches)
    if known_labels is not None:
        is_valid = col("known") | col("prediction").isNull()
        rows = with_membership(
            rows, known_labels.toDF("prediction"), "known"
        ).withColumn(
            "prediction", when(is_valid, col("prediction")).otherwise(INVALID_LABEL)
        )

    def write_batch(changed: DataFrame, commit: Commit) -> None:
        commit.upsert("report", changed, ["line"])

    return commit_batches(
        aggregate_report_counts(rows), store, write_batch, "update", every
    )


def aggregate_report_counts(rows: DataFrame) -> DataFrame:
    """Count evaluated `rows` per report `line`: one for each label pair, plus the three totals."""
    is_pair = isnotnull("gt_category_2") & isnotnull("prediction")
    is_match = labels_match(*PAIR_COLUMNS)
    outcome = (
        when(is_match, "matches").when(is_pair, "mismatches").otherwise("unpaired")
    )
    total = struct(
        outcome.alias("line"),
        *(lit(None).cast("string").alias(name) for name in PAIR_COLUMNS),
    )
    pair = struct(to_json(array(*PAIR_COLUMNS)).alias("line"), *PAIR_COLUMNS)
    lines = rows.select(
        inline(array_compact(array(total, when(is_pair, pair)))),
        is_match.alias("is_match"),
    )
    return lines.groupBy(*lines.columns).agg(count("*").alias("row_count"))


def confusion_report(store: Store) -> DataFrame:
    """Return the label pairs from `track_confusions` with `percentage` and `percent_of_all` columns.

    `percentage` is the pair's share of all matches or all mismatches. The denominator of `percent_of_all`
    includes rows with a missing label, so its sum over the matching pairs is the accuracy.
    """
    lines = store.read("report").drop("line")
    totals_df = store.read("report").filter(isnull("prediction"))
    totals = dict(totals_df.select("line", "row_count").collect())
    outcome_total = when(col("is_match"), totals.get("matches", 0)).otherwise(
        totals.get("mismatches", 0)
    )
    denominators = {
        "percentage": outcome_total,
        "percent_of_all": lit(sum(totals.values())),
    }
    percentages = {
        name: try_divide(col("row_count") * 100, total)
        for name, total in denominators.items()
    }
    return lines.filter(isnotnull("prediction")).withColumns(percentages)


def track_corrected_scores(
    predictions: DataFrame, tickets: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Update each result file's `scores` against the latest human label for every ticket.

    Predictions and labels can arrive in either order with any delay, so both are persisted: `answers`
    holds the predictions, and `tickets` holds each ticket's label and the batches with its predictions.
    Each batch scores its own predictions. A label change rescores earlier ones, reading only their batches.
    """
    answers = with_match_flag(predictions).select(
        "source_file", "ticket_id", *PAIR_COLUMNS
    )
    labels = tickets.select(
        "ticket_id", "row_no", col("new_category_2").alias("label")
    ).na.drop()

    def write_batch(batch_df: DataFrame, commit: Commit) -> None:
        new_answers, affected_tickets = run_concurrently(
            store.spark,
            lambda: commit.append(
                "answers",
                batch_df.filter(isnull("label")).groupBy(answers.columns).count(),
            ),
            lambda: _get_affected_tickets(batch_df, commit),
        )
        changed = affected_tickets.filter(
            ~col("label").eqNullSafe(col("previous")) & (size("earlier") > 0)
        )
        relabelled_answers = _earlier_answers(store, changed, like=new_answers).join(
            changed, "ticket_id"
        )
        deltas = _compute_score_deltas(
            new_answers.join(affected_tickets, "ticket_id", "left"), relabelled_answers
        )
        run_concurrently(
            store.spark,
            lambda: commit.upsert(
                "tickets", affected_tickets.drop("previous", "earlier"), ["ticket_id"]
            ),
            lambda: commit.upsert(
                "scores", _apply_score_deltas(store, deltas), ["source_file"]
            ),
        )

    return commit_batches(
        answers.unionByName(labels, allowMissingColumns=True),
        store,
        write_batch,
        every=every,
    )


def _get_affected_tickets(batch_df: DataFrame, commit: Commit) -> DataFrame:
    """Return each ticket in the batch with its updated `label` and answer `batches`.

    `previous` and `earlier` hold the respective values from before this batch.
    """
    current_batch = when(isnull("label"), array(lit(commit.id))).alias("batches")
    incoming_df = (
        batch_df.filter(isnotnull("ticket_id"))
        .groupBy("ticket_id")
        .agg(
            F.max("row_no").alias("row_no"),
            max_by("label", "row_no").alias("label"),
            F.max(current_batch),
        )
        .toDF("ticket_id", "row_no", "label", "batches")
    )
    existing_df = commit.store.read(
        "tickets", among=distinct_keys(batch_df, ["ticket_id"]), like=incoming_df
    )
    existing_df = existing_df.withColumns(
        {"previous": col("label"), "earlier": col("batches")}
    )
    return materialize(
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("ticket_id")
        .agg(
            F.max("row_no").alias("row_no"),
            max_by("label", "row_no").alias("label"),
            F.max("previous").alias("previous"),
            *(
                flatten(collect_list(name)).alias(name)
                for name in ("batches", "earlier")
            ),
        )
    )


def _earlier_answers(store: Store, changed: DataFrame, like: DataFrame) -> DataFrame:
    """Read the stored batches that contain an answer for any of the `changed` tickets."""
    batches = changed.select(explode("earlier")).distinct().collect()
    return store.spark.read.schema(like.schema).parquet(
        *(Commit(store, *row).folder("answers") for row in batches)
    )


def _compute_score_deltas(
    new_answers: DataFrame, relabelled_answers: DataFrame
) -> DataFrame:
    """Compute score deltas from new answers and from label changes affecting earlier answers."""

    def build_score_columns(label: Column) -> dict[str, Column]:
        conditions = {
            "row_count": lit(True),
            "labelled": label.isNotNull(),
            "corrected": label.isNotNull() & ~labels_match(label, "gt_category_2"),
            "matches": labels_match(label, "prediction"),
        }
        return {
            name: when(conditions[name], col("count")).otherwise(0) for name in SCORES
        }

    current = build_score_columns(col("label"))
    previous = build_score_columns(col("previous"))
    return new_answers.select(
        "source_file", *(current[name].alias(name) for name in SCORES)
    ).unionByName(
        relabelled_answers.select(
            "source_file",
            *((current[name] - previous[name]).alias(name) for name in SCORES),
        )
    )


def _apply_score_deltas(store: Store, deltas: DataFrame) -> DataFrame:
    """Return the scores of the affected files with `deltas` added and accuracy recomputed."""
    sums = [F.sum(name).alias(name) for name in SCORES]
    deltas = materialize(deltas.groupBy("source_file").agg(*sums))
    existing_df = store.read(
        "scores", among=broadcast_if_small(deltas.select("source_file")), like=deltas
    )
    scores = (
        existing_df.drop("accuracy")
        .unionByName(deltas)
        .groupBy("source_file")
        .agg(*sums)
    )
    return scores.withColumn("accuracy", try_divide("matches", "labelled"))
