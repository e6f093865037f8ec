"""Jobs that fit a model, save it, and score held-out tickets with the saved copy."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, pmod

from deskloom.functions.answers import valid_confidence
from deskloom.learning import (
    calibration,
    error_risk,
    text_classifier,
    token_cost,
    topics,
)
from deskloom.operators.evaluation import with_match_flag
from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.metrics import accuracy_measures
from deskloom.operators.tickets import latest_ticket_rows
from deskloom.plans.result import JobResult
from deskloom.sources.scratch import materialize
from deskloom.sources.store import Commit, Store

# Hold out one in N tickets. Splitting by ticket keeps a chat from leaking between the training and holdout sets.
HOLD_OUT_EVERY = 5


def _train(
    df: DataFrame, fit: Callable[[DataFrame], Model], commit: Commit
) -> tuple[Model, DataFrame]:
    """Fit on the training split, save to `model`, and return the reloaded model and the holdout set."""
    is_holdout = pmod("ticket_id", lit(HOLD_OUT_EVERY)) == 0
    train_df = df.filter(~is_holdout)
    if train_df.isEmpty():
        raise ValueError("there are no usable rows to train on")
    model = fit(train_df)
    model_path = commit.folder("model", replace=True)
    model.save(model_path)
    return type(model).load(model_path), df.filter(is_holdout)


def _build_examples(tickets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ticket's latest row with non-null text and a `true_label` in `labels`, tokenized into `words`."""
    with_text = tickets.withColumnRenamed("new_category_2", "true_label").na.drop(
        subset="text"
    )
    labelled = with_text.join(broadcast_if_small(labels), "true_label")
    return materialize(
        text_classifier.with_words(
            latest_ticket_rows(labelled, "text", *labels.columns)
        )
    )


def learn_labels(tickets: DataFrame, aliases: DataFrame, output: str) -> JobResult:
    """Train a classifier on human-labelled chats. Saves the `model`, `held_out` rows and `accuracy` per label."""
    labels = aliases.select(col("canonical_label").alias("true_label")).distinct()
    store = Store(tickets.sparkSession, output)
    with store.commit() as commit:
        model, holdout_df = _train(
            _build_examples(tickets, labels), text_classifier.fit_labels, commit
        )
        predictions = text_classifier.predict_labels(model, holdout_df)
        scored = commit.replace("held_out", predictions.drop("row_no", "words"))
        evaluated = scored.withColumn(
            "is_match", col("true_label") == col("predicted_label")
        )
        commit.replace(
            "accuracy", evaluated.groupBy("true_label").agg(*accuracy_measures())
        )
    return JobResult(store, scored)


def learn_two_levels(
    tickets: DataFrame, business_labels: DataFrame, output: str
) -> JobResult:
    """Train a hierarchical classifier (business parent, then leaf label). Saves `model` and `held_out`."""
    labels = business_labels.groupBy(col("leaf").alias("true_label")).agg(
        min_by("parent", "ordinal").alias("true_parent")
    )
    examples = _build_examples(tickets, labels.select("true_parent", "true_label"))
    store = Store(tickets.sparkSession, output)
    with store.commit() as commit:
        model, holdout_df = _train(examples, text_classifier.fit_two_levels, commit)
        predictions = text_classifier.predict_two_levels(model, holdout_df)
        return JobResult(
            store, commit.replace("held_out", predictions.drop("row_no", "words"))
        )


def learn_calibration(predictions: DataFrame, output: str) -> JobResult:
    """Calibrate the reported confidence to a match `probability`. Saves `model` and `held_out`."""
    examples = (
        with_match_flag(predictions.na.drop(subset=["ticket_id", "gt_category_2"]))
        .filter(valid_confidence("level_2_confidence").isNotNull())
        .select("row_no", "ticket_id", "level_2_confidence", "is_match")
    )
    store = Store(predictions.sparkSession, output)
    with store.commit() as commit:
        model, holdout_df = _train(examples, calibration.fit_calibration, commit)
        return JobResult(
            store,
            commit.replace("held_out", model.transform(holdout_df).drop("ticket_id")),
        )


def learn_error_risk(predictions: DataFrame, output: str) -> JobResult:
    """Train a model to estimate the `risk` of misclassification. Saves `model` and `held_out`."""
    evaluated = with_match_flag(
        predictions.na.drop(subset=["ticket_id", "gt_category_2"])
    )
    examples = evaluated.withColumn("is_error", ~col("is_match"))
    store = Store(predictions.sparkSession, output)
    with store.commit() as commit:
        model, holdout_df = _train(examples, error_risk.fit_risk, commit)
        scored = error_risk.predict_risk(model, holdout_df).select(
            "row_no", "is_error", "risk"
        )
        return JobResult(store, commit.replace("held_out", scored))


def learn_token_cost(predictions: DataFrame, output: str) -> JobResult:
    """Train a model to predict a ticket's token cost from its chat and prompt. Saves `model` and `held_out`."""
    examples = predictions.na.drop(subset=["ticket_id", "text", "token_count"])
    store = Store(predictions.sparkSession, output)
    with store.commit() as commit:
        model, holdout_df = _train(examples, token_cost.fit_cost, commit)
        scored = token_cost.predict_cost(model, holdout_df)
        result = scored.select("row_no", "token_count", "predicted_tokens")
        return JobResult(store, commit.replace("held_out", result))


def discover_error_topics(
    predictions: DataFrame, output: str, count: int = 20
) -> JobResult:
    """Cluster the summaries of misclassified rows into topics. Saves `assignments` and `topics`."""
    errors = with_match_flag(predictions).filter(
        ~col("is_match") & col("summary").isNotNull()
    )
    store = Store(predictions.sparkSession, output)
    with store.commit() as commit:
        assignments = commit.replace("assignments", topics.assign_topics(errors, count))
        topic_descriptions = commit.replace(
            "topics", topics.describe_topics(assignments)
        )
    result = assignments.join(broadcast_if_small(topic_descriptions), "topic")
    return JobResult(store, result.select("row_no", "topic", "topic_terms"))
