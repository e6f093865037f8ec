"""Tests for ML model quality on held-out tickets and behaviour on edge-case rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, concat, when

from deskloom.learning.text_classifier import fit_labels, predict_labels
from deskloom.plans import learn
from deskloom.queries import learning
from deskloom.sources.tables import load
from tests.support import (
    read_scored_predictions,
    read_table_rows,
    table,
    collect_sorted,
)


def held_out_examples(data_dir: str, labels: set[str]) -> dict[int, dict]:
    rows = sorted(read_table_rows(data_dir, "tickets"), key=lambda row: row["row_no"])
    valid_rows = [
        r
        for r in rows
        if None not in (r["ticket_id"], r["text"]) and r["new_category_2"] in labels
    ]
    return {row["ticket_id"]: row for row in valid_rows if row["ticket_id"] % 5 == 0}


def split(data_dir: str, *required_cols: str) -> tuple[list[dict], dict[int, dict]]:
    rows = [
        r
        for r in read_scored_predictions(data_dir)
        if all(r[name] is not None for name in ("ticket_id", *required_cols))
    ]
    held_out = {row["row_no"]: row for row in rows if row["ticket_id"] % 5 == 0}
    return [row for row in rows if row["ticket_id"] % 5], held_out


def test_label_classifier(spark, data_dir, usual_dir, output):
    tables = load(spark, data_dir, "tickets"), load(spark, data_dir, "label_aliases")
    store, result_df = learn.learn_labels(*tables, output)
    labels = {
        alias["canonical_label"] for alias in read_table_rows(data_dir, "label_aliases")
    }
    examples = held_out_examples(data_dir, labels)
    scored = collect_sorted(result_df)
    assert [row[:2] for row in scored] == sorted(
        (t, r["new_category_2"]) for t, r in examples.items()
    )
    assert all(
        label in labels and 0 <= probability <= 1 for *_, label, probability in scored
    )
    text_label_pairs = {
        (examples[ticket_id]["text"].lower(), label)
        for ticket_id, _, label, _ in scored
    }
    assert len(text_label_pairs) == len(dict(text_label_pairs))
    correct_count = sum(true_label == label for _, true_label, label, _ in scored)
    assert (
        sum(matches for (matches,) in collect_sorted(store.read("accuracy"), "matches"))
        == correct_count
    )
    if data_dir == usual_dir:
        assert correct_count / len(scored) >= 0.68


def test_two_level_classifier(spark, data_dir, usual_dir):
    hierarchy = sorted(
        read_table_rows(data_dir, "business_labels"), key=lambda row: -row["ordinal"]
    )
    parent_by_leaf = {row["leaf"]: row["parent"] for row in hierarchy}
    scored = collect_sorted(learning.learn_two_level_classifier(spark, data_dir))
    assert [row[0] for row in scored] == sorted(
        held_out_examples(data_dir, set(parent_by_leaf))
    )
    for _, true_parent, true_label, parent, label in scored:
        assert (true_parent, parent) == (
            parent_by_leaf[true_label],
            parent_by_leaf[label],
        )
    if data_dir == usual_dir:
        assert mean(row[1] == row[3] for row in scored) >= 0.83
        assert mean(row[2] == row[4] for row in scored) >= 0.66


def test_classifier_uses_rare_words_in_large_vocabulary(spark):
    common_words_expr = (
        "transform(sequence(1, 600), n -> concat('w', id % 100 * 600 + n))"
    )
    df = spark.range(400).selectExpr(
        "array(concat('rare', id)) AS own", common_words_expr, "if(id < 200, 'A', 'B')"
    )
    df = df.toDF("own", "common", "true_label")
    model = fit_labels(df.withColumn("words", concat("own", "common")))
    scored_df = predict_labels(model, df.withColumn("words", col("own")))
    assert scored_df.filter("predicted_label = true_label").count() >= 390


def test_held_out_tickets_do_not_leak_into_training(spark, awkward_dir, output):
    tickets_df = load(spark, awkward_dir, "tickets")
    aliases_df = load(spark, awkward_dir, "label_aliases")
    should_relabel = (col("ticket_id") % 5 == 0) & (col("new_category_2") == "Refund")
    relabelled_df = tickets_df.withColumn(
        "new_category_2", when(should_relabel, "Lost").otherwise(col("new_category_2"))
    )
    before_df, after_df = (
        learn.learn_labels(df, aliases_df, output).rows
        for df in (tickets_df, relabelled_df)
    )
    assert collect_sorted(before_df, "true_label") != collect_sorted(
        after_df, "true_label"
    )
    assert collect_sorted(before_df, "ticket_id", "predicted_label") == collect_sorted(
        after_df, "ticket_id", "predicted_label"
    )


def test_calibration_is_monotonic_and_beats_base_rate(spark, data_dir, usual_dir):
    train_rows, held_out = split(data_dir, "gt_category_2", "level_2_confidence")
    scored = collect_sorted(learning.learn_confidence_calibration(spark, data_dir))
    candidates = [
        (n, r["level_2_confidence"], r["is_match"]) for n, r in held_out.items()
    ]
    assert [row[:3] for row in scored] == sorted(
        row for row in candidates if 1 <= row[1] <= 100
    )
    curve = [
        probability for _, _, _, probability in sorted(scored, key=lambda row: row[1])
    ]
    assert curve == sorted(curve) and 0 <= curve[0] and curve[-1] <= 1
    if data_dir == usual_dir:
        base_rate = mean(
            row["is_match"]
            for row in train_rows
            if 1 <= row["level_2_confidence"] <= 100
        )
        brier_score = mean(
            (probability - is_match) ** 2 for *_, is_match, probability in scored
        )
        assert brier_score < mean(
            (base_rate - is_match) ** 2 for *_, is_match, _ in scored
        )


def test_error_risk_ranks_errors_above_matches(spark, data_dir, usual_dir):
    _, held_out = split(data_dir, "gt_category_2")
    scored = collect_sorted(learning.learn_error_risk(spark, data_dir))
    assert [row[:2] for row in scored] == sorted(
        (n, not r["is_match"]) for n, r in held_out.items()
    )
    assert all(0 <= risk <= 1 for *_, risk in scored)
    if data_dir == usual_dir:
        error_risks, match_risks = (
            [risk for _, is_error, risk in scored if is_error == flag]
            for flag in (True, False)
        )
        assert (
            mean((e > m) + (e == m) / 2 for e in error_risks for m in match_risks)
            >= 0.76
        )


def test_token_forecast_beats_mean_baseline(spark, data_dir, usual_dir):
    train_rows, held_out = split(data_dir, "text", "token_count")
    scored = collect_sorted(learning.learn_token_cost(spark, data_dir))
    assert [row[:2] for row in scored] == sorted(
        (n, r["token_count"]) for n, r in held_out.items()
    )
    assert all(0 <= forecast < 1e9 for *_, forecast in scored)
    if data_dir == usual_dir:
        mean_tokens = mean(row["token_count"] for row in train_rows)
        model_mae = mean(abs(forecast - tokens) for _, tokens, forecast in scored)
        assert model_mae <= 0.45 * mean(
            abs(mean_tokens - tokens) for _, tokens, _ in scored
        )


def test_error_topics_cluster_summaries_by_content(spark, data_dir, usual_dir):
    errors = {
        r["row_no"]: r
        for r in read_scored_predictions(data_dir)
        if not r["is_match"] and r["summary"] is not None
    }
    scored = collect_sorted(learning.discover_error_topics(spark, data_dir))
    assert [row[0] for row in scored] == sorted(errors)
    rows_by_topic = defaultdict(list)
    for row_no, topic, terms in scored:
        rows_by_topic[topic, tuple(terms)].append(errors[row_no])
    assert len(rows_by_topic) == len(dict(rows_by_topic.keys()))
    assert sum(
        len({row["summary"] for row in rows}) for rows in rows_by_topic.values()
    ) == len({row["summary"] for row in errors.values()})
    for (topic, terms), rows in rows_by_topic.items():
        assert 1 <= topic <= 20 and len(set(terms)) == len(terms) <= 5
        assert all(
            any(term in row["summary"].lower() for row in rows) for term in terms
        )

    def count_parent_labels(rows) -> Counter:
        return Counter(
            row["gt_category_1"] for row in rows if row["gt_category_1"] is not None
        )

    if data_dir == usual_dir:
        overall_counts = count_parent_labels(errors.values())
        majority_total = sum(
            max(count_parent_labels(rows).values(), default=0)
            for rows in rows_by_topic.values()
        )
        assert (
            majority_total - max(overall_counts.values())
        ) / overall_counts.total() >= 0.15


def test_training_rejects_empty_input(spark, output):
    with pytest.raises(ValueError, match="no usable rows"):
        learn.learn_token_cost(table(spark, "predictions", []), output)
