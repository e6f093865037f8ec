"""Tests for selecting chats to relabel after label descriptions change. All chats are synthetic."""

from __future__ import annotations

from deskloom.models import KeywordModel
from deskloom.operators.rewording import contains_changed_term, term_hashes
from deskloom.plans.refine import refine_descriptions
from tests.scripted_model import reviewed, tickets
from tests.support import table, collect_sorted


def test_trial_relabels_only_affected_chats_and_matches_full_recompute(
    spark, taxonomy, output
):
    inputs = (
        tickets(spark, *["refund", "reimburse", "hm"] * 20),
        reviewed(spark),
        taxonomy,
    )
    (incremental_store, actual_df), (full_store, expected_df) = (
        refine_descriptions(*inputs, output, model)
        for model in (KeywordModel(), KeywordModel(chooses_by_terms=False))
    )
    assert [
        incremental_store.read(f"predictions_{trial}").count() for trial in range(3)
    ] == [60, 20, 0]
    assert [full_store.read(f"predictions_{trial}").count() for trial in range(3)] == [
        60,
        60,
        60,
    ]
    assert collect_sorted(incremental_store.read("history")) == collect_sorted(
        full_store.read("history")
    ) and collect_sorted(actual_df) == collect_sorted(expected_df)


def test_changed_terms_cover_additions_removals_and_renamed_or_moved_options(spark):
    before = [(1, 1, "A", "stays leaves"), (2, 1, "B", "renamed"), (3, 2, "C", "moved")]
    after = [(1, 1, "A", "Comes, stays"), (2, 1, "D", "renamed"), (4, 2, "C", "moved")]
    chats_df = tickets(
        spark, "stays", "leaves", "COMES", "renamed", "moved", ""
    ).withColumn("held", term_hashes("text"))
    needs_relabelling = contains_changed_term(
        "held", *(table(spark, "label_descriptions", rows) for rows in (before, after))
    )
    assert collect_sorted(chats_df.filter(needs_relabelling), "text") == [
        ("COMES",),
        ("leaves",),
        ("moved",),
        ("renamed",),
    ]
