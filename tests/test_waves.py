"""Tests for the data buffered and shuffled in each wave. All chats are synthetic."""

from __future__ import annotations

import re

from deskloom.models import KeywordModel
from deskloom.models.prompts import CAUSE_FIRST
from deskloom.operators.labelling import Summarizer
from deskloom.plans import waves
from deskloom.plans.classify import build_classification_steps
from deskloom.sources.store import Store
from tests.scripted_model import tickets
from tests.support import get_physical_plan, collect_sorted


def test_classification_sort_inputs_exclude_menu_columns(
    spark, taxonomy, board, capsys
):
    summarize, classify = build_classification_steps(
        taxonomy, board.model(), CAUSE_FIRST
    )
    classify(summarize(tickets(spark, "MONEY>REFUND", "VANS>LOST"))).explain(
        "formatted"
    )
    sort_inputs = re.findall(r"\) Sort\nInput.*", capsys.readouterr().out)
    assert len(sort_inputs) == 2 and not any(
        "_menu" in columns for columns in sort_inputs
    )


def test_wave_size_is_capped_and_large_waves_are_not_shuffled(
    spark, output, monkeypatch
):
    monkeypatch.setattr(waves, "BACKLOG_ROWS_PER_FILE", 3)
    monkeypatch.setattr(waves, "MAX_ROWS_PER_TASK", 15)
    chats_df = tickets(spark, *["my parcel"] * 62)
    store = Store(spark, output)
    wave_stats = []

    def save_wave(wave_df, commit):
        assert wave_df.rdd.getNumPartitions() == 2
        wave_stats.append(
            (
                commit.append("rows", wave_df).count(),
                "Exchange" in get_physical_plan(wave_df),
            )
        )

    model = KeywordModel(rows_per_task=1, wave_seconds=3600, max_tasks=2)
    waves.save_in_waves(
        chats_df, [Summarizer(model, CAUSE_FIRST.summary)], store, save_wave
    )
    assert wave_stats == [(2, True), (30, False), (30, False)]
    assert collect_sorted(store.read("rows"), "row_no") == collect_sorted(
        chats_df, "row_no"
    )
