"""End-to-end pipeline: label tickets, archive the run, and upsert each ticket's current label.

<output>/labels/<run>/   a run with its predictions, errors and CSV exports
<output>/archive/        all published runs
<output>/current/        the latest valid prediction for each ticket
"""

from __future__ import annotations

import re
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct, when

from deskloom.functions.labels import patch_label
from deskloom.models.base import Models
from deskloom.models.prompts import CAUSE_FIRST, Prompts
from deskloom.operators.evaluation import with_match_flag
from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.taxonomy import Taxonomy
from deskloom.plans.classify import classify_sample
from deskloom.plans.ingest import merge_predictions
from deskloom.plans.parallel import run_concurrently
from deskloom.plans.result import JobResult
from deskloom.plans.resumable import require_complete
from deskloom.sources.run_archive import RunArchive
from deskloom.sources.store import STAMP_FORMAT


def publish_predictions(
    predictions: DataFrame, output: str, run_id: str | None = None
) -> JobResult:
    """Idempotently archive `predictions` and upsert them into the current labels.

    With a `run_id`, they are published as one run with that ID, which takes precedence over existing
    results with the same `run_at`.
    """
    archive = RunArchive(predictions.sparkSession, f"{output}/archive")
    _, merge_result = run_concurrently(
        predictions.sparkSession,
        lambda: archive.publish(predictions, run_id),
        lambda: merge_predictions(
            predictions, f"{output}/current", wins_ties=run_id is not None
        ),
    )
    return merge_result


def classify_and_publish(
    tickets: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    source_file: str,
    run_at: datetime,
    prompts: Prompts = CAUSE_FIRST,
) -> JobResult:
    """Label all eligible tickets in a run identified by `source_file` and `run_at`, and publish it when complete.

    If failed calls leave any row unlabelled, the job raises without publishing; rerun with the same
    `source_file` and `run_at` to resume. Returns each ticket's current prediction, its
    `previous_prediction` (the latest excluding this run) and its archived row count, `stored_rows`.
    """
    run_id = f"{run_at.astimezone(UTC).strftime(STAMP_FORMAT)}_{re.sub('[^0-9A-Za-z.-]', '_', source_file)}"
    run, predictions = classify_sample(
        tickets,
        taxonomy,
        f"{output}/labels",
        model,
        prompts,
        None,
        run_stamp=run_id,
        source=(source_file, run_at),
    )
    current_store, latest = publish_predictions(
        require_complete(predictions, run), output, run_id
    )

    label = patch_label("level_2_category_2")
    recency_key = when(
        (col("run_id") != run_id) & label.isNotNull(), struct("run_at", "row_no")
    )
    history = (
        RunArchive(run.spark, f"{output}/archive")
        .read()
        .groupBy("ticket_id")
        .agg(
            max_by(label, recency_key).alias("previous_prediction"),
            count("*").alias("stored_rows"),
        )
    )
    return JobResult(
        current_store,
        with_match_flag(latest).join(broadcast_if_small(history), "ticket_id"),
    )
