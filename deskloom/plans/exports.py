"""Jobs that export stored predictions for reviewers, downstream tools and hosted models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from deskloom.models.prompts import PLAIN_LABEL, TEMPERATURE, LabelPrompt
from deskloom.operators.evaluation import filter_by_verdict
from deskloom.operators.hierarchy import enrich
from deskloom.operators.joins import repartition_if_small
from deskloom.operators.labelling import build_label_requests
from deskloom.operators.taxonomy import remap
from deskloom.plans.classify import PREDICTION_COLUMNS
from deskloom.plans.result import JobResult
from deskloom.sources.csv_files import write_csv
from deskloom.sources.store import Store, open_run


def export_errors(
    predictions: DataFrame, output: str, run_stamp: str | None = None
) -> JobResult:
    """Export all misclassified rows to CSV, with an empty `wrong_gt` column for reviewers to fill in."""
    mismatches = filter_by_verdict(predictions, "mismatch").select(
        "row_no", *PREDICTION_COLUMNS
    )
    review_sheet = mismatches.withColumn("wrong_gt", lit(None).cast("string"))
    run = open_run(predictions.sparkSession, output, run_stamp)
    with run.commit() as commit:
        write_csv(review_sheet, commit.folder("errors_csv", replace=True))
    return JobResult(run, review_sheet)


def export_enriched(
    predictions: DataFrame,
    business_labels: DataFrame,
    output: str,
    ancestors: bool = False,
) -> JobResult:
    """Export predictions with their business parent or root ancestor, overwriting the previous export."""
    enriched = enrich(predictions, business_labels, ancestors)
    store = Store(predictions.sparkSession, output)
    with store.commit() as commit:
        write_csv(enriched, commit.folder("enriched_csv", replace=True))
    return JobResult(store, enriched)


def remap_predictions(
    predictions: DataFrame,
    aliases: DataFrame,
    output: str,
    run_stamp: str | None = None,
) -> JobResult:
    """Remap predictions using the current aliases and save them as a new run-stamped version."""
    run = open_run(predictions.sparkSession, output, run_stamp)
    with run.commit() as commit:
        return JobResult(
            run, commit.replace("predictions", remap(predictions, aliases))
        )


def export_requests(
    predictions: DataFrame,
    descriptions: DataFrame,
    edges: DataFrame,
    output: str,
    prompt: LabelPrompt = PLAIN_LABEL,
    compression: str = "gzip",
    run_stamp: str | None = None,
) -> JobResult:
    """Export the labelling requests for all stored summaries as JSON Lines for batch inference.

    Every line repeats the label options, so the files are compressed unless `compression` is `none`.
    """
    summaries = repartition_if_small(predictions.select("row_no", "level_1", "summary"))
    requests = build_label_requests(summaries, descriptions, edges, prompt)
    messages = [
        struct(lit(role).alias("role"), col(role).alias("content"))
        for role in ("system", "user")
    ]
    payloads = requests.select(
        "row_no",
        "label_level",
        "request_hash",
        array(*messages).alias("messages"),
        lit(TEMPERATURE).alias("temperature"),
        lit(prompt.max_tokens).alias("max_tokens"),
    )
    run = open_run(predictions.sparkSession, output, run_stamp)
    with run.commit() as commit:
        payloads.write.json(
            commit.folder("requests_json", replace=True), compression=compression
        )
    return JobResult(run, requests)
