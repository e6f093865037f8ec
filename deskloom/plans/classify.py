"""Chat classification jobs. Each is resumable and skips work that has already been saved."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sha2,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
)

from deskloom.functions.answers import confidence_band
from deskloom.models.base import Models
from deskloom.models.prompts import (
    CAUSE_FIRST,
    ROOT_CAUSE,
    SCORED,
    LabelPrompt,
    Prompts,
)
from deskloom.operators.evaluation import pair_counts, pair_shares, filter_by_verdict
from deskloom.operators.joins import broadcast_if_small, latest_per_key
from deskloom.operators.labelling import Summarizer, TwoLevelLabeller
from deskloom.operators.sampling import (
    SAMPLE_SIZE,
    SEED,
    sample_stratified,
    fetch_sampled_rows,
)
from deskloom.operators.sheet import taxonomy_from_entries
from deskloom.operators.taxonomy import Taxonomy
from deskloom.operators.tickets import (
    as_ground_truth,
    eligible,
    latest_ticket_rows,
    filter_unflagged,
)
from deskloom.operators.transcripts import transcripts
from deskloom.plans.lookups import save_sheet_lookups
from deskloom.plans.parallel import run_concurrently
from deskloom.plans.result import JobResult
from deskloom.plans.resumable import require_complete, run_steps
from deskloom.plans.waves import Step
from deskloom.sources.csv_files import write_csv
from deskloom.sources.scratch import TEXT_CODEC, stage
from deskloom.sources.store import Store, open_run
from deskloom.sources.tables import CONFIDENCE_COLUMNS, require_columns

TICKET_COLUMNS = (
    "row_no",
    "ticket_id",
    "text",
    "new_category_1",
    "new_category_2",
    "new_department",
)
PREDICTED_LABEL_COLUMNS = ("level_1", "level_2", "level_2_category_2")

# Result file columns, in the order that users and downstream reports expect.
PREDICTION_COLUMNS = (
    "ticket_id",
    "gt_category_1",
    "gt_department",
    "text",
    "summary",
    "gt_category_2",
    "level_2",
    "level_2_category_2",
    "level_1",
    "token_count",
)
REVIEWED_COLUMNS = (
    "row_no",
    "ticket_id",
    "gt_category_1",
    "gt_department",
    "gt_category_2",
    "text",
)


def build_classification_steps(
    taxonomy: Taxonomy, model: Models, prompts: Prompts
) -> list[Step]:
    """Return the steps that summarize a chat and then label the summary."""
    return [
        Summarizer(model, prompts.summary),
        TwoLevelLabeller(taxonomy, model, prompts.label, prompts.leaf_label),
    ]


def classify_sample(
    tickets: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    prompts: Prompts = CAUSE_FIRST,
    sample_size: int | None = SAMPLE_SIZE,
    seed: int = SEED,
    run_stamp: str | None = None,
    source: tuple[str, datetime] | None = None,
) -> JobResult:
    """Classify a stratified sample of the eligible tickets, or all of them if `sample_size` is None.

    Writes the `sample`, the `predictions` with their call logs, the mismatched `errors`, and CSV
    exports of the last two. Results are appended after each wave. A run resumed with the same `run_stamp`
    reuses its sample. Predictions include `prompt_name` and the `source_file` and `run_at` from `source`
    (by default, the run's stamp and start time), so they can be published and merged as is.
    """
    require_columns(tickets, TICKET_COLUMNS, "tickets")
    run = open_run(tickets.sparkSession, output, run_stamp)

    def select_tickets() -> DataFrame:
        eligible_tickets = eligible(tickets, taxonomy.aliases)
        if sample_size is None:
            return as_ground_truth(eligible_tickets)
        if run.has("sample"):
            return run.read("sample")
        sampled_keys = sample_stratified(
            eligible_tickets, "new_category_2", sample_size, seed
        ).picks
        with run.commit() as commit:
            return commit.replace(
                "sample",
                as_ground_truth(fetch_sampled_rows(tickets, sampled_keys)).hint(
                    "rebalance"
                ),
            )

    input_rows, steps = run_concurrently(
        run.spark,
        select_tickets,
        lambda: build_classification_steps(taxonomy, model, prompts),
    )
    exports = {
        "predictions_csv": _export_predictions,
        "errors": _save_errors,
        "errors_csv": lambda rows, folder: _export_predictions(
            filter_by_verdict(rows, "mismatch"), folder
        ),
    }
    input_rows = input_rows.withColumns(
        {**_source_columns(run, source), "prompt_name": lit(prompts.name)}
    )
    return JobResult(
        run, run_steps(input_rows, steps, run, "predictions", exports=exports)
    )


def _source_columns(
    run: Store, source: tuple[str, datetime] | None
) -> dict[str, Column]:
    source_file, run_at = source or (
        f"{run.root.rpartition('/')[2]}.csv",
        datetime.now(UTC),
    )
    columns = {"source_file": lit(source_file), "run_at": lit(run_at)}
    if source is None and run.has("predictions"):
        for (run_at_micros,) in (
            run.read("predictions").select(unix_micros("run_at")).take(1)
        ):
            columns["run_at"] = timestamp_micros(lit(run_at_micros))
    return columns


def _save_errors(predictions: DataFrame, folder: str) -> None:
    filter_by_verdict(predictions, "mismatch").write.parquet(
        folder, compression=TEXT_CODEC
    )


def _export_predictions(predictions: DataFrame, folder: str) -> None:
    """Write predictions as a CSV result file, including confidence columns if present."""
    confidence_columns = [
        name for name in CONFIDENCE_COLUMNS if name in predictions.columns
    ]
    write_csv(predictions.select(*PREDICTION_COLUMNS, *confidence_columns), folder)


def classify_pending(
    tickets: DataFrame,
    predictions: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    prompts: Prompts = CAUSE_FIRST,
) -> JobResult:
    """Incrementally classify eligible tickets, calling the model only for new or changed chats.

    A ticket is marked `reused` if `predictions` has a label for its current text. The rest are classified
    and saved to `output`, which later runs reuse. Tickets are selected and compared by text hash, and
    the full text is fetched only for those that need classifying.
    """
    store = Store(tickets.sparkSession, output)

    def find_pending_tickets() -> tuple[DataFrame, DataFrame]:
        current_labels = stage(
            reusable_labels(eligible(tickets, taxonomy.aliases), predictions)
        )
        pending_keys = broadcast_if_small(
            current_labels.filter(~col("reused")).select("row_no")
        )
        chats = tickets.join(pending_keys, "row_no", "left_semi")
        return current_labels, chats.select(
            "ticket_id", lit(False).alias("reused"), "text"
        )

    (current_labels, input_rows), steps = run_concurrently(
        store.spark,
        find_pending_tickets,
        lambda: build_classification_steps(taxonomy, model, prompts),
    )
    new_labels = run_steps(input_rows, steps, store, "predictions", "ticket_id")
    reused_labels = (
        current_labels.filter("reused")
        .drop("row_no")
        .withColumn("error", lit(None).cast("string"))
    )
    return JobResult(
        store, reused_labels.unionByName(new_labels.select(*reused_labels.columns))
    )


def reusable_labels(tickets: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each ticket's latest `row_no`, a `reused` flag and the latest labels predicted for its exact text."""
    digest = unhex(sha2("text", 256)).alias("digest")
    join_keys = ["ticket_id", "digest"]
    order_by = ["run_at", "row_no"]
    valid_predictions = predictions.na.drop(
        subset=["ticket_id", "text", "level_2_category_2"]
    )
    reusable = latest_per_key(
        valid_predictions.select(
            "ticket_id", digest, *order_by, *PREDICTED_LABEL_COLUMNS
        ),
        join_keys,
        order_by,
    )
    return (
        latest_ticket_rows(tickets.select("ticket_id", "row_no", digest), "digest")
        .join(reusable.drop(*order_by), join_keys, "left")
        .select(
            "ticket_id",
            "row_no",
            col("level_2_category_2").isNotNull().alias("reused"),
            *PREDICTED_LABEL_COLUMNS,
        )
    )


def classify_chats(
    turns: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    prompts: Prompts = CAUSE_FIRST,
) -> JobResult:
    """Classify the chats in a message feed. Later runs reprocess only the chats that have changed."""
    store = Store(turns.sparkSession, output)
    chats = stage(
        transcripts(turns).select("ticket_id", col("transcript").alias("text"))
    )
    steps = build_classification_steps(taxonomy, model, prompts)
    return JobResult(
        store, run_steps(chats, steps, store, "labelled_chats", "ticket_id")
    )


def classify_scored(
    summaries: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    prompt: LabelPrompt = SCORED.label,
    run_stamp: str | None = None,
) -> JobResult:
    """Classify stored summaries, adding a confidence per level and a confidence `band` for the final label.

    Each model response is validated, and problems are reported in `level_1_status` and `level_2_status`.
    """
    if not prompt.scored:
        raise ValueError("confidences need a scored prompt")
    require_columns(summaries, ["row_no", "summary"], "summaries")
    run = open_run(summaries.sparkSession, output, run_stamp)
    input_columns = [
        name for name in (*REVIEWED_COLUMNS, "summary") if name in summaries.columns
    ]
    input_rows = summaries.filter(col("summary").isNotNull()).select(*input_columns)
    scored = run_steps(
        input_rows, [TwoLevelLabeller(taxonomy, model, prompt)], run, "predictions"
    )
    final_confidence = when(col("routed"), col("level_2_confidence")).otherwise(
        col("level_1_confidence")
    )
    return JobResult(run, scored.withColumn("band", confidence_band(final_confidence)))


def retest(
    reviewed: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    prompt: LabelPrompt = ROOT_CAUSE.label,
    run_stamp: str | None = None,
) -> JobResult:
    """Reclassify the stored summaries of reviewed errors, excluding rows with flagged ground truth."""
    input_columns = [*REVIEWED_COLUMNS, "summary"]
    input_rows = filter_unflagged(
        require_columns(reviewed, [*input_columns, "wrong_gt"], "reviewed errors")
    ).select(*input_columns)
    run = open_run(reviewed.sparkSession, output, run_stamp)
    steps = [TwoLevelLabeller(taxonomy, model, prompt)]
    return JobResult(
        run,
        run_steps(
            input_rows,
            steps,
            run,
            "predictions",
            exports={"predictions_csv": _export_predictions},
        ),
    )


def resummarize_and_retest(
    reviewed: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    prompts: Prompts = ROOT_CAUSE,
    run_stamp: str | None = None,
) -> JobResult:
    """Reclassify reviewed errors from both stored and regenerated summaries, and compare the results.

    Raises an error without writing the report if any row still has a failed model call.
    """
    run = open_run(reviewed.sparkSession, output, run_stamp)
    valid_rows = filter_unflagged(reviewed).na.drop(subset=["text", "gt_category_2"])
    summarizer, labeller = build_classification_steps(taxonomy, model, prompts)
    baseline = run_steps(
        valid_rows.select(*REVIEWED_COLUMNS, "summary"), [labeller], run, "from_stored"
    )
    resummarized = run_steps(
        valid_rows.select(*REVIEWED_COLUMNS), [summarizer, labeller], run, "from_fresh"
    )

    is_correct = col("gt_category_2") == col("level_2_category_2")
    correct_before = col("before")
    correct_after = col("after")
    report = (
        require_complete(baseline, run)
        .select("row_no", "gt_category_2", is_correct.alias("before"))
        .join(
            require_complete(resummarized, run).select(
                "row_no", is_correct.alias("after")
            ),
            "row_no",
        )
        .groupBy("gt_category_2")
        .agg(
            count("*").alias("row_count"),
            count_if(correct_before).alias("stored_right"),
            count_if(correct_after).alias("fresh_right"),
            count_if(correct_after & ~correct_before).alias("repaired"),
            count_if(correct_before & ~correct_after).alias("broken"),
        )
    )
    with run.commit() as commit:
        return JobResult(run, commit.replace("report", report))


def evaluate_draft(
    sheet: DataFrame,
    tickets: DataFrame,
    aliases: DataFrame,
    output: str,
    model: Models,
    prompts: Prompts = CAUSE_FIRST,
    run_stamp: str | None = None,
) -> JobResult:
    """Evaluate a draft taxonomy: build its lookups, classify all eligible tickets and report the label pairs.

    All output is isolated in the run, so the production lookups are unaffected. A run resumed with the
    same `run_stamp` skips completed stages. Raises an error without writing the report if any ticket
    still has a failed model call.
    """
    run = open_run(sheet.sparkSession, output, run_stamp)
    entries = (
        run.read("entries") if run.has("entries") else save_sheet_lookups(sheet, run)
    )
    steps = build_classification_steps(
        taxonomy_from_entries(entries, aliases), model, prompts
    )
    predictions = run_steps(
        as_ground_truth(eligible(tickets, aliases)), steps, run, "predictions"
    )
    if run.changed_at("report") > run.changed_at("predictions"):
        return JobResult(run, run.read("report"))
    report = pair_shares(pair_counts(require_complete(predictions, run), patches={}))
    with run.commit() as commit:
        return JobResult(run, commit.replace("report", report))
