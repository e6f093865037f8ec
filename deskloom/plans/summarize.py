"""Summarization-only jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from deskloom.functions.text import escape_quotes
from deskloom.models.base import Models
from deskloom.models.prompts import ROOT_CAUSE, SummaryPrompt
from deskloom.operators.labelling import Summarizer
from deskloom.plans.classify import REVIEWED_COLUMNS
from deskloom.plans.inputs import number_in_file_order, read_csv_table
from deskloom.plans.result import JobResult
from deskloom.plans.resumable import run_steps
from deskloom.sources.csv_files import SPLIT_COLUMN, write_csv
from deskloom.sources.store import Store, open_run
from deskloom.sources.tables import require_columns

# The columns of a summary file, in order.
SUMMARY_COLUMNS = (
    "ticket_id",
    "gt_category_1",
    "gt_department",
    "gt_category_2",
    "text",
    "summary",
    "token_count",
)


def _select_rows_with_text(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return require_columns(df, columns).select(*columns).filter(col("text").isNotNull())


def summarize_tickets(
    tickets: DataFrame,
    output: str,
    model: Models,
    prompt: SummaryPrompt = ROOT_CAUSE.summary,
    max_rows: int | None = None,
) -> JobResult:
    """Incrementally summarize tickets with non-null text into a store shared across runs.

    Each returned row has its number of `attempts` and a `status` of `ok` or `failed`. `max_rows` caps
    the cost of this run by limiting the rows processed.
    """
    store = Store(tickets.sparkSession, output)
    input_df = _select_rows_with_text(tickets, ("row_no", "ticket_id", "text"))
    summaries = run_steps(
        input_df, [Summarizer(model, prompt)], store, "summaries", max_rows=max_rows
    )
    status_columns = {
        "status": when(col("error").isNull(), "ok").otherwise("failed"),
        "attempts": col("calls"),
    }
    return JobResult(store, summaries.withColumns(status_columns))


def resummarize(
    df: DataFrame,
    output: str,
    model: Models,
    prompt: SummaryPrompt = ROOT_CAUSE.summary,
    run_stamp: str | None = None,
    escape_twice: bool = False,
) -> JobResult:
    """Regenerate the summary and token count of stored rows, also appending them to a CSV export.

    `escape_twice` doubles the quotes in the exported text, for tools that unescape a field twice.
    """
    input_df = _select_rows_with_text(df, REVIEWED_COLUMNS)
    run = open_run(df.sparkSession, output, run_stamp)
    export = partial(
        _export_summaries, doubled=("text", "summary") if escape_twice else ()
    )
    summaries = run_steps(
        input_df,
        [Summarizer(model, prompt)],
        run,
        "summaries",
        exports={"summaries_csv": export},
    )
    return JobResult(run, summaries)


def summarize_file(
    spark: SparkSession,
    path: str,
    output: str,
    model: Models,
    prompt: SummaryPrompt = ROOT_CAUSE.summary,
    offset: int = 0,
    doubled_quotes: bool = False,
    run_stamp: str | None = None,
) -> JobResult:
    """Summarize the records with non-null text in a result CSV, skipping the first `offset` of them.

    Only the ticket ID, human label and text columns are read, by name. This resumes files started by
    legacy tools: with `doubled_quotes`, every quote is doubled in both the model input and the export.
    Each returned row has a 1-based `position`, and `skipped` rows have no summary.
    """
    records = _select_rows_with_text(
        read_csv_table(spark, path, "predictions"), (*SUMMARY_COLUMNS[:5], SPLIT_COLUMN)
    )
    numbered = number_in_file_order(records, "position").withColumn(
        "skipped", col("position") <= offset
    )
    if doubled_quotes:
        numbered = numbered.withColumn("text", escape_quotes("text"))
    run = open_run(spark, output, run_stamp)
    exports = {
        "summaries_csv": partial(
            _export_summaries, doubled=("summary",) if doubled_quotes else ()
        )
    }
    input_df = numbered.filter(~col("skipped"))
    summaries = run_steps(
        input_df,
        [Summarizer(model, prompt)],
        run,
        "summaries",
        "position",
        exports=exports,
    )
    return JobResult(
        run, summaries.unionByName(numbered.filter("skipped"), allowMissingColumns=True)
    )


def _export_summaries(
    summaries: DataFrame, folder: str, doubled: tuple[str, ...]
) -> None:
    write_csv(
        summaries.select(*SUMMARY_COLUMNS).withColumns(
            {name: escape_quotes(name) for name in doubled}
        ),
        folder,
    )
