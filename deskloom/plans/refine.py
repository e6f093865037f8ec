"""Automatic refinement of label descriptions based on the model's misclassifications."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from deskloom.functions.labels import labels_match
from deskloom.models.base import Models, as_step_models
from deskloom.models.prompts import CAUSE_FIRST, Prompts
from deskloom.operators.evaluation import LABEL_COLUMNS
from deskloom.operators.labelling import Summarizer, TwoLevelLabeller
from deskloom.operators.rewording import (
    TermReworder,
    contains_changed_term,
    term_hashes,
)
from deskloom.operators.sampling import SEED
from deskloom.operators.taxonomy import Taxonomy
from deskloom.operators.tickets import eligible, latest_ticket_rows, review_verdicts
from deskloom.plans.result import JobResult
from deskloom.plans.resumable import require_complete, run_steps
from deskloom.sources.scratch import stage
from deskloom.sources.store import open_run

# Takes a taxonomy and the predictions made with it, and returns a new `label_descriptions` table.
Reworder = Callable[[Taxonomy, DataFrame], DataFrame]

_CALL_METADATA_COLUMNS = ("call_log", "request_hash", "row_hash")


def refine_descriptions(
    tickets: DataFrame,
    reviewed: DataFrame,
    taxonomy: Taxonomy,
    output: str,
    model: Models,
    prompts: Prompts = CAUSE_FIRST,
    reword: Reworder | None = None,
    held_out_percent: int = 15,
    seed: int = SEED,
    run_stamp: str | None = None,
) -> JobResult:
    """Iteratively classify tickets and reword the descriptions of the most frequently confused labels.

    Tickets with a flagged human label are excluded, and two holdout splits are never used for rewording.
    A trial is accepted if it improves `validation` accuracy; the loop stops at the first that does not.
    The `test` split is used only for the reported accuracies. Chats are summarized once. Failed calls
    raise an error, because all trials must be scored on the same rows.

    Every trial is scored on all rows. A model with `chooses_by_terms` can only change its prediction if
    the summary contains a term that the rewording changed, so only those rows are reclassified.

    The run stores the calls of every trial, the trial `history`, and the best `descriptions`, which are
    returned alongside the originals.
    """
    spark = tickets.sparkSession
    run = open_run(spark, output, run_stamp)
    bucket = pmod(xxhash64("ticket_id", lit(seed)), lit(100))
    split = when(bucket < held_out_percent, "validation").when(
        bucket < 2 * held_out_percent, "test"
    )
    examples = stage(
        latest_ticket_rows(
            eligible(tickets, taxonomy.aliases), "text", "new_category_2"
        )
        .join(review_verdicts(reviewed).filter("flagged"), "ticket_id", "left_anti")
        .select(
            "row_no",
            "text",
            col("new_category_2").alias("gt_category_2"),
            split.alias("held_out"),
        )
    )
    summarized = require_complete(
        run_steps(examples, [Summarizer(model, prompts.summary)], run, "summaries"), run
    )
    summaries = summarized.select("row_no", "gt_category_2", "held_out", "summary")
    reword = reword or TermReworder(summaries.filter(isnull("held_out")))
    is_term_based = all(
        getattr(classifier, "chooses_by_terms", False)
        for classifier in as_step_models(model)[1:]
    )

    def run_trial(
        trial: int,
        candidate: Taxonomy,
        df: DataFrame,
        unaffected: DataFrame | None = None,
    ) -> DataFrame:
        steps = [TwoLevelLabeller(candidate, model, prompts.label, prompts.leaf_label)]
        labelled = require_complete(
            run_steps(
                df.select(*summaries.columns), steps, run, f"predictions_{trial}"
            ),
            run,
        )
        if not is_term_based:
            return labelled
        labelled = labelled.drop(*_CALL_METADATA_COLUMNS).withColumn(
            "_terms", term_hashes("summary")
        )
        return stage(
            labelled if unaffected is None else labelled.unionByName(unaffected)
        )

    best = taxonomy
    predictions = run_trial(0, taxonomy, summaries)
    history = [(0, *_holdout_accuracies(predictions), True)]
    for trial in count(1):
        dataset = f"descriptions_{trial}"
        if not run.has(dataset):
            with run.commit() as commit:
                commit.replace(
                    dataset,
                    reword(best, predictions.filter(isnull("held_out")).drop("_terms")),
                )
        candidate = Taxonomy(run.read(dataset), taxonomy.edges, taxonomy.aliases)
        if is_term_based:
            is_affected = contains_changed_term(
                "_terms", best.descriptions, candidate.descriptions
            )
            labelled = run_trial(
                trial,
                candidate,
                predictions.filter(is_affected),
                predictions.filter(~is_affected),
            )
        else:
            labelled = run_trial(trial, candidate, summaries)
        validation_accuracy, test_accuracy = _holdout_accuracies(labelled)
        improved = validation_accuracy > history[-1][1]
        history.append((trial, validation_accuracy, test_accuracy, improved))
        if not improved:
            break
        best, predictions = candidate, labelled

    original = taxonomy.descriptions.select(
        "ordinal", col("description").alias("old_description")
    )
    result = best.descriptions.join(original, "ordinal").withColumns(
        {
            "reworded": col("description") != col("old_description"),
            "kept_trials": lit(len(history) - 2),
            "accuracy_before": lit(history[0][2]),
            "accuracy_after": lit(history[-2][2]),
        }
    )
    trials = inline(array(*(struct(*map(lit, entry)) for entry in history)))
    with run.commit() as commit:
        commit.replace(
            "history",
            spark.range(1).select(trials).toDF("trial", "validation", "test", "kept"),
        )
        return JobResult(run, commit.replace("descriptions", result))


def _holdout_accuracies(labelled: DataFrame) -> tuple[float, float]:
    """Return the validation and test accuracy, using 0 for an empty split."""
    scores = dict(
        labelled.groupBy("held_out")
        .agg(avg(labels_match(*LABEL_COLUMNS).cast("int")))
        .collect()
    )
    return scores.get("validation", 0.0), scores.get("test", 0.0)
