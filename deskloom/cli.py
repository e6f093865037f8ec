"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deskloom import queries
from deskloom.functions.labels import LABEL_PATCHES
from deskloom.models import (
    PRESETS,
    HostedModel,
    KeywordModel,
    LabelPrompt,
    Model,
    OutlineModel,
    Prompts,
    StepModels,
    SummaryPrompt,
)
from deskloom.operators.evaluation import TOP_PAIRS
from deskloom.operators.ordering import skip_rows
from deskloom.operators.sampling import SAMPLE_SIZE, SEED
from deskloom.operators.taxonomy import Taxonomy
from deskloom.plans import (
    backtest,
    classify,
    corrections,
    estimates,
    evaluate,
    exports,
    ingest,
    inputs,
    learn,
    lookups,
    publish,
    refine,
    summarize,
)
from deskloom.plans.result import JobResult
from deskloom.plans.resumable import FailedCallsError, require_complete
from deskloom.session import get_session
from deskloom.sources.evolution import SchemaConflictError
from deskloom.sources.folders import read_folder
from deskloom.sources.lookup_files import FILE_NAMES
from deskloom.sources.run_archive import RunArchive
from deskloom.sources.store import Store
from deskloom.sources.tables import MissingColumnError
from deskloom.streaming import accuracy, chats, usage
from deskloom.streaming.classify import classify_stream, unlabelled
from deskloom.streaming.feeds import read_feed
from deskloom.streaming.result_folder import track_result_folder


def count_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Analyses that only need stored predictions as input.
PREDICTION_STUDIES = {
    "calibration": learn.learn_calibration,
    "error-risk": learn.learn_error_risk,
    "token-cost": learn.learn_token_cost,
    "error-topics": learn.discover_error_topics,
    "consensus": estimates.find_consensus,
    "coverage": estimates.track_label_coverage,
}

# Reusable groups of related command options.
OPTIONS: dict[str, dict[str, dict]] = {
    "lookups": {
        "--lookups": {
            "required": True,
            "help": "folder of the lookups, as Parquet tables or JSON",
        },
        "--lookup-names": {
            "nargs": 3,
            "default": list(FILE_NAMES.values()),
            "metavar": "FILE",
        },
        "--aliases": {
            "help": "the aliases, if they are not in the folder of the lookups"
        },
    },
    "aliases": {
        "--aliases": {"required": True, "help": "alias table or JSON dictionary"}
    },
    "model": {
        "--model": {
            "default": "keyword",
            "help": "keyword, outline, or with --client its model",
        },
        "--step-models": {
            "nargs": 3,
            "metavar": ("SUMMARY", "PARENT", "LEAF"),
            "help": "a model for each step",
        },
        "--client": {
            "metavar": "MODULE:FUNCTION",
            "help": "makes the client of a hosted model",
        },
        "--max-in-flight": {"type": int, "default": HostedModel.max_in_flight},
    },
    "prompts": {
        "--prompts": {"choices": list(PRESETS), "help": "a matched set of prompts"},
        "--summary-prompt": {
            "type": Path,
            "help": "text file with your own summary prompt",
        },
        "--label-prompt": {
            "type": Path,
            "help": "text file with your own label prompt",
        },
        "--leaf-prompt": {
            "type": Path,
            "help": "text file with another prompt for the second choice",
        },
    },
    "run": {"--run-stamp": {"help": "go on with this earlier run"}},
    "sample": {
        "--sample-size": {
            "type": count_or_all,
            "default": SAMPLE_SIZE,
            "help": "a number, or all",
        },
        "--seed": {"type": int, "default": SEED},
    },
    "pairs": {
        "--pairs": {
            "type": count_or_all,
            "default": TOP_PAIRS,
            "help": "a number, or all",
        }
    },
    "patches": {
        "--patches": {
            "type": json.loads,
            "default": LABEL_PATCHES,
            "help": 'JSON: {"label": "read as"}',
        }
    },
    "source": {
        "--source-file": {"required": True, "help": "the name of the run"},
        "--run-at": {
            "type": utc_time,
            "required": True,
            "help": "its start; name and start continue a run",
        },
    },
    "archive": {
        "--lookup-files": {"required": True, "help": "table of archived JSON lookups"}
    },
    "releases": {
        "--releases": {
            "required": True,
            "help": "folder with a subfolder of JSON lookups per release",
        }
    },
    "budget": {"--max-rows": {"type": int, "help": "stop after so many new rows"}},
    "skip": {
        "--skip": {
            "type": int,
            "default": 0,
            "help": "leave out the first rows with a text",
        }
    },
    "quotes": {
        "--escape-twice": {
            "action": "store_true",
            "help": "double the quotes of exported texts",
        }
    },
    "fill": {
        "--fill-first": {
            "action": "store_true",
            "help": "count parents on rows of their own",
        }
    },
    "hierarchy": {
        "--hierarchy": {
            "required": True,
            "help": "business labels, as a table or JSON tree",
        },
        "--ancestors": {"action": "store_true", "help": "use the top of three levels"},
    },
    "predictions": {
        "--predictions": {"required": True, "help": "saved predictions to reuse"}
    },
    "reviewed": {
        "--reviewed": {"required": True, "help": "reviewed errors with their flags"}
    },
    "sheet": {"--sheet": {"required": True, "help": "the draft taxonomy sheet"}},
    "corrections": {
        "--tickets": {"required": True, "help": "folder where ticket rows arrive"}
    },
    "stream": {
        "--every": {
            "help": "keep running, such as every '1 minute'; else catch up and stop"
        }
    },
    "study": {"subject": {"choices": list(PREDICTION_STUDIES)}},
    "query": {"name": {"help": "a function of deskloom.queries"}},
}


@dataclass
class Invocation:
    """Context for one command invocation. Inputs are loaded lazily."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, name: str, path: str | None = None) -> DataFrame:
        return inputs.read_input(self.spark, path or self.args.input, name)

    def feed(self, name: str, path: str | None = None) -> DataFrame:
        return read_feed(self.spark, path or self.args.input, name)

    def prompts(self, default_preset: str) -> Prompts:
        preset = PRESETS[self.args.prompts or default_preset]
        summary_path = self.args.summary_prompt
        label_path = self.args.label_prompt
        leaf_path = self.args.leaf_prompt
        return Prompts(
            preset.name,
            (
                SummaryPrompt(summary_path.read_text("utf-8"))
                if summary_path
                else preset.summary
            ),
            (
                LabelPrompt(label_path.read_text("utf-8"), preset.label.scored)
                if label_path
                else preset.label
            ),
            (
                LabelPrompt(leaf_path.read_text("utf-8"), preset.label.scored)
                if leaf_path
                else None
            ),
        )

    @property
    def output(self) -> str:
        return self.args.output

    @property
    def stamp(self) -> str | None:
        return self.args.run_stamp

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.output)

    @cached_property
    def files(self) -> DataFrame:
        return read_folder(self.spark, self.args.input)

    @cached_property
    def aliases(self) -> DataFrame:
        return inputs.read_aliases(self.spark, self.args.aliases)

    @cached_property
    def hierarchy(self) -> DataFrame:
        return inputs.read_business_labels(
            self.spark, self.args.hierarchy, self.args.ancestors
        )

    @cached_property
    def taxonomy(self) -> Taxonomy:
        file_names = dict(zip(FILE_NAMES, self.args.lookup_names))
        return inputs.read_taxonomy(
            self.spark, self.args.lookups, self.args.aliases, file_names
        )

    @cached_property
    def model(self) -> StepModels:
        return StepModels(*map(self._model_named, model_names(self.args)))

    def _model_named(self, name: str) -> Model:
        args = self.args
        if args.client:
            return HostedModel(
                pkgutil.resolve_name(args.client), name, args.max_in_flight
            )
        if name == "outline" and "lookups" in args:
            return OutlineModel.for_descriptions(self.taxonomy.descriptions)
        return STUB_MODELS[name]()


def model_names(args: argparse.Namespace) -> list[str]:
    return args.step_models or [args.model] * len(StepModels._fields)


STUB_MODELS = {"keyword": KeywordModel, "outline": OutlineModel}
Command = Callable[[Invocation], JobResult | None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *option_groups: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, option_groups
        return handler

    return register


@command("build-taxonomy", "fill")
def _build_taxonomy(job: Invocation) -> JobResult:
    """Convert the taxonomy sheet into three JSON lookups."""
    return lookups.build_taxonomy(
        job.table("taxonomy_sheet"), job.output, job.args.fill_first
    )


@command("import-lookups")
def _import_lookups(job: Invocation) -> JobResult:
    """Parse a table of archived JSON lookups into one table of entries."""
    return lookups.import_lookup_files(job.table("lookup_files"), job.output)


@command("import-tickets")
def _import_tickets(job: Invocation) -> JobResult:
    """Load the help desk's CSV export into a typed table."""
    return ingest.import_tickets(job.spark, job.args.input, job.output)


@command("upsert-tickets")
def _upsert_tickets(job: Invocation) -> JobResult:
    """Upsert a batch of exported rows into the current tickets table."""
    batch_df = inputs.read_input(
        job.spark, job.args.input, "tickets", numbered_as=ingest.PLACE_IN_BATCH
    )
    return ingest.upsert_tickets(batch_df, job.output)


@command("scan-folder")
def _scan_folder(job: Invocation) -> JobResult:
    """Load all CSV files in a folder into one table of raw records."""
    return ingest.scan_folder(job.spark, job.args.input, job.output)


@command("screen", "aliases")
def _screen(job: Invocation) -> JobResult:
    """Split tickets into eligible and quarantined rows."""
    return ingest.validate_tickets(job.table("tickets"), job.aliases, job.output)


@command("classify", "lookups", "model", "prompts", "sample", "run")
def _classify(job: Invocation) -> JobResult:
    """Sample and summarize tickets, then assign parent and leaf labels."""
    settings = (
        job.model,
        job.prompts("cause_first"),
        job.args.sample_size,
        job.args.seed,
        job.stamp,
    )
    return classify.classify_sample(
        job.table("tickets"), job.taxonomy, job.output, *settings
    )


@command("append-corrections", "lookups", "model", "prompts")
def _append_corrections(job: Invocation) -> JobResult:
    """Update a run from a corrected export using append-only writes."""
    settings = job.model, job.prompts("cause_first")
    store, entries_df = corrections.append_corrections(
        job.table("tickets"), job.taxonomy, job.output, *settings
    )
    return JobResult(store, entries_df.filter("is_last"))


@command("backtest-releases", "releases", "model", "prompts", "run")
def _backtest_releases(job: Invocation) -> JobResult:
    """Label a ticket CSV with each archived lookup release and compare accuracy."""
    settings = job.model, job.prompts("cause_first"), job.stamp
    return backtest.backtest_releases(
        job.spark, job.args.input, job.args.releases, job.output, *settings
    )


@command("classify-and-publish", "lookups", "model", "prompts", "source")
def _classify_and_publish(job: Invocation) -> JobResult:
    """Label all eligible tickets, archive the run and update each ticket's current label."""
    settings = (
        job.model,
        job.args.source_file,
        job.args.run_at,
        job.prompts("cause_first"),
    )
    return publish.classify_and_publish(
        job.table("tickets"), job.taxonomy, job.output, *settings
    )


@command("classify-pending", "predictions", "lookups", "model", "prompts")
def _classify_pending(job: Invocation) -> JobResult:
    """Label eligible tickets that have no prediction for their current text."""
    tables = (
        job.table("tickets"),
        job.table("predictions", job.args.predictions),
        job.taxonomy,
    )
    return classify.classify_pending(
        *tables, job.output, job.model, job.prompts("cause_first")
    )


@command("classify-chats", "lookups", "model", "prompts")
def _classify_chats(job: Invocation) -> JobResult:
    """Assemble chats from individual messages and label them."""
    settings = job.model, job.prompts("cause_first")
    return classify.classify_chats(
        job.table("chat_turns"), job.taxonomy, job.output, *settings
    )


@command("classify-scored", "lookups", "model", "prompts", "run")
def _classify_scored(job: Invocation) -> JobResult:
    """Label stored summaries with a confidence score for each prediction."""
    settings = job.model, job.prompts("scored").label, job.stamp
    return classify.classify_scored(
        job.table("predictions"), job.taxonomy, job.output, *settings
    )


@command("summarize", "model", "prompts", "budget")
def _summarize(job: Invocation) -> JobResult:
    """Summarize tickets that are not already in the output."""
    settings = job.model, job.prompts("root_cause").summary, job.args.max_rows
    return summarize.summarize_tickets(job.table("tickets"), job.output, *settings)


@command("resummarize", "model", "prompts", "skip", "quotes", "run")
def _resummarize(job: Invocation) -> JobResult:
    """Regenerate summaries for stored error rows."""
    errors_df = job.table("reviewed_errors")
    if job.args.skip:
        errors_df = skip_rows(
            errors_df.na.drop(subset="text"), job.args.skip, ["row_no"]
        )
    settings = (
        job.model,
        job.prompts("root_cause").summary,
        job.stamp,
        job.args.escape_twice,
    )
    return summarize.resummarize(errors_df, job.output, *settings)


@command("summarize-file", "model", "prompts", "skip", "quotes", "run")
def _summarize_file(job: Invocation) -> JobResult:
    """Summarize a result CSV from a record offset, using the legacy summary file format."""
    settings = (
        job.model,
        job.prompts("root_cause").summary,
        job.args.skip,
        job.args.escape_twice,
        job.stamp,
    )
    return summarize.summarize_file(job.spark, job.args.input, job.output, *settings)


@command("retest", "lookups", "model", "prompts", "run")
def _retest(job: Invocation) -> JobResult:
    """Reclassify the stored summaries of reviewed errors."""
    settings = job.model, job.prompts("root_cause").label, job.stamp
    return classify.retest(
        job.table("reviewed_errors"), job.taxonomy, job.output, *settings
    )


@command("resummarize-and-retest", "lookups", "model", "prompts", "run")
def _resummarize_and_retest(job: Invocation) -> JobResult:
    """Reclassify reviewed errors with new summaries and count fixes and regressions."""
    settings = job.output, job.model, job.prompts("root_cause"), job.stamp
    return classify.resummarize_and_retest(
        job.table("reviewed_errors"), job.taxonomy, *settings
    )


@command("evaluate-draft", "sheet", "aliases", "model", "prompts", "run")
def _evaluate_draft(job: Invocation) -> JobResult:
    """Label all eligible tickets with a draft taxonomy and report the label pairs."""
    tables = (
        job.table("taxonomy_sheet", job.args.sheet),
        job.table("tickets"),
        job.aliases,
    )
    settings = job.model, job.prompts("cause_first"), job.stamp
    return classify.evaluate_draft(*tables, job.output, *settings)


@command("refine", "reviewed", "lookups", "model", "prompts", "run")
def _refine(job: Invocation) -> JobResult:
    """Refine label descriptions until accuracy on held-out tickets stops improving."""
    tables = (
        job.table("tickets"),
        job.table("reviewed_errors", job.args.reviewed),
        job.taxonomy,
    )
    settings = job.output, job.model, job.prompts("cause_first")
    return refine.refine_descriptions(*tables, *settings, run_stamp=job.stamp)


@command("validate", "run")
def _validate(job: Invocation) -> JobResult:
    """Validate every file in a result folder."""
    return evaluate.validate_files(job.files, job.output, job.stamp)


@command("combine", "patches", "run")
def _combine(job: Invocation) -> JobResult:
    """Union the files in a result folder into one fully quoted CSV export."""
    return evaluate.combine_files(job.files, job.output, job.stamp, job.args.patches)


@command("evaluate-file", "patches", "run")
def _evaluate_file(job: Invocation) -> JobResult:
    """Evaluate one result file, or each file in a predictions table."""
    return evaluate.evaluate_files(
        job.table("predictions"), job.output, job.stamp, job.args.patches
    )


@command("evaluate-folder", "patches", "run")
def _evaluate_folder(job: Invocation) -> JobResult:
    """Evaluate all result files in a folder together and combine their rows."""
    return evaluate.evaluate_folder(job.files, job.output, job.stamp, job.args.patches)


@command("drill-down", "pairs", "patches", "run")
def _drill_down(job: Invocation) -> JobResult:
    """Write review sheets for the most frequent misclassifications in a predictions table."""
    return evaluate.drill_down(
        job.table("predictions"),
        job.output,
        job.args.pairs,
        job.stamp,
        job.args.patches,
    )


@command("drill-down-folder", "pairs", "patches", "run")
def _drill_down_folder(job: Invocation) -> JobResult:
    """Write review sheets for the most frequent misclassifications in a result folder."""
    return evaluate.drill_down_folder(
        job.files, job.output, job.args.pairs, job.stamp, job.args.patches
    )


@command("export-errors", "run")
def _export_errors(job: Invocation) -> JobResult:
    """Export all incorrect predictions to a sheet for manual review."""
    return exports.export_errors(job.table("predictions"), job.output, job.stamp)


@command("enrich", "hierarchy")
def _enrich(job: Invocation) -> JobResult:
    """Add the business parent of each predicted label, and a match flag."""
    return exports.export_enriched(
        job.table("predictions"), job.hierarchy, job.output, job.args.ancestors
    )


@command("remap", "aliases", "run")
def _remap(job: Invocation) -> JobResult:
    """Apply new aliases to stored model answers."""
    return exports.remap_predictions(
        job.table("predictions"), job.aliases, job.output, job.stamp
    )


@command("score-aliases", "archive", "patches")
def _score_aliases(job: Invocation) -> JobResult:
    """Score stored model answers with each archived alias release."""
    tables = job.table("predictions"), job.table("lookup_files", job.args.lookup_files)
    return lookups.score_alias_releases(*tables, job.output, job.args.patches)


@command("export-requests", "lookups", "prompts", "run")
def _export_requests(job: Invocation) -> JobResult:
    """Write labelling requests for stored summaries as JSON Lines."""
    tables = job.table("predictions"), job.taxonomy.descriptions, job.taxonomy.edges
    prompt = job.prompts("cause_first").label
    return exports.export_requests(*tables, job.output, prompt, run_stamp=job.stamp)


@command("publish")
def _publish(job: Invocation) -> None:
    """Add or replace runs in the prediction archive."""
    archive = RunArchive(job.spark, job.output)
    archive.publish(job.table("predictions"))
    print(f"runs\t{archive.folder}")


@command("merge-predictions")
def _merge_predictions(job: Invocation) -> JobResult:
    """Upsert predictions, keeping the latest one for each ticket."""
    return ingest.merge_predictions(job.table("predictions"), job.output)


@command("learn-labels", "aliases")
def _learn_labels(job: Invocation) -> JobResult:
    """Train a classifier on human-labelled tickets."""
    return learn.learn_labels(job.table("tickets"), job.aliases, job.output)


@command("learn-two-levels", "hierarchy")
def _learn_two_levels(job: Invocation) -> JobResult:
    """Train a hierarchical classifier that predicts a business parent, then one of its labels."""
    return learn.learn_two_levels(job.table("tickets"), job.hierarchy, job.output)


@command("study", "study")
def _study(job: Invocation) -> JobResult:
    """Analyze stored predictions and save the fitted model or summary."""
    return PREDICTION_STUDIES[job.args.subject](job.table("predictions"), job.output)


@command("stream-classify", "lookups", "model", "prompts", "stream")
def _stream_classify(job: Invocation) -> JobResult | None:
    """Label eligible tickets as their files arrive."""
    settings = job.store, job.model, job.prompts("cause_first"), job.args.every
    classify_stream(job.feed("tickets"), job.taxonomy, *settings).awaitTermination()
    unlabelled_df = unlabelled(job.store)
    return None if unlabelled_df is None else JobResult(job.store, unlabelled_df)


@command("stream-confusions", "patches", "stream")
def _stream_confusions(job: Invocation) -> None:
    """Update the label-pair report as predictions arrive."""
    predictions_df = job.feed("predictions")
    accuracy.track_confusions(
        predictions_df, job.store, job.args.every, patches=job.args.patches
    ).awaitTermination()


@command("stream-folder", "patches", "stream")
def _stream_folder(job: Invocation) -> None:
    """Update the label-pair report as raw result CSV files arrive in a folder."""
    track_result_folder(
        job.args.input, job.store, job.args.every, job.args.patches
    ).awaitTermination()


@command("stream-scores", "corrections", "stream")
def _stream_scores(job: Invocation) -> None:
    """Update each run's accuracy as predictions and label corrections arrive."""
    feeds = job.feed("predictions"), job.feed("tickets", job.args.tickets)
    accuracy.track_corrected_scores(
        *feeds, job.store, job.args.every
    ).awaitTermination()


@command("stream-usage", "stream")
def _stream_usage(job: Invocation) -> None:
    """Track call, failure and token counts in five-minute windows."""
    calls_df = job.feed("model_calls")
    usage.track_usage_windows(
        calls_df, job.store, every=job.args.every
    ).awaitTermination()


@command("stream-ticket-usage", "stream")
def _stream_ticket_usage(job: Invocation) -> None:
    """Track elapsed time and token usage per ticket."""
    usage.track_ticket_usage(
        job.feed("model_calls"), job.store, job.args.every
    ).awaitTermination()


@command("stream-sessions", "stream")
def _stream_sessions(job: Invocation) -> None:
    """Update chat sessions and their transcripts as messages arrive."""
    chats.track_sessions(
        job.feed("chat_turns"), job.store, every=job.args.every
    ).awaitTermination()


@command("query", "query")
def _query(job: Invocation) -> None:
    """Run a predefined query over a folder of tables and save the result as Parquet."""
    result_df = discover_queries()[job.args.name](job.spark, job.args.input)
    with job.store.commit() as commit:
        commit.replace(job.args.name, result_df)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `deskloom.queries` that take `(spark, data_dir)`, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    )
    return {
        name: query_fn
        for module in map(import_module, module_names)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(query_fn).parameters) == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "deskloom", description="Label support chats, and measure how well."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=True, help="file or folder to read")
        subparser.add_argument(
            "--output", required=True, help="folder to add the results to"
        )
        for group in option_groups:
            for flag, kwargs in OPTIONS[group].items():
                subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the location of each output dataset."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "model" in args and any(
        bool(args.client) == (name in STUB_MODELS) for name in model_names(args)
    ):
        parser.error("a hosted model needs both --client and --model")
    if "name" in args and args.name not in discover_queries():
        parser.error(f"the queries are: {', '.join(sorted(discover_queries()))}")
    job = Invocation(SparkSession.getActiveSession() or get_session(), args)
    try:
        result = COMMANDS[args.command][0](job)
        store = result.store if result else job.store
        for dataset in store.datasets():
            print(dataset, *store.folders(dataset), sep="\t")
        if result and "model" in args and "error" in result.rows.columns:
            require_complete(result.rows, store)
    except (MissingColumnError, SchemaConflictError, FailedCallsError) as error:
        parser.exit(1, f"deskloom: {error}\n")
