"""The model interface that jobs depend on."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import Column

from deskloom.models.prompts import LabelPrompt, SummaryPrompt

# Fields of a single call attempt, which has either an `answer` or an `error`. Timestamps are epoch seconds.
ATTEMPT_FIELDS = {
    "answer": "string",
    "error": "string",
    "model": "string",
    "created": "bigint",
    "received": "bigint",
    "prompt_tokens": "bigint",
    "completion_tokens": "bigint",
    "total_tokens": "bigint",
}
ATTEMPT_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in ATTEMPT_FIELDS.items()
)


class Model(Protocol):
    """Maps a text column to a response column. Null inputs skip the call and get no response.

    A response is an array of attempts, of which only the last can have an answer. Jobs run at most
    `max_tasks` concurrent tasks. They checkpoint after the first `rows_per_task` rows per task, then about
    every `wave_seconds`. Option lists are limited to `max_option_chars` characters. `name` is part of the
    fingerprint that determines whether saved results are still valid.

    A model may set `chooses_by_terms` if its choice depends only on the terms a text shares with each
    option. When options are reworded, only texts containing a changed term are then relabeled.
    """

    name: str
    rows_per_task: int
    wave_seconds: float
    max_tasks: int | None
    max_option_chars: int

    def summarize(self, text: Column, prompt: SummaryPrompt) -> Column:
        """Return a response containing a summary of `text`."""

    def menu(self, options: Column, system_message: Column) -> Column:
        """Prepare an option list and its system message for `choose`. Computed once per list."""

    def note(self, text: Column) -> Column:
        """Prepare a text for `choose`. Computed once per row and reused for both label levels."""

    def choose(
        self, prepared_text: Column, prepared_options: Column, prompt: LabelPrompt
    ) -> Column:
        """Return a response containing the model's choice from `prepared_options`."""


class StepModels(NamedTuple):
    """One model per step, e.g. a cheap model for summaries and a stronger one for the harder labeling step."""

    summary: Model
    level_1: Model
    level_2: Model


# Jobs accept either a single model for all steps or one model per step.
Models = Model | StepModels


def as_step_models(models: Models) -> StepModels:
    return (
        models if isinstance(models, StepModels) else StepModels(models, models, models)
    )
