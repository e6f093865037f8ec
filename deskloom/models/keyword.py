"""A free, deterministic mock language model built from column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    expr,
    floor,
    length,
    lit,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from deskloom.functions.answers import MAX_CONFIDENCE, MIN_CONFIDENCE
from deskloom.functions.expressions import let
from deskloom.functions.term_index import (
    hit_count,
    best_match_index,
    lookup_term_hits,
    build_term_index,
)
from deskloom.functions.text import terms
from deskloom.models.base import ATTEMPT_FIELDS
from deskloom.models.prompts import LabelPrompt, SummaryPrompt

NO_CHOICE = "UNKNOWN"
CHARS_PER_TOKEN = 4


@dataclass(frozen=True)
class KeywordModel:
    """Summarizes a chat as its distinct terms and selects the option with the highest term overlap.

    Useful for testing a job end to end and checking how well label descriptions match customer
    vocabulary. Its results do not predict the performance of a real language model.
    """

    name: str = "keyword"
    rows_per_task: int = 5_000
    wave_seconds: float = 60.0
    max_tasks: int | None = None
    max_option_chars: int = 10_000_000
    chooses_by_terms: bool = True

    def summarize(self, text: Column, prompt: SummaryPrompt) -> Column:
        summary = array_join(F.slice(terms(text), 1, prompt.max_tokens), " ")
        return self._reply(length(text), summary)

    def menu(self, options: Column, system_prompt: Column) -> Column:
        return struct(
            options["label_name"].alias("labels"),
            build_term_index(options["description"]).alias("index"),
            length(system_prompt).alias("chars"),
        )

    def note(self, text: Column) -> Column:
        return struct(terms(text).alias("terms"), length(text).alias("chars"))

    def choose(
        self, encoded_text: Column, encoded_options: Column, prompt: LabelPrompt
    ) -> Column:
        """Select the option with the most term matches, breaking ties by option order.

        Confidence is the selected option's share of all term matches.
        """

        def format_answer(hits: Column, best_index: Column) -> Column:
            label = coalesce(encoded_options["labels"][best_index], lit(NO_CHOICE))
            if not prompt.scored:
                return label
            share = try_divide(hit_count(hits, best_index) * MAX_CONFIDENCE, size(hits))
            confidence = coalesce(ceil(share), lit(MIN_CONFIDENCE))
            return to_json(
                struct(label.alias("category"), confidence.alias("confidence"))
            )

        term_hits = lookup_term_hits(encoded_text["terms"], encoded_options["index"])
        answer = let(
            term_hits,
            lambda hits: let(
                best_match_index(hits), lambda index: format_answer(hits, index)
            ),
        )
        return self._reply(encoded_options["chars"] + encoded_text["chars"], answer)

    def _reply(self, prompt_chars: Column, answer: Column) -> Column:
        def build_attempts(call: Column) -> Column:
            prompt_tokens = floor(call["chars"] / CHARS_PER_TOKEN)
            total_tokens = ceil(
                (call["chars"] + length(call["answer"])) / CHARS_PER_TOKEN
            )
            values = {
                "answer": call["answer"],
                "error": lit(None),
                "model": lit(self.name),
                "created": call["created"],
                "received": _current_epoch_seconds(),
                "prompt_tokens": prompt_tokens,
                "completion_tokens": total_tokens - prompt_tokens,
                "total_tokens": total_tokens,
            }
            return array(
                struct(
                    *(
                        values[f].cast(dtype).alias(f)
                        for f, dtype in ATTEMPT_FIELDS.items()
                    )
                )
            )

        call = struct(
            _current_epoch_seconds().alias("created"),
            prompt_chars.alias("chars"),
            answer.alias("answer"),
        )
        return when(prompt_chars.isNotNull(), let(call, build_attempts))


def _current_epoch_seconds() -> Column:
    """Return the current epoch second, evaluated per row. Spark's `now` is constant within a query."""
    return expr(
        "CAST(reflect('java.lang.System', 'currentTimeMillis') AS bigint) div 1000"
    )
