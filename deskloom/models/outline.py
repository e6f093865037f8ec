"""A mock model that generates structured summaries with the sections requested by the prompt."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from deskloom.functions.expressions import let
from deskloom.functions.summaries import HEADINGS, LIST_SECTIONS, NOT_AVAILABLE
from deskloom.functions.text import terms
from deskloom.models.keyword import KeywordModel
from deskloom.models.prompts import SummaryPrompt

# Matched in order against the customer's messages. The first match determines the sentiment.
SENTIMENT_PATTERNS = {
    "Angry": r"!!|not good enough|unacceptable|ridiculous|furious|fed up",
    "Impatient": r"\b(again|still|quick|urgent|how long)\b",
    "Worried": r"\b(worry|worried|afraid|concerned)\b",
    "Grateful": r"\b(thanks|thank you|merci|gracias)\b",
}


@dataclass(frozen=True)
class OutlineModel(KeywordModel):
    """Extracts each summary section from the part of the chat that usually contains it.

    `areas` are (name, description) pairs; those that best match the customer's terms are listed in
    the departments section. Label selection is inherited from `KeywordModel`.
    """

    name: str = "outline"
    areas: tuple[tuple[str, str], ...] = ()

    @classmethod
    def for_descriptions(cls, descriptions: DataFrame) -> OutlineModel:
        """Create a model that uses the level-1 labels in `descriptions` as its areas."""
        parents = descriptions.filter(col("label_level") == 1).orderBy("ordinal")
        return cls(
            areas=tuple(
                map(tuple, parents.select("label_name", "description").collect())
            )
        )

    def summarize(self, text: Column, prompt: SummaryPrompt) -> Column:
        if not prompt.sections:
            return super().summarize(text, prompt)

        def format_summary(chat: Column) -> Column:
            values = self._sections(chat["user"], chat["agent"])
            return concat_ws(
                "\n", *(_format_section(name, values[name]) for name in prompt.sections)
            )

        chat = struct(
            *(
                _extract_turns(text, speaker).alias(speaker)
                for speaker in ("user", "agent")
            )
        )
        return self._reply(length(text), let(chat, format_summary))

    def _sections(self, user_turns: Column, agent_turns: Column) -> dict[str, Column]:
        user_text = array_join(user_turns, " ")
        first_user_turn = get(user_turns, 0)
        last_agent_turn = try_element_at(agent_turns, lit(-1))
        keywords = array_join(terms(user_text), " ")
        follow_up_turns = F.filter(
            user_turns, lambda turn, index: (index > 0) & (size(terms(turn)) > 1)
        )
        sentiments = [
            when(lower(user_text).rlike(pattern), label)
            for label, pattern in SENTIMENT_PATTERNS.items()
        ]
        return {
            "sentiment": coalesce(*sentiments, lit("Neutral")),
            "cause_of_issue": keywords,
            "primary_issue": first_user_turn,
            "primary_concern": first_user_turn,
            "identified_problem": keywords,
            "contributing_factors": array_distinct(follow_up_turns),
            "resolution_offered": last_agent_turn,
            "departments": self._best_areas(user_text),
            "overall_summary": concat_ws(" / ", first_user_turn, last_agent_turn),
        }

    def _best_areas(self, user_text: Column) -> Column:
        """Return the names of the areas with the highest nonzero term overlap with `user_text`.

        The descriptions are literals, so Spark constant-folds their tokenization.
        """
        names = lit([name for name, _ in self.areas]).cast("array<string>")
        area_terms = array(*(terms(lit(text)) for _, text in self.areas)).cast(
            "array<array<string>>"
        )

        def count_overlaps(user_terms: Column) -> Column:
            return transform(
                area_terms,
                lambda candidate: size(array_intersect(candidate, user_terms)),
            )

        def select_top_areas(scores: Column) -> Column:
            max_score = greatest(array_max(scores), lit(1))
            return F.filter(names, lambda _, index: scores[index] == max_score)

        return let(let(terms(user_text), count_overlaps), select_top_areas)


def _extract_turns(transcript: Column, speaker: str) -> Column:
    """Return an array of the speaker's non-empty turns, with whitespace normalized."""
    normalized = regexp_replace(transcript, r"(?U)\s+", " ")
    turn_pattern = rf"(?<![^ ]){speaker}:(.*?)(?= (?:user|agent):|\z)"
    turns = regexp_extract_all(normalized, lit(turn_pattern), 1)
    return array_remove(transform(turns, lambda text: trim(text)), "")


def _format_section(section: str, value: Column) -> Column:
    prefix = " "
    if section in LIST_SECTIONS:
        prefix = "\n- "
        value = array_join(value, prefix)
    body = let(value, lambda text: when(text != "", concat(lit(prefix), text)))
    return concat(
        lit(HEADINGS[section] + ":"), coalesce(body, lit(" " + NOT_AVAILABLE))
    )
