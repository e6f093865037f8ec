"""Prompt presets. Each label prompt references only sections requested by its summary prompt."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace

from deskloom.functions.summaries import HEADINGS, LIST_SECTIONS

CONTEXT_PLACEHOLDER = "{context}"
TEMPERATURE = 0


@dataclass(frozen=True)
class SummaryPrompt:
    """The system message for summarization, its requested `sections`, and the output token limit."""

    text: str
    sections: tuple[str, ...] = ()
    max_tokens: int = 400


@dataclass(frozen=True)
class LabelPrompt:
    """The system message for classification, with a `{context}` placeholder for the options.

    A `scored` prompt requests JSON with `category` and `confidence` and lists its options without
    numbers; an unscored prompt requests only the label.
    """

    template: str
    scored: bool = False
    max_tokens: int = 100

    def __post_init__(self) -> None:
        if CONTEXT_PLACEHOLDER not in self.template:
            raise ValueError(
                f"a label prompt needs a {CONTEXT_PLACEHOLDER} slot for its options"
            )

    def render(self, option_text: Column) -> Column:
        """Substitute `option_text` for the placeholder, leaving other braces unchanged."""
        return replace(lit(self.template), lit(CONTEXT_PLACEHOLDER), option_text)


@dataclass(frozen=True)
class Prompts:
    """A named prompt set. `label` applies to both levels unless `leaf_label` overrides level 2."""

    name: str
    summary: SummaryPrompt
    label: LabelPrompt
    leaf_label: LabelPrompt | None = None


_SECTION_HINTS = {
    "sentiment": "one word for the customer's mood",
    "cause_of_issue": "what set the trouble off, or n/a if the chat doesn't say",
    "primary_issue": "what the customer needs, with every detail they gave",
    "primary_concern": "why the customer got in touch",
    "identified_problem": "what turned out to be wrong",
    "contributing_factors": "one thing that made it worse",
    "resolution_offered": "what the agent did or promised",
    "departments": "one team or role that should follow up",
    "overall_summary": "the whole chat in two sentences",
}


def summary_prompt(*sections: str) -> SummaryPrompt:
    """Build a summary prompt that requests the given sections in order."""
    section_templates = [
        HEADINGS[name]
        + (":\n- " if name in LIST_SECTIONS else ": ")
        + f"<{_SECTION_HINTS[name]}>"
        for name in sections
    ]
    instruction = "Write a case note on this support chat. State only what the chat says, in this layout:"
    return SummaryPrompt("\n".join([instruction, *section_templates]), sections)


def label_prompt(
    primary_section: str, fallback_section: str, scored: bool = False
) -> LabelPrompt:
    """Build a prompt that classifies by `primary_section`, using `fallback_section` if ambiguous."""
    response_format = (
        'Reply with one JSON object, {"category": "<label>", "confidence": <1 to 100>}. Up to 20 is '
        "a guess, up to 40 doubtful, up to 60 plausible, up to 80 likely, and above that certain."
        if scored
        else "Reply with the label alone, in capitals, spelled as it is listed."
    )
    template = (
        f"File this case note under one of the labels below. Go by its {HEADINGS[primary_section]} section; "
        f"if that leaves several labels open, go by {HEADINGS[fallback_section]}.\n\n{CONTEXT_PLACEHOLDER}\n{response_format}"
    )
    return LabelPrompt(template, scored)


CAUSE_FIRST = Prompts(
    "cause_first",
    summary_prompt("sentiment", "cause_of_issue", "primary_issue", "overall_summary"),
    label_prompt("cause_of_issue", "primary_issue"),
)
ROUTING = Prompts(
    "routing",
    summary_prompt(
        "primary_concern",
        "identified_problem",
        "contributing_factors",
        "sentiment",
        "resolution_offered",
        "departments",
    ),
    label_prompt("identified_problem", "primary_concern"),
)
ROOT_CAUSE = Prompts(
    "root_cause",
    summary_prompt(
        "sentiment",
        "primary_concern",
        "identified_problem",
        "contributing_factors",
        "resolution_offered",
        "overall_summary",
    ),
    ROUTING.label,
)
SCORED = Prompts(
    "scored",
    CAUSE_FIRST.summary,
    label_prompt("cause_of_issue", "primary_issue", scored=True),
)
PRESETS = {
    prompts.name: prompts for prompts in (CAUSE_FIRST, ROUTING, ROOT_CAUSE, SCORED)
}

# References no sections, so it works with stored summaries in any format.
PLAIN_LABEL = LabelPrompt(f"Pick one label.\n{CONTEXT_PLACEHOLDER}Reply with its name.")
