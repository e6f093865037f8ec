"""Parse labelled sections and bullet lists from model summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from deskloom.functions.expressions import ColumnOrName, let

# Section headings across all summary formats, keyed by output column name.
HEADINGS = {
    "sentiment": "Customer sentiment",
    "cause_of_issue": "Cause of issue",
    "primary_issue": "Primary Issue",
    "primary_concern": "Primary Concern",
    "identified_problem": "Identified Problem",
    "contributing_factors": "Contributing Factors",
    "resolution_offered": "Resolution Offered",
    "departments": "Potential Relevant Departments/Persons",
    "overall_summary": "Overall Summary",
}
LIST_SECTIONS = ("contributing_factors", "departments")
NOT_AVAILABLE = "n/a"
ANY_HEADING = f"(?:{'|'.join(HEADINGS.values())}):"

_PADDING = " \t\r\n"
# Run the heading lookahead only at letters that can start a heading.
_INITIALS = "".join(sorted({heading[0] for heading in HEADINGS.values()}))
_UP_TO_NEXT_HEADING = f"(?:[^{_INITIALS}]++|(?!{ANY_HEADING}).)*+"


def section(summary: ColumnOrName, name: str) -> Column:
    """Extract the trimmed text between a heading's first occurrence and the next heading or the end.

    Headings match case-insensitively at any position, since summaries are sometimes flattened to
    one line. Return null if the section is missing, empty or `n/a`.
    """
    section_text = regexp_extract(
        summary, f"(?i){HEADINGS[name]}:({_UP_TO_NEXT_HEADING})", 1
    )
    return let(
        btrim(section_text, lit(_PADDING)),
        lambda value: when(~lower(value).isin("", NOT_AVAILABLE), value),
    )


def parse_bullet_items(text: ColumnOrName) -> Column:
    """Split a `-` list into trimmed, non-empty items. Hyphens inside words are not delimiters."""
    items = regexp_extract_all(text, lit(f"(?:[^-]++|(?<=[^{_PADDING}])-)++"), 0)
    return array_remove(transform(items, lambda item: btrim(item, lit(_PADDING))), "")


def summary_field(summary: ColumnOrName, name: str) -> Column:
    """Extract a section as column `name`: an array for bullet lists, otherwise a string."""
    section_text = section(summary, name)
    return (
        parse_bullet_items(section_text) if name in LIST_SECTIONS else section_text
    ).alias(name)


def extract_sentiment(summary: ColumnOrName) -> Column:
    """Return the lowercased first word of the sentiment section, or `unknown`."""
    word = regexp_extract(summary, rf"(?i){HEADINGS['sentiment']}:[ \t]*(\p{{L}}*)", 1)
    return regexp_replace(lower(word), r"\A\z", "unknown")
