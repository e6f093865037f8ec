"""Parse labels and confidence scores from raw model answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, when

from deskloom.functions.expressions import ColumnOrName, as_column, let
from deskloom.functions.strict_json import member, parse_object, string_value

# The confidence range requested by scored prompts, and the upper bounds of its five bands.
MIN_CONFIDENCE = 1
MAX_CONFIDENCE = 100
BAND_UPPER_BOUNDS = (20, 40, 60, 80, 100)


def valid_confidence(confidence: ColumnOrName) -> Column:
    """Return the confidence score, or null if it is out of range."""
    confidence = as_column(confidence)
    return when(confidence.between(MIN_CONFIDENCE, MAX_CONFIDENCE), confidence)


def confidence_band(confidence: ColumnOrName) -> Column:
    """Bin a confidence score into bands 1 to 5 (e.g. 20.5 is band 2). Return null if out of range."""
    confidence = as_column(confidence)
    band = when(confidence < MIN_CONFIDENCE, lit(None).cast("int"))
    for band_number, upper_bound in enumerate(BAND_UPPER_BOUNDS, start=1):
        band = band.when(confidence <= upper_bound, band_number)
    return band


def scored_answer(answer: ColumnOrName) -> Column:
    """Parse a JSON answer into a struct of `status`, `category` and `confidence`.

    The status is the first that applies: `not_json` (bare labels, code-fenced or truncated JSON),
    `no_category`, `no_confidence`, `ok`. The confidence may be a number or a quoted plain number.
    """

    def parse_confidence(value: Column) -> Column:
        numeric_text = regexp_extract(string_value(value), r"\A\d+(\.\d+)?\z", 0)
        return let(coalesce(numeric_text, value).try_cast("double"), valid_confidence)

    def extract_fields(members: Column) -> Column:
        return struct(
            members.isNotNull().alias("readable"),
            let(member(members, "category"), string_value).alias("category"),
            let(member(members, "confidence"), parse_confidence).alias("confidence"),
        )

    def with_status(parsed: Column) -> Column:
        status = (
            when(~parsed["readable"], "not_json")
            .when(parsed["category"].isNull(), "no_category")
            .when(parsed["confidence"].isNull(), "no_confidence")
            .otherwise("ok")
        )
        return struct(
            status.alias("status"),
            parsed["category"].alias("category"),
            parsed["confidence"].alias("confidence"),
        )

    return let(let(parse_object(answer), extract_fields), with_status)


def answer_label(answer: ColumnOrName) -> Column:
    """Return the category from a JSON answer, falling back to the raw answer. Neither is trimmed."""
    category = let(member(parse_object(answer), "category"), string_value)
    return coalesce(category, answer)
