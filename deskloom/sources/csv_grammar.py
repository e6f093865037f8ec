"""Column expressions that parse CSV text into records and fields.

Records end with LF or CRLF, and the two may be mixed. A quote opens a quoted field only at the start
of a field and is treated as a literal character elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from deskloom.functions.expressions import let

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"


def records(text: Column) -> Column:
    """Split text into raw records without their terminators, skipping blank lines."""
    return array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN)), "")


def extract_first_record(text: Column) -> Column:
    """Return the first record including its terminator, or the whole text if there is no terminator."""
    return regexp_extract(text, _RECORD_PATTERN, 0)


def header(text: Column) -> Column:
    """Parse only the first record and return its fields, or null if there are no records."""
    return cells(
        nullif(regexp_extract(text, rf"\A(?:\r?\n)*+{_RECORD_PATTERN}", 1), lit(""))
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the last field of a record has an unclosed quote."""
    return record.rlike(rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def cells(record: Column) -> Column:
    """Parse a record into field values. Any characters after a closing quote are preserved."""

    def parse_field(field: Column) -> Column:
        def unquote(content: Column) -> Column:
            return concat(
                replace(content, lit('""'), lit('"')),
                substr(field, length(content) + 3),
            )

        unquoted_value = let(
            regexp_extract(field, rf'\A"({_QUOTED_CONTENT_PATTERN})', 1), unquote
        )
        return when(field.startswith('"'), unquoted_value).otherwise(field)

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})")),
        parse_field,
    )
