"""Clean and tokenize chat text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    bit_count,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    repeat,
    replace,
    split,
    transform,
    when,
)

from deskloom.functions.expressions import ColumnOrName, as_column

# All Unicode whitespace characters; the highest is the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
TERM_PATTERN = r"\p{L}{5,}"


def extract_terms(text: ColumnOrName) -> Column:
    """Extract lowercased sequences of five or more letters, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def terms(text: ColumnOrName) -> Column:
    """Return the distinct terms in a text, in order of first appearance."""
    return array_distinct(extract_terms(text))


def sanitize_newlines(text: ColumnOrName) -> Column:
    """Convert CRLF to LF and escape any remaining CR, which spreadsheets treat as a row break."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\\r"))


def compact_lines(text: ColumnOrName) -> Column:
    """Collapse consecutive line breaks into one LF, then trim whitespace from each line."""
    lines = split(text, r"[\r\n]+")
    return array_join(
        transform(lines, lambda line: btrim(line, lit(WHITE_SPACE))), "\n"
    )


def escape_quotes(text: ColumnOrName) -> Column:
    """Double every quote, for consumers that unescape a cell twice."""
    return replace(text, lit('"'), lit('""'))


def quote_escape_depth(text: ColumnOrName) -> Column:
    """Count the levels of quote doubling common to all quote runs. Return 0 for null or no quotes."""
    quote_runs = regexp_extract_all(text, lit('"+'), 0)

    def get_escape_depth(quote_run: Column) -> Column:
        length = F.length(quote_run)
        return bit_count(length.bitwiseAND(-length) - 1)

    min_depth = array_min(transform(quote_runs, get_escape_depth))
    return when(as_column(text).contains('""'), min_depth).otherwise(0)


def unescape_quotes(text: ColumnOrName, depth: ColumnOrName) -> Column:
    """Undo `depth` levels of quote doubling."""
    escaped_quote = repeat(lit('"'), F.pow(lit(2), depth).cast("int"))
    return replace(text, escaped_quote, lit('"'))
