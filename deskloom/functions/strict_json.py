"""Strict JSON parsing on top of `from_json`.

With a string schema, `from_json` coerces any value to text, so `"1"` and `1` are indistinguishable.
It also ignores trailing content after the first value. This module tags every JSON string with a
leading `$`, which no other value can start with, and appends a sentinel to verify that the entire
input was consumed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from deskloom.functions.expressions import ColumnOrName, as_column, let

_TAG = "$"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STANDARD = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: ColumnOrName) -> Column:
    """Parse text into tagged (key, value) members, or null if it is not exactly one JSON object.

    Member order and duplicate keys are preserved. Read keys and values with the functions below.
    """
    tagged = regexp_replace(text, _STRING, f'"\\{_TAG}$1')
    with_sentinel = concat(lit("["), tagged, lit(',{"end":""}]'))
    objects = from_json(with_sentinel, "array<map<string,string>>", _STANDARD)

    def extract_single_object(parsed: Column) -> Column:
        is_fully_parsed = (size(parsed) == 2) & map_contains_key(get(parsed, 1), "end")
        return when(is_fully_parsed, map_entries(parsed[0]))

    return when(
        as_column(text).rlike(r"\A[ \t\r\n]*+\{"), let(objects, extract_single_object)
    )


def member(members: Column, key: str) -> Column:
    """Return the tagged value of the last member with the given key."""
    matches = F.filter(members, lambda entry: entry["key"] == _TAG + key)
    return try_element_at(matches, lit(-1))["value"]


def string_value(value: Column) -> Column:
    """Return the untagged text of a JSON string, or null for any other type."""
    return when(value.startswith(_TAG), substr(value, lit(2)))


def value_type(value: Column) -> Column:
    """Return the type of a tagged value: `string`, `object`, `array` or `other`."""
    return (
        when(value.startswith(_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("other")
    )


def children(value: Column) -> Column:
    """Return the members of a tagged object, or the items of an array as members with null keys."""
    members = map_entries(from_json(value, "map<string,string>"))
    items = transform(
        from_json(value, "array<string>"),
        lambda item: struct(lit(None).cast("string").alias("key"), item.alias("value")),
    )
    return when(value.startswith("{"), members).when(value.startswith("["), items)
