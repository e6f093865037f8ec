"""Test column expressions on hand-written cases and against pure-Python references on random text."""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, struct

from deskloom.functions import answers, labels, summaries, text, times
from deskloom.functions.cells import cell_value
from deskloom.functions.expressions import percent_text
from deskloom.operators.summaries import repair_quotes
from deskloom.queries.texts import repair_doubled_quotes
from tests.support import make_df, read_table_rows, collect_sorted


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type="string"):
        df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
        return [
            result
            for _, result in collect_sorted(df.select("place", column_fn(col("value"))))
        ]

    return evaluate_expression


def noise(tokens: list[str], count: int = 3000, longest: int = 12) -> list[str]:
    """Generate `count` reproducible random strings of up to `longest` tokens each."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_terms_extracts_distinct_alphabetic_tokens_of_minimum_length(evaluate):
    chat = "Crème BRÛLÉE, crème! four sixty6seven snake_cased 请帮我看一下"
    assert evaluate(text.terms, [chat, "", None]) == [
        ["crème", "brûlée", "sixty", "seven", "snake", "cased", "请帮我看一下"],
        [],
        None,
    ]


def test_compact_lines(evaluate):
    values = noise(
        ["a", "😀", " ", "\t", "\xa0", "\u2028", "\x85", "\u200b", "\n", "\r", "\r\n"]
    )
    expected = [
        "\n".join(line.strip() for line in re.split("[\r\n]+", value))
        for value in values
    ]
    assert evaluate(text.compact_lines, values) == expected


def test_compact_lines_handles_long_whitespace_runs_in_linear_time(evaluate):
    spaces = " " * 1_000_000
    assert evaluate(text.compact_lines, [f"a{spaces}b{spaces}"]) == [f"a{spaces}b"]


def test_sanitize_newlines(evaluate):
    assert evaluate(text.sanitize_newlines, ["a\r\nb\rc\r\r\nd\n"]) == [
        "a\nb\\rc\\r\nd\n"
    ]


def collapse_doubled_quotes(value: str | None) -> tuple[str | None, int]:
    passes = 0
    while value and '"' in value and '"' not in value.replace('""', ""):
        value = value.replace('""', '"')
        passes = passes + 1
    return value, passes


def test_quote_repair_on_stored_rows(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "predictions"):
        values, pass_counts = zip(
            collapse_doubled_quotes(row["text"]),
            collapse_doubled_quotes(row["summary"]),
        )
        expected.append((row["row_no"], *values, *pass_counts))
    assert collect_sorted(repair_doubled_quotes(spark, data_dir)) == sorted(expected)


def test_quote_repair_reverses_escaping_and_is_idempotent(spark):
    values = noise(["a", "“", '"', '""', '""""', '"' * 8], longest=4)
    df = make_df(spark, "place int, text string", list(enumerate(values)))
    repaired_df = repair_quotes(
        df.withColumn("text", text.escape_quotes("text")), ["text"]
    )
    expected = [
        (
            index,
            collapse_doubled_quotes(v)[0],
            collapse_doubled_quotes(v)[1] + ('"' in v),
        )
        for index, v in enumerate(values)
    ]
    assert collect_sorted(repaired_df) == expected
    assert collect_sorted(repair_quotes(repaired_df, ["text"])) == [
        (index, value, 0) for index, value, _ in expected
    ]


def test_label_normalization(evaluate):
    assert evaluate(labels.label_key, ["Café - X_1", " a\xa0b! ", None]) == [
        "café  x_1",
        " a\xa0b ",
        None,
    ]
    assert evaluate(labels.normalize_leaf, ["große__tüte_"]) == ["GROSSE  TÜTE "]
    assert evaluate(labels.normalize_parent, ["a_b"]) == ["A_B"]


def test_patch_label_replaces_exact_matches_without_chaining(evaluate):
    patched = evaluate(
        lambda value: labels.patch_label(value, {"a": "b", "b": "c"}),
        ["a", "b", "aa", None],
    )
    assert patched == ["b", "c", "aa", None]


def test_percent_text_matches_python_formatting(spark):
    ratios = [
        (count, total)
        for total in (3, 32, 160, 800, 4000)
        for count in range(total + 1)
    ]
    df = make_df(spark, "part int, whole int", [*ratios, (0, 0)])
    expected = [
        (0, 0, None),
        *((count, total, f"{count / total * 100:.2f}%") for count, total in ratios),
    ]
    assert collect_sorted(
        df.withColumn("text", percent_text("part", "whole"))
    ) == sorted(expected)


def test_cell_values(evaluate):
    cells = [
        "12",
        "-3",
        "7.50",
        "1e3",
        "1,204",
        " 4",
        "4\n",
        "5d",
        "Infinity",
        "n/a",
        "N/a",
        "",
        None,
    ]
    assert (
        evaluate(lambda cell: cell_value(cell, "bigint"), cells)
        == [12, -3] + [None] * 11
    )
    assert (
        evaluate(lambda cell: cell_value(cell, "double"), cells)
        == [12, -3, 7.5, 1000] + [None] * 9
    )
    assert evaluate(cell_value, cells) == [*cells[:9], None, "N/a", None, None]


def test_run_stamps_are_in_utc(evaluate):
    timestamps = [
        datetime(2025, 9, 28, 3, 4, 5, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert evaluate(times.run_stamp, timestamps, "timestamp") == [
        "20250928_030405",
        "19691231_235959",
    ]


def test_confidence_bands(evaluate):
    confidences = [0.9, 1, 20, 20.5, 40, 60, 80, 80.1, 100, 100.1, float("nan"), None]
    bands = evaluate(answers.confidence_band, confidences, "double")
    assert bands == [None, 1, 1, 2, 2, 3, 4, 5, 5, None, None, None]


def test_scored_answers(evaluate):
    cases = {
        '{"category": " A\\u00e9 ", "confidence": 85.5}': ("ok", " Aé ", 85.5),
        '\n{"confidence": "85", "category": "1"} ': ("ok", "1", 85),
        '{"category": "A", "category": "B", "confidence": 1E2}': ("ok", "B", 100),
        '{"category": 1, "confidence": 1}': ("no_category", None, 1),
        '{"category": {"category": "A"}}': ("no_category", None, None),
        '{"category": "A", "confidence": "1e1"}': ("no_confidence", "A", None),
        '{"category": "A", "confidence": [50]}': ("no_confidence", "A", None),
        '{"category": "A", "confidence": 100.5}': ("no_confidence", "A", None),
        '{"category": "A", "confidence": NaN}': ("not_json", None, None),
        '{"category": "A",}': ("not_json", None, None),
        "{'category': 'A'}": ("not_json", None, None),
        '[{"category": "A"}]': ("not_json", None, None),
        '{"category": "A"}, {"category": "B"}': ("not_json", None, None),
        '{"category": "two\nlines"}': ("not_json", None, None),
        "": ("not_json", None, None),
    }
    parsed = evaluate(answers.scored_answer, list(cases))
    assert dict(zip(cases, (tuple(result.values()) for result in parsed))) == cases


def test_answer_label_matches_python_json_parsing(evaluate):
    def parse_label(answer: str) -> str:
        try:
            category = json.loads(answer)["category"]
        except ValueError:
            return answer
        return category if isinstance(category, str) else answer

    tokens = [*'"\\}}{[],: 1$', '"a"', '"a"', '\\"', ',"b":', "null"]
    values = ['{"category":' + fragment + "}" for fragment in noise(tokens, 20_000, 5)]
    assert evaluate(answers.answer_label, values) == list(map(parse_label, values))


def test_flattened_and_multiline_summaries_parse_to_same_fields(evaluate):
    # Synthetic summary.
    lines = [
        "Customer sentiment: Calm, then cross",
        "CONTRIBUTING FACTORS:",
        "- no follow-up",
        "-slow van",
        "Cause of issue: N/A",
        "Customer sentiment: Mixed",
    ]

    def extract_fields(summary):
        field_names = (
            "sentiment",
            "contributing_factors",
            "cause_of_issue",
            "departments",
        )
        field_columns = (summaries.summary_field(summary, name) for name in field_names)
        return struct(*field_columns, summaries.extract_sentiment(summary))

    parsed = evaluate(extract_fields, ["\r\n".join(lines), " ".join(lines)])
    expected = ("Calm, then cross", ["no follow-up", "slow van"], None, None, "calm")
    assert [tuple(result.values()) for result in parsed] == [expected, expected]
