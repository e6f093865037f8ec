from __future__ import annotations

import random
import re

import pytest

from deskloom.llm import licenses, queries
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support import make_df, read_table_rows, collect_sorted

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"


def reference_scan(doc_id: int, text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    labels_by_offset = {
        start: PHRASES[phrase]
        for start in range(len(words))
        for length in (2, 3)
        if (phrase := " ".join(words[start : start + length])) in PHRASES
    }
    offset_bounds = min(labels_by_offset, default=None), max(
        labels_by_offset, default=None
    )
    return (
        doc_id,
        len(words),
        len(labels_by_offset),
        *offset_bounds,
        ",".join(sorted(set(labels_by_offset.values()))),
    )


def test_license_report_matches_reference_scan(spark, usual_dir):
    expected = sorted(
        reference_scan(row["doc_id"], row["text"])
        for row in read_table_rows(usual_dir, "documents")
    )
    assert any(row[2] for row in expected)
    assert (
        collect_sorted(queries.license_report(spark, usual_dir), *BASE_COLUMNS)
        == expected
    )


def test_edge_case_random_and_long_texts_match_reference_scan(spark, tmp_path):
    rng = random.Random(0)
    tokens = "CC cc by BY all rights reserved general public License é _ - \n cc\xa0by".split(
        " "
    )
    texts = [
        None,
        "",
        "...",
        "cc by cc by",
        "by cc",
        "rights reserved",
        "ALL_RIGHTS\r\nRESERVED",
    ]
    texts += [" ".join(rng.choices(tokens, k=400)) for _ in range(40)]
    texts.append("cc by " + "filler " * 400_000 + "all rights reserved")
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [reference_scan(*row) for row in enumerate(texts)]
    assert (
        collect_sorted(queries.license_report(spark, str(tmp_path)), *BASE_COLUMNS)
        == expected
    )


def test_template_match_requires_all_key_phrases_near_expected_offsets(spark):
    cases = {
        "Released under the MIT License.": ["mit"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under the Apache License (in its newest version, 2.0)": [
            "apache-2.0"
        ],
        "The Apache License is long and so is this sentence about web 2.0": [],
        "2.0 is not the Apache License": [],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "It is under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "CC BY-NC-ND": ["cc-by", "cc-by-nc", "cc-by-nc-nd"],
        "Creative Commons Attribution-NonCommercial-ShareAlike": [
            "cc-by",
            "cc-by-nc",
            "cc-by-nc-sa",
        ],
        "SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
        "SPDX-License-Identifier: LGPL-2.1": ["lgpl"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
        "Er kam mit einer License.": [],
    }
    actual = collect_sorted(
        licenses.scan_licenses(documents(spark, cases)), "doc_id", "notices.label"
    )
    assert [sorted(labels) for _, labels in actual] == list(cases.values())


def test_notice_reports_span_and_template_coverage(spark):
    templates = [("own", "you may {share this} with {any friend}")]
    texts = [
        "Well: you may share this with any friend",
        "x x x x share this x any friend",
    ]
    notices_df = licenses.scan_licenses(documents(spark, texts), templates).selectExpr(
        "inline(notices)"
    )
    assert collect_sorted(notices_df) == [
        (0, "own", 3, 7, 1.0),
        (0, "own", 4, 8, 4 / 7),
    ]
    with pytest.raises(ValueError, match="key phrase"):
        licenses.parse_template("own", "no braces")


def test_index_uses_rarest_word_in_corpus(spark):
    template = licenses.parse_template("reserved", "{all rights reserved}")
    docs_df = documents(spark, ["all reserved", "reserved reserved all", "all rights"])
    idf = licenses.inverse_document_frequencies(docs_df, frozenset(template.words))
    assert licenses.RareWordIndex([template], idf, min_score=1, drift=0).rare_words == {
        b"rights"
    }


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, "cc by")] * 2)
    )
    assert (
        collect_sorted(licenses.scan_licenses(docs_df), "doc_id", "n_words", "found")
        == [(None, 2, "mine")] * 2
    )
    assert licenses.scan_licenses(documents(spark, [])).collect() == []
