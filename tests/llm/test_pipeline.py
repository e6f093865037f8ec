from __future__ import annotations

import hashlib
import random
from collections import Counter

import corpus_pipeline
from deskloom.sources.scratch import stage
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, read_table_rows, collect_sorted


def test_stages_filter_deduplicate_mix_and_tokenize_documents(spark):
    rng = random.Random(0)
    languages = ["aa", "bb"] * 60
    sources = ["a", "b", "b", None] * 30
    valid_rows = [
        (n, prose(rng, 150, lang), lang, sources[n]) for n, lang in enumerate(languages)
    ]
    long_text = prose(rng, 200_000)
    valid_rows += [(120, long_text, None, "c"), (None, prose(rng, 150), None, "a")]
    duplicate_rows = [
        valid_rows[0],
        (200, *valid_rows[1][1:]),
        (201, long_text + " kaki", "aa", "a"),
    ]
    invalid_rows = [
        (300, None, "aa", "a"),
        (301, "", None, None),
        (302, "12345 !!!", "bb", "b"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, valid_rows + duplicate_rows + invalid_rows)
    )

    id_counts_by_stage = []
    for name, transform in corpus_pipeline.STAGES:
        result_df = stage(transform(spark, docs_df, ""))
        assert name == "byte_bpe" or result_df.columns == docs_df.columns
        docs_df = result_df
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id"))
        )
    filtered, deduplicated, mixed, encoded = id_counts_by_stage
    assert filtered == Counter(row[0] for row in valid_rows + duplicate_rows)
    assert deduplicated == Counter(row[0] for row in valid_rows)
    assert set(mixed) <= set(deduplicated) and max(mixed.values()) == 2
    assert encoded == mixed


def test_pipeline_output_is_deduplicated_and_decodes_to_original_text(spark, usual_dir):
    digests = {
        row["doc_id"]: hashlib.sha256(row["text"].encode())
        for row in read_table_rows(usual_dir, "documents")
    }
    actual = set(
        collect_sorted(
            corpus_pipeline.run(spark, usual_dir), "doc_id", "decoded_sha256"
        )
    )
    assert all(digests[doc_id].hexdigest() == digest for doc_id, digest in actual)
    assert len({digest for _, digest in actual}) == len(actual) > 0.7 * len(digests)


def test_empty_input_returns_no_rows(spark):
    for _, transform in corpus_pipeline.STAGES:
        assert stage(transform(spark, stage(documents(spark, [])), "")).collect() == []
