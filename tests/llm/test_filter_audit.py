from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length
from xxhash import xxh64_digest

from deskloom.llm import queries
from deskloom.llm.exact_copies import PREFIX_BYTES, compute_range_boundaries
from deskloom.llm.filter_audit import audit_filters, quality_filters
from deskloom.llm.radix_trie import RadixTrie
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_table, make_df, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def run_reference_sql(docs: pa.Table, labels: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", docs)
        conn.register("labels", labels)
        return pa.table(conn.sql(queries.FILTER_INTERACTIONS_SQL).arrow())


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=8).map(str.encode)))
def test_trie_has_one_terminal_per_distinct_text(texts):
    trie = RadixTrie()
    for text in texts:
        node = trie.terminal(text)
        node.holders = (node.holders or Counter()) + Counter(rows=1)
    assert sorted(
        (text, node.holders["rows"]) for text, node in trie.terminals()
    ) == sorted(Counter(texts).items())


def test_documents_table_matches_reference_sql(spark, usual_dir):
    expected = run_reference_sql(
        *(
            pq.read_table(f"{usual_dir}/{name}.parquet")
            for name in ("documents", "labels")
        )
    )
    assert_same_table(queries.filter_interactions(spark, usual_dir), expected)


def test_edge_cases_skew_and_long_prefixes_match_reference_sql_with_small_tries(spark):
    rng = random.Random(0)
    long_text = prose(rng, 20_000)
    words = [f"w{n}" for n in range(200)]
    texts = [
        None,
        "",
        " ",
        "a a a",
        "a a",
        "A" + "é" * 49,
        "A" + "😀" * 48,
        "x|y",
        "a a a",
        long_text,
        long_text + ".",
    ]
    texts += [
        "\v".join(words),
        "\f\r\t".join(words[1:]),
        *(long_text[:2000] + str(n) for n in range(40)),
    ]
    ids = [None, *range(-5, 400)]
    sources = [None, "", "web", "a b"]
    rows = [
        (rng.choice(ids), text, None, rng.choice(sources))
        for text in texts * 3 + ["hot"] * 300
    ]
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        rows + rows[::7] + [(-9, "hot", None, source) for source in sources],
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(rng.choice(ids), *rng.choices([0, 1, None], k=2)) for _ in range(500)],
    )
    result_df = audit_filters(
        with_conflicting_columns(docs_df).repartition(3),
        labels_df,
        quality_filters(),
        trie_bytes=20_000,
    )
    assert_same_table(
        result_df, run_reference_sql(docs_df.toArrow(), labels_df.toArrow())
    )


def test_custom_filters_match_hand_computed_counts(spark):
    docs_df = documents(spark, ["short", "short", "long enough", "long enough"])
    labels_df = make_df(spark, LABELS_SCHEMA, [(1, 1, 0)])
    assert collect_sorted(
        audit_filters(docs_df, labels_df, {"S": length("text") < 6}).drop("part")
    ) == [
        ("ES", 1, 2, 2, 0, 1, 1, 0, 3),
        ("ES", 2, 1, 1, 1, 1, 0, 0, 3),
        ("SE", 1, 2, 2, 0, 1, 1, 0, 3),
        ("SE", 2, 1, 1, 1, 1, 0, 0, 3),
    ]


def test_range_boundaries_adapt_prefix_length_to_balance_partitions(spark):
    rng = random.Random(1)
    texts = [
        (prefix + prose(rng, 60)).encode()
        for prefix in ("", "Dear reader, ", "x" * 500)
        for _ in range(1500)
    ]
    boundaries = compute_range_boundaries(
        make_df(spark, "text binary", [(text,) for text in texts]), range_bytes=100_000
    )
    range_sizes = Counter(
        bisect_right(boundaries, text[:PREFIX_BYTES] + xxh64_digest(text, 42))
        for text in texts
    )
    assert min(map(len, boundaries)) < 8 and max(map(len, boundaries)) > PREFIX_BYTES
    assert len(range_sizes) > 30 and max(range_sizes.values()) < 3 * len(texts) / len(
        range_sizes
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, []), quality_filters()
        ).collect()
        == []
    )
