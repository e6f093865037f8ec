from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from deskloom.llm import queries, simhash
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    reference_connected_components,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, read_table_rows, collect_sorted


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def find_pairs_within_distance(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_duplicates_matches_brute_force(spark, usual_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(usual_dir, "documents")
    }
    component_ids = reference_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    assert (
        len(set(component_ids.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted(queries.simhash_duplicates(spark, usual_dir)) == expected


@pytest.mark.parametrize("length", [1, 4])
def test_fingerprint_handles_edge_cases_and_long_texts(spark, length):
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "A b\x0bC",
        "É é\xa0x \x1cy z w",
        "a a a a a a b",
    ]
    texts += [prose(random.Random(2), 200_000), "a" + " " * 3_000_000 + "b"]
    actual_df = documents(spark, texts).select(
        "doc_id", simhash.fingerprint("text", length)
    )
    assert [value % 2**64 for _, value in collect_sorted(actual_df)] == [
        reference_fingerprint(text, length) for text in texts
    ]


@pytest.mark.parametrize(
    "distance, table_size", [(0, 1), (3, 1), (4, 1), (4, 10**11), (7, 1)]
)
def test_fingerprint_links_preserve_components_when_buckets_are_split(
    spark, distance, table_size
):
    rng = random.Random(distance)
    fingerprints = set()
    for cluster_size in [150] + [4] * 60:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 5)) for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
        }
    nodes_df = make_df(spark, "node bigint", [(value,) for value in fingerprints])
    segments = simhash.choose_segments(distance, table_size)
    links = collect_sorted(
        simhash.find_fingerprint_links(nodes_df, segments, distance, slice_rows=8)
    )
    expected = find_pairs_within_distance(
        {value: value for value in fingerprints}, distance
    )
    assert reference_connected_components(
        fingerprints, links
    ) == reference_connected_components(fingerprints, expected)


def test_large_tables_use_longer_segments():
    assert [(len(s.bits), s.radius) for s in simhash.choose_segments(4, 10**6)] == [
        (22, 1),
        (21, 1),
        (21, 0),
    ]
    assert [(len(s.bits), s.radius) for s in simhash.choose_segments(4, 10**11)] == [
        (32, 2),
        (32, 1),
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    text, other_text = (prose(random.Random(seed), 3000) for seed in (3, 4))
    rows = [
        (5, text),
        (5, text),
        (7, text.upper() + " end"),
        (None, text),
        (8, other_text),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    components = collect_sorted(
        simhash.near_duplicate_classes(docs_df), "doc_id", "component_id"
    )
    assert components == [(None, 5), (2, 2), (3, 2), (5, 5), (5, 5), (7, 5), (8, 8)]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "identity") == [
        (2, "mine"),
        (5, "mine"),
        (8, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_classes(documents(spark, [])).count() == 0
