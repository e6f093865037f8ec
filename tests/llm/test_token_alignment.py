from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache, reduce
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskloom.llm import queries
from deskloom.llm.fragments import (
    INITIAL_FRAGMENT,
    SYMBOL_DTYPE,
    Fragment,
    build_fragment,
)
from deskloom.llm.token_alignment import align_tokens, with_token_groups
from deskloom.llm.token_links import count_pairs, score_links
from deskloom.llm.tokenizer_pair import PairEncoder, TokenizerPair
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_table_rows, collect_sorted

TEXT_FRAGMENTS = [
    *" \n\r\t\xa0\u3000\x85\x1c\0.'sé語😀7",
    "  ",
    " the",
    "Word",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
    "\ufffd",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=25).map("".join)


def files() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in queries.ALIGNED_TOKENIZERS
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor, PairEncoder]:
    tokenizer_a = Tokenizer.from_file(files()[0])
    tokenizer_a.encode_special_tokens = True
    return (
        tokenizer_a,
        SentencePieceProcessor(model_file=files()[1]),
        PairEncoder(*(Path(f).read_bytes() for f in files())),
    )


def reference_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the full text with both tokenizers and group the tokens at shared byte offsets."""
    tokenizer_a, tokenizer_b, _ = libraries()
    if not text:
        return []
    encoding = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    pieces = [(n, tokenizer_b.id_to_piece(n)) for n in b_ids]
    b_bytes = [
        (
            bytes([int(p[1:-1], 16)])
            if tokenizer_b.is_byte(n)
            else p.replace("▁", " ").encode()
        )
        for n, p in pieces
    ]
    if b"".join(b_bytes) != b" " + text.encode():
        return []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (encoding.tokens, b_bytes)
    ]
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    grouped_ids = []
    for ids, token_ends in zip((encoding.ids, b_ids), end_offsets):
        group_ends = [
            index + 1 for index, end in enumerate(token_ends) if end in shared_offsets
        ]
        grouped_ids.append(
            [ids[start:stop] for start, stop in pairwise([0, *group_ends])]
        )
    return list(zip(*grouped_ids))


def reference_report(rows: list[tuple]) -> list[tuple]:
    groups_by_doc = [reference_groups(text) for _, text in rows]
    links_by_doc = [
        Counter((x, y) for a, b in groups for x in a for y in b)
        for groups in groups_by_doc
    ]
    doc_freqs = Counter(pair for links in links_by_doc for pair in links)
    max_doc_freq = defaultdict(int)
    report = []
    for (x, _), count in doc_freqs.items():
        max_doc_freq[x] = max(max_doc_freq[x], count)
    for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
        )
        n_best = sum(
            n for pair, n in links.items() if doc_freqs[pair] == max_doc_freq[pair[0]]
        )
        count_sum = sum(n * doc_freqs[pair] for pair, n in links.items())
        report.append(
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return report


def plain_symbols(text: str) -> bytes:
    return np.array(
        [n for a, b in reference_groups(text) for n in (*a, *(~n for n in b))],
        SYMBOL_DTYPE,
    ).tobytes()


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS | st.just("a ▁ b") | st.just(""), min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = libraries()[2].encode(pa.array([f" {text}".encode() for text in texts]))
    assert actual.to_pylist() == list(map(plain_symbols, texts))


def test_empty_text_after_unseen_word_has_no_tokens():
    encoder = PairEncoder(*(Path(file).read_bytes() for file in files()))
    for texts in (["hello", "", "world"], ["", "hello"]):
        actual = encoder.encode(pa.array([f" {text}".encode() for text in texts]))
        assert actual.to_pylist() == list(map(plain_symbols, texts))


def test_null_and_empty_texts_do_not_affect_counts(spark):
    rows = [(0, "hello"), (1, None), (2, ""), (3, "ends in a space ")]
    aligned_df = align_tokens(
        make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1),
        TokenizerPair(spark, *files()),
    )
    assert collect_sorted(queries.alignment_report(aligned_df)) == reference_report(
        rows
    )


@settings(deadline=None)
@given(TEXTS, st.lists(st.floats(0, 1), min_size=2, max_size=8))
def test_fragment_merge_is_associative_and_matches_reference(text, split_fractions):
    size = len(text.encode()) + 1
    symbols = np.frombuffer(plain_symbols(text), SYMBOL_DTYPE)
    offsets = sorted([0, size, *(int(fraction * size) for fraction in split_fractions)])
    fragments = [
        build_fragment(symbols, libraries()[2].lengths, 0, *bounds)
        for bounds in pairwise(offsets)
    ]
    merged = reduce(Fragment.then, fragments, Fragment())
    assert merged == reduce(
        lambda acc, fragment: fragment.then(acc), reversed(fragments), Fragment()
    )
    assert (
        b"".join(run for _, run in INITIAL_FRAGMENT.then(merged).closed)
        == symbols.tobytes()
        and not merged.suffix
    )


def test_tokenizer_alignment_matches_reference(spark, usual_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(usual_dir, "documents")
    ]
    assert collect_sorted(queries.tokenizer_alignment(spark, usual_dir)) == sorted(
        reference_report(rows)
    )


def test_edge_cases_match_reference_with_small_chunks_and_low_broadcast_limit(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "▁",
        prose(rng, 150, "dd"),
        prose(rng, 40) + "▁",
        "語😀" * 200,
        "a " + " " * 300,
        "-" * 999,
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(10)]
    rows = [
        *enumerate(texts),
        (None, texts[4]),
        (4, texts[4]),
        (99, "short"),
        (99, "short"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumnRenamed("node", "window")
    aligned_df = align_tokens(
        docs_df, TokenizerPair(spark, *files()), chunk_bytes=31, fan_in=4
    )
    assert_same_rows(
        collect_sorted(queries.alignment_report(aligned_df, broadcast_pairs=40)),
        reference_report(rows),
    )
    group_rows = collect_sorted(
        with_token_groups(aligned_df.filter("doc_id IS NULL")), "end", "groups"
    )
    assert [
        (group["a"], group["b"]) for _, groups in group_rows for group in groups
    ] == reference_groups(texts[4])


def test_counts_links_in_large_group_without_materializing_them(spark):
    symbols = np.repeat(
        np.array([5, 6, ~7, 5, ~8], SYMBOL_DTYPE), [100_000, 1, 200_000, 1, 1]
    ).tobytes()
    aligned_df = make_df(
        spark,
        "serial bigint, doc_id bigint, is_split boolean, symbols binary",
        [(0, 1, False, symbols)],
    )
    n_links = 100_001 * 200_000 + 1
    assert collect_sorted(score_links(aligned_df, count_pairs(aligned_df))) == [
        (0, 1, 100_002, 200_001, 2, n_links, n_links, n_links)
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_and_null_only_input(spark, texts):
    aligned_df = align_tokens(documents(spark, texts), TokenizerPair(spark, *files()))
    assert collect_sorted(queries.alignment_report(aligned_df)) == [
        (0, 0, 0, 0, 0, 0, 0, "")
    ] * len(texts)
