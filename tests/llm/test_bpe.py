from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from deskloom.llm import queries
from deskloom.llm.bpe import SPLIT_PATTERN, BytePairCodec, tokenize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, read_table_rows, collect_sorted


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)


@pytest.fixture(scope="module")
def encode(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode


def test_documents_table_matches_tiktoken_and_round_trips(spark, usual_dir, encode):
    expected = []
    for row in read_table_rows(usual_dir, "documents"):
        ids = encode(row["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(data).hexdigest() for data in contents),
            )
        )
    digests_df = queries.token_digests(spark, usual_dir)
    assert get_physical_plan(digests_df).count("ArrowEvalPython") == 1
    assert collect_sorted(digests_df) == sorted(expected)


@pytest.mark.parametrize("piece_chars", [1, 7, 5000])
def test_chunking_preserves_token_ids(spark, rank_file, encode, piece_chars):
    rng = random.Random(piece_chars)
    fragments = [
        *"  \n\n\t\r\xa0\x1c\x85''.,-_sdt19é你好。🙂",
        "'ll",
        "'re",
        "the",
        "<|endoftext|>",
        " \n" * 600,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [prose(rng, 50_000), "a" * 100_000]
    actual = collect_sorted(
        tokenize(
            documents(spark, texts), BytePairCodec.load(spark, rank_file, piece_chars)
        )
    )
    assert [row[-1] for row in actual] == [encode(text) for text in texts]


def test_whitespace_run_too_long_for_tiktoken_round_trips(spark, rank_file):
    codec = BytePairCodec.load(spark, rank_file)
    tokenized_df = tokenize(documents(spark, ["a" + " " * 1_200_000 + "b"]), codec)
    ((text, decoded),) = collect_sorted(
        tokenized_df.select("text", codec.decode("token_ids"))
    )
    assert decoded == text.encode()


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, rank_file, encode):
    id_lists = [encode("🧿")[:1], None, [], [10**6], [-3], [None]]
    df = make_df(spark, "n int, ids array<int>", list(enumerate(id_lists)))
    partial_char, *rest = (
        data
        for _, data in collect_sorted(
            df.select("n", BytePairCodec.load(spark, rank_file).decode("ids"))
        )
    )
    assert 0 < len(partial_char) < 4 and "🧿".encode().startswith(partial_char)
    assert rest == [b"", b"", None, None, None]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(
    spark, rank_file, encode
):
    codec = BytePairCodec.load(spark, rank_file)
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, None), (1, ""), (2, "hi"), (2, "hi")])
    )
    actual = collect_sorted(
        tokenize(docs_df.withColumnRenamed("row", "token_ids"), codec),
        "doc_id",
        "token_ids",
    )
    assert actual == [(None, []), (1, []), (2, encode("hi")), (2, encode("hi"))]
    assert queries.token_round_trip(documents(spark, [])).collect() == []
