"""Byte-level BPE tokenization using tiktoken and a custom rank file."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from deskloom.functions.expressions import ColumnOrName
from deskloom.llm.batches import (
    limit_arrow_batch_size,
    list_lengths,
    lengths_to_offsets,
    utf8,
)

# Pre-tokenization pattern that splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 16

# No SPLIT_PATTERN match crosses from non-whitespace to whitespace, or from a letter or digit
# to punctuation. The character classes are narrow enough to be stable across Unicode versions.
_SAFE_SPLIT_PATTERN = (
    r"\P{White_Space}(?=\p{White_Space})|[0-9A-Za-zぁ-ゖ一-龥](?=\p{P})"
)
# A whitespace run that is a single SPLIT_PATTERN match and may be long enough to overflow tiktoken's regex stack.
_LONG_WHITESPACE_PATTERN = (
    r"((?<!\p{White_Space})\p{White_Space}{1000,}(?!\P{White_Space}))"
)
_NO_SPLIT_PATTERN = "(?s).+"


@dataclass(frozen=True)
class BytePairCodec:
    """Encodes and decodes columns. The rank file is read once and broadcast, so executors need no local copy."""

    rank_lines: Broadcast
    piece_chars: int = CHUNK_CHARS

    @classmethod
    def load(
        cls, spark: SparkSession, rank_file: str, piece_chars: int = CHUNK_CHARS
    ) -> BytePairCodec:
        """Load a codec from a local `rank_file` with a base64-encoded token and its rank on each line."""
        limit_arrow_batch_size(spark)
        return cls(
            spark.sparkContext.broadcast(Path(rank_file).read_bytes()), piece_chars
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids, matching tiktoken's output without special tokens.

        Null or empty text yields an empty array. Long text is encoded in chunks of about `piece_chars`
        characters, split only at guaranteed token boundaries. Invalid UTF-8 is replaced with U+FFFD.
        """
        encoder = _Encoder(self.rank_lines, self.piece_chars)

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _to_list_array([encoder.encode(data) for data in texts.to_pylist()])

        return encode(utf8(text))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to raw bytes, which may end in a partial UTF-8 character.

        A null array yields empty bytes. An array containing a null or unknown id yields null.
        """
        encoder = _Encoder(self.rank_lines, self.piece_chars)

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            spans = pairwise(lengths_to_offsets(list_lengths(id_lists)))
            return pa.array(
                [encoder.decode(flat_ids[start:end]) for start, end in spans],
                pa.binary(),
            )

        return decode(ids)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return `token_ids` as in `encode`, plus SHA-256 digests of the ids and the decoded bytes, in one pass.

        The ids are hashed as little-endian 32-bit integers.
        """
        encoder = _Encoder(self.rank_lines, self.piece_chars)

        def encode_with_digests(data: bytes) -> tuple[np.ndarray, str, str]:
            ids = encoder.encode(data)
            return (
                ids,
                hashlib.sha256(ids.astype("<u4")).hexdigest(),
                hashlib.sha256(encoder.decode(ids)).hexdigest(),
            )

        @arrow_udf("token_ids array<int>, ids_sha256 string, decoded_sha256 string")
        def round_trip(texts: pa.Array) -> pa.Array:
            # Copies of a document upsampled by data mixing are adjacent, so one cache entry is enough.
            ids, *digests = zip(
                *map(lru_cache(maxsize=1)(encode_with_digests), texts.to_pylist())
            )
            field_names = ["token_ids", "ids_sha256", "decoded_sha256"]
            return pa.StructArray.from_arrays(
                [_to_list_array(ids), *map(pa.array, digests)], field_names
            )

        return round_trip(utf8(text))


def tokenize(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace `token_ids`, the encoding of each row's `text`.

    All rows are preserved, including duplicates. Empty input yields an empty result.
    """
    return docs.withColumn("token_ids", codec.encode("text"))


class _Encoder:
    """Per-task encoder and decoder that parses the ranks lazily on the executor."""

    def __init__(self, rank_lines: Broadcast, piece_chars: int):
        self.rank_lines = rank_lines
        self.piece_chars = piece_chars
        self.by_pattern: dict[str, tiktoken.Encoding] = {}

    def encode(self, data: bytes) -> np.ndarray:
        chunks = self._pieces(data.decode(errors="replace"))
        ids = (
            self._encoding(pattern).encode_ordinary(chunk) for chunk, pattern in chunks
        )
        return _concat_ids([np.array(chunk_ids, np.int32) for chunk_ids in ids])

    def decode(self, ids: np.ndarray) -> bytes | None:
        chunks = (
            ids[start : start + self.piece_chars]
            for start in range(0, len(ids), self.piece_chars)
        )
        try:
            return b"".join(
                self._encoding(SPLIT_PATTERN).decode_bytes(chunk.tolist())
                for chunk in chunks
            )
        except (KeyError, OverflowError):
            return None

    def _pieces(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield (chunk, split pattern) pairs that can be encoded independently without changing the tokens."""
        start = 0
        while len(text) - start > self.piece_chars:
            boundary = regex.search(
                _SAFE_SPLIT_PATTERN, text, pos=start + self.piece_chars
            )
            end = boundary.end() if boundary else len(text)
            for index, chunk in enumerate(
                regex.split(_LONG_WHITESPACE_PATTERN, text[start:end])
            ):
                yield chunk, _NO_SPLIT_PATTERN if index % 2 else SPLIT_PATTERN
            start = end
        yield text[start:], SPLIT_PATTERN

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self.by_pattern:
            fields = self.rank_lines.value.split()
            ranks = dict(
                zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
            )
            self.by_pattern[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self.by_pattern[pattern]


def _to_list_array(ids: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in ids]), _concat_ids(ids)
    )


def _concat_ids(ids: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int32), *ids])
