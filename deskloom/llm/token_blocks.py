"""Encode a corpus as blocks of word ids, using a vocabulary sharded across tasks.

Each block dictionary-encodes its words and sends every distinct word once to the vocabulary shard
that counts it. The shards respond with corpus-wide ids and counts. Blocks are stored bucketed, so
joining them with the responses never shuffles their tokens.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskloom.llm.batches import (
    limit_arrow_batch_size,
    lengths_to_offsets,
    shuffle_partitions,
    utf8,
)
from deskloom.llm.parcels import pack, unpack
from deskloom.llm.relays import MESSAGE_SCHEMA, MergedRequests, Route, route
from deskloom.sources.buckets import read_bucketed, write_bucketed
from deskloom.sources.scratch import new_scratch_path, stage

# End-of-text marker, also used as context for the first word. Words are lowercased, so it cannot collide.
END = b"END"
# Id 0 is reserved for out-of-vocabulary words, and id 1 for the model's own use.
FIRST_WORD_ID = 2

_SPACE = re.compile(rb"\s")
# Sentinel block id for the rows that store the vocabulary itself.
_SAVED = -1


class Vocabulary(NamedTuple):
    """Training words and counts, stored as `n_shards` rows of `shard` and `parcel`, plus corpus totals."""

    shards: DataFrame
    n_shards: int
    n_words: int
    n_tokens: int


class TokenBlock:
    """One block's text chunks as dictionary `codes`, with the corpus-wide `ids` and `counts` of each code.

    Consecutive chunks of a long text overlap. The first `heads` tokens of a chunk are therefore
    context only, and n-grams that start in its last `tails` tokens belong to the next chunk.
    """

    def __init__(self, tokens: bytes, responses: list[bytes]):
        self.codes, self.lengths, self.heads, self.tails, self.trains = unpack(tokens)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.ids, self.counts = np.zeros((2, self.codes.max() + 1), np.int64)
        for code_deltas, ids, counts in map(unpack, responses):
            codes = np.cumsum(code_deltas)
            self.ids[codes], self.counts[codes] = ids, counts

    def per_token(self, chunk_values: np.ndarray) -> np.ndarray:
        return np.repeat(chunk_values, self.lengths)

    def places(self) -> np.ndarray:
        """Return each token's position within its chunk."""
        return np.arange(len(self.codes)) - self.per_token(self.starts)

    def followers(self, order: int) -> Iterator[np.ndarray]:
        """Yield the codes at offsets 0 to `order - 1` from every token, clamped to the end of its chunk."""
        last_indices = self.per_token(self.starts + self.lengths - 1)
        return (
            self.codes[
                np.minimum(np.arange(offset, len(last_indices) + offset), last_indices)
            ]
            for offset in range(order)
        )


def token_blocks(
    docs: DataFrame, trains: Column, overlap: int, block_bytes: int
) -> DataFrame:
    """Tokenize documents into one row per `block`, with `words`, `tokens` and each chunk's source row in `pieces`."""
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    trains = coalesce(trains, lit(False)).alias("trains")
    source_row = struct(monotonically_increasing_id().alias("serial"), "doc_id", trains)
    texts = docs.select(source_row.alias("row"), utf8("text").alias("text"))
    pieces_type = f"array<{texts.schema['row'].dataType.simpleString()}>"
    schema = StructType.fromDDL(
        f"pieces {pieces_type}, n_words bigint, n_tokens bigint, words binary, tokens binary"
    )
    tokenize = partial(
        _tokenize,
        overlap=overlap,
        block_bytes=block_bytes,
        schema=to_arrow_schema(schema),
    )
    blocks = texts.mapInArrow(tokenize, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    scratch_path = new_scratch_path(spark, "token-blocks")
    write_bucketed(
        blocks, scratch_path, ["block"], shuffle_partitions(spark), shuffle=False
    )
    return read_bucketed(spark, scratch_path, ["block"], blocks.schema.toNullable())


def count_words(
    blocks: DataFrame, words_per_shard: int, fan_out: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary of the training chunks, and the blocks with their lookup responses in `replies`."""
    n_entries = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_shards = choose_shard_count(blocks, n_entries, words_per_shard)
    requests = _route_words(blocks, n_shards, fan_out)
    responses = _build_lookup_responses(requests.parcels, n_shards)
    vocabulary_df = responses.where(col("block") == _SAVED)
    n_words, n_tokens = (
        total or 0
        for total in vocabulary_df.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    )
    vocabulary = Vocabulary(
        vocabulary_df.select("shard", "parcel"), n_shards, n_words, n_tokens
    )
    return vocabulary, with_parcels(
        blocks, requests.back(responses.where(col("block") != _SAVED))
    )


def look_up_words(blocks: DataFrame, vocabulary: Vocabulary, fan_out: int) -> DataFrame:
    """Attach lookup `replies` from an existing vocabulary. The blocks must not contain training chunks."""
    requests = _route_words(blocks, vocabulary.n_shards, fan_out)
    payloads = requests.parcels.unionByName(
        vocabulary.shards.withColumn("block", lit(_SAVED))
    )
    return with_parcels(
        blocks, requests.back(_build_lookup_responses(payloads, vocabulary.n_shards))
    )


def with_parcels(
    blocks: DataFrame, parcels: DataFrame, name: str = "replies"
) -> DataFrame:
    """Join each block with its list of payloads, whose combined size is bounded by the block's size."""
    return blocks.join(
        parcels.groupBy("block").agg(collect_list("parcel").alias(name)), "block"
    )


def choose_shard_count(rows: DataFrame, n_items: int, items_per_shard: int) -> int:
    """Return enough shards to respect `items_per_shard` and, unless they would be tiny, fill all shuffle partitions."""
    parallelism = min(
        2 * shuffle_partitions(rows.sparkSession), 64 * n_items // items_per_shard
    )
    return max(math.ceil(n_items / items_per_shard), parallelism, 1)


def _route_words(blocks: DataFrame, n_shards: int, fan_out: int) -> Route:
    def build_requests(width: int) -> DataFrame:
        partition_words = partial(_partition_words, n_shards=n_shards, width=width)
        return blocks.select("block", "words").mapInArrow(
            partition_words, MESSAGE_SCHEMA
        )

    def merge_requests(parcels: pa.Table, width: int) -> MergedRequests:
        words, totals, code_deltas, request_codes = _merge_word_payloads(parcels)
        return MergedRequests(
            *_build_word_payloads(words.to_pylist(), totals, n_shards, width),
            code_deltas,
            request_codes,
        )

    return route(build_requests, merge_requests, n_shards, fan_out)


def _build_lookup_responses(parcels: DataFrame, n_shards: int) -> DataFrame:
    schema = (
        "shard bigint, block bigint, parcel binary, n_words bigint, n_tokens bigint"
    )
    return stage(
        parcels.groupBy("shard").applyInArrow(
            lambda shard: _assign_word_ids(shard, n_shards), schema
        )
    )


def _pieces(
    text: bytes, overlap: int, chunk_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    """Lowercase a text, wrap it in END markers and split at whitespace into (chunk, head length, tail length)."""
    padded = b" ".join([END, text.lower(), END])
    start = 0
    context = []
    while boundary := _SPACE.search(padded, start + chunk_bytes):
        chunk = b" ".join([*context, padded[start : boundary.start()]]).rstrip()
        head_length = len(context) or 1
        context = chunk.rsplit(None, overlap)[-overlap:]
        start = boundary.start()
        yield chunk, head_length, len(context)
    yield b" ".join([*context, padded[start:]]), len(context) or 1, 1


def _tokenize(
    batches: Iterator[pa.RecordBatch], overlap: int, block_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
            for chunk in _pieces(text, overlap, max(block_bytes // 4, 1)):
                buffer.append((row, *chunk))
                if (buffered_bytes := buffered_bytes + len(chunk[0])) >= block_bytes:
                    yield _build_block_row(*zip(*buffer), schema)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_block_row(*zip(*buffer), schema)


def _build_block_row(
    rows: tuple, texts: tuple, heads: tuple, tails: tuple, schema: pa.Schema
) -> pa.RecordBatch:
    lengths, codes, words = _dictionary_encode_words(texts)
    is_training = np.array([row["trains"] for row in rows])
    is_after_context = np.arange(len(codes)) >= np.repeat(
        lengths_to_offsets(lengths)[:-1] + heads, lengths
    )
    counts = np.bincount(
        codes[is_after_context & np.repeat(is_training, lengths)], minlength=len(words)
    )
    # Assign the smallest codes to the most frequent words for better compression.
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    packed_tokens = pack(
        np.argsort(frequency_order)[codes],
        lengths,
        np.array(heads),
        np.array(tails),
        is_training,
    )
    packed_words = pack(
        b" ".join(words.take(frequency_order).to_pylist()), counts[frequency_order]
    )
    return pa.record_batch(
        [[list(rows)], [len(words)], [len(codes)], [packed_words], [packed_tokens]],
        schema=schema,
    )


def _dictionary_encode_words(
    texts: tuple[bytes, ...],
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each text's word count, each word's dictionary code, and the dictionary."""
    word_lists = pc.ascii_split_whitespace(
        pa.array(texts, pa.binary()).view(pa.string())
    )
    encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
    return np.diff(word_lists.offsets), encoded.indices.to_numpy(), encoded.dictionary


def _partition_words(
    batches: Iterator[pa.RecordBatch], n_shards: int, width: int
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        joined_words, counts = unpack(row["words"])
        shards, payloads = _build_word_payloads(
            joined_words.split(), counts, n_shards, width
        )
        yield pa.record_batch(
            {
                "shard": shards,
                "block": np.full(len(shards), row["block"]),
                "parcel": payloads,
            }
        )


def _build_word_payloads(
    distinct_words: list[bytes], counts: np.ndarray, n_shards: int, width: int
) -> tuple[np.ndarray, list[bytes]]:
    """Hash-partition words into ranges of `width` shards. Return the non-empty ranges and a payload for each."""
    words = np.array(distinct_words, object)
    range_ids = np.fromiter(map(zlib.crc32, words), np.int64) % n_shards // width
    order = np.argsort(range_ids, kind="stable")
    ranges, starts = np.unique(range_ids[order], return_index=True)
    partitions = np.split(order, starts[1:])
    return ranges, [
        pack(b" ".join(words[codes]), counts[codes], np.diff(codes, prepend=0))
        for codes in partitions
    ]


def _merge_word_payloads(
    parcels: pa.Table,
) -> tuple[pa.Array, np.ndarray, tuple, list[np.ndarray]]:
    """Return the distinct words, their total counts, and each payload's code deltas and merged word codes."""
    joined_words, counts, code_deltas = zip(*map(unpack, parcels["parcel"].to_pylist()))
    lengths, codes, words = _dictionary_encode_words(joined_words)
    totals = np.bincount(codes, np.concatenate(counts)).astype(np.int64)
    return words, totals, code_deltas, np.split(codes, np.cumsum(lengths)[:-1])


def _assign_word_ids(parcels: pa.Table, n_shards: int) -> pa.Table:
    """Assign ids by descending count and then by word, so they do not depend on input order."""
    shard = parcels["shard"][0].as_py()
    blocks = parcels["block"].to_pylist()
    words, totals, code_deltas, request_codes = _merge_word_payloads(parcels)
    ranked = pc.sort_indices(
        pa.table({"n": totals, "word": words}),
        [("n", "descending"), ("word", "ascending")],
    )
    vocab_codes = ranked.to_numpy()[: np.count_nonzero(totals)]
    ids = np.zeros_like(totals)
    ids[vocab_codes] = FIRST_WORD_ID + shard + n_shards * np.arange(len(vocab_codes))
    requests = zip(blocks, code_deltas, request_codes)
    responses = {
        block: pack(deltas, ids[codes], totals[codes])
        for block, deltas, codes in requests
        if block != _SAVED
    }
    if len(vocab_codes) and _SAVED not in blocks:
        responses[_SAVED] = pack(
            b" ".join(words.take(vocab_codes).to_pylist()),
            totals[vocab_codes],
            vocab_codes[:0],
        )
    shard_stats = {
        "shard": shard,
        "n_words": len(vocab_codes),
        "n_tokens": totals.sum(),
    }
    stats_columns = {
        name: np.full(len(responses), value) for name, value in shard_stats.items()
    }
    response_columns = {
        "block": pa.array(list(responses), pa.int64()),
        "parcel": pa.array(list(responses.values()), pa.binary()),
    }
    return pa.table(stats_columns | response_columns)
