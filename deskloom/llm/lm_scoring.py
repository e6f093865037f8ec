"""Score text with a distributed n-gram language model that scales with its corpus.

No n-grams are pruned. They are range-partitioned into shards of roughly equal load, each stored as
an Elias-Fano trie, so a very frequent word or phrase spans several shards. Each text block sends
each of its distinct n-grams to the owning shard once and receives quantized probabilities.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from deskloom.llm.batches import lengths_to_offsets
from deskloom.llm.ngram_trie import (
    NgramTrie,
    Smoothing,
    build_trie,
    distinct_ngrams,
    memory_map_levels,
)
from deskloom.llm.parcels import pack, unpack
from deskloom.llm.relays import MESSAGE_SCHEMA, MergedRequests, Route, route
from deskloom.llm.token_blocks import (
    FIRST_WORD_ID,
    TokenBlock,
    Vocabulary,
    count_words,
    look_up_words,
    choose_shard_count,
    token_blocks,
    with_parcels,
)
from deskloom.operators.ordering import with_row_number
from deskloom.sources.scratch import get_checkpoint_dir, stage

# Caps the broadcast size of the shard boundaries (8 bytes per word). Past this limit, shards grow instead.
MAX_SHARDS = 1 << 20

_SAMPLES_PER_SHARD = 32
# Placeholder for a context's continuations in other shards, so its total count is the same in every shard.
_OTHER_SHARD_WORD_ID = FIRST_WORD_ID - 1
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """Model settings: the n-gram `order` (at least 2) and `smoothing`.

    The other fields do not affect scores. `block_bytes` and `shard_size` (n-grams or words per shard) bound
    task memory. With more than `fan_out` shards, requests are routed through relays to avoid small messages.
    """

    order: int = 3
    smoothing: Smoothing = Smoothing()
    block_bytes: int = 5 << 20
    shard_size: int = 1 << 20
    fan_out: int = 1 << 10


@dataclass(frozen=True)
class LanguageModel:
    """A sharded model: its `vocabulary`, shard boundary n-grams (`cuts`), and per-shard `levels` in `tries`."""

    settings: NgramSettings
    vocabulary: Vocabulary
    cuts: np.ndarray
    tries: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.vocabulary.shards.write.parquet(f"{path}/vocabulary")
        self.tries.write.parquet(f"{path}/tries")
        metadata = json.dumps(
            [asdict(self.settings), self.vocabulary[1:], self.cuts.tolist()]
        )
        self.tries.sparkSession.createDataFrame(
            pa.table({"facts": [metadata]})
        ).write.text(f"{path}/facts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        settings, totals, cuts = json.loads(spark.read.text(f"{path}/facts").first()[0])
        settings = NgramSettings(
            **settings | {"smoothing": Smoothing(**settings["smoothing"])}
        )
        vocabulary = Vocabulary(spark.read.parquet(f"{path}/vocabulary"), *totals)
        return cls(
            settings,
            vocabulary,
            np.array(cuts, np.int64),
            spark.read.parquet(f"{path}/tries"),
        )


def train_language_model(
    docs: DataFrame, settings: NgramSettings = NgramSettings()
) -> LanguageModel:
    """Train a model on the full text of `docs`. Duplicate rows all count; empty input gives an empty model."""
    blocks = token_blocks(docs, lit(True), settings.order - 1, settings.block_bytes)
    vocabulary, blocks = count_words(blocks, settings.shard_size, settings.fan_out)
    cuts = docs.sparkSession.sparkContext.broadcast(
        _compute_shard_boundaries(blocks, settings)
    )

    def build_levels(messages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": messages["shard"][:1],
                "levels": [_Shard(messages).levels(cuts.value, settings)],
            }
        )

    messages = _route_ngrams(blocks, cuts, settings.fan_out).parcels
    tries = messages.groupBy("shard").applyInArrow(
        build_levels, "shard bigint, levels binary"
    )
    return LanguageModel(settings, vocabulary, cuts.value, stage(tries))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` for each row of `docs`.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. `score` is
    the log10 probability of the tokens under the model. `base_score` is the same under the add-one smoothed
    unigram model that longer contexts back off to. `train_tokens` is the number of training tokens, and
    `n_known` is the number of the text's tokens seen in training.

    Null or empty text has only the end-of-text token. Long text is scored in full, in overlapping chunks
    distributed across tasks. Rows with a null or duplicate ID are scored separately, other columns are
    ignored, and empty input produces empty output. An empty model scores every text as 0.
    """
    settings = model.settings
    blocks = token_blocks(docs, lit(False), settings.order - 1, settings.block_bytes)
    blocks = look_up_words(blocks, model.vocabulary, settings.fan_out)
    return _scores(blocks, model.vocabulary, model.cuts, settings, model.tries).drop(
        "trains"
    )


def train_and_score(
    docs: DataFrame, trains: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Train on rows where `trains` is true, and return the `score_texts` columns plus `trains` for all rows.

    This is half the work of two separate calls, as the n-grams that build a shard's trie also query it.
    """
    blocks = token_blocks(docs, trains, settings.order - 1, settings.block_bytes)
    vocabulary, blocks = count_words(blocks, settings.shard_size, settings.fan_out)
    return _scores(
        blocks,
        vocabulary,
        _compute_shard_boundaries(blocks, settings),
        settings,
        tries=None,
    )


def _compute_shard_boundaries(blocks: DataFrame, settings: NgramSettings) -> np.ndarray:
    """Return quantiles of an n-gram sample, one row per word position. They only affect load balancing."""
    n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    n_shards = min(
        choose_shard_count(blocks, n_tokens, settings.shard_size), MAX_SHARDS
    )
    sampler = partial(
        _sample_ngrams,
        order=settings.order,
        rate=min(_SAMPLES_PER_SHARD * n_shards / max(n_tokens, 1), 1),
    )
    sample = blocks.select("block", "tokens", "replies").mapInArrow(
        sampler, "ngram array<bigint>"
    )
    # Salt the sort key to spread samples of a very frequent n-gram across tasks.
    ranked_df = with_row_number(
        stage(sample.withColumn("salt", monotonically_increasing_id())),
        ["ngram", "salt"],
    )
    cuts = ranked_df.filter(col("position") % _SAMPLES_PER_SHARD == 0).toArrow()[
        "ngram"
    ]
    return np.unique(
        cuts.combine_chunks().flatten().to_numpy().reshape(-1, settings.order), axis=0
    ).T


def _route_ngrams(blocks: DataFrame, cuts: Broadcast, fan_out: int) -> Route:
    def build_requests(width: int) -> DataFrame:
        partitioner = partial(_partition_ngrams, cuts=cuts, width=width)
        return blocks.select("block", "tokens", "replies").mapInArrow(
            partitioner, MESSAGE_SCHEMA
        )

    def merge_requests(messages: pa.Table, width: int) -> MergedRequests:
        shard = _Shard(messages)
        outgoing = _build_ngram_messages(shard.ngrams, shard.counts, cuts.value, width)
        return MergedRequests(
            *outgoing, shard.starts, np.split(shard.asked, shard.ends[:-1])
        )

    return route(build_requests, merge_requests, cuts.value.shape[1] + 1, fan_out)


def _scores(
    blocks: DataFrame,
    vocabulary: Vocabulary,
    cuts: np.ndarray,
    settings: NgramSettings,
    tries: DataFrame | None,
) -> DataFrame:
    spark = blocks.sparkSession
    broadcast_cuts = spark.sparkContext.broadcast(cuts)
    checkpoint_url = urlparse(get_checkpoint_dir(spark))
    mmap_dir = checkpoint_url.path if checkpoint_url.scheme in ("", "file") else None

    def handle_requests(table: pa.Table) -> pa.Table:
        return _query_shard(table, broadcast_cuts.value, settings, mmap_dir)

    routing = _route_ngrams(blocks, broadcast_cuts, settings.fan_out)
    messages = (
        routing.parcels
        if tries is None
        else routing.parcels.unionByName(tries, allowMissingColumns=True)
    )
    responses = routing.back(
        messages.groupBy("shard").applyInArrow(
            handle_requests, "block bigint, parcel binary"
        )
    )
    scorer = partial(
        _score_blocks,
        settings=settings,
        unigram_total=vocabulary.n_tokens + vocabulary.n_words + 1,
    )
    row_type = blocks.schema["pieces"].dataType.elementType.simpleString()
    blocks_with_responses = with_parcels(
        blocks.select("block", "pieces", "tokens", "replies"), responses, "answers"
    )
    return (
        blocks_with_responses.mapInArrow(scorer, f"row {row_type}, {_SCORE_SCHEMA}")
        .groupBy("row.serial", "row.doc_id", "row.trains")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_tokens", "n_known")),
            lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            *(F.sum(name).alias(name) for name in ("base_score", "score")),
        )
        .drop("serial")
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[TokenBlock, pa.RecordBatch]]:
    for row in (
        batch.slice(row_idx, 1)
        for batch in batches
        for row_idx in range(batch.num_rows)
    ):
        yield TokenBlock(row["tokens"][0].as_py(), row["replies"][0].as_py()), row


def _extract_ngrams(block: TokenBlock, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted distinct n-grams and the index of the n-gram starting at each token."""
    ids, ranks = np.unique(block.ids, return_inverse=True)
    columns = [ranks.astype(np.int32)[codes] for codes in block.followers(order)]
    unique_idx, inverse = distinct_ngrams(columns)
    return np.array([ids[column[unique_idx]] for column in columns]), inverse


def _sample_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, rate: float
) -> Iterator[pa.RecordBatch]:
    for block, row in _iter_blocks(batches):
        is_sampled = (
            np.random.default_rng(row["block"][0].as_py()).random(len(block.codes))
            < rate
        )
        ngrams = np.array(
            [block.ids[codes[is_sampled]] for codes in block.followers(order)]
        )
        yield pa.record_batch(
            {"ngram": pa.array(ngrams.T.tolist(), pa.list_(pa.int64()))}
        )


def _sort_keys(ngrams: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(ngrams.T, ">u8").view(f"S{8 * len(ngrams)}").ravel()


def _mask_suffixes(ngrams: np.ndarray, prefix_len: int, fill_value: int) -> np.ndarray:
    """Replace all but the first `prefix_len` words of each n-gram with `fill_value`."""
    return np.where(np.arange(len(ngrams))[:, None] < prefix_len, ngrams, fill_value)


def _partition_ngrams(
    batches: Iterator[pa.RecordBatch], cuts: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    for block, row in _iter_blocks(batches):
        ngrams, inverse = _extract_ngrams(block, len(cuts.value))
        is_counted = block.places() < block.per_token(
            (block.lengths - block.tails) * block.trains
        )
        counts = np.bincount(inverse[is_counted], minlength=ngrams.shape[1])
        shards, payloads = _build_ngram_messages(ngrams, counts, cuts.value, width)
        yield pa.record_batch(
            {
                "shard": shards,
                "block": pa.repeat(row["block"][0], len(shards)),
                "parcel": payloads,
            }
        )


def _build_ngram_messages(
    ngrams: np.ndarray, counts: np.ndarray, cuts: np.ndarray, width: int
) -> tuple[np.ndarray, list[bytes]]:
    """Pack the sorted distinct `ngrams` and their training `counts` into one message per range of `width` shards.

    When `width` is 1, a message also carries the out-of-shard counts of the contexts at both shard boundaries.
    """
    cuts = cuts[:, width - 1 :: width]
    # Skip boundaries whose first word is outside the n-grams' range: they neither split them nor share a context.
    first, last = np.searchsorted(cuts[0], [ngrams[0, 0], ngrams[0, -1] + 1])
    cuts, order = cuts[:, first:last], len(cuts)
    # For each boundary: its contexts' lower bounds (shortest first), the boundary itself, then their upper bounds.
    search_keys = [
        _mask_suffixes(cuts, prefix_len, 0) for prefix_len in range(1, order + 1)
    ]
    search_keys += [
        _mask_suffixes(cuts, prefix_len, np.iinfo(np.int64).max)
        for prefix_len in range(order - 1, 0, -1)
    ]
    positions = np.searchsorted(
        _sort_keys(ngrams), np.array(list(map(_sort_keys, search_keys)))
    )
    outside_counts = np.zeros((2 * order - 2, last - first + 1), np.int64)
    if width == 1:
        outside_counts[: order - 1, 1:], outside_counts[order - 1 :, :-1] = np.split(
            np.diff(lengths_to_offsets(counts)[positions], axis=0), 2
        )
    bounds = np.concatenate([[0], positions[order - 1], [len(counts)]])
    ranges = np.flatnonzero((np.diff(bounds) > 0) | outside_counts.any(axis=0))
    payloads = []
    for idx in ranges:
        span = slice(bounds[idx], bounds[idx + 1])
        first_word_deltas = np.diff(ngrams[0, span], prepend=0)
        payloads.append(
            pack(
                bounds[[idx]],
                outside_counts[:, idx],
                counts[span],
                first_word_deltas,
                *ngrams[1:, span],
            )
        )
    return first + ranges, payloads


class _Shard:
    """The messages for one range, merged into sorted distinct `ngrams` and their training `counts`."""

    def __init__(self, messages: pa.Table):
        self.number = messages["shard"][0].as_py()
        self.starts, outside_counts, counts, deltas, *columns = zip(
            *map(unpack, messages["parcel"].to_pylist())
        )
        self.outside = np.sum(outside_counts, axis=0)
        self.ends = np.cumsum(list(map(len, counts)))
        columns = [
            np.concatenate(words) for words in (list(map(np.cumsum, deltas)), *columns)
        ]
        unique_idx, self.asked = distinct_ngrams(columns)
        self.ngrams = np.array([words[unique_idx] for words in columns])
        self.counts = np.bincount(self.asked, np.concatenate(counts)).astype(np.int64)

    def levels(self, cuts: np.ndarray, settings: NgramSettings) -> bytes:
        ngrams = self.ngrams[:, self.counts > 0]
        counts = self.counts[self.counts > 0]
        outside_counts = {}
        prefix_lens = range(1, settings.order)
        contexts = [(self.number - 1, n) for n in prefix_lens] + [
            (self.number, n) for n in reversed(prefix_lens)
        ]
        for (boundary_idx, prefix_len), count in zip(contexts, self.outside):
            if count:
                ngram = tuple(
                    _mask_suffixes(
                        cuts[:, [boundary_idx]], prefix_len, _OTHER_SHARD_WORD_ID
                    ).ravel()
                )
                outside_counts[ngram] = outside_counts.get(ngram, 0) + count
        if outside_counts:
            new_ngrams, new_counts = (
                np.array(column).T for column in zip(*sorted(outside_counts.items()))
            )
            positions = np.searchsorted(_sort_keys(ngrams), _sort_keys(new_ngrams))
            ngrams = np.insert(ngrams, positions, new_ngrams, axis=1)
            counts = np.insert(counts, positions, new_counts)
        return build_trie(ngrams, counts, settings.smoothing)


def _query_shard(
    table: pa.Table, cuts: np.ndarray, settings: NgramSettings, mmap_dir: str | None
) -> pa.Table:
    """Look up the requested n-grams in the shard's saved trie, or build one from the requests if none exists."""
    requests = table.filter(table["parcel"].is_valid())
    responses = []
    if requests.num_rows:
        shard = _Shard(requests)
        saved_levels = (
            table["levels"].drop_null().to_pylist()
            if "levels" in table.column_names
            else []
        )
        trie = NgramTrie(
            memory_map_levels(
                saved_levels[0] if saved_levels else shard.levels(cuts, settings),
                mmap_dir,
            )
        )
        codes = trie.look_up(shard.ngrams)
        responses = [
            pack(start, *codes[:, idx])
            for start, idx in zip(shard.starts, np.split(shard.asked, shard.ends))
        ]
    return pa.table(
        {"block": requests["block"], "parcel": pa.array(responses, pa.binary())}
    )


def _score_blocks(
    batches: Iterator[pa.RecordBatch], settings: NgramSettings, unigram_total: int
) -> Iterator[pa.RecordBatch]:
    weight_codebook = settings.smoothing.values(absent=1)
    prob_codebook = settings.smoothing.values(absent=0)
    for block, row in _iter_blocks(batches):
        inverse = _extract_ngrams(block, settings.order)[1]
        offsets = block.places()
        counts = block.counts[block.codes]
        codes = np.zeros((2 * settings.order - 2, inverse.max() + 1), np.int32)
        for (start,), *response in map(unpack, row["answers"][0].as_py()):
            codes[:, start : start + len(response[0])] = response
        probs = (counts + 1) / unigram_total
        unigram_log_probs = np.log10(probs)
        for context_len, (weight_codes, prob_codes) in enumerate(
            zip(codes[::2], codes[1::2]), start=1
        ):
            tokens = np.flatnonzero(offsets >= context_len)
            context = inverse[tokens - context_len]
            probs[tokens] = (
                prob_codebook[prob_codes[context]]
                + weight_codebook[weight_codes[context]] * probs[tokens]
            )
        is_scored = offsets >= block.per_token(block.heads)
        terms = (
            np.ones_like(counts),
            np.sign(counts),
            unigram_log_probs,
            np.log10(np.minimum(probs, 1)),
        )
        sums = [np.add.reduceat(term * is_scored, block.starts) for term in terms]
        yield pa.record_batch(
            [row["pieces"].flatten(), *sums],
            ["row", "n_tokens", "n_known", "base_score", "score"],
        )
