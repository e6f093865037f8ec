"""Count how token ids from two tokenizers co-occur in the aligned groups of a corpus.

A link is an A token and a B token in the same group. Id pairs are counted by document frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnull,
    length,
    shiftleft,
    shiftright,
    when,
)

from deskloom.llm.batches import lengths_to_offsets
from deskloom.llm.fragments import side_bounds
from deskloom.llm.token_alignment import flatten_symbols
from deskloom.sources.scratch import stage

# Limit on how many of the most frequent pairs are broadcast, at 17 bytes each. The rest are joined.
MAX_BROADCAST_PAIRS = 1 << 20

# A run's index in its batch and two ids are packed into a 64-bit key, limiting a vocabulary to 2 ** 21 ids.
_ID_BITS = 21
_PAIR_MASK = (1 << 2 * _ID_BITS) - 1
# Groups with more links than this are counted from their distinct ids instead of enumerating every link.
_LISTED_LINKS = 64
_MAX_BUFFERED_PAIRS = 1 << 20
_SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


def count_pairs(runs: DataFrame) -> DataFrame:
    """Count `documents` per linked `a_id` and `b_id` from `align_tokens`; `is_best` flags each A id's top pair.

    All ties are flagged, and duplicate rows count as separate documents. Tasks pre-aggregate before
    the shuffle, except for split texts, whose pairs are first deduplicated across their runs.
    """
    partial_counts = runs.select("serial", "is_split", "symbols").mapInArrow(
        _count_partition_pairs, "serial bigint, pair bigint, n bigint"
    )
    per_text = partial_counts.groupBy("serial", "pair").agg(
        when(isnull("serial"), F.sum("n")).otherwise(1).alias("n")
    )
    id_columns = shiftright("pair", _ID_BITS).alias("a_id"), (
        col("pair") % (1 << _ID_BITS)
    ).alias("b_id")
    counts = per_text.groupBy(*id_columns).agg(F.sum("n").alias("documents"))
    # Each window partition has at most one row per B id.
    max_documents = F.max("documents").over(Window.partitionBy("a_id"))
    return stage(counts.withColumn("is_best", col("documents") == max_documents))


def score_links(
    runs: DataFrame, counts: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Compute `n_a`, `n_b`, `n_groups` and `n_links` per `serial` and `doc_id`, along with `n_best` (links
    whose pair is flagged best in `counts`) and `count_sum` (pair document counts summed over all links).

    Texts without tokens score zero, and pairs missing from `counts` add nothing to the last two metrics.
    """
    pair_key = shiftleft(col("a_id").cast("bigint"), _ID_BITS) + col("b_id")
    counts = counts.select(pair_key.alias("pair"), "documents", "is_best")
    is_common = col("documents") >= _broadcast_count_threshold(
        counts, max_broadcast_pairs
    )
    common = [
        column.to_numpy()
        for column in counts.filter(is_common).toArrow().sort_by("pair").columns
    ]
    score_partition = partial(
        _score_partition, common=runs.sparkSession.sparkContext.broadcast(common)
    )
    metrics = [*_SIZE_COLUMNS, "n_best", "count_sum"]
    key_schema = f"serial bigint, doc_id {dict(runs.dtypes)['doc_id']}"
    schema = f"{key_schema}, {' bigint, '.join(metrics)} bigint, rare array<struct<pair: bigint, links: bigint>>"
    scored = stage(
        runs.select("serial", "doc_id", "symbols").mapInArrow(score_partition, schema)
    )
    rare_scores = (
        scored.select("serial", "doc_id", inline("rare"))
        .join(counts.filter(~is_common), "pair")
        .selectExpr(
            "serial",
            "doc_id",
            "if(is_best, links, 0) AS n_best",
            "documents * links AS count_sum",
        )
    )
    partial_scores = scored.drop("rare").unionByName(
        rare_scores, allowMissingColumns=True
    )
    return partial_scores.groupBy("serial", "doc_id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def _broadcast_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return a power-of-two document count threshold that at most `limit` pairs meet."""
    histogram = sorted(
        counts.groupBy(length(F.bin("documents"))).count().collect(), reverse=True
    )
    return next(
        (
            2**bits
            for (bits, _), n_pairs in zip(
                histogram, accumulate(n for _, n in histogram)
            )
            if n_pairs > limit
        ),
        1,
    )


def _sum_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, inverse, np.concatenate(counts))
    return unique_keys, totals


def _count_links_per_run(
    run_offsets: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run index, pair key and link count of each run's distinct pairs, ordered by run."""
    side_offsets = side_bounds(symbols)
    a_starts = side_offsets[:-1:2]
    b_starts = side_offsets[1::2]
    sizes = np.diff(side_offsets)
    run_keys = np.repeat(
        np.arange(len(run_offsets) - 1) << 2 * _ID_BITS,
        np.diff(np.searchsorted(a_starts, run_offsets)),
    )
    is_small_group = sizes[::2] * sizes[1::2] <= _LISTED_LINKS
    group_ids = np.repeat(np.arange(len(a_starts)), sizes[::2])
    links_per_token = (sizes[1::2] * is_small_group)[group_ids]
    link_offsets = lengths_to_offsets(links_per_token)
    keys = np.repeat(
        run_keys[group_ids] | symbols[symbols >= 0].astype(np.int64) << _ID_BITS,
        links_per_token,
    )
    keys |= ~symbols[
        np.repeat(b_starts[group_ids] - link_offsets[:-1], links_per_token)
        + np.arange(link_offsets[-1])
    ]
    partial_counts = [np.unique(keys, return_counts=True)]
    for group_id in np.flatnonzero(~is_small_group):
        sides = np.split(
            symbols[side_offsets[2 * group_id] : side_offsets[2 * group_id + 2]].astype(
                np.int64
            ),
            [sizes[2 * group_id]],
        )
        (a_ids, a_counts), (b_symbols, b_counts) = (
            np.unique(side, return_counts=True) for side in sides
        )
        partial_counts.append(
            (
                (run_keys[group_id] | a_ids[:, None] << _ID_BITS | ~b_symbols).ravel(),
                np.kron(a_counts, b_counts),
            )
        )
    keys, link_counts = (
        _sum_by_key(*zip(*partial_counts))
        if len(partial_counts) > 1
        else partial_counts[0]
    )
    return keys >> 2 * _ID_BITS, keys & _PAIR_MASK, link_counts


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def aggregate_buffer(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        pairs, doc_counts = _sum_by_key(*zip(*buffer))
        return pa.record_batch(
            {"serial": pa.nulls(len(pairs), pa.int64()), "pair": pairs, "n": doc_counts}
        )

    buffer = []
    for batch in batches:
        run_indices, pairs, link_counts = _count_links_per_run(
            *flatten_symbols(batch["symbols"])
        )
        is_split = batch["is_split"].to_numpy(zero_copy_only=False)[run_indices]
        yield pa.record_batch(
            {
                "serial": batch["serial"].take(run_indices[is_split]),
                "pair": pairs[is_split],
                "n": link_counts[is_split],
            }
        )
        buffer.append(np.unique(pairs[~is_split], return_counts=True))
        if sum(len(pairs) for pairs, _ in buffer) >= _MAX_BUFFERED_PAIRS:
            yield aggregate_buffer(buffer)
            buffer = []
    if buffer:
        yield aggregate_buffer(buffer)


def _score_partition(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    common_pairs, doc_counts, is_best = (
        np.append(column, sentinel)
        for column, sentinel in zip(common.value, (_PAIR_MASK + 1, 0, 0))
    )
    for batch in batches:
        run_offsets, symbols = flatten_symbols(batch["symbols"])
        run_indices, pairs, link_counts = _count_links_per_run(run_offsets, symbols)
        lookup_indices, pair_offsets = np.searchsorted(
            common_pairs, pairs
        ), np.searchsorted(run_indices, np.arange(len(run_offsets)))
        is_rare = common_pairs[lookup_indices] != pairs
        side_offsets = side_bounds(symbols)
        group_offsets = np.searchsorted(side_offsets[:-1:2], run_offsets)
        n_a = np.diff(lengths_to_offsets(np.diff(side_offsets)[::2])[group_offsets])
        columns = {
            "n_a": n_a,
            "n_b": np.diff(run_offsets) - n_a,
            "n_groups": np.diff(group_offsets),
        }
        weights = {
            "n_links": 1,
            "n_best": is_best[lookup_indices] * ~is_rare,
            "count_sum": doc_counts[lookup_indices] * ~is_rare,
        }
        columns |= {
            name: np.diff(lengths_to_offsets(link_counts * weight)[pair_offsets])
            for name, weight in weights.items()
        }
        rare_pairs = pa.StructArray.from_arrays(
            [pairs[is_rare], link_counts[is_rare]], ["pair", "links"]
        )
        columns["rare"] = pa.ListArray.from_arrays(
            lengths_to_offsets(is_rare)[pair_offsets], rare_pairs
        )
        yield pa.record_batch(
            {"serial": batch["serial"], "doc_id": batch["doc_id"]} | columns
        )
