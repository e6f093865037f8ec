"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

A fingerprint is split into segments, and each segment indexes a table. The segment radii are chosen
so that two fingerprints within the maximum Hamming distance must be within the radius in at least one
segment. Probing each segment's small Hamming ball therefore finds every matching pair.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from deskloom.functions.expressions import ColumnOrName
from deskloom.llm.batches import limit_arrow_batch_size, list_lengths, utf8
from deskloom.llm.components import assign_component_ids, spanning_stars
from deskloom.llm.rows import ROW, packed, unpack_rows
from deskloom.operators.joins import broadcast_if_small, hide_partitioning
from deskloom.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
# Buckets with more fingerprints than this are salted into slices, which separate tasks verify.
SLICE_ROWS = 256

_WINDOW_BYTES = 1 << 20
_SPACE = re.compile(rb"\s")
# Number of candidate fingerprints that can be verified for the cost of shuffling one lookup.
_CHECKS_PER_LOOKUP = 200


class Segment(NamedTuple):
    """A range of fingerprint bit positions and the Hamming radius to search within them."""

    bits: range
    radius: int

    def key(self, fingerprint_col: str) -> Column:
        return col(fingerprint_col).bitwiseAND(lit(_bitmask(self.bits)).cast("bigint"))

    def ball(self) -> Column:
        """Return the XOR masks that flip up to `radius` of the segment's bits."""
        flips = (
            bits
            for count in range(self.radius + 1)
            for bits in combinations(self.bits, count)
        )
        return expr(f"array({', '.join(f'{_bitmask(bits)}L' for bits in flips)})")

    def cost(self, num_fingerprints: int) -> float:
        num_lookups = sum(
            math.comb(len(self.bits), count) for count in range(self.radius + 1)
        )
        return num_lookups * (
            _CHECKS_PER_LOOKUP + num_fingerprints / 2 ** len(self.bits)
        )


def fingerprint(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a bigint.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words is a single shingle; a null
    or blank text has fingerprint 0. Long texts are hashed one megabyte at a time.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(data, shingle_words) for data in texts.to_pylist()], pa.int64()
        )

    return simhash(utf8(text))


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row of `docs`; other columns are ignored.

    Fingerprints match if at most `max_distance` bits differ, and each connected component is identified by
    its smallest `doc_id`. Null and blank texts are duplicates of each other. Duplicate rows are preserved.
    A row with a null id matches like any other but never supplies the component id. Empty input gives
    empty output.
    """
    return _assign_duplicate_classes(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each of the `near_duplicate_classes`.

    All columns are preserved. Of rows with the same id and text, one is kept. A row with a null id is
    dropped if its class has a non-null id. No text is shuffled as long as the dropped ids can be broadcast.
    """
    dedup_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    classes = _assign_duplicate_classes(
        docs, shingle_words, max_distance, dedup_key.alias("identity")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    key_stats = classes.groupBy("identity").agg(
        bool_and(is_canonical).alias("first"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize(key_stats.filter(~col("first") | (col("rows") > 1)))
    keyed_df = packed(docs, identity=dedup_key)
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys.select("identity")), "identity", "left_anti"
    )
    tied_keys = duplicate_keys.filter(col("first")).select("identity")
    if not tied_keys.isEmpty():
        tied_df = keyed_df.join(broadcast_if_small(tied_keys), "identity", "left_semi")
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(md5(to_json(ROW)))
        )
        deduped_df = deduped_df.unionByName(
            tied_df.withColumn("place", row_number).filter("place = 1").drop("place")
        )
    return unpack_rows(deduped_df)


def choose_segments(max_distance: int, num_fingerprints: int) -> list[Segment]:
    """Choose the cheapest segmentation that finds every match. Larger tables get longer segments and larger radii."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")

    def build_segments(count: int) -> list[Segment]:
        radius, remainder = divmod(max_distance + 1 - count, count)
        boundaries = [math.ceil(idx * BITS / count) for idx in range(count + 1)]
        return [
            Segment(range(*boundaries[idx : idx + 2]), radius + (idx < remainder))
            for idx in range(count)
        ]

    candidates = map(build_segments, range(1, max_distance // 2 + 2))
    return min(
        candidates,
        key=lambda segments: sum(
            segment.cost(num_fingerprints) for segment in segments
        ),
    )


def find_fingerprint_links(
    nodes: DataFrame,
    segments: Sequence[Segment],
    max_distance: int,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints in `node` that are within `max_distance` bits.

    A lookup fetches a whole slice as one row, and each batch of verified matches is reduced to star
    graphs within its task, so the pairs of a dense cluster are never written out.
    """
    bucket_cols = ["segment", "key"]
    entries, lookups = [], []
    for segment_idx, segment in enumerate(segments):
        keyed_df = nodes.select(
            "node", lit(segment_idx).alias("segment"), segment.key("node").alias("key")
        )
        probe_key = col("key").bitwiseXOR(col("flips"))
        # Matching is symmetric, so only the larger of two keys needs to probe for the other.
        probes = keyed_df.withColumn("flips", explode(segment.ball())).filter(
            probe_key <= col("key")
        )
        entries.append(keyed_df)
        lookups.append(probes.select("node", "segment", probe_key.alias("key")))
    entries = reduce(DataFrame.union, entries)
    lookups = reduce(DataFrame.union, lookups)

    slice_counts = entries.groupBy(*bucket_cols).agg(
        ceil(F.count("*") / slice_rows).cast("int").alias("slices")
    )
    skewed_buckets = broadcast_if_small(slice_counts.filter("slices > 1"))
    num_slices = coalesce("slices", lit(1))
    index_df = (
        entries.join(skewed_buckets, bucket_cols, "left")
        .groupBy(*bucket_cols, pmod(F.hash("node"), num_slices).alias("slice"))
        .agg(collect_list("node").alias("matches"))
    )
    candidates = (
        lookups.join(skewed_buckets, bucket_cols, "left")
        .select(
            "node",
            *bucket_cols,
            explode(sequence(lit(0), num_slices - 1)).alias("slice"),
        )
        .join(index_df, [*bucket_cols, "slice"])
        .select("node", "matches")
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )


def _assign_duplicate_classes(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_cols: Column
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    hashed_df = materialize(
        docs.select(
            "doc_id", fingerprint("text", shingle_words).alias("node"), *extra_cols
        )
    )
    nodes = materialize(
        hashed_df.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    edges = find_fingerprint_links(
        nodes, choose_segments(max_distance, nodes.count()), max_distance
    )
    components = hide_partitioning(
        assign_component_ids(nodes, edges).select("node", "component_id")
    )
    return hashed_df.join(components, "node").withColumnRenamed("node", "fingerprint")


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queries = np.repeat(batch["node"].to_numpy(), list_lengths(batch["matches"]))
        candidates = batch["matches"].flatten().to_numpy()
        distance = np.bitwise_count((queries ^ candidates).view(np.uint64))
        is_match = (distance > 0) & (distance <= max_distance)
        yield pa.record_batch(
            list(spanning_stars(queries[is_match], candidates[is_match])),
            names=["a", "b"],
        )


def _simhash(data: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingle_windows(data, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )


def _shingle_windows(data: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the shingles of a text in windows that end at whitespace and overlap by `shingle_words` - 1 words."""
    words, start, is_short = [], 0, True
    while start < len(data):
        space_match = _SPACE.search(data, start + _WINDOW_BYTES)
        end = space_match.end() if space_match else len(data)
        words = words + data[start:end].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = end
    if is_short and words:
        yield iter([b" ".join(words)])


def _bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
