from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, octet_length

from deskloom.llm import queries
from deskloom.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_conflicting_columns
from tests.support import make_df, get_physical_plan, read_table_rows, collect_sorted


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum feasible shard capacity, computed in memory from all group sizes."""

    def is_feasible(capacity: int) -> bool:
        shards_used, load = 1, 0
        for size in sizes:
            shards_used, load = (
                (shards_used, load + size)
                if load + size <= capacity
                else (shards_used + 1, size)
            )
        return shards_used <= num_shards

    return bisect_left(range(sum(sizes) + 1), True, lo=max(sizes), key=is_feasible)


def assert_contiguous_slots(sharded_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize(
    "groups, shards, hash_bits, giant",
    [
        (1, 3, 63, 0),
        (30, 24, 63, 0),
        (40_000, 24, 63, 0),
        (20_000, 7, 40, 0),
        (20_000, 24, 55, 10**7),
    ],
)
def test_histogram_refinement_finds_optimal_shard_boundaries(
    spark, groups, shards, hash_bits, giant
):
    rng = random.Random(groups)
    sizes = {
        rng.getrandbits(hash_bits): int(rng.lognormvariate(5, 1.5)) + 1
        for _ in range(groups)
    }
    sizes[sorted(sizes)[groups // 3]] += giant
    boundaries = find_minimax_boundaries(
        make_df(spark, "hash bigint, size bigint", list(sizes.items())),
        shards,
        cells_per_cut=64,
    )
    shard_sizes = Counter()
    for key, size in sizes.items():
        shard_sizes[bisect_right(boundaries, key)] += size
    assert max(shard_sizes.values()) == min_shard_capacity(
        [sizes[key] for key in sorted(sizes)], shards
    )
    assert len(shard_sizes) == min(shards, groups)
    if giant:
        other_shard_sizes = sorted(shard_sizes.values())[:-1]
        assert other_shard_sizes[-1] < 1.2 * other_shard_sizes[0]


def test_balanced_shards_partitions_evenly_without_python_udfs(spark, usual_dir):
    sharded_df = queries.balanced_shards(spark, usual_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded_df))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(usual_dir, "documents")
    }
    rows = collect_sorted(sharded_df, "doc_id", "size", "text_crc32", "shard")
    assert [row[:3] for row in rows] == sorted(
        (n, len(t) + 8, zlib.crc32(t)) for n, t in texts.items()
    )
    assert len({(texts[doc_id], shard) for doc_id, *_, shard in rows}) == len(
        set(texts.values())
    )
    size_by_shard, size_by_text = Counter(), Counter()
    for doc_id, size, _, shard in rows:
        size_by_shard[shard] += size
        size_by_text[texts[doc_id]] += size
    assert sorted(size_by_shard) == list(range(24))
    assert max(size_by_shard.values()) - min(size_by_shard.values()) <= 2 * max(
        size_by_text.values()
    )
    assert_contiguous_slots(sharded_df)


def test_handles_nulls_duplicates_long_text_and_conflicting_columns(spark, tmp_path):
    rows = [(n, "same") for n in range(300)] + [
        (7, "same"),
        (None, None),
        (400, None),
        (401, "x" * 2_000_000),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).drop(
        "a.b"
    )
    sharded_df = assign_shards(docs_df, 5, octet_length("text"), "text", "doc_id")
    assert sorted(
        count for _, count in collect_sorted(sharded_df.groupBy("shard").count())
    ) == [1, 2, 301]
    assert set(collect_sorted(sharded_df, "size", "hash", "_slice")) == {("mine",) * 3}
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert_contiguous_slots(spark.read.parquet(f"{tmp_path}/shards"))


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(documents(spark, []), 24, lit(1), "text", "doc_id").collect()
        == []
    )
