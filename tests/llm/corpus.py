"""Helpers for building small test corpora. All words, pages and chats in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "node",
    "size",
    "hash",
    "order",
    "score",
    "copies",
    "target",
    "identity",
    "guess",
    "found",
    "host",
    "wrapper",
    "leaf",
    "block",
    "part",
    "digest",
    "Slot",
    "_slice",
    "_serial",
    "n_words",
    "a.b",
)

SYLLABLES = {
    "aa": "ka ki ku ko ma mi na no sa ta".split(),
    "bb": "sch ung ein ber lich zu ö ä ver ge".split(),
    "cc": "eau oi é è ment que ier aux ç ou".split(),
    "dd": "да не го ст ов ни ра ко ли пр".split(),
}


def prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component using union-find."""
    parent = {node: node for node in ids}

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}
