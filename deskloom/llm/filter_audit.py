"""Corpus filter overlap audit: count what each filter removes at every step of every possible ordering.

Each filter is evaluated once per text to build a bitmask of failures. The masks are aggregated into
counts, from which the metrics for all orderings are derived.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    length,
    lit,
    posexplode,
    regexp_count,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from deskloom.functions.expressions import ColumnOrName, as_column
from deskloom.llm.exact_copies import TRIE_BYTES, flag_exact_duplicates


def quality_filters(text: ColumnOrName = "text") -> dict[str, Column]:
    """Return failure conditions: `A` too short, `B` too repetitive, `C` too many capitals, `D` markup symbols."""
    text = coalesce(as_column(text), lit(""))
    normalized = text
    for whitespace in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace), lit(" "))
    words = array_remove(split(normalized, " "), "")
    n_words, n_distinct = (
        size(items).cast("bigint") for items in (words, array_distinct(words))
    )
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("bigint")
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * n_uppercase > 2 * length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }


def compute_failure_masks(
    docs: DataFrame,
    filters: Sequence[Column],
    part: ColumnOrName = "source",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return `doc_id`, `part`, the failure bitmask `mask` and a `rows` count.

    Bit i is set if a row fails filter i. The next bit after the filters is set if a smaller id has the same text.
    """
    mask = sum(
        (
            fails.eqNullSafe(True).cast("int") * (1 << bit)
            for bit, fails in enumerate(filters)
        ),
        lit(0),
    )
    tag = concat(
        mask.cast("string"), lit(" "), coalesce(as_column(part).cast("string"), lit(""))
    )
    flagged = flag_exact_duplicates(
        docs.select("doc_id", "text", tag.alias("tag")), trie_bytes
    )
    fields = split("tag", " ", 2)
    mask = fields[0].cast("int") + col("is_copy").cast("int") * (1 << len(filters))
    return flagged.select("doc_id", fields[1].alias("part"), mask.alias("mask"), "rows")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    duplicate_filter: str = "E",
    part: ColumnOrName = "source",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return one row per `part`, `filter_order` and `step` with these document counts, including zeros:

    - `kept`: remaining after the step
    - `removed`: removed by the step; `good_lost` and `toxic_lost` count those marked good or toxic in `labels`
    - `redundant`: fail this filter but were already removed by an earlier one
    - `unique_fails`: fail only this filter
    - `shapley`: removed by this filter, summed over all orderings

    `filters` maps names to failure conditions; a null result counts as a pass. An additional filter, named
    by `duplicate_filter`, fails any text that also appears under a smaller `doc_id` in any part.
    `filter_order` concatenates the filter names, so single letters are the most readable.

    Null texts and null parts are treated as ''. Texts are compared in full regardless of length. Every row
    is counted, including repeats; rows with equal or null ids are not duplicates of each other. A document
    is good or toxic if any of its label rows marks it so. Other columns are ignored, and empty input gives
    empty output.
    """
    names = [*filters, duplicate_filter]
    masks = compute_failure_masks(docs, list(filters.values()), part, trie_bytes)
    doc_labels = labels.groupBy("doc_id").agg(
        *(bool_or(col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    label_counts = (
        F.sum(when(col(name), col("rows")).otherwise(0)).alias(name)
        for name in ("quality", "toxic")
    )
    mask_counts = (
        masks.groupBy("doc_id", "part", "mask")
        .agg(F.sum("rows").alias("rows"))
        .join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.sum("rows").alias("rows"), *label_counts)
        .groupBy("part")
        .agg(collect_list(struct("mask", "rows", "quality", "toxic")).alias("tallies"))
    )

    def sum_if(condition: str, value: str = "t.rows") -> Column:
        return expr(
            f"aggregate(tallies, 0L, (total, t) -> total + if({condition}, {value}, 0))"
        )

    orderings = ";".join(
        ",".join(map(str, order)) for order in permutations(range(len(names)))
    )
    steps = (
        mask_counts.withColumn("bits", explode(split(lit(orderings), ";")))
        .withColumn("bits", split("bits", ",").cast("array<int>"))
        .select("*", posexplode("bits").alias("place", "bit"))
        .withColumn("own", expr("shiftleft(1, bit)"))
        .withColumn(
            "earlier",
            expr(
                "aggregate(slice(bits, 1, place), 0, (mask, b) -> mask | shiftleft(1, b))"
            ),
        )
    )
    removed_at_step = "t.mask & (earlier | own) = own"
    return steps.select(
        "part",
        array_join(transform("bits", lambda bit: lit(names)[bit]), "").alias(
            "filter_order"
        ),
        (col("place") + 1).alias("step"),
        sum_if("t.mask & (earlier | own) = 0").alias("kept"),
        sum_if(removed_at_step).alias("removed"),
        sum_if("t.mask & own != 0 AND t.mask & earlier != 0").alias("redundant"),
        sum_if("t.mask = own").alias("unique_fails"),
        sum_if(removed_at_step, "t.quality").alias("good_lost"),
        sum_if(removed_at_step, "t.toxic").alias("toxic_lost"),
        # Among the filters that a document fails, each comes first in the same number of orderings.
        sum_if(
            "t.mask & own != 0",
            f"t.rows * ({math.factorial(len(names))} div bit_count(t.mask))",
        ).alias("shapley"),
    )
