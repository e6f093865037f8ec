"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, Biometrika 1998).

All documents in a source have the same expected number of copies. The integer part is always taken.
For the fractional part, pairs of documents randomly transfer expected size until one is selected or
rejected, and the other carries over to the next step. The total is preserved, so each source ends
within one document of its target while every document keeps its inclusion probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    to_json,
    try_divide,
    xxhash64,
)

from deskloom.functions.expressions import ColumnOrName, as_column, total, sum_where
from deskloom.llm.rows import ROW, packed, deterministic_uniform, unpack_rows
from deskloom.operators.joins import broadcast_if_small, null_safe_join
from deskloom.operators.ordering import with_row_number
from deskloom.sources.scratch import materialize, stage

# Documents above this fraction of their leaf node's total size are sampled first.
LARGE_DOC_FRACTION = 0.02


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus size, with at most `max_copies` of each document.

    Each node of the reduction tree processes about `fan_in` documents or residuals from the level below.
    """

    budget: float = 1.0
    max_copies: int = 2
    seed: int = 42
    fan_in: int = 1024

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "the budget must not be negative, max_copies at least 1 and fan_in at least 2"
            )


class PivotalCandidate(NamedTuple):
    """A document in pivotal sampling. `mass` is its size times its current probability of an extra copy."""

    row: int
    size: float
    mass: float


def word_count(text: ColumnOrName) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `weights` round-robin to sources in code point order, nulls last."""
    ranked_df = with_row_number(
        materialize(docs.select("source").distinct()), [asc_nulls_last("source")]
    )
    weight_idx = ((col("position") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source", lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Add the per-source `source_size` and `target`, and the number of `copies` of each document in the mix.

    The budget is split across sources by `weights` (`source`, `weight`). Each target is capped at
    `max_copies` times the source size, and the excess is redistributed to other sources by weight. The
    total `size` sampled from a source is within half a document of its target. The result depends on
    `doc_id`, `source`, the sizes and the seed, and is independent of partitioning and retries.

    Null is treated as a regular source, and sources without a positive weight or size get no copies.
    Null or negative sizes count as 0, and those documents are sampled independently. Rows with the same
    `doc_id` (including null) are distinguished by their other columns and rounded separately, as are
    exact duplicates. Existing columns with the new names are overwritten.
    """
    return unpack_rows(
        _build_plan(docs, weights, size, config), "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: ColumnOrName,
    config: MixConfig = MixConfig(),
) -> DataFrame:
    """Emit each row of `docs` unchanged, once per copy assigned by `plan_mix`. Empty input produces empty output."""
    copy = explode(array_repeat(lit(0), col("copies")))
    return unpack_rows(
        _build_plan(docs, weights, size, config).withColumn("copy", copy)
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` from `source_size` and `weight`, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * config.max_copies
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * size_per_weight)
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            total("source_size"),
            count_if(is_capped),
            sum_where(is_capped, cap),
            sum_where(~is_capped, "weight"),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * size_per_weight)
            )
        size_per_weight = max(
            size_per_weight,
            (config.budget * total_size - capped_size) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def pivotal_step(
    residual: PivotalCandidate, candidate: PivotalCandidate, draw: float
) -> tuple[PivotalCandidate | None, PivotalCandidate]:
    """Run one pivotal sampling step, returning the selected candidate (if any) and the undecided residual.

    `draw` is uniform in [0, 1). The step preserves the expected mass of both candidates.
    """
    gain = min(residual.size - residual.mass, candidate.mass)
    loss = min(residual.mass, candidate.size - candidate.mass)
    recipient, donor = (
        (residual, candidate) if draw * (gain + loss) < loss else (candidate, residual)
    )
    mass = residual.mass + candidate.mass
    if mass >= recipient.size:
        return recipient, donor._replace(mass=mass - recipient.size)
    return None, recipient._replace(mass=mass)


def pivot(
    stakes: Sequence[PivotalCandidate], coins: Iterator[float]
) -> tuple[list[PivotalCandidate], PivotalCandidate]:
    """Run sequential pivotal sampling over `stakes`, returning the selected candidates and the residual."""
    sample, residual = [], stakes[0]
    for candidate in stakes[1:]:
        selected, residual = pivotal_step(residual, candidate, next(coins))
        sample += [selected] if selected else []
    return sample, residual


def pivot_large_first(
    stakes: Sequence[PivotalCandidate], coins: Iterator[float]
) -> tuple[list[PivotalCandidate], PivotalCandidate]:
    """Run `pivot` on equal-probability candidates, first pairing each large one with all the others pooled.

    Small candidates barely change a large one's probability, so it would otherwise be rounded alone as the residual.
    """
    sample, stakes, total_size = [], list(stakes), sum(c.size for c in stakes)
    prob, size = sum(c.mass for c in stakes) / total_size, total_size
    for large_doc in sorted(
        (c for c in stakes if c.size > LARGE_DOC_FRACTION * total_size),
        key=lambda c: -c.size,
    ):
        pool = PivotalCandidate(
            -1, size - large_doc.size, prob * (size - large_doc.size)
        )
        # Only take this step if the pool can compensate for either outcome.
        if large_doc.size < prob * size < pool.size:
            selected, pool = pivotal_step(
                large_doc._replace(mass=prob * large_doc.size), pool, next(coins)
            )
            sample += [selected] if selected else []
            stakes.remove(large_doc)
            prob, size = pool.mass / pool.size, pool.size
    pool_sample, residual = pivot(
        [c._replace(mass=prob * c.size) for c in stakes], coins
    )
    return sample + pool_sample, residual


def _build_plan(
    docs: DataFrame, weights: DataFrame, size: ColumnOrName, config: MixConfig
) -> DataFrame:
    rows = packed(
        docs,
        source=col("source"),
        lot=xxhash64(lit(config.seed), "doc_id"),
        size=greatest(as_column(size).cast("bigint"), lit(0)),
    )
    sizes = materialize(rows.select("source", "lot", "size"))
    if not (
        duplicate_keys := sizes.groupBy("lot").count().filter("count > 1").select("lot")
    ).isEmpty():
        rows = _with_unique_sampling_keys(rows, broadcast_if_small(duplicate_keys))
        sizes = materialize(rows.select(*sizes.columns))
    sources = null_safe_join(
        sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        ),
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
    )
    # Cast to decimal so that sums do not depend on aggregation order.
    weight = greatest(col("weight").cast("decimal(28, 12)"), lit(0))
    sources = compute_source_targets(
        materialize(sources.withColumn("weight", weight)), config
    )
    max_source_docs = sources.agg(F.max("documents")).first()[0] or 0
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sources = broadcast_if_small(sources.withColumn("rate", rate))

    selected_df = _select_rounded_up_docs(
        null_safe_join(sizes, sources, ["source"]), max_source_docs, config.fan_in
    )
    selected_df = broadcast_if_small(selected_df.withColumn("extra", lit(1)))
    plan_df = null_safe_join(
        null_safe_join(rows, selected_df, ["source", "lot"]), sources, ["source"]
    )
    return plan_df.withColumn(
        "copies", (floor("rate") + coalesce("extra", lit(0))).cast("int")
    )


def _with_unique_sampling_keys(rows: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Rehash duplicate sampling keys (`lot`) with each row's rank. The order of identical rows does not matter."""
    order = {"digest": xxhash64(to_json(ROW)), "serial": monotonically_increasing_id()}
    ranked_df = with_row_number(
        stage(rows.join(duplicate_keys, "lot", "left_semi").withColumns(order)),
        list(order),
        ["lot"],
    )
    rekeyed_df = ranked_df.withColumn("lot", xxhash64("lot", "position")).select(
        *rows.columns
    )
    return rows.join(duplicate_keys, "lot", "left_anti").unionByName(rekeyed_df)


def _select_rounded_up_docs(
    sizes: DataFrame, max_source_docs: int, fan_in: int
) -> DataFrame:
    """Return the `source` and `lot` of the documents whose `rate` is rounded up to an extra copy."""
    fraction = col("rate") - floor("rate")
    leaf = pmod("lot", ceil(col("documents") / fan_in))
    sampling_units = materialize(
        sizes.filter(fraction > 0)
        .groupBy("source", "lot", leaf.alias("node"), fraction.alias("fraction"))
        .agg(F.sum("size").alias("size"))
    )
    selected_dfs = [
        sampling_units.filter(
            (col("size") == 0) & (deterministic_uniform(0, "lot") < col("fraction"))
        )
    ]
    mass = col("fraction") * col("size")
    undecided_df = sampling_units.filter("size > 0").select(
        "source", "lot", "node", "size", mass.alias("mass")
    )
    for level in count(1):
        candidates = undecided_df.withColumn(
            "coin", deterministic_uniform(level, "lot")
        )
        sampler = _sample_leaf if level == 1 else _sample_branch
        sampled_df = materialize(
            candidates.groupBy("source", "node").applyInArrow(
                sampler, candidates.schema.simpleString()
            )
        )
        selected_dfs.append(sampled_df.filter(isnull("mass")))
        undecided_df = sampled_df.filter(isnotnull("mass")).withColumn(
            "node", expr(f"node div {fan_in:d}")
        )
        if max_source_docs <= fan_in**level:
            break
    selected_dfs.append(undecided_df.filter(2 * col("mass") >= col("size")))
    return reduce(DataFrame.union, (df.select("source", "lot") for df in selected_dfs))


def _sample_leaf(rows: pa.Table) -> pa.Table:
    return _sample_node(rows, pivot_large_first)


def _sample_branch(rows: pa.Table) -> pa.Table:
    return _sample_node(rows, pivot)


def _sample_node(
    rows: pa.Table,
    sampler: Callable[..., tuple[list[PivotalCandidate], PivotalCandidate]],
) -> pa.Table:
    """Sample one tree node, returning the selected rows (marked by a null `mass`) and one residual row."""
    rows = rows.sort_by("lot")
    candidates = list(
        map(
            PivotalCandidate,
            count(),
            rows["size"].to_pylist(),
            rows["mass"].to_pylist(),
        )
    )
    sample, residual = sampler(candidates, iter(rows["coin"].to_pylist()))
    output_table = rows.take([candidate.row for candidate in (*sample, residual)])
    masses = pa.array([None] * len(sample) + [residual.mass], pa.float64())
    return output_table.set_column(
        output_table.schema.get_field_index("mass"), "mass", masses
    )
