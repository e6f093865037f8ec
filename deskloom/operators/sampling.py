"""Deterministic fixed-size sampling.

Rows are ranked by the MD5 hash of the seed and `row_no`, so samples are independent of row order
and partitioning. Sampling operates on keys only; `fetch_sampled_rows` retrieves the full rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, md5, when

from deskloom.operators.joins import broadcast_if_small
from deskloom.operators.ordering import top_n_per_group
from deskloom.sources.scratch import materialize, stage

SAMPLE_SIZE = 3000
SEED = 42


@dataclass(frozen=True)
class StratifiedSample:
    """The eligible keys, the per-label quota, and the sampled keys tagged with `drawn_by`."""

    pool: DataFrame
    quota: int
    picks: DataFrame


def sample_random(
    df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return `row_no` and `draw_no` for `size` rows. A smaller sample is a prefix of a larger one."""
    return _sample_keys(_build_key_pool(df), size, f"{seed}:")


def draw_per_label(
    df: DataFrame, label_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample `size` rows per label, returning `row_no` and the label's row count as `label_rows`."""
    pool = _build_key_pool(df, label_col)
    label_counts = pool.groupBy(label_col).agg(count("*").alias("label_rows"))
    sampled_keys = _sample_keys(pool, size, f"{seed}:", label_col)
    return sampled_keys.join(label_counts, label_col).select("row_no", "label_rows")


def sample_stratified(
    df: DataFrame, label_col: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> StratifiedSample:
    """Sample an equal quota per label, then top up to `size` from the remaining rows."""
    pool = _build_key_pool(df, label_col)
    num_labels = pool.select(label_col).distinct().count()
    quota = size // max(num_labels, 1)
    quota_keys = materialize(
        _sample_keys(pool, quota, f"{seed}:", label_col).select("row_no")
    )
    remaining_keys = pool.join(broadcast_if_small(quota_keys), "row_no", "left_anti")
    top_up_keys = _sample_keys(
        remaining_keys, size - quota_keys.count(), f"{seed}:top:"
    ).select("row_no")
    sampled_keys = quota_keys.withColumn("drawn_by", lit("quota")).unionByName(
        top_up_keys.withColumn("drawn_by", lit("top_up"))
    )
    return StratifiedSample(pool, quota, sampled_keys)


def fetch_sampled_rows(df: DataFrame, sampled_keys: DataFrame) -> DataFrame:
    """Return the full rows for `sampled_keys`, including any sampling metadata columns."""
    return df.join(broadcast_if_small(sampled_keys), "row_no")


def coverage(df: DataFrame, sample: StratifiedSample, label_col: str) -> DataFrame:
    """Report `all_rows`, `eligible_rows`, `quota` and `sampled_rows` for each label."""
    steps = {
        "all_rows": df,
        "eligible_rows": sample.pool,
        "sampled_rows": fetch_sampled_rows(sample.pool, sample.picks),
    }
    tagged_dfs = (
        step_df.select(label_col, lit(name).alias("step"))
        for name, step_df in steps.items()
    )
    quota = when(col("eligible_rows") > 0, sample.quota).cast("bigint")
    return (
        reduce(DataFrame.union, tagged_dfs)
        .filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(*(count_if(col("step") == name).alias(name) for name in steps))
        .select(
            label_col, "all_rows", "eligible_rows", quota.alias("quota"), "sampled_rows"
        )
    )


def _build_key_pool(df: DataFrame, *label_cols: str) -> DataFrame:
    """Stage the non-null keys of `df` in compact form so that subsequent scans are cheap."""
    return stage(df.select("row_no", *label_cols).na.drop())


def _sample_keys(pool: DataFrame, size: int, salt: str, *group_cols: str) -> DataFrame:
    if size < 0:
        raise ValueError("a sample size cannot be negative")
    hashed_keys = pool.withColumn(
        "_draw", md5(concat(lit(salt), col("row_no").cast("string")))
    )
    return top_n_per_group(
        hashed_keys, size, ["_draw", "row_no"], group_cols, "draw_no"
    ).drop("_draw")
