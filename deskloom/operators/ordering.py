"""Row numbering, running totals and forward fills that avoid sending an entire group to one task.

Rows are range-partitioned by group and sort key into slices, so a large group spans many slices.
Each slice is processed independently, then combined with one summary row for the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from deskloom.functions.expressions import ColumnOrName
from deskloom.operators.joins import broadcast_if_small, null_safe_join
from deskloom.sources.scratch import materialize

_SLICE_COLUMN = "_slice"

# Below this row count, an ungrouped top-N is computed with a heap per task.
MAX_HEAP_ROWS = 10_000


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number the rows of each group consecutively from 1. `order` should have no ties."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    id_cols = {
        _SLICE_COLUMN: spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(id_cols))
    slice_stats = partitioned.groupBy(*by, _SLICE_COLUMN).agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_count = coalesce(
        F.sum("_rows").over(_preceding_slices_window(by)), lit(0)
    )
    offsets = slice_stats.select(
        *by, _SLICE_COLUMN, (preceding_count + 1 - col("_first")).alias("_shift")
    )
    return (
        null_safe_join(partitioned, broadcast_if_small(offsets), [*by, _SLICE_COLUMN])
        .withColumn(name, col("_serial") + col("_shift"))
        .drop(_SLICE_COLUMN, "_serial", "_shift")
    )


def top_n_per_group(
    df: DataFrame,
    n: int,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    For small `n`, each task emits only its local top rows; large `n` uses a range-partitioned sort.
    """
    spark = df.sparkSession
    group_limit = int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
    if n >= (group_limit if by else MAX_HEAP_ROWS):
        return with_row_number(df, order, by, name).filter(col(name) <= n)
    if not by:
        df = df.orderBy(*order).limit(n)
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = df.withColumn(name, position).filter(col(name) <= n)
    return top_rows.withColumn(name, col(name).cast("bigint"))


def skip_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Drop the first `n` rows. The `order` columns must be non-null and uniquely identify a row."""
    skipped_keys = top_n_per_group(df.select(*order), n, order).select(*order)
    return df.join(broadcast_if_small(skipped_keys), list(order), "left_anti").select(
        *df.columns
    )


def with_running_totals(
    df: DataFrame,
    columns: Mapping[str, str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each `output name: source column` in `columns`."""

    def null_safe_add(preceding: Column, current: Column) -> Column:
        return coalesce(preceding + current, current, preceding)

    return _accumulate(df, columns, order, by, F.sum, null_safe_add)


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in `columns` with the last preceding non-null value in the group."""

    def last_non_null(column: ColumnOrName) -> Column:
        return last(column, ignorenulls=True)

    def fill_from_preceding(preceding: Column, current: Column) -> Column:
        return coalesce(current, preceding)

    return _accumulate(
        df,
        {name: name for name in columns},
        order,
        by,
        last_non_null,
        fill_from_preceding,
    )


def _accumulate(
    df: DataFrame,
    columns: Mapping[str, str],
    order: Sequence[ColumnOrName],
    by: Sequence[str],
    agg_fn: Callable[[ColumnOrName], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Apply `agg_fn` cumulatively within each slice, then merge in the preceding slices with `combine_fn`."""
    slice_window = Window.partitionBy(*by, _SLICE_COLUMN).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggs = {
        name: agg_fn(source).over(running_window) for name, source in columns.items()
    }
    partitioned = materialize(
        df.repartitionByRange(*by, *order)
        .withColumn(_SLICE_COLUMN, spark_partition_id())
        .withColumns({**running_aggs, "_serial": row_number().over(slice_window)})
    )
    slice_aggs = partitioned.groupBy(*by, _SLICE_COLUMN).agg(
        *(max_by(c, "_serial").alias(c) for c in columns)
    )
    preceding_cols = {name: f"_before_{name}" for name in columns}
    preceding_aggs = slice_aggs.select(
        *by,
        _SLICE_COLUMN,
        *(
            agg_fn(c).over(_preceding_slices_window(by)).alias(preceding_cols[c])
            for c in columns
        ),
    )
    return (
        null_safe_join(partitioned, preceding_aggs, [*by, _SLICE_COLUMN])
        .withColumns(
            {name: combine_fn(col(preceding_cols[name]), col(name)) for name in columns}
        )
        .drop(_SLICE_COLUMN, "_serial", *preceding_cols.values())
    )


def _preceding_slices_window(by: Sequence[str]) -> WindowSpec:
    """Return a window over preceding slice summaries. Each group has at most one per shuffle partition."""
    return (
        Window.partitionBy(*by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
