"""Row numbers, running aggregates and top-k queries that avoid single-partition table sorts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from tabulark.functions.columns import ColumnOrName, column, columns, literal_array
from tabulark.functions.numeric import null_as_zero
from tabulark.operators.joins import lookup_join
from tabulark.runtime import checkpoint

# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order.

    Each range partition is sorted and numbered independently; only partition sizes are collected.
    Rows that tie on ``order_by`` land in the same partition, so append a tie-breaker if many rows
    can tie.
    """
    sort_cols = columns(order_by)
    partitioned = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    partitioned = checkpoint(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(column(output_col), _POSITION_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    position = column(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    return partitioned.withColumn(
        output_col, literal_array(offsets, "bigint")[partition_id] + position
    )


def slice_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], start: int, stop: int
) -> DataFrame:
    """Return the rows at positions in ``[start, stop)``, with their ``row_no``."""
    return with_row_number(df, order_by).filter(col("row_no").between(start, stop - 1))


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    column_names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and the group total ``total_<name>``."""
    return _with_running_aggregates(
        df,
        order_by,
        column_names,
        by,
        F.sum,
        lambda a, b: null_as_zero(a) + null_as_zero(b),
    )


def with_running_maxima(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    column_names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative maximum ``running_<name>`` and the group maximum ``total_<name>``."""
    return _with_running_aggregates(df, order_by, column_names, by, F.max, greatest)


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with a one-based ``rank``. Each task emits at most ``k`` rows."""
    sort_cols = columns(order_by)
    top_rows = df.orderBy(*sort_cols).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*sort_cols)))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a one-based ``rank``.

    For ``k`` up to 1,000 Spark applies the limit before the shuffle, so skewed groups stay cheap.
    """
    window = Window.partitionBy(*columns(by)).orderBy(*columns(order_by))
    return df.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def flag_extremes(
    df: DataFrame, **flags: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Flag all rows tied for a maximum or minimum. Each flag is ``(F.max or F.min, value)``.

    Scans ``df`` twice, so pass a materialised DataFrame.
    """
    extremes = df.agg(*[agg_fn(value) for agg_fn, value in flags.values()]).first()
    return df.withColumns(
        {
            name: (value == lit(extreme)).eqNullSafe(True)
            for (name, (_, value)), extreme in zip(flags.items(), extremes)
        }
    )


def _with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    column_names: Sequence[str],
    by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per range partition, then merge in preceding partitions' totals.

    The cross-partition window sees one row per partition, regardless of group size.
    """
    group_cols = columns(by)
    sort_cols = columns(order_by)
    partitioned = df.repartitionByRange(*group_cols, *sort_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = checkpoint(partitioned)

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = partitioned.groupBy(*group_cols, "_range").agg(
        *[agg_fn(column(name)).alias(name) for name in column_names]
    )
    prefix_totals = partition_totals.select(
        *group_cols,
        "_range",
        *[
            agg_fn(column(name)).over(preceding_window).alias(f"running_{name}")
            for name in column_names
        ],
        *[
            agg_fn(column(name)).over(full_window).alias(f"total_{name}")
            for name in column_names
        ],
    )

    local_window = Window.partitionBy(*group_cols, "_range").orderBy(*sort_cols)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_exprs = {
        f"running_{name}": merge_fn(
            column(f"running_{name}"), agg_fn(column(name)).over(local_window)
        )
        for name in column_names
    }
    joined = lookup_join(partitioned, prefix_totals, [*by, "_range"], match_nulls=True)
    return joined.withColumns(running_exprs).drop("_range")
