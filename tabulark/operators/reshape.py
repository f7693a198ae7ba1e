"""Reshape DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, struct
from pyspark.sql.types import NumericType, StringType

from tabulark.functions.columns import (
    ColumnOrName,
    column,
    columns,
    literal_array,
    quote_identifier,
)
from tabulark.runtime import collect_bounded

MAX_PIVOT_COLUMNS = 1_000


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def with_columns_evaluated_once(
    df: DataFrame, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Spark inlines a column's expression into every downstream filter that references it, which
    multiplies the cost of parsing or complex rules. It cannot inline the output of a generator.
    """
    struct_col = struct(
        *[expr.alias(f"_costly_{i}") for i, expr in enumerate(exprs.values())]
    )
    computed = {
        name: column(f"_costly_{i}").alias(name) for i, name in enumerate(exprs)
    }
    outputs = {name: quote_identifier(name) for name in df.columns} | computed
    return df.select("*", inline(array(struct_col))).select(*outputs.values())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(lit(label).alias(source_column), "*") for label, df in dfs.items()
    )


def melt(
    df: DataFrame,
    column_names: Sequence[str],
    data_type: str,
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Unpivot to ``column_name`` and ``value`` rows, so one aggregation covers all columns."""
    value_cols = [column(name).cast(data_type).alias(name) for name in column_names]
    if not value_cols:
        df = df.limit(0)
        value_cols = [lit(None).cast(data_type).alias("none")]
    return df.unpivot(columns(keep), value_cols, "column_name", "value")


def melt_pairs(
    df: DataFrame,
    exprs: Mapping[str, Column],
    pairs: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Emit one row per input row and column pair, with index ``pair`` and values ``a``, ``b``."""
    index_by_name = {name: index for index, name in enumerate(exprs)}
    pair_indices = [
        {"pair": i, "a": index_by_name[a], "b": index_by_name[b]}
        for i, (a, b) in enumerate(pairs)
    ]
    values_df = df.select(*columns(keep), array(*exprs.values()).alias("_values"))
    pairs_df = values_df.select(
        "*", inline(literal_array(pair_indices, "struct<pair: int, a: int, b: int>"))
    )
    pair_values = [get("_values", col(side)).alias(side) for side in ("a", "b")]
    return pairs_df.select(*columns(keep), "pair", *pair_values)


def pivot(
    df: DataFrame,
    by: Sequence[str],
    pivot_column: str,
    aggregate: Column,
    levels: Sequence | None = None,
) -> DataFrame:
    """Pivot to one column per level of ``pivot_column``; by default, its distinct non-null values.

    Swap ``by`` and ``pivot_column`` to transpose the result. Use long format for keys with
    unbounded cardinality.
    """
    if levels is None:
        distinct_df = df.select(column(pivot_column)).dropna().distinct()
        level_rows = collect_bounded(
            distinct_df, MAX_PIVOT_COLUMNS, f"values of {pivot_column} to pivot on"
        )
        levels = sorted(level for (level,) in level_rows)
    keyed_df = df.withColumn("_across", column(pivot_column))
    return keyed_df.groupBy(*columns(by)).pivot("_across", list(levels)).agg(aggregate)
