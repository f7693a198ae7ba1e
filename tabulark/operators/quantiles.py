"""Exact and approximate quantiles for arbitrarily large columns.

Spark's exact ``percentile`` collects every distinct value of a group in one task. Here each pass
only counts values into a fixed number of buckets, and the next pass refines the few buckets that
contain a target rank. Raw values are never shuffled. Discrete columns take one pass, most others
two.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    get,
    inline,
    lit,
    log2,
    percentile_approx,
    posexplode,
    signum,
    struct,
)
from pyspark.sql.types import StructType

from tabulark.functions.columns import ColumnOrName, column, columns, literal_array
from tabulark.functions.numeric import clip
from tabulark.operators.joins import lookup_join
from tabulark.operators.reshape import melt
from tabulark.runtime import collect_bounded, literal_table

QUARTILES = (0.25, 0.5, 0.75)
MAX_BUCKETS = 2_000_000

_BUCKETS_PER_DOUBLING = 64
_BUCKETS_PER_REFINEMENT = 4096
_MAX_EXACT_BUCKET_VALUE = 1000


@dataclass(frozen=True)
class Quantiles:
    """A group's value count and its quantiles, in the requested order."""

    n: int
    values: tuple[float | None, ...]


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values in ``[low, high]``, starting at rank ``start``."""

    start: int
    size: int
    low: float
    high: float


def exact_quantiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: Sequence[float],
    by: Sequence[str],
) -> dict[tuple, Quantiles]:
    """Compute each group's quantiles, interpolating linearly at sorted position ``p * (n - 1)``.

    Null and non-finite values are ignored, and groups with no finite values are omitted. Groups
    may be of any size, but there should be few of them. Scans ``df`` once per pass.
    """
    value_col = col("_value")
    values_df = df.select(*columns(by), column(value).cast("double").alias("_value"))
    values_df = values_df.filter(F.abs(value_col) < math.inf)

    log_bucket = floor(log2(F.abs(value_col)) * _BUCKETS_PER_DOUBLING)
    integer_bucket = floor(
        clip(value_col, -_MAX_EXACT_BUCKET_VALUE, _MAX_EXACT_BUCKET_VALUE)
    )
    group_sizes, rank_buckets = {}, {}
    for group, counts in _count_buckets(
        values_df, by, [signum(value_col), log_bucket, integer_bucket]
    ).items():
        buckets = _build_sorted_buckets(counts, 0)
        group_sizes[group] = buckets[-1].start + buckets[-1].size
        for position in _quantile_positions(group_sizes[group], probabilities):
            for rank in (math.floor(position), math.ceil(position)):
                rank_buckets[group, rank] = _find_bucket(buckets, rank)

    while unresolved := {
        key: bucket for key, bucket in rank_buckets.items() if bucket.low < bucket.high
    }:
        refined = _refine_buckets(
            values_df,
            by,
            {(group, bucket) for (group, _), bucket in unresolved.items()},
        )
        for (group, rank), bucket in unresolved.items():
            rank_buckets[group, rank] = _find_bucket(refined[group, bucket], rank)

    def interpolate(group: tuple, position: Fraction) -> float:
        lower = rank_buckets[group, math.floor(position)].low
        upper = rank_buckets[group, math.ceil(position)].low
        return lower + (upper - lower) * float(position % 1)

    return {
        group: Quantiles(
            n,
            tuple(
                interpolate(group, pos) for pos in _quantile_positions(n, probabilities)
            ),
        )
        for group, n in group_sizes.items()
    }


def column_quantiles(
    df: DataFrame, column_names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles for several columns in shared passes; null for empty columns."""
    quantiles = exact_quantiles(
        melt(df, column_names, "double"), "value", probabilities, ["column_name"]
    )
    empty_quantiles = Quantiles(0, (None,) * len(probabilities))
    return {name: quantiles.get((name,), empty_quantiles) for name in column_names}


def group_quantiles(
    df: DataFrame, value: ColumnOrName, by: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return :func:`exact_quantiles` as a DataFrame with one column per named probability."""
    quantiles_by_group = exact_quantiles(df, value, list(probabilities.values()), by)
    rows = [
        (*group, *quantiles.values) for group, quantiles in quantiles_by_group.items()
    ]
    return literal_table(df.sparkSession, rows, _keyed_schema(df, by, probabilities))


def approximate_percentiles(
    df: DataFrame,
    column_names: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Estimate percentiles in one pass using mergeable sketches.

    Returns ``column_name``, ``percentile``, ``n`` and ``value``. Each value's rank is off by at
    most ``rank_error`` times the number of values.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(column(name)).alias("n"),
            percentile_approx(
                column(name).cast("double"), probabilities, accuracy
            ).alias("values"),
        )
        for name in column_names
    ]
    exploded_percentiles = posexplode(literal_array(percentiles, "int")).alias(
        "position", "percentile"
    )
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("*", exploded_percentiles)
        .select(
            "column_name", "percentile", "n", get("values", "position").alias("value")
        )
    )


def _quantile_positions(n: int, probabilities: Sequence[float]) -> list[Fraction]:
    return [Fraction(str(probability)) * (n - 1) for probability in probabilities]


def _count_buckets(
    values_df: DataFrame, by: Sequence[str], bucket_keys: Sequence[Column]
) -> dict[tuple, list[tuple]]:
    """Return the min, max and count of each non-empty bucket, keyed by group."""
    counts_df = values_df.groupBy(*columns(by), *bucket_keys).agg(
        F.min("_value"), F.max("_value"), count("*")
    )
    counts_by_group = defaultdict(list)
    for row in collect_bounded(
        counts_df, MAX_BUCKETS, "quantile buckets; use fewer groups"
    ):
        counts_by_group[tuple(row[: len(by)])].append(tuple(row[-3:]))
    return counts_by_group


def _refine_buckets(
    values_df: DataFrame, by: Sequence[str], unresolved: set[tuple[tuple, _Bucket]]
) -> dict[tuple[tuple, _Bucket], list[_Bucket]]:
    """Split each unresolved bucket into narrower sub-buckets."""
    rows = [(*group, bucket.low, bucket.high) for group, bucket in unresolved]
    bounds_df = literal_table(
        values_df.sparkSession, rows, _keyed_schema(values_df, by, ["_low", "_high"])
    )
    value_col = col("_value")
    low = col("_low")
    high = col("_high")
    candidates_df = lookup_join(
        values_df, bounds_df, by, lookup_rows=len(rows), match_nulls=True
    )
    candidates_df = candidates_df.filter(value_col.between(low, high))
    sub_bucket = floor((value_col - low) / (high - low) * _BUCKETS_PER_REFINEMENT)
    counts = _count_buckets(candidates_df, [*by, "_low"], [sub_bucket])
    return {
        (group, bucket): _build_sorted_buckets(
            counts[(*group, bucket.low)], bucket.start
        )
        for group, bucket in unresolved
    }


def _build_sorted_buckets(counts: list[tuple], start: int) -> list[_Bucket]:
    buckets = []
    for low, high, size in sorted(counts):
        buckets.append(_Bucket(start, size, low, high))
        start += size
    return buckets


def _find_bucket(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[bisect_right(buckets, rank, key=lambda bucket: bucket.start) - 1]


def _keyed_schema(
    df: DataFrame, by: Sequence[str], value_columns: Sequence[str]
) -> StructType:
    schema = StructType([df.schema[name] for name in by])
    for name in value_columns:
        schema.add(name, "double")
    return schema
