"""Summary statistics for histograms, density curves, box plots and scatter plots."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    sequence,
    stddev_samp,
    when,
)

from tabulark.functions.binning import EqualWidthBins
from tabulark.functions.columns import column, columns, literal_array
from tabulark.functions.numeric import null_as_zero
from tabulark.operators.cleaning import IQR_MULTIPLIER
from tabulark.operators.joins import lookup_join
from tabulark.operators.quantiles import group_quantiles
from tabulark.operators.reshape import melt, melt_pairs
from tabulark.runtime import literal_table

NEGLIGIBLE_DENSITY = 1e-15


def value_ranges(
    df: DataFrame, column_names: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum of each column, omitting all-null columns."""
    melted = melt(df, column_names, "double").dropna()
    ranges = melted.groupBy("column_name").agg(F.min("value"), F.max("value"))
    return {name: (low, high) for name, low, high in ranges.collect()}


def histogram(
    df: DataFrame,
    value_col: str,
    bins: EqualWidthBins | None,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return each ``bin``, including empty ones, with ``lo``, ``hi`` and a count per condition.

    ``conditions`` maps output column names to predicates, such as one per class. The result is
    empty if ``bins`` is None.
    """
    intervals = bins.intervals() if bins else []
    all_bins = literal_table(
        df.sparkSession, intervals, "bin int, lo double, hi double"
    )
    binned = df.filter(column(value_col).isNotNull())
    binned = binned.withColumn("bin", bins.index(value_col) if bins else lit(0))
    counts = binned.groupBy("bin").agg(
        *[count_if(c).alias(name) for name, c in conditions.items()]
    )
    return all_bins.join(counts, "bin", "left").withColumns(
        {name: null_as_zero(name) for name in conditions}
    )


def kernel_density(
    df: DataFrame, column_names: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE per column using Scott's bandwidth, without sampling.

    The grid of ``n_points`` extends three bandwidths beyond the minimum and maximum. Each distinct
    value is evaluated once and weighted by its count. Columns with fewer than two distinct values
    are omitted.
    """
    melted = melt(df, column_names, "double").dropna()
    stats = melted.groupBy("column_name").agg(
        count("*"), stddev_samp("value"), F.min("value"), F.max("value")
    )
    grid_rows = []
    for name, n, stddev, low, high in stats.collect():
        if low < high:
            h = stddev * n**-0.2
            grid_rows.append(
                (name, n, h, low - 3 * h, (high - low + 6 * h) / (n_points - 1))
            )
    schema = "column_name string, n bigint, h double, start double, step double"
    grid = literal_table(df.sparkSession, grid_rows, schema)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    counts = melted.groupBy("column_name", "value").count().repartition(parallelism)
    x = col("start") + col("point") * col("step")
    z = (x - col("value")) / col("h")
    kernel = exp(-z * z / 2) / (col("h") * math.sqrt(2 * math.pi))
    density = F.sum(kernel * col("count") / col("n"))
    return (
        lookup_join(counts, grid, "column_name", lookup_rows=len(grid_rows))
        .withColumn("point", explode(sequence(lit(0), lit(n_points - 1))))
        .groupBy("column_name", "point")
        .agg(
            F.min(x).alias("x"),
            when(density >= NEGLIGIBLE_DENSITY, density)
            .otherwise(0.0)
            .alias("density"),
        )
    )


def box_stats(
    df: DataFrame, value_col: str, by: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute exact quartiles, whiskers, the outlier count and any extra aggregates per group.

    The whiskers are the most extreme values within 1.5 interquartile ranges of the box.
    """
    quartiles = group_quantiles(df, value_col, by, q1=0.25, median=0.5, q3=0.75)
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    is_inlier = column(value_col).between(col("q1") - margin, col("q3") + margin)
    return (
        lookup_join(df, quartiles, by, "left", match_nulls=True)
        .groupBy(*columns(by), "q1", "median", "q3")
        .agg(
            F.min(when(is_inlier, column(value_col))).alias("low_whisker"),
            F.max(when(is_inlier, column(value_col))).alias("high_whisker"),
            count_if(~is_inlier).alias("n_outliers"),
            *extra_aggregates,
        )
    )


def column_box_stats(
    df: DataFrame, column_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`box_stats` and the non-null count ``n`` of several columns in shared scans."""
    melted = melt(df, column_names, "double", keep=by).dropna(subset="value")
    return box_stats(melted, "value", [*by, "column_name"], count("*").alias("n"))


def pair_density(
    df: DataFrame, column_names: Sequence[str], by: Sequence[str] = (), n_bins: int = 20
) -> DataFrame:
    """Compute an ``n_bins`` by ``n_bins`` histogram for each column pair, omitting empty cells.

    Nulls are dropped pairwise: a row is excluded only from pairs that involve its null column.
    """
    ranges = value_ranges(df, column_names)
    bin_indices = {
        name: EqualWidthBins(*ranges.get(name, (0, 0)), n_bins).index(name)
        for name in column_names
    }
    pairs = list(combinations(column_names, 2))
    melted = melt_pairs(df, bin_indices, pairs, keep=by).dropna(subset=["a", "b"])
    pair = literal_array(pairs, "array<string>")[col("pair")]
    return (
        melted.groupBy("pair", "a", "b", *columns(by))
        .agg(count("*").alias("n"))
        .select(
            pair[0].alias("column_a"),
            pair[1].alias("column_b"),
            col("a").alias("bin_a"),
            col("b").alias("bin_b"),
            *columns(by),
            "n",
        )
    )
