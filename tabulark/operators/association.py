"""Measures of association between columns: contingency tables, correlations and chi-square tests.

Spark computes a few aggregates per column or column pair; only those are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tabulark.functions.columns import column, columns
from tabulark.functions.numeric import clip, null_as_zero, percent, format_percent
from tabulark.functions.probability import chi_square_tail
from tabulark.operators.joins import cross_join_keys, lookup_join, with_group_aggregates
from tabulark.operators.reshape import melt, melt_pairs
from tabulark.runtime import checkpoint, literal_table

SIGNIFICANCE_LEVEL = 0.05
NEGLIGIBLE_P_VALUE = 1e-12


class FeatureScore(NamedTuple):
    """A feature's chi-square result against the label; ``statistic`` is None if undefined."""

    feature: str
    statistic: float | None
    p_value: float | None
    selected: bool


FEATURE_SCORE_SCHEMA = (
    "feature string, statistic double, p_value double, selected boolean"
)


def crosstab(df: DataFrame, row_key: str, column_key: str) -> DataFrame:
    """Return the count ``n`` of every combination of two columns' values, including zero counts.

    ``column_pct`` and ``row_pct`` give the count as a percentage of the total for its
    ``column_key`` and ``row_key`` value, respectively. ``column_text`` is ``column_pct`` as text.
    """
    non_null_df = df.filter(
        column(row_key).isNotNull() & column(column_key).isNotNull()
    )
    counts = checkpoint(
        non_null_df.groupBy(*columns([row_key, column_key])).agg(count("*").alias("n"))
    )
    row_totals = counts.groupBy(column(row_key)).agg(F.sum("n").alias("_row_total"))
    column_totals = counts.groupBy(column(column_key)).agg(
        F.sum("n").alias("_column_total")
    )
    grid = cross_join_keys(
        row_totals, column_totals, row_totals.count(), column_totals.count()
    )
    n = null_as_zero("n")
    return grid.join(counts, [row_key, column_key], "left").select(
        *columns([row_key, column_key]),
        n.alias("n"),
        percent(n, "_column_total").alias("column_pct"),
        percent(n, "_row_total").alias("row_pct"),
        format_percent(n, "_column_total").alias("column_text"),
    )


def class_counts(
    df: DataFrame, features: Sequence[str], classes: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each named class condition per ``feature`` and non-null ``level``."""
    flags = [condition.alias(name) for name, condition in classes.items()]
    return (
        melt(df, features, "string", keep=flags)
        .dropna(subset="value")
        .groupBy(col("column_name").alias("feature"), col("value").alias("level"))
        .agg(*[count_if(column(name)).alias(name) for name in classes])
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of every ordered column pair over its ``n`` complete rows.

    The result is null if there are fewer than two such rows or either column is constant on them.
    """
    pairs = list(combinations_with_replacement(cols, 2))
    values = {name: column(name).cast("double") for name in cols}
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    stats_df = (
        melt_pairs(df, values, pairs)
        .dropna()
        .groupBy("pair")
        .agg(count("*"), when(both_vary, clip(pearson, -1.0, 1.0)))
    )
    stats_by_pair = {}
    for pair, n, correlation in stats_df.collect():
        a, b = pairs[pair]
        stats_by_pair[a, b] = stats_by_pair[b, a] = (
            n,
            1.0 if a == b and correlation else correlation,
        )
    return literal_table(
        df.sparkSession,
        [(a, b, *stats_by_pair.get((a, b), (0, None))) for a in cols for b in cols],
        "column_a string, column_b string, n bigint, correlation double",
    )


def run_chi_square_tests(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Run Pearson's chi-square test for every ordered pair of categorical columns.

    Yates' continuity correction is applied to 2x2 tables. Empty cells contribute to the statistic
    but are never materialised.
    """
    pairs = list(combinations(cols, 2))
    values = {name: column(name).cast("string") for name in cols}
    cells = melt_pairs(df, values, pairs).dropna().groupBy("pair", "a", "b")
    cells = checkpoint(cells.agg(count("*").alias("observed")))
    stats_by_pair = {
        pair: stats for pair, *stats in _chi_square_statistics(cells).collect()
    }

    rows = []
    for pair, (a, b) in enumerate(pairs):
        statistic, dof = stats_by_pair.get(pair, (0.0, 0))
        p_value = chi_square_tail(statistic, dof)
        result = (
            statistic,
            dof,
            p_value if p_value >= NEGLIGIBLE_P_VALUE else 0.0,
            p_value <= SIGNIFICANCE_LEVEL,
        )
        rows += [(a, b, *result), (b, a, *result)]
    return literal_table(
        df.sparkSession,
        rows,
        "var1 string, var2 string, statistic double, dof bigint, p_value double, related boolean",
    )


def compute_feature_scores(
    df: DataFrame, features: Sequence[str], label: str
) -> list[FeatureScore]:
    """Score each non-negative feature against a 0/1 label with a chi-square test.

    Values are treated as frequencies, not categories: their per-class sums are compared with the
    class proportions. A feature is selected if its p-value, rounded to three decimals, is below 0.05.
    """
    totals = [F.sum(column(name).cast("double")) for name in features]
    by_label = df.filter(column(label).isin(0, 1)).groupBy(column(label))
    classes = by_label.agg(
        count("*").alias("_rows"), array(*totals).alias("_sums")
    ).collect()
    priors = [
        row["_rows"] / sum(other["_rows"] for other in classes) for row in classes
    ]

    def score_feature(index: int, feature: str) -> FeatureScore:
        observed = [row["_sums"][index] or 0.0 for row in classes]
        if len(classes) < 2 or not sum(observed):
            return FeatureScore(feature, None, None, False)
        expected = [sum(observed) * prior for prior in priors]
        statistic = sum((obs - exp) ** 2 / exp for obs, exp in zip(observed, expected))
        p_value = round(chi_square_tail(statistic, 1), 3)
        return FeatureScore(feature, statistic, p_value, p_value < SIGNIFICANCE_LEVEL)

    return [score_feature(index, feature) for index, feature in enumerate(features)]


def _chi_square_statistics(cells: DataFrame) -> DataFrame:
    """Compute the statistic and degrees of freedom per ``pair`` from non-empty contingency cells."""
    with_column_totals = with_group_aggregates(
        cells, ["pair", "b"], {"column_total": F.sum("observed")}
    )
    row_aggs = {"row_total": F.sum("observed"), "covered": F.sum("column_total")}
    margins = with_group_aggregates(with_column_totals, ["pair", "a"], row_aggs)
    table_stats = cells.groupBy("pair").agg(
        F.sum("observed").alias("n"),
        ((count_distinct("a") - 1) * (count_distinct("b") - 1)).alias("dof"),
    )

    observed = col("observed")
    n = col("n")
    dof = col("dof")
    row_share = col("row_total") / n
    column_share = col("column_total") / n
    expected = row_share * col("column_total")
    abs_diff = F.abs(observed - expected)
    # An empty cell contributes its expected count. Spread that over the row's non-empty cells.
    empty_cell_term = observed / n * (n - col("covered"))
    uncorrected = F.sum(abs_diff * abs_diff / expected + empty_cell_term)
    # In a 2x2 table, |observed - expected| is the same for all four cells.
    variance = n * row_share * (1 - row_share) * column_share * (1 - column_share)
    corrected = F.max(try_divide(greatest(abs_diff - 0.5, lit(0.0)) ** 2, variance))
    statistic = when(dof == 0, 0.0).when(dof == 1, corrected).otherwise(uncorrected)
    by_pair = lookup_join(margins, table_stats, "pair").groupBy("pair", "dof")
    return by_pair.agg(statistic.alias("statistic")).select("pair", "statistic", "dof")
