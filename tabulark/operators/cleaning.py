"""Null imputation, outlier detection and row-level validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tabulark.functions.coding import encode, first_matching_case
from tabulark.functions.columns import ColumnOrName, any_null, any_of, column
from tabulark.functions.numeric import row_sum
from tabulark.operators.quantiles import column_quantiles
from tabulark.operators.reshape import melt, union_by_name, with_columns_evaluated_once

IQR_MULTIPLIER = 1.5


class OutlierBounds(NamedTuple):
    """The inclusive range of non-outlier values. Both bounds are None if a column has no values."""

    low: float | None
    high: float | None

    def excludes(self, value: ColumnOrName) -> Column:
        """Return whether the value is an outlier; nulls and values equal to a bound are not."""
        return column(value).between(lit(self.low), lit(self.high)).eqNullSafe(False)


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's non-null values."""
    return dict(zip(cols, df.agg(*[avg(column(name)) for name in cols]).first()))


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Return the mode of each column's non-null values, breaking ties by smallest value."""

    def compute_mode(name: str) -> DataFrame:
        counts = df.filter(column(name).isNotNull()).groupBy(column(name))
        counts = counts.agg(count("*").alias("_count"))
        return counts.orderBy(desc("_count"), column(name)).limit(1).drop("_count")

    modes_df = union_by_name(map(compute_mode, cols))
    return dict(
        zip(cols, modes_df.agg(*[F.max(column(name)) for name in cols]).first())
    )


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with per-column values. Integer columns are widened for fractional fill values."""
    return df.withColumns(
        {name: coalesce(column(name), lit(value)) for name, value in values.items()}
    )


def compute_iqr_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, OutlierBounds]:
    """Compute each column's outlier bounds, 1.5 * IQR beyond its exact quartiles."""
    bounds_by_col = {}
    for name, quartiles in column_quantiles(df, cols, (0.25, 0.75)).items():
        q1, q3 = quartiles.values
        if quartiles.n:
            bounds_by_col[name] = OutlierBounds(
                q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)
            )
        else:
            bounds_by_col[name] = OutlierBounds(None, None)
    return bounds_by_col


def compute_sequential_iqr_bounds(
    df: DataFrame, cols: Sequence[str]
) -> dict[str, OutlierBounds]:
    """Compute IQR bounds column by column, excluding rows that are outliers in earlier columns."""
    bounds_by_col = {}
    for name in cols:
        bounds_by_col |= compute_iqr_bounds(df, [name])
        df = df.filter(~bounds_by_col[name].excludes(name))
    return bounds_by_col


def first_outlier_column(bounds_by_col: Mapping[str, OutlierBounds]) -> Column:
    """Return the name of the first column in which the row is an outlier, or null if none."""
    return first_matching_case(
        {name: bounds.excludes(name) for name, bounds in bounds_by_col.items()}
    )


def drop_outliers(
    df: DataFrame, bounds_by_col: Mapping[str, OutlierBounds]
) -> DataFrame:
    """Drop rows with an outlier in any of the given columns."""
    return df.filter(
        ~any_of(bounds.excludes(name) for name, bounds in bounds_by_col.items())
    )


def nullify_outliers(
    df: DataFrame, bounds_by_col: Mapping[str, OutlierBounds]
) -> DataFrame:
    """Replace outliers with null, keeping their rows."""
    return df.withColumns(
        {
            name: when(~bounds.excludes(name), column(name))
            for name, bounds in bounds_by_col.items()
        }
    )


def find_zscore_outliers(
    df: DataFrame, key: str, cols: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Return values whose absolute z-score (using population stddev) is at least ``threshold``."""
    long_df = melt(df, cols, "double", keep=[key])
    moments = (
        long_df.groupBy("column_name").agg(avg("value"), stddev_pop("value")).collect()
    )
    mean = encode("column_name", {name: mean for name, mean, _ in moments})
    stddev = encode("column_name", {name: stddev for name, _, stddev in moments})
    scored_df = long_df.withColumn("z", try_divide(col("value") - mean, stddev))
    return scored_df.filter(F.abs("z") >= threshold)


def apply_validation_rules(
    df: DataFrame, rules: Mapping[str, Column], pass_label: str = "kept"
) -> DataFrame:
    """Add ``outcome`` (the first failed rule, or ``pass_label``) and the failure count ``n_broken``.

    A rule that evaluates to null counts as failed.
    """
    violations = {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    return df.withColumns(
        {
            "outcome": first_matching_case(violations, pass_label),
            "n_broken": row_sum(
                is_violated.cast("int") for is_violated in violations.values()
            ),
        }
    )


def encode_categories(
    df: DataFrame, codes: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Encode categories with the given codes, dropping rows that have any unmapped value."""
    encoded_df = with_columns_evaluated_once(
        df, {name: encode(name, mapping) for name, mapping in codes.items()}
    )
    return encoded_df.filter(~any_null(codes))


def find_unknown_categories(
    df: DataFrame, key: str, codes: Mapping[str, Mapping[str, int]]
) -> DataFrame:
    """Return ``column_name`` and ``value`` for each value that :func:`encode_categories` rejects."""
    known_pairs = [
        f"{name}={level}" for name, mapping in codes.items() for level in mapping
    ]
    pair = concat("column_name", lit("="), "value")
    return melt(df, list(codes), "string", keep=[key]).filter(
        ~pair.isin(known_pairs).eqNullSafe(True)
    )


def split_valid_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows (null ``problem``) and invalid rows (all others)."""
    is_valid = col("problem").isNull()
    return df.filter(is_valid).drop("problem"), df.filter(~is_valid)
