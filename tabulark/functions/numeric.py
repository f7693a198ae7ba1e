"""Arithmetic expressions with explicit handling of nulls, division by zero and rounding."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    nullif,
    sqrt,
    try_divide,
    when,
)

from tabulark.functions.columns import ColumnOrName, column, columns

MONEY_TYPE = "decimal(28,2)"


def null_as_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(column(value), lit(0))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    value = column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def ceil_div(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Compute ceiling division using integer arithmetic. ``divisor`` must be positive."""
    dividend = column(dividend)
    divisor = column(divisor)
    return call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "bigint"
    )


def round_to_cents(amount: ColumnOrName) -> Column:
    """Cast to ``MONEY_TYPE``, rounding the decimal representation half up: 1.005 becomes 1.01."""
    return column(amount).try_cast(MONEY_TYPE)


def to_grams(kilograms: ColumnOrName) -> Column:
    """Convert kilograms to integer grams, rounding the decimal representation half up."""
    return (column(kilograms).try_cast("decimal(18,3)") * 1000).cast("bigint")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(column(numerator) * 100.0, column(denominator))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or zero for a zero denominator or null input."""
    return null_as_zero(try_divide(column(numerator), column(denominator)))


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio of counts as a percentage like ``82.50%``, with exact half-even rounding."""
    scaled = column(numerator) * 10_000
    denominator = nullif(column(denominator), lit(0))
    quotient = call_function("div", scaled, denominator)
    twice_rem = scaled % denominator * 2
    round_up = (twice_rem > denominator) | (
        (twice_rem == denominator) & (quotient % 2 == 1)
    )
    basis_points = (quotient + round_up.cast("bigint")).cast("decimal(20,0)")
    return concat((basis_points / 100).cast("decimal(20,2)").cast("string"), lit("%"))


def row_sum(values: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns(values))


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the columns."""
    return row_sum(values) / len(values)


def row_stddev(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise sample standard deviation of a few columns; exactly 0 if all are equal."""
    diffs = [left - right for left, right in combinations(columns(values), 2)]
    return sqrt(
        row_sum(diff * diff for diff in diffs) / (len(values) * (len(values) - 1))
    )


def squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return the squared difference between the actual and predicted values."""
    error = column(predicted) - column(actual)
    return error * error
