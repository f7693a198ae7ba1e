"""Strict string parsers that return null for malformed input instead of raising.

Spark casts alone are too lenient for data quality checks: they accept ``1d`` and ``NaN`` as numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, floor, when

from tabulark.functions.columns import ColumnOrName, column

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"
DATE_PATTERN = r"[0-9]{2}\.[0-9]{2}\.(?!0000)[0-9]{4}"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches the regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def is_alphabetic(text: ColumnOrName) -> Column:
    """Return true if the string is non-empty and contains only Unicode letters."""
    return matches(text, r"\p{L}+")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    value = column(text).try_cast("double")
    return when(matches(text, NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer that fits in ``data_type``."""
    return when(matches(text, INTEGER_PATTERN), column(text).try_cast(data_type))


def parse_integer_valued(text: ColumnOrName) -> Column:
    """Parse an integer value in any numeric notation, such as ``12``, ``12.0`` or ``1.2E1``."""
    value = column(text).try_cast("decimal(38,18)")
    return when(
        matches(text, NUMBER_PATTERN) & (value == floor(value)),
        value.try_cast("bigint"),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in ``dd.MM.yyyy`` format."""
    text = column(text)
    iso = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(matches(text, DATE_PATTERN), iso.try_cast("date"))


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string column using the strict parser for ``data_type``."""
    match data_type:
        case "string":
            return column(text)
        case "tinyint" | "smallint" | "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_number(text)
        case "date":
            return parse_date(text)
    raise ValueError(f"Text cannot be read as {data_type}.")
