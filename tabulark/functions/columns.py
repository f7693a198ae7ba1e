"""Naming columns safely, and putting constants into plans."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, from_json, lit, nanvl

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def column(name: ColumnOrName) -> Column:
    """The column of exactly this name, even if it holds dots, spaces or backticks."""
    if isinstance(name, Column):
        return name
    return expr(quote_identifier(name))


def columns(names: Iterable[ColumnOrName]) -> list[Column]:
    """:func:`column` for each of several names."""
    return [column(name) for name in names]


def literal_array(values: Iterable, element_type: str) -> Column:
    """A constant array that is one node of the plan, however many values it has."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def nan_as_null(value: ColumnOrName) -> Column:
    """Null in place of NaN, so that a missing number has one spelling."""
    return nanvl(column(value), lit(None))


def any_of(conditions: Iterable[Column]) -> Column:
    """Whether some condition is true; an unknown one counts as false."""
    return reduce(operator.or_, conditions, lit(False)).eqNullSafe(True)


def any_null(names: Iterable[str]) -> Column:
    """Whether one of the columns is null."""
    return expr(
        " OR ".join(f"{quote_identifier(name)} IS NULL" for name in names) or "false"
    )


def differs_or_null(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Whether two values fail to agree. A missing value agrees with nothing."""
    return coalesce(column(left) != column(right), lit(True))
