"""Apply user-defined Python functions to a DataFrame in Arrow batches.

Built-in expressions are much faster; use these UDFs only for logic that built-ins cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from types import SimpleNamespace
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    explode,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabulark.functions.columns import ColumnOrName, column, columns
from tabulark.operators.joins import lookup_join


def map_values(value: ColumnOrName, func: Callable, data_type: str) -> Column:
    """Apply ``func`` to each value of a column. Nulls propagate without calling it."""
    result_type = to_arrow_type(DataType.fromDDL(data_type))

    @arrow_udf(data_type)
    def apply(values: pa.Array) -> pa.Array:
        results = [None if item is None else func(item) for item in values.to_pylist()]
        return pa.array(results, result_type)

    return apply(column(value))


def map_rows(column_names: Sequence[str], func: Callable, data_type: str) -> Column:
    """Apply ``func`` to each row, exposing the given columns as attributes (``None`` for null)."""
    row = struct(*columns(column_names))
    return map_values(row, lambda fields: func(SimpleNamespace(**fields)), data_type)


class GroupMeasure(NamedTuple):
    """A pandas function that returns one number per row, and the aggregate applied per group.

    Aggregates such as ``F.sum``, ``F.avg``, ``F.min`` and ``F.max`` merge partial results,
    so no group has to fit in a single task and the result does not depend on partitioning.
    """

    per_row: Callable[[pd.DataFrame], pd.Series]
    merge: Callable[[Column], Column]

    def over(self, df: DataFrame) -> Column:
        """Build the aggregate expression for this measure over the rows of ``df``."""
        per_row_udf = pandas_udf(lambda pdf: self.per_row(pdf).astype(float), "double")
        return self.merge(per_row_udf(struct(*columns(df.columns))))


def filter_groups(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, GroupMeasure],
    predicate: Callable[[SimpleNamespace], bool],
) -> DataFrame:
    """Return the rows of the groups whose ``measures`` satisfy ``predicate``."""
    aggregates = [measure.over(df).alias(name) for name, measure in measures.items()]
    groups_df = df.groupBy(*columns(by)).agg(*aggregates)
    matching_keys_df = groups_df.where(
        map_rows(groups_df.columns, predicate, "boolean")
    ).select(*columns(by))
    return lookup_join(df, matching_keys_df, by, "left_semi", match_nulls=True)


def filter_by_rules(
    df: DataFrame, by: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per ``rule`` (an aggregate condition) that its group satisfies."""
    passed_rules = array(*[when(condition, name) for name, condition in rules.items()])
    groups_df = df.groupBy(*columns(by)).agg(
        array_compact(passed_rules).alias("_rules")
    )
    joined_df = lookup_join(df, groups_df, by, match_nulls=True)
    return joined_df.select(explode("_rules").alias("rule"), *columns(df.columns))
