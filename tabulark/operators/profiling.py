"""Summaries of the columns of a table, each made in passes that all columns share."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    kurtosis,
    lit,
    posexplode,
    skewness,
    stddev_samp,
    struct,
    when,
)

from tabulark.functions.coding import encode, first_matching_case
from tabulark.functions.columns import column, columns, literal_array, quote_identifier
from tabulark.functions.numeric import null_as_zero, percent
from tabulark.functions.parsing import (
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    matches,
    parse_number,
    parse_integer,
)
from tabulark.operators.joins import lookup_join, with_group_aggregates
from tabulark.operators.ordering import with_row_number, top_k
from tabulark.operators.quantiles import QUARTILES, column_quantiles
from tabulark.operators.reshape import (
    melt,
    numeric_columns,
    union_by_name,
    text_columns,
)
from tabulark.runtime import literal_table

AggregateFactory = Callable[[str], Mapping[str, Column]]


class InferredType(NamedTuple):
    """``integer``, ``decimal`` or ``text``, and a type that holds all of a column's values."""

    name: str = "text"
    data_type: str = "string"


def summarise_columns(
    df: DataFrame, names: Sequence[str], measures: AggregateFactory
) -> DataFrame:
    """One row per ``column_name`` with the aggregates that ``measures`` gives for that name."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            *[
                aggregate.alias(measure)
                for measure, aggregate in measures(name).items()
            ],
        )
        for name in names
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def row_counts(**stages: DataFrame) -> DataFrame:
    """The ``n_rows`` of each named ``stage`` of a job, with its ``position``."""
    return union_by_name(
        df.agg(
            lit(at).alias("position"),
            lit(name).alias("stage"),
            count("*").alias("n_rows"),
        )
        for at, (name, df) in enumerate(stages.items())
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Each column's position, type and nulls. ``missing_rank`` puts the emptiest column first."""
    nulls = ", ".join(
        f"count(*) - count({quote_identifier(name)})" for name in df.columns
    )
    described = literal_array(df.dtypes, "array<string>")[column("position")]
    report = (
        df.selectExpr("count(*) AS n_rows", f"array({nulls}) AS nulls")
        .select("n_rows", posexplode("nulls").alias("position", "n_null"))
        .select(
            described[0].alias("column_name"),
            "position",
            described[1].alias("data_type"),
            "n_rows",
            "n_null",
            percent("n_null", "n_rows").alias("null_pct"),
        )
    )
    ranked = top_k(report, [desc("n_null"), "position"], len(df.columns))
    return ranked.withColumnRenamed("rank", "missing_rank")


def infer_column_types(df: DataFrame) -> dict[str, InferredType]:
    """What each column of an all-text table holds, judged on every value."""
    all_whole, all_numbers = (
        bool_and(matches("value", form)) for form in (INTEGER_PATTERN, NUMBER_PATTERN)
    )
    storage = {
        "bigint": all_whole & (count(parse_integer("value")) == count("*")),
        "double": ~all_whole & (count(parse_number("value")) == count("*")),
    }
    judged = (
        melt(df, df.columns, "string")
        .dropna()
        .groupBy("column_name")
        .agg(
            first_matching_case({"integer": all_whole, "decimal": all_numbers}, "text"),
            first_matching_case(storage, "string"),
        )
    )
    found = {name: InferredType(*kind) for name, *kind in judged.collect()}
    return {name: found.get(name, InferredType()) for name in df.columns}


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, centre, spread, exact quartiles and bias-corrected shape of each numeric column."""
    names = numeric_columns(df)
    quartiles = column_quantiles(df, names, QUARTILES)

    def measures(name: str) -> dict[str, Column]:
        value = column(name).cast("double")
        n = quartiles[name].n
        q1, median, q3 = (
            lit(quartile).cast("double") for quartile in quartiles[name].values
        )
        return {
            "n": count(value),
            "n_null": count_if(value.isNull()),
            "mean": avg(value),
            "std": stddev_samp(value),
            "min": F.min(value),
            "q1": q1,
            "median": median,
            "q3": q3,
            "max": F.max(value),
            "skewness": _sample_skewness(value, n),
            "kurtosis": _sample_kurtosis(value, n),
        }

    return summarise_columns(df, names, measures)


def describe_categorical(df: DataFrame) -> DataFrame:
    """Counts and the commonest value, the smallest on ties, of each text column."""
    names = text_columns(df)
    unseen = [(name, None, 0) for name in names]
    counts = value_counts(df, names).union(
        literal_table(
            df.sparkSession, unseen, "column_name string, value string, n bigint"
        )
    )
    is_known = col("value").isNotNull()
    n = col("n")
    top = F.min(when(is_known, struct((-n).alias("rarity"), "value")))
    return counts.groupBy("column_name").agg(
        F.sum(when(is_known, n).otherwise(0)).alias("n"),
        F.sum(when(~is_known, n)).alias("n_null"),
        count("value").alias("n_distinct"),
        top["value"].alias("top_value"),
        null_as_zero(-top["rarity"]).alias("top_count"),
    )


def value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The number ``n`` of rows with each ``value`` of each column, as text, null included."""
    return (
        melt(df, names, "string")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )


def value_frequencies(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Each value's count and its percentage of all rows and of the rows that have a value."""
    is_missing = col("value").isNull()
    totals = {"n_rows": F.sum("n"), "n_known": F.sum(when(~is_missing, col("n")))}
    return with_group_aggregates(
        value_counts(df, names), ["column_name"], totals
    ).select(
        "column_name",
        is_missing.alias("is_missing"),
        coalesce("value", lit("")).alias("value"),
        "n",
        percent("n", "n_rows").alias("pct_of_rows"),
        when(~is_missing, percent("n", "n_known")).alias("pct_of_known"),
    )


def build_category_index(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """A stored table of each ``column_name``'s non-null ``value``s with their ``code``.

    Codes count from 0 in code point order. The distinct values are numbered range by range, so no
    task sorts a whole column's, and only the first number of each column is collected.
    """
    values = melt(df, names, "string").dropna().distinct()
    numbered = with_row_number(values, ["column_name", "value"], "code")
    firsts = dict(numbered.groupBy("column_name").agg(F.min("code")).collect())
    first = encode("column_name", {name: firsts.get(name, 0) for name in names})
    return numbered.withColumn("code", (col("code") - first).cast("int"))


def apply_category_index(
    df: DataFrame, names: Sequence[str], levels: DataFrame, n_levels: int
) -> DataFrame:
    """Replace categories by their codes in :func:`column_levels`; an unknown one becomes null."""
    layout = columns(df.columns)
    for name in names:
        own = (
            levels.filter(col("column_name") == name)
            .select("value", "code")
            .toDF(name, "_code")
        )
        coded = lookup_join(df, own, name, "left", lookup_rows=n_levels)
        df = coded.withColumn(name, col("_code")).select(layout)
    return df


def _sample_skewness(value: Column, n: int) -> Column:
    if n < 3:
        return lit(None).cast("double")
    return _zero_if_constant(value, skewness(value) * ((n * (n - 1)) ** 0.5 / (n - 2)))


def _sample_kurtosis(value: Column, n: int) -> Column:
    if n < 4:
        return lit(None).cast("double")
    corrected = (kurtosis(value) * (n + 1) + 6) * ((n - 1) / ((n - 2) * (n - 3)))
    return _zero_if_constant(value, corrected)


def _zero_if_constant(value: Column, shape: Column) -> Column:
    return when(F.min(value) == F.max(value), 0.0).otherwise(shape)
