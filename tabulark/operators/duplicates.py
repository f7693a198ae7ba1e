"""Duplicate detection and counting. Counts are partially aggregated before any shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tabulark.functions.columns import column, columns
from tabulark.functions.numeric import null_as_zero
from tabulark.operators.reshape import union_by_name
from tabulark.runtime import literal_table

COPIES_PER_CHUNK = 100_000


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique contains duplicate values."""


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in ``copies``. Nulls compare as equal."""
    return df.groupBy(*columns(df.columns)).agg(count("*").alias("copies"))


def expand_duplicates(
    counts: DataFrame, first: int = 1, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Expand ``copies`` into one row per ``occurrence``, starting at occurrence ``first``.

    Rows with more than ``chunk`` copies are split into chunks that are expanded across tasks.
    """
    copies = col("copies")
    start = lit(first).cast("bigint")
    regular = counts.filter(copies.between(first, chunk)).withColumn("_from", start)
    hot = counts.filter((copies > chunk) & (copies >= first))
    hot = hot.withColumn("_from", explode(sequence(start, copies, lit(chunk))))
    chunks = regular.unionByName(
        hot.repartition(hot.sparkSession.sparkContext.defaultParallelism)
    )
    occurrences = sequence("_from", least(col("_from") + (chunk - 1), copies))
    return chunks.withColumn("occurrence", explode(occurrences)).drop("copies", "_from")


def check_candidate_keys(
    df: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute uniqueness statistics for each named candidate key in a single scan.

    Null counts as a regular value. ``max_copies`` is the row count of the most frequent key value.
    """
    key_columns = list(
        dict.fromkeys(name for names in candidates.values() for name in names)
    )

    def build_key_struct(candidate: str) -> Column:
        values = [
            when(lit(name in candidates[candidate]), column(name))
            for name in key_columns
        ]
        fields = [
            value.alias(f"_key_{position}") for position, value in enumerate(values)
        ]
        return struct(lit(candidate).alias("candidate"), *fields)

    keys = df.select(inline(array(*map(build_key_struct, candidates))))
    zero_counts = [(candidate, 0) for candidate in candidates]
    counts = deduplicate_with_counts(keys).select("candidate", "copies")
    counts = counts.union(
        literal_table(df.sparkSession, zero_counts, "candidate string, copies bigint")
    )
    n_rows = F.sum("copies")
    n_distinct = count_if(col("copies") > 0)
    return counts.groupBy("candidate").agg(
        n_rows.alias("n_rows"),
        n_distinct.alias("n_distinct"),
        (n_rows - n_distinct).alias("n_repeats"),
        F.max("copies").alias("max_copies"),
        (n_rows == n_distinct).alias("is_unique"),
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their counts in ``copies``."""
    return deduplicate_with_counts(df).filter(col("copies") > 1)


def duplicate_report(**tables: DataFrame) -> DataFrame:
    """Count the total and duplicate rows per table. First occurrences are not duplicates."""
    reports = [
        deduplicate_with_counts(df).agg(
            lit(name).alias("table_name"),
            null_as_zero(F.sum("copies")).alias("n_rows"),
            null_as_zero(F.sum(col("copies") - 1)).alias("n_repeats"),
        )
        for name, df in tables.items()
    ]
    return union_by_name(reports)


def require_unique(df: DataFrame, *keys: str) -> None:
    """Raise :class:`DuplicateKeyError` with an example duplicate if the key is not unique."""
    if example := find_duplicate_rows(df.select(*columns(keys))).first():
        raise DuplicateKeyError(
            f"{', '.join(keys)} should not repeat, but found {example.asDict()}"
        )
