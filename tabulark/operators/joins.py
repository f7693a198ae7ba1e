"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tabulark.functions.columns import column, columns
from tabulark.runtime import estimate_task_count

MAX_BROADCAST_ROWS = 500_000
_CROSS_JOIN_BLOCK_SIZE = 1_000
_GRID_ROWS_PER_TASK = 1_000_000
_TILES_PER_TASK = 8


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with about one row per key.

    Pass ``lookup_rows`` for a narrow lookup to broadcast it when within ``MAX_BROADCAST_ROWS``.
    Otherwise adaptive query execution (AQE) uses runtime statistics to either broadcast the lookup
    or split the fact table's skewed partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    should_broadcast = lookup_rows is not None and lookup_rows <= MAX_BROADCAST_ROWS
    lookup = (
        broadcast(lookup) if should_broadcast else _reset_key_partitioning(lookup, keys)
    )
    if match_nulls:
        aliases = {key: f"_lookup_key_{position}" for position, key in enumerate(keys)}
        conditions = [
            column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
        ]
        joined = facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
            *aliases.values()
        )
    else:
        joined = facts.join(lookup, keys, how)
    return joined if should_broadcast else _reset_key_partitioning(joined, keys)


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is in ``other``. Duplicate keys in ``other`` cause no fan-out."""
    return lookup_join(df, other.select(*columns(keys)).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is null or has no match in ``other``."""
    return lookup_join(df, other.select(*columns(keys)).distinct(), keys, "left_anti")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Join on shared keys, adding ``suffixes`` to non-key columns present on both sides."""
    overlapping = (set(left.columns) & set(right.columns)) - set(on)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping})
        for side, suffix in zip((left, right), suffixes)
    )
    return left.join(right, list(on), how)


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates, such as a total or a mean encoding, to each row.

    Aggregates first and joins back, because a window would process a whole group in one task.
    """
    group_stats = df.groupBy(*columns(by)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(df, group_stats, by, match_nulls=True)


def filter_by_group_size(
    df: DataFrame, key: str, min_size: int, size_expr: Column
) -> DataFrame:
    """Keep the rows of groups for which the aggregate ``size_expr`` is at least ``min_size``."""
    sizes = df.groupBy(column(key)).agg(size_expr.alias("_size"))
    return lookup_join(df, sizes.filter(col("_size") >= min_size), key, "left_semi")


def cross_join_keys(
    large: DataFrame,
    small: DataFrame,
    n_large_rows: int,
    n_small_rows: int,
    rows_per_task: int = _GRID_ROWS_PER_TASK,
) -> DataFrame:
    """Cross join two key tables of known size, for panels where a missing combination means zero.

    ``small`` is packed into blocks of bounded size and ``large`` is hashed into buckets. The
    block-bucket tiles are repartitioned to suit the output size before the blocks are exploded.
    """
    n_blocks = max(1, math.ceil(n_small_rows / _CROSS_JOIN_BLOCK_SIZE))
    block_id = pmod(F.hash(*columns(small.columns)), lit(n_blocks)).alias("_block")
    blocks = small.groupBy(block_id).agg(
        collect_list(struct(*columns(small.columns))).alias("_keys")
    )
    left = large.withColumn("_block", explode(sequence(lit(0), lit(n_blocks - 1))))
    n_tasks = estimate_task_count(
        large.sparkSession, n_large_rows * n_small_rows, rows_per_task
    )
    n_buckets = math.ceil(_TILES_PER_TASK * n_tasks / n_blocks)
    left = left.withColumn(
        "_part", pmod(F.hash(*columns(large.columns)), lit(n_buckets))
    )
    right = blocks.withColumn("_part", explode(sequence(lit(0), lit(n_buckets - 1))))
    left, right = (
        side.repartition(n_tasks, "_block", "_part") for side in (left, right)
    )
    joined = left.join(right.hint("merge"), ["_block", "_part"])
    return joined.select(*columns(large.columns), inline("_keys"))


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_per_part: int = 100
) -> DataFrame:
    """Run a salted inner join for keys that may have many distinct rows on both sides.

    Spark only splits keys with a large input; salting also splits keys with a large output.
    """
    left, right = salt_join_inputs(left, right, keys, left_per_part)
    return left.join(right, [*keys, "_part"]).drop("_part")


def salt_join_inputs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_per_part: int
) -> list[DataFrame]:
    """Add a ``_part`` salt to the left rows and replicate right rows for each salt of their key.

    The lookup only holds keys that need more than one salt, so it is usually small or empty.
    """
    salt_counts = left.groupBy(*columns(keys)).agg(
        ceil(count("*") / left_per_part).alias("_part")
    )
    n_salts = coalesce("_part", lit(1))
    left_salt = pmod(xxhash64(*columns(left.columns)), n_salts)
    right_salts = explode(sequence(lit(0), n_salts - 1))
    return [
        lookup_join(side, salt_counts.filter(n_salts > 1), keys, "left").withColumn(
            "_part", salt
        )
        for side, salt in ((left, left_salt), (right, right_salts))
    ]


def _reset_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in a no-op expression so the planner cannot reuse their partitioning.

    Spark only splits a skewed join if no adjacent operator shares its partitioning. An aggregation
    on the same key just before or after the join would otherwise pin a hot key to one task.
    """
    return df.withColumns({key: greatest(column(key), column(key)) for key in keys})
