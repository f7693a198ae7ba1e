"""Exact item co-occurrence aggregates for user histories of any length.

Short histories are expanded into pairs directly, at a bounded cost per row. Each entry is
partitioned by item along with the rest of its history, so pairs are aggregated in the task that
generates them and are never shuffled. A long history is not expanded by itself, because a pair
needs at least two users. Only the items it shares with a longer history are paired, using a tiled
self-join. Its other items only contribute to pairs generated from shorter histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabulark.functions.numeric import ceil_div, null_as_zero
from tabulark.operators.joins import lookup_join, with_group_aggregates
from tabulark.operators.reshape import union_by_name
from tabulark.runtime import checkpoint, estimate_task_count

LONG_HISTORY = 400

_PAIRS_PER_TASK = 2_000_000
_ENTRY = ("item", "value", "wanted")
_PAIR = ("item_a", "item_b")
_SUMS = ("n_common", "ab", "aa", "bb")


def compute_cooccurrence_sums(
    entries: DataFrame,
    long_history: int = LONG_HISTORY,
    item_filter: Column | bool = True,
) -> DataFrame:
    """Aggregate each pair ``item_a < item_b`` that has at least two common users (``n_common``).

    ``entries`` must be materialised, with one ``value`` per ``user`` and ``item``. Over the common
    users, ``ab`` sums the products of the two items' values, and ``aa`` and ``bb`` their squares.
    Pairs in which neither item matches ``item_filter`` are dropped before the shuffle.
    """
    entries = entries.select("user", "item", "value", lit(item_filter).alias("wanted"))
    history_sizes = entries.groupBy("user").count()
    size = col("count")
    is_long = size > long_history
    short_pair_count = null_as_zero(F.sum(when(~is_long, size * (size - 1) / 2)))
    short_entry_count = null_as_zero(F.sum(when(~is_long, size)))
    n_long, n_entries, n_pairs = history_sizes.agg(
        count_if(is_long), short_entry_count, short_pair_count
    ).first()
    long_users = history_sizes.filter(is_long).select("user")

    def join_long_users(how: str) -> DataFrame:
        return lookup_join(entries, long_users, "user", how, lookup_rows=n_long)

    short_entries = join_long_users("left_anti") if n_long else entries
    sums = _sum_within_histories(short_entries, n_entries, n_pairs)
    if n_long:
        sums = _add_long_histories(
            checkpoint(sums), join_long_users("left_semi"), long_history
        )
    return sums.filter(col("n_common") >= 2)


def _sum_within_histories(
    entries: DataFrame, n_entries: int, n_pairs: float
) -> DataFrame:
    """Sum the pairs in each history, aggregating hot items before the shuffle to avoid skew."""
    n_tasks = estimate_task_count(entries.sparkSession, n_pairs, _PAIRS_PER_TASK)
    histories = (
        entries.repartition(n_tasks, "user")
        .groupBy("user")
        .agg(sort_array(collect_list(struct(*_ENTRY))).alias("history"))
    )
    exploded = histories.select("history", posexplode("history").alias("position", "a"))
    tail = F.slice("history", col("position") + 2, F.size("history"))
    tail = when(col("a.wanted"), tail).otherwise(F.filter(tail, lambda b: b["wanted"]))
    tails = exploded.filter(col("position") + 1 < F.size("history")).select(
        "a", tail.alias("b")
    )
    tails = tails.select("a.item", "b.item", "a.value", "b.value").toDF(
        *_PAIR, "a", "b"
    )

    def explode_and_sum(df: DataFrame) -> DataFrame:
        return _sum_pairs(df.select("item_a", "a", inline(arrays_zip("item_b", "b"))))

    # An item that sorts first in its histories has twice the average number of pairs per entry.
    hot_threshold = _PAIRS_PER_TASK * n_entries / max(2 * n_pairs, 1)
    hot_items = entries.groupBy(col("item").alias("item_a")).count()
    hot_items = checkpoint(
        hot_items.filter(col("count") > hot_threshold).select("item_a")
    )
    if not (n_hot_items := hot_items.count()):
        return explode_and_sum(tails.repartition(n_tasks, "item_a"))
    hot_tails, regular_tails = (
        lookup_join(tails, hot_items, "item_a", how, lookup_rows=n_hot_items)
        for how in ("left_semi", "left_anti")
    )
    return union_by_name(
        [
            explode_and_sum(hot_tails),
            explode_and_sum(regular_tails.repartition(n_tasks, "item_a")),
        ]
    )


def _add_long_histories(sums: DataFrame, long: DataFrame, tile_side: int) -> DataFrame:
    with_sizes = with_group_aggregates(long, ["user"], {"size": count("*")})
    longest_history_user = F.max(struct("size", "user"))["user"]
    long = checkpoint(
        with_group_aggregates(
            with_sizes, ["item"], {"longest": longest_history_user}
        ).drop("size")
    )
    is_longest = col("user") == col("longest")
    longest_entries = long.filter(is_longest)
    shared_entries = long.filter(~is_longest)

    def as_pair_side(entries: DataFrame, name: str) -> DataFrame:
        return entries.select("user", "item", "value").toDF(
            "user", f"item_{name}", name
        )

    # After this merge, a pair can only be missing a history that is the longest for either item.
    sums = checkpoint(_merge_pair_sums(sums, _in_tiles(shared_entries, tile_side)))
    matched_on_a = lookup_join(
        sums.select(*_PAIR), as_pair_side(longest_entries, "a"), "item_a"
    )
    matched_on_b = lookup_join(
        sums.select(*_PAIR), as_pair_side(longest_entries, "b"), "item_b"
    )
    additions = [
        lookup_join(matched_on_a, as_pair_side(long, "b"), ["user", "item_b"]),
        lookup_join(
            matched_on_b, as_pair_side(shared_entries, "a"), ["user", "item_a"]
        ),
    ]
    return _merge_pair_sums(sums, union_by_name(additions))


def _merge_pair_sums(sums: DataFrame, pairs: DataFrame) -> DataFrame:
    merged = sums.unionByName(_sum_pairs(pairs))
    return merged.groupBy(*_PAIR).agg(*[F.sum(name).alias(name) for name in _SUMS])


def _in_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Generate item pairs by hashing each history into buckets and joining each bucket pair once."""
    with_sizes = checkpoint(
        with_group_aggregates(entries, ["user"], {"size": count("*")})
    )
    n_pairs = with_sizes.agg(null_as_zero(F.sum("size"))).first()[0] / 2
    n_tasks = estimate_task_count(entries.sparkSession, n_pairs, _PAIRS_PER_TASK)
    tile_keys = ["user", "i", "j"]
    buckets = (
        with_sizes.withColumn("parts", ceil_div("size", lit(tile_side)))
        .groupBy("user", "parts", pmod(xxhash64("item"), "parts").alias("part"))
        .agg(collect_list(struct(*_ENTRY)).alias("entries"))
    )

    def replicate_to_tiles(first: Column, last: Column, *names: str) -> DataFrame:
        replicated = buckets.select(
            "user", "part", explode(sequence(first, last)), "entries"
        )
        return replicated.toDF("user", *names).repartition(n_tasks, *tile_keys)

    left = replicate_to_tiles(col("part"), col("parts") - 1, "i", "j", "a")
    right = replicate_to_tiles(lit(0), col("part"), "j", "i", "b")
    joined = left.join(right.hint("merge"), tile_keys)
    exploded = joined.withColumn("a", explode("a")).withColumn("b", explode("b"))
    unique_pairs = exploded.filter(
        (col("i") < col("j")) | (col("a.item") < col("b.item"))
    )
    return _flatten_pairs(
        unique_pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    )


def _flatten_pairs(pairs: DataFrame) -> DataFrame:
    filtered = pairs.filter(col("a.wanted") | col("b.wanted"))
    return filtered.select("a.item", "b.item", "a.value", "b.value").toDF(
        *_PAIR, "a", "b"
    )


def _sum_pairs(pairs: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    sums = pairs.groupBy(*_PAIR).agg(
        count("*"), F.sum(a * b), F.sum(a * a), F.sum(b * b)
    )
    return sums.toDF(*_PAIR, *_SUMS)
