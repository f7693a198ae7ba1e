"""Tests for joins, ordering, duplicate expansion and reshaping, with a focus on key skew."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, spark_partition_id, when

from tabulark.operators import duplicates, joins, ordering, reshape
from tabulark.runtime import TooManyRowsError, literal_table
from tests.support import assert_rows_equal, get_executed_plan, to_tuples

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000).alias("key")
    return spark.range(NUM_ROWS, numPartitions=16).select("id", key)


@pytest.fixture
def eager_to_split(spark, as_at_scale):
    """Lower the AQE thresholds so that kilobyte-sized partitions can count as skewed."""
    names = ["skewJoin.skewedPartitionThresholdInBytes", "advisoryPartitionSizeInBytes"]
    settings = {f"spark.sql.adaptive.{name}": "10k" for name in names}
    settings["spark.sql.adaptive.skewJoin.skewedPartitionFactor"] = "2"
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_group_aggregate_join_splits_skewed_partition(skewed, eager_to_split):
    joined_df = joins.with_group_aggregates(skewed, ["key"], {"size": count("*")})
    assert "skew=true" in get_executed_plan(joined_df)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key", "size").agg(F.max("id"))
    )
    group_sizes = Counter(key for _, key in to_tuples(skewed))
    assert_rows_equal(
        joined_df,
        [(row_id, key, group_sizes[key]) for row_id, key in to_tuples(skewed)],
    )


def test_lookup_is_broadcast_only_when_known_to_be_small(spark, skewed, as_at_scale):
    lookup_df = spark.range(5).toDF("key")
    for row_count, is_broadcast in (
        (5, True),
        (joins.MAX_BROADCAST_ROWS + 1, False),
        (None, False),
    ):
        plan = get_executed_plan(
            joins.lookup_join(skewed, lookup_df, "key", lookup_rows=row_count)
        )
        assert ("Broadcast" in plan) == is_broadcast


def test_semi_anti_and_suffix_joins_handle_null_and_duplicate_keys(spark):
    left_df = literal_table(
        spark, [(1, "a"), (2, "b"), (None, "c")], "key int, zone string"
    )
    right_df = literal_table(
        spark, [(1, "x"), (1, "y"), (None, "z")], "key int, zone string"
    )
    assert_rows_equal(joins.semi_join(left_df, right_df, "key"), [(1, "a")])
    assert_rows_equal(
        joins.anti_join(left_df, right_df, "key"), [(2, "b"), (None, "c")]
    )
    joined_df = joins.join_with_suffixes(left_df, right_df, ["key"])
    assert (
        joined_df.columns == ["key", "zone_left", "zone_right"]
        and joined_df.count() == 2
    )


def test_multi_block_cross_join_returns_each_combination_once(spark):
    grid_df = joins.cross_join_keys(
        spark.range(3).toDF("a"), spark.range(2_500).toDF("b"), 3, 2_500
    )
    assert sorted(to_tuples(grid_df)) == list(product(range(3), range(2_500)))


def test_row_numbers_follow_global_order_with_balanced_partitions(skewed, as_at_scale):
    numbered_df = ordering.with_row_number(skewed, ["key", desc("id")])
    sorted_rows = sorted(to_tuples(skewed), key=lambda row: (row[1], -row[0]))
    assert set(to_tuples(numbered_df)) == {
        (*row, i) for i, row in enumerate(sorted_rows)
    }
    assert max_partition_rows(numbered_df) < NUM_ROWS / 5


def test_running_sums_span_range_partitions_of_skewed_key(skewed, as_at_scale):
    totals, expected = Counter(), {}
    for row_id, key in sorted(to_tuples(skewed)):
        totals[key] += row_id
        expected[row_id] = totals[key]
    running_sums_df = ordering.with_running_sums(skewed, ["id"], ["id"], by=["key"])
    for row_id, key, running_sum, total in to_tuples(running_sums_df):
        assert (running_sum, total) == (expected.pop(row_id), totals[key])
    assert not expected


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k_df = ordering.top_k_per_group(skewed, ["key"], [desc("id")], 2)
    assert "Partial" in get_executed_plan(top_k_df)
    assert_rows_equal(
        top_k_df.filter("key = 0"), [(NUM_ROWS - 3, 0, 1), (NUM_ROWS - 6, 0, 2)]
    )


def test_expand_duplicates_distributes_large_counts_across_partitions(spark):
    counts_df = literal_table(
        spark, [("hot", 10_001), ("rare", 2), ("single", 1)], "x string, copies long"
    )
    expanded_df = duplicates.expand_duplicates(counts_df, first=2, chunk=100)
    assert_rows_equal(
        expanded_df, [("rare", 2), *[("hot", i) for i in range(2, 10_002)]]
    )
    assert (
        max_partition_rows(expanded_df)
        <= 10_000 / spark.sparkContext.defaultParallelism + 200
    )


def test_pivot_aggregates_values_and_enforces_column_limit(spark):
    df = literal_table(
        spark,
        [("u", "a", 1), ("u", "a", 2), ("v", "b", 5)],
        "user string, item string, r int",
    )
    pivoted_df = reshape.pivot(df, ["item"], "user", avg("r")).fillna(0)
    assert pivoted_df.columns == ["item", "u", "v"]
    assert_rows_equal(pivoted_df, [("a", 1.5, 0.0), ("b", 0.0, 5.0)])
    with pytest.raises(TooManyRowsError):
        reshape.pivot(spark.range(reshape.MAX_PIVOT_COLUMNS + 1), [], "id", count("id"))


@pytest.mark.parametrize(("n_items", "n_shops"), [(20, 20_000), (20_000, 20)])
def test_cross_join_output_is_evenly_partitioned(spark, n_items, n_shops):
    items_df = spark.range(n_items, numPartitions=1)
    shops_df = spark.range(n_shops, numPartitions=1)
    grid_df = joins.cross_join_keys(
        items_df.toDF("a"), shops_df.toDF("b"), n_items, n_shops, 25_000
    )
    partition_sizes = [
        n for _, n in grid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (16, 400_000) and max(
        partition_sizes
    ) < 3 * 25_000


def test_many_to_many_join_distributes_single_key_across_partitions(spark, as_at_scale):
    left_df, right_df = (
        spark.range(300).selectExpr("id div 300 AS key", f"id AS {n}") for n in "ab"
    )
    joined_df = joins.many_to_many_join(left_df, right_df, ["key"], left_per_part=5)
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == joined_df.distinct().count() == 90_000
        and max(partition_sizes) < 30_000
    )
