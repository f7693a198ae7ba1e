"""Tests for physical plan properties that affect job performance at scale."""

import re

import pytest

from tabulark.catalog import JOBS
from tests.support import get_executed_plan


@pytest.fixture
def plan(spark, small_dir):
    config_key = "spark.sql.maxMetadataStringLength"
    spark.conf.set(config_key, "2000")
    yield lambda name: get_executed_plan(JOBS[name](spark, small_dir))
    spark.conf.unset(config_key)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    (scan,) = [
        line
        for line in plan("sales_monthly_rollup").splitlines()
        if "daily_sales" in line
    ]
    assert (
        "LessThan(item_price,5000.0)" in scan
        and "LessThan(item_cnt_day,1000.0)" in scan
    )
    assert "sale_date" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "sales_dense_panel",
        "shipping_audit_summary",
        "shipping_unmatched_orders",
        "review_top_ngrams",
    ],
)
def test_large_table_plans_avoid_python_udfs_nested_loops_and_single_partitions(
    as_at_scale, monkeypatch, plan, name
):
    # The panel partitions its grid by size, so lower the threshold to treat the test grid as large.
    monkeypatch.setattr("tabulark.plans.sales.features._PAIRS_PER_TASK", 50)
    assert not re.findall(
        "Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "costly", "times"),
    [("campaign_range_rules", "RLIKE(trim", 2), ("review_top_ngrams", "http", 1)],
)
def test_filters_do_not_duplicate_expensive_expressions(plan, name, costly, times):
    assert plan(name).count(costly) == times
