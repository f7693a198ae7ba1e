"""Compare job output with reference SQL, where available, on sample, edge-case and near-empty data."""

import importlib
import importlib.util

import pytest

from tabulark.catalog import JOBS, JOB_MODULES
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    name: getattr(importlib.import_module(f"{module.__name__}.sql"), name.upper(), None)
    for module in JOB_MODULES
    if importlib.util.find_spec(f"{module.__name__}.sql")
    for name in module.__all__
}
JOBS_WITH_SQL = [name for name in JOBS if SQL_BY_JOB.get(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, as_at_scale, odd_dir, name):
    assert assert_matches_sql(JOBS[name](spark, odd_dir), SQL_BY_JOB[name], odd_dir) > 0


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_degenerate_tables(spark, degenerate_dir, name):
    assert_matches_sql(
        JOBS[name](spark, degenerate_dir), SQL_BY_JOB[name], degenerate_dir
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, medium_dir, name):
    assert (
        assert_matches_sql(JOBS[name](spark, medium_dir), SQL_BY_JOB[name], medium_dir)
        > 0
    )


@pytest.mark.slow
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_sql_handle_degenerate_tables(spark, degenerate_dir, name):
    assert JOBS[name](spark, degenerate_dir).toArrow().num_rows <= 200
