"""Tests for sales forecasting and hyperparameter search."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from tabulark.plans import sales
from tabulark.plans.sales import sql
from tabulark.plans.sales.features import (
    FEATURE_TABLE,
    LABEL_COLUMN,
    MONTH_COLUMN,
    load_or_build_features,
)
from tests.support import to_pandas, run_sql_to_pandas, write_tables


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("sales"))


@pytest.fixture(scope="module")
def months(medium_dir):
    pdf = run_sql_to_pandas(sql.SALES_FEATURE_TABLE, medium_dir)
    return (
        pdf[pdf[MONTH_COLUMN].between(3, 32)],
        pdf[pdf[MONTH_COLUMN] == 33],
        pdf[pdf[MONTH_COLUMN] == 34],
    )


@pytest.fixture(scope="module")
def mean_rmse(months) -> float:
    train, validation, _ = months
    return rmse(validation, train[LABEL_COLUMN].mean())


def rmse(pdf, predicted) -> float:
    return np.sqrt(np.mean((pdf[LABEL_COLUMN] - np.clip(predicted, 0, 20)) ** 2))


def test_approximate_percentiles_are_within_rank_error_bound(spark, odd_dir):
    daily_sales = run_sql_to_pandas(
        "SELECT *, item_price * item_cnt_day AS revenue FROM daily_sales", odd_dir
    )
    estimates = to_pandas(sales.sales_percentiles_approx(spark, odd_dir))
    assert len(estimates) == 39
    for measure, percentile, n, value in estimates.itertuples(index=False):
        assert n == daily_sales[measure].count()
        assert (daily_sales[measure] < value).sum() <= (
            percentile / 100 + 0.001
        ) * n + 1
        assert (daily_sales[measure] <= value).sum() >= (
            percentile / 100 - 0.001
        ) * n - 1


def test_features_have_no_target_leakage_and_rerun_overwrites_table(spark, tmp_path):
    def build_features(units_in_month_33: float):
        daily_rows = [
            ("01.01.2021", month, 2, 1, 10.0, month % 5) for month in range(33)
        ]
        data_dir = write_tables(
            tmp_path / str(units_in_month_33),
            daily_sales=[*daily_rows, (None, 33, 2, 1, 10.0, units_in_month_33)],
            product_master=[],
            forecast_keys=[(1, 2, 1)],
        )
        df = sales.sales_feature_table(spark, data_dir, str(tmp_path / "out"))
        return (
            to_pandas(df)
            .set_index(MONTH_COLUMN)
            .sort_index()
            .drop(columns=LABEL_COLUMN)
        )

    low_sales = build_features(1.0)
    high_sales = build_features(19.0)
    assert list(high_sales.index) == list(range(35))
    assert low_sales.loc[:33].equals(high_sales.loc[:33])
    assert high_sales.loc[34, "item_cnt_month_lag_1"] == 19 / 4


def test_saved_features_are_rebuilt_only_when_an_input_changes(
    small_dir, tmp_path, workspace
):
    data_dir = tmp_path / "data"
    write_tables(data_dir, forecast_keys=[(1, 2, 1)], product_master=[])
    shutil.copyfile(
        Path(small_dir, "daily_sales.parquet"), data_dir / "daily_sales.parquet"
    )
    assert [
        load_or_build_features(str(data_dir), workspace).count() for _ in range(2)
    ] == [35, 35]
    assert workspace.version(FEATURE_TABLE) == 1

    write_tables(data_dir, forecast_keys=[(1, 2, 1), (2, 3, 1)])
    assert load_or_build_features(str(data_dir), workspace).count() == 70
