"""Reports on raw daily sales: totals, percentiles, date ordering, lags and baseline error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lead,
    lit,
    sqrt,
    struct,
    when,
)

from tabulark.functions.numeric import null_as_zero, squared_error
from tabulark.functions.parsing import parse_date
from tabulark.operators.ordering import with_row_number
from tabulark.operators.panel import lag_name, lag_statistics, with_lags
from tabulark.operators.quantiles import approximate_percentiles, column_quantiles
from tabulark.plans.sales.features import (
    CATEGORY_COLUMN,
    FIRST_TRAINING_MONTH,
    LAGS,
    MONTH_COLUMN,
    SHOP_ITEM_KEYS,
    VALIDATION_MONTH,
    clip_units,
    revenue,
    with_category,
)
from tabulark.runtime import literal_table
from tabulark.sources.tables import read_table

TAIL_PERCENTILES = range(90, 101)
ESTIMATED_PERCENTILES = (25, 50, 75, *range(90, 100))
RANK_ERROR = 0.0005


def sales_unit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row and item counts, units and date range by shop, month, category and overall."""

    def member_struct(dimension: str, member: Column) -> Column:
        return struct(
            lit(dimension).alias("dimension"), member.cast("string").alias("member")
        )

    daily = read_table(spark, data_dir, "daily_sales").withColumn(
        "day", parse_date("sale_date")
    )
    item_totals = daily.groupingSets(
        [SHOP_ITEM_KEYS, (MONTH_COLUMN, "item_id")], MONTH_COLUMN, *SHOP_ITEM_KEYS
    ).agg(
        count("*").alias("n_rows"),
        F.sum("item_cnt_day").alias("units"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    # Monthly item totals also roll up into the category and overall totals.
    members = when(
        col(MONTH_COLUMN).isNull(), array(member_struct("shop", col("shop_id")))
    ).otherwise(
        array(
            member_struct("month", col(MONTH_COLUMN)),
            member_struct(
                "category", coalesce(col(CATEGORY_COLUMN).cast("string"), lit("none"))
            ),
            member_struct("all", lit("all")),
        )
    )
    return (
        with_category(item_totals, read_table(spark, data_dir, "product_master"))
        .select("*", inline(members))
        .groupBy("dimension", "member")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("item_id").alias("n_items"),
            null_as_zero(F.sum("units")).alias("units"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def sales_tail_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact 90th to 100th percentiles of price and units to find outlier thresholds."""
    daily = read_table(spark, data_dir, "daily_sales")
    probabilities = [percentile / 100 for percentile in TAIL_PERCENTILES]
    rows = [
        (name, percentile, quantiles.n, value)
        for name, quantiles in column_quantiles(
            daily, ["item_price", "item_cnt_day"], probabilities
        ).items()
        for percentile, value in zip(TAIL_PERCENTILES, quantiles.values)
    ]
    return literal_table(
        spark, rows, "column_name string, percentile int, n bigint, value double"
    )


def sales_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail percentiles of price, units and revenue in a single pass."""
    daily = read_table(spark, data_dir, "daily_sales").withColumn("revenue", revenue())
    measures = ["item_price", "item_cnt_day", "revenue"]
    estimates = approximate_percentiles(
        daily, measures, ESTIMATED_PERCENTILES, RANK_ERROR
    )
    return estimates.withColumnRenamed("column_name", "measure")


def sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based row numbers to daily sales in date order to support row range queries."""
    columns = ["sale_day", MONTH_COLUMN, *SHOP_ITEM_KEYS, "item_price", "item_cnt_day"]
    # Break ties on the file row index so heavily duplicated rows spread across tasks, avoiding skew.
    daily = read_table(spark, data_dir, "daily_sales").select(
        parse_date("sale_date").alias("sale_day"), *columns[1:], "_metadata.row_index"
    )
    numbered = with_row_number(daily, [*map(asc_nulls_last, columns), "row_index"])
    return numbered.select("row_no", *columns)


def sales_sparse_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units with 1- to 3-month lags and lag statistics, only for months with sales."""
    lagged = with_lags(
        _load_monthly_units(spark, data_dir),
        SHOP_ITEM_KEYS,
        MONTH_COLUMN,
        ["units"],
        LAGS,
    )
    lag_aliases = {lag_name("units", lag): f"lag_{lag}" for lag in LAGS}
    statistics = {
        f"lag_{name}": value
        for name, value in lag_statistics(list(lag_aliases)).items()
    }
    return lagged.withColumns(statistics).withColumnsRenamed(lag_aliases)


def sales_error_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the naive previous-month forecast for each shop and item.

    Months without sales are not materialized; their error is added to the preceding month's row.
    """
    monthly = _load_monthly_units(spark, data_dir).withColumn(
        "units", clip_units("units")
    )
    month = col(MONTH_COLUMN).cast("bigint")
    units = col("units")
    window = Window.partitionBy(*SHOP_ITEM_KEYS).orderBy(MONTH_COLUMN)
    previous_units = when(
        F.lag(month).over(window) == month - 1, F.lag(units).over(window)
    )
    precedes_gap = ~lead(month).over(window).eqNullSafe(month + 1)

    def error_in_eval_period(target_month: Column, error: Column) -> Column:
        return null_as_zero(
            when(target_month.between(FIRST_TRAINING_MONTH, VALIDATION_MONTH), error)
        )

    def units_for_month(target_month: int) -> Column:
        return null_as_zero(F.max(when(month == target_month, units)))

    current_error = error_in_eval_period(
        month, squared_error(units, null_as_zero(previous_units))
    )
    gap_error = error_in_eval_period(month + 1, when(precedes_gap, units * units))
    mse = F.sum("error") / (VALIDATION_MONTH - FIRST_TRAINING_MONTH + 1)
    actual = units_for_month(VALIDATION_MONTH)
    predicted = units_for_month(VALIDATION_MONTH - 1)
    return (
        monthly.withColumn("error", current_error + gap_error)
        .groupBy(*SHOP_ITEM_KEYS)
        .agg(
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            actual.alias("val_actual"),
            predicted.alias("val_predicted"),
            F.abs(actual - predicted).alias("val_error"),
        )
    )


def _load_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = read_table(spark, data_dir, "daily_sales")
    return daily.groupBy(MONTH_COLUMN, *SHOP_ITEM_KEYS).agg(
        null_as_zero(F.sum("item_cnt_day")).alias("units")
    )
