"""Build the monthly feature table for sales forecasting from raw daily sales."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, explode, lit, sequence, when

from tabulark.functions.coding import replace_values
from tabulark.functions.numeric import clip, null_as_zero
from tabulark.functions.parsing import parse_date
from tabulark.functions.splits import temporal_split
from tabulark.ml.preparation import fit_min_max_scaler
from tabulark.operators.joins import cross_join_keys, semi_join, lookup_join
from tabulark.operators.panel import lag_name, lag_statistics, series_value, to_series
from tabulark.runtime import (
    run_concurrently,
    checkpoint,
    map_concurrently,
    estimate_task_count,
)
from tabulark.sources.tables import fingerprint, read_table
from tabulark.sources.workspace import Workspace

# Some shops were recorded under a second ID for some months. Map each alias to its canonical ID.
SHOP_ALIASES = {0: 57, 1: 58, 11: 10, 40: 39}
MAX_PRICE = 5000
MAX_DAILY_UNITS = 1000
MAX_MONTHLY_UNITS = 20.0

FIRST_TRAINING_MONTH = 3
VALIDATION_MONTH = 33
FORECAST_MONTH = 34

MONTH_COLUMN = "date_block_num"
SHOP_ITEM_KEYS = ("shop_id", "item_id")
CATEGORY_COLUMN = "item_category_id"
LABEL_COLUMN = "item_cnt_month"
LAGS = (1, 2, 3)

ID_COLUMNS = (MONTH_COLUMN, *SHOP_ITEM_KEYS, CATEGORY_COLUMN)
SHOP_ITEM_MEASURES = (LABEL_COLUMN, "revenue_month", "mean_item_cnt", "mean_item_price")
SHOP_MEAN = "date_block_shop_mean"
ITEM_MEAN = "date_block_item_mean"
CATEGORY_MEAN = "date_cat_mean"
MEASURES = (*SHOP_ITEM_MEASURES, SHOP_MEAN, ITEM_MEAN, CATEGORY_MEAN)
SCALED_FEATURES = (
    "month",
    *[lag_name(measure, lag) for measure in MEASURES for lag in LAGS],
    *[f"q{statistic}_item_cnt" for statistic in ("mean", "std", "min", "max")],
)
FEATURES = (*ID_COLUMNS, *SCALED_FEATURES)

INPUT_TABLES = ("daily_sales", "product_master", "forecast_keys")
FEATURE_TABLE = "sales_features"

_PAIRS_PER_TASK = 50_000


class SalesInputs(NamedTuple):
    """Input tables: valid daily sales, the product master and the shop-item pairs to forecast."""

    daily: DataFrame
    products: DataFrame
    requests: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> SalesInputs:
        """Read the three input tables and validate them against their declared schemas."""
        return cls(
            read_table(spark, data_dir, "daily_sales", where=is_valid_sale()),
            read_table(spark, data_dir, "product_master"),
            read_table(spark, data_dir, "forecast_keys").select(*SHOP_ITEM_KEYS),
        )


def sales_clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales for the shops and items to forecast, excluding returns and outliers.

    Shop aliases are resolved first. Rows with unparseable dates are kept with a null date.
    """
    inputs = SalesInputs.read(spark, data_dir)
    return with_category(_filter_relevant_sales(inputs), inputs.products).select(
        parse_date("sale_date").alias("sale_day"),
        *ID_COLUMNS,
        "item_price",
        "item_cnt_day",
        revenue().alias("revenue"),
    )


def sales_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned sales into units, mean price and revenue per month, shop and item."""
    inputs = SalesInputs.read(spark, data_dir)
    monthly_sales = _aggregate_monthly_sales(inputs)
    measures = [name for name in monthly_sales.columns if name not in ID_COLUMNS]
    return with_category(monthly_sales, inputs.products).select(*ID_COLUMNS, *measures)


def sales_dense_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense monthly panel of the shops and items to forecast.

    Past months cover every shop-item combination; the forecast month covers only requested pairs.
    Months without sales are zero-filled. Units are clipped to 0..20, and each row includes the
    monthly mean units for its shop, item and category.
    """
    measure_cols = [
        series_value(measure, col(MONTH_COLUMN)).alias(measure) for measure in MEASURES
    ]
    return _explode_by_month(
        _build_panel_series(SalesInputs.read(spark, data_dir))
    ).select(*ID_COLUMNS, *measure_cols)


def sales_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dense panel as 30 features and a label, partitioned by month, and return it.

    Rerunning with the same ``out_dir`` overwrites the table.
    """
    features = build_feature_table(SalesInputs.read(spark, data_dir))
    provenance = {"inputs": fingerprint(spark, data_dir, *INPUT_TABLES)}
    return Workspace(spark, out_dir).write(
        FEATURE_TABLE, features, [MONTH_COLUMN], origin=provenance
    )


def load_or_build_features(data_dir: str, workspace: Workspace) -> DataFrame:
    """Load the feature table, building it first if it is missing or its inputs have changed."""
    return workspace.write_unless_current(
        FEATURE_TABLE,
        lambda: build_feature_table(SalesInputs.read(workspace.spark, data_dir)),
        [MONTH_COLUMN],
        inputs=fingerprint(workspace.spark, data_dir, *INPUT_TABLES),
    )


def build_feature_table(inputs: SalesInputs) -> DataFrame:
    """Build features from 1-3 month lags, with min-max scaling fitted on the training months."""
    month = col(MONTH_COLUMN)
    lags = {
        lag_name(measure, lag): series_value(measure, month - lag)
        for measure in MEASURES
        for lag in LAGS
    }
    rolling_stats = lag_statistics([lag_name(LABEL_COLUMN, lag) for lag in LAGS])
    unscaled_features = (
        _explode_by_month(checkpoint(_build_panel_series(inputs)))
        .withColumns(
            {
                **lags,
                LABEL_COLUMN: series_value(LABEL_COLUMN, month),
                "month": month % 12,
            }
        )
        .withColumns(
            {f"q{name}_item_cnt": value for name, value in rolling_stats.items()}
        )
        .select(*ID_COLUMNS, LABEL_COLUMN, *SCALED_FEATURES)
    )
    scaler = fit_min_max_scaler(
        unscaled_features.filter(month_split() == "train"), SCALED_FEATURES
    )
    return scaler.transform(unscaled_features)


def is_valid_sale() -> Column:
    """Return a predicate that excludes returns, outliers and rows with a null price or count."""
    price = col("item_price")
    units = col("item_cnt_day")
    return (price > 0) & (price < MAX_PRICE) & (units >= 0) & (units < MAX_DAILY_UNITS)


def resolve_shop_aliases(daily_sales: DataFrame) -> DataFrame:
    """Replace aliased shop IDs with their canonical IDs."""
    return daily_sales.withColumn("shop_id", replace_values("shop_id", SHOP_ALIASES))


def revenue() -> Column:
    """Return the revenue of a daily sales row: price times units sold."""
    return col("item_price") * col("item_cnt_day")


def monthly_aggregates() -> list[Column]:
    """Return the aggregate expressions for rolling up daily sales by month, shop and item."""
    return [
        F.sum("item_cnt_day").alias(LABEL_COLUMN),
        avg("item_cnt_day").alias("mean_item_cnt"),
        avg("item_price").alias("mean_item_price"),
        F.sum(revenue()).alias("revenue_month"),
    ]


def clip_units(units: Column | str) -> Column:
    """Clip monthly units to the forecast target range."""
    return clip(units, 0.0, MAX_MONTHLY_UNITS)


def month_split() -> Column:
    """Assign each row a split by month, leaving early months with incomplete lags unassigned."""
    return temporal_split(MONTH_COLUMN, FIRST_TRAINING_MONTH, VALIDATION_MONTH)


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the item's category, or null if the item is not in ``products`` or has no category."""
    return lookup_join(
        df, products.select("item_id", CATEGORY_COLUMN), "item_id", "left"
    )


def _filter_relevant_sales(inputs: SalesInputs) -> DataFrame:
    requested_shop_sales = semi_join(
        resolve_shop_aliases(inputs.daily), inputs.requests, "shop_id"
    )
    return semi_join(requested_shop_sales, inputs.requests, "item_id")


def _aggregate_monthly_sales(inputs: SalesInputs) -> DataFrame:
    return (
        _filter_relevant_sales(inputs)
        .groupBy(MONTH_COLUMN, *SHOP_ITEM_KEYS)
        .agg(*monthly_aggregates())
    )


def _build_panel_series(inputs: SalesInputs) -> DataFrame:
    """Build one row per shop-item pair in the grid, with each measure as a monthly time series.

    Group means include pairs without sales: each monthly total is divided by the group's size in
    the grid. The means are joined after repartitioning, so the grid shuffles only its ID columns.
    """
    requests, spark = inputs.requests, inputs.requests.sparkSession
    monthly_sales, (n_shops, n_items) = run_concurrently(
        spark,
        lambda: checkpoint(
            _aggregate_monthly_sales(inputs).withColumn(
                LABEL_COLUMN, clip_units(LABEL_COLUMN)
            )
        ),
        lambda: requests.agg(*map(count_distinct, SHOP_ITEM_KEYS)).first(),
    )

    shops, items = (requests.select(key).distinct() for key in SHOP_ITEM_KEYS)
    grid = cross_join_keys(items, shops, n_items, n_shops, _PAIRS_PER_TASK)
    shops = _with_monthly_means(
        shops, "shop_id", monthly_sales, F.sum(LABEL_COLUMN) / n_items, SHOP_MEAN
    )
    items = _with_monthly_means(
        items, "item_id", monthly_sales, F.sum(LABEL_COLUMN) / n_shops, ITEM_MEAN
    )
    shops, items = map_concurrently(
        spark, checkpoint, [shops, with_category(items, inputs.products)]
    )
    item_months = items.withColumn(
        MONTH_COLUMN, explode(sequence(lit(0), lit(VALIDATION_MONTH)))
    )
    category_mean = avg(series_value(ITEM_MEAN, col(MONTH_COLUMN)))
    items = _with_monthly_means(
        items, CATEGORY_COLUMN, item_months, category_mean, CATEGORY_MEAN
    )

    grid, monthly_sales, requests = (
        df.repartition(
            estimate_task_count(spark, n_shops * n_items, _PAIRS_PER_TASK),
            *SHOP_ITEM_KEYS,
        )
        for df in (grid, monthly_sales, requests.distinct())
    )
    series = to_series(
        monthly_sales, SHOP_ITEM_KEYS, MONTH_COLUMN, FORECAST_MONTH, SHOP_ITEM_MEASURES
    )
    for right_df in (requests.withColumn("requested", lit(True)), series):
        grid = grid.join(right_df.hint("merge"), list(SHOP_ITEM_KEYS), "left")
    # Count each series as one row per month in the size estimate to keep broadcasts small.
    grid = lookup_join(grid, items, "item_id", lookup_rows=n_items * FORECAST_MONTH)
    return lookup_join(grid, shops, "shop_id", lookup_rows=n_shops * FORECAST_MONTH)


def _with_monthly_means(
    df: DataFrame, key: str, source_df: DataFrame, mean_expr: Column, output_col: str
) -> DataFrame:
    """Aggregate ``source_df`` by key and month, and join the resulting time series to ``df``."""
    means = source_df.groupBy(key, MONTH_COLUMN).agg(mean_expr.alias(output_col))
    return lookup_join(
        df,
        to_series(means, [key], MONTH_COLUMN, FORECAST_MONTH, [output_col]),
        key,
        "left",
    )


def _explode_by_month(series: DataFrame) -> DataFrame:
    last_month = when(col("requested"), FORECAST_MONTH).otherwise(FORECAST_MONTH - 1)
    panel = series.withColumn(MONTH_COLUMN, explode(sequence(lit(0), last_month)))
    return panel.withColumn(CATEGORY_COLUMN, null_as_zero(CATEGORY_COLUMN))
