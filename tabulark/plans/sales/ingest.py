"""Daily sales ingestion: batch CSV loading and a streaming monthly rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tabulark.plans.deliveries import ingest_csv
from tabulark.plans.sales.features import (
    MONTH_COLUMN,
    SHOP_ITEM_KEYS,
    is_valid_sale,
    resolve_shop_aliases,
    monthly_aggregates,
)
from tabulark.sources.workspace import Workspace
from tabulark.streaming.sinks import KeyedTable
from tabulark.streaming.sources import read_table_stream

SALES_RECORD_SCHEMA = """
    sale_day date, date_block_num int, shop_id bigint, item_id bigint, item_price double,
    item_cnt_day double"""


def sales_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest sales CSV files, writing valid records and quarantining invalid ones."""
    required_cols = ("sale_day", MONTH_COLUMN, *SHOP_ITEM_KEYS)
    return ingest_csv(
        data_dir, Workspace(spark, out_dir), "sales", SALES_RECORD_SCHEMA, required_cols
    )


def stream_sales_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the monthly rollup from the daily sales stream and return it.

    No watermark is set because late rows must always be included. Rerunning with the same
    ``out_dir`` resumes after the last committed batch.
    """
    workspace = Workspace(spark, out_dir)
    daily_sales = read_table_stream(data_dir, "daily_sales", workspace)
    return KeyedTable(
        workspace, "monthly_sales", [MONTH_COLUMN, *SHOP_ITEM_KEYS]
    ).follow(roll_up_monthly_sales(daily_sales))


def roll_up_monthly_sales(daily_sales: DataFrame) -> DataFrame:
    """Aggregate valid sales by month, shop and item from a batch or streaming DataFrame."""
    valid_sales = resolve_shop_aliases(daily_sales.filter(is_valid_sale()))
    return valid_sales.groupBy(MONTH_COLUMN, *SHOP_ITEM_KEYS).agg(
        count("*").alias("n_rows"), *monthly_aggregates()
    )
