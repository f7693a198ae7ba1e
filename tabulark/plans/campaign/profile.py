"""Profile the campaign data to inform its cleaning rules and range thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabulark.functions.coding import first_matching_case, indicator
from tabulark.functions.numeric import percent
from tabulark.operators.association import class_counts, correlation_matrix
from tabulark.operators.profiling import missing_report, value_counts
from tabulark.operators.reshape import melt
from tabulark.plans.campaign.cleaning import (
    AMOUNT_COLUMNS,
    YES_NO_COLUMNS,
    CATEGORICAL_COLUMNS,
    KEY_COLUMN,
    NUMERIC_COLUMNS,
    get_valid_rows,
    get_in_range_rows,
    parse_amount,
    read_with_status,
)
from tabulark.sources.tables import read_table


def campaign_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type and null rate, ranking the highest null rate first."""
    return missing_report(read_table(spark, data_dir, "campaign_customers"))


def campaign_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical value, including null, to reveal misspellings and invalid symbols."""
    customers_df = read_table(spark, data_dir, "campaign_customers")
    return value_counts(
        customers_df, [*CATEGORICAL_COLUMNS, *YES_NO_COLUMNS, "term_deposit"]
    )


def campaign_unusable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, non-numeric or zero incomes and balances for follow-up."""
    melted_df = melt(
        read_table(spark, data_dir, "campaign_customers"),
        AMOUNT_COLUMNS,
        "string",
        keep=[KEY_COLUMN],
    )
    amount = parse_amount("value")
    reasons = {
        "missing": col("value").isNull(),
        "text": amount.isNull(),
        "zero": amount == 0,
    }
    return melted_df.withColumn("reason", first_matching_case(reasons)).dropna(
        subset="reason"
    )


def campaign_take_up_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean customers and deposits for each value of the integer columns.

    Rare values with no deposits indicate where to set the range thresholds.
    """
    count_conditions = {
        "n_customers": lit(True),
        "n_deposits": col("term_deposit") == "yes",
    }
    integer_columns = [name for name in NUMERIC_COLUMNS if name not in AMOUNT_COLUMNS]
    counts_df = class_counts(
        get_valid_rows(read_with_status(spark, data_dir)),
        integer_columns,
        count_conditions,
    )
    return counts_df.select(
        "feature",
        col("level").cast("int").alias("value"),
        *count_conditions,
        percent("n_deposits", "n_customers").alias("deposit_pct"),
    )


def campaign_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among in-range customers' numeric columns and deposit label."""
    in_range_df = get_in_range_rows(read_with_status(spark, data_dir))
    encoded_df = in_range_df.withColumn("term_deposit", indicator("term_deposit"))
    return correlation_matrix(encoded_df, [*NUMERIC_COLUMNS, "term_deposit"])
