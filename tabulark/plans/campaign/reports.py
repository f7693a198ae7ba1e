"""Deposit conversion reports by segment, channel and age, and categorical association tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    when,
)

from tabulark.functions.binning import band, bin_labels
from tabulark.functions.coding import replace_values
from tabulark.functions.numeric import null_as_zero, percent
from tabulark.operators.association import crosstab, run_chi_square_tests
from tabulark.operators.distributions import box_stats
from tabulark.operators.joins import with_group_aggregates
from tabulark.operators.profiling import missing_report
from tabulark.operators.reshape import pivot
from tabulark.operators.segments import SegmentDefinition, segment_report
from tabulark.plans.campaign.cleaning import (
    SPELLING_FIXES,
    get_valid_rows,
    get_in_range_rows,
    read_with_status,
    get_rejected_rows,
    with_status,
)
from tabulark.runtime import checkpoint, literal_table
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

AGE_BIN_EDGES = (*range(10, 101, 10), math.inf)
TESTED_COLUMNS = (
    "job",
    "marital",
    "education",
    "gender",
    "insurance",
    "housing",
    "loan",
    "contact",
    "poutcome",
    "term_deposit",
)


def campaign_insights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report deposit conversion by income, loan and insurance, contact channel and age.

    Writes the report, per-column null counts, and the quarantined rows with their rejection reason.
    """
    raw_df = read_table(spark, data_dir, "campaign_customers")
    customers_df = with_status(raw_df)
    outputs = Workspace(spark, out_dir).write_all(
        campaign_insights=conversion_by_segment(customers_df),
        campaign_nulls=missing_report(raw_df),
        campaign_quarantine=get_rejected_rows(customers_df),
    )
    return outputs["campaign_insights"]


def campaign_loan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, deposits, income and balance by loan segment and occupation."""
    loan_definition = _segment_definitions()["loan"]
    job_stats_df = (
        read_with_status(spark, data_dir)
        .filter(loan_definition.base)
        .withColumn("segment", explode(array_compact(array(*loan_definition.segments))))
        .groupBy("segment", replace_values("job", SPELLING_FIXES["job"]).alias("job"))
        .agg(
            count("*").alias("n_customers"),
            count_if(col("term_deposit") == "yes").alias("n_deposits"),
            avg("income_value").alias("mean_income"),
            avg("balance_value").alias("mean_balance"),
        )
    )
    with_totals_df = with_group_aggregates(
        job_stats_df, ["segment"], {"size": F.sum("n_customers")}
    )
    return with_totals_df.withColumn(
        "segment_pct", percent("n_customers", "size")
    ).drop("size")


def campaign_channel_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate contact channel by deposit outcome, with counts and row/column percentages."""
    return crosstab(
        read_table(spark, data_dir, "campaign_customers"), "contact", "term_deposit"
    )


def campaign_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report home loan counts and income box plot statistics for each ten-year age band."""
    valid_df = get_valid_rows(read_with_status(spark, data_dir))
    binned_df = valid_df.select(
        band("age", AGE_BIN_EDGES).alias("band"), "annual_income", "housing"
    ).dropna()
    stats_df = box_stats(
        checkpoint(binned_df),
        "annual_income",
        ["band"],
        count("*").alias("n_customers"),
        count_if(col("housing") == "yes").alias("n_home_loans"),
        avg("annual_income").alias("mean_income"),
    )
    bands_df = literal_table(
        spark, [(label,) for label in bin_labels(AGE_BIN_EDGES)], "band string"
    )
    total_home_loans = F.sum("n_home_loans").over(Window.partitionBy())
    return bands_df.join(stats_df, "band", "left").select(
        "band",
        null_as_zero("n_customers").alias("n_customers"),
        null_as_zero("n_home_loans").alias("n_home_loans"),
        percent(null_as_zero("n_home_loans"), total_home_loans).alias("home_loan_pct"),
        "mean_income",
        "q1",
        "median",
        "q3",
        "low_whisker",
        "high_whisker",
        null_as_zero("n_outliers").alias("n_outliers"),
    )


def campaign_chi2_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a chi-square test on every pair of categorical columns and write the p-value matrix."""
    results_df = run_chi_square_tests(
        get_in_range_rows(read_with_status(spark, data_dir)), TESTED_COLUMNS
    )
    p_values_df = pivot(results_df, ["var1"], "var2", first("p_value"), TESTED_COLUMNS)
    Workspace(spark, out_dir).write("campaign_p_values", p_values_df)
    return results_df


def conversion_by_segment(customers_df: DataFrame) -> DataFrame:
    """Compute each segment's size, deposits and mean income from :func:`with_status` output."""
    report_df = segment_report(
        customers_df,
        _segment_definitions(),
        count_if(col("term_deposit") == "yes").alias("n_deposits"),
        avg("income_value").alias("mean_income"),
    )
    return report_df.select(
        "topic",
        "segment",
        col("n").alias("n_customers"),
        "n_deposits",
        "share_pct",
        percent("n_deposits", "n").alias("deposit_pct"),
        "mean_income",
    )


def _segment_definitions() -> dict[str, SegmentDefinition]:
    has_valid_amounts = col("status").isin("clean", "not_alphabetic")
    debt_free = (col("housing") == "no") & (col("loan") == "no")
    loan_segments = [
        when(debt_free, "no_loan").otherwise("with_loan"),
        when(~debt_free & (col("insurance") == "yes"), "with_loan_insured"),
    ]
    return {
        "income": SegmentDefinition(
            lit(True), [when(null_as_zero("income_value") == 0, "no_income")]
        ),
        "loan": SegmentDefinition(has_valid_amounts, loan_segments),
        "channel": SegmentDefinition(has_valid_amounts, [col("contact")]),
        "age": SegmentDefinition(
            col("status") == "clean", [band("age", AGE_BIN_EDGES)]
        ),
    }
