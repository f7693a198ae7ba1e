"""Univariate and bivariate profiling of raw loan applications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulark.functions.binning import EqualWidthBins
from tabulark.functions.coding import encode, first_matching_case
from tabulark.functions.columns import quote_identifier
from tabulark.functions.numeric import percent
from tabulark.functions.parsing import parse_as
from tabulark.operators.association import class_counts, correlation_matrix
from tabulark.operators.cleaning import find_zscore_outliers
from tabulark.operators.distributions import (
    column_box_stats,
    histogram,
    kernel_density,
    pair_density,
    value_ranges,
)
from tabulark.operators.profiling import (
    describe_categorical,
    describe_numeric,
    infer_column_types,
    missing_report,
    value_frequencies,
)
from tabulark.plans.loans.preparation import (
    AMOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    FEATURES,
    KEY_COLUMN,
    STATUS_COLUMN,
    fit_preprocessing_pipeline,
)
from tabulark.runtime import cached, literal_table
from tabulark.sources.delimited import (
    CSV_FILE_PATTERN,
    parse_csv_fields,
    read_csv_header,
    split_csv_records,
)
from tabulark.sources.landing import landing_files
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

NUMERIC_COLUMNS = (*AMOUNT_COLUMNS, "credit_history")
DISCRETE_COLUMNS = (
    *CATEGORICAL_COLUMNS,
    "dependents",
    "loan_amount_term",
    "credit_history",
)
INCOME_BINS = 5

_PROFILE_SCHEMA = """
    column_name string, position int, kind string, n_rows bigint, n_null bigint, null_pct double,
    missing_rank int"""


def loan_csv_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the inferred type and null count of each column in the loan landing files.

    Infers types from all records and writes the records as a table with those types.
    """
    files_df = landing_files(spark, data_dir, "csv/loans", CSV_FILE_PATTERN)
    column_names = read_csv_header(files_df)
    empty_df = literal_table(spark, [], _PROFILE_SCHEMA)
    if not column_names:
        return empty_df
    field_paths = [f"fields.{quote_identifier(name)}" for name in column_names]
    with cached(
        parse_csv_fields(split_csv_records(files_df), column_names).select(*field_paths)
    ) as records_df:
        column_types = infer_column_types(records_df)
        typed_columns = [
            parse_as(name, column_type.data_type).alias(name)
            for name, column_type in column_types.items()
        ]
        saved_df = Workspace(spark, out_dir).write(
            "delivered_loans", records_df.select(*typed_columns)
        )
    type_name = encode(
        "column_name",
        {name: column_type.name for name, column_type in column_types.items()},
    )
    return (
        missing_report(saved_df).withColumn("kind", type_name).select(*empty_df.columns)
    )


def loan_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, spread, exact quartiles, skewness and kurtosis per numeric column."""
    return describe_numeric(_read_applications(spark, data_dir))


def loan_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each string column."""
    return describe_categorical(_read_applications(spark, data_dir))


def loan_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and percentages for each discrete column, including nulls."""
    return value_frequencies(
        _read_applications(spark, data_dir), [*DISCRETE_COLUMNS, STATUS_COLUMN]
    )


def loan_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values with an absolute z-score of at least 3."""
    return find_zscore_outliers(
        _read_applications(spark, data_dir), KEY_COLUMN, NUMERIC_COLUMNS
    )


def loan_income_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by outcome in five equal-width bins of applicant income."""
    applications_df = _read_applications(spark, data_dir)
    income_range = value_ranges(applications_df, ["applicant_income"]).get(
        "applicant_income"
    )
    bins = (
        EqualWidthBins(*income_range, INCOME_BINS, closed="right")
        if income_range
        else None
    )
    return histogram(applications_df, "applicant_income", bins, _outcome_conditions())


def loan_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate for each numeric column."""
    return kernel_density(_read_applications(spark, data_dir), NUMERIC_COLUMNS)


def loan_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 joint histogram for each pair of numeric columns, grouped by outcome."""
    applications_df = _read_applications(spark, data_dir).withColumn(
        "outcome", _outcome()
    )
    return pair_density(applications_df, NUMERIC_COLUMNS, by=["outcome"])


def loan_outcome_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each discrete feature against the outcome (approved, refused or undecided)."""
    counts_df = class_counts(
        _read_applications(spark, data_dir), DISCRETE_COLUMNS, _outcome_conditions()
    )
    n_decided = col("n_approved") + col("n_refused")
    return counts_df.withColumn("approved_pct", percent("n_approved", n_decided))


def loan_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for incomes, loan amount and loan term, grouped by outcome."""
    applications_df = _read_applications(spark, data_dir).withColumn(
        "outcome", _outcome()
    )
    return column_box_stats(applications_df, AMOUNT_COLUMNS, by=["outcome"])


def loan_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the preprocessed features and the loan status."""
    applications_df = _read_applications(spark, data_dir)
    preprocessed_df = fit_preprocessing_pipeline(applications_df).transform(
        applications_df
    )
    return correlation_matrix(preprocessed_df, [*FEATURES, STATUS_COLUMN])


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def _outcome() -> Column:
    conditions = {
        "approved": col(STATUS_COLUMN) == "Y",
        "refused": col(STATUS_COLUMN) == "N",
    }
    return first_matching_case(conditions, "undecided")


def _outcome_conditions() -> dict[str, Column]:
    return {
        f"n_{name}": _outcome() == name for name in ("approved", "refused", "undecided")
    }
