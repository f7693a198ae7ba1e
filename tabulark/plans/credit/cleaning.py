"""Imputation, outlier removal and categorical encoding for credit customers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tabulark.functions.columns import any_null
from tabulark.operators.cleaning import (
    nullify_outliers,
    column_means,
    column_modes,
    encode_categories,
    fill_nulls,
    first_outlier_column,
    compute_iqr_bounds,
    compute_sequential_iqr_bounds,
    find_unknown_categories,
)
from tabulark.operators.profiling import missing_report
from tabulark.operators.reshape import with_columns_evaluated_once
from tabulark.plans.credit.codes import CATEGORY_CODES
from tabulark.runtime import run_concurrently, cached
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

KEY_COLUMN = "customer_id"
CLASS_COLUMN = "credit_class"
REQUIRED_COLUMNS = (
    "duration",
    "credit_amount",
    "savings_status",
    "employment",
    "property_magnitude",
)
OUTLIER_TRIM_ORDER = (
    "credit_amount",
    "installment_commitment",
    "residence_since",
    "age",
    "num_dependents",
    "spend_debit_card",
    "bureau_score",
)
NUMERIC_COLUMNS = ("duration", *OUTLIER_TRIM_ORDER)


def credit_impute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute ``num_dependents`` and ``housing`` for customers that have all required fields.

    Writes per-column null counts before and after imputation.
    """
    raw_df = read_table(spark, data_dir, "credit_customers")
    imputed_df = impute(raw_df)
    Workspace(spark, out_dir).write_all(
        credit_nulls_before=missing_report(raw_df),
        credit_nulls_after=missing_report(imputed_df.select(*raw_df.columns)),
    )
    return imputed_df.select(
        KEY_COLUMN, "num_dependents", "housing", "dependents_filled", "housing_filled"
    )


def credit_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each imputed customer's outcome: the first outlier column, ``missing`` or ``kept``."""
    flagged_df = flag_outliers(impute(read_table(spark, data_dir, "credit_customers")))
    return flagged_df.select(KEY_COLUMN, "duration", "outcome")


def credit_encode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: Mapping[str, Mapping[str, int]] = CATEGORY_CODES,
) -> DataFrame:
    """Encode the categorical columns of valid customers and quarantine unknown categories."""
    valid_df = get_valid_rows(
        flag_outliers(impute(read_table(spark, data_dir, "credit_customers")))
    )
    Workspace(spark, out_dir).write(
        "credit_quarantine", find_unknown_categories(valid_df, KEY_COLUMN, codes)
    )
    return encode_categories(valid_df, codes).select(KEY_COLUMN, *codes)


def impute(customers_df: DataFrame) -> DataFrame:
    """Drop rows missing a required field; impute ``num_dependents`` (mean) and ``housing`` (mode)."""
    df = customers_df.dropna(subset=list(REQUIRED_COLUMNS))
    df = df.withColumn("num_dependents", col("num_dependents").cast("double"))
    means, modes = run_concurrently(
        df.sparkSession,
        lambda: column_means(df, ["num_dependents"]),
        lambda: column_modes(df, ["housing"]),
    )
    fill_values = means | modes
    imputed_flags = {
        flag: col(name).isNull() & lit(fill_values[name] is not None)
        for flag, name in (
            ("dependents_filled", "num_dependents"),
            ("housing_filled", "housing"),
        )
    }
    return fill_nulls(df.withColumns(imputed_flags), fill_values)


def flag_outliers(imputed_df: DataFrame) -> DataFrame:
    """Set ``duration`` outliers to null and add an ``outcome`` column.

    ``outcome`` is the name of the first outlier column, ``missing`` or ``kept``. IQR bounds are
    computed sequentially: each column uses only the rows within the preceding columns' bounds.
    """
    with cached(imputed_df.select(*NUMERIC_COLUMNS)) as numeric_df:
        duration_bounds, trim_bounds = run_concurrently(
            numeric_df.sparkSession,
            lambda: compute_iqr_bounds(numeric_df, ["duration"]),
            lambda: compute_sequential_iqr_bounds(numeric_df, OUTLIER_TRIM_ORDER),
        )
    nullified_df = nullify_outliers(imputed_df, duration_bounds)
    completeness = when(any_null(imputed_df.columns), "missing").otherwise("kept")
    outcome = coalesce(first_outlier_column(trim_bounds), completeness)
    return with_columns_evaluated_once(nullified_df, {"outcome": outcome})


def get_valid_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the rows with no nulls or outliers."""
    return flagged_df.filter(col("outcome") == "kept")
