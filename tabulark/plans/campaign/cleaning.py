"""Clean, validate and encode the raw campaign customer data."""

from __future__ import annotations

from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    nullifzero,
    size,
    trim,
)

from tabulark.functions.coding import (
    first_matching_case,
    indicator,
    one_hot,
    replace_values,
)
from tabulark.functions.columns import any_null, literal_array
from tabulark.functions.parsing import is_alphabetic, parse_number
from tabulark.functions.vectors import sparse_vector
from tabulark.ml.preparation import feature_array
from tabulark.operators.cleaning import apply_validation_rules
from tabulark.operators.profiling import build_category_index, apply_category_index
from tabulark.operators.reshape import melt, with_columns_evaluated_once
from tabulark.runtime import checkpoint
from tabulark.sources.tables import read_table
from tabulark.sources.workspace import Workspace

KEY_COLUMN = "customer_number"
NUMERIC_COLUMNS = (
    "age",
    "annual_income",
    "balance",
    "duration",
    "campaign",
    "last_contact_day",
    "previous",
    "count_txn",
)
AMOUNT_COLUMNS = ("annual_income", "balance")
YES_NO_COLUMNS = ("insurance", "housing", "loan")
CATEGORICAL_COLUMNS = ("job", "marital", "education", "contact", "gender", "poutcome")
FLAGS_PER_TABLE = 1_000

# Known misspellings in each column, mapped to the correct value.
SPELLING_FIXES = {
    "job": {"blue collar": "blue-collar"},
    "education": {"ter tiary": "tertiary"},
}

# Parsed numeric columns, mapped to their source string columns.
_PARSED_AMOUNT_COLUMNS = {"income_value": "annual_income", "balance_value": "balance"}


def campaign_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each customer's validation ``status``.

    Rows with missing, non-numeric or non-alphabetic values are rejected. Writes the clean rows
    with parsed amounts, and the rejected rows with their original values.
    """
    customers_df = read_with_status(spark, data_dir)
    Workspace(spark, out_dir).write_all(
        campaign_clean=get_valid_rows(customers_df),
        campaign_quarantine=get_rejected_rows(customers_df),
    )
    return customers_df.select(KEY_COLUMN, "status", *_PARSED_AMOUNT_COLUMNS)


def campaign_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean customer's first failed range rule and corrected categories."""
    validated_df = validate_ranges(get_valid_rows(read_with_status(spark, data_dir)))
    return validated_df.select(KEY_COLUMN, "outcome", "n_broken", *SPELLING_FIXES)


def campaign_model_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the numeric features and active one-hot flag names of in-range customers.

    Writes a wide table with one 0/1 column per flag. Flags beyond the first thousand overflow into
    ``campaign_model_table_2`` and so on, since a Parquet file with too many columns is unusable.
    """
    workspace = Workspace(spark, out_dir)
    in_range_df = checkpoint(get_in_range_rows(read_with_status(spark, data_dir)))
    reference_levels = (
        in_range_df.agg(*[F.min(name).alias(name) for name in CATEGORICAL_COLUMNS])
        .first()
        .asDict()
    )
    active_levels = {
        name: nullif(col(name), lit(level)) for name, level in reference_levels.items()
    }
    levels_df = (
        melt(in_range_df.withColumns(active_levels), CATEGORICAL_COLUMNS, "string")
        .dropna()
        .distinct()
    )
    column_order = array_position(
        literal_array(CATEGORICAL_COLUMNS, "string"), col("column_name")
    )

    batches = batched(
        levels_df.orderBy(column_order, "value").toLocalIterator(), FLAGS_PER_TABLE
    )
    base_columns = [KEY_COLUMN, *NUMERIC_COLUMNS, *_yes_no_flags()]
    workspace.write(
        "campaign_model_table",
        in_range_df.select(*base_columns, *one_hot(next(batches, ()))),
    )
    for table_number, batch in enumerate(batches, start=2):
        workspace.write(
            f"campaign_model_table_{table_number}",
            in_range_df.select(KEY_COLUMN, *one_hot(batch)),
        )
    flag_names = [
        concat(lit(f"{name}_"), value) for name, value in active_levels.items()
    ]
    return in_range_df.select(*base_columns, concat_ws("|", *flag_names).alias("flags"))


def read_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaign customers, validate the schema and apply :func:`with_status`."""
    return with_status(read_table(spark, data_dir, "campaign_customers"))


def parse_amount(column_name: str) -> Column:
    """Trim an income or balance string and parse it as a number; return null if invalid."""
    return parse_number(trim(column_name))


def with_status(customers_df: DataFrame) -> DataFrame:
    """Add ``income_value``, ``balance_value`` and ``status`` (the first failed check, or clean)."""
    parsed_amounts = {
        target: parse_amount(source)
        for target, source in _PARSED_AMOUNT_COLUMNS.items()
    }
    failure_conditions = {
        "missing": any_null(customers_df.columns),
        "not_numeric": any_null(parsed_amounts),
        "not_alphabetic": ~(is_alphabetic("contact") & is_alphabetic("poutcome")),
    }
    parsed_df = with_columns_evaluated_once(customers_df, parsed_amounts)
    return with_columns_evaluated_once(
        parsed_df, {"status": first_matching_case(failure_conditions, "clean")}
    )


def get_valid_rows(customers_df: DataFrame) -> DataFrame:
    """Return the rows whose status is clean, with numeric income and balance."""
    typed_df = customers_df.withColumns(
        {source: col(parsed) for parsed, source in _PARSED_AMOUNT_COLUMNS.items()}
    )
    return typed_df.filter(col("status") == "clean").drop(
        "status", *_PARSED_AMOUNT_COLUMNS
    )


def get_rejected_rows(customers_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values and status."""
    return customers_df.filter(col("status") != "clean").drop(*_PARSED_AMOUNT_COLUMNS)


def range_rules() -> dict[str, Column]:
    """Return the fixed range checks that exclude outliers and errors, in evaluation order."""
    return {
        "annual_income": col("annual_income") < 8_000_000,
        "campaign": col("campaign") <= 30,
        "last_contact_day": (col("last_contact_day") > 0)
        & (col("last_contact_day") <= 400),
        "previous": col("previous") <= 30,
        "count_txn": col("count_txn") > 0,
        "duration": col("duration") > 0,
    }


def validate_ranges(valid_df: DataFrame) -> DataFrame:
    """Add each clean row's ``outcome`` from :func:`range_rules` and fix known misspellings."""
    corrected_cols = {
        name: replace_values(name, fixes) for name, fixes in SPELLING_FIXES.items()
    }
    return apply_validation_rules(valid_df, range_rules()).withColumns(corrected_cols)


def get_in_range_rows(customers_df: DataFrame) -> DataFrame:
    """Return the clean, spelling-corrected rows that pass every range rule."""
    validated_df = validate_ranges(get_valid_rows(customers_df))
    return validated_df.filter(col("outcome") == "kept").drop("outcome", "n_broken")


def encode_customers(in_range_df: DataFrame) -> DataFrame:
    """Return the key, ``label`` and a sparse vector of numeric, yes/no and one-hot ``features``.

    The first level of each categorical column is dropped to avoid collinearity.
    """
    index_df = build_category_index(in_range_df, CATEGORICAL_COLUMNS)
    cardinalities = dict(index_df.groupBy("column_name").count().collect())
    encoded_df = apply_category_index(
        in_range_df, CATEGORICAL_COLUMNS, index_df, sum(cardinalities.values())
    ).select("*", *_yes_no_flags())
    dense_columns = [*NUMERIC_COLUMNS, *[f"{name}_new" for name in YES_NO_COLUMNS]]
    *offsets, num_features = accumulate(
        (cardinalities.get(name, 1) - 1 for name in CATEGORICAL_COLUMNS),
        initial=len(dense_columns),
    )
    one_hot_indices = [
        nullifzero(name) + offset - 1
        for name, offset in zip(CATEGORICAL_COLUMNS, offsets)
    ]
    active_indices = array_compact(array(*one_hot_indices))
    indices = concat(literal_array(range(len(dense_columns)), "int"), active_indices)
    values = concat(
        feature_array(dense_columns), array_repeat(lit(1.0), size(active_indices))
    )
    return encoded_df.select(
        KEY_COLUMN,
        "label",
        sparse_vector(num_features, indices, values).alias("features"),
    )


def _yes_no_flags() -> list[Column]:
    flags = [indicator(name).alias(f"{name}_new") for name in YES_NO_COLUMNS]
    return [*flags, indicator("term_deposit").alias("label")]
