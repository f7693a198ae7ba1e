"""Ingest the campaign workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabulark.operators.cleaning import split_valid_invalid
from tabulark.operators.duplicates import find_duplicate_rows
from tabulark.operators.joins import many_to_many_join
from tabulark.plans.campaign.cleaning import KEY_COLUMN
from tabulark.runtime import checkpoint
from tabulark.sources.landing import landing_files
from tabulark.sources.workbooks import WORKBOOK_NAME, cell, read_sheets
from tabulark.sources.workspace import Workspace

KEY_HEADER = "Customer_number"

# The two sheets of a campaign workbook, mapped to the non-key headers to read.
SHEET_COLUMNS = {
    "Customer Demographics": (
        "age",
        "job",
        "marital",
        "education",
        "Annual Income",
        "Gender",
    ),
    "Transaction Data": (
        "Insurance",
        "balance",
        "housing",
        "loan",
        "contact",
        "duration",
        "campaign",
        "last_contact_day",
        "previous",
        "poutcome",
        "Count_Txn",
        "Term Deposit",
    ),
}


def campaign_workbook_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the two sheets of each workbook on the customer key and write the result.

    Non-key cells are kept as strings. Unreadable and incomplete workbooks are quarantined, and
    duplicate rows are reported.
    """
    files = landing_files(spark, data_dir, "workbooks/campaign", WORKBOOK_NAME)
    required_headers = {
        sheet: (KEY_HEADER, *headers) for sheet, headers in SHEET_COLUMNS.items()
    }
    valid_df, rejected_df = split_valid_invalid(
        checkpoint(read_sheets(files, required_headers, [KEY_HEADER]))
    )
    demographics_df, transactions_df = (
        _extract_sheet(valid_df, sheet) for sheet in SHEET_COLUMNS
    )

    workspace = Workspace(spark, out_dir)
    joined_df = many_to_many_join(
        demographics_df, transactions_df.drop("row_no"), ["file_path", KEY_COLUMN]
    )
    joined_df = workspace.write("delivered_campaign", joined_df.drop("row_no"))
    workspace.write_all(
        delivered_campaign_quarantine=rejected_df.select("file_path", "problem"),
        delivered_campaign_repeats=find_duplicate_rows(joined_df),
    )
    return joined_df


def _extract_sheet(df: DataFrame, sheet: str) -> DataFrame:
    column_names = [header.lower().replace(" ", "_") for header in SHEET_COLUMNS[sheet]]
    return df.filter(col("sheet") == sheet).select(
        "file_path",
        "row_no",
        cell(0, "bigint").alias(KEY_COLUMN),
        *[
            cell(position).alias(name)
            for position, name in enumerate(column_names, start=1)
        ],
    )
