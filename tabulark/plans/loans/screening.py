"""Loan application screening with user-defined Python functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.operators.user_functions import (
    GroupMeasure,
    filter_groups,
    map_rows,
    map_values,
)
from tabulark.plans.loans.preparation import AMOUNT_COLUMNS, KEY_COLUMN, STATUS_COLUMN
from tabulark.sources.tables import read_table

SEGMENT_KEYS = ("property_area", "credit_history")

DECISION_TOTALS = {
    "approved": GroupMeasure(lambda rows: rows[STATUS_COLUMN] == "Y", F.sum),
    "refused": GroupMeasure(lambda rows: rows[STATUS_COLUMN] == "N", F.sum),
}


def fewest_dependants(answer: str) -> int | None:
    """Parse a dependants value such as ``2`` or ``3+`` to its lower bound, or None if invalid."""
    digits = answer.strip().removesuffix("+")
    return (
        int(digits)
        if digits.isascii() and digits.isdigit() and len(digits) < 3
        else None
    )


def instalment_share(application: SimpleNamespace) -> float | None:
    """Return the ratio of the monthly repayment, excluding interest, to the combined income."""
    total_income = (application.applicant_income or 0) + (
        application.coapplicant_income or 0
    )
    if (
        application.loan_amount is None
        or not application.loan_amount_term
        or total_income <= 0
    ):
        return None
    return application.loan_amount * 1000 / application.loan_amount_term / total_income


def is_mostly_approved(segment: SimpleNamespace) -> bool:
    """Return whether a segment has more approvals than refusals."""
    return segment.approved > segment.refused


def apply_user_functions(
    spark: SparkSession,
    data_dir: str,
    per_value: Callable[[str], int | None] = fewest_dependants,
    per_row: Callable[[SimpleNamespace], float | None] = instalment_share,
    group_measures: Mapping[str, GroupMeasure] = DECISION_TOTALS,
    keep_group: Callable[[SimpleNamespace], bool] = is_mostly_approved,
) -> DataFrame:
    """Filter applications by segment and derive columns with user-defined functions.

    ``per_value`` is applied to each ``dependents`` value and ``per_row`` to each row's amount
    columns. A segment (property area and credit history) is kept if ``keep_group`` returns true
    for its ``group_measures``; by default, if it has more approvals than refusals.
    """
    applications_df = read_table(spark, data_dir, "loan_applications")
    return filter_groups(
        applications_df, SEGMENT_KEYS, group_measures, keep_group
    ).select(
        KEY_COLUMN,
        *SEGMENT_KEYS,
        map_values("dependents", per_value, "int").alias("n_dependents"),
        map_rows(AMOUNT_COLUMNS, per_row, "double").alias("instalment_share"),
    )
