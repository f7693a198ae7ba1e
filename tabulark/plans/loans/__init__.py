"""Loan approval: application profiling, model comparison, tuning and scoring."""

from tabulark.plans.loans.approval import loan_approval_model, loan_batch_scoring
from tabulark.plans.loans.preparation import loan_preprocess, loan_split_scale
from tabulark.plans.loans.profile import (
    loan_box_stats,
    loan_correlation_matrix,
    loan_csv_profile,
    loan_density,
    loan_describe_categorical,
    loan_describe_numeric,
    loan_income_bins,
    loan_outcome_crosstabs,
    loan_pair_density,
    loan_value_shares,
    loan_zscore_outliers,
)
from tabulark.plans.loans.screening import apply_user_functions

__all__ = [
    "apply_user_functions",
    "loan_approval_model",
    "loan_batch_scoring",
    "loan_box_stats",
    "loan_correlation_matrix",
    "loan_csv_profile",
    "loan_density",
    "loan_describe_categorical",
    "loan_describe_numeric",
    "loan_income_bins",
    "loan_outcome_crosstabs",
    "loan_pair_density",
    "loan_preprocess",
    "loan_split_scale",
    "loan_value_shares",
    "loan_zscore_outliers",
]
