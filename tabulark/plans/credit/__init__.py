"""Credit risk jobs: borrower data cleaning, feature selection and risk classification."""

from tabulark.plans.credit.cleaning import (
    credit_encode,
    credit_impute,
    credit_outlier_trim,
)
from tabulark.plans.credit.models import credit_chi2_selection, credit_risk_model
from tabulark.plans.credit.reports import (
    credit_box_stats,
    credit_class_crosstabs,
    credit_classification_report,
    credit_correlation_matrix,
    credit_score_curves,
)

__all__ = [
    "credit_box_stats",
    "credit_chi2_selection",
    "credit_class_crosstabs",
    "credit_classification_report",
    "credit_correlation_matrix",
    "credit_encode",
    "credit_impute",
    "credit_outlier_trim",
    "credit_risk_model",
    "credit_score_curves",
]
