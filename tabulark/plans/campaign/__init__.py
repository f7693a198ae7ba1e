"""Bank deposit campaign jobs: data cleaning, segmentation and conversion prediction."""

from tabulark.plans.campaign.cleaning import (
    campaign_model_table,
    campaign_quarantine,
    campaign_range_rules,
)
from tabulark.plans.campaign.ingest import campaign_workbook_ingest
from tabulark.plans.campaign.models import (
    campaign_cross_validation,
    campaign_deposit_model,
)
from tabulark.plans.campaign.profile import (
    campaign_column_profile,
    campaign_correlation_matrix,
    campaign_take_up_by_value,
    campaign_unusable_amounts,
    campaign_value_counts,
)
from tabulark.plans.campaign.reports import (
    campaign_age_bands,
    campaign_channel_crosstab,
    campaign_chi2_pairs,
    campaign_insights,
    campaign_loan_profiles,
)

__all__ = [
    "campaign_age_bands",
    "campaign_channel_crosstab",
    "campaign_chi2_pairs",
    "campaign_column_profile",
    "campaign_correlation_matrix",
    "campaign_cross_validation",
    "campaign_deposit_model",
    "campaign_insights",
    "campaign_loan_profiles",
    "campaign_model_table",
    "campaign_quarantine",
    "campaign_range_rules",
    "campaign_take_up_by_value",
    "campaign_unusable_amounts",
    "campaign_value_counts",
    "campaign_workbook_ingest",
]
