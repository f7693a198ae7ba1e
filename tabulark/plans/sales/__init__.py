"""Sales forecasting: predict next month's units per shop and item from daily sales."""

from tabulark.plans.sales.features import (
    sales_clean_daily,
    sales_dense_panel,
    sales_feature_table,
    sales_monthly_rollup,
)
from tabulark.plans.sales.ingest import sales_csv_ingest, stream_sales_monthly
from tabulark.plans.sales.reports import (
    sales_date_order,
    sales_error_by_key,
    sales_percentiles_approx,
    sales_sparse_lags,
    sales_tail_percentiles,
    sales_unit_totals,
)

__all__ = [
    "sales_clean_daily",
    "sales_csv_ingest",
    "sales_date_order",
    "sales_dense_panel",
    "sales_error_by_key",
    "sales_feature_table",
    "sales_monthly_rollup",
    "sales_percentiles_approx",
    "sales_sparse_lags",
    "sales_tail_percentiles",
    "sales_unit_totals",
    "stream_sales_monthly",
]
