"""Shipping audit: reconcile courier invoices against the seller's orders, zones and rates."""

from tabulark.plans.shipping.audit import (
    shipping_audit_summary,
    shipping_line_audit,
    shipping_order_audit,
)
from tabulark.plans.shipping.orders import (
    order_line_key_check,
    order_line_repeats,
    shipping_line_weights,
    shipping_route_zones,
    shipping_unmatched_orders,
    shipping_zone_mismatch,
)

__all__ = [
    "order_line_key_check",
    "order_line_repeats",
    "shipping_audit_summary",
    "shipping_line_audit",
    "shipping_line_weights",
    "shipping_order_audit",
    "shipping_route_zones",
    "shipping_unmatched_orders",
    "shipping_zone_mismatch",
]
