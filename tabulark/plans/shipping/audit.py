"""Reconcile courier invoices with the charges expected from the seller's weights, zones and rates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tabulark.functions.coding import first_matching_case
from tabulark.functions.numeric import (
    MONEY_TYPE,
    null_as_zero,
    round_to_cents,
    to_grams,
)
from tabulark.operators.duplicates import duplicate_report
from tabulark.operators.joins import lookup_join, many_to_many_join
from tabulark.plans.shipping.orders import with_line_weights, with_zones
from tabulark.plans.shipping.rates import (
    billable_grams,
    validate_rate_card,
    expected_charge,
    get_standard_rate_card,
    with_rates,
)
from tabulark.sources.tables import read_tables
from tabulark.sources.workspace import Workspace


class AuditTables(NamedTuple):
    """The four input tables that an audit reconciles."""

    order_lines: DataFrame
    product_master: DataFrame
    courier_invoices: DataFrame
    pincode_zones: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> AuditTables:
        """Read the tables and validate them against their declared schemas."""
        return cls(*read_tables(spark, data_dir, *cls._fields))


def shipping_line_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rate_card: DataFrame | None = None,
) -> DataFrame:
    """Compare each order line's expected weight, zone and charge with the courier invoice.

    Writes the audit and a report of duplicate input rows.
    """
    tables = AuditTables.read(spark, data_dir)
    outputs = Workspace(spark, out_dir).write_all(
        line_audit=audit_lines(tables, rate_card),
        repeated_inputs=duplicate_report(**tables._asdict()),
    )
    return outputs["line_audit"]


def shipping_order_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rate_card: DataFrame | None = None,
) -> DataFrame:
    """Reprice each invoice from its total order weight, assign a verdict and write the audit."""
    audit = audit_orders(AuditTables.read(spark, data_dir), rate_card)
    return Workspace(spark, out_dir).write("order_audit", audit)


def shipping_audit_summary(
    spark: SparkSession, data_dir: str, rate_card: DataFrame | None = None
) -> DataFrame:
    """Aggregate billing differences by zone, verdict and cause (zone or weight mismatch)."""
    causes = {
        "zone": col("billed_zone") != col("seller_zone"),
        "weight": col("seller_slab_g") != col("courier_slab_g"),
    }
    totals = {
        "billed_total": "billed_amount",
        "expected_total": "expected_charge",
        "difference_total": "difference",
    }
    return (
        audit_orders(AuditTables.read(spark, data_dir), rate_card)
        .groupBy(
            "seller_zone", "verdict", first_matching_case(causes, "none").alias("cause")
        )
        .agg(
            count("*").alias("n_invoices"),
            *[
                null_as_zero(F.sum(column)).alias(alias)
                for alias, column in totals.items()
            ],
        )
    )


def audit_lines(tables: AuditTables, rate_card: DataFrame | None = None) -> DataFrame:
    """Price each order line as a separate shipment, once per distinct invoice for its order."""
    lines = with_line_weights(tables.order_lines, tables.product_master)
    invoices = _get_rated_invoices(tables, rate_card)
    lines = lines.withColumnRenamed("order_no", "order_id")
    return many_to_many_join(invoices, lines, ["order_id"]).select(
        "order_id",
        "sku",
        "seller_zone",
        "billed_zone",
        "line_g",
        billable_grams("line_g").alias("seller_slab_g"),
        "courier_g",
        "courier_slab_g",
        "shipment_type",
        "payment_mode",
        "line_value",
        expected_charge("line_g").alias("expected_charge"),
        "billed_amount",
    )


def audit_orders(tables: AuditTables, rate_card: DataFrame | None = None) -> DataFrame:
    """Price each distinct invoice by order weight, summing line weights before rounding to slabs."""
    orders = (
        with_line_weights(tables.order_lines, tables.product_master)
        .groupBy(col("order_no").alias("order_id"))
        .agg(
            count("*").alias("n_lines"),
            F.sum("line_g").alias("order_g"),
            F.sum("line_value").try_cast(MONEY_TYPE).alias("order_value"),
        )
    )
    priced = lookup_join(
        _get_rated_invoices(tables, rate_card), orders, "order_id"
    ).select(
        "order_id",
        "seller_zone",
        "billed_zone",
        "n_lines",
        "order_g",
        billable_grams("order_g").alias("seller_slab_g"),
        "courier_g",
        "courier_slab_g",
        "order_value",
        expected_charge("order_g").alias("expected_charge"),
        "billed_amount",
    )
    difference = (col("billed_amount") - col("expected_charge")).cast(MONEY_TYPE)
    verdicts = {
        "overcharged": difference > 0,
        "undercharged": difference < 0,
        "correct": difference == 0,
    }
    return priced.withColumns(
        {"difference": difference, "verdict": first_matching_case(verdicts, "unknown")}
    )


def _get_rated_invoices(tables: AuditTables, rate_card: DataFrame | None) -> DataFrame:
    spark = tables.courier_invoices.sparkSession
    rates = (
        get_standard_rate_card(spark)
        if rate_card is None
        else validate_rate_card(rate_card)
    )
    invoices = with_zones(
        tables.courier_invoices.distinct(), tables.pincode_zones
    ).withColumns(
        {
            "courier_g": to_grams("charged_weight"),
            "billed_amount": round_to_cents("billing_amount"),
        }
    )
    return with_rates(invoices, rates)
