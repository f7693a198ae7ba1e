"""Seller-side audit inputs: order line weights, route zones and duplicate checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, when

from tabulark.functions.columns import differs_or_null
from tabulark.functions.numeric import MONEY_TYPE, round_to_cents
from tabulark.operators.duplicates import (
    deduplicate_with_counts,
    expand_duplicates,
    check_candidate_keys,
)
from tabulark.operators.joins import (
    join_with_suffixes,
    lookup_join,
    with_group_aggregates,
)
from tabulark.runtime import checkpoint
from tabulark.sources.tables import read_table, read_tables
from tabulark.sources.workspace import Workspace

ROUTE_KEYS = ("warehouse_pincode", "customer_pincode")


def shipping_line_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight in whole grams and exact value of order lines with a known SKU weight."""
    return with_line_weights(
        *read_tables(spark, data_dir, "order_lines", "product_master")
    )


def shipping_zone_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose billed zone is null or differs from the seller's zone for the route."""
    invoices = with_zones(
        *read_tables(spark, data_dir, "courier_invoices", "pincode_zones")
    )
    mismatched = invoices.filter(differs_or_null("billed_zone", "seller_zone"))
    return mismatched.select(
        "order_id", *ROUTE_KEYS, "billed_zone", "seller_zone"
    ).distinct()


def shipping_route_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare courier and seller zones for each route and flag whether they match."""

    def count_route_zones(df: DataFrame, zone_column: str) -> DataFrame:
        non_null = df.select(*ROUTE_KEYS, lower(zone_column).alias("zone")).dropna()
        zone_counts = non_null.groupBy(*ROUTE_KEYS, "zone").agg(
            count("*").alias("n_rows")
        )
        return with_group_aggregates(zone_counts, ROUTE_KEYS, {"n_zones": count("*")})

    invoices, zones = read_tables(spark, data_dir, "courier_invoices", "pincode_zones")
    courier = count_route_zones(invoices, "billed_zone")
    seller = count_route_zones(zones, "seller_zone")
    suffixes = ("_courier", "_seller")
    return join_with_suffixes(courier, seller, ROUTE_KEYS, suffixes=suffixes).select(
        *ROUTE_KEYS,
        *[
            name + suffix
            for name in ("zone", "n_rows", "n_zones")
            for suffix in suffixes
        ],
        (col("zone_courier") == col("zone_seller")).alias("agree"),
    )


def shipping_unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's rows excluded from the audit for a missing invoice, lines, weight or zone.

    Lines and invoices are unioned and counted in a single aggregation to avoid a row-level join.
    """
    lines, products, invoices, zones = read_tables(
        spark,
        data_dir,
        "order_lines",
        "product_master",
        "courier_invoices",
        "pincode_zones",
    )
    lines = lookup_join(lines, get_unit_weights(products), "sku", "left")
    invoices = lookup_join(invoices, get_route_zones(zones), ROUTE_KEYS, "left")
    records = lines.select(
        col("order_no").alias("order_id"), col("unit_g").isNull().alias("lacks_weight")
    ).unionByName(
        invoices.select("order_id", col("seller_zone").isNull().alias("lacks_zone")),
        allowMissingColumns=True,
    )

    n_lines = count("lacks_weight")
    n_invoices = count("lacks_zone")
    unmatched_counts = records.groupBy("order_id").agg(
        when(n_invoices == 0, n_lines).alias("no_invoice"),
        when(n_lines == 0, n_invoices).alias("no_lines"),
        count_if("lacks_weight").alias("no_weight"),
        count_if("lacks_zone").alias("no_zone"),
    )
    return unmatched_counts.unpivot("order_id", None, "problem", "n_rows").filter(
        col("n_rows") > 0
    )


def order_line_repeats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return duplicate order lines after the first occurrence and write the deduplicated lines."""
    line_counts = checkpoint(
        deduplicate_with_counts(read_table(spark, data_dir, "order_lines"))
    )
    Workspace(spark, out_dir).write("distinct_order_lines", line_counts.drop("copies"))
    return expand_duplicates(line_counts, first=2)


def order_line_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether order number, SKU, both, or all columns form a unique key for order lines."""
    lines = read_table(spark, data_dir, "order_lines")
    candidate_keys = {
        "order_no": ["order_no"],
        "sku": ["sku"],
        "order_no+sku": ["order_no", "sku"],
    }
    return check_candidate_keys(lines, {**candidate_keys, "all": lines.columns})


def get_unit_weights(products: DataFrame) -> DataFrame:
    """Return the minimum weight for each SKU as ``unit_g``."""
    non_null = products.dropna(subset=["sku", "weight_g"])
    return non_null.groupBy("sku").agg(F.min("weight_g").alias("unit_g"))


def get_route_zones(zones: DataFrame) -> DataFrame:
    """Return one lowercase ``seller_zone`` per route, taking the minimum if there are several."""
    non_null = zones.dropna(subset="seller_zone")
    return non_null.groupBy(*ROUTE_KEYS).agg(
        F.min(lower("seller_zone")).alias("seller_zone")
    )


def with_line_weights(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``line_g`` and ``line_value`` to order lines, dropping those with no SKU weight."""
    quantity = col("order_qty")
    return lookup_join(lines, get_unit_weights(products), "sku").select(
        "order_no",
        "sku",
        quantity,
        "payment_mode",
        "unit_g",
        (col("unit_g").cast("bigint") * quantity).alias("line_g"),
        (round_to_cents("item_price") * quantity)
        .try_cast(MONEY_TYPE)
        .alias("line_value"),
    )


def with_zones(invoices: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``seller_zone`` to invoices and lowercase both zones, dropping unmatched routes."""
    normalized = invoices.withColumn("billed_zone", lower("billed_zone"))
    return lookup_join(normalized, get_route_zones(zones), ROUTE_KEYS)
