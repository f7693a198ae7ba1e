"""Courier rate card and expected shipping charge calculations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower, when
from pyspark.sql.types import StructType

from tabulark.functions.numeric import MONEY_TYPE, ceil_div
from tabulark.operators.duplicates import require_unique
from tabulark.operators.joins import lookup_join
from tabulark.runtime import literal_table
from tabulark.sources.tables import validate_schema

RATE_CARD_SCHEMA = """
    zone string, slab_g bigint, forward_fixed decimal(10,2), forward_additional decimal(10,2),
    return_fixed decimal(10,2), return_additional decimal(10,2)"""

# Zone, slab size in grams, then first-slab and additional-slab rates for forward and return legs.
STANDARD_RATES = (
    ("a", 250, "30", "20", "10", "15"),
    ("b", 500, "34.5", "26", "18", "22.4"),
    ("c", 750, "41", "35.2", "29", "31"),
    ("d", 1000, "47.3", "42", "38", "40"),
    ("e", 1500, "58", "53", "49.9", "51"),
)
FORWARD_ONLY = "Forward charges"


def get_standard_rate_card(spark: SparkSession) -> DataFrame:
    """Return the default rate card for shipping audits."""
    rows = [
        (zone, slab_g, *map(Decimal, charges))
        for zone, slab_g, *charges in STANDARD_RATES
    ]
    return literal_table(spark, rows, RATE_CARD_SCHEMA)


def validate_rate_card(rate_card: DataFrame) -> DataFrame:
    """Lowercase a rate card's zones; raise on a bad schema, duplicate zone or non-positive slab."""
    rates = validate_schema(
        rate_card, StructType.fromDDL(RATE_CARD_SCHEMA), "rate card"
    )
    rates = rates.withColumn("zone", lower("zone"))
    require_unique(rates, "zone")
    if not rates.filter(col("slab_g") <= 0).isEmpty():
        raise ValueError("Every slab of a rate card must weigh more than 0 g.")
    return rates


def with_rates(invoices: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Add ``courier_slab_g`` and seller zone rates, keeping invoices with rates for both zones."""
    billed_slabs = rate_card.select(col("zone").alias("billed_zone"), "slab_g")
    joined = lookup_join(invoices, billed_slabs, "billed_zone")
    joined = joined.withColumn("courier_slab_g", billable_grams("courier_g")).drop(
        "slab_g"
    )
    return lookup_join(
        joined, rate_card.withColumnRenamed("zone", "seller_zone"), "seller_zone"
    )


def slab_count(grams_column: str) -> Column:
    """Return the number of billable slabs for a weight, rounded up with a minimum of one."""
    return when(col(grams_column) <= 0, 1).otherwise(ceil_div(grams_column, "slab_g"))


def billable_grams(grams_column: str) -> Column:
    """Round a weight in grams up to whole slabs."""
    return slab_count(grams_column) * col("slab_g")


def expected_charge(grams_column: str) -> Column:
    """Compute the forward charge, plus the return charge unless the shipment is forward-only."""

    def leg_charge(leg: str) -> Column:
        return col(f"{leg}_fixed") + (slab_count(grams_column) - 1) * col(
            f"{leg}_additional"
        )

    is_one_way = col("shipment_type").contains(FORWARD_ONLY)
    return (
        leg_charge("forward")
        + when(is_one_way, 0).when(~is_one_way, leg_charge("return"))
    ).cast(MONEY_TYPE)
