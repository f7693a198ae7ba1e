"""Example-based tests for the shipping audit."""

from decimal import Decimal

import pytest

from tabulark.operators.duplicates import DuplicateKeyError
from tabulark.plans import shipping
from tabulark.plans.shipping.rates import RATE_CARD_SCHEMA
from tabulark.runtime import literal_table
from tests.support import assert_rows_equal, write_tables


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    forward_invoice = (1, 1.75, 10, 20, "A", "Forward charges", 150.0)
    return write_tables(
        tmp_path,
        order_lines=[(1, "bolt", 25, "COD", 1.005), *[(2, "bolt", 5, "COD", 1.0)] * 2],
        product_master=[(1, None, None, "bolt", 70)],
        pincode_zones=[(10, 20, "a")],
        courier_invoices=[
            forward_invoice,
            forward_invoice,
            (2, 0.7, 10, 20, "b", "Forward and RTO charges", 111.0),
        ],
    )


def test_orders_are_priced_by_whole_weight_slabs(spark, data_dir):
    audit_df = shipping.shipping_order_audit(spark, data_dir)
    assert_rows_equal(
        audit_df.select(
            "seller_slab_g",
            "courier_slab_g",
            "order_value",
            "expected_charge",
            "verdict",
        ),
        [
            (1750, 1750, Decimal("25.25"), Decimal("150.00"), "correct"),
            (750, 1000, Decimal("10.00"), Decimal("110.00"), "overcharged"),
        ],
    )


def test_audit_accepts_custom_rate_card_and_reports_duplicates(
    spark, data_dir, workspace
):
    rate_card_df = literal_table(
        spark, [("A", 1000, *map(Decimal, "5100"))], RATE_CARD_SCHEMA
    )
    audit_df = shipping.shipping_line_audit(
        spark, data_dir, workspace.folder, rate_card_df
    )
    assert_rows_equal(
        audit_df.select("order_id", "expected_charge"), [(1, Decimal("6.00"))]
    )
    duplicates_df = workspace.read("repeated_inputs").filter("n_repeats > 0")
    assert_rows_equal(
        duplicates_df, [("order_lines", 3, 1), ("courier_invoices", 3, 1)]
    )


@pytest.mark.parametrize(
    ("slabs", "error"),
    [([("a", 250), ("A", 500)], DuplicateKeyError), ([("a", 0)], ValueError)],
)
def test_audit_rejects_invalid_rate_card(spark, data_dir, slabs, error):
    rate_card_df = literal_table(
        spark, [(*slab, *map(Decimal, "1111")) for slab in slabs], RATE_CARD_SCHEMA
    )
    with pytest.raises(error):
        shipping.shipping_order_audit(spark, data_dir, rate_card=rate_card_df)
