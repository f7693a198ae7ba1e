"""DuckDB reference queries for the shipping plans with exact results."""

_RATES = """
SELECT * FROM (VALUES
    ('a', 250, 30.0, 20.0, 10.0, 15.0), ('b', 500, 34.5, 26.0, 18.0, 22.4),
    ('c', 750, 41.0, 35.2, 29.0, 31.0), ('d', 1000, 47.3, 42.0, 38.0, 40.0),
    ('e', 1500, 58.0, 53.0, 49.9, 51.0)
) rates (zone, slab, out_first, out_more, back_first, back_more)"""

_ROUTE_ZONES = """
SELECT warehouse_pincode, customer_pincode, min(lower(seller_zone)) AS seller_zone
FROM pincode_zones WHERE seller_zone IS NOT NULL GROUP BY ALL"""

_UNIT_WEIGHTS = """
SELECT sku, min(weight_g) AS unit_g FROM product_master WHERE weight_g IS NOT NULL GROUP BY sku"""

_RATED_INVOICES = f"""
SELECT order_id, seller_zone, lower(billed_zone) AS billed_zone, shipment_type, own.*,
       (charged_weight::TEXT::DECIMAL(18, 3) * 1000)::BIGINT AS courier_g,
       if(courier_g <= 0, 1, ceil(courier_g / billed.slab))::BIGINT * billed.slab AS courier_slab_g,
       billing_amount::TEXT::DECIMAL(28, 2) AS billed_amount
FROM (SELECT DISTINCT * FROM courier_invoices)
JOIN ({_ROUTE_ZONES}) USING (warehouse_pincode, customer_pincode)
JOIN ({_RATES}) own ON own.zone = seller_zone
JOIN ({_RATES}) billed ON billed.zone = lower(billed_zone)"""

_CHARGE = """
(out_first + (slabs - 1) * out_more
 + (NOT contains(shipment_type, 'Forward charges'))::INT * (back_first + (slabs - 1) * back_more)
)::DECIMAL(28, 2)"""

SHIPPING_LINE_WEIGHTS = f"""
SELECT order_no, sku, order_qty, payment_mode, unit_g, unit_g::BIGINT * order_qty AS line_g,
       (item_price::TEXT::DECIMAL(18, 2) * order_qty)::DECIMAL(28, 2) AS line_value
FROM order_lines JOIN ({_UNIT_WEIGHTS}) USING (sku)"""

SHIPPING_LINE_AUDIT = f"""
SELECT order_id, sku, seller_zone, billed_zone, line_g, slabs * slab AS seller_slab_g, courier_g,
       courier_slab_g, shipment_type, payment_mode, line_value, {_CHARGE} AS expected_charge,
       billed_amount
FROM (
    SELECT *, if(line_g <= 0, 1, ceil(line_g / slab))::BIGINT AS slabs
    FROM ({SHIPPING_LINE_WEIGHTS}) JOIN ({_RATED_INVOICES}) ON order_no = order_id
)"""

SHIPPING_ORDER_AUDIT = f"""
WITH totals AS (
    SELECT order_no AS order_id, count(*) AS n_lines, sum(line_g)::BIGINT AS order_g,
           sum(line_value)::DECIMAL(28, 2) AS order_value
    FROM ({SHIPPING_LINE_WEIGHTS}) GROUP BY ALL
)
SELECT order_id, seller_zone, billed_zone, n_lines, order_g, slabs * slab AS seller_slab_g,
       courier_g, courier_slab_g, order_value, {_CHARGE} AS expected_charge, billed_amount,
       (billed_amount - expected_charge)::DECIMAL(28, 2) AS difference,
       CASE sign(difference) WHEN 1 THEN 'overcharged' WHEN -1 THEN 'undercharged'
            WHEN 0 THEN 'correct' ELSE 'unknown' END AS verdict
FROM (
    SELECT *, if(order_g <= 0, 1, ceil(order_g / slab))::BIGINT AS slabs
    FROM totals JOIN ({_RATED_INVOICES}) USING (order_id)
)"""

SHIPPING_AUDIT_SUMMARY = f"""
SELECT seller_zone, verdict,
       CASE WHEN billed_zone <> seller_zone THEN 'zone'
            WHEN seller_slab_g <> courier_slab_g THEN 'weight' ELSE 'none' END AS cause,
       count(*) AS n_invoices, coalesce(sum(billed_amount), 0) AS billed_total,
       coalesce(sum(expected_charge), 0) AS expected_total,
       coalesce(sum(difference), 0) AS difference_total
FROM ({SHIPPING_ORDER_AUDIT}) GROUP BY ALL"""

SHIPPING_ZONE_MISMATCH = f"""
SELECT DISTINCT order_id, warehouse_pincode, customer_pincode, lower(billed_zone) AS billed_zone,
       seller_zone
FROM courier_invoices JOIN ({_ROUTE_ZONES}) USING (warehouse_pincode, customer_pincode)
WHERE lower(billed_zone) IS DISTINCT FROM seller_zone"""

SHIPPING_UNMATCHED_ORDERS = f"""
SELECT order_id, problem, count(*) AS n_rows
FROM (
    SELECT order_no AS order_id, 'no_invoice' AS problem
    FROM order_lines ANTI JOIN courier_invoices i ON order_no = i.order_id
    UNION ALL SELECT order_id, 'no_lines'
    FROM courier_invoices ANTI JOIN order_lines ON order_no = order_id
    UNION ALL SELECT order_no, 'no_weight' FROM order_lines ANTI JOIN ({_UNIT_WEIGHTS}) USING (sku)
    UNION ALL SELECT order_id, 'no_zone'
    FROM courier_invoices ANTI JOIN ({_ROUTE_ZONES}) USING (warehouse_pincode, customer_pincode)
) GROUP BY ALL"""

ORDER_LINE_REPEATS = """
SELECT *, row_number() OVER (PARTITION BY order_no, sku, order_qty, payment_mode, item_price)
           AS occurrence
FROM order_lines QUALIFY occurrence > 1"""

ORDER_LINE_KEY_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{candidate}' AS candidate, coalesce(sum(copies), 0)::BIGINT AS n_rows,
           count(*) AS n_distinct, n_rows - n_distinct AS n_repeats,
           coalesce(max(copies), 0) AS max_copies, n_repeats = 0 AS is_unique
    FROM (SELECT count(*) AS copies FROM order_lines GROUP BY {key})"""
    for candidate, key in {
        "order_no": "order_no",
        "sku": "sku",
        "order_no+sku": "order_no, sku",
        "all": "order_no, sku, order_qty, payment_mode, item_price",
    }.items()
)
