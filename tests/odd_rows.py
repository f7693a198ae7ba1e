"""Edge-case rows to add to the sample tables. All values are synthetic test data."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from tabulark.sources.tables import SCHEMAS, get_declared_schema, get_table_path

# Primary key column for each table that has one.
PRIMARY_KEYS = {
    "product_master": "item_id",
    "forecast_keys": "request_id",
    "campaign_customers": "customer_number",
    "credit_customers": "customer_id",
    "loan_applications": "loan_id",
    "movie_reviews": "review_id",
    "landing_files": "file_path",
}
NON_NULL_COLUMNS = {
    *PRIMARY_KEYS.values(),
    *"date_block_num shop_id order_no order_id user_id product_id file_bytes".split(),
}

# Each entry defines an extra row: a copy of a regular row with these columns overridden.
EDGE_CASE_OVERRIDES = {
    "daily_sales": [
        *[
            {"sale_date": text}
            for text in ("29.02.2021", "1.2.2021", "01.02.2021\n", "", "31.12.9999")
        ],
        *[{"item_price": price} for price in (0.0, 5000.0, 4999.99, -1.0)],
        *[{"item_cnt_day": units} for units in (0.0, 0.25, 1000.0, 999.0, -3.0)],
        *[{"date_block_num": month} for month in (-1, 2, 32, 33, 34, 40)],
        *[{"shop_id": shop} for shop in (0, 1, 11, 40, 777)],
    ],
    "product_master": [
        {"item_category_id": None},
        {"weight_g": 1},
        {"sku": "", "weight_g": 70},
    ],
    "forecast_keys": [{}, {"shop_id": 777}, {"item_id": 555_555}],
    "order_lines": [
        *[{"item_price": price} for price in (1.005, 2.675, -0.005, 0.0)],
        *[{"sku": "", "order_qty": quantity} for quantity in (25, 0, -1, 2**31 - 1)],
        {"order_no": 1},
    ],
    "courier_invoices": [
        *[{"charged_weight": weight} for weight in (1.0005, 0.0, -2.0, 1.75)],
        *[{"billed_zone": zone} for zone in ("D", " d", "z", "")],
        *[
            {"shipment_type": text}
            for text in ("forward charges", "RTO, Forward charges", "")
        ],
        {"order_id": 2},
    ],
    "pincode_zones": [{"seller_zone": "A"}, {"seller_zone": None}],
    "campaign_customers": [
        *[
            {"annual_income": text}
            for text in (" 12.50 ", "2.5e4", ".5", "5.", "-0", "8000000")
        ],
        *[
            {"balance": text}
            for text in ("12,500", "1d", "NaN", "", "1e999", "\t1", "1\n", "١٢")
        ],
        *[
            {"contact": text}
            for text in ("téléphone", "cellular ", "?", "", "Cellular", "fax\n")
        ],
        *[
            {"job": text}
            for text in ("blue collar", "Blue collar", "ADMIN.", "a`b|c", "")
        ],
        *[{"age": age} for age in (10, 11, 30, 100, 101)],
        {
            "campaign": 31,
            "last_contact_day": 0,
            "previous": 31,
            "count_txn": 0,
            "duration": 0,
        },
    ],
    "credit_customers": [
        *[{"credit_class": text} for text in ("Good", "bad ", "")],
        {"purpose": "Radio/TV", "job": "skilled "},
        {"spend_debit_card": -0.01},
        {"duration": 600},
        *[{"bureau_score": score} for score in (649, 650)],
    ],
    "loan_applications": [
        *[{"dependents": text} for text in ("3", "10", "3+ ", "", "٣")],
        *[{"gender": text} for text in ("male", "", "Émile")],
        *[{"loan_status": text} for text in ("y", "")],
        {"applicant_income": 0, "coapplicant_income": 0.0},
    ],
    "product_ratings": [
        {"product_id": "never rated", "rating": None},
        {"user_id": "", "rating": 4.5},
        {"user_id": "Ünïcode", "rated_at": None},
    ],
    "movie_reviews": [
        {"rating": rating, "review_text": text}
        for rating in (1, 9)
        for text in (
            None,
            "",
            " \t\n",
            "12345 ... !!!",
            "I didn't like https://x.example/y",
            "Won't, won't, CAN'T, can't; isn’t http httpx xhttpy good_bad r2d2 x²",
            "Café ÇA naïve 映画 𝒜𝒷 goodness; not like, not want",
            "great plot " * 3_000,
        )
    ],
}


def build_edge_case_tables(data_dir: str) -> dict[str, list[dict]]:
    """Load the tables and add edge cases, nulls and, if unkeyed, many duplicates of one row."""
    rng, tables = random.Random(7), {}
    for name in SCHEMAS:
        rows = _rows(data_dir, name)
        complete_rows = [row for row in rows if None not in row.values()]
        null_overrides = [
            {column: None} for column in rows[0] if column not in NON_NULL_COLUMNS
        ]
        overrides = [
            *EDGE_CASE_OVERRIDES.get(name, []),
            *(null_overrides if name != "pincode_zones" else []),
        ]
        repeats = 1 if name in PRIMARY_KEYS else 6
        extra_rows = [
            rng.choice(complete_rows) | override for override in overrides * repeats
        ]
        if key := PRIMARY_KEYS.get(name):
            extra_rows = [
                row | {key: type(row[key])(10**9 + i)}
                for i, row in enumerate(extra_rows)
            ]
        else:
            extra_rows += [rng.choice(complete_rows)] * (len(rows) // 2)
        tables[name] = rows + extra_rows
        rng.shuffle(tables[name])
    return tables


def tiny_tables(data_dir: str) -> dict[str, list[dict]]:
    """Return five-row tables, but one landing file per folder and one frequently rated product."""
    tables = {name: _rows(data_dir, name)[:5] for name in SCHEMAS}
    file_by_folder = {
        row["file_path"].rpartition("/")[0]: row
        for row in _rows(data_dir, "landing_files")
    }
    ratings = tables["product_ratings"] + tables["product_ratings"][:1] * 50
    return tables | {
        "landing_files": list(file_by_folder.values()),
        "product_ratings": ratings,
    }


def hollow_tables(data_dir: str) -> dict[str, list[dict]]:
    """Return :func:`tiny_tables` with all nullable columns set to null and empty landing files."""
    required_columns = NON_NULL_COLUMNS | {"warehouse_pincode", "customer_pincode"}
    tables = {
        name: [
            {column: row[column] for column in required_columns & row.keys()}
            for row in rows
        ]
        for name, rows in tiny_tables(data_dir).items()
    }
    return tables | {
        "landing_files": [row | {"file_bytes": b""} for row in tables["landing_files"]]
    }


def empty_tables(data_dir: str) -> dict[str, list[dict]]:
    """Return every table with no rows."""
    return {name: [] for name in SCHEMAS}


def _rows(data_dir: str, name: str) -> list[dict]:
    columns = get_declared_schema(name).names
    return pq.read_table(get_table_path(data_dir, name), columns=columns).to_pylist()
