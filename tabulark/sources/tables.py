"""Input table schemas, and readers that validate against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import DoubleType, FloatType, StructType

from tabulark.functions.columns import nan_as_null
from tabulark.runtime import map_concurrently

SCHEMAS = {
    "daily_sales": """
        sale_date string, date_block_num int, shop_id bigint, item_id bigint, item_price double,
        item_cnt_day double""",
    "product_master": """
        item_id bigint, item_name string, item_category_id bigint, sku string, weight_g int""",
    "forecast_keys": "request_id bigint, shop_id bigint, item_id bigint",
    "order_lines": """
        order_no bigint, sku string, order_qty int, payment_mode string, item_price double""",
    "courier_invoices": """
        order_id bigint, charged_weight double, warehouse_pincode bigint, customer_pincode bigint,
        billed_zone string, shipment_type string, billing_amount double""",
    "pincode_zones": "warehouse_pincode bigint, customer_pincode bigint, seller_zone string",
    "campaign_customers": """
        customer_number bigint, age int, job string, marital string, education string,
        annual_income string, gender string, insurance string, balance string, housing string,
        loan string, contact string, duration int, campaign int, last_contact_day int,
        previous int, poutcome string, count_txn int, term_deposit string""",
    "credit_customers": """
        customer_id bigint, duration int, credit_amount double, installment_commitment int,
        residence_since int, age int, num_dependents int, spend_debit_card double,
        bureau_score int, checking_status string, credit_history string, purpose string,
        savings_status string, employment string, personal_status string, other_parties string,
        property_magnitude string, other_payment_plans string, housing string, job string,
        own_telephone string, foreign_worker string, credit_class string""",
    "loan_applications": """
        loan_id string, gender string, married string, dependents string, education string,
        self_employed string, applicant_income bigint, coapplicant_income double,
        loan_amount double, loan_amount_term int, credit_history int, property_area string,
        loan_status string""",
    "product_ratings": "user_id string, product_id string, rating double, rated_at bigint",
    "movie_reviews": "review_id bigint, review_text string, rating int, movie string",
    "landing_files": "file_path string, file_bytes binary",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def get_declared_schema(table_name: str) -> StructType:
    """Return the schema that jobs expect for the given table."""
    return StructType.fromDDL(SCHEMAS[table_name])


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def validate_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the declared columns of ``df``, or raise ``SchemaError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return df.select(*schema.names)


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_columns = [
        field.name
        for field in df.schema
        if field.dataType in (DoubleType(), FloatType())
    ]
    return df.withColumns({name: nan_as_null(name) for name in float_columns})


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, where: Column | None = None
) -> DataFrame:
    """Read an input table, validate it against its declared schema and replace NaN with null.

    ``where`` is applied before NaN replacement so that predicate pushdown can skip row groups.
    """
    raw_df = spark.read.parquet(get_table_path(data_dir, table_name))
    validated_df = validate_schema(raw_df, get_declared_schema(table_name), table_name)
    return replace_nans_with_nulls(
        validated_df if where is None else validated_df.filter(where)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Call :func:`read_table` for each table, listing files and validating schemas concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), table_names
    )


def fingerprint(spark: SparkSession, data_dir: str, *table_names: str) -> int:
    """Hash the tables' file metadata to detect changes without opening any files."""
    paths = [get_table_path(data_dir, name) for name in table_names]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
