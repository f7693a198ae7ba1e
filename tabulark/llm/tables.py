"""Corpus table schemas, listing the columns that the jobs require."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulark.sources.tables import validate_schema, get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table and validate its declared columns. Extra columns are preserved."""
    table = spark.read.parquet(get_table_path(data_dir, name))
    validate_schema(table, StructType.fromDDL(SCHEMAS[name]), name)
    return table
