"""Conversion between ML vectors and arrays without leaving the JVM or densifying."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    from_json,
    lit,
    sequence,
    struct,
    to_json,
    unwrap_udt,
)
from pyspark.sql.types import StructField, StructType

from tabulark.functions.columns import ColumnOrName, column


def vector_entries(vector: ColumnOrName) -> Column:
    """Return a dense or sparse vector's stored entries as ``(index, value)`` structs in index order."""
    fields = unwrap_udt(column(vector))
    indices = coalesce(
        fields["indices"], sequence(lit(0), F.size(fields["values"]) - 1)
    )
    return arrays_zip(indices, fields["values"]).cast(
        "array<struct<index: int, value: double>>"
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector from ascending indices and their values.

    Spark cannot cast to ``VectorUDT``, so the struct is round-tripped through JSON.
    """
    fields = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    schema = StructType([StructField("vector", VectorUDT())])
    return from_json(to_json(struct(fields.alias("vector"))), schema)["vector"]


def array_sum(values: ColumnOrName) -> Column:
    """Return the sum of a numeric array, or 0 if it is empty."""
    return aggregate(column(values), lit(0.0), lambda acc, x: acc + x)
