"""Spark helpers for the text operators: size-bounded batching, broadcasts and materialization."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabulark.functions.columns import ColumnOrName, column
from tabulark.llm.ragged import run_bounds
from tabulark.sources.workspace import Workspace

Value = TypeVar("Value")

SLICE_BYTES = 2 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column(text)), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, avoiding column conflicts, and drop null ids."""
    return docs.where(column(id_col).isNotNull()).select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )


def _slice_by_bytes(texts: pa.Array) -> list[slice]:
    sizes = pc.binary_length(texts).to_numpy()
    bounds = run_bounds((np.cumsum(sizes) - sizes) // SLICE_BYTES).tolist()
    return [slice(start, end) for start, end in pairwise(bounds)]


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``SLICE_BYTES`` of ``text``, plus one more row."""
    for batch in batches:
        yield from (batch[rows] for rows in _slice_by_bytes(batch["text"]))


def apply_to_text(
    func: Callable[..., Sequence],
    result_type: str,
    text: ColumnOrName,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of ``text`` and ``extra_cols``.

    The UDF is marked nondeterministic only to stop the optimizer from evaluating it twice.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*[array[rows] for array in arrays]), arrow_type)
            for rows in _slice_by_bytes(arrays[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(apply_in_slices, spark_type).asNondeterministic()(
        text_or_empty(text), *extra_cols
    )


def broadcast_object(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size and return a getter that deserializes it once per worker.

    The object's class is serialized with it, so executors do not need this package installed.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value


def materialize(name: str, df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared workspace, where it survives executor loss.

    Its shuffle files are not needed afterwards, so shuffle cleanup is enabled for the write.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return Workspace(df.sparkSession).write(name, df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
