"""Spark execution utilities: reliable checkpoints, bounded collects and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_ACTIONS = 8

_folder_lock = threading.Lock()


class TooManyRowsError(ValueError):
    """Raised when a result that must fit in a single process exceeds its row limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting the folder lies in the warehouse, if the session has been given one.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None) or _get_fallback_dir(spark)
            )
        return sc.getCheckpointDir()


def _get_fallback_dir(spark: SparkSession) -> str:
    """Choose a checkpoint directory, avoiding Spark's default warehouse as it is driver-local."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not (
        warehouse_dir.startswith("file:") and warehouse_dir.endswith("/spark-warehouse")
    ):
        return f"{warehouse_dir}/checkpoints"
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that the cluster shares."
        )
    return tempfile.mkdtemp(prefix="tabulark-")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block."""
    owns_cache = not df.is_cached
    try:
        yield df.persist() if owns_cache else df
    finally:
        if owns_cache:
            df.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, to parallelise expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def estimate_task_count(
    spark: SparkSession, total_work: float, max_per_task: float
) -> int:
    """Return a task count that respects ``max_per_task``, scaled up to use idle cores.

    Work is never split below 5% of that limit, as task startup overhead would outweigh the gain.
    """
    min_tasks = total_work / max_per_task
    parallel_tasks = min(
        spark.sparkContext.defaultParallelism, math.floor(20 * min_tasks)
    )
    return max(1, math.ceil(min_tasks), parallel_tasks)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising rather than truncating above ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooManyRowsError(f"More than {max_rows:,} {description}.")
    return rows


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan so that Spark knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run a Spark action for each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
