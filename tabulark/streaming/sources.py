"""Read input tables as streaming sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tabulark.sources.storage import Storage
from tabulark.sources.tables import (
    get_declared_schema,
    fingerprint,
    replace_nans_with_nulls,
    read_table,
    get_table_path,
)
from tabulark.sources.workspace import Workspace

BACKLOG_BATCHES = 3


class SourceChangedError(RuntimeError):
    """Raised when a source file has been replaced after a stream ingested it."""


def read_table_stream(
    data_dir: str,
    table_name: str,
    workspace: Workspace,
    num_batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream an input table with its declared schema, splitting the backlog into ``num_batches``.

    A directory is streamed in place, so files added later are also picked up. A single file
    cannot grow, so it is repartitioned once into a staging directory in the workspace. Replacing
    that file afterwards invalidates the stream's aggregates and raises ``SourceChangedError``.
    """
    spark = workspace.spark
    path = get_table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    if not Storage(spark, path).is_folder(path):
        tasks_per_batch = max(
            df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        repartitioned = df.repartition(num_batches * tasks_per_batch)
        backlog_name = f"{table_name}_backlog"
        source_hash = fingerprint(spark, data_dir, table_name)
        if workspace.has(backlog_name) and workspace.notes(backlog_name)["origin"] != {
            "source": source_hash
        }:
            raise SourceChangedError(
                f"{path} has changed. Stream it into a new output folder."
            )
        df = workspace.write_unless_current(
            backlog_name, lambda: repartitioned, source=source_hash
        )
        path = workspace.path(backlog_name)
    files_per_batch = max(1, math.ceil(len(df.inputFiles()) / num_batches))
    reader = spark.readStream.schema(get_declared_schema(table_name))
    return replace_nans_with_nulls(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    )
