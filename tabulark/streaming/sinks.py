"""Streaming sinks with exactly-once semantics across restarts.

Both sinks process all available data and then stop, so the job schedule determines freshness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter

from tabulark.operators.ordering import top_k_per_group
from tabulark.operators.reshape import union_with_source
from tabulark.runtime import literal_table
from tabulark.sources.workspace import Workspace

BATCHES_PER_SNAPSHOT = 16


class KeyedTable:
    """A merge-on-read table for streaming upserts, with one row per key.

    Each micro-batch writes a delta of changed rows, and readers take the latest row per key. Every
    ``snapshot_every`` batches a full snapshot is written instead, to limit read amplification.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
    ):
        self.workspace = workspace
        self.name = name
        self.keys = keys
        self.snapshot_every = snapshot_every

    def follow(self, aggregates: DataFrame) -> DataFrame:
        """Upsert the updates from a streaming aggregation and return the resulting table."""
        writer = aggregates.writeStream.outputMode("update").foreachBatch(self.upsert)
        _run_available_now(writer, self.workspace, self.name)
        batches = self._parts()
        return self._latest(
            batches or [literal_table(self.workspace.spark, [], aggregates.schema)]
        )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently: a replay after a restart replaces the earlier attempt."""
        prior_batches = (
            self._parts(before=batch_id) if batch_id % self.snapshot_every == 0 else []
        )
        output_df = (
            self._latest([*prior_batches, batch_df]) if prior_batches else batch_df
        )
        self.workspace.write(
            f"{self.name}/{batch_id}", output_df, is_snapshot=bool(prior_batches)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        batches = self._parts()
        if not batches:
            raise FileNotFoundError(f"No batch has been stored in {self.name} yet.")
        return self._latest(batches)

    def _parts(self, before: float = float("inf")) -> list[DataFrame]:
        """Return the latest snapshot and subsequent deltas, oldest first."""
        batches = []
        batch_ids = self.workspace.storage.numbered_entries(
            self.workspace.location(self.name)
        )
        for name in [
            f"{self.name}/{batch_id}"
            for batch_id in reversed(batch_ids)
            if batch_id < before
        ]:
            if self.workspace.has(name):
                batches.insert(0, self.workspace.read(name))
                if self.workspace.notes(name)["is_snapshot"]:
                    break
        return batches

    def _latest(self, batches: Sequence[DataFrame]) -> DataFrame:
        row_versions = union_with_source("_part", dict(enumerate(batches)))
        return top_k_per_group(row_versions, self.keys, [desc("_part")], 1).drop(
            "_part", "rank"
        )


def append_stream(stream_df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append a stream's rows to a Parquet table, and return the table."""
    path = workspace.location(name)
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), workspace, name
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(path)


def _run_available_now(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    writer = writer.option("checkpointLocation", workspace.location(f"{name}_progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
