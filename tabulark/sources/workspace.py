"""Versioned storage for a job's output tables and models."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulark.functions.columns import columns
from tabulark.runtime import map_concurrently, get_shared_dir
from tabulark.sources.delimited import read_csv, write_csv
from tabulark.sources.storage import Storage

log = logging.getLogger(__name__)

_NOTES = "_NOTES.json"
_COMPLETE = "_COMPLETE"
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "256",
}


class Workspace:
    """A directory of versioned outputs, each stored as ``<root_dir>/<name>/<version>``.

    Each write adds a new version, and readers see the latest committed one. Reruns therefore
    never duplicate rows, a failed run leaves the last good output in place, and nothing is ever
    deleted. If ``root_dir`` is omitted, a new directory under the shared directory is used.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = str(
            root_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
        ).rstrip("/")
        self.storage = Storage(spark, self.folder)

    def location(self, name: str) -> str:
        """Return the directory containing all versions of an output."""
        return f"{self.folder}/{name}"

    def version(self, name: str) -> int | None:
        """Return the latest committed version of an output, or ``None`` if there is none."""
        for version in reversed(self.storage.numbered_entries(self.location(name))):
            if self.storage.exists(f"{self.location(name)}/{version}/{_COMPLETE}"):
                return version
        return None

    def has(self, name: str) -> bool:
        """Return whether an output has a committed version."""
        return self.version(name) is not None

    def path(self, name: str) -> str:
        """Return the directory of an output's latest committed version."""
        version = self.version(name)
        if version is None:
            raise FileNotFoundError(
                f"{self.folder} holds no complete output named {name}."
            )
        return f"{self.location(name)}/{version}"

    def notes(self, name: str) -> dict:
        """Return the metadata saved with an output."""
        return json.loads(self.storage.read_text(f"{self.path(name)}/{_NOTES}"))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **metadata: object,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        write_fn = df.write.partitionBy(*partition_by).parquet
        path = self._add_version(
            name, write_fn, {"schema": df.schema.jsonValue(), **metadata}
        )
        return self._read_parquet(path, df.schema)

    def write_bulky(self, name: str, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, with small row groups to limit reader memory for large rows (e.g. images)."""
        write_fn = df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet
        path = self._add_version(name, write_fn, {"schema": df.schema.jsonValue()})
        return self._read_parquet(path, df.schema)

    def write_unless_current(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        **lineage: object,
    ) -> DataFrame:
        """Reuse the saved table if its ``lineage`` matches, so jobs can resume; otherwise rebuild it."""
        if self.has(name) and self.notes(name).get("origin") == json.loads(
            json.dumps(lineage)
        ):
            log.info("Resuming from %s", self.path(name))
            return self.read(name)
        return self.write(name, build_fn(), partition_by, origin=lineage)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the saved DataFrames by name."""
        saved = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, saved))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a Parquet table."""
        return self._read_parquet(
            self.path(name), StructType.fromJson(self.notes(name)["schema"])
        )

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV with a header and return a DataFrame backed by the written files."""
        path = self._add_version(
            name, lambda version_dir: write_csv(df, version_dir), {}
        )
        return read_csv(
            self.spark, path, df.schema, multi_line=True, keep_empty_text=True
        )

    def save_model(self, name: str, model: PipelineModel, **metadata: object) -> str:
        """Save a fitted model as a new version, with metadata such as evaluation metrics."""
        return self._add_version(name, model.save, metadata)

    def load_model(self, name: str) -> PipelineModel:
        """Load the latest committed version of a model."""
        return PipelineModel.load(self.path(name))

    def _add_version(
        self, name: str, write_fn: Callable[[str], None], metadata: dict
    ) -> str:
        existing_versions = self.storage.numbered_entries(self.location(name))
        path = f"{self.location(name)}/{max(existing_versions, default=0) + 1}"
        write_fn(path)
        self.storage.create_text(f"{path}/{_NOTES}", json.dumps(metadata))
        self.storage.create_text(f"{path}/{_COMPLETE}")
        log.info("Saved %s", path)
        return path

    def _read_parquet(self, path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(path).select(*columns(schema.names))
        )
