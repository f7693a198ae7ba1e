"""Tests for reading inputs and persisting outputs safely across reruns and failures."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tabulark.runtime import (
    TooManyRowsError,
    checkpoint,
    collect_bounded,
    literal_table,
)
from tabulark.sources.delimited import LATIN_1, read_csv_header, read_csv
from tabulark.sources.landing import read_folder
from tabulark.sources.tables import SchemaError, read_table
from tabulark.sources.workspace import Workspace
from tests.support import assert_rows_equal, to_tuples, write_tables


def test_read_table_validates_schema(spark, tmp_path):
    invalid_df = literal_table(spark, [(1, "2")], "request_id bigint, shop_id string")
    invalid_df.write.parquet(str(tmp_path / "forecast_keys.parquet"))
    with pytest.raises(
        SchemaError, match="shop_id should be bigint but is string; item_id .* missing"
    ):
        read_table(spark, str(tmp_path), "forecast_keys")


def test_nan_is_read_as_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, product_ratings=[("u", "p", float("nan"), 1), ("v", "p", 2.0, 1)]
    )
    assert_rows_equal(
        read_table(spark, data_dir, "product_ratings").select("rating"),
        [(None,), (2.0,)],
    )


def test_reads_csv_and_raw_files_from_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('n,text\n1,"café, ""x"""\n'.encode("latin-1"))
    (tmp_path / "b.txt").write_bytes(b"other,header\n")
    inferred_df = read_csv(spark, str(tmp_path / "a.csv"), encoding=LATIN_1)
    assert inferred_df.dtypes == [("n", "int"), ("text", "string")] and to_tuples(
        inferred_df
    ) == [(1, 'café, "x"')]
    assert read_csv_header(read_folder(spark, str(tmp_path), "*.csv")) == ["n", "text"]
    assert_rows_equal(
        read_folder(spark, f"{tmp_path}/").select("file_path"), [("a.csv",), ("b.txt",)]
    )
    with pytest.raises(SchemaError):
        read_csv_header(read_folder(spark, str(tmp_path)))


def test_csv_export_round_trips(spark, workspace):
    rows = [(' a,\n"b" ', 0.1 + 0.2), ("", None), (None, 1e-300), ("\\", -0.5)]
    assert_rows_equal(
        workspace.export_csv("table", literal_table(spark, rows, "t string, x double")),
        rows,
    )


def test_failed_write_preserves_previous_version(spark, workspace):
    workspace.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        workspace.write(
            "numbers", spark.range(9).select(1 / (col("id") - 5)).toDF("id")
        )
    assert (workspace.version("numbers"), workspace.read("numbers").count()) == (1, 3)
    assert (
        workspace.write("numbers", spark.range(4)).count()
        == workspace.read("numbers").count()
        == 4
    )


def test_temporary_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in Workspace(spark).folder
    existing_paths = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_paths) == 1
        and checkpointed_df.count() == 3
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "rows")
