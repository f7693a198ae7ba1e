"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tabulark.session import build_session
from tabulark.sources.workspace import Workspace
from tests.odd_rows import (
    empty_tables,
    hollow_tables,
    build_edge_case_tables,
    tiny_tables,
)
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_at_scale(spark) -> Iterator[None]:
    """Disable auto-broadcast joins and partition coalescing to plan small inputs like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory) -> str:
    """Return a directory of the small tables plus missing values, duplicates and edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **build_edge_case_tables(small_dir)
    )


@pytest.fixture(scope="session", params=[empty_tables, tiny_tables, hollow_tables])
def degenerate_dir(spark, small_dir, tmp_path_factory, request) -> str:
    """Return a directory of empty or nearly empty tables."""
    return write_tables(
        tmp_path_factory.mktemp("degenerate"), **request.param(small_dir)
    )


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))
