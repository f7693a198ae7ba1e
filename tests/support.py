"""Helpers for comparing results and for building small input tables."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tabulark.sources.tables import get_declared_schema, get_table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of DuckDB SQL over the tables of a folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """:func:`run_sql` as a pandas frame."""
    return run_sql(sql, data_dir).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """A small result as a pandas frame."""
    return df.toArrow().to_pandas()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """A small result as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[values.to_pylist() for values in table.columns]))


def assert_rows_equal(
    found: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Check that two results hold the same rows, in any order and up to rounding."""

    def order(row: Sequence) -> tuple:
        """A sort key that rounding errors do not disturb, as no round number lies on a step."""
        texts, numbers = [], []
        for cell in row:
            if isinstance(cell, (float, int)):
                texts.append("")
                numbers.append(math.floor(cell * 1e6 + 0.123))
            else:
                texts.append(repr(cell))
        return texts, numbers

    def same(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float | int):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
        return left == right

    found = sorted(
        to_tuples(found) if isinstance(found, DataFrame) else found, key=order
    )
    expected = sorted(expected, key=order)
    for left, right in zip(found, expected):
        is_same = left == right or (
            len(left) == len(right) and all(map(same, left, right))
        )
        assert is_same, f"{left} is not {right}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Check a result's columns, types and rows against SQL, and return the number of rows."""
    found = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert found.column_names == expected.column_names, expected.column_names
    assert found.schema.types == expected.schema.types, expected.schema
    assert_rows_equal(to_tuples(found), to_tuples(expected))
    return len(found)


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write input tables with their declared schemas, from rows as tuples or dictionaries."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), get_table_path(folder, name))
    return str(folder)


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Rows of the named input table."""
    schema = to_arrow_schema(get_declared_schema(name))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def read_landing_files(data_dir: str, prefix: str) -> dict[str, bytes]:
    """The content of the landing files below a folder, by path."""
    files = pq.read_table(
        get_table_path(data_dir, "landing_files"), columns=["file_path", "file_bytes"]
    )
    return {
        path: content for path, content in to_tuples(files) if path.startswith(prefix)
    }


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """The area under the ROC curve, by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def fit_reference_logistic(
    x: np.ndarray, y: np.ndarray, c: float = 1.0
) -> tuple[np.ndarray, float]:
    """The weights and intercept of L2 logistic regression, by Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1]), 0.0)
    theta = np.zeros(design.shape[1])
    for _ in range(100):
        chance = (1 + np.tanh(design @ theta / 2)) / 2
        gradient = c * design.T @ (chance - y) + penalty * theta
        if np.abs(gradient).max() < 1e-8:
            return theta[:-1], theta[-1]
        curvature = c * (design.T * (chance * (1 - chance))) @ design + np.diag(penalty)
        theta -= np.linalg.solve(curvature, gradient)
    raise AssertionError("Newton's method did not converge.")


def get_executed_plan(df: DataFrame) -> str:
    """The physical plan that computed a result, after adaptive execution has had its say."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue().partition("== Initial Plan ==")[0]
