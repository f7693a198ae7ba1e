"""Tests for similarity operators against brute-force and dense reference implementations."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabulark.operators import cooccurrence
from tabulark.operators.baselines import fit_baselines
from tabulark.operators.blocks import (
    sum_by_index,
    store_batches,
    sum_batches,
    sum_stored_sparse,
)
from tabulark.operators.cooccurrence import compute_cooccurrence_sums
from tabulark.runtime import literal_table
from tests.support import assert_rows_equal, get_executed_plan, to_tuples


def make_points_df(spark, points: np.ndarray):
    return literal_table(
        spark, enumerate(points.tolist()), "id bigint, point array<double>"
    )


def make_matrix_entries_df(spark, matrix: np.ndarray):
    entries = [
        (item, user, value) for (item, user), value in np.ndenumerate(matrix) if value
    ]
    return literal_table(spark, entries, "item int, user int, value double")


def brute_force_search(
    queries: np.ndarray, points: np.ndarray, k: int, max_distance: float = np.inf
) -> list[tuple]:
    neighbors = []
    for query_id, distances in enumerate(
        np.linalg.norm(queries[:, None] - points, axis=2)
    ):
        nearest = np.argsort(distances.round(9), kind="stable")[:k].tolist()
        neighbors += [
            (query_id, i, distances[i], rank)
            for rank, i in enumerate(nearest, 1)
            if distances[i] <= max_distance
        ]
    return neighbors


def generate_skewed_points(seed: int, n: int) -> np.ndarray:
    """Generate n identical points, n grid points with tied distances and n heavy-tailed points."""
    rng = np.random.default_rng(seed)
    parts = [
        np.ones((n, 4)),
        rng.integers(0, 4, (n, 4)) / 10,
        rng.standard_cauchy((n, 4)),
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize("long_history", [1_000, 12, 1])
def test_cooccurrence_sums_are_independent_of_long_history_threshold(
    spark, long_history
):
    rng = np.random.default_rng(0)
    density = np.append([0.8, 0.5, 0.5], np.full(60, 0.1))
    matrix = rng.normal(size=(50, 63)) * (rng.random((50, 63)) < density)
    expected = []
    for (i, a), (j, b) in combinations(enumerate(matrix), 2):
        co_rated = a * b != 0
        if co_rated.sum() >= 2:
            expected.append(
                (i, j, int(co_rated.sum()), a @ b, a**2 @ co_rated, b**2 @ co_rated)
            )
    entries_df = make_matrix_entries_df(spark, matrix)
    assert_rows_equal(compute_cooccurrence_sums(entries_df, long_history), expected)

    expected_filtered = [row for row in expected if {1, 4} & set(row[:2])]
    assert 0 < len(expected_filtered) < len(expected)
    assert_rows_equal(
        compute_cooccurrence_sums(entries_df, long_history, col("item").isin(1, 4)),
        expected_filtered,
    )


def test_pairs_are_shuffled_only_for_skewed_items(spark, monkeypatch):
    rng = np.random.default_rng(0)
    density = np.append(1.0, np.full(19, 0.2))[:, None]
    entries_df = make_matrix_entries_df(
        spark, rng.normal(size=(20, 80)) * (rng.random((20, 80)) < density)
    )
    pair_shuffle_pattern = r"hashpartitioning\(item_a#\d+, item_b"
    unshuffled_df = compute_cooccurrence_sums(entries_df)
    assert not re.search(pair_shuffle_pattern, get_executed_plan(unshuffled_df))

    monkeypatch.setattr(cooccurrence, "_PAIRS_PER_TASK", 200)
    shuffled_df = compute_cooccurrence_sums(entries_df)
    assert re.search(pair_shuffle_pattern, get_executed_plan(shuffled_df))
    assert_rows_equal(shuffled_df, to_tuples(unshuffled_df))


def test_baselines_match_dense_alternating_least_squares(spark):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 6, (20, 30)) * (rng.random((20, 30)) < 0.5)
    is_rated, user_bias = matrix > 0, np.zeros(30)
    centered = matrix - matrix[is_rated].mean()
    for _ in range(5):
        item_bias = ((centered - user_bias) * is_rated).sum(axis=1) / (
            10 + is_rated.sum(axis=1)
        )
        user_bias = ((centered.T - item_bias).T * is_rated).sum(axis=0) / (
            15 + is_rated.sum(axis=0)
        )

    baselines = fit_baselines(make_matrix_entries_df(spark, matrix), 5)
    assert_rows_equal(
        baselines.items, zip(range(20), is_rated.sum(axis=1).tolist(), item_bias)
    )
    assert_rows_equal(
        baselines.users, zip(range(30), is_rated.sum(axis=0).tolist(), user_bias)
    )


def test_longest_user_history_generates_no_extra_candidate_pairs(spark, monkeypatch):
    matrix = np.column_stack([np.ones(410), np.eye(10).repeat(41, axis=0)])
    original_in_tiles = cooccurrence._in_tiles
    captured = []
    monkeypatch.setattr(
        cooccurrence,
        "_in_tiles",
        lambda *args: captured.append(original_in_tiles(*args)) or captured[0],
    )
    pair_count = compute_cooccurrence_sums(
        make_matrix_entries_df(spark, matrix), long_history=40
    ).count()
    assert captured[0].count() == pair_count == 10 * 41 * 40 // 2


def test_dense_and_sparse_batch_sums(spark):
    def compute_histogram(batch) -> np.ndarray:
        return np.bincount(batch["id"].to_numpy() % 3, minlength=3)

    def count_by_parity(batch):
        return sum_by_index(batch["id"].to_numpy() % 2 * 10**12, np.ones(len(batch)))

    df = spark.range(100, numPartitions=20)
    assert list(sum_batches(df, compute_histogram)) == [34, 33, 33]
    assert list(sum_batches(spark.range(0), compute_histogram)) == []
    stored_batches = store_batches(df, lambda batch: batch)
    assert dict(zip(*sum_stored_sparse(stored_batches, count_by_parity))) == {
        0: 50,
        10**12: 50,
    }
