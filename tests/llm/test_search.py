"""Test top-k inner product search against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tabulark.llm import sql
from tabulark.llm.balltree import NO_SCORE, BallTree
from tabulark.llm.jobs import nearest_embeddings
from tabulark.llm.search import quantize, top_inner_products
from tabulark.runtime import literal_table
from tests.support import assert_matches_sql, to_tuples


def make_vectors_df(spark, rows):
    conflicting_columns = {
        name: lit("other") for name in ("score", "rank", "shard", "block", "query_id")
    }
    return literal_table(spark, rows, "vec_id long, vector array<long>").withColumns(
        conflicting_columns
    )


def reference_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)


def test_job_matches_sql(spark, medium_dir):
    actual = nearest_embeddings(spark, medium_dir)
    assert assert_matches_sql(actual, sql.NEAREST_EMBEDDINGS, medium_dir) > 0


def test_ties_duplicates_and_edge_case_vectors_over_three_rounds(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.integers(-3, 4, (200, 4)).tolist(), *[[3, 3, 0, 1]] * 100]
    vectors += [
        [],
        [0, 0, 0, 0],
        [2],
        [1, 1, 1, 1, 9],
        [2**30 + 1, 0, 0, 1],
        [2**30, 0, 0, 1],
    ]
    rows = list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors))
    queries = rows[::9] + rows[-6:]
    invalid_rows = [(None, [9] * 4), (900, None), (901, [9, None])]
    actual = top_inner_products(
        make_vectors_df(spark, [*queries, queries[0], *invalid_rows]),
        make_vectors_df(spark, rows + invalid_rows),
        k=4,
        shard_size=30,
        block_size=400,
        leaf_size=4,
    )
    assert sorted(to_tuples(actual)) == reference_top_k(queries, rows, 4)


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(1, [1]), (2, [-1]), (3, [0])]])
def test_fewer_vectors_than_k(spark, rows):
    df = make_vectors_df(spark, rows)
    assert sorted(to_tuples(top_inner_products(df, df, 5))) == reference_top_k(
        rows, rows, 5
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [None], [float("nan")], [float("-inf")], [1e30]]
    df = literal_table(spark, zip(vectors), "embedding array<float>")
    assert to_tuples(df.select(quantize("embedding", 256))) == [
        ([128, -1],),
        ([],),
        *[(None,)] * 5,
    ]


def test_bounds_and_shared_kth_score_prune_search():
    rng = np.random.default_rng(2)
    points = rng.integers(-999, 999, (20, 8)).repeat(200, axis=0) + rng.integers(
        -9, 9, (4000, 8)
    )
    tree = BallTree.from_bytes(BallTree.build(np.arange(4000), points, 16).to_bytes())

    def count_inner_products(kth_score: int) -> int:
        scores = np.full((1, 3), kth_score)
        neighbor_ids = np.full((1, 3), -1)
        return tree.improve(np.array([0]), points[:1], scores, neighbor_ids)

    assert 0 < count_inner_products(NO_SCORE) < 1000
    assert count_inner_products(10**9) == 0
