"""Exact top-k inner product search, using one ball tree per vector shard.

Query blocks are searched against batches of shards that grow eightfold. Results are merged after
each batch, and each query's current kth score becomes the pruning bound for the next. Shards return
only results that beat the bound, so a batch adds few rows per query regardless of its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from tabulark.functions.columns import ColumnOrName, column
from tabulark.llm.balltree import LEAF_SIZE, NO_SCORE, BallTree
from tabulark.llm.execution import materialize
from tabulark.llm.ragged import Ragged
from tabulark.runtime import checkpoint, literal_table, estimate_task_count

SHARD_SIZE = 32_768
BLOCK_SIZE = 8_192

_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_WAVE_GROWTH = 8
_MAX_TASKS = 100_000


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each vector component ``x`` to ``floor(scale * x)``.

    Returns null if the vector is null, contains a null or non-finite component, or has a norm so
    large that its inner products could overflow 64 bits.
    """
    scaled = transform(column(vector), lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < 2.0**62, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return up to ``k`` top matches per ``query_id``, with ``rank``, ``vec_id`` and ``score``.

    Both inputs have an id and an integer vector (see :func:`quantize`). Self-matches are excluded,
    and ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id, vector or
    component are dropped. Duplicate rows in ``vectors`` can each be returned; queries are
    deduplicated by id, keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    valid_queries = _select_valid_vectors(queries, id_col, vector_col).toDF(
        "query_id", "vector"
    )
    valid_queries = materialize(
        "queries",
        valid_queries.groupBy("query_id").agg(F.min("vector").alias("vector")),
    )
    n_blocks = estimate_task_count(spark, valid_queries.count(), block_size)
    n_shards = estimate_task_count(spark, vectors.count(), shard_size)
    valid_queries = valid_queries.withColumn(
        "block", pmod(F.hash("query_id"), lit(n_blocks))
    )
    trees = checkpoint(
        _build_shard_trees(
            _select_valid_vectors(vectors, id_col, vector_col), n_shards, leaf_size
        )
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k = literal_table(spark, [], f"{_RESULT_SCHEMA}, rank int")
    next_shard = 0
    while next_shard < n_shards:
        shard_ids = range(next_shard, min(n_shards, max(1, next_shard * _WAVE_GROWTH)))
        bounded_queries = valid_queries.join(
            top_k.filter(col("rank") == k), "query_id", "left"
        )
        merged = top_k.drop("rank").union(
            _search_wave(trees, bounded_queries, shard_ids, n_blocks, k)
        )
        ranked = merged.withColumn("rank", row_number().over(rank_window))
        top_k = materialize("best", ranked.filter(col("rank") <= k))
        next_shard = shard_ids.stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ids and vectors, dropping rows with a null id, vector or component.

    Exploding a one-element array prevents the filter from evaluating the vector a second time.
    """
    vector = explode(array(column(vector_col).cast("array<long>")))
    rows = df.select(
        column(id_col).cast("long").alias("vec_id"), vector.alias("vector")
    )
    return rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the maximum length)."""
    rows = Ragged.of_lists(vectors)
    matrix = np.zeros((len(rows), max(rows.lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < rows.lengths[:, None]] = rows.values
    return matrix[:, :width]


def _build_shard_trees(vectors: DataFrame, n_shards: int, leaf_size: int) -> DataFrame:
    def build_tree(rows: pa.Table) -> pa.Table:
        tree = BallTree.build(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), leaf_size
        )
        return pa.table({"shard": rows["shard"][:1], "tree": [tree.to_bytes()]})

    sharded = vectors.withColumn("shard", pmod(F.hash("vec_id"), lit(n_shards)))
    grouped = sharded.repartition(min(n_shards, _MAX_TASKS), "shard").groupBy("shard")
    return grouped.applyInArrow(build_tree, "shard int, tree binary")


def _search_wave(
    trees: DataFrame, queries: DataFrame, shard_ids: range, n_blocks: int, k: int
) -> DataFrame:
    """Search the given shards for matches that outrank each query's kth ``score`` and ``vec_id``."""

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        kth_scores = block["score"].fill_null(NO_SCORE).to_numpy()[:, None]
        kth_ids = block["vec_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[:, None]
        scores = np.repeat(kth_scores, k, axis=1)
        vec_ids = np.repeat(kth_ids, k, axis=1)
        if len(shard) and len(block):
            tree = BallTree.from_bytes(shard["tree"][0].as_py())
            tree.improve(
                query_ids,
                _to_padded_matrix(block["vector"], tree.points.shape[1]),
                scores,
                vec_ids,
            )
        updated = np.nonzero((scores != kth_scores) | (vec_ids != kth_ids))
        return pa.table(
            {
                "query_id": query_ids[updated[0]],
                "vec_id": vec_ids[updated],
                "score": scores[updated],
            }
        )

    def replicate_and_group(df: DataFrame, key_col: str, keys: range) -> GroupedData:
        replicated = df.withColumn(
            key_col, explode(sequence(lit(keys[0]), lit(keys[-1])))
        )
        n_partitions = min(len(shard_ids) * n_blocks, _MAX_TASKS)
        return replicated.repartition(n_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    tree_groups = replicate_and_group(
        trees.filter(col("shard").between(shard_ids[0], shard_ids[-1])),
        "block",
        range(n_blocks),
    )
    return tree_groups.cogroup(
        replicate_and_group(queries, "shard", shard_ids)
    ).applyInArrow(search_shard, _RESULT_SCHEMA)
