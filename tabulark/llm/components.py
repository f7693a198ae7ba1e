"""Distributed connected components for graphs too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tabulark.llm.execution import materialize
from tabulark.runtime import estimate_task_count

EDGES = "node long, root long"
EDGES_PER_TASK = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` has the same two columns and is treated as undirected. Each iteration contracts every
    partition's edges into stars, then repoints each edge at its root's root (pointer jumping). A
    task emits one edge per node, and the join on ``root`` can be split, so a giant component does
    not overload any single task.
    """
    edges = materialize(
        "edges", edges.filter(col("node") != col("root")).select("node", "root")
    )
    num_partitions = estimate_task_count(
        edges.sparkSession, edges.count(), edges_per_task
    )
    partitioned_df = edges.repartition(num_partitions, "node", "root")
    while True:
        stars_df = materialize(
            "stars", partitioned_df.mapInArrow(_contract_partition, EDGES)
        )
        if _are_disjoint(stars_df):
            return stars_df
        parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        relinked_df = stars_df.join(parents_df, "root", "left").select(
            "node", coalesce("above", "root")
        )
        partitioned_df = relinked_df.toDF("node", "root").repartition(
            num_partitions, "node"
        )


def contract_edges(chunks: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Contract ``chunks`` into stars rooted at their smallest nodes, preserving connectivity.

    The buffer is flushed periodically to bound memory use.
    """
    buffer, edge_count = [], 0
    for chunk in chunks:
        buffer.append(np.stack(chunk))
        edge_count += len(chunk[0])
        if edge_count > 2 * EDGES_PER_TASK:
            yield _to_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _to_star_edges(np.hstack(buffer))


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "root": nodes[roots[leaves]]})


def _are_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is a leaf of another star."""
    endpoints_df = stars_df.select("node", lit(1).alias("hangs")).union(
        stars_df.select("root", lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("uses")
    )
    return degrees_df.filter((col("hangs") == 1) & (col("uses") > 1)).count() == 0
