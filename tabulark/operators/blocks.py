"""Single-pass and multi-pass distributed aggregation over Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.runtime import checkpoint

_FAN_IN = 16

# A sparse vector of sums, as (indices, values).
SparseSums = tuple[np.ndarray, np.ndarray]


def sum_by_index(indices: np.ndarray, values: np.ndarray) -> SparseSums:
    """Sum the values for each distinct index."""
    distinct, inverse = np.unique(indices, return_inverse=True)
    return distinct, np.bincount(inverse, values)


def sum_batches(
    df: DataFrame, agg_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return the flattened element-wise sum of ``agg_fn`` over all batches.

    ``agg_fn`` must return arrays of equal length. The result is empty if ``df`` has no rows.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(agg_fn, batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"at": np.arange(total.size), "sum": total.ravel().astype(float)}
            )

    totals = (
        df.mapInArrow(sum_partition, "at long, sum double")
        .groupBy("at")
        .agg(F.sum("sum"))
    )
    return totals.toArrow().sort_by("at").column(1).to_numpy()


def store_batches(
    df: DataFrame, prepare: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Checkpoint one prepared Arrow ``batch`` per row to avoid converting rows on every pass."""

    def serialize(batch: pa.RecordBatch) -> pa.RecordBatch:
        stream = batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()
        return pa.record_batch({"batch": [stream]})

    return checkpoint(
        df.mapInArrow(
            lambda batches: map(serialize, map(prepare, batches)), "batch binary"
        )
    )


def sum_stored_sparse(
    batches_df: DataFrame, agg_fn: Callable[[pa.RecordBatch], SparseSums]
) -> SparseSums:
    """Sum the sparse results of ``agg_fn`` over the batches from :func:`store_batches`."""
    partials = batches_df.rdd.map(
        lambda row: agg_fn(pa.ipc.open_stream(row.batch).read_next_batch())
    )
    depth = max(1, math.ceil(math.log(partials.getNumPartitions() or 1, _FAN_IN)))
    return partials.treeAggregate(
        (np.zeros(0, dtype=int), np.zeros(0)),
        _merge_sparse_sums,
        _merge_sparse_sums,
        depth,
    )


def sum_stored_dense(
    batches_df: DataFrame, agg_fn: Callable[[pa.RecordBatch], SparseSums], size: int
) -> np.ndarray:
    """Aggregate like :func:`sum_stored_sparse`, but into a dense array to avoid sorting.

    An array of ``size`` elements must fit in memory. ``agg_fn`` may return duplicate indices.
    Each task emits only its non-zero sums.
    """

    def accumulate(partials: Iterable[SparseSums]) -> np.ndarray:
        sums = np.zeros(size)
        for indices, values in partials:
            np.add.at(sums, indices, values.view(sums.dtype))
        return sums

    def merge_partition(partials: Iterable[SparseSums]) -> Iterator[SparseSums]:
        sums = accumulate(partials)
        indices = np.flatnonzero(sums != 0)
        yield indices.astype(np.min_scalar_type(size)), sums[indices]

    partials = batches_df.rdd.map(
        lambda row: agg_fn(pa.ipc.open_stream(row.batch).read_next_batch())
    )
    partials = partials.mapPartitions(merge_partition)
    while (n_partitions := partials.getNumPartitions()) > _FAN_IN:
        keyed = partials.mapPartitionsWithIndex(
            lambda idx, sums: zip(repeat(idx // _FAN_IN), sums)
        )
        partials = (
            keyed.partitionBy(math.ceil(n_partitions / _FAN_IN), int)
            .values()
            .mapPartitions(merge_partition)
        )
    return accumulate(partials.collect())


def _merge_sparse_sums(left: SparseSums, right: SparseSums) -> SparseSums:
    return (
        sum_by_index(*map(np.concatenate, zip(left, right))) if len(left[0]) else right
    )
