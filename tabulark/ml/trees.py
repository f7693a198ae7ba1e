"""Array-backed decision trees, with the feature binning and histograms used to train them.

Spark ML keeps one object per training row on the executors and one per node in a single process.
For cases where either uses too much memory, this module stores each feature value in one byte
and each node as a few numbers.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import ArrayType

from tabulark.functions.matrices import to_matrix
from tabulark.functions.splits import SEED

BINS = 32
# Precomputed Poisson(1) quantiles, so drawing a bootstrap weight is a single lookup.
BOOTSTRAP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

_THRESHOLD_SAMPLE_SIZE = 10_000
_BATCHES_PER_BLOCK = 8
_MAX_COLLECTED_VALUES = 8_000_000
_ROUNDING_TOLERANCE = 1e-12
_MASKED_LEVELS = 8
_REUSED_BYTES = 31 * 2**20


class NodeSplits(NamedTuple):
    """The best split of each node (``slot``) that has a split with positive gain.

    ``lefts`` and ``wholes`` hold the weight and label sum of the left child and of the parent
    node, respectively.
    """

    slot: np.ndarray
    choice: np.ndarray
    last_bin: np.ndarray
    gain: np.ndarray
    lefts: np.ndarray
    wholes: np.ndarray


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays in level order, with right children at ``left + 1``.

    A leaf is its own left child and has an infinite threshold. ``value`` is the mean label of a
    node's ``size`` rows, and ``gain`` is the reduction in squared error from its split.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    level: np.ndarray
    size: np.ndarray
    value: np.ndarray

    @classmethod
    def leaves(
        cls, sizes: np.ndarray, sums: np.ndarray, level: int = 0, first_id: int = 0
    ) -> Tree:
        """Create leaf nodes with consecutive IDs starting at ``first_id``."""
        zeros = np.zeros(len(sizes), dtype=np.intp)
        values = sums / np.maximum(sizes, 1)
        node_ids = first_id + np.arange(len(sizes))
        return cls(
            zeros, zeros + np.inf, node_ids, zeros + 0.0, zeros + level, sizes, values
        )

    def lowest(self) -> np.ndarray:
        """Return the IDs of the nodes at the deepest level."""
        return np.flatnonzero(self.level == self.level[-1])

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf ID for each row of a feature matrix."""
        return traverse_tree(
            rows, self.feature, self.threshold, self.left, self.level[-1]
        )

    def cut(self, depth: int) -> Tree:
        """Return a copy of the tree pruned to ``depth``."""
        pruned = Tree(*(field[self.level <= depth] for field in self))
        leaves = np.flatnonzero(pruned.level == depth)
        pruned.threshold[leaves], pruned.left[leaves], pruned.gain[leaves] = (
            np.inf,
            leaves,
            0.0,
        )
        return pruned

    def split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        histograms: np.ndarray,
        min_leaf_rows: int,
    ) -> Tree:
        """Split the given deepest-level nodes by maximum gain, using :func:`build_histograms` output.

        For 0/1 labels, minimising squared error is equivalent to minimising Gini impurity.
        """
        cumulative = histograms.cumsum(axis=3)
        gains = _compute_split_gains(*cumulative, *cumulative[..., -1:], min_leaf_rows)
        choice, last_bin = np.divmod(gains.reshape(len(nodes), -1).argmax(axis=1), BINS)
        gain = gains[np.arange(len(nodes)), choice, last_bin]
        idx = np.flatnonzero(gain > _ROUNDING_TOLERANCE)
        left_sums, node_sums = (
            cumulative[:, idx, choice[idx], end] for end in (last_bin[idx], -1)
        )
        splits = NodeSplits(
            idx, choice[idx], last_bin[idx], gain[idx], left_sums, node_sums
        )
        return self.divide(nodes[idx], features[idx, choice[idx]], splits)

    def divide(
        self, nodes: np.ndarray, features: np.ndarray, splits: NodeSplits
    ) -> Tree:
        """Return a new tree with each given deepest-level node split into two children."""
        parents = Tree(*map(np.copy, self))
        children = parents.sprout(nodes, features, splits, len(self.left))
        return Tree(*map(np.concatenate, zip(parents, children)))

    def sprout(
        self, nodes: np.ndarray, features: np.ndarray, splits: NodeSplits, first_id: int
    ) -> Tree:
        """Apply the splits in place and return the child nodes, numbered from ``first_id``."""
        child_sums = np.stack(
            [splits.lefts, splits.wholes - splits.lefts], axis=2
        ).reshape(2, -1)
        children = Tree.leaves(*child_sums, self.level[-1] + 1, first_id)
        self.feature[nodes], self.threshold[nodes] = features, splits.last_bin
        self.left[nodes], self.gain[nodes] = children.left[::2], splits.gain
        return children


class LeafRouter:
    """Routes batches of rows to their leaves in multiple trees.

    Each distinct split in the upper levels is evaluated once over a whole column. Node membership
    is then tracked as a bitmask with one bit per row, which avoids per-row lookups at those levels.
    """

    def __init__(self, trees: Sequence[Tree]):
        self.trees = trees
        self._tests = {}
        self._tops = []
        for tree in trees:
            nodes, levels = np.zeros(1, dtype=np.intp), []
            for _ in range(min(tree.level[-1], _MASKED_LEVELS)):
                splits = zip(
                    tree.feature[nodes].tolist(), tree.threshold[nodes].tolist()
                )
                levels.append(
                    [
                        self._tests.setdefault(split, len(self._tests))
                        for split in splits
                    ]
                )
                left_ids = tree.left[nodes]
                nodes = np.concatenate([left_ids, left_ids + (left_ids != nodes)])
            self._tops.append((list(map(np.array, levels)), nodes))

    def __call__(
        self, columns: np.ndarray, answers: Sequence[np.ndarray] | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the rows' leaf IDs for each tree, given a matrix of shape (features, rows).

        If ``answers`` provides per-node values for each tree, yield the leaves' values instead.
        """
        n, splits = columns.shape[1], self._tests
        if columns.dtype == np.uint8:
            splits = [
                (feature, int(min(last_bin, BINS))) for feature, last_bin in splits
            ]
        split_masks = np.array(
            [np.packbits(columns[feature] > threshold) for feature, threshold in splits]
        )
        answers = answers or [np.arange(len(tree.left)) for tree in self.trees]
        for tree, (levels, frontier), outputs in zip(self.trees, self._tops, answers):
            paths = _compute_path_bits(split_masks, levels, n)
            if tree.level[-1] == len(levels):
                yield take_clipped(outputs[frontier], paths)
                continue
            nodes = take_clipped(frontier, paths)
            for _ in range(tree.level[-1] - len(levels)):
                values = take_clipped(
                    columns.ravel(),
                    take_clipped(tree.feature * n, nodes) + np.arange(n),
                )
                nodes = take_clipped(tree.left, nodes) + (
                    values > take_clipped(tree.threshold, nodes)
                )
            yield take_clipped(outputs, nodes)

    def total(self, columns: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees."""
        return sum(self(columns, [tree.value for tree in self.trees]))


def _compute_path_bits(
    split_masks: np.ndarray, levels: Sequence[np.ndarray], n: int
) -> np.ndarray:
    """Encode each row's path as one bit per level, set where it takes the right branch."""
    node_masks = np.empty((2 ** len(levels), (n + 7) // 8), np.uint8)
    paths = np.zeros(n, np.uint8)
    node_masks[0] = 255
    for split_ids in levels:
        left = node_masks[: len(split_ids)]
        right = node_masks[len(split_ids) : 2 * len(split_ids)]
        split_masks.take(split_ids, axis=0, out=right, mode="clip")
        right &= left
        left ^= right
        paths += np.unpackbits(np.bitwise_or.reduce(right), count=n) * len(split_ids)
    return paths


class TrainingBlockCache:
    """Manages caching and checkpointing of the ``blocks`` RDD across training steps.

    Each version must be materialised before advancing to the next. Caching costs more than
    recomputing a cheap step, so the RDD is only persisted periodically.
    """

    def __init__(
        self, blocks: RDD, cache_interval: int = 1, checkpoint_interval: int = 1
    ):
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._copies, self._steps = [self.blocks], 0
        self._periods = cache_interval, checkpoint_interval

    def advance(self, update: Callable) -> None:
        """Advance one training step by applying ``update`` to every block."""
        while len(self._copies) > 1:
            self._copies.pop(0).unpersist()
        self.blocks, self._steps = self.blocks.map(update), self._steps + 1
        should_cache, should_checkpoint = (
            self._steps % period == 0 for period in self._periods
        )
        if should_cache or should_checkpoint:
            self._copies.append(self.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if should_checkpoint:
            self.blocks.checkpoint()

    def close(self) -> None:
        """Unpersist the cached RDDs to free executor memory."""
        for blocks in self._copies:
            blocks.unpersist()


@cache
def reuse_freed_memory() -> None:
    """Prime the allocator to reuse memory instead of requesting new OS pages for every block.

    The C allocator retains free memory up to twice the size of the largest array freed so far.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def take_clipped(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take elements along the last axis. Clipping indices is much faster than bounds checking."""
    return values.take(indices, axis=-1, mode="clip")


def traverse_tree(
    rows: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the node that each matrix row reaches after ``depth`` steps from the root."""
    values = rows.ravel()
    offsets = np.arange(len(rows)) * rows.shape[1]
    nodes = np.zeros(len(rows), dtype=np.intp)
    for _ in range(depth):
        goes_right = take_clipped(
            values, offsets + take_clipped(feature, nodes)
        ) > take_clipped(threshold, nodes)
        nodes = take_clipped(left, nodes) + goes_right
    return nodes


def build_histograms(
    columns: Iterable[np.ndarray],
    slots: np.ndarray,
    n_slots: int,
    *stats: np.ndarray | None,
) -> np.ndarray:
    """Sum each per-row statistic, such as weight or weighted label, by node slot, column and bin."""
    offsets, sums = slots * BINS, []
    for bins in columns:
        indices = offsets + bins
        sums.append([np.bincount(indices, stat, n_slots * BINS) for stat in stats])
    shape = len(sums), len(stats), n_slots, BINS
    return np.array(sums, dtype=float).reshape(shape).transpose(1, 2, 0, 3)


def find_best_splits(
    bin_ids: np.ndarray,
    weights: np.ndarray,
    label_sums: np.ndarray,
    n_candidates: int,
    n_bins: int,
    min_leaf_rows: int,
) -> NodeSplits:
    """Find the same splits as :meth:`Tree.split` from sparse, integer-valued histograms.

    ``bin_ids`` holds the ascending flat indices of the non-empty bins, ordered by node and then
    by feature. Small nodes populate only a few bins.
    """
    columns = bin_ids // n_bins
    bounds = _find_run_boundaries(columns)
    cumulative = np.zeros((2, len(bin_ids) + 1))
    weights.cumsum(out=cumulative[0, 1:])
    label_sums.cumsum(out=cumulative[1, 1:])
    lengths = bounds[1:] - bounds[:-1]
    boundary_sums = take_clipped(cumulative, bounds)
    node_sums = (boundary_sums[:, 1:] - boundary_sums[:, :-1]).repeat(lengths, axis=1)
    left_sums = cumulative[:, 1:] - boundary_sums[:, :-1].repeat(lengths, axis=1)
    gains = _compute_split_gains(*left_sums, *node_sums, min_leaf_rows)

    slots = columns // n_candidates
    best_gains = np.zeros(slots[-1] + 1)
    np.maximum.at(best_gains, slots, gains)
    (idx,) = (
        (gains == take_clipped(best_gains, slots)) & (gains > _ROUNDING_TOLERANCE)
    ).nonzero()
    idx = idx[_find_run_boundaries(slots[idx])[:-1]]
    choice = columns[idx] % n_candidates
    last_bin = bin_ids[idx] % n_bins
    return NodeSplits(
        slots[idx],
        choice,
        last_bin,
        gains[idx],
        take_clipped(left_sums, idx),
        take_clipped(node_sums, idx),
    )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def _compute_split_gains(
    n_left: np.ndarray,
    left_sum: np.ndarray,
    n: np.ndarray,
    total: np.ndarray,
    min_leaf_rows: int,
) -> np.ndarray:
    gains = (left_sum * n - total * n_left) ** 2 / np.maximum(
        n * n_left * (n - n_left), 1
    )
    return gains * ((n_left >= min_leaf_rows) & (n_left <= n - min_leaf_rows))


def find_rows_in_leaves(
    tree: Tree, nodes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows in the given leaves, and each row's leaf position in ``nodes``."""
    slots = np.full(len(tree.left), -1)
    slots[nodes] = np.arange(len(nodes))
    slots = take_clipped(slots, tree.locate(rows))
    row_indices = np.flatnonzero(slots >= 0)
    return row_indices, take_clipped(slots, row_indices)


def sample_features(
    rng: np.random.Generator, n_nodes: int, n_features: int, count: int
) -> np.ndarray:
    """Sample ``count`` feature indices per node without replacement, sorted in ascending order."""
    return np.sort(rng.random((n_nodes, n_features)).argsort(axis=1)[:, :count], axis=1)


def fit_bin_thresholds(df: DataFrame, n_rows: int) -> np.ndarray:
    """Estimate each feature's upper bin edges from a sample of the rows, as Spark ML does."""
    sample = df.sample(min(1.0, _THRESHOLD_SAMPLE_SIZE / n_rows), SEED).select(
        _values(df)
    )
    columns = to_matrix(sample.toArrow().column(0)).T
    thresholds = np.full((len(columns), BINS), np.inf)
    for edges, values in zip(thresholds, columns):
        distinct, counts = np.unique(values, return_counts=True)
        split_idx = np.arange(len(distinct) - 1)
        if len(distinct) > BINS:
            # Cap the counts, since even a very frequent value can occupy only one bin.
            cumulative = counts.clip(max=len(values) / BINS).cumsum()
            split_idx = np.intersect1d(
                split_idx,
                cumulative.searchsorted(cumulative[-1] * np.arange(1, BINS) / BINS),
            )
        edges[: len(split_idx)] = (distinct[split_idx] + distinct[split_idx + 1]) / 2
    return thresholds


def build_binned_blocks(df: DataFrame, thresholds: np.ndarray) -> DataFrame:
    """Bin ``features`` and pack them with ``label`` into ``bins`` and ``labels`` per ``block``."""

    def bin_batch(batch: pa.RecordBatch) -> tuple[int, bytes, bytes]:
        columns = zip(thresholds, to_matrix(pa.chunked_array([batch["values"]])).T)
        bins = np.column_stack(
            [edges.searchsorted(x).astype(np.uint8) for edges, x in columns]
        )
        labels = batch["label"].to_numpy(zero_copy_only=False)
        return batch["row"][0].as_py(), bins.tobytes(), labels.tobytes()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for chunk in batched(map(bin_batch, batches), _BATCHES_PER_BLOCK):
            first_row_ids, bins, labels = zip(*chunk)
            packed = {"bins": [b"".join(bins)], "labels": [b"".join(labels)]}
            yield pa.record_batch({"block": first_row_ids[:1], **packed})

    # Spark converts a single array column to Arrow faster than one column per feature.
    indexed_df = df.select(monotonically_increasing_id(), _values(df), "label")
    schema = "block long, bins binary, labels binary"
    return indexed_df.toDF("row", "values", "label").mapInArrow(pack_blocks, schema)


def unpack_bins(buffer: bytes, n_features: int) -> np.ndarray:
    """Decode packed bin indices into a matrix of shape (rows, features)."""
    return np.frombuffer(buffer, np.uint8).reshape(-1, n_features)


def sum_arrays(arrays: RDD, size: int) -> np.ndarray:
    """Sum arrays of ``size`` elements, using ``treeReduce`` if there is too much to collect."""
    if arrays.getNumPartitions() * size <= _MAX_COLLECTED_VALUES:
        return arrays.reduce(operator.add)
    return arrays.treeReduce(operator.add, depth=3)


def _values(df: DataFrame) -> Column:
    """Return ``features`` as an array column, converting from an ML vector if needed."""
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    return col("features") if is_array else vector_to_array("features")
