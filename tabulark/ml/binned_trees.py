"""Histogram-based trees and forests that use one byte per feature to keep large tables in memory.

A group of trees takes one pass per level, in which Spark sums the targets by node, feature and
bin. Only the smaller sibling's histogram is computed; the other is derived by subtracting it from
the parent's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tabulark.functions.splits import SEED
from tabulark.ml.trees import (
    BINS,
    BOOTSTRAP,
    TrainingBlockCache,
    LeafRouter,
    Tree,
    build_binned_blocks,
    sample_features,
    fit_bin_thresholds,
    build_histograms,
    take_clipped,
    reuse_freed_memory,
    sum_arrays,
    unpack_bins,
)
from tabulark.runtime import checkpoint, map_concurrently, estimate_task_count

_CELLS_PER_TASK = 300_000_000
_SUMS_PER_PASS = 2_500_000
_BLOCKS_PER_FOREST_BLOCK = 4
_GROUPS_AT_ONCE = 3


class Block(NamedTuple):
    """A batch of binned rows in feature-major layout, with the targets for the next trees."""

    number: int
    bins: np.ndarray
    targets: np.ndarray
    margins: np.ndarray | float = 0.0


class PackedRows(NamedTuple):
    """Checkpointed blocks of binned rows that can be reused across fits."""

    thresholds: np.ndarray
    stored: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, n: int, thresholds: np.ndarray | None = None
    ) -> PackedRows:
        """Bin and pack ``n`` rows of ``label`` and ``features``, fitting thresholds if omitted."""
        thresholds = fit_bin_thresholds(rows, n) if thresholds is None else thresholds
        blocks = build_binned_blocks(
            rows.select("features", col("label").cast("double")), thresholds
        )
        n_partitions = estimate_task_count(
            rows.sparkSession, n * len(thresholds), _CELLS_PER_TASK
        )
        return cls(thresholds, checkpoint(blocks.repartition(n_partitions)))

    def blocks(self, merge_factor: int = 1) -> RDD:
        """Unpack the stored blocks in groups of ``merge_factor``, using the labels as targets."""
        width = len(self.thresholds)

        def unpack_partition(partition: Iterable[Row]) -> Iterator[Block]:
            for batch in batched(partition, merge_factor):
                bins = unpack_bins(b"".join(row.bins for row in batch), width)
                labels = np.frombuffer(b"".join(row.labels for row in batch))
                yield Block(batch[0].block, np.ascontiguousarray(bins.T), labels)

        return self.stored.rdd.mapPartitions(unpack_partition)

    def unbinned(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to raw feature values."""
        split_bins = tree.threshold.clip(max=BINS - 1).astype(int)
        return tree._replace(threshold=self.thresholds[tree.feature, split_bins])

    def binned(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds to bin indices; the inverse of :meth:`unbinned`."""
        split_bins = (self.thresholds[tree.feature] < tree.threshold[:, None]).sum(
            axis=1
        )
        return tree._replace(
            threshold=np.where(tree.threshold < np.inf, split_bins, np.inf)
        )

    def errors(
        self,
        predictors: Sequence[Callable[[np.ndarray], np.ndarray]],
        low: float,
        high: float,
    ) -> tuple:
        """Return the row count followed by each predictor's RMSE on the binned rows.

        Predictions are clipped to ``[low, high]`` first.
        """

        def sum_squared_errors(block: Block) -> np.ndarray:
            reuse_freed_memory()
            errors = (
                predict(block.bins).clip(low, high) - block.targets
                for predict in predictors
            )
            return np.array(
                [len(block.targets), *(np.square(error).sum() for error in errors)]
            )

        n, *sse = (
            self.blocks()
            .map(sum_squared_errors)
            .fold(np.zeros(len(predictors) + 1), np.add)
        )
        return int(n), *(math.sqrt(total / n) if n else None for total in sse)


class GrowthConfig(NamedTuple):
    """Tree training settings. ``sample`` maps a tree ID and a block to per-row sample counts."""

    width: int
    max_depth: int
    min_leaf_rows: int
    n_features: int
    sample: Callable[[int, Block], np.ndarray] | None = None
    seed: int = SEED


def fit_binned_forest(
    rows: PackedRows,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int = 1,
    n_features: int | None = None,
    seed: int = SEED,
) -> list[Tree]:
    """Fit squared-error regression trees, using bootstrap samples if ``n_trees > 1``.

    Each split considers ``n_features`` features, or all of them by default.
    """

    def draw_bootstrap_weights(tree: int, block: Block) -> np.ndarray:
        n = len(block.targets)
        random_bits = np.random.PCG64([seed, 1, tree, block.number]).random_raw(
            n // 4 + 1
        )
        return take_clipped(BOOTSTRAP, random_bits.view(np.uint16)[:n])

    width = len(rows.thresholds)
    sampler = draw_bootstrap_weights if n_trees > 1 else None
    growth = GrowthConfig(
        width, max_depth, min_leaf_rows, n_features or width, sampler, seed
    )
    sums_per_tree = 2 ** max(max_depth - 1, 1) * width * BINS
    groups = batched(range(n_trees), max(1, _SUMS_PER_PASS // sums_per_tree))
    with closing(TrainingBlockCache(rows.blocks(_BLOCKS_PER_FOREST_BLOCK))) as cache:
        grow_group = partial(grow, cache.blocks, growth=growth)
        fitted = map_concurrently(
            rows.stored.sparkSession, grow_group, groups, _GROUPS_AT_ONCE
        )
    return [rows.unbinned(tree) for trees in fitted for tree in trees]


def grow(blocks: RDD, numbers: Sequence[int], growth: GrowthConfig) -> list[Tree]:
    """Grow one tree per ID in ``numbers`` in shared passes. Each ID seeds that tree's RNG."""
    rngs = {
        tree_id: np.random.default_rng([growth.seed, 2, tree_id]) for tree_id in numbers
    }
    trees = dict.fromkeys(numbers, Tree.leaves(np.zeros(1), np.zeros(1)))
    hists = _compute_leaf_histograms(
        blocks, trees, dict.fromkeys(numbers, np.arange(1)), growth
    )
    trees = {
        tree_id: Tree.leaves(*hists[tree_id][:, :, 0].sum(axis=2))
        for tree_id in numbers
    }
    for level in range(1, growth.max_depth + 1):
        smaller_children, parent_hists = {}, {}
        for tree_id, hist in hists.items():
            nodes = trees[tree_id].lowest()
            features = sample_features(
                rngs[tree_id], len(nodes), growth.width, growth.n_features
            )
            candidates = hist[:, np.arange(len(nodes))[:, None], features]
            tree = trees[tree_id] = trees[tree_id].split(
                nodes, features, candidates, growth.min_leaf_rows
            )
            if tree.level[-1] == level < growth.max_depth:
                left_ids = tree.lowest()[::2]
                smaller_children[tree_id] = left_ids + (
                    tree.size[left_ids + 1] < tree.size[left_ids]
                )
                parent_hists[tree_id] = hist[:, tree.left[nodes] != nodes]
        if not smaller_children:
            break
        hists = {
            tree_id: hist.repeat(2, axis=1) for tree_id, hist in parent_hists.items()
        }
        for tree_id, child_hist in _compute_leaf_histograms(
            blocks, trees, smaller_children, growth
        ).items():
            offsets = smaller_children[tree_id] - trees[tree_id].lowest()[0]
            hists[tree_id][:, offsets] = child_hist
            hists[tree_id][:, offsets ^ 1] -= child_hist
    return list(trees.values())


def _compute_leaf_histograms(
    blocks: RDD,
    trees: Mapping[int, Tree],
    leaf_ids: Mapping[int, np.ndarray],
    growth: GrowthConfig,
) -> dict[int, np.ndarray]:
    """Compute histograms of every feature for the requested leaves, keyed by tree ID."""
    router = LeafRouter([trees[tree_id] for tree_id in leaf_ids])
    slot_lookups = []
    for tree, nodes in zip(router.trees, leaf_ids.values()):
        slot_lookups.append(
            np.full(len(tree.left), -1, np.min_scalar_type(-len(nodes)))
        )
        slot_lookups[-1][nodes] = np.arange(len(nodes))

    def compute_block_histograms(block: Block) -> np.ndarray:
        reuse_freed_memory()
        pairs = block.bins[::2].astype(np.uint16) * BINS
        hists = []
        pairs[: growth.width // 2] += block.bins[1::2]
        scale = _packing_scale(block.targets) if growth.sample else None
        targets = 1 + scale * block.targets if scale else block.targets
        for (tree_id, nodes), slots in zip(
            leaf_ids.items(), router(block.bins, slot_lookups)
        ):
            weights = growth.sample(tree_id, block) if growth.sample else None
            indices = None
            if nodes.any():
                in_leaf = slots >= 0
                indices = np.flatnonzero(
                    in_leaf if weights is None else in_leaf & (weights > 0)
                )
            slots = _pick(slots, indices).astype(np.intp)
            target_values = _pick(targets, indices)
            if weights is not None:
                weights = _pick(weights, indices).astype(float)
                target_values = target_values * weights
            stats = [target_values] if scale else [weights, target_values]
            hist = _pair_histograms(
                (_pick(pair, indices) for pair in pairs), slots, len(nodes), *stats
            )
            if scale:
                target_sums = np.floor(hist / scale)
                hist = np.concatenate([hist - target_sums * scale, target_sums])
            hists.append(hist[:, :, : growth.width])
        return np.concatenate(hists, axis=1)

    ends = np.cumsum([len(nodes) for nodes in leaf_ids.values()])
    hists = sum_arrays(
        blocks.map(compute_block_histograms), 2 * ends[-1] * growth.width * BINS
    )
    return dict(zip(leaf_ids, np.split(hists, ends[:-1], axis=1)))


def _packing_scale(targets: np.ndarray) -> float | None:
    """Return a scale that losslessly packs a sample's weight and target sum into one double.

    Packing halves the number of sums to compute. It only works for small integer targets, such
    as counts and class labels; otherwise the result is None.
    """
    scale = 2.0 ** (len(targets) * int(BOOTSTRAP[-1])).bit_length()
    fits_in_double = scale**2 * (np.abs(targets).max() + 1) <= 2**53
    return scale if fits_in_double and (targets == np.rint(targets)).all() else None


def _pick(values: np.ndarray, at: np.ndarray | None) -> np.ndarray:
    return values if at is None else take_clipped(values, at)


def _pair_histograms(
    pairs: Iterable[np.ndarray],
    slots: np.ndarray,
    n_slots: int,
    *stats: np.ndarray | None,
) -> np.ndarray:
    """Compute the same result as :func:`build_histograms` for features packed in pairs.

    For large inputs, build one joint histogram per pair and marginalize it for each feature.
    """
    if len(slots) < n_slots * BINS**2 // 2:
        columns = (bins for pair in pairs for bins in (pair // BINS, pair & (BINS - 1)))
        return build_histograms(columns, slots, n_slots, *stats)
    slot_offsets, hists = slots * BINS**2, []
    for pair in pairs:
        cell_indices = slot_offsets + pair if n_slots > 1 else pair.astype(np.intp)
        joint_hist = [
            np.bincount(cell_indices, stat, n_slots * BINS**2) for stat in stats
        ]
        joint_hist = np.array(joint_hist, dtype=float).reshape(
            len(stats), n_slots, BINS, BINS
        )
        hists += [
            np.einsum("tsab->tsa", joint_hist),
            np.einsum("tsab->tsb", joint_hist),
        ]
    return np.stack(hists, axis=2)
