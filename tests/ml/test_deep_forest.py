"""Test random forests stored as DataFrames."""

import numpy as np
import pytest
from tabulark.ml.trees import BINS, Tree, find_best_splits, build_histograms
from tabulark.operators.metrics import accuracy
from tests.ml.test_learners import examples


@pytest.mark.parametrize("min_leaf_rows", [1, 3, 50])
def test_sparse_and_dense_histograms_yield_same_splits(min_leaf_rows):
    rng = np.random.default_rng(0)
    nodes = np.arange(40)
    bins = rng.integers(6, size=(3, 300))
    slots = rng.integers(40, size=300)
    histograms = build_histograms(bins, slots, 40, None, rng.integers(2, size=300))
    leaves = Tree.leaves(*histograms[:, :, 0].sum(axis=2))
    nonempty_bins = np.flatnonzero(histograms[0])
    splits = find_best_splits(
        nonempty_bins,
        *histograms.reshape(2, -1)[:, nonempty_bins],
        3,
        BINS,
        min_leaf_rows
    )
    expected = leaves.split(
        nodes, np.tile(range(3), (40, 1)), histograms, min_leaf_rows
    )
    np.testing.assert_array_equal(
        leaves.divide(splits.slot, splits.choice, splits), expected
    )
