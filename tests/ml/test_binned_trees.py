"""Test decision trees and random forests trained on packed, binned rows."""

import numpy as np
import pytest

from tabulark.ml import binned_trees
from tabulark.ml.binned_trees import PackedRows, fit_binned_forest
from tabulark.ml.trees import BINS, build_histograms


def test_binned_forest_is_consistent_across_max_depth_and_batch_size(
    coarse_rows, monkeypatch
):
    packed = PackedRows.of(coarse_rows, 500)
    deep_forest = fit_binned_forest(packed, 4, 4)
    monkeypatch.setattr(binned_trees, "_SUMS_PER_PASS", 1)
    for tree, shallow_tree in zip(
        deep_forest, fit_binned_forest(packed, 4, 2), strict=True
    ):
        np.testing.assert_allclose(tree.cut(2).value, shallow_tree.value)
    sample_sizes = {tree.size[0] for tree in deep_forest}
    assert len(sample_sizes) > 1 and all(400 < size < 600 for size in sample_sizes)


def test_packing_integer_labels_with_weights_yields_same_forest(coarse_rows):
    assert binned_trees._packing_scale(np.array([-3.0, 20.0] * 160_000))
    assert not binned_trees._packing_scale(np.array([1.0, 0.5]))
    assert not binned_trees._packing_scale(np.array([1.0, 2.0**50]))
    integer_forest, halved_forest = (
        fit_binned_forest(
            PackedRows.of(coarse_rows.selectExpr("features", label_expr), 500), 3, 4
        )
        for label_expr in ("rint(label) AS label", "rint(label) / 2 AS label")
    )
    for integer_tree, halved_tree in zip(integer_forest, halved_forest, strict=True):
        rescaled_tree = halved_tree._replace(
            value=2 * halved_tree.value, gain=4 * halved_tree.gain
        )
        np.testing.assert_array_equal(integer_tree, rescaled_tree)


def test_paired_histograms_match_per_feature_histograms():
    rng = np.random.default_rng(0)
    bins = rng.integers(BINS, size=(2, 9_000))
    slots = rng.integers(2, size=9_000)
    args = slots, 2, rng.random(9_000), rng.normal(size=9_000)
    actual = binned_trees._pair_histograms(bins[:1] * BINS + bins[1:], *args)
    np.testing.assert_allclose(actual, build_histograms(bins, *args))
