"""BK-trees over 64-bit fingerprints (Burkhard and Keller 1973), with many trees stored per array.

A tree is stored as its fingerprints and each node's parent index; the root is its own parent. Each
edge is keyed by the child's Hamming distance to the parent, which the child's whole subtree shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tabulark.llm.ragged import Ragged, concat_ranges

BITS = 64
_MAX_FRONTIER_SIZE = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_keys(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (BITS + 1) + np.clip(distances, 0, BITS)


def build_trees(trees: Ragged) -> Ragged:
    """Build one BK-tree per row of fingerprints, level by level, and return the parent indices."""
    roots = np.repeat(trees.starts, trees.lengths)
    parents = roots.copy()
    pending = np.flatnonzero(trees.positions())
    while len(pending):
        current = parents[pending]
        keys = _edge_keys(
            current, hamming_distance(trees.values[pending], trees.values[current])
        )
        _, first_idx, edge_idx = np.unique(keys, return_index=True, return_inverse=True)
        children = pending[first_idx][edge_idx]
        is_occupied = children != pending
        pending = pending[is_occupied]
        parents[pending] = children[is_occupied]
    return Ragged((parents - roots).astype(np.int32), trees.bounds)


def search(
    trees: Ragged, parents: Ragged, probes: Ragged, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each probe paired with the non-identical fingerprints within ``radius`` of it.

    Each row of probes is searched in the tree of the same row. At distance ``d`` from a node, only
    edges keyed ``d - radius`` to ``d + radius`` are followed.
    """
    parent_idx = parents.values + np.repeat(trees.starts, trees.lengths)
    children = np.flatnonzero(trees.positions())
    keys = _edge_keys(
        parent_idx, hamming_distance(trees.values, trees.values[parent_idx])
    )[children]
    order = np.argsort(keys)
    keys, children = keys[order], children[order]

    stack = [(probes.values, np.repeat(trees.starts, probes.lengths))]
    while stack:
        queries, nodes = stack.pop()
        distances = hamming_distance(queries, trees.values[nodes])
        is_match = (distances > 0) & (distances <= radius)
        yield queries[is_match], trees.values[nodes[is_match]]
        first_idx = np.searchsorted(keys, _edge_keys(nodes, distances - radius))
        counts = (
            np.searchsorted(keys, _edge_keys(nodes, distances + radius), "right")
            - first_idx
        )
        queries = np.repeat(queries, counts)
        nodes = children[concat_ranges(first_idx, counts)]
        for start in range(0, len(nodes), _MAX_FRONTIER_SIZE):
            stack.append(
                (
                    queries[start : start + _MAX_FRONTIER_SIZE],
                    nodes[start : start + _MAX_FRONTIER_SIZE],
                )
            )
