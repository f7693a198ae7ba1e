"""A ball tree for exact maximum inner product search (Ram and Gray 2012) on integer vectors.

Scores within a node are bounded above by ``dot(query, centre) + radius * |query|``. Nodes are
visited best-first by this bound and pruned for queries whose top-k results they cannot improve.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 256
NO_SCORE = -np.iinfo(np.int64).max

# Doubles represent integers exactly below 2 ** 53; the margin covers rounding error in the bounds.
_EXACT_DOUBLE_LIMIT = 2.0**52
_MARGIN = 1e-9


@dataclass(frozen=True)
class BallTree:
    """Array-backed ball tree. Node ``n`` covers ``spans[n]``, with children ``2n + 1`` and ``2n + 2``."""

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> BallTree:
        """Build the tree by repeated median splits along the axis between two distant pivots."""
        n_leaves = 1 << (-(-len(ids) // max(leaf_size, 2)) - 1).bit_length()
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * n_leaves - 1):
            start, end = spans[node]
            node_points = points[order[start:end]].astype(float)
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(distances.max())
            if node < n_leaves - 1:
                pivot_a = node_points[distances.argmax()]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.argsort(node_points @ (pivot_a - pivot_b))
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
        node_arrays = map(np.array, (spans, centres, radii))
        return cls(ids[order], points[order].astype(min_dtype), *node_arrays)

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> BallTree:
        """Deserialize a tree produced by :meth:`to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))

    def improve(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_scores: np.ndarray,
        top_ids: np.ndarray,
    ) -> int:
        """Search this tree and update each query's ``top_scores`` and ``top_ids`` in place.

        Both arrays have one row of k entries per query, sorted best first. Self-matches are excluded
        by id, and ties are broken by smallest id. Returns the number of inner products computed.
        """
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        score_limits = norms * (np.linalg.norm(self.centres[0]) + self.radii[0])
        vectors = (
            float_queries
            if score_limits.max(initial=0) < _EXACT_DOUBLE_LIMIT
            else queries
        )
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        n_products = 0
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            span = slice(*self.spans[node])
            ids = self.ids[span]
            active = active[
                bounds >= top_scores[active, -1] + (ids.min() >= top_ids[active, -1])
            ]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.spans):
                children = [2 * node + 1, 2 * node + 2]
                child_bounds = (
                    self.centres[children] @ float_queries[active].T
                    + _MARGIN * score_limits[active]
                )
                child_bounds += np.outer(self.radii[children], norms[active])
                for child, bounds in zip(children, child_bounds):
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
            else:
                scores = (
                    vectors[active] @ self.points[span].T.astype(vectors.dtype)
                ).astype(np.int64)
                scores[query_ids[active, None] == ids] = NO_SCORE
                _merge_top_k(top_scores, top_ids, active, scores, ids)
                n_products += scores.size
        return n_products


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    active: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    can_improve = scores.max(axis=1) >= top_scores[active, -1]
    rows = active[can_improve]
    scores = scores[can_improve]
    all_scores = np.hstack([top_scores[rows], scores])
    all_ids = np.hstack([top_ids[rows], np.broadcast_to(ids, scores.shape)])
    top_indices = np.lexsort((all_ids, -all_scores))[:, : top_scores.shape[1]]
    top_scores[rows] = np.take_along_axis(all_scores, top_indices, axis=1)
    top_ids[rows] = np.take_along_axis(all_ids, top_indices, axis=1)
