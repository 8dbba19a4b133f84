"""Vectorized BK-trees for Hamming distance search over 64-bit fingerprints, in flat arrays.

A node's children are keyed by their distance to it. By the triangle inequality, a query at
distance d from a node can only match in subtrees with edge labels from d - radius to d + radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from nightrate.llm.runtime import slice_by_size

_N_DISTANCES = 65
# A query visits each node at most once, so capping (query, node) pairs bounds search memory.
_MAX_VISITS = 1 << 20


@dataclass(frozen=True)
class BKForest:
    """BK-trees stored contiguously. Tree t starts with its root at `offsets[t]`."""

    offsets: np.ndarray
    values: np.ndarray
    # Each node's parent index (relative to the root) and distance to its parent; both 0 for a root.
    parents: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, offsets: np.ndarray) -> Self:
        """Build the trees level by level, inserting each tree's distinct values in input order."""
        roots = np.repeat(offsets[:-1], np.diff(offsets)).astype(np.int64)
        parents = roots.copy()
        edges = np.zeros(len(values), np.int8)
        pending = np.flatnonzero(roots != np.arange(len(values)))
        while len(pending):
            edges[pending] = hamming_distance(values[pending], values[parents[pending]])
            edge_keys = parents[pending] * _N_DISTANCES + edges[pending]
            # The first node per edge key becomes the child; the rest descend into its subtree.
            _, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            subtree_roots = pending[first_idx][inverse_idx]
            is_collision = subtree_roots != pending
            pending = pending[is_collision]
            parents[pending] = subtree_roots[is_collision]
        return cls(offsets, values, (parents - roots).astype(np.int32), edges)

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, value) pairs within `radius`, searching each query's tree."""
        sizes = np.diff(self.offsets)
        children = np.flatnonzero(self.edges)
        parent_idx = (
            np.repeat(self.offsets[:-1], sizes).astype(np.int64) + self.parents
        )[children]
        edge_keys = parent_idx * _N_DISTANCES + self.edges[children]
        order = np.argsort(edge_keys)
        edge_keys = edge_keys[order]
        children = children[order]

        for batch in slice_by_size(sizes[tree_ids], _MAX_VISITS):
            active_queries = queries[batch]
            nodes = self.offsets[tree_ids[batch]].astype(np.int64)
            matched_queries, matched_values = [], []
            while len(nodes):
                distance = hamming_distance(active_queries, self.values[nodes])
                matched_queries.append(active_queries[distance <= radius])
                matched_values.append(self.values[nodes[distance <= radius]])
                min_keys = nodes * _N_DISTANCES + np.maximum(distance - radius, 1)
                max_keys = nodes * _N_DISTANCES + np.minimum(distance + radius, 64)
                start = np.searchsorted(edge_keys, min_keys)
                n_edges = np.searchsorted(edge_keys, max_keys, side="right") - start
                shift = np.repeat(start - (np.cumsum(n_edges) - n_edges), n_edges)
                active_queries = np.repeat(active_queries, n_edges)
                nodes = children[shift + np.arange(len(shift))]
            yield np.concatenate(matched_queries), np.concatenate(matched_values)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise count of differing bits between signed 64-bit values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
