"""A hierarchical k-means tree with best-bin-first leaf traversal."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 12


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _fit_kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return the member indices of each non-empty cluster."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_ITERATIONS):
        labels = _nearest_centroids(vectors, centroids)
        clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centroids = np.array([vectors[members].mean(axis=0) for members in clusters])
    return clusters


@dataclass(frozen=True)
class _InternalNode:
    """An internal tree node. A negative child id encodes the leaf ``~child``.

    ``reach`` estimates how much higher the best leaf under each child scores than the child's
    centroid, for a unit-norm query.
    """

    children: list[int]
    centres: np.ndarray
    reach: np.ndarray


class KMeansTree:
    """A k-means tree with leaves numbered left to right, so ids preserve spatial locality."""

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        self._branching = branching
        self._leaf_size = leaf_size
        self._nodes: list[_InternalNode] = []
        self.n_leaves = 0
        self._root = self._grow(sample, np.random.default_rng(0), [])

    def _grow(
        self, vectors: np.ndarray, rng: np.random.Generator, leaf_centroids: list
    ) -> int:
        """Build a subtree over ``vectors`` and return its id, appending to ``leaf_centroids``."""
        k = min(self._branching, -(-len(vectors) // self._leaf_size))
        clusters = _fit_kmeans(vectors, k, rng) if k > 1 else []
        if len(clusters) < 2:
            leaf_centroids.append(vectors.sum(axis=0) / max(len(vectors), 1))
            self.n_leaves += 1
            return -self.n_leaves
        children, centroids, score_margins = [], [], []
        for members in clusters:
            first_leaf = len(leaf_centroids)
            children.append(self._grow(vectors[members], rng, leaf_centroids))
            centroids.append(vectors[members].mean(axis=0))
            variance = np.mean(
                (np.array(leaf_centroids[first_leaf:]) - centroids[-1]) ** 2
            )
            score_margins.append(
                np.sqrt(2 * variance * np.log(len(leaf_centroids) - first_leaf))
            )
        self._nodes.append(
            _InternalNode(children, np.array(centroids), np.array(score_margins))
        )
        return len(self._nodes) - 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest centroid."""
        leaves = np.empty(len(vectors), np.int64)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node_id, rows = stack.pop()
            if node_id < 0:
                leaves[rows] = ~node_id
            elif len(rows):
                nearest = _nearest_centroids(
                    vectors[rows], self._nodes[node_id].centres
                )
                children = enumerate(self._nodes[node_id].children)
                stack += [(child, rows[nearest == i]) for i, child in children]
        return leaves

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, by estimated inner product with ``query``."""
        query_norm = np.linalg.norm(query)
        heap = [(0.0, self._root)]
        while heap:
            _, node_id = heapq.heappop(heap)
            if node_id < 0:
                yield ~node_id
                continue
            node = self._nodes[node_id]
            scores = node.centres @ query + query_norm * node.reach
            for entry in zip((-scores).tolist(), node.children):
                heapq.heappush(heap, entry)
