"""Hierarchical k-means tree with best-bin-first traversal for maximum inner product search.

Based on Muja and Lowe, "Fast Approximate Nearest Neighbors with Automatic Algorithm Configuration" (2009).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered depth-first from root 0, so leaves with nearby ids are close together.

    ``reaches`` estimates, per node, how far its best vector's inner product with a unit query exceeds
    its centroid's. This margin makes high-variance internal nodes comparable with compact leaves.
    """

    centres: np.ndarray
    reaches: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split nodes with k-means until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        rng = np.random.default_rng(0)
        centroids, margins, children = [], [], []
        stack: list[tuple[np.ndarray, list[int]]] = [(sample, [])]
        while stack:
            vectors, siblings = stack.pop()
            siblings.append(len(centroids))
            centroids.append(vectors.mean(axis=0))
            margins.append(
                np.sqrt(
                    2 * np.log(len(vectors)) * np.mean((vectors - centroids[-1]) ** 2)
                )
            )
            children.append([])
            if (
                len(vectors) > leaf_size
                and len(clusters := _run_kmeans(vectors, branching, rng)) > 1
            ):
                stack += [(cluster, children[-1]) for cluster in clusters]
        return cls(np.array(centroids), np.array(margins), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at each level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            leaves[row_indices] = node
            if len(row_indices) and (child_ids := self.children[node]):
                nearest = _find_nearest_centroids(
                    vectors[row_indices], self.centres[child_ids]
                )
                stack += [
                    (child, row_indices[nearest == index])
                    for index, child in enumerate(child_ids)
                ]
        return leaves

    def best_leaves(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the highest-scoring unvisited node."""
        unit_query = query / np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                costs = -(
                    self.centres[child_ids] @ unit_query + self.reaches[child_ids]
                )
                for entry in zip(costs.tolist(), child_ids):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _run_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return at most ``n_clusters`` clusters, dropping empty ones."""
    centroids = vectors[rng.permutation(len(vectors))[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _find_nearest_centroids(vectors, centroids)
        clusters = [
            vectors[nearest == index] for index in np.flatnonzero(np.bincount(nearest))
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
