"""A forest of random-projection trees for inner-product search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets


class RandomProjectionForest:
    """Complete binary trees whose nodes each split the space by a random hyperplane.

    Each hyperplane is perpendicular to the line between two random vectors in its node and splits
    the node at the median projection. Vectors are augmented with a coordinate that equalizes their
    norms, reducing maximum inner-product search to nearest-neighbour search (Bachrach et al.). Node
    1 is a tree's root, and node ``n`` has children ``2n`` and ``2n + 1``. Leaf ids are unique
    across the forest.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 0):
        self.trees = trees
        self.depth = depth
        self.width = 2**depth
        self.radius = float(np.linalg.norm(sample, axis=1).max())
        points = self._lifted(sample)
        rng = np.random.default_rng(seed)
        # A plane's last coefficient is its bias term; the matching point coordinate is always 1.
        self.planes = np.stack([self._grow(points, rng) for _ in range(trees)])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points, leaves = self._lifted(vectors), []
        for tree, planes in enumerate(self.planes):
            nodes = np.ones(len(points), np.int32)
            for _ in range(self.depth):
                nodes = 2 * nodes + (np.einsum("ij,ij->i", points, planes[nodes]) > 0)
            leaves.append(nodes + (tree - 1) * self.width)
        return np.stack(leaves, axis=1)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of the squared distances to the planes crossed to reach it.
        """
        scaled = query / np.abs(query).max()
        point = np.append(scaled / np.linalg.norm(scaled), (0, 1)).astype(np.float32)
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            planes = self.planes[tree]
            while node < self.width:
                margin = float(planes[node].dot(point))
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * self.width

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coord, np.ones(len(scaled))]).astype(
            np.float32
        )

    def _grow(self, points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        planes = np.zeros((self.width, points.shape[1]), np.float32)
        sizes = np.array([len(points)])
        for level in range(self.depth):
            # Points are sorted by node, so each node is a contiguous slice.
            starts = lengths_to_offsets(sizes)[:-1]
            nodes = np.repeat(np.arange(len(sizes)), sizes)
            pivots_a, pivots_b = points[
                starts + rng.integers(sizes, size=(2, len(sizes)))
            ]
            # Add jitter so that identical pivots still produce a nonzero normal.
            normals = (
                pivots_a
                - pivots_b
                + rng.normal(0, 1e-6, pivots_a.shape).astype(np.float32)
            )
            normals[:, -1] = 0
            normals /= np.linalg.norm(normals, axis=1, keepdims=True)
            projections = np.einsum("ij,ij->i", points, normals[nodes])
            order = np.lexsort((projections, nodes))
            midpoints = starts + sizes // 2
            normals[:, -1] = (
                -(projections[order[midpoints - 1]] + projections[order[midpoints]]) / 2
            )
            planes[2**level : 2 ** (level + 1)] = normals
            points = points[order]
            sizes = np.column_stack([sizes // 2, sizes - sizes // 2]).ravel()
        return planes
