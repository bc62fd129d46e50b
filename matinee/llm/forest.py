"""A forest of random projection trees (Dasgupta and Freund, 2008) over unit vectors."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees stored as arrays. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    A vector goes to the right child if its projection onto the node's normal exceeds the node's split
    threshold in ``cuts``. Leaf ids are assigned consecutively across the forest, tree by tree.
    """

    normals: np.ndarray
    cuts: np.ndarray

    @property
    def trees(self) -> int:
        """The number of trees."""
        return len(self.cuts)

    @property
    def width(self) -> int:
        """The number of leaves per tree."""
        return self.cuts.shape[1]

    @classmethod
    def grow(
        cls, sample: np.ndarray, trees: int, depth: int, seed: int = 0
    ) -> "Forest":
        """Build a forest, splitting each node's samples at the median along the line between two random samples."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 1 << depth, sample.shape[1]), np.float32)
        thresholds = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            points_by_node = {1: sample}
            for node in range(1, 1 << depth):
                points = points_by_node.pop(node)
                # Tiny noise keeps the direction nonzero when there are no two distinct vectors.
                direction = 1e-12 * rng.standard_normal(sample.shape[1])
                if len(points) > 1:
                    direction += np.subtract(
                        *points[rng.choice(len(points), 2, replace=False)]
                    )
                normals[tree, node] = direction / np.linalg.norm(direction)
                projections = points @ normals[tree, node]
                thresholds[tree, node] = np.median(projections) if len(points) else 0
                is_above = projections > thresholds[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    points[~is_above],
                    points[is_above],
                )
        return cls(normals, thresholds)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ids of the vectors, with one row per vector and one column per tree."""
        leaves = np.empty((len(vectors), self.trees), np.int32)
        for tree, (normals, thresholds) in enumerate(zip(self.normals, self.cuts)):
            nodes = np.ones(len(vectors), np.int32)
            for _ in range(self.width.bit_length() - 1):
                nodes = 2 * nodes + (
                    np.einsum("ij,ij->i", vectors, normals[nodes]) > thresholds[nodes]
                )
            leaves[:, tree] = nodes + (tree - 1) * self.width
        return leaves

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order.

        The trees share one priority queue of unexplored branches. A branch's cost is the sum of the
        squared distances to the splitting hyperplanes that the query must cross to reach it.
        """
        width = self.width
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            normals = self.normals[tree]
            thresholds = self.cuts[tree]
            while node < width:
                margin = float(query.dot(normals[node]) - thresholds[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * width
