"""A forest of random-projection trees over unit vectors.

Each tree level projects onto one random direction, orthogonal to those above it, and each node splits at the
sample median. Only the directions and medians are stored, so the forest stays small regardless of dataset size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Nodes down to this level have their own medians. Deeper nodes share medians fitted on their ancestor's subsample.
_FITTED_LEVELS = 8
_LEAF_BITS = 48


@dataclass(frozen=True)
class RandomProjectionForest:
    """Stores ``directions[tree, level]`` and ``medians[tree, level, node]``. Leaf i of tree t has id ``t * 2 ** 48 + i``."""

    directions: np.ndarray
    medians: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, trees: int, depth: int, seed: int
    ) -> RandomProjectionForest:
        """Fit trees of equal depth on a sample of unit vectors."""
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        basis_size = min(dimension, max(depth, 1))
        bases = np.linalg.qr(
            rng.standard_normal((trees, depth // basis_size + 1, dimension, basis_size))
        ).Q
        directions = bases.transpose(0, 1, 3, 2).reshape(trees, -1, dimension)[
            :, :depth
        ]
        medians = np.zeros((trees, depth, 2 ** min(depth, _FITTED_LEVELS)))
        for tree in range(trees):
            node_ids = np.zeros(len(sample), np.int64)
            for level, projections in enumerate(directions[tree] @ sample.T):
                for node in np.unique(node_ids):
                    medians[tree, level, node] = np.median(
                        projections[node_ids == node]
                    )
                if level < _FITTED_LEVELS:
                    node_ids = 2 * node_ids + (
                        projections > medians[tree, level, node_ids]
                    )
        return cls(directions, medians)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each unit vector in each tree."""
        trees, depth, _ = self.directions.shape
        tree_ids = np.arange(trees)
        node_ids = np.zeros((len(vectors), trees), np.int64)
        for level in range(depth):
            medians = self.medians[
                tree_ids, level, node_ids >> max(level - _FITTED_LEVELS, 0)
            ]
            node_ids = 2 * node_ids + (vectors @ self.directions[:, level].T > medians)
        return (tree_ids << _LEAF_BITS) + node_ids

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order, starting with those nearest to a unit query vector.

        One priority queue holds the unexplored branches of every tree. A branch's cost is the sum of the squared
        margins of the splits separating it from the query, a lower bound on the squared distance to any vector in it.
        """
        trees, depth, _ = self.directions.shape
        projections = (self.directions @ query).tolist()
        get_median = self.medians.item
        queue = [(0.0, tree, 0, 0) for tree in range(trees)]
        while queue:
            cost, tree, start_level, node = heapq.heappop(queue)
            for level in range(start_level, depth):
                margin = projections[tree][level] - get_median(
                    tree, level, node >> max(level - _FITTED_LEVELS, 0)
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue, (cost + margin * margin, tree, level + 1, node ^ 1)
                )
            yield (tree << _LEAF_BITS) + node
