"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, VISAPP 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from deskloom.llm.vectors import squared_norms

# Lloyd's algorithm stops when the relative decrease in squared error falls below this threshold.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. `leaves` maps node ids to leaf ids, numbered so that siblings are adjacent."""

    centres: np.ndarray
    children: list[range]
    leaves: dict[int, int]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_points: int, seed: int
    ) -> KMeansTree:
        """Recursively split `points` with k-means until no leaf has more than `leaf_points` points."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(points.shape[1])]
        children = [range(0)]
        leaves = {}
        stack = [(0, np.unique(points, axis=0))]
        while stack:
            node, node_points = stack.pop()
            n_clusters = min(branching, math.ceil(len(node_points) / leaf_points))
            child_centroids = (
                _k_means(node_points, n_clusters, rng) if n_clusters > 1 else []
            )
            if len(child_centroids) < 2:
                leaves[node] = len(leaves)
                continue
            children[node] = range(
                len(centroids), len(centroids) + len(child_centroids)
            )
            centroids.extend(child_centroids)
            children.extend([range(0)] * len(child_centroids))
            labels = _nearest_centroids(node_points, child_centroids)
            stack += [
                (child, node_points[labels == label])
                for label, child in enumerate(children[node])
            ]
        return cls(np.array(centroids), children, leaves)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point, found by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if children := self.children[node]:
                labels = _nearest_centroids(
                    points[indices], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[label], indices[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaf_ids[indices] = self.leaves[node]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids: descend greedily, queue the skipped branches, then resume from the nearest one."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = squared_norms(
                    self.centres[children.start : children.stop] - query
                )
                (_, node), *unexplored = sorted(zip(distances.tolist(), children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield self.leaves[node]


class KMeansForest:
    """One tree per vector dimension, with globally numbered leaves. A dimension without a tree gets a single leaf."""

    def __init__(self, dims: list[int], trees: Mapping[int, KMeansTree]):
        single_leaf_tree = KMeansTree(np.zeros((1, 0)), [range(0)], {0: 0})
        self._trees = {dim: trees.get(dim, single_leaf_tree) for dim in dims}
        *offsets, self.n_leaves = accumulate(
            (len(tree.leaves) for tree in self._trees.values()), initial=0
        )
        self._first_leaf = dict(zip(dims, offsets))

    def has(self, dim: int) -> bool:
        return dim in self._trees

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        return self._first_leaf[points.shape[1]] + self._trees[points.shape[1]].leaf_of(
            points
        )

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        offset = self._first_leaf[len(query)]
        return (
            offset + leaf for leaf in self._trees[len(query)].best_bins_first(query)
        )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (squared_norms(centroids) - 2 * points @ centroids.T).argmin(axis=1)


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to `n_clusters` centroids, dropping empty clusters."""
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    error = math.inf
    while True:
        labels = _nearest_centroids(points, centroids)
        nonempty_clusters = np.unique(labels)
        error, prev_error = squared_norms(points - centroids[labels]).sum(), error
        if error >= (1 - _TOLERANCE) * prev_error:
            return centroids[nonempty_clusters]
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in nonempty_clusters]
        )
