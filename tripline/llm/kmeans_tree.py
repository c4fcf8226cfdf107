"""A hierarchical k-means tree with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014). This
implementation ranks bins by maximum inner product rather than minimum distance.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tripline.llm.tasks import groups
from tripline.llm.vectors import k_means, nearest_centres

# A bin's score is the mean inner product of its vectors plus this many standard deviations.
_OPTIMISM_FACTOR = 3.0


@dataclass(frozen=True)
class KMeansTree:
    """Stores each node's centroid, per-dimension RMS deviation and children. Node 0 is the root.

    Node IDs are assigned depth first, one sibling group at a time, so leaves with nearby IDs tend
    to be close in the vector space.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_points: int, seed: int
    ) -> "KMeansTree":
        """Split the points by k-means until each leaf has at most ``leaf_points`` distinct ones."""
        points = np.unique(points, axis=0)
        rng = np.random.default_rng(seed)
        centres = [np.zeros(points.shape[1])]
        spreads = [0.0]
        children = [range(0)]
        stack = [(0, points)]
        while stack:
            node, members = stack.pop()
            if len(members) <= leaf_points:
                continue
            centroids = k_means(members, branching, rng)
            clusters = list(groups(nearest_centres(members, centroids)))
            if len(clusters) == 1:
                continue
            children[node] = range(len(centres), len(centres) + len(clusters))
            for child, (cluster_id, rows) in zip(children[node], clusters):
                centres.append(centroids[cluster_id])
                spreads.append(
                    np.sqrt(((members[rows] - centroids[cluster_id]) ** 2).mean())
                )
                children.append(range(0))
                stack.append((child, members[rows]))
        return cls(np.array(centres), np.array(spreads), children)

    @property
    def width(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.centres.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))] if len(points) else []
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = nearest_centres(
                    points[rows], self.centres[children.start : children.stop]
                )
                stack.extend(
                    (children[i], rows[indices]) for i, indices in groups(nearest)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the highest-scoring node."""
        margin = _OPTIMISM_FACTOR * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if not children:
                yield node
                continue
            child_slice = slice(children.start, children.stop)
            scores = (
                self.centres[child_slice] @ query + margin * self.spreads[child_slice]
            )
            for entry in zip((-scores).tolist(), children):
                heapq.heappush(queue, entry)
