"""The in-memory part of the vector index: balanced centroids and their nearest-neighbor graph."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from gaugeway.session import register_pickle_by_value

register_pickle_by_value(__name__)

_DEGREE = 16
_BEAM_WIDTH = 24
_SPLIT_PASSES = 8
_DISTANCES_PER_BLOCK = 1 << 21


def squared_distances(
    vectors: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the squared distance matrix as ``(start_row, block)`` pairs of bounded size."""
    target_norms = np.square(targets).sum(axis=1)
    step = max(_DISTANCES_PER_BLOCK // len(targets), 1)
    for start in range(0, len(vectors), step):
        block = vectors[start : start + step]
        block_norms = np.square(block).sum(axis=1, keepdims=True)
        yield start, np.maximum(block_norms + target_norms - 2 * block @ targets.T, 0)


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using bisecting k-means split by rank.

    Clusters with adjacent indices come from the same split, so they tend to be near each other.
    """
    mean = sample.mean(axis=0, keepdims=True)
    if k == 1:
        return mean
    split_index = len(sample) * (k // 2) // k
    direction = sample[0] - mean[0]
    for _ in range(_SPLIT_PASSES):
        order = np.argsort(sample @ direction, kind="stable")
        left = sample[order[:split_index]]
        right = sample[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    child_centroids = fit_balanced_centroids(left, k // 2), fit_balanced_centroids(
        right, k - k // 2
    )
    return np.concatenate(child_centroids)


class CentroidGraph:
    """A bidirectional k-NN graph of centroids, each also linked to the next for connectivity."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        adjacency = [{(node + 1) % len(centroids)} for node in range(len(centroids))]
        for start, distances in squared_distances(centroids, centroids):
            for node, nearest in enumerate(
                _smallest_indices(distances, _DEGREE + 1).tolist(), start
            ):
                adjacency[node].update(nearest)
                for neighbor in nearest:
                    adjacency[neighbor].add(node)
        self._links = [np.array(sorted(neighbors)) for neighbors in adjacency]

    def assign(self, vectors: np.ndarray, replicas: int, slack: float) -> np.ndarray:
        """Assign each vector to its ``replicas`` nearest posting lists.

        Lists farther than 1 + ``slack`` times the minimum distance are replaced with -1.
        """
        assignments = [np.empty((0, min(replicas, len(self.centroids))), int)]
        for _, distances in squared_distances(vectors, self.centroids):
            nearest = _smallest_indices(distances, replicas)
            nearest_distances = np.take_along_axis(distances, nearest, axis=1)
            threshold = (1 + slack) ** 2 * nearest_distances.min(axis=1, keepdims=True)
            assignments.append(np.where(nearest_distances > threshold, -1, nearest))
        return np.concatenate(assignments)

    def search(
        self, query: np.ndarray, ratio: float, sizes: np.ndarray, min_postings: int
    ) -> np.ndarray:
        """Return the posting lists within ``ratio`` times the minimum distance to ``query``.

        Lists are ordered nearest first. More are added if their ``sizes`` total less than
        ``min_postings``. Once enough postings are found, the search stops after ``_BEAM_WIDTH``
        consecutive centroids beyond the distance threshold.
        """
        seen = np.zeros(len(self.centroids), bool)
        frontier: list[tuple[float, int]] = []

        def enqueue_unseen(nodes: np.ndarray) -> None:
            if len(nodes := nodes[~seen[nodes]]):
                seen[nodes] = True
                distances = np.linalg.norm(self.centroids[nodes] - query, axis=1)
                for entry in zip(distances.tolist(), nodes.tolist()):
                    heapq.heappush(frontier, entry)

        enqueue_unseen(np.arange(0, len(seen), int(len(seen) ** 0.5)))
        visited = []
        min_distance = np.inf
        num_postings = 0
        misses = 0
        while frontier and (misses < _BEAM_WIDTH or num_postings < min_postings):
            distance, node = heapq.heappop(frontier)
            visited.append((distance, node))
            min_distance = min(min_distance, distance)
            num_postings = num_postings + sizes[node]
            misses = misses + 1 if distance > ratio * min_distance else 0
            enqueue_unseen(self._links[node])

        distances, nodes = map(np.array, zip(*sorted(visited)))
        preceding_postings = np.cumsum(sizes[nodes]) - sizes[nodes]
        is_selected = (distances <= ratio * min_distance) | (
            preceding_postings < min_postings
        )
        return nodes[is_selected & (sizes[nodes] > 0)]


def _smallest_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest entries, in arbitrary order."""
    return np.argpartition(distances, min(k, distances.shape[1]) - 1, axis=1)[:, :k]
