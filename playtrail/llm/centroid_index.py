"""In-memory part of a vector index: balanced centroids, a proximity graph over them, and posting list selection.

The design follows Chen et al., "SPANN" (2021). Vectors are scaled into the unit ball and projected onto a
sphere by adding one coordinate, which reduces maximum inner product search to nearest neighbour search.
"""

from dataclasses import dataclass

import numpy as np

# Vectors whose norm exceeds that of every inlier in the sample fit no centroid. Every query probes their list.
OUTLIER_LIST_ID = -1

_CALIBRATION_QUERIES = 256
_NUM_LONG_RANGE_LINKS = 4
_SAMPLES_PER_LIST = 8
_SCALE_MARGIN = 1.001
# A vector is an inlier if its norm is at most this factor times this quantile of the sample norms.
_USUAL_FACTOR, _USUAL_SHARE = 1.25, 0.99
_MIN_DISTANCE = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building and searching the index.

    The index is fitted on at most ``sample_size`` vectors, with one posting list per ``list_size`` vectors,
    capped so that each list has at least eight samples. A vector is assigned to up to ``replicas`` lists whose
    squared distance is within ``closure`` times that of the nearest. The graph links each centroid to its
    ``degree`` nearest neighbours and is searched with beam width ``beam``. Queries probe the lists within a
    distance ratio of the nearest, calibrated so that queries drawn from the sample reach ``target_recall``.
    A tile holds about ``block_queries`` queries and ``block_vectors`` vectors.
    """

    sample_size: int = 32_768
    list_size: int = 128
    replicas: int = 4
    closure: float = 1.3
    degree: int = 16
    beam: int = 32
    target_recall: float = 0.97
    block_queries: int = 512
    block_vectors: int = 2048

    @property
    def most_lists(self) -> int:
        """The maximum number of posting lists that one sample can produce."""
        return max(self.sample_size // _SAMPLES_PER_LIST, 1)


class CentroidIndex:
    """Assigns vectors to posting lists and selects the lists a query must probe to find ``k`` neighbours."""

    def __init__(self, sample: np.ndarray, total: int, k: int, settings: IndexSettings):
        self.k, self.settings = k, settings
        # Scaling by an outlier's norm would push all other vectors to the sphere's pole, so no list could be pruned.
        norms = np.linalg.norm(sample, axis=1)
        is_inlier = norms <= _USUAL_FACTOR * np.quantile(
            norms, _USUAL_SHARE, method="higher"
        )
        sample, self.scale = sample[is_inlier], norms[is_inlier].max() * _SCALE_MARGIN
        points = self._lift(sample)
        rng = np.random.default_rng(0)
        # Centroids are biased towards their training points, so hold out the points used to calibrate the ratio.
        num_holdout = min(_CALIBRATION_QUERIES, len(points) // 4)
        num_lists = max(
            1, min(total // settings.list_size, len(points) // _SAMPLES_PER_LIST)
        )
        self.centroids = np.unique(
            _fit_balanced_centroids(points[num_holdout:], num_lists, rng), axis=0
        )
        self.graph = _build_small_world_graph(self.centroids, settings.degree, rng)
        self.entries = rng.permutation(len(self.centroids))[: settings.beam]

        assignments = np.concatenate(
            [
                self.assign(block)
                for block in np.array_split(sample, len(sample) // 1024 + 1)
            ]
        )
        self.sizes = np.bincount(assignments[:, 0], minlength=len(self.centroids))
        self.ratio = self._calibrate(sample, assignments, num_holdout)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return a row of list ids per vector, nearest first. Lists that are too far are replaced by the nearest."""
        distances = _squared_distances(self._lift(vectors), self.centroids)
        list_ids = _smallest_k_indices(distances, self.settings.replicas)
        list_distances = np.take_along_axis(distances, list_ids, axis=1)
        list_ids = np.where(
            list_distances <= self.settings.closure * list_distances[:, :1],
            list_ids,
            list_ids[:, :1],
        )
        return np.where(
            np.linalg.norm(vectors, axis=1, keepdims=True) > self.scale,
            OUTLIER_LIST_ID,
            list_ids,
        )

    def select(self, query: np.ndarray) -> np.ndarray:
        """Return the lists to probe: those within the distance ratio, plus enough to guarantee ``k`` other vectors."""
        list_ids, distances = self._search_graph(self._direction(query[None])[0])
        num_within_ratio = np.searchsorted(
            distances, self.ratio * distances[0], "right"
        )
        min_lists = np.searchsorted(np.cumsum(self.sizes[list_ids]), self.k + 1) + 1
        return np.append(list_ids[: max(num_within_ratio, min_lists)], OUTLIER_LIST_ID)

    def _search_graph(self, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centroids visited by a beam search and their distances, nearest first.

        The beam widens to include every centroid within the distance ratio.
        """
        beam_width = max(self.settings.beam, self.k + 1)
        is_visited = np.zeros(len(self.centroids), bool)
        visited_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        unexpanded = np.empty(0, bool)
        new_ids = self.entries
        while len(new_ids):
            is_visited[new_ids] = True
            visited_ids = np.append(visited_ids, new_ids)
            unexpanded = np.append(unexpanded, np.ones(len(new_ids), bool))
            distances = np.append(
                distances, _squared_distances(point[None], self.centroids[new_ids])
            )
            beam_distances = np.sort(distances)[:beam_width]
            frontier = unexpanded & (
                distances <= max(beam_distances[-1], self.ratio * beam_distances[0])
            )
            unexpanded &= ~frontier
            neighbours = self.graph[visited_ids[frontier]].ravel()
            new_ids = np.unique(neighbours[~is_visited[neighbours]])
        order = np.argsort(distances, kind="stable")
        return visited_ids[order], distances[order]

    def _calibrate(
        self, sample: np.ndarray, assignments: np.ndarray, num_queries: int
    ) -> float:
        """Return the smallest distance ratio at which the first ``num_queries`` samples reach the target recall."""
        required_ratios = []
        for row, distances in enumerate(
            _squared_distances(self._direction(sample[:num_queries]), self.centroids)
        ):
            scores = sample @ sample[row]
            scores[row] = -np.inf
            neighbours = _smallest_k_indices(-scores[None], self.k)[0]
            required_ratios.extend(
                distances[assignments[neighbours]].min(axis=1) / distances.min()
            )
        return (
            float(
                np.quantile(
                    required_ratios, self.settings.target_recall, method="higher"
                )
            )
            if required_ratios
            else np.inf
        )

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.scale
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    @staticmethod
    def _direction(queries: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                queries / np.linalg.norm(queries, axis=1, keepdims=True),
                np.zeros(len(queries)),
            ]
        )


def _fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the centroids of ``num_clusters`` equal-sized clusters, using bisecting k-means with fixed split sizes."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(points.shape[1])
    for _ in range(8):
        order = np.argpartition(points @ direction, split_index)
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _fit_balanced_centroids(
        left, num_clusters // 2, rng
    ) + _fit_balanced_centroids(right, num_clusters - num_clusters // 2, rng)


def _build_small_world_graph(
    centroids: np.ndarray, degree: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the adjacency list of each centroid.

    It holds the nearest neighbours, a few random long-range links that bridge clusters, and a link to the
    next centroid, which keeps the graph connected.
    """
    num_centroids = len(centroids)
    blocks = np.array_split(centroids, num_centroids // 512 + 1)
    nearest = np.concatenate(
        [
            _smallest_k_indices(_squared_distances(block, centroids), degree + 1)
            for block in blocks
        ]
    )
    return np.column_stack(
        [
            nearest,
            rng.integers(num_centroids, size=(num_centroids, _NUM_LONG_RANGE_LINKS)),
            np.roll(np.arange(num_centroids), -1),
        ]
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    return np.maximum(distances, _MIN_DISTANCE)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest values in each row, in ascending order of value."""
    indices = np.argpartition(values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices, np.take_along_axis(values, indices, axis=1).argsort(axis=1), axis=1
    )
