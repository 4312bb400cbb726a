"""Assign vectors to overlapping shards using a bounded-size model that scales with the table.

A shard's centre is the sum of one k-means centroid from each of a few levels, where each level is
fitted to the residuals of the previous ones (residual quantisation: Chen et al., 2010). Three
levels of 256 centroids address 16 million shards, and a vector's nearest shards can be found
without an exhaustive search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_MAX_CENTROIDS = 256
_LLOYD_STEPS = 8
_AT_ONCE = 1_024


def level_count(n_shards: int) -> int:
    return max(math.ceil(math.log(max(n_shards, 1), _MAX_CENTROIDS)), 1)


@dataclass(frozen=True)
class ShardCentroids:
    """The k-means centroids for each level of the residual quantiser."""

    levels: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, n_shards: int, threshold: float) -> ShardCentroids:
        """Fit centroids for approximately ``n_shards`` shards to a sample of unit vectors.

        The sample is first deduplicated at the cosine similarity ``threshold``. Otherwise a large
        group of near-duplicates would attract many centroids and be split across shards.
        """
        residuals = _deduplicate_sample(sample, threshold)
        n_levels = level_count(n_shards)
        levels = []
        for _ in range(n_levels if len(sample) else 0):
            centroids = _k_means(residuals, math.ceil(n_shards ** (1 / n_levels)))
            residuals = (
                residuals - centroids[_distances(residuals, centroids).argmin(axis=-1)]
            )
            levels.append(centroids)
        return cls(levels)

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the IDs of up to ``k`` approximately nearest shards for each unit vector."""
        batches = np.array_split(vectors, len(vectors) // _AT_ONCE + 1)
        return np.concatenate([self._beam_search(batch, k) for batch in batches])

    def _beam_search(self, vectors: np.ndarray, k: int) -> np.ndarray:
        rows = np.arange(len(vectors))[:, None]
        shard_ids = np.zeros((len(vectors), 1), np.int64)
        residuals = vectors[:, None]
        for centroids in self.levels:
            distances = _distances(residuals, centroids).reshape(len(vectors), -1)
            nearest = distances.argpartition(min(k, distances.shape[1]) - 1, axis=1)[
                :, :k
            ]
            parent, child = np.divmod(nearest, len(centroids))
            shard_ids = shard_ids[rows, parent] * len(centroids) + child
            residuals = residuals[rows, parent] - centroids[child]
        return shard_ids


def _deduplicate_sample(sample: np.ndarray, threshold: float) -> np.ndarray:
    is_first = np.empty(len(sample), bool)
    for start in range(0, len(sample), _AT_ONCE):
        is_similar = (
            sample[start : start + _AT_ONCE] @ sample[: start + _AT_ONCE].T >= threshold
        )
        is_first[start : start + _AT_ONCE] = ~np.tril(is_similar, start - 1).any(axis=1)
    return sample[is_first]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(points).sum(axis=-1)[..., None] + np.square(
        centroids
    ).sum(axis=-1)
    return squared_norms - 2 * np.tensordot(points, centroids.T, 1)


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(points)[:n_clusters]
    for _ in range(_LLOYD_STEPS):
        labels = _distances(points, centroids).argmin(axis=-1)
        membership = (np.unique(labels)[:, None] == labels).astype(points.dtype)
        centroids = membership @ points / membership.sum(axis=1)[:, None]
    return centroids
