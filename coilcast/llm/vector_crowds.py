"""Find large, dense clusters of near-duplicates and count their links without enumerating pairs.

A *dense cluster* (the ``crowd`` column) contains all vectors within half the link angle of a pivot.
By the triangle inequality, every pair of its members is linked. Pivots are more than twice the link
angle apart, so members of different clusters are never linked. For cluster members, only links to
*unclustered* vectors still need to be searched for.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.llm.vector_graph import normalize_rows

UNCLUSTERED = -1

# Keeps every intra-cluster pair above the link threshold despite double-precision rounding error.
_MARGIN = 1e-9

# With fewer sampled vectors, their mean is too far from the cluster centroid to use as a pivot.
_MIN_SAMPLED = 4

_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class DenseClusters:
    """Unit-length ``pivots`` and the minimum cosine similarity between a member and its pivot."""

    pivots: np.ndarray
    least_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, cosine_threshold: float, min_share: float
    ) -> DenseClusters:
        """Find clusters holding at least ``min_share`` of a sample of unit vectors, largest first.

        The clusters found affect only the size of the search, never which pairs count as links.
        """
        link_angle = math.acos(cosine_threshold)
        min_member_cosine = math.cos(link_angle / 2) + _MARGIN
        max_pivot_cosine = math.cos(min(2 * link_angle, math.pi))
        min_size = max(min_share * len(sample), _MIN_SAMPLED)
        batches = np.array_split(sample, len(sample) // _BATCH_SIZE + 1)
        n_neighbors = np.concatenate(
            [(batch @ sample.T >= cosine_threshold).sum(axis=1) for batch in batches]
        )

        pivots = np.empty((0, sample.shape[1]))
        while n_neighbors.max(initial=0) >= min_size:
            densest_idx = n_neighbors.argmax()
            is_neighbor = sample @ sample[densest_idx] >= cosine_threshold
            is_neighbor[densest_idx] = True
            n_neighbors[is_neighbor] = 0
            [pivot] = normalize_rows(sample[is_neighbor].sum(axis=0, keepdims=True))
            if (sample @ pivot >= min_member_cosine).sum() >= min_size and (
                pivots @ pivot < max_pivot_cosine
            ).all():
                pivots = np.vstack([pivots, pivot])
        return cls(pivots, min_member_cosine)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cluster id, or ``UNCLUSTERED``, using double precision."""
        cluster_ids = np.full(len(vectors), UNCLUSTERED)
        for start in range(0, len(vectors), _BATCH_SIZE):
            cosines = vectors[start : start + _BATCH_SIZE] @ self.pivots.T
            row_idx, pivot_idx = np.nonzero(cosines >= self.least_cosine)
            cluster_ids[start + row_idx] = pivot_idx
        return cluster_ids


def count_intra_cluster_links(members_df: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``root`` for each ``node``, based on its cluster's total ``copies``.

    There are fewer clusters than sampled vectors, so the per-cluster totals are safe to broadcast.
    """
    totals_df = members_df.groupBy("crowd").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    joined_df = members_df.join(F.broadcast(totals_df), "crowd")
    return joined_df.selectExpr("node", "n - copies AS n_links", "root")
