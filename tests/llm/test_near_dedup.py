from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from coilcast.llm import gray_index
from coilcast.llm.near_dedup import near_dedup_report


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def brute_force_components(fingerprints, max_distance: int) -> dict[int, set[int]]:
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(components, 2):
        if distance(a, b) <= max_distance and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_fingerprints(n_clusters: int, cluster_size: int) -> list[int]:
    """Generate clusters of signed fingerprints, with many pairs near a Hamming distance of 4."""
    rng = random.Random(cluster_size)
    fingerprints = set()
    for _ in range(n_clusters):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < cluster_size:
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            cluster.append(rng.choice(cluster[:20]) ^ flip_mask)
        fingerprints.update(fingerprint - 2**63 for fingerprint in cluster)
    return sorted(fingerprints)


def test_find_close_pairs_matches_brute_force():
    fingerprints = make_clustered_fingerprints(3, 150)
    left = np.array(fingerprints)
    right = np.array(fingerprints[::7])
    for other, is_candidate in (
        (left, lambda i, j: i <= j),
        (right, lambda i, j: True),
    ):
        pairs = [
            p
            for i, j in gray_index.find_close_pairs(left, other, 4, 0b11)
            for p in zip(i, j)
        ]
        assert sorted(pairs) == [
            (i, j)
            for i, a in enumerate(fingerprints)
            for j, b in enumerate(other.tolist())
            if is_candidate(i, j) and distance(a, b) <= 4 and not (a ^ b) & 0b11
        ]
