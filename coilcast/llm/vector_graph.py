"""Build and search a robust-pruned graph over one page of unit vectors (Subramanya et al., 2019).

Edges are stored as an adjacency matrix with one row of neighbour indices per vector, padded with
-1. Inserts and searches are batched, so each hop is a single array operation for the whole batch.
"""

from __future__ import annotations

import math

import numpy as np

_BATCH_SIZE = 512

# Prune an edge if a selected neighbour is closer to its target by a factor of _ALPHA.
# _TIE is the tolerance that keeps ties from being pruned.
_ALPHA, _TIE = 1.2, 1e-6

# Range search expands from every vector within this multiple of the threshold angle.
_PRUNE_ALPHA = 1.5

# Upper bound on the float32 rounding error of a cosine similarity.
_ROUNDING_TOLERANCE = 1e-4


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows in float64, avoiding overflow and underflow. Zero rows remain zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    scaled = vectors / np.maximum(
        np.abs(vectors.astype(np.float64)).max(axis=1)[:, None], tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1)[:, None], tiny)


def build_graph(vectors: np.ndarray, degree: int, beam: int) -> np.ndarray:
    """Insert vectors in batches of doubling size, linking each to nodes on its search path."""
    edges = np.full((len(vectors), degree), -1)
    medoid = _medoid(vectors)
    order = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(vectors)), medoid)
    )
    n_inserted = 0
    while n_inserted < len(order):
        batch = order[n_inserted : n_inserted + min(n_inserted + 1, _BATCH_SIZE)]
        paths = _greedy_search(
            vectors, edges, vectors[batch], np.full((len(batch), 1), medoid), beam
        )
        edges[batch] = robust_prune(vectors, batch, paths, degree)

        back_edges = to_adjacency_rows(
            edges[batch].ravel(), batch.repeat(degree), len(vectors), degree
        )
        updated = np.flatnonzero(back_edges[:, 0] >= 0)
        merged = -np.sort(
            -np.concatenate([edges[updated], back_edges[updated]], axis=1)
        )
        edges[updated], overflow = merged[:, :degree], merged[:, degree] >= 0
        edges[updated[overflow]] = robust_prune(
            vectors, updated[overflow], merged[overflow], degree
        )
        n_inserted += len(batch)
    return edges


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` neighbours per node, nearest first, pruning those each occludes."""
    neighbours = np.full((len(nodes), degree), -1)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = nodes[start : start + _BATCH_SIZE]
        pool = candidates[start : start + _BATCH_SIZE]
        points = vectors[pool]
        rows = np.arange(len(batch))
        # For unit vectors, half the squared distance equals 1 - cosine similarity.
        dists = np.maximum(1 - np.matvec(points, vectors[batch]), 0)
        dists[(pool < 0) | (pool == batch[:, None])] = np.inf
        pairwise_dists = _ALPHA**2 * (1 - points @ points.swapaxes(1, 2))
        for slot in range(degree):
            nearest = dists.argmin(axis=1)
            has_candidate = dists[rows, nearest] < np.inf
            neighbours[start + rows, slot] = np.where(
                has_candidate, pool[rows, nearest], -1
            )
            dists[pairwise_dists[rows, nearest] < dists - _TIE] = dists[
                rows, nearest
            ] = np.inf
    return neighbours


def to_adjacency_rows(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int, width: int
) -> np.ndarray:
    """Build adjacency rows from the first ``width`` targets of each source, ignoring source -1."""
    order = sources.argsort(kind="stable")
    sources, targets = sources[order], targets[order]
    slots = np.arange(len(sources)) - sources.searchsorted(sources)
    edges = np.full((n_nodes, width), -1)
    is_valid = (sources >= 0) & (slots < width)
    edges[sources[is_valid], slots[is_valid]] = targets[is_valid]
    return edges


class ProximityGraph:
    """Graph over a page's vectors. Edges from ``sources`` to ``targets`` are deduplicated."""

    def __init__(self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        n_nodes = len(vectors)
        nodes = np.arange(len(vectors))
        self.vectors = vectors
        self.start = _medoid(vectors)
        sources, targets = np.divmod(np.unique(sources * n_nodes + targets), n_nodes)
        self.edges = to_adjacency_rows(
            sources, targets, n_nodes, np.bincount(sources).max(initial=1)
        )
        undirected = [
            sources * n_nodes + targets,
            targets * n_nodes + sources,
            nodes * (n_nodes + 1),
        ]
        edge_sources, self._around = np.divmod(
            np.unique(np.concatenate(undirected)), n_nodes
        )
        self._first_around = edge_sources.searchsorted(nodes)

    def within(self, queries: np.ndarray, threshold: float, beam: int) -> np.ndarray:
        """Return a query-by-vector mask of pairs found within the cosine similarity ``threshold``.

        The threshold is relaxed slightly to allow for rounding. A greedy search runs from the
        medoid towards each query. A range search then follows edges in both directions for as long
        as it finds nearby vectors, so the number of matches is not capped. If the queries are the
        graph's own vectors, each search also starts from the query's own node.
        """
        matches = np.empty((len(queries), len(self.vectors)), bool)
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = np.arange(start, min(start + _BATCH_SIZE, len(queries)))
            query_nodes = batch if queries is self.vectors else np.full(len(batch), -1)
            entry_points = np.column_stack(
                [np.full(len(batch), self.start), query_nodes]
            )
            paths = _greedy_search(
                self.vectors, self.edges, queries[batch], entry_points, beam
            )
            matches[batch] = self._expand(queries[batch], paths, threshold).T
        return matches

    def _expand(
        self, queries: np.ndarray, paths: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Run a breadth-first range search from the nodes in ``paths``.

        Each node tracks the queries that have visited it in a bitset, so a hop is a bitwise OR.
        """
        cutoff = (
            math.cos(min(_PRUNE_ALPHA * math.acos(threshold), math.pi))
            - _ROUNDING_TOLERANCE
        )
        seeds = np.zeros((len(self.vectors) + 1, _BATCH_SIZE), bool)
        seeds[paths, np.arange(len(queries))[:, None]] = True
        visited = frontier = np.packbits(seeds[:-1], axis=1).view(np.uint64)
        matches = np.zeros((len(self.vectors), len(queries)), bool)
        while len(nodes := np.flatnonzero(frontier.any(axis=1))):
            active = np.unpackbits(frontier[nodes].view(np.uint8), axis=1).view(bool)
            cosines = self.vectors[nodes] @ queries.T
            matches[nodes] |= active[:, : len(queries)] & (
                cosines >= threshold - _ROUNDING_TOLERANCE
            )
            active[:, : len(queries)] &= cosines >= cutoff
            to_expand = np.zeros_like(visited)
            to_expand[nodes] = np.packbits(active, axis=1).view(np.uint64)
            frontier = (
                np.bitwise_or.reduceat(to_expand[self._around], self._first_around)
                & ~visited
            )
            visited = visited | frontier
        return matches


def _medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def _greedy_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the nodes each query expands until its top ``beam`` have no unvisited neighbours."""
    visited = np.zeros((len(queries), len(vectors) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    candidates = entry_points
    paths = []
    best, cosines, is_open = (
        np.empty((len(queries), 0), dtype) for dtype in (int, "f4", bool)
    )
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        scores = np.where(
            is_new, np.matvec(vectors[candidates], queries[active]), -np.inf
        )
        pool = list(
            map(np.hstack, ((best, candidates), (cosines, scores), (is_open, is_new)))
        )
        top = np.argsort(-pool[1], axis=1)[:, :beam]
        top += pool[1].shape[1] * np.arange(len(active))[:, None]
        has_open = pool[2].take(top).any(axis=1)
        active, (best, cosines, is_open) = active[has_open], (
            x.take(top[has_open]) for x in pool
        )

        nearest_open = np.arange(len(active)), is_open.argmax(axis=1)
        is_open[nearest_open] = False
        paths.append(np.full(len(queries), -1))
        paths[-1][active] = best[nearest_open]
        candidates = edges[best[nearest_open]]
    return np.column_stack(paths)
