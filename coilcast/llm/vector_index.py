"""Find similarity links in a table of vectors by building and searching a flat proximity graph.

Each vector is assigned to its few nearest shards. Each shard is hash-partitioned into pages small
enough for one task, and each page gets a robust-pruned graph. A vector's edges are the union of its
edges from all its pages. Search is task-local: a page receives the merged edges between its own
vectors and is searched against itself and every other page in its shard. Tasks emit only a link
count per vector and a spanning forest.

A dense cluster with more vectors than fit in a page gets dedicated pages, numbered after the
shard's ``n_loose`` regular pages. These are searched only against the regular pages, so the cost is
linear in the cluster size; see ``vector_crowds``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.components import union_components
from coilcast.llm.corpus import hash_sample_predicate
from coilcast.llm.lanes import SaltingPlan
from coilcast.llm.vector_crowds import (
    UNCLUSTERED,
    DenseClusters,
    count_intra_cluster_links,
)
from coilcast.llm.vector_graph import ProximityGraph, build_graph, normalize_rows
from coilcast.llm.vector_shards import ShardCentroids, level_count
from coilcast.operators.tasks import Columns, Record, map_records

_PAGE_KEY_COLUMNS = ("shard", "page", "n_pages", "n_loose", "crowded")
_PAGE_DATA_COLUMNS = ("nodes", "copies", "homes", "vectors", "edges", "lent")
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexSettings:
    """Settings that trade cost for recall. None of them can introduce false positives.

    Attributes:
        overlap: Number of shards per vector, per centroid level required by the shard count.
        page_rows: Approximate maximum vectors per page. An average shard has half as many.
        degree: Maximum edges per vector in a single page's graph.
        beam: Beam width of the greedy search.
        sample_rows: Approximate number of vectors sampled to fit the centroids.
    """

    overlap: int = 3
    page_rows: int = 2_048
    degree: int = 16
    beam: int = 12
    sample_rows: int = 8_192

    def widened(self) -> IndexSettings:
        return replace(
            self, overlap=2 * self.overlap, degree=2 * self.degree, beam=2 * self.beam
        )


def to_unit_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors of length ``dim`` to a matrix with L2-normalized rows."""
    return normalize_rows(vectors.flatten().to_numpy().reshape(len(vectors), dim))


def find_links(nodes: DataFrame, cosine: float, settings: IndexSettings) -> DataFrame:
    """Index and search ``nodes``, which has columns ``node`` (unique), ``vector`` and ``copies``.

    Returns one or more rows per linked ``node``. Its ``n_links`` values sum to the total ``copies``
    of its neighbours, and the (``node``, ``root``) pairs form the same connected components as the
    links themselves.
    """
    members, shard_sizes = _place(nodes, cosine, settings)
    indexed = _build_pages(members, settings)
    pages = _with_cross_page_edges(indexed, shard_sizes)
    search = partial(_search_page_pair, cosine, settings.beam)
    schema = "node LONG, n_links LONG, root LONG"
    links = map_records(
        pages.filter("NOT crowded"), search, ["shard", *_PAGE_DATA_COLUMNS], [], schema
    )
    any_split, any_dense = shard_sizes.selectExpr(
        "any(n_pages > 1)", "any(n_pages > n_loose)"
    ).first()
    if any_split:
        page_pairs = _build_page_pairs(materialize(pages.filter("n_pages > 1")))
        links = links.union(
            map_records(page_pairs, search, page_pairs.columns, [], schema)
        )
    if any_dense:
        clustered = indexed.filter("crowded").select(
            F.inline(F.arrays_zip("nodes", "copies", "crowds"))
        )
        links = links.union(
            count_intra_cluster_links(
                clustered.toDF("node", "copies", "crowd").distinct()
            )
        )
    return materialize(links)


def _assign_page(node_col: str) -> Column:
    n_buckets = F.expr("if(crowded, n_pages - n_loose, n_loose)")
    return F.expr("if(crowded, n_loose, 0)") + F.pmod(F.xxhash64(node_col), n_buckets)


def _place(
    nodes: DataFrame, cosine: float, settings: IndexSettings
) -> tuple[DataFrame, DataFrame]:
    """Return one row per node and ``shard`` with its assigned ``page``, and the shard sizes.

    Vectors of different lengths never share a shard. Those that differ from the most common length
    are truncated or zero-padded for shard assignment only, and are excluded from dense clusters.
    """
    length = F.size("vector")
    n_nodes, dim = nodes.agg(
        F.count("*"), F.coalesce(F.mode(length, True), F.lit(1))
    ).first()
    shards_per_replica = 2 * n_nodes / settings.page_rows
    overlap = settings.overlap * level_count(
        math.ceil(settings.overlap * shards_per_replica)
    )
    n_shards = math.ceil(overlap * shards_per_replica) if shards_per_replica > 1 else 1

    padded = F.slice(
        F.concat("vector", F.array_repeat(F.col("vector")[0] * 0, dim)), 1, dim
    )
    resized = F.when(length == dim, F.col("vector")).otherwise(padded)
    sampled = nodes.filter(
        hash_sample_predicate(settings.sample_rows / max(n_nodes, 1), "vector")
    )
    table = sampled.select(resized.alias("vector"), "node").toArrow().sort_by("node")
    sample = to_unit_matrix(table["vector"].combine_chunks(), dim).astype(np.float32)
    centroids = ShardCentroids.fit(sample, n_shards, cosine)
    clusters = DenseClusters.fit(
        sample, cosine, min_share=settings.page_rows / max(n_nodes, 1)
    )

    @F.arrow_udf("STRUCT<homes: ARRAY<BIGINT>, crowd: BIGINT>")
    def assign_vectors(vectors: pa.Array) -> pa.Array:
        normalized = to_unit_matrix(vectors, dim)
        ids = centroids.nearest(normalized.astype(np.float32), overlap)
        shard_lists = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * ids.shape[1], ids.ravel()
        )
        return pa.StructArray.from_arrays(
            [shard_lists, clusters.of(normalized)], ["homes", "crowd"]
        )

    assigned = nodes.select(
        "node", "copies", "vector", F.inline(F.array(assign_vectors(resized)))
    )
    assigned = assigned.withColumn(
        "crowded", (length == dim) & (F.col("crowd") != UNCLUSTERED)
    )
    members = assigned.withColumn("home", F.explode_outer("homes"))
    members = members.withColumn("shard", F.struct(length.alias("length"), "home"))
    predicates = (~F.col("crowded"), F.col("crowded"))
    n_regular, n_dense = (
        F.ceil(F.count_if(pred) / settings.page_rows) for pred in predicates
    )
    page_counts = n_regular.alias("n_loose"), (n_regular + n_dense).alias("n_pages")
    shard_sizes = materialize(
        members.groupBy("shard").agg(F.count("*").alias("count"), *page_counts)
    )
    joined = SaltingPlan.plan(shard_sizes, "shard", "count").join(
        members, shard_sizes, spread="node"
    )
    return joined.withColumn("page", _assign_page("node")), shard_sizes


def _build_pages(members: DataFrame, settings: IndexSettings) -> DataFrame:
    """Build each page's graph and return one row per page, with members sorted by node.

    ``edges`` holds the page's graph, and ``for_others`` the edges whose endpoints also share
    another shard.
    """
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("node", "copies", "crowd", "homes", "vector"))
    )
    array_exprs = [f"all.{name} AS {name}s" for name in ("node", "crowd", "vector")]
    grouped = members.groupBy(*_PAGE_KEY_COLUMNS).agg(sorted_rows.alias("all"))
    pages = grouped.selectExpr(
        *_PAGE_KEY_COLUMNS, "all.copies", "all.homes", *array_exprs
    )

    def build_page_graph(page: Record) -> Columns:
        vectors = normalize_rows(page.vectors).astype(np.float32)
        edges = build_graph(vectors, settings.degree, settings.beam)
        sources = np.nonzero(edges >= 0)[0]
        targets = edges[edges >= 0]
        is_shared = np.zeros((len(sources), page.homes.shape[1]), bool)
        for shard_ids in page.homes.T:
            is_shared |= page.homes[sources] == shard_ids[targets, None]
        edge_idx, slot = np.nonzero(
            is_shared & (page.homes[sources] != page.shard["home"])
        )
        return {
            "edges": [edges.ravel()],
            "home": [page.homes[sources[edge_idx], slot]],
            "source": [page.nodes[sources[edge_idx]]],
            "target": [page.nodes[targets[edge_idx]]],
        }

    edge_schema = (
        "edges ARRAY<INT>, home ARRAY<LONG>, source ARRAY<LONG>, target ARRAY<LONG>"
    )
    indexed = map_records(
        pages, build_page_graph, pages.columns, pages.columns, edge_schema
    )
    shared_edges = F.arrays_zip("home", "source", "target").alias("for_others")
    return materialize(indexed.select(*pages.columns, "edges", shared_edges))


def _with_cross_page_edges(pages: DataFrame, shard_sizes: DataFrame) -> DataFrame:
    """Add ``lent``: the endpoints of edges that other pages built between this page's nodes."""
    exploded = pages.select("shard.length", "crowded", F.inline("for_others"))
    keyed = exploded.withColumn("shard", F.struct("length", "home"))
    joined = SaltingPlan.plan(shard_sizes, "shard", "count").join(
        keyed, shard_sizes, spread="source"
    )
    same_page = joined.withColumn("page", _assign_page("source")).filter(
        F.col("page") == _assign_page("target")
    )
    endpoints = F.flatten(F.collect_list(F.array("source", "target")))
    shared_edges = same_page.groupBy(*_PAGE_KEY_COLUMNS).agg(endpoints.alias("lent"))
    merged = pages.drop("for_others").join(
        shared_edges.hint("merge"), list(_PAGE_KEY_COLUMNS), "left"
    )
    return merged.withColumn("lent", F.coalesce("lent", F.array()))


def _build_page_pairs(pages: DataFrame) -> DataFrame:
    """Join each regular page to every later page in its shard, with columns prefixed ``other_``."""
    later = F.explode(F.sequence(F.col("page") + 1, F.col("n_pages") - 1)).alias(
        "second"
    )
    earlier = F.explode(F.sequence(F.lit(0), F.least("page", "n_loose") - 1)).alias(
        "first"
    )
    prefixed_cols = [F.col(name).alias(f"other_{name}") for name in _PAGE_DATA_COLUMNS]
    left_pages = pages.filter("page < n_pages - 1 AND NOT crowded")
    left = left_pages.select(
        "shard", F.col("page").alias("first"), later, *_PAGE_DATA_COLUMNS
    )
    right_pages = pages.filter("page > 0 AND n_loose > 0")
    right = right_pages.select(
        "shard", earlier, F.col("page").alias("second"), *prefixed_cols
    )
    return left.join(right.hint("merge"), ["shard", "first", "second"])


class _IndexPage:
    """A page loaded in a task, with a graph that combines its local and cross-page edges."""

    def __init__(self, record: Record, prefix: str = ""):
        self.nodes, self.copies, self.homes, vectors, edges, shared_edges = (
            getattr(record, prefix + name) for name in _PAGE_DATA_COLUMNS
        )
        self.exact = normalize_rows(vectors)
        edges = edges.reshape(len(vectors), -1)
        local_edges = np.column_stack([np.nonzero(edges >= 0)[0], edges[edges >= 0]])
        all_edges = np.concatenate(
            [local_edges, self.nodes.searchsorted(shared_edges).reshape(-1, 2)]
        )
        self.graph = ProximityGraph(self.exact.astype(np.float32), *all_edges.T)


def _search_page_pair(cosine: float, beam: int, tile: Record) -> Columns:
    """Search a page against itself, or two pages against each other, and verify the candidates."""
    left = _IndexPage(tile)
    right = _IndexPage(tile, "other_") if hasattr(tile, "other_nodes") else left
    candidates = right.graph.within(left.graph.vectors, cosine, beam)
    if right is left:
        candidates = np.triu(candidates | candidates.T, 1)
        nodes = left.nodes
    else:
        candidates |= left.graph.within(right.graph.vectors, cosine, beam).T
        nodes = np.concatenate([left.nodes, right.nodes])

    n_links = np.zeros_like(nodes)
    roots = np.arange(len(nodes))
    offset = len(nodes) - len(right.nodes)
    for left_idx, right_idx in _verify_candidates(
        left, right, candidates, cosine, tile.shard["home"]
    ):
        np.add.at(n_links, left_idx, right.copies[right_idx])
        np.add.at(n_links, offset + right_idx, left.copies[left_idx])
        roots = union_components(roots, left_idx, offset + right_idx)
    is_linked = n_links > 0
    return {
        "node": nodes[is_linked],
        "n_links": n_links[is_linked],
        "root": nodes[roots[is_linked]],
    }


def _verify_candidates(
    left: _IndexPage,
    right: _IndexPage,
    candidates: np.ndarray,
    cosine: float,
    shard_id: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the candidate pairs that meet the ``cosine`` threshold in float64.

    Pairs that also share a shard numbered below ``shard_id`` are skipped to avoid double counting.
    """
    candidate_rows = np.flatnonzero(candidates.any(axis=1))
    for start in range(0, len(candidate_rows), _ROW_BATCH_SIZE):
        rows = candidate_rows[start : start + _ROW_BATCH_SIZE]
        cols = np.flatnonzero(candidates[rows].any(axis=0))
        valid = candidates[np.ix_(rows, cols)] & (
            left.exact[rows] @ right.exact[cols].T >= cosine
        )
        left_shards = left.homes[rows]
        right_shards = right.homes[cols]
        for shard in np.intersect1d(left_shards[left_shards < shard_id], right_shards):
            valid[
                np.ix_(
                    (left_shards == shard).any(axis=1),
                    (right_shards == shard).any(axis=1),
                )
            ] = False
        row_idx, col_idx = np.nonzero(valid)
        yield rows[row_idx], cols[col_idx]
