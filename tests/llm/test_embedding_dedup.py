from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coilcast.llm import embedding_dedup, vector_graph, vector_index
from coilcast.llm.embedding_dedup import find_near_duplicate_vectors
from coilcast.llm.vector_crowds import UNCLUSTERED, DenseClusters
from coilcast.llm.vector_graph import ProximityGraph, build_graph, normalize_rows
from coilcast.llm.vector_index import IndexSettings
from coilcast.llm.vector_shards import ShardCentroids
from tests.support.compare import CLUSTER_LIKE_CONF, settings


def random_unit_vectors(count: int, seed: int = 0) -> np.ndarray:
    return normalize_rows(np.random.default_rng(seed).normal(size=(count, 64)))


def rotate_to_cosine(vectors: np.ndarray, cosine, seed: int) -> np.ndarray:
    """Rotate each vector in a random direction to the given cosine similarity with the original."""
    directions = random_unit_vectors(len(vectors), seed)
    directions = normalize_rows(
        directions - np.vecdot(directions, vectors)[:, None] * vectors
    )
    return cosine * vectors + np.sqrt(1 - np.square(cosine)) * directions


def make_synthetic_embeddings() -> np.ndarray:
    """Build random vectors, borderline pairs, a chain, tight and loose clusters, and duplicates."""
    base = random_unit_vectors(2_000)
    pairs = rotate_to_cosine(base[:400], np.linspace(0.94, 0.97, 400)[:, None], 1)
    chain = [base[400:401]]
    for step in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.97, 10 + step))
    tight_cluster = rotate_to_cosine(base[[401] * 700], 0.995, 2)
    loose_cluster = rotate_to_cosine(base[[402] * 200], 0.975, 3)
    return np.concatenate(
        [base, pairs, *chain, tight_cluster, loose_cluster, base[[399] * 900]]
    ).astype("f4")


def make_embeddings_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": [*vectors]})
    )


def brute_force_components(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vectors_f64 = vectors.astype(float)
    norms = np.linalg.norm(vectors_f64, axis=1)
    adjacency = vectors_f64 @ vectors_f64.T / np.outer(norms, norms) >= 0.95
    component_ids = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if component_ids[root] < 0 else []
        while len(frontier):
            component_ids[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (component_ids < 0)
            )
    return adjacency.sum(axis=1) - 1, component_ids


def assert_close_to_brute_force(
    members, vectors: np.ndarray, min_recall: float
) -> None:
    ids, n_links, components, is_kept = map(np.array, zip(*sorted(members.collect())))
    true_links, true_components = brute_force_components(vectors)
    assert (
        ids.tolist() == list(range(len(vectors)))
        and (is_kept == (ids == components)).all()
    )
    assert (n_links <= true_links).all() and (
        true_components[components] == true_components
    ).all()
    assert n_links.sum() % 2 == 0 and n_links.sum() >= min_recall * true_links.sum()
    for mask in (true_links > 0, true_links == 1):
        assert np.mean(n_links[mask] / true_links[mask]) >= min_recall
        assert np.mean(components[mask] == true_components[mask]) >= min_recall


@pytest.mark.parametrize(
    "page_rows", [2_048, 256], ids=["whole shards", "several pages"]
)
def test_finds_synthetic_near_duplicates_without_false_positives(spark, page_rows):
    with settings(spark, CLUSTER_LIKE_CONF if page_rows < 2_048 else {}):
        index_settings = IndexSettings(page_rows=page_rows)
        groups = find_near_duplicate_vectors(
            make_embeddings_df(spark, make_synthetic_embeddings()),
            settings=index_settings,
        )
        assert_close_to_brute_force(groups.members, make_synthetic_embeddings(), 0.95)
    assert groups.settings.overlap == 3


def test_recall_audit_widens_low_recall_index(spark, monkeypatch):
    vectors = np.concatenate(
        [random_unit_vectors(600), rotate_to_cosine(random_unit_vectors(600), 0.955, 1)]
    )
    low_recall_settings = IndexSettings(overlap=1, page_rows=128, degree=8, beam=4)
    groups = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), settings=low_recall_settings
    )
    assert groups.settings.overlap > 1
    assert groups.recall == pytest.approx(
        groups.members.agg({"n_links": "avg"}).first()[0]
    )
    assert_close_to_brute_force(groups.members, vectors, 0.95)
    monkeypatch.setattr(embedding_dedup, "_MAX_WIDENINGS", 0)
    with pytest.raises(RuntimeError, match="audited links"):
        find_near_duplicate_vectors(
            make_embeddings_df(spark, vectors), settings=low_recall_settings
        )


def test_dense_cluster_links_internally_and_to_nearby_vectors(spark):
    base = random_unit_vectors(300)
    cluster = rotate_to_cosine(base[[0] * 500], 0.995, 1)
    boundary = rotate_to_cosine(base[[0] * 40], 0.957, 2)
    other_cluster = rotate_to_cosine(base[[1] * 200], 0.999, 3)
    pairs = rotate_to_cosine(base[2:50], 0.97, 4)
    vectors = np.concatenate(
        [base, cluster, cluster[:50], boundary, other_cluster, pairs]
    ).astype("f4")
    groups = find_near_duplicate_vectors(
        make_embeddings_df(spark, vectors), settings=IndexSettings(page_rows=128)
    )
    assert_close_to_brute_force(groups.members, vectors, 0.97)
    n_links = [row.n_links for row in sorted(groups.members.collect())]
    assert min(n_links[300:850]) >= 550 and set(n_links[890:1090]) == {200}


def test_page_pair_count_scales_linearly_with_cluster_size(spark):
    def count_page_pairs(cluster_size: int) -> int:
        centres = random_unit_vectors(1)[[0] * cluster_size]
        vectors = np.concatenate(
            [
                rotate_to_cosine(centres, 0.999, 1),
                rotate_to_cosine(centres[:5], 0.97, 2),
            ]
        )
        nodes = (
            make_embeddings_df(spark, vectors)
            .toDF("node", "vector")
            .selectExpr("*", "1L AS copies")
        )
        index_settings = IndexSettings(page_rows=64, degree=4)
        members, sizes = vector_index._place(nodes, 0.95, index_settings)
        pages = vector_index._with_cross_page_edges(
            vector_index._build_pages(members, index_settings), sizes
        )
        return vector_index._build_page_pairs(pages).count()

    assert (count_page_pairs(320), count_page_pairs(1_280)) == (5, 20)


@pytest.mark.parametrize("between", [0.99, 0.95, 0.9, 0.79, 0.0])
def test_clustered_vectors_link_iff_in_same_cluster(between):
    centres = np.concatenate(
        [random_unit_vectors(1), rotate_to_cosine(random_unit_vectors(1), between, 1)]
    ).repeat(400, axis=0)
    vectors = rotate_to_cosine(
        centres, np.tile(np.linspace(0.98, 1, 400), 2)[:, None], 2
    )
    cluster_ids = DenseClusters.fit(vectors.astype("f4"), 0.95, min_share=0.1).of(
        vectors
    )
    members = vectors[cluster_ids != UNCLUSTERED]
    member_cluster_ids = cluster_ids[cluster_ids != UNCLUSTERED]
    assert len(set(member_cluster_ids)) == (2 if between < 0.8 else 1)
    assert np.array_equal(
        members @ members.T >= 0.95, member_cluster_ids == member_cluster_ids[:, None]
    )


def test_page_graph_includes_all_edges_between_its_nodes(spark):
    nodes = (
        make_embeddings_df(spark, random_unit_vectors(300))
        .toDF("node", "vector")
        .selectExpr("*", "1L AS copies")
    )
    index_settings = IndexSettings(page_rows=128, degree=4)
    members, sizes = vector_index._place(nodes, 0.95, index_settings)
    base_pages = vector_index._build_pages(members, index_settings)
    pages = vector_index._with_cross_page_edges(base_pages, sizes).collect()

    def get_local_edges(page) -> set:
        endpoints = (
            (slot // 4, neighbour)
            for slot, neighbour in enumerate(page.edges)
            if neighbour >= 0
        )
        return {
            (page.nodes[source], page.nodes[target]) for source, target in endpoints
        }

    all_edges = set().union(*map(get_local_edges, pages))
    assert Counter(node for page in pages for node in page.nodes) == dict.fromkeys(
        range(300), 3
    )
    for page in pages:
        search_edges = get_local_edges(page) | set(zip(page.lent[::2], page.lent[1::2]))
        assert search_edges == {
            edge for edge in all_edges if set(edge) <= set(page.nodes)
        }
    assert any(page.lent for page in pages)


def test_robust_prune_matches_reference():
    points = normalize_rows(np.random.default_rng(0).normal(size=(60, 3)))
    candidates = np.tile(np.arange(-1, 60), (60, 1))
    for node, neighbours in enumerate(
        vector_graph.robust_prune(points, np.arange(60), candidates, 12)
    ):
        distances = {
            n: math.dist(points[node], points[n]) for n in range(60) if n != node
        }
        remaining, expected = sorted(distances, key=distances.get), []
        while remaining and len(expected) < 12:
            expected.append(remaining.pop(0))
            remaining = [
                n
                for n in remaining
                if 1.2 * math.dist(points[expected[-1]], points[n]) >= distances[n]
            ]
        assert neighbours[neighbours >= 0].tolist() == expected


def test_range_search_expands_beyond_beam_width_only_along_edges():
    cluster = rotate_to_cosine(random_unit_vectors(1)[[0] * 600], 0.99, 1)
    vectors = np.concatenate([random_unit_vectors(400), cluster]).astype("f4")
    edges = build_graph(vectors, degree=8, beam=4)
    graph = ProximityGraph(vectors, np.nonzero(edges >= 0)[0], edges[edges >= 0])
    assert graph.within(vectors[:1].copy(), 0.95, beam=4).sum() == 601
    assert (
        ProximityGraph(vectors, *np.empty((2, 0), int))
        .within(vectors[:1].copy(), 0.95, beam=4)
        .sum()
        == 1
    )


def test_similar_vectors_share_a_shard_with_100k_shards():
    centroids = ShardCentroids.fit(
        random_unit_vectors(8_192, 5).astype("f4"), 100_000, 0.95
    )
    original_shards = centroids.nearest(random_unit_vectors(500), 9)
    rotated_shards = centroids.nearest(
        rotate_to_cosine(random_unit_vectors(500), 0.97, 1), 9
    )
    assert len(centroids.levels) == 3 and len(np.unique(original_shards)) > 4_000
    assert (
        np.mean([bool({*a} & {*b}) for a, b in zip(original_shards, rotated_shards)])
        > 0.95
    )
