"""Near-duplicate detection for embeddings, as connected components under cosine similarity.

Identical vectors are deduplicated first, so any number of copies becomes one node in the index; see
``vector_index``. Every edge is verified in double precision. Recall is measured against a
brute-force search, and the index is rebuilt with wider settings until it meets the target.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.functions.numbers import is_finite_array
from coilcast.llm.components import connected_components
from coilcast.llm.corpus import hash_sample_predicate, read_table
from coilcast.llm.lanes import SaltingPlan
from coilcast.llm.vector_graph import normalize_rows
from coilcast.llm.vector_index import IndexSettings, to_unit_matrix, find_links

# Each widening doubles the index's overlap, graph degree and beam width.
_MAX_WIDENINGS = 4

_ROW_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class VectorDedupResult:
    """Result of ``find_near_duplicate_vectors``.

    Attributes:
        members: One row per input row, with ``vec_id``; ``n_links``, the number of directly linked
            rows; ``component_id``, the smallest id in its connected component; and ``kept``, true
            for the row with that id.
        recall: Fraction of true edges found, measured on the audit sample.
        settings: The index settings that achieved this recall.
    """

    members: DataFrame
    recall: float
    settings: IndexSettings


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
    min_recall: float = 0.95,
    audit_sample_size: int = 2_048,
) -> VectorDedupResult:
    """Group (``vec_id``, ``embedding``) rows linked by cosine similarity of at least ``threshold``.

    Recall is audited by comparing about ``audit_sample_size`` hash-sampled distinct vectors with
    all others. Raises ``RuntimeError`` if no widening of ``settings`` reaches ``min_recall``.

    Vectors that are null, empty or all zero, or contain a null, NaN or infinity, are never linked,
    nor are vectors of different dimensions. The threshold is inclusive. Duplicate rows are linked
    like any identical vectors and get the same result. Rows with a null id are linked but never
    kept. Other columns are ignored, so their names cannot collide. Empty input gives empty output.
    """
    if not -1 < threshold < 1:
        raise ValueError("cosine must lie strictly between -1 and 1")
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    is_nonzero = "array_min(vector) != 0 OR array_max(vector) != 0"
    is_valid = F.expr(f"{is_finite_array('vector')} AND ({is_nonzero})")
    nodes = _deduplicate_vectors(vectors.filter(is_valid))

    audit = _RecallAudit.take(nodes, threshold, audit_sample_size)
    for _ in range(_MAX_WIDENINGS + 1):
        links = find_links(nodes, threshold, settings)
        if (recall := audit.recall(links)) >= min_recall:
            break
        settings = settings.widened()
    else:
        raise RuntimeError(
            f"the widest index found only {recall:.3f} of the audited links"
        )

    keyed = vectors.filter(is_valid).select("vec_id", _vector_hash())
    linked = SaltingPlan.plan(nodes, "key", "copies").join(
        keyed, _assign_components(nodes, links), spread="vec_id"
    )
    invalid = vectors.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    members = linked.select(invalid.columns).union(invalid)
    is_canonical = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return VectorDedupResult(members.withColumn("kept", is_canonical), recall, settings)


def _vector_hash() -> Column:
    """Build a 128-bit hash of the vector, used as the key to join results back to input rows."""
    hashes = (F.xxhash64(F.lit(seed), "vector").alias(f"half{seed}") for seed in (1, 2))
    return F.struct(*hashes).alias("key")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return each distinct ``vector`` with ``key``, ``copies``, min ``vec_id`` and ``node`` id."""
    min_id = F.min("vec_id").alias("vec_id")
    deduplicated = df.groupBy("vector").agg(F.count("*").alias("copies"), min_id)
    keyed = deduplicated.select("*", _vector_hash()).sortWithinPartitions("key")
    return materialize(keyed.withColumn("node", F.monotonically_increasing_id()))


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``key``."""
    roots = connected_components(links.selectExpr("node AS a", "root AS b"))
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("to_others"))
    joined = nodes.join(degrees, "node", "left").join(roots, "node", "left")
    n_links = "copies - 1 + coalesce(to_others, 0) AS n_links"
    with_root = materialize(
        joined.selectExpr("key", "vec_id", n_links, "nvl(root, node) AS root")
    )
    min_id = F.min("vec_id").alias("component_id")
    components = materialize(
        with_root.groupBy("root").agg(min_id, F.count("*").alias("size"))
    )
    labeled = SaltingPlan.plan(components, "root", "size").join(
        with_root, components, spread="key"
    )
    return labeled.select("key", "n_links", "component_id")


@dataclass(frozen=True)
class _RecallAudit:
    """Ground-truth edge counts for a sample of nodes, omitting nodes with no edges."""

    true_links: dict[int, int]

    @classmethod
    def take(cls, nodes: DataFrame, threshold: float, size: int) -> _RecallAudit:
        sample = nodes.filter(
            hash_sample_predicate(size / max(nodes.count(), 1), "key")
        )
        rows_by_dim = defaultdict(list)
        for row in sample.select("node", "vector").collect():
            rows_by_dim[len(row.vector)].append(row)
        queries = [
            (
                np.array([row.node for row in rows]),
                normalize_rows(np.array([r.vector for r in rows])),
            )
            for rows in rows_by_dim.values()
        ]
        broadcast_queries = nodes.sparkSession.sparkContext.broadcast(queries)

        def count_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_ids, vectors in broadcast_queries.value:
                    dims = batch["vector"].value_lengths().to_numpy()
                    same_dim = batch.filter(dims == vectors.shape[1])
                    for i in range(0, len(same_dim), _ROW_BATCH_SIZE):
                        yield _count_exact_neighbors(
                            query_ids,
                            vectors,
                            same_dim[i : i + _ROW_BATCH_SIZE],
                            threshold,
                        )

        counts = nodes.select("node", "copies", "vector").mapInArrow(
            count_neighbors, "node LONG, n LONG"
        )
        return cls(dict(counts.groupBy("node").sum("n").collect()))

    def recall(self, links: DataFrame) -> float:
        """Return the lower of the micro-averaged and macro-averaged (per-node) recall."""
        if not self.true_links:
            return 1.0
        audited = links.filter(f"node IN ({', '.join(map(str, self.true_links))})")
        found = dict(audited.groupBy("node").sum("n_links").collect())
        macro_recall = np.mean(
            [found.get(node, 0) / n for node, n in self.true_links.items()]
        )
        return min(
            sum(found.values()) / sum(self.true_links.values()), float(macro_recall)
        )


def _count_exact_neighbors(
    query_ids: np.ndarray, vectors: np.ndarray, batch: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    """Count each query's neighbors in ``batch`` by brute force.

    Neighbors are weighted by ``copies``, and self-matches are excluded.
    """
    query_idx, row_idx = np.nonzero(
        vectors @ to_unit_matrix(batch["vector"], vectors.shape[1]).T >= threshold
    )
    not_self = batch["node"].to_numpy()[row_idx] != query_ids[query_idx]
    counts = np.bincount(
        query_idx, not_self * batch["copies"].to_numpy()[row_idx]
    ).astype(np.int64)
    return pa.record_batch(
        {"node": query_ids[np.flatnonzero(counts)], "n": counts[counts > 0]}
    )


def embedding_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count, component and ``audited_recall`` at a 0.95 threshold."""
    result = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return result.members.withColumn("audited_recall", F.lit(result.recall))
