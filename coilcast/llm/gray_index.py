"""Link 64-bit fingerprints within a Hamming distance, using a hierarchical Gray-order index.

Fingerprints that are adjacent in Gray order share many bits. Each index node stores the bits common
to all its descendants as a mask and a pattern, so when two nodes differ in too many of those bits,
all pairs below them can be pruned (based on Tang et al. 2015).

The index is distributed as follows. Fingerprints within ``k`` bits match on ``m`` of ``k + m``
blocks, so each is assigned to one *bucket* per combination of ``m`` blocks. Larger corpora use a
larger ``m``, whose longer keys keep the buckets small. A single range sort puts every bucket in
Gray order, and the result is split into *pages* whose size is bounded regardless of bucket size. A
task searches one page, or two pages of the same bucket that their root nodes cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coilcast.folders import materialize
from coilcast.llm.components import union_components
from coilcast.llm.lanes import SaltingPlan, get_shuffle_partitions

# ``bits`` holds the key bits of the page's bucket, or null if the page has only complete buckets.
_PAGE_SCHEMA = (
    "blocks BIGINT, bits BIGINT, page BIGINT, mask BIGINT, members ARRAY<BIGINT>"
)

# Maximum number of node pairs compared at once, which bounds the memory used by a search.
_FRONTIER_BATCH_SIZE = 1 << 16

# At roughly this bucket size, searching for a fingerprint costs as much as indexing it.
_TARGET_BUCKET_SIZE = 128

# The masks and patterns of the nodes at one index level.
IndexLevel = tuple[np.ndarray, np.ndarray]


def choose_key_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the number of blocks per key (at least two), trading bucket size for bucket count."""

    def estimate_cost(n_key_blocks: int) -> float:
        n_blocks = max_distance + n_key_blocks
        bucket_size = n_fingerprints / 2 ** (64 * n_key_blocks / n_blocks)
        return math.comb(n_blocks, n_key_blocks) * (_TARGET_BUCKET_SIZE + bucket_size)

    return min(range(2, 65 - max_distance), key=estimate_cost)


def build_block_masks(max_distance: int, n_key_blocks: int = 2) -> list[int]:
    """Return a bitmask for each combination of ``n_key_blocks`` blocks.

    Any two fingerprints within ``max_distance`` match under at least one mask.
    """
    n_blocks = max_distance + n_key_blocks
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = list(map(sum, combinations(blocks, n_key_blocks)))
    return np.array(masks, np.uint64).view(np.int64).tolist()


def build_index_levels(fingerprints: np.ndarray, height: int) -> list[IndexLevel]:
    """Index Gray-ordered fingerprints, returning the leaves and ``height`` parent levels."""
    levels = [(np.full(len(fingerprints), -1, np.int64), fingerprints)]
    for _ in range(height):
        masks, patterns = levels[-1]
        left = np.arange(0, len(masks), 2)
        right = np.minimum(left + 1, len(masks) - 1)
        shared_mask = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
        levels.append((shared_mask, patterns[left] & shared_mask))
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, key_mask: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within ``max_distance`` that match under ``key_mask``.

    If ``left`` and ``right`` are the same array, each pair is yielded once, including self-pairs.
    """
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = build_index_levels(left, height)
    right_levels = left_levels if right is left else build_index_levels(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, i, j = stack.pop()
        (masks, patterns), (other_masks, other_patterns) = (
            left_levels[level],
            right_levels[level],
        )
        is_valid = (
            (i < len(masks)) & (j < len(other_masks)) & ((i <= j) | (right is not left))
        )
        i, j = i[is_valid], j[is_valid]
        diff_bits = (patterns[i] ^ other_patterns[j]) & masks[i] & other_masks[j]
        is_close = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
        is_close &= (diff_bits & key_mask) == 0
        i, j = i[is_close], j[is_close]
        if level == 0:
            yield i, j
            continue
        i = (2 * i[:, None] + (0, 0, 1, 1)).ravel()
        j = (2 * j[:, None] + (0, 1, 0, 1)).ravel()
        for offset in range(0, len(i), _FRONTIER_BATCH_SIZE):
            stack.append(
                (
                    level - 1,
                    i[offset : offset + _FRONTIER_BATCH_SIZE],
                    j[offset : offset + _FRONTIER_BATCH_SIZE],
                )
            )


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int = 4_096
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect distinct fingerprints within ``max_distance``.

    The edges form the same connected components as the full set of close pairs. Each search emits
    at most one edge per fingerprint, to the root of its local component, so dense clusters are
    never written out pair by pair. ``page_size`` affects only performance.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be from 0 to 62")
    pages = materialize(_build_pages(fingerprints, max_distance, page_size))
    single_pages = pages.select(
        "blocks", "members", F.lit(None).cast("ARRAY<BIGINT>").alias("others")
    )

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_mask, members, others in zip(*batch.columns):
                left = right = nodes = members.values.to_numpy()
                if others.is_valid:
                    right = others.values.to_numpy()
                    nodes = np.concatenate([left, right])
                roots = np.arange(len(nodes))
                for i, j in find_close_pairs(
                    left, right, max_distance, key_mask.as_py()
                ):
                    roots = union_components(roots, i, j + len(nodes) - len(right))
                is_linked = roots != np.arange(len(nodes))
                if is_linked.any():
                    yield pa.record_batch(
                        {"a": nodes[is_linked], "b": nodes[roots[is_linked]]}
                    )

    search_inputs = single_pages.union(_find_candidate_page_pairs(pages, max_distance))
    return search_inputs.mapInArrow(search_pages, "a BIGINT, b BIGINT")


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Sort buckets by Gray rank and split them into pages, identified by first fingerprint."""
    ranked = fingerprints.select(F.col("fingerprint").alias("rank"))
    rank = F.col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.select(
            rank.bitwiseXOR(F.shiftrightunsigned(rank, shift)).alias("rank")
        )
    fingerprint = rank.bitwiseXOR(F.shiftrightunsigned(rank, 1))
    n_key_blocks = choose_key_block_count(fingerprints.count(), max_distance)
    key_masks = F.lit(build_block_masks(max_distance, n_key_blocks)).cast(
        "ARRAY<BIGINT>"
    )
    sort_keys = (fingerprint.bitwiseAND(F.col("blocks")), "blocks", "rank")
    bucketed = (
        ranked.withColumn("blocks", F.explode(key_masks))
        .repartitionByRange(
            get_shuffle_partitions(fingerprints.sparkSession), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
    )
    schema = to_arrow_schema(StructType.fromDDL(_PAGE_SCHEMA))

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), page_size):
                columns = (
                    column.to_numpy()
                    for column in batch.slice(offset, page_size).columns
                )
                yield pa.RecordBatch.from_pylist(
                    list(_split_boundary_buckets(*columns)), schema
                )

    return bucketed.select("blocks", fingerprint.alias("fingerprint")).mapInArrow(
        paginate, _PAGE_SCHEMA
    )


def _split_boundary_buckets(
    key_masks: np.ndarray, fingerprints: np.ndarray
) -> Iterator[dict]:
    """Yield the pages for a slice of the sorted rows.

    The first and last buckets may extend into adjacent slices, so each gets its own page.
    """
    key_bits = fingerprints & key_masks
    bucket_starts = (
        np.flatnonzero(
            (key_bits[1:] != key_bits[:-1]) | (key_masks[1:] != key_masks[:-1])
        )
        + 1
    )
    for start, end in pairwise(
        sorted({0, *bucket_starts[:1], *bucket_starts[-1:], len(key_bits)})
    ):
        is_boundary = start == 0 or end == len(key_bits)
        for key_mask in np.unique(key_masks[start:end]):
            members = fingerprints[start:end][key_masks[start:end] == key_mask]
            yield {
                "blocks": key_mask,
                "bits": key_bits[start] if is_boundary else None,
                "page": members[0],
                "mask": ~np.bitwise_or.reduce(members ^ members[0]),
                "members": members,
            }


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Find same-bucket page pairs that may hold close fingerprints, comparing only root nodes."""
    boundary_pages = pages.where(F.col("bits").isNotNull())
    root_nodes = boundary_pages.select(
        F.struct("blocks", "bits").alias("bucket"), "page", "mask"
    )
    salting_plan = SaltingPlan.plan(
        root_nodes.groupBy("bucket").count(), "bucket", "count"
    )
    pairs = salting_plan.join(
        root_nodes, root_nodes.toDF("bucket", "other", "other_mask"), spread="page"
    ).where(
        f"page < other AND bit_count((page ^ other) & mask & other_mask) <= {max_distance}"
    )
    page_members = boundary_pages.select("blocks", "page", "members")
    return (
        pairs.select("bucket.blocks", "page", "other")
        .join(page_members, ["blocks", "page"])
        .join(page_members.toDF("blocks", "other", "others"), ["blocks", "other"])
        .select("blocks", "members", "others")
    )
