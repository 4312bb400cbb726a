"""Exact deduplication using content-defined chunking, implemented entirely in Spark SQL.

Each text is split at content-defined boundaries. Every distinct chunk gets an ID that is verified
against the chunk's bytes, and a text's ``recipe`` is the ordered list of its chunk IDs. Two texts
are equal if and only if their recipes are equal. Chunks are shuffled once, after map-side
deduplication; later stages shuffle only recipes, which are about 1% of the size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.corpus import (
    bind_once,
    lower_ascii,
    coalesce_empty,
    read_table,
    row_key,
)
from coilcast.llm.lanes import SaltingPlan
from coilcast.llm.sieve import split_by_bloom_filter
from coilcast.llm.survivors import select_survivors, filter_to_survivors

# A segment ends at a period or newline, or after at most 256 characters.
_SEGMENT_PATTERN = r"(?s)[^.\n]{0,255}."
_MEAN_CHUNK_PIECES, _MAX_CHUNK_PIECES = 16, 64


def content_defined_chunks(text: Column) -> Column:
    """Split a text into chunks of at most 16,384 characters that concatenate to the original.

    Segment hashes determine where chunks start, so an edit shifts only nearby boundaries.
    """

    def chunk_segments(segments: Column) -> Column:
        def mark_boundary(segment: Column, idx: Column) -> Column:
            return F.when(
                (idx == 0) | (F.xxhash64(segment) % _MEAN_CHUNK_PIECES == 0), idx
            )

        def chunk_range(start: Column, end: Column) -> Column:
            def build_chunk(first: Column) -> Column:
                positions = F.sequence(
                    first, F.least(first + _MAX_CHUNK_PIECES, end) - 1
                )
                return F.concat_ws(
                    "", F.transform(positions, lambda idx: segments[idx])
                )

            return F.transform(
                F.sequence(start, end - 1, F.lit(_MAX_CHUNK_PIECES)), build_chunk
            )

        def split_at_boundaries(starts: Column) -> Column:
            def chunk_to_next_boundary(start: Column, idx: Column) -> Column:
                return chunk_range(
                    start, F.coalesce(F.get(starts, idx + 1), F.size(segments))
                )

            return F.flatten(F.transform(starts, chunk_to_next_boundary))

        return bind_once(
            F.array_compact(F.transform(segments, mark_boundary)), split_at_boundaries
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0), chunk_segments
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lower_ascii,
    chunk_hash: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group documents by normalized text and mark the largest ID in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` of the normalized text, its ``recipe`` and the ``row_key``. ``chunk_hash``
    affects only performance, since hash collisions are resolved.

    Null and empty texts form one group with an empty recipe. Long texts are not truncated. Exactly
    one row is kept even among duplicate rows, and non-null IDs take precedence over null IDs. Other
    columns are not read, so their names cannot conflict. Empty input produces empty output.
    """
    keyed_docs = docs.select(row_key(docs).alias("row_key"), "text")
    normalized = normalize(coalesce_empty("text"))
    chunks = content_defined_chunks(F.col("text"))
    recipes = keyed_docs.withColumn("text", normalized).select(
        "row_key",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks, lambda chunk: chunk_hash(chunk)).alias("hashes"),
    )

    def explode_chunks(texts: DataFrame) -> DataFrame:
        indexed_chunks = F.posexplode(chunks).alias("position", "chunk")
        return texts.withColumn("text", normalized).select("row_key", indexed_chunks)

    recipes = _resolve_hash_collisions(
        recipes, keyed_docs, explode_chunks, chunk_hash(F.col("chunk"))
    )
    members = recipes.select(
        "row_key", "text_sha256", F.struct("hashes", "variants").alias("recipe")
    )
    return select_survivors(members, "recipe", largest_id=True).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "recipe", "row_key"
    )


def _resolve_hash_collisions(
    recipes: DataFrame,
    texts: DataFrame,
    explode_chunks: Callable[[DataFrame], DataFrame],
    hash_expr: Column,
) -> DataFrame:
    """Add a ``variants`` column that, together with the hashes, uniquely identifies each chunk.

    A collision-free hash serves as its chunk's ID. Colliding chunks are numbered, and ``variants``
    lists the position and number of each one in the text. A few collisions are inevitable in a
    large corpus, so the recipes are used to find the affected texts and only those are rechunked.
    """
    distinct_chunks = explode_chunks(texts).select("chunk").distinct()
    collisions = materialize(
        distinct_chunks.groupBy(hash_expr.alias("hash")).count().filter("count > 1")
    )
    if collisions.isEmpty():
        null_variants = F.lit(None).cast("ARRAY<STRUCT<position: INT, number: INT>>")
        return recipes.withColumn("variants", null_variants)

    recipes = materialize(recipes)
    row_hashes = recipes.select("row_key", F.explode("hashes").alias("hash"))
    affected_keys = materialize(
        row_hashes.join(collisions, "hash", "left_semi").select("row_key").distinct()
    )
    candidates, _ = split_by_bloom_filter(texts, F.col("row_key"), affected_keys)
    colliding_chunks = materialize(
        explode_chunks(candidates).join(
            collisions, hash_expr == collisions["hash"], "left_semi"
        )
    )
    variant_number = F.row_number().over(Window.partitionBy(hash_expr).orderBy("chunk"))
    numbered_chunks = materialize(
        colliding_chunks.groupBy("chunk").count().withColumn("number", variant_number)
    )
    resolved = SaltingPlan.plan(numbered_chunks, "chunk", "count").join(
        colliding_chunks, numbered_chunks, spread="row_key"
    )
    variants = F.sort_array(F.collect_set(F.struct("position", "number"))).alias(
        "variants"
    )
    return recipes.join(
        materialize(resolved.groupBy("row_key").agg(variants)), "row_key", "left"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping the row that ``find_exact_duplicates`` selects per group."""
    return filter_to_survivors(docs, find_exact_duplicates(docs))


def exact_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicate is kept for each document, ignoring ASCII case."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.drop("recipe", "row_key")


EXACT_DEDUP_REPORT_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS folded
    FROM documents
)
WINDOW copies AS (PARTITION BY folded)
"""
