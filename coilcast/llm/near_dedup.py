"""Near-duplicate detection by clustering SimHash fingerprints on Hamming distance.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so a large
group of duplicates needs only one index entry.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.components import connected_components
from coilcast.llm.corpus import apply_text_udf, read_table, row_key
from coilcast.llm.gray_index import link_close_fingerprints
from coilcast.llm.lanes import SaltingPlan
from coilcast.llm.survivors import select_survivors, filter_to_survivors

SHINGLE_WORDS, MAX_DISTANCE = 4, 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half the shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Every run of ``shingle_words`` words
    is a shingle, including repeats. A shorter text is one shingle, and a text with no words gives 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest ID), ``group_size``, ``kept`` and the ``row_key``. The search misses no close pairs.

    Null and empty texts have fingerprint 0, which is matched like any other. Long texts are not
    truncated, and a tied bit vote gives 0. Exactly one row with the smallest ID is kept, even among
    duplicate rows; ``component_id`` is null only if all IDs in the group are null. Other columns
    are not read, so their names cannot conflict. Empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = apply_text_udf(
        docs["text"], lambda: partial(simhash, shingle_words=shingle_words), "BIGINT"
    )
    doc_fingerprints = materialize(
        docs.select(row_key(docs).alias("row_key"), fingerprint.alias("fingerprint"))
    )
    fingerprint_counts = materialize(doc_fingerprints.groupBy("fingerprint").count())
    components = connected_components(
        link_close_fingerprints(fingerprint_counts, max_distance)
    )
    with_roots = SaltingPlan.plan(fingerprint_counts, "fingerprint", "count").join(
        doc_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        spread="row_key",
        how="left",
    )
    members = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    labelled = select_survivors(members, "root", largest_id=False).withColumnRenamed(
        "keep_id", "component_id"
    )
    return labelled.select(
        "doc_id", "fingerprint", "component_id", "group_size", "kept", "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row that ``find_near_duplicates`` selects per group."""
    return filter_to_survivors(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def near_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and near-duplicate group."""
    duplicates = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    ).drop("row_key")
