"""Prefilter rows with a Bloom filter so non-matching rows can skip a shuffle. Spark SQL only.

The key set grows with the corpus, so it is not broadcast directly. Instead, a size-capped blocked
Bloom filter is broadcast, with one machine word per block (Putze et al., 2007).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize

# About 170 MB when broadcast. The false positive rate is 1 in 190 for up to 16 million keys. It
# rises to 10% at 50 million keys and to nearly 100% from 300 million.
MAX_BLOCKS = 2**22

_KEYS_PER_BLOCK = 4
_BITS_PER_KEY = 4
_PLACE_BITS = 6


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, max_blocks: int = MAX_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the single-column ``keys_df``, and the rest.

    Every row appears in exactly one output with all its columns, regardless of their names. There
    are no false negatives: a row whose key is in ``keys_df`` is always in the first output.
    ``max_blocks`` affects only the false positive rate.
    """
    n_blocks = min(keys_df.count() // _KEYS_PER_BLOCK + 1, max_blocks)
    digest = F.col("digest")
    block_shift = _BITS_PER_KEY * _PLACE_BITS
    block = (F.shiftrightunsigned(digest, block_shift) % n_blocks).alias("block")
    positions = (
        F.shiftrightunsigned(digest, i) % 64 for i in range(0, block_shift, _PLACE_BITS)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), p.cast("int"))
        for p in positions
    )
    key_mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    key_hashes = keys_df.select(F.xxhash64(keys_df[0]).alias("digest"))
    bloom_filter = materialize(
        key_hashes.groupBy(block).agg(F.bit_or(key_mask).alias("bits"))
    )
    packed = df.select(F.xxhash64(key).alias("digest"), F.struct("*").alias("whole"))
    probed = packed.select("*", block).join(F.broadcast(bloom_filter), "block", "left")
    might_contain = F.col("bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    candidates = probed.filter(might_contain)
    unmatched = probed.filter(~might_contain)
    return candidates.select("whole.*"), unmatched.select("whole.*")
