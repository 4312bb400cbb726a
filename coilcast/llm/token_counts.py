"""Compute exact token counts for a byte-level BPE tokenizer without re-encoding common words.

The tokenizer splits a text into pre-tokens and encodes each independently, so a text's token count
is the sum over its pre-tokens. Each task uses a two-tier lookup: a broadcast hash table of frequent
pre-tokens, then a per-worker cache populated by encoding the misses. Pre-tokens are never shuffled.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coilcast.llm.corpus import (
    sample_distinct,
    coalesce_empty,
    apply_text_udf,
    read_table,
)

# The byte-level split regex, with placeholders for the letter, number and whitespace classes.
_SPLIT_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_BMP_SIZE = 0x10000

# Longer pre-tokens are re-encoded every time, which bounds the size of a table or cache entry.
_MAX_STORED_CHARS = 48


@cache
def _compile_split_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile a fast split pattern for the Basic Multilingual Plane and one for all of Unicode.

    Unicode versions differ on what counts as a letter, so the character classes are derived from the
    tokenizers library: it splits the sequence of all characters into runs, and each run is
    classified by checking whether it merges with a known member of a class.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    char_classes = {"L": "", "N": "", "S": " "}
    patterns = []
    for start in range(0, sys.maxunicode, _BMP_SIZE):
        plane = re.sub(
            "[ \ud800-\udfff]", "", "".join(map(chr, range(start, start + _BMP_SIZE)))
        )
        for _, (run_start, run_end) in pre_tokenize(plane):
            for class_name, probe_char in (("L", "a"), ("N", "1"), ("S", "\t")):
                if len(pre_tokenize(probe_char + plane[run_start])) == 1:
                    char_classes[
                        class_name
                    ] += f"{plane[run_start]}-{plane[run_end - 1]}"
        patterns.append(_SPLIT_PATTERN_TEMPLATE.format(**char_classes))
    return re.compile(patterns[0]), re.compile(patterns[-1])


@dataclass(frozen=True)
class _PreTokenizer:
    """Replicates the tokenizer's pre-tokenization step, which runs before BPE merges."""

    special: re.Pattern | None
    basic: re.Pattern
    general: re.Pattern

    def split(self, text: str) -> tuple[list[str], int]:
        """Return the text's pre-tokens and the number of special tokens it contains."""
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        pattern = self.basic if is_bmp_only else self.general
        parts = self.special.split(text) if self.special else [text]
        pre_tokens = []
        for part in parts:
            pre_tokens += pattern.findall(part)
        return pre_tokens, len(parts) - 1


def _build_pre_tokenizer(definition: str) -> _PreTokenizer:
    config = json.loads(definition)
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or (
            pre_tokenizer_config.get("type"),
            pre_tokenizer_config.get("add_prefix_space"),
        )
        != ("ByteLevel", False)
        or not pre_tokenizer_config.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "counting needs a byte-level tokenizer that leaves its input as it is"
        )
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    special_pattern = (
        re.compile("|".join(map(re.escape, special_tokens))) if special_tokens else None
    )
    return _PreTokenizer(special_pattern, *_compile_split_patterns())


class _TokenCountCache(dict):
    """Maps pre-tokens to token counts, trying the lookup table, an LRU cache, then the encoder."""

    def __init__(self, definition: str, table: dict[str, int], cache_size: int):
        super().__init__(table)
        self._model = Tokenizer.from_str(definition).model
        # The vocabulary represents unprintable bytes as characters starting at U+0100.
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        self._stand_ins = {byte: 256 + i for i, byte in enumerate(unprintable)}
        self._cached = lru_cache(cache_size)(self._encoded)

    def _encoded(self, pre_token: str) -> int:
        byte_level_text = (
            pre_token.encode().decode("latin-1").translate(self._stand_ins)
        )
        return len(self._model.tokenize(byte_level_text))

    def __missing__(self, pre_token: str) -> int:
        return (self._cached if len(pre_token) <= _MAX_STORED_CHARS else self._encoded)(
            pre_token
        )


def _precompute_token_counts(
    sample_df: DataFrame, definition: str, pre_tokenizer: _PreTokenizer, table_size: int
) -> dict[str, int]:
    """Return token counts for the ``table_size`` most frequent pre-tokens in a bounded sample."""

    def build_lookup_table(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for batch in batches:
            for text in batch.column(0):
                frequencies.update(
                    pre_tokenizer.split(text.as_py().decode(errors="replace"))[0]
                )
                if len(frequencies) > 8 * table_size:
                    frequencies = Counter(dict(frequencies.most_common(2 * table_size)))
        candidates = (
            pre_token
            for pre_token in frequencies
            if len(pre_token) <= _MAX_STORED_CHARS
        )
        most_frequent = heapq.nlargest(table_size, candidates, frequencies.get)
        token_counts = _TokenCountCache(definition, {}, 0)
        yield pa.record_batch(
            {
                "pre_token": pa.array(most_frequent, pa.string()),
                "length": pa.array(
                    [token_counts[pre_token] for pre_token in most_frequent], pa.int16()
                ),
            }
        )

    single_partition_df = sample_df.select(F.col("text").cast("binary")).repartition(1)
    return dict(
        single_partition_df.mapInArrow(
            build_lookup_table, "pre_token STRING, length SMALLINT"
        ).collect()
    )


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    table_size: int = 65_536,
    cache_size: int = 262_144,
    sample_size: int = 2_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizers library.

    No special tokens, truncation or padding are applied, and a special token string in a text counts
    as one token. The tokenizer file is read on the driver. The broadcast table holds at most
    ``table_size`` short pre-tokens, selected from about ``sample_size`` documents, and each worker
    caches up to ``cache_size`` more. These three parameters affect performance only, never results.

    Null and empty texts have zero bytes and zero tokens, and long texts are counted in full.
    Duplicate rows and rows with null ids are preserved. Empty input gives empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    pre_tokenizer = _build_pre_tokenizer(definition)
    text_col = coalesce_empty("text")
    sample_df = sample_distinct(docs_df.select(text_col.alias("text")), sample_size)
    table = _precompute_token_counts(sample_df, definition, pre_tokenizer, table_size)
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": table}
    )

    def make_token_counter():
        # Each worker loads a broadcast value once, so a cache stored in it is reused across tasks.
        state = broadcast_state.value
        if "lengths" not in state:
            state["lengths"] = _TokenCountCache(
                state["definition"], state["table"], cache_size
            )
        get_token_count = state["lengths"].__getitem__

        def count_text_tokens(text: str) -> int:
            pre_tokens, n_special = pre_tokenizer.split(text)
            return n_special + sum(map(get_token_count, pre_tokens))

        return count_text_tokens

    return docs_df.select(
        "doc_id",
        F.octet_length(text_col).cast("long").alias("n_bytes"),
        apply_text_udf(text_col, make_token_counter, "BIGINT").alias("n_tokens"),
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Report each document's byte and token counts, flagging those over ``max_tokens``."""
    tokenizer_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > max_tokens)
