"""Align two tokenizers over a corpus, for transferring a model between vocabularies.

A is a byte-level BPE tokenizer and B is a SentencePiece model. The byte offsets where both have a
token boundary split a text into *groups*, and the last A and B tokens of a group form a *link*.
Corpus-wide link counts for each id pair identify the best matching A token for each B token.

Texts are deduplicated on their full content in a single shuffle, with map-side partial aggregation.
Each distinct text is then tokenized once and weighted by its number of occurrences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coilcast.folders import materialize
from coilcast.llm.corpus import coalesce_empty, read_table
from coilcast.llm.lanes import SaltingPlan
from coilcast.llm.segments import iter_bounded_slices, segment_sums

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# An id pair is packed into one integer, with B's id in this many low bits.
_ID_BITS = 32

# A single space before a word, where both tokenizers start a new token.
_WORD_BOUNDARY_PATTERN = re.compile(r" (?<=[^ ] )(?=\S)")

_WORD_BATCH_SIZE = 256

_ALIGNMENT_TYPE = pa.struct(
    dict.fromkeys(("n_a", "n_b", "n_groups"), pa.int64())
    | {
        "groups": pa.string(),
        "pairs": pa.list_(pa.int64()),
        "times": pa.list_(pa.int32()),
    }
)


class TokenAligner:
    """Aligns tokenizers A and B, loaded from A's JSON definition and B's serialized model."""

    def __init__(self, a_definition: str, b_model: bytes):
        self._a = Tokenizer.from_str(a_definition)
        self._b = SentencePieceProcessor(model_proto=b_model)
        if not isinstance(self._a.pre_tokenizer, ByteLevel):
            raise ValueError("the first tokenizer must be a byte-level one")
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()

        self._bytes = [
            np.array(vocab, object) for vocab in (self._a_bytes(), self._b_bytes())
        ]
        self._sizes = [
            np.array([len(token) for token in vocab]) for vocab in self._bytes
        ]
        self._digits = np.array([b"%d" % i for i in range(max(map(len, self._bytes)))])
        spans_words = any(re.search(rb"[^ ] ", piece) for piece in self._bytes[1])
        self._may_cut = self._a.pre_tokenizer.use_regex and not spans_words

    def _a_bytes(self) -> list[bytes]:
        # The vocabulary represents unprintable bytes as characters starting at U+0100.
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        char_to_byte = dict(enumerate(unprintable, 256))
        tokens = map(self._a.id_to_token, range(max(self._a.get_vocab().values()) + 1))
        return [
            (token or "").translate(char_to_byte).encode("latin-1", "ignore")
            for token in tokens
        ]

    def _b_bytes(self) -> list[bytes]:
        pieces = enumerate(self._b.id_to_piece(list(range(len(self._b)))))
        return [
            (
                bytes.fromhex(p[3:5])
                if self._b.is_byte(i)
                else p.replace(_SPACE_MARK, " ").encode()
            )
            for i, p in pieces
        ]

    def align(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return an ``_ALIGNMENT_TYPE`` struct per text, with ``times`` counting each of ``pairs``.

        If no token can span two words, neither can a group. In that case each distinct word is
        encoded and aligned only once, and each text's result is assembled from its words.
        """
        word_lists = pa.array(
            list(map(self._words_of, texts)), pa.large_list(pa.large_string())
        )
        words, n_words = (
            word_lists.flatten().dictionary_encode(),
            word_lists.value_lengths().to_numpy(),
        )
        if not len(words):
            return pa.array([(0, 0, 0, "", [], [])] * len(texts), _ALIGNMENT_TYPE)
        batches = batched(words.dictionary.to_pylist(), _WORD_BATCH_SIZE)
        encoded = [chunk for batch in batches for chunk in self._encode(list(batch))]
        counts, groups, links = self._align_words(
            [pa.concat_arrays(x) for x in zip(*encoded)]
        )

        word_ids = words.indices.to_numpy()
        has_tokens = segment_sums(counts[0][word_ids] == 0, n_words) == 0
        word_ids, n_words = word_ids[has_tokens.repeat(n_words)], n_words * has_tokens
        totals = [segment_sums(count[word_ids], n_words) for count in counts]
        joined = pc.binary_join(
            _to_list_array(groups.take(word_ids), n_words), pa.scalar("", groups.type)
        )
        pair_counts = _segment_value_counts(links.take(word_ids).flatten(), totals[-1])
        fields = [*totals, pc.ascii_rtrim(joined, ";"), *pair_counts]
        return pa.StructArray.from_arrays(fields, _ALIGNMENT_TYPE.names).cast(
            _ALIGNMENT_TYPE
        )

    def _words_of(self, text: bytes) -> list[str]:
        decoded = text.decode(errors="replace")
        return self._words(decoded) if text and decoded.encode() == text else []

    def _words(self, text: str) -> list[str]:
        return _WORD_BOUNDARY_PATTERN.split(text) if self._may_cut else [text]

    def _encode(self, words: list[str]) -> Iterator[list[pa.LargeListArray]]:
        """Yield A's and B's token ids for each word with a leading space, which B adds itself.

        The words are encoded as a single text and split by byte length. If an irregular word would
        make this differ from encoding them separately, the batch is bisected to isolate it. A word
        that fails to round-trip through either tokenizer gets no tokens.
        """
        joined = " ".join(words)
        if len(words) == 1 or self._words(joined) == words:
            [a_encoding] = self._a.encode_batch_fast(
                [f" {joined}"], add_special_tokens=False
            )
            ids = [
                np.array(seq, np.int64)
                for seq in (a_encoding.ids, self._b.encode(joined))
            ]
            if self._add_up(ids, joined.encode()):
                word_bounds = np.cumsum(
                    [0, *(len(word.encode()) + 1 for word in words)]
                )
                token_ends = (
                    sizes[seq].cumsum() for sizes, seq in zip(self._sizes, ids)
                )
                offsets = (
                    ends.searchsorted(word_bounds, "right") for ends in token_ends
                )
                yield list(map(pa.LargeListArray.from_arrays, offsets, ids))
                return
        if len(words) == 1:
            yield [pa.array([[]], pa.large_list(pa.int64()))] * 2
        else:
            yield from self._encode(words[: len(words) // 2])
            yield from self._encode(words[len(words) // 2 :])

    def _add_up(self, ids: list[np.ndarray], text: bytes) -> bool:
        return {
            b"".join(vocab[seq].tolist()) for vocab, seq in zip(self._bytes, ids)
        } == {b" " + text}

    def _align_words(
        self, tokens: list[pa.LargeListArray]
    ) -> tuple[list[np.ndarray], pa.LargeStringArray, pa.LargeListArray]:
        """Return each word's counts (A tokens, B tokens, groups), serialized groups and links."""
        ids = [id_lists.flatten().to_numpy() for id_lists in tokens]
        n_tokens = [id_lists.value_lengths().to_numpy() for id_lists in tokens]
        token_ends = [sizes[seq].cumsum() for sizes, seq in zip(self._sizes, ids)]
        is_shared_boundary = np.bincount(np.concatenate(token_ends)) == 2
        is_group_end = [is_shared_boundary[ends] for ends in token_ends]
        n_groups = segment_sums(is_group_end[0], n_tokens[0])
        links = _to_list_array(
            ids[0][is_group_end[0]] << _ID_BITS | ids[1][is_group_end[1]], n_groups
        )

        widths = np.strings.str_len(self._digits) + 1
        n_chars = sum(segment_sums(widths[seq], n) for seq, n in zip(ids, n_tokens))
        buffers = map(
            pa.py_buffer,
            (np.append(0, n_chars.cumsum()), self._spelt(ids, is_group_end)),
        )
        return (
            [*n_tokens, n_groups],
            pa.LargeStringArray.from_buffers(len(links), *buffers),
            links,
        )

    def _spelt(self, ids: list[np.ndarray], is_group_end: list[np.ndarray]) -> bytes:
        """Serialize the groups as ``a1,a2|b1;a3|b2,b3;``."""
        order = np.concatenate([mask.cumsum() - mask for mask in is_group_end]).argsort(
            kind="stable"
        )
        separators = np.concatenate(
            [np.where(mask, sep, ord(",")) for mask, sep in zip(is_group_end, b"|;")]
        )
        digits = self._digits[np.concatenate(ids)[order], None].view(np.uint8)
        padded = np.column_stack([digits, separators[order].astype(np.uint8)])
        return padded.tobytes().translate(None, b"\0")


def _to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray
) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.append(0, sizes.cumsum()), values)


def _segment_value_counts(
    values: pa.Array, sizes: np.ndarray
) -> list[pa.LargeListArray]:
    """Return the distinct values and their counts for each segment of ``values``."""
    encoded = values.dictionary_encode()
    segment_ids = np.arange(len(sizes)).repeat(sizes)
    keys, counts = np.unique(
        segment_ids << _ID_BITS | encoded.indices.to_numpy(), return_counts=True
    )
    key_segments, codes = np.divmod(keys, 2**_ID_BITS)
    n_distinct = np.bincount(key_segments, minlength=len(sizes))
    return [
        _to_list_array(encoded.dictionary.take(codes), n_distinct),
        _to_list_array(counts, n_distinct),
    ]


@dataclass(frozen=True)
class TokenAlignment:
    """The result of aligning two tokenizers over a corpus.

    Attributes:
        members: The ``doc_id`` and text ``digest`` of every input row.
        texts: One row per ``digest``, with its occurrence count (``copies``) and the output of
            ``TokenAligner.align``.
        pairs: One row per linked ``a_id`` and ``b_id``, with its corpus-wide link ``count``.
            ``is_best`` flags the highest count for each B id, including ties.
    """

    members: DataFrame
    texts: DataFrame
    pairs: DataFrame

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` per row.

        Also returns ``n_best``, the number of the row's links flagged ``is_best``, and
        ``count_sum``, the sum of its links' corpus-wide pair counts.
        """
        metrics_df = self.texts.select(
            "digest",
            "n_a",
            "n_b",
            "n_groups",
            F.col("n_groups").alias("n_links"),
            F.inline(F.array(self._link_totals())),
            "groups",
        )
        salting_plan = SaltingPlan.plan(self.texts, "digest", "copies")
        return salting_plan.join(self.members, metrics_df, spread="doc_id").drop(
            "digest"
        )

    def _link_totals(self) -> Column:
        """Compute each text's ``n_best`` and ``count_sum`` from a broadcast table of all pairs.

        When two tokens end at the same offset, one is a suffix of the other. The table's row count
        is therefore roughly bounded by the vocabularies' size in bytes, regardless of corpus size.
        """
        pair_code = F.shiftleft("a_id", _ID_BITS) + F.col("b_id")
        table = (
            self.pairs.select(pair_code.alias("code"), "is_best", "count")
            .toArrow()
            .sort_by("code")
        )
        columns = [column.to_numpy() for column in table.columns]
        broadcast_pairs = self.pairs.sparkSession.sparkContext.broadcast(columns)

        @F.arrow_udf("STRUCT<n_best: BIGINT, count_sum: BIGINT>")
        def sum_link_metrics(pairs: pa.Array, counts: pa.Array) -> pa.Array:
            codes, *metrics = broadcast_pairs.value
            indices = codes.searchsorted(pairs.flatten())
            sizes = pairs.value_lengths().to_numpy()
            sums = [
                segment_sums(m[indices] * counts.flatten().to_numpy(), sizes)
                for m in metrics
            ]
            return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

        return sum_link_metrics("pairs", "times")


def align_tokenizers(
    docs_df: DataFrame,
    a_path: str | Path,
    b_path: str | Path,
    keep_groups: Callable[[Column], Column] = lambda groups: groups,
) -> TokenAlignment:
    """Align two tokenizers over ``docs_df``. Both tokenizer files are read on the driver.

    ``groups`` is serialized as ``a1,a2|b1;a3|b2,b3`` and is about four times the size of the text;
    use ``keep_groups`` to shrink it before it is materialized. No special tokens are added, and
    special token strings in the input are treated as plain text.

    A text gets no tokens, zero counts and empty groups if it is null or empty, or if either
    tokenizer's output does not decode to a space followed by the text's bytes. Long texts are not
    truncated. Duplicate rows and rows with null ids are preserved and counted. Only ``doc_id`` and
    ``text`` are read, so other columns cannot cause name collisions. Empty input gives empty output.
    """
    file_contents = Path(a_path).read_text(encoding="utf-8"), Path(b_path).read_bytes()
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"files": file_contents}
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each worker loads a broadcast value once, so an aligner cached in it is reused across tasks.
        if "aligner" not in broadcast_state.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast_state.value["aligner"] = TokenAligner(
                *broadcast_state.value["files"]
            )
        for batch in batches:
            remaining = batch.drop_columns("text")
            for texts in iter_bounded_slices(batch.column("text")):
                alignments = broadcast_state.value["aligner"].align(texts.to_pylist())
                yield remaining[: len(texts)].append_column("found", alignments)
                remaining = remaining[len(texts) :]

    input_df = docs_df.select(
        "doc_id", coalesce_empty("text").cast("binary").alias("text")
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    distinct_df = input_df.groupBy("text").agg(F.count("*").alias("copies"))
    schema = f"digest BINARY, copies BIGINT, found {from_arrow_type(_ALIGNMENT_TYPE).simpleString()}"
    aligned_df = distinct_df.select(digest, "copies", "text").mapInArrow(
        align_partition, schema
    )
    flattened_df = aligned_df.select("digest", "copies", "found.*")
    texts_df = materialize(
        flattened_df.withColumn("groups", keep_groups(F.col("groups")))
    )
    return TokenAlignment(
        input_df.select("doc_id", digest), texts_df, _count_pairs(texts_df)
    )


def _count_pairs(texts_df: DataFrame) -> DataFrame:
    links_df = texts_df.select("copies", F.inline(F.arrays_zip("pairs", "times")))
    counts_df = links_df.groupBy("pairs").agg(
        F.sum(F.col("copies") * F.col("times")).alias("count")
    )
    a_id = F.shiftright("pairs", _ID_BITS)
    b_id = F.col("pairs") % 2**_ID_BITS
    pairs_df = counts_df.select(a_id.alias("a_id"), b_id.alias("b_id"), "count")
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return pairs_df.withColumn("is_best", F.col("count") == max_count)


def alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report how each document's byte-level BPE tokens align with its SentencePiece tokens."""
    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    alignment = align_tokenizers(
        read_table(spark, data_dir, "documents"),
        base_dir / "byte_bpe_50k.json",
        base_dir / "piece_bpe_32k.model",
        keep_groups=lambda groups: F.when(groups == "", "").otherwise(
            F.sha2(groups, 256)
        ),
    )
    return alignment.by_document().withColumnRenamed("groups", "groups_sha256")
