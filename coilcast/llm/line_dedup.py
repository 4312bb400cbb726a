"""Deduplicate passages across the corpus by matching sliding windows of consecutive lines.

Only window hashes are aggregated and joined. The table of removals grows with the corpus, so it is
never broadcast: texts that may be affected are shuffled to join it, and the rest skip the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.corpus import bind_once, read_table, row_key
from coilcast.llm.lanes import SaltingPlan
from coilcast.llm.sieve import split_by_bloom_filter


def _index_range(start: Column, end: Column) -> Column:
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())


def _window_hashes(lines: Column, width: int) -> Column:
    """Return a 128-bit hash of the window starting at each line, or null for all-blank windows."""

    def hash_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"), line.rlike(r"\S").alias("filled")
        )

    def hash_windows(hashed_lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            members = [hashed_lines[start + offset] for offset in range(width)]
            hashes = [member["hash"] for member in members]
            halves = (
                F.xxhash64(F.lit(half), *hashes).alias(half) for half in ("high", "low")
            )
            has_content = F.array_max(
                F.array(*(member["filled"] for member in members))
            )
            return F.when(has_content, F.struct(*halves))

        return F.transform(
            _index_range(F.lit(0), F.size(hashed_lines) - width + 1), hash_window
        )

    return bind_once(F.transform(lines, hash_line), hash_windows)


def _lines_outside_windows(lines: Column, starts: Column, width: int) -> Column:
    """Return the lines not covered by the windows at the sorted ``starts``. Windows may overlap."""

    def gap_before(start: Column, idx: Column) -> Column:
        return _index_range(F.coalesce(F.get(starts, idx - 1) + width, F.lit(0)), start)

    gaps = F.transform(F.concat(starts, F.array(F.size(lines))), gap_before)
    return F.transform(F.flatten(gaps), lambda idx: lines[idx])


def remove_duplicate_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``text``, ``n_lines`` and ``n_removed``.

    Texts are split on line feeds and lines are compared exactly. For each window of
    ``window_lines`` lines, the first occurrence by ID and position is kept and the lines of all
    later ones are removed, including within the same document. All-blank windows are ignored.

    A null text stays null and has 0 lines. Texts shorter than a window, including empty ones, are
    unchanged; long texts are searched in full. Null IDs sort last, and different texts with the
    same ID are ordered by hash. Duplicate rows count as one document and produce identical output
    rows. Other columns are not read, so their names cannot conflict. Empty input produces empty
    output.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    keyed_docs = docs.select(
        row_key(docs).alias("row_key"), F.col("text").cast("string")
    )
    lines = F.split("text", "\n")
    doc_id = F.col("row_key.doc_id")
    indexed_windows = F.posexplode(_window_hashes(lines, window_lines)).alias(
        "start", "window"
    )
    windows = materialize(
        keyed_docs.select("row_key", indexed_windows).filter(
            F.col("window").isNotNull()
        )
    )

    sort_key = F.struct(doc_id.isNull().alias("unnamed"), "row_key", "start")
    window_stats = windows.groupBy("window").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    duplicates = materialize(window_stats.filter("n > 1"))
    matched = SaltingPlan.plan(duplicates, "window", "n").join(
        windows, duplicates, spread="row_key"
    )
    repeats_by_doc = matched.filter(sort_key > F.col("first")).groupBy("row_key")
    removals = materialize(
        repeats_by_doc.agg(F.sort_array(F.collect_set("start")).alias("starts"))
    )

    candidates, unaffected = split_by_bloom_filter(
        keyed_docs, keyed_docs["row_key"], removals.select("row_key")
    )
    with_removals = candidates.join(removals.hint("merge"), "row_key", "left")
    starts = F.coalesce("starts", F.array())
    deduplicated = with_removals.unionByName(
        unaffected, allowMissingColumns=True
    ).select(
        doc_id,
        F.array_size(lines).alias("n_lines"),
        F.when(
            F.col("text").isNotNull(),
            bind_once(
                lines, lambda ls: _lines_outside_windows(ls, starts, window_lines)
            ),
        ).alias("left"),
    )
    n_removed = F.col("n_lines") - F.array_size("left")
    return deduplicated.select(
        "doc_id",
        F.array_join("left", "\n").alias("text"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(n_removed, F.lit(0)).cast("long").alias("n_removed"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with repeats of earlier three-line passages removed."""
    return remove_duplicate_lines(read_table(spark, data_dir, "documents"))


# This query assumes that document IDs are unique and non-null.
LINE_DEDUP_REPORT_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, line_no,
           line || chr(10) || lead(line, 1) OVER own || chr(10) || lead(line, 2) OVER own AS passage
    FROM lines
    WINDOW own AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT doc_id, line_no FROM windows
    WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, line_no) > 1
), covered AS (
    SELECT DISTINCT doc_id, line_no + unnest([0, 1, 2]) AS line_no, true AS goes FROM later
), rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS text,
           count(*) AS n_lines, count(goes) AS n_removed
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
