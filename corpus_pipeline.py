"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight them.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables,
and processes the full output of the previous stage. Stages read texts without truncation, pass all
columns through unchanged regardless of their names, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import HadoopPath, new_scratch_path, short_lived_scratch
from coilcast.llm.corpus import read_table
from coilcast.llm.decontamination import drop_contaminated
from coilcast.llm.exact_dedup import drop_exact_duplicates
from coilcast.llm.language_id import MAX_PROFILE_BYTES, LanguageFilter
from coilcast.llm.mixing import build_default_mixture
from coilcast.llm.near_dedup import drop_near_duplicates


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the labels.

    A document's own ``lang`` value, null or not, is ignored when filtering it. The similarity
    threshold is calibrated per language on held-out texts. Ties go to the language that sorts
    first, and duplicate rows are kept or dropped together. ``spark.coilcast.maxProfileBytes``
    limits the size of the learned profiles.
    """
    max_bytes = int(
        spark.conf.get("spark.coilcast.maxProfileBytes", str(MAX_PROFILE_BYTES))
    )
    return LanguageFilter.fit(docs, max_bytes=max_bytes).keep(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest non-null ID.

    Null texts are treated as empty, and fully identical rows are deduplicated too.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest non-null ID from each group of near duplicates.

    All texts without words, including nulls, form one group. Identical rows also share a group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table, regardless of ID.

    Null and empty texts never match and are kept. A single match is enough, even if several items
    match equally well. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the default mixture, tagging each copy with its ``epoch``.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows count
    separately. An existing ``epoch`` column is preserved, and the new one is then named ``epoch_``.
    """
    return build_default_mixture(docs).corpus()


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back.

    Results are written to ``output_dir`` under the stage name, by default in scratch space that
    lasts for the lifetime of the application. Stages whose output already exists are skipped, so an
    interrupted pipeline resumes where it stopped. New input requires a new output directory.
    """
    output_root = HadoopPath(spark, output_dir or new_scratch_path(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = output_root / name
        if not stage_path.exists():
            with short_lived_scratch(spark):
                output_root.stage(stage(spark, docs, sf_dir).write.parquet).move_to(
                    stage_path
                )
        docs = spark.read.parquet(stage_path.path)
    return docs
