"""Select one surviving document per duplicate group, and deduplicate a corpus accordingly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.llm.corpus import row_key
from coilcast.llm.lanes import SaltingPlan
from coilcast.llm.sieve import split_by_bloom_filter


def select_survivors(members: DataFrame, group_col: str, largest_id: bool) -> DataFrame:
    """Add ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` to rows that have a ``row_key``.

    Exactly one row per ``group_col`` value is marked as kept, even among identical rows: the one
    with the largest id if ``largest_id`` is true, otherwise the smallest. A row with a null id is
    kept only if every id in its group is null.
    """
    members = materialize(members.withColumn("serial", F.monotonically_increasing_id()))
    doc_id = F.col("row_key.doc_id")
    agg_fn, nulls_last = (
        (F.max, doc_id.isNotNull()) if largest_id else (F.min, doc_id.isNull())
    )
    groups = materialize(
        members.groupBy(group_col).agg(
            agg_fn(F.struct(nulls_last.alias("precedence"), "row_key", "serial")).alias(
                "winner"
            ),
            F.count("*").alias("group_size"),
        )
    )
    joined = SaltingPlan.plan(groups, group_col, "group_size").join(
        members, groups, spread="serial"
    )
    return joined.withColumns(
        {
            "doc_id": doc_id,
            "keep_id": F.col("winner.row_key.doc_id"),
            "kept": F.col("serial") == F.col("winner.serial"),
        }
    ).drop("winner", "serial")


def filter_to_survivors(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``decisions``, which has one row per input row.

    Only rows that might be dropped are shuffled to join against the keys to drop; the rest skip the
    shuffle (see ``split_by_bloom_filter``). Among rows with the same id and text, the remaining
    columns break the tie: the row whose JSON serialization sorts first is kept.
    """
    key_flags = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("some_stay"), F.bool_and("kept").alias("all_stay")
    )
    drop_keys = materialize(key_flags.filter(~F.col("all_stay")).drop("all_stay"))
    candidates, unmatched = split_by_bloom_filter(
        docs, row_key(docs), drop_keys.select("row_key")
    )
    false_positives = candidates.join(
        drop_keys.hint("merge"), row_key(candidates) == drop_keys["row_key"], "anti"
    )
    retained = unmatched.union(false_positives)
    duplicate_keys = drop_keys.filter("some_stay")
    if duplicate_keys.isEmpty():
        return retained
    packed = candidates.select(
        row_key(candidates).alias("row_key"), F.struct("*").alias("whole")
    )
    groups = packed.join(duplicate_keys.hint("merge"), "row_key", "left_semi").groupBy(
        "row_key"
    )
    deduplicated = groups.agg(F.min_by("whole", F.to_json("whole")).alias("whole"))
    return retained.union(deduplicated.select("whole.*"))
