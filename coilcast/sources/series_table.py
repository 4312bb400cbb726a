"""Hash-bucketed keyed tables for reading selected series without a full scan.

Each series hashes to a slot. A load groups the slots into a power-of-two number of buckets, enough
to keep each under ``spark.coilcast.bucketBytes``, and writes one directory per bucket. Readers
compute the buckets of their series and never list or open the others. The data that a batch reads
from a load is therefore bounded by the batch's number of series, regardless of fleet size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coilcast.folders import COMMIT_PER_TASK, HadoopPath, materialize
from coilcast.functions.text import comma_join
from coilcast.sources.tables import KeyedTable, Load

_SLOT_BITS = 20


def max_bucket_bytes(spark: SparkSession) -> int:
    """Return the size threshold above which a load's buckets are split in two."""
    return int(spark.conf.get("spark.coilcast.bucketBytes", str(4 * 2**20)))


def _bucket(keys: Sequence[str], depth: int = _SLOT_BITS) -> str:
    """Return a SQL expression that hashes a series into one of ``2**depth`` buckets."""
    return f"int(shiftrightunsigned(xxhash64({comma_join(keys)}), {64 - depth}))"


@dataclass(frozen=True)
class Selection:
    """A set of series: a materialized DataFrame with one row per series, and their hash slots."""

    rows: DataFrame
    keys: list[str]
    slots: list[int]

    @classmethod
    def of(cls, series_df: DataFrame, keys: Sequence[str]) -> Selection:
        df = materialize(series_df)
        return cls(
            df, list(keys), df.selectExpr(f"collect_set({_bucket(keys)})").first()[0]
        )

    def buckets(self, depth: int) -> list[int]:
        return sorted({slot >> (_SLOT_BITS - depth) for slot in self.slots})


class SeriesTable(KeyedTable):
    """A table bucketed by series and upserted on the series keys plus any ``within`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        series_keys: Sequence[str],
        schema: str,
        within: Sequence[str] = (),
    ):
        super().__init__(spark, path, [*series_keys, *within], schema)
        self.series_keys = list(series_keys)
        self.columns = self.schema.names

    def read_series(self, selection: Selection) -> DataFrame:
        def scan_selected(loads: list[Load], schema: StructType) -> DataFrame:
            paths = [path for load in loads for path in self._folders(load, selection)]
            return self._read_paths(paths, schema).join(
                selection.rows, selection.keys, "left_semi"
            )

        return self._overlaid(scan_selected)

    def _folders(self, load: Load, selection: Selection) -> list[str]:
        load_dir = self.folder / load.name
        [depth_dir] = (name for name in load_dir.names() if name.startswith("depth="))
        buckets = selection.buckets(int(depth_dir.removeprefix("depth=")))
        return [f"{load_dir.path}/{depth_dir}/bucket={bucket}" for bucket in buckets]

    def _read_paths(self, paths: list[str], schema: StructType) -> DataFrame:
        stored_df = super()._read_paths(paths, schema).drop("depth", "bucket")
        return stored_df.filter(f"{self.series_keys[0]} IS NOT NULL")

    def _write(self, df: DataFrame, path: str) -> None:
        """Write the rows as one bucket to measure their size, then repartition if it is too large.

        A placeholder row with null keys in every bucket ensures that all bucket directories exist.
        """
        with self.folder.temporary_child(hidden=True) as temp_dir:
            staging_dir = temp_dir / "rows"
            df.hint("rebalance").write.parquet(staging_dir.path)
            n_buckets = math.ceil(
                staging_dir.extent().n_bytes / max_bucket_bytes(self.spark)
            )
            depth = min(max(n_buckets - 1, 0).bit_length(), _SLOT_BITS)
            if not depth:
                staging_dir.move_to(HadoopPath(self.spark, f"{path}/depth=0/bucket=0"))
                return
            staged_df = self.spark.read.schema(df.schema).parquet(staging_dir.path)
            bucketed_df = staged_df.selectExpr(
                "*", f"{_bucket(self.series_keys, depth)} AS bucket"
            )
            placeholders_df = self.spark.range(2**depth).selectExpr("int(id) AS bucket")
            padded_df = bucketed_df.unionByName(
                placeholders_df, allowMissingColumns=True
            )
            rebalanced_df = padded_df.hint("rebalance", "bucket")
            writer = rebalanced_df.write.partitionBy("bucket").options(
                **COMMIT_PER_TASK
            )
            writer.parquet(f"{path}/depth={depth}")
