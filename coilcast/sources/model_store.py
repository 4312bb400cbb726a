"""An append-only Parquet model store with one row per saved model version.

Readers use each series' latest version, so saving supersedes that series' previous model without
affecting any other. Any Parquet file or directory of saved models can be opened as a store. Only
one job should write at a time. ``in_window`` is the training window size, or null if unknown.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coilcast.folders import HadoopPath, generate_unique_name, write_with_task_commit
from coilcast.functions.text import comma_join, literal
from coilcast.operators.grouping import aggregate, keep_max_row
from coilcast.sources.identifiers import with_new_ids
from coilcast.sources.newest_rows import get_latest_rows
from coilcast.sources.tables import empty_frame

_SAVE_SCHEMA = """model_id BIGINT, model_version BIGINT, saved_at TIMESTAMP_NTZ,
    channels ARRAY<STRING>, hidden_size INT, n_layers INT,
    lo ARRAY<DOUBLE>, span ARRAY<DOUBLE>, weights ARRAY<FLOAT>, in_window INT"""

# A series' current model is the last one in this sort order, whether or not it is valid.
VERSION_ORDER = ("model_version", "model_id")

# Uniquely identifies a model within a series, even if an expired model's version and ID are reused.
SAVE_IDENTITY = (*VERSION_ORDER, "saved_at")


class ModelStore:
    """Versioned models for series identified by the key columns in ``key_schema``."""

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.keys = StructType.fromDDL(key_schema).names
        self.schema = StructType.fromDDL(f"{key_schema}, {_SAVE_SCHEMA}")

    def existing(self) -> ModelStore:
        """Return this store, raising ``FileNotFoundError`` if its path does not exist."""
        if not self.folder.exists():
            raise FileNotFoundError(f"no saved models at {self.folder.path}")
        return self

    def saves(self, *extras: str) -> DataFrame:
        """Return all saved model versions, including superseded ones.

        ``extras`` are DDL definitions of additional columns, null for models saved without them.
        """
        schema = StructType(
            [*self.schema, *(StructType.fromDDL(comma_join(extras)) if extras else [])]
        )
        if not self.folder.exists():
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(self.folder.path)

    def derive(
        self,
        parents: DataFrame,
        build: Callable[[DataFrame], DataFrame],
        purpose: str,
        *extras: str,
    ) -> DataFrame:
        """Return a derived model per ``model_id`` in ``parents``, using ``build`` for missing ones.

        Each model records its parent and ``purpose``, which makes this idempotent: a rerun or
        restarted job reuses the models it already saved instead of adding duplicate versions.
        """
        join_keys = [*self.keys, "parent_id", "purpose"]
        fields = ["parent_id BIGINT", "purpose STRING", *extras]
        targets = parents.selectExpr(
            "*", "model_id AS parent_id", f"{literal(purpose)} AS purpose"
        )
        self.save(
            build(
                self.reserve(targets.join(self.saves(*fields), join_keys, "left_anti"))
            )
        )
        return self.saves(*fields).join(targets, join_keys, "left_semi")

    def current(self) -> DataFrame:
        """Return the latest model for each series, by highest version and then highest ID.

        A store within ``spark.coilcast.smallStoreBytes`` does not justify a separate Spark job and
        is deduplicated in the caller's query plan. Larger stores use ``current_in_place``.
        """
        threshold = int(
            self.spark.conf.get("spark.coilcast.smallStoreBytes", str(16 * 2**20))
        )
        if self.folder.exists() and self.folder.extent().n_bytes > threshold:
            return self.current_in_place()
        return keep_max_row(self.saves(), self.keys, VERSION_ORDER)

    def current_in_place(self, unless: DataFrame | None = None) -> DataFrame:
        """Like ``current``, but deduplicate on the narrow columns to avoid shuffling weights.

        Models listed in ``unless``, which the caller already has, are excluded.
        """
        return get_latest_rows(
            self.existing().saves(), self.keys, VERSION_ORDER, unless
        )

    def edition(self) -> str:
        """Return a fingerprint that changes whenever store files are added or expire."""
        if not self.folder.is_directory():
            return "file" if self.folder.exists() else "none"
        return "-".join(map(str, self.folder.extent()))

    def load(self, df: DataFrame) -> ModelStore:
        """Atomically import externally saved models, skipping those already in the store."""
        join_keys = [*self.keys, "model_id"]
        if "in_window" not in df.columns:
            df = df.selectExpr("*", "NULL AS in_window")
        new_df = df.selectExpr(*self.schema.names).join(
            self.saves(), join_keys, "left_anti"
        )
        staging_path = self.folder.stage(self._typed(new_df).write.parquet)
        staging_path.move_to(self.folder / f"load={generate_unique_name()}")
        return self

    def reserve(self, series_df: DataFrame) -> DataFrame:
        """Assign each series a new ``model_id`` and its next ``model_version``."""
        saved_df = self.saves()
        max_versions_df = aggregate(
            saved_df, self.keys, "max(model_version) AS _newest"
        )
        versioned_df = (
            series_df.drop("model_id", "model_version")
            .join(max_versions_df, self.keys, "left")
            .selectExpr("*", "coalesce(_newest, 0) + 1 AS model_version")
        )
        return with_new_ids(
            versioned_df.drop("_newest"), self.keys, "model_id", saved_df
        )

    def save(self, models_df: DataFrame) -> DataFrame:
        """Write models whose IDs came from ``reserve`` and return the written rows in full.

        Models are independent, so each task commits separately and its output survives a failure.
        """
        typed_df = self._typed(
            models_df.withColumn("saved_at", F.expr("localtimestamp()"))
        )
        return write_with_task_commit(
            typed_df, f"{self.folder.path}/load={generate_unique_name()}"
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        extra_cols = [column for column in df.columns if column not in types]
        return df.selectExpr(
            *[f"CAST({c} AS {t}) AS {c}" for c, t in types.items()], *extra_cols
        )
