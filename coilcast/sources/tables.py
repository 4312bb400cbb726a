"""Parquet result tables that are updated through atomic loads.

A load is staged in a hidden directory and then moved to ``load=<number>-<kind>-<label>``, so a
failed job leaves the previous table state readable. A label makes a load idempotent: retrying a
committed label is a no-op. Nothing is ever deleted. Each table assumes a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coilcast.folders import HadoopPath, generate_unique_name
from coilcast.functions.text import comma_join, quoted


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


class Load(NamedTuple):
    number: str
    kind: str
    label: str

    @property
    def name(self) -> str:
        return "load=" + "-".join(self)


class Table:
    """A table that supports appends and full overwrites."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.schema = schema and as_schema(schema)
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        return bool(self._loads())

    def has_load(self, label: str) -> bool:
        return any(load.label == label for load in self._loads())

    def last_label(self) -> str:
        """Return the label of the latest load, or an empty string if there is none."""
        return "".join(load.label for load in self._loads()[-1:])

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return that load's rows."""
        return self._commit(df, "add", label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Like ``append``, but supersede all earlier loads."""
        return self._commit(df, "full", label)

    def read(self) -> DataFrame:
        return self._scan(self._current_loads()).drop("load")

    def compact(self) -> None:
        """Rewrite the table as a single load to keep reads fast after many small loads."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the paths of superseded loads, for cleanup by a storage retention policy."""
        loads = self._loads()
        superseded_loads = loads[: len(loads) - len(self._current_loads())]
        return [f"{self.folder.path}/{load.name}" for load in superseded_loads]

    def _loads(self) -> list[Load]:
        names = [name for name in self.folder.names() if name.startswith("load=")]
        return [Load(*name.removeprefix("load=").split("-", 2)) for name in names]

    def _current_loads(self) -> list[Load]:
        loads = self._loads()
        return loads[
            max((i for i, load in enumerate(loads) if load.kind == "full"), default=0) :
        ]

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        if label is not None and not label.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a label holds letters, digits, hyphens and underscores: {label!r}"
            )
        self.schema = self.schema or df.schema
        loads = self._loads()
        load = next((load for load in loads if load.label == label), None)
        if load is None:
            next_number = int(loads[-1].number) + 1 if loads else 1
            load = Load(f"{next_number:09d}", kind, label or generate_unique_name())
            self.folder.stage(partial(self._write, df)).move_to(self.folder / load.name)
        return self._scan([load]).drop("load")

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy(*self.partition_by).parquet(path)

    def _scan(self, loads: list[Load], schema: StructType | None = None) -> DataFrame:
        paths = [f"{self.folder.path}/{load.name}" for load in loads]
        return self._read_paths(paths, schema or self.schema)

    def _read_paths(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"no table at {self.folder.path}")
            return empty_frame(self.spark, schema)
        reader = self.spark.read.option("basePath", self.folder.path)
        return (reader.schema(schema) if schema else reader).parquet(*paths)


class KeyedTable(Table):
    """A merge-on-read table in which each load replaces earlier rows with the same keys.

    An upsert writes only the changes. Reads merge them into the base load with an anti-join, so a
    large base is not shuffled while the changes are small. The table is compacted at ``max_loads``
    loads. Each key must have only a few rows, such as the steps of a forecast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        max_loads: int = 256,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_loads = max_loads

    def upsert(
        self, df: DataFrame, label: str | None = None, withdraw: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key and return the committed load's rows.

        Keys in ``withdraw`` are tombstoned, removing their earlier rows even if ``df`` adds none.
        """
        if len(self._current_loads()) >= self.max_loads:
            self.compact()
        if withdraw is not None:
            tombstones_df = withdraw.selectExpr(*self.keys, "true AS withdrawn")
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        return self.append(df, label)

    def read(self) -> DataFrame:
        return self._overlaid(self._scan)

    def _overlaid(
        self, scan: Callable[[list[Load], StructType], DataFrame]
    ) -> DataFrame:
        """Read the base and delta loads with ``scan`` and return the current rows for each key."""
        loads = self._current_loads()
        schema = (
            StructType(list(self.schema))
            .add("withdrawn", "boolean")
            .add("load", "string")
        )
        df = scan(loads[:1], schema)
        if loads[1:]:
            changes_df = scan(loads[1:], schema)
            is_latest = f"load = max(load) OVER (PARTITION BY {comma_join(self.keys)}) AS is_newest"
            latest_df = (
                changes_df.selectExpr("*", is_latest)
                .filter("is_newest")
                .drop("is_newest")
            )
            df = df.join(changes_df, self.keys, "left_anti").unionByName(latest_df)
        return df.filter("withdrawn IS NULL").selectExpr(
            *map(quoted, self.schema.names)
        )


class LandingTable(Table):
    """Validated rows, split into a clean zone (``status`` is ``ok``) and a quarantine zone.

    The zones are partitions of the same load, so both are written in a single pass over the input
    and committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        super().__init__(spark, path, schema and f"{schema}, zone STRING", ["zone"])

    def clean(self) -> DataFrame:
        return self.read().filter("zone = 'clean'").drop("zone", "status")

    def quarantine(self) -> DataFrame:
        return self.read().filter("zone = 'quarantine'").drop("zone")

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        zone_expr = "if(status = 'ok', 'clean', 'quarantine') AS zone"
        return super()._commit(df.drop("zone").selectExpr("*", zone_expr), kind, label)
