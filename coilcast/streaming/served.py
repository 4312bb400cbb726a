"""A cache of the models served by streaming jobs, synced incrementally from the model store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coilcast.folders import materialize, generate_unique_name
from coilcast.operators.models import model_status
from coilcast.sources.model_store import SAVE_IDENTITY, ModelStore
from coilcast.sources.series_table import Selection, SeriesTable


class ServedModels:
    """Caches each series' current model in a table at ``path`` that supports reads by series.

    ``columns`` are stored only for models that are usable for ``channels`` and have a scaler. For
    other models only the identity columns are stored, so that they are not validated again.
    """

    def __init__(
        self,
        store: ModelStore,
        path: str,
        channels: Sequence[str],
        columns: Sequence[str],
    ):
        self.store = store
        self.channels = channels
        self.columns = columns
        self._identity = [*store.keys, *SAVE_IDENTITY]
        self._content = [name for name in columns if name not in self._identity]
        schema = StructType(
            [store.schema[name] for name in self._identity + self._content]
        )
        self.table = SeriesTable(
            store.spark, path, store.keys, f"{schema.toDDL()}, usable BOOLEAN"
        )

    def of(self, selection: Selection) -> DataFrame:
        """Refresh, then return the keys and ``columns`` of the selected series' usable models."""
        self.refresh()
        models = self.table.read_series(selection)
        return models.filter("usable").select(*self.store.keys, *self.columns)

    def refresh(self) -> None:
        """Sync the cache with the store. If the store's files are unchanged, none are opened.

        Changes are detected from the narrow columns of both tables, and only changed models are
        copied. When a model expires, its series falls back to the previous version, or is no longer
        served if there is none.
        """
        version_prefix = f"{self.store.edition()}_"
        if self.table.last_label().startswith(version_prefix):
            return
        # A rollback restores an earlier store version, so the version alone is not a unique label.
        label = version_prefix + generate_unique_name()
        if not (self.table.exists() and self.store.folder.exists()):
            self.table.replace(self._vetted(self.store.current()), label)
            return
        cached_ids = materialize(self.table.read().select(self._identity))
        deleted_series = cached_ids.join(
            self.store.saves(), self.store.keys, "left_anti"
        )
        self.table.upsert(
            self._vetted(self.store.current_in_place(unless=cached_ids)),
            label,
            deleted_series,
        )

    def _vetted(self, models: DataFrame) -> DataFrame:
        usable_expr = (
            f"{model_status(self.channels, needs_scaler=True)} = 'ok' AS usable"
        )
        content_exprs = (
            f"if(usable, {name}, NULL) AS {name}" for name in self._content
        )
        return models.selectExpr("*", usable_expr).selectExpr(
            *self._identity, *content_exprs, "usable"
        )
