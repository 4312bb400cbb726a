"""Apply saved models to live readings to produce range alerts, one-step scores and forecasts.

Each micro-batch reads and shuffles models, windows and readings only for the series it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import materialize
from coilcast.functions.numbers import scaled
from coilcast.functions.text import comma_join
from coilcast.furnace import KEY_SCHEMA, KEYS, DEFAULT_SPEC
from coilcast.operators.blocks import FULL_RANGE
from coilcast.operators.cleaning import value_columns
from coilcast.operators.corrections import get_latest_messages, filter_valid_messages
from coilcast.operators.forecasting import forecast
from coilcast.operators.grouping import aggregate
from coilcast.operators.models import NETWORK_COLUMNS
from coilcast.operators.panel import Panel, get_latest_rows
from coilcast.operators.scoring import score
from coilcast.operators.skew import KeyStats
from coilcast.settings import ForecastConfig
from coilcast.sources.model_store import ModelStore
from coilcast.sources.plant import Plant
from coilcast.sources.series_table import Selection, SeriesTable
from coilcast.sources.tables import KeyedTable, Table
from coilcast.streaming.job import StreamJob, get_distinct_valid_messages
from coilcast.streaming.served import ServedModels

_MESSAGE_SCHEMA = comma_join(
    [KEY_SCHEMA, "ts TIMESTAMP_NTZ", "message_id BIGINT", "sent_at TIMESTAMP_NTZ"]
    + [f"{value} DOUBLE" for value in value_columns(DEFAULT_SPEC.channels)]
)


class _ModelStreamJob(StreamJob):
    """Base class for jobs on series whose current model in ``store`` is usable and has a scaler."""

    def __init__(
        self,
        store: ModelStore,
        folder: str | None = None,
        config: ForecastConfig = ForecastConfig(),
    ):
        super().__init__(store.spark, folder)
        self.store = store
        self.config = config

    def models(self, selection: Selection, *columns: str) -> DataFrame:
        """Return the scaler and ``columns`` of the current model of each selected series."""
        model_columns = ["lo", "span", *columns]
        served_models = ServedModels(
            self.store, f"{self.folder}/served", DEFAULT_SPEC.channels, model_columns
        )
        return served_models.of(selection)

    def messages(self, table_name: str, *extra_keys: str) -> SeriesTable:
        return SeriesTable(
            self.spark, f"{self.folder}/{table_name}", KEYS, _MESSAGE_SCHEMA, extra_keys
        )


class RangeAlerts(_ModelStreamJob):
    """Appends an alert for each channel value that falls outside its model's scaler range."""

    def open_table(self) -> Table:
        schema = f"""message_id BIGINT, channel STRING, {KEY_SCHEMA}, ts TIMESTAMP_NTZ,
            model_id BIGINT, reading_value DOUBLE, scaled_value DOUBLE"""
        return Table(self.spark, f"{self.folder}/alerts", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_distinct_valid_messages(stream)

    def commit(self, batch: DataFrame, label: str) -> None:
        panel = Panel(materialize(batch), DEFAULT_SPEC)
        per_channel_expr = panel.per_channel(
            "v{0} AS reading_value", scaled("v{0}", "{0}") + " AS scaled_value"
        )
        batch_series = Selection.of(
            aggregate(panel.readings, KEYS, "count(*) AS n"), KEYS
        )
        key_stats = KeyStats.from_counts(batch_series.rows, KEYS)
        joined = key_stats.join(panel.readings, self.models(batch_series, "model_id"))
        channel_values = joined.selectExpr(
            "message_id", *KEYS, "ts", "model_id", per_channel_expr
        )
        self.table.append(
            channel_values.filter("scaled_value < 0 OR scaled_value > 1"), label
        )


class OneStepScores(_ModelStreamJob):
    """Stores each live reading with the network's prediction from the preceding window.

    A late message or a correction shifts all later windows, so each series in a micro-batch is
    rescored from its earliest changed timestamp. The latest window of each series is stored in a
    separate table, so the full history is read only for series with late messages or corrections.
    """

    output_mode = "update"

    def open_table(self) -> KeyedTable:
        schema = f"{KEY_SCHEMA}, ts TIMESTAMP_NTZ, actual DOUBLE, prediction DOUBLE"
        return KeyedTable(self.spark, f"{self.folder}/scores", [*KEYS, "ts"], schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_messages(
            filter_valid_messages(stream, DEFAULT_SPEC, finite=True), KEYS
        )

    def commit(self, batch: DataFrame, label: str) -> None:
        readings_table = self.messages("readings", "ts")
        windows_table = self.messages("windows")
        new_readings = readings_table.upsert(batch, label)
        batch_series = Selection.of(
            aggregate(new_readings, KEYS, "min(ts) AS since"), KEYS
        )
        stored_windows = windows_table.read_series(batch_series)
        window_ends = aggregate(stored_windows, KEYS, "max(ts) AS last_ts")
        late_series = Selection.of(
            batch_series.rows.join(window_ends, batch_series.keys).filter(
                "since <= last_ts"
            ),
            KEYS,
        )
        in_order_readings = stored_windows.unionByName(new_readings).join(
            late_series.rows, late_series.keys, "left_anti"
        )
        history = materialize(
            in_order_readings.unionByName(readings_table.read_series(late_series))
        )
        # Each timestamp at or after ``since`` forms its own group, so it is always kept. All earlier
        # rows share one group, from which only the latest window is needed.
        with_since = KeyStats.take(history, KEYS).join(history, batch_series.rows)
        with_group_key = with_since.selectExpr(
            "*", "if(ts >= since, ts, NULL) AS rescored_ts"
        )
        scoring_rows = get_latest_rows(
            with_group_key, [*KEYS, "rescored_ts"], ["ts"], self.config.window
        )

        panel = Panel(
            materialize(scoring_rows.selectExpr(*history.columns)),
            DEFAULT_SPEC,
            self.config,
        )
        windows_table.upsert(panel.tail(self.config.window).drop("age"), label)
        models = self.models(batch_series, *NETWORK_COLUMNS)
        series_models = panel.series.drop("lo", "span").join(models, panel.keys)
        self.table.upsert(
            score(panel, series_models, FULL_RANGE).selectExpr(
                *self.table.schema.names
            ),
            label,
        )


class LiveForecast(_ModelStreamJob):
    """Maintains a forecast per coil, recomputing it whenever the coil's latest window changes.

    A timestamp that has left the window never re-enters it, so the windows are the only state.
    """

    def open_table(self) -> KeyedTable:
        schema = f"{KEY_SCHEMA}, step INT, origin_ts TIMESTAMP_NTZ, prediction DOUBLE"
        return KeyedTable(self.spark, f"{self.folder}/forecasts", KEYS, schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_messages(stream, DEFAULT_SPEC, finite=True)

    def commit(self, batch: DataFrame, label: str) -> None:
        windows_table = self.messages("windows")
        new_messages = materialize(batch)
        batch_series = Selection.of(new_messages.selectExpr(*KEYS).distinct(), KEYS)
        stored_windows = windows_table.read_series(batch_series).selectExpr(
            "*", "message_id AS held_id"
        )
        candidates = stored_windows.unionByName(new_messages, allowMissingColumns=True)
        latest_messages = get_latest_messages(
            candidates, KEYS, "max(held_id) AS earlier_id"
        )
        has_changed = (
            f"any(NOT message_id <=> earlier_id) OVER (PARTITION BY {comma_join(KEYS)})"
        )
        changed_windows = (
            get_latest_rows(latest_messages, KEYS, ["ts"], self.config.window)
            .selectExpr("*", f"{has_changed} AS has_changed")
            .filter("has_changed")
            .selectExpr(*windows_table.columns)
        )

        panel = Panel(
            windows_table.upsert(changed_windows, label), DEFAULT_SPEC, self.config
        )
        full_window_series = panel.series.filter("n = in_window")
        models = self.models(batch_series, *NETWORK_COLUMNS).join(
            full_window_series, panel.keys, "left_semi"
        )
        forecast_steps = forecast(panel, models, ["last_ts"], dated=False)
        forecasts = forecast_steps.selectExpr(
            *KEYS, "step", "last_ts AS origin_ts", "prediction"
        )
        self.table.upsert(forecasts, label)


def _run_stream_job(
    job_class: type[_ModelStreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    plant = Plant(spark, data_dir)
    return job_class(plant.store, output_dir).catch_up(plant.feed_stream())


def stream_range_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for live readings outside the scaler range of their coil's model.

    There is one row per message and channel. Corrections are evaluated independently and do not
    retract earlier alerts.
    """
    return _run_stream_job(RangeAlerts, spark, data_dir, output_dir)


def stream_one_step_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each live reading with the one-step-ahead prediction of its coil's network.

    Readings are scaled with the model's stored scaler and require a full preceding window.
    """
    return _run_stream_job(OneStepScores, spark, data_dir, output_dir)


def stream_live_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each coil's forecast based on its latest live readings.

    ``origin_ts`` is the timestamp of the latest reading. A coil requires a full window and a
    stored scaler.
    """
    return _run_stream_job(LiveForecast, spark, data_dir, output_dir)
