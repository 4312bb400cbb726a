"""Forecast each input CSV file independently with the saved models, all in one Spark job.

The job writes the following under its output directory:

* ``forecast_csv``: each file's forecasts, and a manifest of the latest; see ``RunForecasts``;
* ``runs``: the report returned by the latest job, with one row per file;
* ``skipped``: the series that were not forecast, each with its file and reason;
* ``input``: the parsed lines, the malformed lines, and the rejected files with their missing
  columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import materialize, new_scratch_path
from coilcast.furnace import KEY_SCHEMA, DEFAULT_SPEC
from coilcast.operators.blocks import build_weighted_census
from coilcast.operators.forecasting import forecast_target
from coilcast.operators.grouping import aggregate
from coilcast.operators.models import attach_models
from coilcast.operators.panel import Panel, filter_ready, skipped
from coilcast.operators.scoring import compute_holdout_losses
from coilcast.plans.ingest import ingest_exports, open_input
from coilcast.session import run_concurrently
from coilcast.settings import ForecastConfig, SeriesSpec
from coilcast.sources.exports import Exports
from coilcast.sources.forecast_files import RunForecasts
from coilcast.sources.model_store import ModelStore
from coilcast.sources.plant import Plant
from coilcast.sources.tables import Table

# Metrics reported for a published run, with their defaults when there are no rows to aggregate.
_METRIC_DEFAULTS = {
    "n_rows": "0",
    "n_forecast": "0",
    "n_skipped": "0",
    "n_output_rows": "0",
    "mean_prediction": "NULL",
    "mean_eval_loss": "NULL",
}


def forecast_each_file(
    exports: Exports,
    store: ModelStore,
    output_path: str,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Run the predict-only job on each file independently and return one row per ``file_id``.

    A file whose header is missing a required column gets ``status`` ``refused`` and null metrics,
    and its previous forecast is left unchanged. Every other file is ``published``: its forecast is
    overwritten, with a header-only CSV if there is no output. Scalers are fitted per file.

    The metrics are ``n_rows`` (usable lines), ``n_forecast`` and ``n_skipped`` (series counts),
    ``n_output_rows`` and ``mean_prediction`` (both read back from the output CSV), and
    ``mean_eval_loss`` (over the holdouts of the forecast series).
    """
    spec, file_keys = exports.spec, ["file_id"]
    readings_df = ingest_exports(exports, f"{output_path}/input")
    panel = Panel.from_table(
        readings_df, replace(spec, keys=(*file_keys, *spec.keys)), config
    )
    spark = panel.spark
    base_series_df = materialize(panel.series)
    key_stats = build_weighted_census(
        aggregate(base_series_df, spec.keys, "count(*) AS n"), spec.keys
    )
    series_df = materialize(
        attach_models(
            base_series_df, store.current(), spec.keys, spec.channels, census=key_stats
        )
    )
    files_df = exports.headers.selectExpr(
        "file_id", "size(missing_columns) = 0 AS accepted"
    )

    def publish_forecasts() -> DataFrame:
        forecast_df = forecast_target(panel, filter_ready(series_df))
        runs_df = files_df.filter("accepted").select(file_keys)
        schemas = (
            forecast_df.select(*columns).schema.toDDL()
            for columns in (file_keys, spec.keys)
        )
        return RunForecasts(spark, f"{output_path}/forecast_csv", *schemas).publish(
            forecast_df, runs_df
        )

    output_df, losses_df, _ = run_concurrently(
        spark,
        publish_forecasts,
        lambda: materialize(compute_holdout_losses(panel, filter_ready(series_df))),
        lambda: Table(spark, f"{output_path}/skipped").replace(
            skipped(series_df, panel.keys)
        ),
    )
    status_count_exprs = [
        "count_if(status = 'ok') AS n_forecast",
        "count_if(status != 'ok') AS n_skipped",
    ]
    for source_df, *agg_exprs in (
        (series_df, "sum(n) AS n_rows", *status_count_exprs),
        (output_df, "count(*) AS n_output_rows", "avg(prediction) AS mean_prediction"),
        (losses_df, "avg(eval_loss) AS mean_eval_loss"),
    ):
        files_df = files_df.join(
            aggregate(source_df, file_keys, *agg_exprs), file_keys, "left"
        )
    report_df = files_df.selectExpr(
        "file_id",
        "if(accepted, 'published', 'refused') AS status",
        *[
            f"if(accepted, nvl({name}, {default}), NULL) AS {name}"
            for name, default in _METRIC_DEFAULTS.items()
        ],
    )
    return Table(spark, f"{output_path}/runs").replace(report_df)


def run_each_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str | None = None,
    spec: SeriesSpec = DEFAULT_SPEC,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Run ``forecast_each_file`` from paths, failing before any write if every file is rejected."""
    exports = open_input(spark, input_path, spec)
    if not isinstance(exports, Exports):
        raise ValueError(f"{input_path} holds a table of readings, not CSV files")
    store = ModelStore(
        spark, model_path or f"{output_path}/models", KEY_SCHEMA
    ).existing()
    return forecast_each_file(exports, store, output_path, config)


def guarded_export_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each export separately, rejecting files with missing columns, and report every run.

    An invalid file affects neither the other files' forecasts nor its own previous forecast.
    """
    plant = Plant(spark, data_dir)
    exports = Exports(plant.table("export_lines"), DEFAULT_SPEC)
    return forecast_each_file(
        exports, plant.store, output_dir or new_scratch_path(spark)
    )
