"""Command-line entry point for the forecast job: ``python -m coilcast readings.csv``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from coilcast.furnace import TARGET, build_coil_spec
from coilcast.plans.file_runs import run_each_file
from coilcast.plans.forecast_job import DEFAULT_OUTPUT, run_forecast
from coilcast.plans.ingest import is_parquet
from coilcast.session import build_session
from coilcast.settings import SCALER_SOURCES, ForecastConfig
from coilcast.sources.tables import LandingTable


def main(argv: Sequence[str] | None = None) -> None:
    defaults = ForecastConfig()
    parser = argparse.ArgumentParser(
        prog="coilcast",
        description="Train or load one network per coil and forecast its target.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add_arg = parser.add_argument
    add_arg("input_path", help="CSV file or folder, or a Parquet table")
    add_arg(
        "--features",
        default="",
        help="sensors read besides the target, separated by spaces",
    )
    add_arg("--target", default=TARGET, help="the sensor to forecast")
    add_arg(
        "--tiebreak",
        help="column that orders equal times; line_no keeps a CSV file's order",
    )
    add_arg(
        "--window",
        type=int,
        help=f"rows per window; a saved model's own or {defaults.window}",
    )
    add_arg("--steps", type=int, default=defaults.horizon, help="how far to forecast")
    add_arg(
        "--train", type=int, choices=(0, 1), default=1, help="0 uses the saved models"
    )
    add_arg(
        "--epochs",
        type=int,
        default=defaults.epochs,
        help="passes over the training rows",
    )
    add_arg(
        "--scaler",
        choices=SCALER_SOURCES,
        default=defaults.scaler,
        help="source of scalers",
    )
    add_arg(
        "--output-path",
        default=DEFAULT_OUTPUT,
        help="folder for everything the job writes",
    )
    add_arg("--output-file", help="also deliver the forecast as this one CSV file")
    add_arg("--model-path", help="model store, if not the one in the output folder")
    add_arg(
        "--each-file", action="store_true", help="with --train 0, one run per CSV file"
    )

    options = vars(parser.parse_args(argv))
    config = ForecastConfig(epochs=options.pop("epochs"), scaler=options.pop("scaler"))
    if not options.pop("each_file"):
        _run_combined(build_session(), config, options)
    elif options["train"] or options["output_file"] or config.scaler != defaults.scaler:
        parser.error(
            "--each-file needs --train 0, the default scaler and no --output-file"
        )
    else:
        _run_per_file(build_session(), options)


def _run_per_file(spark: SparkSession, options: dict[str, Any]) -> None:
    window = ForecastConfig.window if options["window"] is None else options["window"]
    config = ForecastConfig(window=window, horizon=options["steps"])
    out_dir = options["output_path"]
    spec = build_coil_spec(options["features"], options["target"], options["tiebreak"])
    runs = run_each_file(
        spark, options["input_path"], out_dir, options["model_path"], spec, config
    )
    n_published, n_rejected, *losses = runs.selectExpr(
        "count_if(status = 'published')",
        "count_if(status = 'refused')",
        "avg(mean_eval_loss)",
        "max(mean_eval_loss)",
    ).first()
    print(
        f"Published {n_published} files; {out_dir}/forecast_csv/manifest names their folders"
    )
    _print_losses(*losses)
    if n_rejected:
        print(
            f"Refused {n_rejected} files; {out_dir}/input/incomplete_files lists what they lack"
        )


def _print_losses(mean_loss: float | None, max_loss: float | None) -> None:
    if mean_loss is not None:
        print(f"Holdout loss: {mean_loss:.6f} on average, {max_loss:.6f} at worst")


def _run_combined(
    spark: SparkSession, config: ForecastConfig, options: dict[str, Any]
) -> None:
    run = run_forecast(spark, config=config, **options)
    print(
        f"Forecast {run.models.count()} series into {options['output_file'] or run.csv_path}"
    )
    _print_losses(*run.errors.selectExpr("avg(eval_loss)", "max(eval_loss)").first())
    for reason, count in sorted(run.skipped.groupBy("reason").count().collect()):
        print(f"Skipped {count} series: {reason}")
    if not is_parquet(spark, options["input_path"]):
        quarantined = LandingTable(
            spark, f"{options['output_path']}/input/lines"
        ).quarantine()
        for status, count in sorted(quarantined.groupBy("status").count().collect()):
            print(f"Set aside {count} lines: {status}")


if __name__ == "__main__":
    main()
