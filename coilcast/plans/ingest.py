"""Ingestion jobs: clean historical readings, load CSV exports and upsert the live feed."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from coilcast.folders import HadoopPath, new_scratch_path
from coilcast.furnace import KEYS, DEFAULT_SPEC
from coilcast.operators.cleaning import (
    alias_channels,
    parse_times,
    reading_status,
    select_channels,
)
from coilcast.operators.repair import impute_missing_values
from coilcast.session import run_concurrently
from coilcast.settings import SeriesSpec
from coilcast.sources.exports import ExportFiles, Exports
from coilcast.sources.plant import Plant
from coilcast.sources.readings_table import ReadingsTable
from coilcast.sources.tables import LandingTable, Table
from coilcast.sources.text_files import TextFiles, scan_text

_LINE_COLUMNS = {"file_id", "line_no", "line_text"}


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` ends in ``.parquet`` or its first file has Parquet magic bytes."""
    if str(path).rstrip("/").endswith(".parquet"):
        return True
    files = scan_text(spark, path).inputFiles()
    return bool(files) and HadoopPath(spark, unquote(min(files))).begins_with(b"PAR1")


def open_input(spark: SparkSession, path: str, spec: SeriesSpec) -> DataFrame | Exports:
    """Open ``path`` as a Parquet table of readings or as CSV exports.

    CSV input can be a file, directory, glob or Parquet table of raw export lines. At least one CSV
    file must contain all required columns.
    """
    if is_parquet(spark, path):
        df = spark.read.parquet(str(path))
        if set(df.columns) != _LINE_COLUMNS:
            return df
        exports = Exports(df, spec)
    elif (files := TextFiles.open(spark, path)).is_empty:
        raise ValueError(f"no input file at {path} has a header")
    else:
        exports = ExportFiles(files, spec)
    exports.check_columns()
    return exports


def read_readings(
    spark: SparkSession, path: str, spec: SeriesSpec, report_dir: str
) -> DataFrame:
    """Read ``path`` into a DataFrame with the columns in ``spec``; see ``open_input``.

    CSV input is parsed once and written to ``report_dir``, where unparseable lines and files with
    missing columns are quarantined. If every file is missing a required column, ``ValueError`` is
    raised and nothing is written.
    """
    source = open_input(spark, path, spec)
    return ingest_exports(source, report_dir) if isinstance(source, Exports) else source


def ingest_exports(exports: Exports, report_dir: str) -> DataFrame:
    """Write the parsed ``exports`` and their errors to ``report_dir`` and return the valid rows."""
    spark = exports.lines.sparkSession
    landing_table = LandingTable(spark, f"{report_dir}/lines")
    parsed_df = exports.parse()
    incomplete_files_df = exports.incomplete_files()
    run_concurrently(
        spark,
        lambda: landing_table.replace(parsed_df),
        lambda: Table(spark, f"{report_dir}/incomplete_files").replace(
            incomplete_files_df
        ),
    )
    return landing_table.clean()


def load_exports(
    lines_df: DataFrame, landing_table: LandingTable, spec: SeriesSpec = DEFAULT_SPEC
) -> None:
    """Parse ``lines_df`` and append it to ``landing_table``, skipping files already loaded."""
    loaded_files_df = (
        landing_table.read().selectExpr("file_id").distinct()
        if landing_table.exists()
        else None
    )
    landing_table.append(Exports(lines_df, spec, leave_out=loaded_files_df).parse())


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed table, quarantining invalid lines.

    Returns every line with its status. Files already loaded into ``output_dir`` are skipped.
    """
    landing_table = LandingTable(
        spark, f"{output_dir or new_scratch_path(spark)}/exports"
    )
    load_exports(Plant(spark, data_dir).table("export_lines"), landing_table)
    return landing_table.read().drop("zone", "line_text")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and line structure of each exported file before it is used in a run.

    Returns one row per file with its column count, its missing required columns, and counts of
    malformed lines, short lines and repeated headers.
    """
    return Exports(Plant(spark, data_dir).table("export_lines"), DEFAULT_SPEC).audit()


def clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid historical readings to a typed table and quarantine the rest with a reason.

    Returns the valid rows. Duplicates and infinite values are kept, and keys are not normalised.
    """
    raw_df = Plant(spark, data_dir).table("coil_readings")
    validated_df = parse_times(
        select_channels(raw_df, DEFAULT_SPEC, ["ts AS logged_ts"])
    ).selectExpr(
        *KEYS,
        "ts",
        *alias_channels(DEFAULT_SPEC.channels),
        f"{reading_status(DEFAULT_SPEC)} AS status",
        "if(ts IS NULL, string(logged_ts), NULL) AS invalid_ts",
    )
    landing_table = LandingTable(
        spark, f"{output_dir or new_scratch_path(spark)}/readings"
    )
    landing_table.replace(validated_df)
    return landing_table.clean().drop("invalid_ts")


def repair_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing sensor values with each coil's saved model and write the result.

    This avoids dropping a whole reading because of one missing channel. Each row's ``status`` is
    ``complete``, ``filled`` or ``unfilled``.
    """
    plant = Plant(spark, data_dir)
    imputed_df = impute_missing_values(
        plant.table("coil_readings"), DEFAULT_SPEC, plant.store.current()
    )
    return Table(
        spark, f"{output_dir or new_scratch_path(spark)}/repaired_readings"
    ).replace(imputed_df)


def readings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new, late and corrected readings into a table seeded from the history.

    Returns one row per coil and timestamp. The latest message takes precedence, and ``outcome``
    is ``kept``, ``updated`` or ``inserted``.
    """
    plant = Plant(spark, data_dir)
    readings_table = ReadingsTable(
        spark, f"{output_dir or new_scratch_path(spark)}/merged_readings"
    )
    readings_table.load_history(plant.table("coil_readings"))
    readings_table.merge(plant.table("reading_feed"))
    return readings_table.read().drop("sent_at")
