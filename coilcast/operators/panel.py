"""Panel data: cleaned readings for many series, and the derived views shared by operators."""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.functions.numbers import scaling_range, is_finite_array, split_index
from coilcast.functions.text import comma_join, literal
from coilcast.operators.cleaning import (
    keys_not_null,
    time_columns,
    filter_valid_readings,
    value_columns,
)
from coilcast.operators.grouping import aggregate
from coilcast.operators.skew import KeyStats, max_group_rows
from coilcast.settings import ForecastConfig, SeriesSpec


class Panel:
    """Readings with schema ``(keys, ts, v0, v1, ...)``, ordered as ``SeriesSpec`` describes.

    ``source`` is the unfiltered input table; pass it if it is cheaper to count than the readings.
    """

    def __init__(
        self,
        readings: DataFrame,
        spec: SeriesSpec,
        config: ForecastConfig = ForecastConfig(),
        source: DataFrame | None = None,
    ):
        self.readings = readings
        self.spec = spec
        self.config = config
        self.source = readings if source is None else source
        self.spark = readings.sparkSession
        self.keys = list(spec.keys)
        self.channels = spec.channels
        self.values = value_columns(spec.channels)
        self.target = self.values[-1]
        self.order = [*time_columns(spec), *self.values]
        self.own_windows: DataFrame | None = None

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        spec: SeriesSpec,
        config: ForecastConfig = ForecastConfig(),
        finite_only: bool = False,
    ) -> Panel:
        """Clean ``df``. An infinity invalidates its series, or just its row if ``finite_only``."""
        return cls(filter_valid_readings(df, spec, finite_only), spec, config, df)

    @property
    def key_schema(self) -> str:
        schema = self.readings.schema
        return comma_join(
            f"{key} {schema[key].dataType.simpleString()}" for key in self.keys
        )

    @cached_property
    def series(self) -> DataFrame:
        """One row per series: row count, split index, time range, min-max scaler and status.

        ``status`` is ``non_finite`` if a value is infinite, ``too_short`` if there are too few
        training rows for one window and its label, and otherwise ``ok``. ``digest`` is a checksum
        of the readings.
        """
        return self._summarize(self.readings)

    @cached_property
    def series_of_rows(self) -> DataFrame:
        """``series`` for plans that also read ``rows``, so that both share one scan and shuffle."""
        return self._summarize(self.rows) if self.census.hot is None else self.series

    def _summarize(self, readings: DataFrame) -> DataFrame:
        stats = aggregate(
            readings,
            self.keys,
            "count(ts) AS n",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            f"sum(shiftright(xxhash64({comma_join(self.order)}), 32)) AS digest",
            f"array({comma_join(f'min({value})' for value in self.values)}) AS lo",
            f"array({comma_join(f'max({value})' for value in self.values)}) AS hi",
        )
        with_window = stats.selectExpr("*", f"{self.config.window} AS in_window")
        return validate_series(with_window, self.config.holdout_ratio)

    @cached_property
    def census(self) -> KeyStats:
        return KeyStats.take(self.source.filter(keys_not_null(self.keys)), self.keys)

    @cached_property
    def rows(self) -> DataFrame:
        """The readings with their position ``pos``, and their series' ``n`` and ``split``."""
        numbered = self.census.number(self.readings, self.order)
        return numbered.selectExpr(
            "*", f"{split_index('n', self.config.holdout_ratio)} AS split"
        )

    def tail(self, count: int) -> DataFrame:
        return get_latest_rows(self.readings, self.keys, self.order, count)

    def with_windows(self, series: DataFrame) -> Panel:
        """Return a copy that scores and forecasts each of ``series`` with its own ``in_window``.

        The most common window becomes the panel's default. Series with other windows are listed in
        ``own_windows``, and only their tails and block overlaps differ in size.
        """
        counts = aggregate(series, ["in_window"], "count(*) AS n")
        top_windows = counts.orderBy(F.desc("n"), "in_window").take(2)
        panel = copy.copy(self)
        if top_windows:
            panel.config = replace(self.config, window=top_windows[0].in_window)
            for stale_property in ("series", "series_of_rows"):
                vars(panel).pop(stale_property, None)
        if top_windows[1:]:
            overrides = series.filter(f"in_window != {panel.config.window}")
            panel.own_windows = materialize(overrides.select(*self.keys, "in_window"))
        return panel

    def last_windows(self, count: int) -> DataFrame:
        """Return each series' latest ``count`` windows of rows, with ``age`` and ``in_window``."""
        window = self.config.window
        default_tail = self.tail(count * window).selectExpr(
            "*", f"{window} AS in_window"
        )
        if self.own_windows is None:
            return default_tail
        numbered = self.census.number(
            self.census.join(self.readings, self.own_windows), self.order
        )
        recent = numbered.filter(f"n - pos <= {count}L * in_window")
        custom_tail = recent.selectExpr("* EXCEPT (pos, n)", "int(n - pos - 1) AS age")
        return default_tail.join(self.own_windows, self.keys, "left_anti").unionByName(
            custom_tail
        )

    def per_channel(
        self, *fields: str, name: str = "channel", count: int | None = None
    ) -> str:
        """Return a SQL generator with one row per channel, or for only the first ``count``.

        Each row has the channel name and ``fields``, with ``{0}`` replaced by the channel index.
        """
        structs = (
            f"struct({literal(channel)} AS {name}, {comma_join(f.format(index) for f in fields)})"
            for index, channel in enumerate(self.channels[:count])
        )
        return f"inline(array({comma_join(structs)}))"


def validate_series(stats: DataFrame, holdout_ratio: float) -> DataFrame:
    """Add ``span``, ``split`` and ``status``, given ``n``, ``lo``, ``hi`` and ``in_window``."""
    split = split_index("n", holdout_ratio)
    return stats.selectExpr(
        "*",
        f"zip_with(lo, hi, (least, most) -> {scaling_range('least', 'most')}) AS span",
        f"{split} AS split",
        f"""CASE
            WHEN NOT ({is_finite_array("lo")} AND {is_finite_array("hi")}) THEN 'non_finite'
            WHEN {split} <= in_window THEN 'too_short'
            ELSE 'ok' END AS status""",
    )


def filter_ready(series: DataFrame) -> DataFrame:
    """Return the series or requests whose ``status`` is ``ok``."""
    return series.filter("status = 'ok'")


def skipped(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the series that failed validation, with their row count and the reason."""
    return series.filter("status != 'ok'").selectExpr(
        *keys, "n AS n_rows", "status AS reason"
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the last ``count`` rows per key, with ``age`` counting back from 0 at the latest.

    Spark pushes a small rank limit into every map task, so the window receives at most ``count``
    rows per key from each. If there are so many tasks that this is still too much, hot keys are
    first salted and limited per salt. Limits too large to push down use skew-safe row numbering.
    """
    spark = df.sparkSession
    newest_first = comma_join(f"{column} DESC" for column in order_by)

    def limit_per_group(frame: DataFrame, *group_cols: str) -> DataFrame:
        rank = f"row_number() OVER (PARTITION BY {comma_join(group_cols)} ORDER BY {newest_first})"
        return frame.selectExpr("*", f"{rank} AS _rank").filter(f"_rank <= {count}")

    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        numbered = KeyStats.take(df, keys).number(df, order_by)
        latest = numbered.filter(f"n - pos <= {count}").selectExpr(
            "*", "int(n - pos) AS _rank"
        )
    else:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        hot_keys = (
            KeyStats.take(df, keys).hot
            if count * partitions > max_group_rows(spark)
            else None
        )
        if hot_keys is not None:
            salt = f"nvl2(_lanes, spark_partition_id() % {math.isqrt(partitions)}, 0) AS _lane"
            salted = df.join(F.broadcast(hot_keys), list(keys), "left").selectExpr(
                *df.columns, salt
            )
            df = limit_per_group(salted, *keys, "_lane").drop("_lane", "_rank")
        latest = limit_per_group(df, *keys)
    return latest.selectExpr("*", "_rank - 1 AS age").drop("_rank", "pos", "n")
