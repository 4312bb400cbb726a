"""Build sliding-window samples and the latest input window that each forecast starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coilcast.functions.text import comma_join
from coilcast.operators.blocks import build_lookback_blocks
from coilcast.operators.cadence import describe_tails
from coilcast.operators.grouping import aggregate
from coilcast.operators.panel import Panel
from coilcast.operators.scaling import scale_rows


def build_sliding_window_samples(panel: Panel, series_df: DataFrame) -> DataFrame:
    """Build supervised samples, where ``y`` is a scaled row and ``x`` is the preceding window.

    Windows are row-based, so they span gaps in time, and the first holdout windows include
    training rows.
    """
    config = panel.config
    scaled_df = scale_rows(panel, series_df).selectExpr(
        *panel.keys,
        "pos",
        "n",
        "split",
        "ts",
        f"array({comma_join(panel.values)}) AS y",
    )
    blocks_df, window_spec = build_lookback_blocks(panel, scaled_df, config.window)
    lookback_window = (
        f"{window_spec} ROWS BETWEEN {config.window} PRECEDING AND 1 PRECEDING"
    )
    return (
        blocks_df.selectExpr("*", f"collect_list(y) OVER ({lookback_window}) AS x")
        .filter(f"own AND pos >= {config.window}")
        .selectExpr(
            *panel.keys,
            "pos",
            "ts",
            "pos >= split AS is_holdout",
            f"if(pos >= split, (pos - split) DIV {config.batch_size}, NULL) AS batch_no",
            "x",
            "y",
        )
    )


def collect_window_sql(vector_expr: str, size: int | str) -> str:
    """Return SQL that collects ``vector_expr`` over a tail's last ``size`` rows, oldest first."""
    collect_expr = f"collect_list(struct(age, {vector_expr} AS vector)) FILTER (WHERE age < {size})"
    return f"sort_array({collect_expr}, false).vector"


def get_forecast_origins(panel: Panel, dated: bool = True) -> DataFrame:
    """Return each series' ``last_ts`` and unscaled ``last_rows``, plus its cadence if ``dated``."""
    config = panel.config
    tails_df = panel.last_windows(
        config.tail_windows if dated and not config.cadence else 1
    )
    last_rows_expr = (
        collect_window_sql(f"array({comma_join(panel.values)})", "in_window")
        + " AS last_rows"
    )
    if not dated:
        return aggregate(tails_df, panel.keys, "max(ts) AS last_ts", last_rows_expr)
    return describe_tails(tails_df, panel.keys, last_rows_expr, stated=config.cadence)
