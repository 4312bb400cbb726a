"""What-if forecasts in which one feature is held constant instead of predicted autoregressively."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from coilcast.functions.text import comma_join, literal
from coilcast.operators.cadence import FORECAST_STEP_TIME
from coilcast.operators.forecasting import (
    CADENCE_COLUMNS,
    ORIGIN_COLUMNS,
    forecast_in_chunks,
    get_scaled_window,
    build_forecast_origins,
)
from coilcast.operators.models import load_network
from coilcast.operators.panel import Panel
from coilcast.operators.tasks import TaskResult, Record, map_record_stream

OBSERVED_LEVELS = {level: level for level in ("lowest", "latest", "highest")}


def forecast_fixed_feature_scenarios(
    panel: Panel,
    models_df: DataFrame,
    feature: str,
    levels: Mapping[str, str] = OBSERVED_LEVELS,
) -> DataFrame:
    """Forecast the series in ``models_df`` once per scenario, with ``feature`` held constant.

    ``levels`` maps each scenario to a SQL expression over the series' ``lowest``, ``latest`` and
    ``highest`` value of the feature, such as ``1.1 * latest``. The min and max come from the
    scalers in ``models_df``, so these must be fitted to the current data, not loaded from storage.
    Only future rows are overridden.

    Returns one row per series, ``scenario`` and ``step``, with ``ts``, the ``level``, the target's
    ``prediction`` and ``base_prediction``, the baseline forecast with no feature held constant.
    """
    if panel.spec.features.count(feature) != 1 or feature == panel.spec.target:
        raise ValueError(
            f"{feature!r} must be exactly one of the features, and not the target"
        )
    channel = panel.channels.index(feature)
    origins_df = build_forecast_origins(panel, models_df).selectExpr(
        "*",
        f"lo[{channel}] AS lowest",
        f"element_at(last_rows, -1)[{channel}] AS latest",
        f"hi[{channel}] AS highest",
    )
    level_exprs = comma_join(f"double({level})" for level in levels.values())
    steps_df = map_record_stream(
        origins_df.selectExpr("*", f"array({level_exprs}) AS levels"),
        partial(_forecast_scenarios, channel),
        ["levels", *ORIGIN_COLUMNS],
        [*panel.keys, "levels", *CADENCE_COLUMNS],
        "step INT, base_prediction DOUBLE, outcomes ARRAY<DOUBLE>",
    )
    scenario_structs = comma_join(
        f"struct({literal(name)} AS scenario, levels[{i}] AS level, outcomes[{i}] AS prediction)"
        for i, name in enumerate(levels)
    )
    return (
        steps_df.selectExpr("*", f"{FORECAST_STEP_TIME} AS ts")
        .selectExpr("*", f"inline(array({scenario_structs}))")
        .selectExpr(
            *panel.keys,
            "scenario",
            "step",
            "ts",
            "level",
            "prediction",
            "base_prediction",
        )
    )


def _forecast_scenarios(
    channel: int, origins: Iterator[Record]
) -> Iterator[TaskResult]:
    """Forecast each series' baseline and distinct levels as one batch on a single network."""
    for origin in origins:
        levels, level_indices = np.unique(origin.levels, return_inverse=True)
        overrides = np.full((1 + len(levels), len(origin.lo)), np.nan)
        overrides[1:, channel] = (levels - origin.lo[channel]) / origin.span[channel]
        windows = np.stack([get_scaled_window(origin)] * len(overrides))
        network = load_network(origin, len(origin.lo))
        for steps, forecasts in forecast_in_chunks(
            [network], windows, origin.horizon, overrides
        ):
            targets = forecasts[:, -1] * origin.span[-1] + origin.lo[-1]
            outcomes = targets[1 + level_indices].T
            yield origin, {
                "step": steps,
                "base_prediction": targets[0],
                "outcomes": outcomes,
            }
