"""Backtest alerts for upcoming counter resets on every historical day of a series.

A forecast *origin* is a series' last row of a calendar day. The state known at an origin is a
cumulative scaler and a cumulative mean; the next actual reset is a reverse cumulative minimum. Each
block is reduced to one summary row, a prefix scan runs over the summaries, and the blocks then
backtest their origins independently. This costs one forecast rollout per origin, and no task needs
more than one block of a series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from coilcast.folders import materialize
from coilcast.functions.text import comma_join
from coilcast.operators.blocks import FULL_RANGE, get_packed_block_size, pack_blocks
from coilcast.operators.cadence import FORECAST_STEP_TIME, describe_tails
from coilcast.operators.forecasting import forecast_in_chunks
from coilcast.operators.models import NETWORK_COLUMNS, load_network
from coilcast.operators.panel import Panel
from coilcast.operators.running import aggregate_preceding_and_following
from coilcast.operators.tasks import (
    TaskResult,
    Columns,
    Record,
    map_record_stream,
    map_records,
)
from coilcast.settings import ForecastConfig

# Origins per forecast batch, and tasks per core (several, because block costs are highly skewed).
_ORIGINS_AT_ONCE, _TASKS_PER_CORE = 64, 4

_NOT_DUE = -1

_BLOCK_COLUMNS = ("start", "first_own", "times", "values")
_SUMMARY_SCHEMA = """lo ARRAY<DOUBLE>, hi ARRAY<DOUBLE>, level_sum DOUBLE,
    reset_positions ARRAY<BIGINT>, reset_times ARRAY<TIMESTAMP_NTZ>"""
_ORIGIN_SCHEMA = """pos BIGINT, origin_ts TIMESTAMP_NTZ, level DOUBLE, step INT,
    has_actual BOOLEAN, actual_pos BIGINT, actual_ts TIMESTAMP_NTZ, times ARRAY<TIMESTAMP_NTZ>"""


def backtest_threshold_alerts(
    panel: Panel, models_df: DataFrame, counter: str
) -> DataFrame:
    """Backtest alerts for the series in ``models_df``, returning one row per forecast origin.

    ``models_df`` must contain ``n`` and a valid network for each series.

    A *reset* is a decrease in the ``counter`` channel between consecutive rows. Each origin is
    treated as the end of its series, and is excluded if that truncated series would be skipped.
    The rows up to the origin determine the threshold ``level`` (the mean target of the rows
    immediately preceding a reset) and the ``status``:

    * ``no_history`` if there is no earlier reset;
    * ``reached`` if the origin's target has reached the threshold (due at step 0, ``origin_ts``);
    * ``expected`` if the forecast reaches it, first at ``due_step`` with timestamp ``due_ts``;
    * ``not_expected`` otherwise.

    ``actual_step`` and ``actual_ts`` identify the first row at or after the origin that immediately
    precedes a reset. For an alert (``reached`` or ``expected``), ``outcome`` is ``hit`` if that row
    is within the horizon and ``false_alarm`` otherwise. Without an alert it is ``miss`` or ``quiet``
    respectively. If the series ends within the horizon without a reset, the outcome is ``open``.
    """
    keys = panel.keys
    horizon = panel.config.horizon
    counter_index = panel.channels.index(counter)
    networks_df = models_df.select(*keys, "n", *NETWORK_COLUMNS)
    blocks = materialize(
        pack_blocks(panel, networks_df, FULL_RANGE, reach=panel.config.tail_rows)
    )
    cross_block_df = _add_cross_block_aggregates(panel, blocks, counter_index)
    n_tasks = _TASKS_PER_CORE * panel.census.tasks
    origins_df = materialize(
        map_record_stream(
            blocks.repartition(n_tasks, *keys, "block").join(
                cross_block_df.hint("merge"), [*keys, "block"]
            ),
            partial(_backtest_blocks, panel.config, counter_index),
            [
                *_BLOCK_COLUMNS,
                "n",
                *NETWORK_COLUMNS,
                *cross_block_df.columns[len(keys) :],
            ],
            [*keys, "n"],
            _ORIGIN_SCHEMA,
        )
    )
    return origins_df.join(
        _add_due_timestamps(panel, origins_df), [*keys, "pos"], "left"
    ).selectExpr(
        *keys,
        "origin_ts",
        "nanvl(level, NULL) AS level",
        """CASE WHEN isnan(level) THEN 'no_history' WHEN step = 0 THEN 'reached'
            WHEN step > 0 THEN 'expected' ELSE 'not_expected' END AS status""",
        f"nullif(step, {_NOT_DUE}) AS due_step",
        "if(step = 0, origin_ts, due_ts) AS due_ts",
        "if(has_actual, actual_pos - pos, NULL) AS actual_step",
        "if(has_actual, actual_ts, NULL) AS actual_ts",
        f"""CASE WHEN NOT has_actual AND n - 1 - pos <= {horizon} THEN 'open'
            WHEN has_actual AND actual_pos - pos <= {horizon} THEN if(step >= 0, 'hit', 'miss')
            ELSE if(step >= 0, 'false_alarm', 'quiet') END AS outcome""",
    )


def _add_cross_block_aggregates(
    panel: Panel, blocks: DataFrame, counter: int
) -> DataFrame:
    """Return, per block, the min/max and reset totals of earlier blocks and the next reset after it."""
    block_keys = [*panel.keys, "block"]
    channels = range(len(panel.values))
    bound_aggs = {
        f"{bound}{c}": agg
        for bound, agg in (("lo", "min"), ("hi", "max"))
        for c in channels
    }
    summaries_df = map_records(
        blocks,
        partial(_summarize, counter),
        _BLOCK_COLUMNS,
        block_keys,
        _SUMMARY_SCHEMA,
    )
    flattened_df = summaries_df.selectExpr(
        *block_keys,
        *(f"{bound}[{c}] AS {bound}{c}" for bound in ("lo", "hi") for c in channels),
        "level_sum",
        "size(reset_positions) AS n_resets",
        "get(reset_positions, 0) AS reset_pos",
        "get(reset_times, 0) AS reset_ts",
    )
    cumulative_df = aggregate_preceding_and_following(
        flattened_df,
        panel.keys,
        "block",
        math.ceil(panel.census.largest / get_packed_block_size(panel.spark)),
        before={**bound_aggs, "level_sum": "sum", "n_resets": "sum"},
        after={"reset_pos": "min", "reset_ts": "min"},
    )
    return cumulative_df.selectExpr(
        *block_keys,
        *(
            f"array({comma_join(f'{bound}{c}' for c in channels)}) AS {bound}"
            for bound in ("lo", "hi")
        ),
        "coalesce(level_sum, 0) AS level_sum",
        "coalesce(n_resets, 0) AS n_resets",
        "array_compact(array(reset_pos)) AS later_pos",
        "array_compact(array(reset_ts)) AS later_ts",
    )


def _add_due_timestamps(panel: Panel, origins_df: DataFrame) -> DataFrame:
    """Compute ``due_ts`` for each expected step, using the series' cadence as of its origin."""
    origin_keys = [*panel.keys, "pos", "step"]
    n_times = f"int(least(pos + 1, {panel.config.tail_rows}))"
    recent_ts_expr = f"explode(slice(times, -{n_times}, {n_times})) AS ts"
    tails_df = origins_df.filter("step > 0").selectExpr(*origin_keys, recent_ts_expr)
    cadences_df = describe_tails(tails_df, origin_keys, stated=panel.config.cadence)
    return cadences_df.selectExpr(*panel.keys, "pos", f"{FORECAST_STEP_TIME} AS due_ts")


def _first_evaluated_offset(block: Record) -> int:
    """Return the offset of the first row that this block evaluates.

    Each row is compared with the next, so evaluation starts one row before ``first_own``.
    """
    return max(block.first_own - block.start - 1, 0)


def _find_reset_offsets(block: Record, counter: int) -> np.ndarray:
    """Return the block offsets of the evaluated rows that immediately precede a reset."""
    counter_values = block.values[counter, _first_evaluated_offset(block) :]
    return _first_evaluated_offset(block) + np.flatnonzero(
        counter_values[1:] < counter_values[:-1]
    )


def _summarize(counter: int, block: Record) -> Columns:
    resets = _find_reset_offsets(block, counter)
    with np.errstate(invalid="ignore"):
        level_sum = block.values[-1, resets].sum()
    return {
        "lo": [block.values.min(axis=1)],
        "hi": [block.values.max(axis=1)],
        "level_sum": [level_sum],
        "reset_positions": [block.start + resets],
        "reset_times": [block.times[resets]],
    }


def _backtest_blocks(
    config: ForecastConfig, counter: int, blocks: Iterator[Record]
) -> Iterator[TaskResult]:
    for block in blocks:
        lo = np.fmin(np.minimum.accumulate(block.values.T), block.lo)
        hi = np.fmax(np.maximum.accumulate(block.values.T), block.hi)
        origins = _find_valid_origins(config, block, lo, hi)
        resets = _find_reset_offsets(block, counter)
        n_prior_resets = resets.searchsorted(origins)
        with np.errstate(invalid="ignore"):
            sums = np.cumsum([block.level_sum, *block.values[-1, resets]])
            means = sums[n_prior_resets] / (block.n_resets + n_prior_resets)
        # Clip so that rounding error cannot push the mean of a constant target above that constant.
        thresholds = means.clip(lo[origins, -1], hi[origins, -1])

        steps = np.where(block.values[-1, origins] >= thresholds, 0, _NOT_DUE)
        below_threshold = np.flatnonzero(block.values[-1, origins] < thresholds)
        for batch_start in range(0, len(below_threshold), _ORIGINS_AT_ONCE):
            batch = below_threshold[batch_start : batch_start + _ORIGINS_AT_ONCE]
            offsets = origins[batch]
            steps[batch] = _first_crossing_steps(
                config, block, offsets, lo[offsets], hi[offsets], thresholds[batch]
            )

        # Append the block's first row as a placeholder for origins with no subsequent reset.
        reset_positions = np.concatenate(
            [block.start + resets, block.later_pos, [block.start]]
        )
        reset_times = np.concatenate(
            [block.times[resets], block.later_ts, block.times[:1]]
        )
        columns = {
            "pos": block.start + origins,
            "origin_ts": block.times[origins],
            "level": thresholds,
            "step": steps,
            "has_actual": n_prior_resets < len(reset_positions) - 1,
            "actual_pos": reset_positions[n_prior_resets],
            "actual_ts": reset_times[n_prior_resets],
        }
        for mask, n_times in ((steps > 0, config.tail_rows), (steps <= 0, 0)):
            recent_times = block.times[
                np.maximum(origins[mask, None] + np.arange(1 - n_times, 1), 0)
            ]
            yield block, {name: columns[name][mask] for name in columns} | {
                "times": recent_times
            }


def _find_valid_origins(
    config: ForecastConfig, block: Record, lo: np.ndarray, hi: np.ndarray
) -> np.ndarray:
    days = block.times.astype("datetime64[D]")
    row_counts = block.start + 1 + np.arange(len(days))
    is_valid = np.append(days[1:] != days[:-1], row_counts[-1] == block.n)
    is_valid &= np.isfinite(lo).all(axis=1) & np.isfinite(hi).all(axis=1)
    is_valid &= np.floor(row_counts * (1 - config.holdout_ratio)) > config.window
    is_valid[: _first_evaluated_offset(block)] = False
    return np.flatnonzero(is_valid)


def _first_crossing_steps(
    config: ForecastConfig,
    block: Record,
    origins: np.ndarray,
    lo: np.ndarray,
    hi: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the first step at which each origin's forecast reaches its threshold, or ``_NOT_DUE``.

    Each origin uses its own scaler.
    """
    lo, span = lo[:, None], np.where(hi == lo, 1.0, hi - lo)[:, None]
    rows = block.values.T[origins[:, None] + np.arange(1 - config.window, 1)]
    network = load_network(block, len(block.values))
    first_steps = np.full(len(origins), _NOT_DUE)
    windows = ((rows - lo) / span).swapaxes(1, 2)
    for steps, forecasts in forecast_in_chunks([network], windows, config.horizon):
        reached = (
            forecasts[:, -1] * span[:, :, -1] + lo[:, :, -1] >= thresholds[:, None]
        )
        first_steps = np.where(
            (first_steps == _NOT_DUE) & reached.any(1),
            steps[reached.argmax(1)],
            first_steps,
        )
    return first_steps
