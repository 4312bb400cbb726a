"""Brute-force expected results, computed from a ``PlainPlant`` and named after each job."""

from __future__ import annotations

import copy
import math
import statistics
from collections import Counter

import numpy as np

from coilcast.furnace import ALL_SENSORS_SPEC, FEATURES, SENSORS, TARGET
from tests.support import schedules
from tests.support.plain_plant import (
    CHANNELS,
    NUMBER_PATTERN,
    ScaledSeries,
    get_export_columns,
    extract_fields,
    deduplicate_messages,
    finite,
    group_by,
    is_sound,
    is_usable,
    parse_line,
    key_of,
    get_latest_message,
    parse_time,
    present,
    series_and_time,
    split_csv,
    usable,
)
from tests.support.textbook import ReferenceLstm


def mse(errors):
    return np.mean(np.square(errors))


def split_into_batches(errors):
    return [errors[start : start + 128] for start in range(0, len(errors), 128)]


def eval_loss(errors):
    return np.mean([mse(batch) for batch in split_into_batches(errors)])


def _absolute_target_errors(series):
    return np.abs(series.holdout_errors[:, -1]) * series.span[-1]


def _forecast_rows(all_series, window=10):
    return [
        (*series.key, *step)
        for series in all_series
        for step in series.forecast(window)
    ]


def _aggregate_by_hour(rows):
    hours = group_by(
        rows, lambda row: (*key_of(row), row["time"].replace(minute=0, second=0))
    )
    return {
        key: (len(g), *np.mean([r["values"] for r in g], axis=0))
        for key, g in hours.items()
    }


def clean_readings(plant):
    return [
        (*series_and_time(row), *row["values"])
        for row in usable(plant["coil_readings"])
    ]


def csv_ingest(plant):
    for file_id, (_, columns, lines) in plant.files.items():
        for line_no, text in lines:
            status, row = parse_line(columns, text, CHANNELS)
            parsed = row and (
                *key_of(row),
                parse_time(row["ts"]),
                *map(row.get, CHANNELS),
            )
            yield file_id, line_no, status, *(parsed or [None] * 8)


def csv_file_audit(plant):
    for file_id, (header, columns, lines) in plant.files.items():
        fields = [split_csv(text) for _, text in lines]
        missing = [name for name in get_export_columns(CHANNELS) if name not in columns]
        n_malformed = sum(f is None or len(f) > len(columns) for f in fields)
        n_short = sum(f is not None and len(f) < len(columns) for f in fields)
        n_repeated_headers = sum(text == header for _, text in lines)
        yield file_id, len(columns), missing, len(
            lines
        ), n_malformed, n_short, n_repeated_headers


def readings_upsert(plant):
    history = group_by(usable(plant["coil_readings"]), series_and_time)
    updates = deduplicate_messages(usable(plant["reading_feed"]))
    for key, message in updates.items():
        outcome = "updated" if key in history else "inserted"
        yield *key, *message["values"], message["message_id"], outcome
    for key in history.keys() - updates.keys():
        yield *key, *max(row["values"] for row in history[key]), None, "kept"


def series_shape(plant):
    for s in plant.history:
        status = "ok" if s.fits() else "too_short" if s.is_finite else "non_finite"
        counts = (
            (s.split - 10, s.n - s.split, s.n - s.split + 10)
            if s.fits()
            else [None] * 3
        )
        yield *s.key, s.n, s.times[0], s.times[-1], s.split, status, *counts


def chrono_split(plant):
    for s in plant.history:
        for pos, time in enumerate(s.times):
            yield *s.key, pos, time, pos < s.split, pos >= s.split - 10, *s.values[pos]


def minmax_fit(plant):
    for s in plant.history:
        for i, channel in enumerate(CHANNELS if s.is_finite else []):
            yield *s.key, channel, s.n, s.lo[i], s.hi[i], s.span[i]


def minmax_scale(plant):
    for s in plant.history:
        for pos in range(s.n if s.is_finite else 0):
            yield *s.key, pos, s.times[pos], *s.z[pos]


def build_training_windows(plant, window=20):
    for s in plant.history:
        for pos in range(window, s.n if s.fits(window) else 0):
            batch = (pos - s.split) // 128 if pos >= s.split else None
            x, y = s.z[pos - window : pos], s.z[pos]
            yield *s.key, pos, s.times[pos], pos >= s.split, batch, x, y


def last_window(plant):
    return [(*s.key, s.times[-1], s.z[-10:], s.lo, s.span) for s in plant.trainable]


def recent_tail(plant):
    for s in plant.history:
        for pos in range(s.n)[-100:]:
            yield *s.key, pos, s.times[pos], s.target[pos], s.times[-1]


def infer_cadence(plant):
    return [
        (*s.key, s.times[-1], *schedules.infer(s.times[-100:])) for s in plant.history
    ]


def future_timestamps(plant):
    for s in plant.history:
        if s.n >= 3:
            for step, time in enumerate(
                schedules.extrapolate_times(s.times[-100:], 50), 1
            ):
                yield *s.key, step, time


def missing_value_profile(plant):
    for pass_name, rows in group_by(
        plant["coil_readings"], lambda row: row["pass"]
    ).items():
        for sensor in SENSORS:
            values = [row[sensor] for row in rows if row[sensor] is not None]
            finite_values = list(filter(math.isfinite, values))
            nan_inf_counts = sum(map(math.isnan, values)), sum(map(math.isinf, values))
            min_max = min(finite_values, default=None), max(finite_values, default=None)
            yield pass_name, sensor, len(rows), len(rows) - len(
                values
            ), *nan_inf_counts, *min_max


def repeated_time_report(plant):
    for key, rows in group_by(usable(plant["coil_readings"]), series_and_time).items():
        targets = [row[TARGET] for row in rows]
        distinct = {tuple(row["values"]) for row in rows}
        if len(rows) > 1:
            yield *key, len(rows), len(distinct), min(targets), max(targets)


def window_gap_audit(plant):
    for s in plant.history:
        gaps = [int((b - a).total_seconds()) for a, b in zip(s.times, s.times[1:])]
        counts = Counter(gap for gap in gaps if gap)
        modal_gap = min(counts, key=lambda gap: (-counts[gap], gap), default=None)
        n_irregular = sum(
            gaps[start : start + 10] != [modal_gap] * 10 for start in range(s.n - 10)
        )
        if s.n >= 11:
            yield *s.key, modal_gap, max(gaps), s.n - 10, n_irregular


def stuck_sensor_report(plant):
    for s in plant.history:
        for channel, values in zip(CHANNELS, s.values.T):
            stuck_at = [
                s.times[p]
                for p in range(10, s.n)
                if len(set(values[p - 10 : p + 1])) == 1
            ]
            if stuck_at:
                yield *s.key, channel, s.n - 10, len(stuck_at), stuck_at[0], stuck_at[
                    -1
                ]


def mistyped_key_report(plant):
    sizes = [(len(rows), key) for key, rows in plant.raw_series.items()]
    for group in group_by(
        sizes, lambda s: tuple(key.strip(" ").lower() for key in s[1])
    ).values():
        max_size, canonical_key = max(group)
        yield from (
            (*key, size, *canonical_key, max_size)
            for size, key in group
            if size < max_size
        )


def hourly_resample(plant):
    hours = _aggregate_by_hour(usable(plant["coil_readings"], test=finite))
    for (*key, hour), (count, *means) in hours.items():
        yield *key, hour, count, *means
        next_offsets = [
            k for k in range(1, 5) if (*key, hour + k * schedules.HOUR) in hours
        ]
        for k in range(1, min(next_offsets, default=0)):
            yield *key, hour + k * schedules.HOUR, 0, *means


def cracking_cycles(plant):
    for s in plant.series_of(usable(plant["coil_readings"], test=finite)):
        days = s.values[:, 2]
        bounds = [0, *(pos for pos in range(1, s.n) if days[pos] < days[pos - 1]), s.n]
        for cycle_no, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
            targets = s.target[a], s.target[b - 1], s.target[a:b].max()
            yield *s.key, cycle_no, s.times[a], s.times[b - 1], b - a, days[
                a:b
            ].max(), *targets


def feature_lag_correlation(plant):
    for s in plant.trainable:
        for i, feature in enumerate(FEATURES):
            for lag in range(1, 11):
                x, y = s.values[:-lag, i], s.target[lag:]
                has_variance = np.ptp(x) > 0 and np.ptp(y) > 0
                yield *s.key, feature, lag, len(x), (
                    np.corrcoef(x, y)[0, 1] if has_variance else None
                )


def scaler_leakage(plant):
    for s in plant.trainable:
        for i, channel in enumerate(CHANNELS):
            train = s.values[: s.split, i]
            holdout = s.values[s.split :, i]
            n_outside = int(((holdout < train.min()) | (holdout > train.max())).sum())
            yield *s.key, channel, train.min(), np.ptp(train) or 1.0, s.lo[i], s.span[
                i
            ], n_outside


def model_store_upsert(plant):
    for key, checkpoint in plant.current.items():
        weights = checkpoint["weights"]
        l1_norm = float(
            sum(abs(weight) for weight in weights or [] if finite([weight]))
        )
        metadata = map(
            checkpoint.get, ["model_id", "model_version", "saved_at", "channels"]
        )
        yield *key, *metadata, *(
            (None, None) if weights is None else (len(weights), l1_norm)
        )


def attach_model(plant):
    sizes = {series.key: series.n for series in plant.history}
    for key in sizes.keys() | plant.current.keys():
        checkpoint = plant.current.get(key, {})
        checks = {
            "no_readings": key in sizes,
            "no_model": checkpoint,
            "unsound": checkpoint and is_sound(checkpoint),
            "channel_mismatch": checkpoint.get("channels") == CHANNELS,
        }
        status = next((name for name, passed in checks.items() if not passed), "ok")
        yield *key, sizes.get(key, 0), checkpoint.get("model_id"), checkpoint.get(
            "model_version"
        ), status


def model_summary(plant):
    for key, checkpoint in plant.current.items():
        if is_sound(checkpoint):
            total = len(checkpoint["weights"])
            head = len(checkpoint["channels"]) * (checkpoint["hidden_size"] + 1)
            for layer, count in {
                "lstm": total - head,
                "linear": head,
                "sigmoid": 0,
            }.items():
                yield *key, layer, checkpoint["model_id"], count, total


def scaler_drift(plant):
    for s in plant.on_stored_scalers(usable(plant["coil_readings"])):
        for channel, z in zip(CHANNELS, s.z.T):
            counts = int((z < 0).sum()), int((z > 1).sum())
            yield *s.key, channel, s.save["model_id"], s.n, *counts, z.min(), z.max()


def predict_next(plant):
    for s in plant.served:
        for pos, row in enumerate(s.predicted(10, s.n), 10):
            yield *s.key, pos, s.times[pos], *row


def holdout_backtest(plant):
    for s in plant.served:
        predictions = s.unscaled_target(s.predicted(s.split, s.n))
        for pos, (prediction, errors) in enumerate(
            zip(predictions, s.holdout_errors), s.split
        ):
            yield *s.key, pos, s.times[pos], s.target[pos], prediction, mse(errors)


def batch_mse(plant):
    for s in plant.served:
        batches = zip(
            split_into_batches(s.times[s.split :]), split_into_batches(s.holdout_errors)
        )
        for batch_no, (times, errors) in enumerate(batches):
            yield *s.key, batch_no, len(times), times[0], times[-1], mse(errors)


def holdout_loss(plant):
    for s in plant.served:
        errors = s.holdout_errors
        yield *s.key, s.save["model_id"], len(errors), eval_loss(errors), mse(errors)


def rolling_origin_backtest(plant):
    points = []
    for s in plant.served:
        for origin in range(s.split, s.n, 50):
            actual = s.z[origin : origin + 50, -1]
            forecast = ReferenceLstm.of(s.save).feed_back(
                s.z[origin - 10 : origin], len(actual)
            )
            points += zip(
                range(1, 51), forecast[:, -1] - actual, s.z[origin - 1, -1] - actual
            )
    for step, group in group_by(points, lambda point: point[0]).items():
        _, errors, naive_errors = np.abs(group).T
        yield step, len(group), errors.mean(), math.sqrt(
            mse(errors)
        ), naive_errors.mean()


def skill_vs_last_value(plant):
    for s in plant.served:
        mae = _absolute_target_errors(s).mean()
        naive_mae = np.abs(np.diff(s.target[s.split - 1 :])).mean()
        yield *s.key, s.n - s.split, mae, naive_mae, (
            mae / naive_mae if naive_mae else None
        )


def model_version_contest(plant):
    checkpoints = group_by(filter(is_usable, plant["saved_models"]), key_of)
    for s in plant.trainable:
        scored = sorted(
            (
                mse(s.errors(s.split, s.n, save=ckpt)),
                -ckpt["model_version"],
                -ckpt["model_id"],
            )
            for ckpt in checkpoints[s.key]
        )
        for rank, (loss, neg_version, neg_id) in enumerate(scored, 1):
            yield -neg_id, *s.key, -neg_version, loss, rank, -neg_id == s.save[
                "model_id"
            ]


def fleet_error_rollup(plant):
    for depth, level in enumerate(["fleet", "pass", "coil"]):
        for key, group in group_by(
            plant.served, lambda series: series.key[:depth]
        ).items():
            abs_errors = np.concatenate(
                [_absolute_target_errors(series) for series in group]
            )
            metrics = abs_errors.mean(), math.sqrt(mse(abs_errors))
            yield level, *key, *[None] * (2 - depth), len(group), len(
                abs_errors
            ), *metrics


def residual_anomalies(plant):
    for s in plant.served:
        threshold = 3 * math.sqrt(mse(s.errors(10, s.split)[:, -1] * s.span[-1]))
        for pos, prediction in enumerate(
            s.unscaled_target(s.predicted(s.split, s.n)), s.split
        ):
            if abs(prediction - s.target[pos]) > threshold:
                yield *s.key, pos, s.times[pos], s.target[pos], prediction, threshold


def feature_ablation(plant):
    for s in plant.served:
        for i, feature in enumerate(FEATURES):
            windows = s.windows(s.split, s.n)
            windows[:, :, i] = s.z[: s.split, i].mean()
            ablated_errors = ReferenceLstm.of(s.save).predict(windows) - s.z[s.split :]
            yield *s.key, feature, mse(s.holdout_errors[:, -1]), mse(
                ablated_errors[:, -1]
            )


def linear_baseline(plant):
    for s in plant.trainable:
        x = s.windows(10, s.n).reshape(-1, 50)
        y = s.z[10:, -1]
        n_train = s.split - 10
        x = x - x[:n_train].mean(axis=0)
        y = y - y[:n_train].mean()
        weights = np.linalg.lstsq(
            np.vstack([x[:n_train], np.eye(50)]), [*y[:n_train], *[0] * 50]
        )[0]
        errors = x @ weights - y
        yield *s.key, n_train, s.n - s.split, mse(errors[:n_train]), mse(
            errors[n_train:]
        )


def warm_start_finetune(plant):
    for s in plant.served:
        train_data = s.windows(10, s.split), s.z[10 : s.split]
        for n_updates, loss in enumerate(
            ReferenceLstm.of(s.save).descend(*train_data, [0.001] * 5)
        ):
            yield *s.key, n_updates, loss


def forecast_from_saved(plant):
    return _forecast_rows(plant.served)


def csv_forecast_from_saved(plant):
    exported = plant.series_of(plant.exported())
    return _forecast_rows([s for s in exported if s.fits(24) and is_usable(s.save)], 24)


def guarded_export_runs(plant):
    by_file = group_by(plant.exported(), lambda row: row["file_id"])
    for file_id, (_, columns, _) in plant.files.items():
        if not set(get_export_columns(CHANNELS)) <= set(columns):
            yield file_id, "refused", *[None] * 6
            continue
        all_series = plant.series_of(by_file[file_id])
        served = [s for s in all_series if s.fits() and is_usable(s.save)]
        predictions = [row[-1] for row in _forecast_rows(served)]
        losses = [eval_loss(s.holdout_errors) for s in served]
        counts = (
            len(by_file[file_id]),
            len(served),
            len(all_series) - len(served),
            len(predictions),
        )
        means = (np.mean(predictions), np.mean(losses)) if served else (None, None)
        yield file_id, "published", *counts, *means


def train_walk_forward(s, size=128):
    """Train one epoch in time order; return the network and per-batch (size, online, frozen loss)."""
    bounds = [(start, min(start + size, s.n)) for start in range(10, s.n, size)]
    network = ReferenceLstm.of(s.save)
    losses = network.learn((s.windows(a, b), s.z[a:b], 0.001) for a, b in bounds)
    return network, [
        (b - a, loss, mse(s.errors(a, b))) for (a, b), loss in zip(bounds, losses)
    ]


def walk_forward_learning(plant, size=128):
    for s in plant.served:
        for batch_no, batch in enumerate(train_walk_forward(s, size)[1]):
            yield *s.key, batch_no, *batch


def repair_readings(plant):
    served = {s.key: s for s in plant.served}
    for key, rows in group_by(
        usable(plant["coil_readings"], test=bool), key_of
    ).items():
        flagged_rows = [
            (
                row["time"],
                [(False, v) if present([v]) else (True, 0) for v in row["values"]],
            )
            for row in rows
        ]
        s = served.get(key)
        for pos, (time, cells) in enumerate(sorted(flagged_rows)):
            n_missing, imputed = sum(missing for missing, _ in cells), [None] * len(
                cells
            )
            status = "unfilled" if n_missing else "complete"
            if n_missing and s and (n_prior := sum(t < time for t in s.times)) >= 10:
                status, imputed = (
                    "filled",
                    s.predicted(n_prior, n_prior + 1)[0] * s.span + s.lo,
                )
            values = [
                fill if missing else value
                for (missing, value), fill in zip(cells, imputed)
            ]
            yield *key, pos, time, status, n_missing, *values


def cold_start_forecast(plant):
    candidates = group_by(
        filter(is_usable, plant.current.values()), lambda ckpt: ckpt["pass"]
    )
    for s in plant.trainable:
        if is_usable(s.save) or not candidates[s.key[0]]:
            continue
        trials = [
            (mse(s.errors(s.split, s.n, save=ckpt)), ckpt)
            for ckpt in candidates[s.key[0]]
        ]
        loss, best = min(trials, key=lambda trial: (trial[0], -trial[1]["model_id"]))
        cold_start_series = copy.copy(s)
        cold_start_series.save = best
        for step in cold_start_series.forecast():
            yield *s.key, *step, len(trials), best["model_id"], best["coil"], loss


def feed_what_if(plant):
    feed_idx = CHANNELS.index("feed_c2h6")
    for s in plant.served:
        network = ReferenceLstm.of(s.save)
        fractions = s.values[:, feed_idx]
        baseline = s.forecast()
        levels = {
            "lowest": fractions.min(),
            "latest": fractions[-1],
            "highest": fractions.max(),
        }
        for scenario, level in levels.items():
            rows = list(s.z[-10:])
            for step, time, base_pred in baseline:
                rows.append(network.predict([rows[-10:]])[0])
                rows[-1][feed_idx] = (level - s.lo[feed_idx]) / s.span[feed_idx]
                yield *s.key, scenario, step, time, level, (rows[-1] * s.span + s.lo)[
                    -1
                ], base_pred


def forecast_stored_scaler(plant):
    rescaled = plant.on_stored_scalers(usable(plant["coil_readings"]))
    return _forecast_rows(series for series in rescaled if series.fits())


def recursive_forecast(plant):
    for s in plant.served:
        for step, row in enumerate(s.path(), 1):
            for channel, value, unscaled in zip(CHANNELS, row, row * s.span + s.lo):
                yield *s.key, step, channel, value, unscaled


def forecast_overlay(plant):
    for s in plant.served:
        start = max(s.split, s.n - 100)
        for pos, prediction in enumerate(
            s.unscaled_target(s.predicted(start, s.n)), start
        ):
            yield *s.key, "actual", pos, s.times[pos], s.target[pos]
            yield *s.key, "backtest", pos, s.times[pos], prediction
        for step, time, prediction in s.forecast():
            yield *s.key, "forecast", s.n - 1 + step, time, prediction


def forecast_intervals(plant):
    for s in plant.served:
        p90_error = sorted(_absolute_target_errors(s))[
            math.ceil(9 * (s.n - s.split) / 10) - 1
        ]
        for step, _, prediction in s.forecast():
            yield *s.key, step, prediction, p90_error * math.sqrt(step)


def pass_peak_forecast(plant):
    for pass_name, group in group_by(
        plant.served, lambda series: series.key[0]
    ).items():
        peaks = [
            (-s.unscaled_target(s.path()).max(), s.key[1], s.target[-1]) for s in group
        ]
        neg_peak, coil, latest = min(peaks)
        yield pass_name, coil, len(group), -neg_peak, latest, -np.mean(
            [entry[0] for entry in peaks]
        )


def burn_off_outlook(plant):
    for s in plant.served:
        cycle_end_targets, steps = (
            s.target[:-1][np.diff(s.values[:, 2]) < 0],
            s.forecast(),
        )
        if len(cycle_end_targets):
            threshold, peak = cycle_end_targets.mean(), max(step[2] for step in steps)
            crossing = next(
                (step[:2] for step in steps if step[2] >= threshold), (None, None)
            )
            yield *s.key, len(cycle_end_targets), threshold, peak, *crossing


def _outlook_at_origin(s):
    """Return the burn-off threshold, status, due step and time for a series truncated at an origin."""
    cycle_end_targets = s.target[:-1][s.values[1:, 2] < s.values[:-1, 2]]
    if not len(cycle_end_targets):
        return None, "no_history", None, None
    threshold = statistics.mean(cycle_end_targets.tolist())
    if s.target[-1] >= threshold:
        return threshold, "reached", 0, s.times[-1]
    crossings = [step[:2] for step in s.forecast() if step[2] >= threshold]
    return (
        (threshold, "expected", *crossings[0])
        if crossings
        else (threshold, "not_expected", None, None)
    )


def burn_off_warning_backtest(plant):
    for s in (series for series in plant.history if is_usable(series.save)):
        keys = dict(zip(("pass", "coil"), s.key))
        rows = [
            {**keys, "time": t, "values": v} for t, v in zip(s.times, s.values.tolist())
        ]
        for origin in {time.date(): pos for pos, time in enumerate(s.times)}.values():
            truncated = ScaledSeries(rows[: origin + 1], s.save)
            if not truncated.fits():
                continue
            outlook = _outlook_at_origin(truncated)
            burn_offs = [
                p for p in range(origin, s.n - 1) if s.values[p + 1, 2] < s.values[p, 2]
            ]
            actual = (
                (burn_offs[0] - origin, s.times[burn_offs[0]])
                if burn_offs
                else (None, None)
            )
            warned = outlook[1] in ("reached", "expected")
            in_horizon = burn_offs and actual[0] <= 50
            outcomes = {
                "open": not burn_offs and s.n - 1 - origin <= 50,
                "hit": warned and in_horizon,
                "false_alarm": warned,
                "miss": in_horizon,
                "quiet": True,
            }
            yield *s.key, s.times[origin], *outlook, *actual, next(
                filter(outcomes.get, outcomes)
            )


def forecast_vs_actuals(plant):
    actuals = deduplicate_messages(usable(plant["reading_feed"], [TARGET], finite))
    for s in plant.served:
        steps = [((*s.key, time), prediction) for _, time, prediction in s.forecast()]
        errors = [
            abs(value - actuals[key][TARGET]) for key, value in steps if key in actuals
        ]
        yield *s.key, len(errors), np.mean(errors) if errors else None, max(
            errors, default=None
        )


def refresh_forecasts(plant):
    updates = deduplicate_messages(usable(plant["reading_feed"]))
    unchanged = [
        row
        for row in usable(plant["coil_readings"])
        if series_and_time(row) not in updates
    ]
    merged = plant.series_of([*unchanged, *updates.values()])
    updated_keys = {key[:2] for key in updates}
    steps = _forecast_rows(
        series for series in merged if series.fits() and is_usable(series.save)
    )
    return [(*step, step[:2] in updated_keys) for step in steps]


def validate_requests(plant):
    for r in plant.requests:
        checks = {
            "bad_window": r["in_window"] >= 1,
            "bad_steps": r["future_steps"] >= 1,
            "unknown_column": r["known"],
            "no_series": key_of(r) in plant.raw_series,
        }
        status = next((name for name, passed in checks.items() if not passed), "ok")
        mode = "predict" if r["train_flag"] == 0 else "train"
        yield r["request_id"], mode, r["in_window"], r["future_steps"], r[
            "channels"
        ], status


def request_series_extract(plant):
    for request in plant.requests:
        for row in plant.requested_rows(request):
            yield request["request_id"], row["time"], row["values"]


def forecast_on_request(plant):
    for request in plant.requests:
        window = request["in_window"]
        steps = request["future_steps"]
        if request["train_flag"] == 0 and min(window, steps) >= 1:
            for s in plant.series_of(plant.requested_rows(request)):
                if s.fits(window) and is_usable(s.save, request["channels"]):
                    for step in s.forecast(window, steps):
                        yield request["request_id"], *step


def _get_latest_metrics(plant, name, key_fn):
    points = [p for p in plant["tracked_metrics"] if p["metric_name"] == name]
    valid = [point for point in points if finite([point["metric_value"]])]
    ordered = sorted(
        valid, key=lambda point: (point["logged_at"], point["metric_value"])
    )
    return points, {key_fn(point): point["metric_value"] for point in ordered}


def _finished_runs_with_loss(plant, runs):
    _, losses = _get_latest_metrics(plant, "eval_loss", lambda point: point["run_id"])
    finished = [run for run in runs if run["ended_at"] and run["run_id"] in losses]
    return [{**run, "loss": losses[run["run_id"]]} for run in finished]


def best_run_per_series(plant):
    for key, runs in group_by(
        _finished_runs_with_loss(plant, plant["tracked_runs"]), key_of
    ).items():
        best = min(runs, key=lambda run: (run["loss"], -run["run_id"]))
        latest = max(runs, key=lambda run: (run["started_at"], run["run_id"]))
        summary = (
            best["run_id"],
            best["loss"],
            best["in_window"],
            latest["run_id"],
            latest["loss"],
        )
        if None not in key:
            yield *key, len(runs), *summary


def settings_comparison(plant):
    param_names = (
        "in_window learning_rate epochs batch_size hidden_size n_layers".split()
    )
    train_runs = [run for run in plant["tracked_runs"] if run["run_mode"] == "train"]
    for params, runs in group_by(
        train_runs, lambda run: tuple(map(run.get, param_names))
    ).items():
        losses = [run["loss"] for run in _finished_runs_with_loss(plant, runs)]
        stats = (
            (statistics.fmean(losses), statistics.median(losses))
            if losses
            else (None, None)
        )
        yield *params, len(runs), sum(not run["ended_at"] for run in runs), len(
            losses
        ), *stats


def convergence_report(plant):
    keys = {run["run_id"]: key_of(run) for run in plant["tracked_runs"]}
    logged, latest = _get_latest_metrics(
        plant, "loss", lambda point: (point["run_id"], point["step"])
    )
    for run_id, points in group_by(logged, lambda point: point["run_id"]).items():
        steps = sorted({p["step"] for p in points if (run_id, p["step"]) in latest})
        curve = [(latest[run_id, step], step) for step in steps]
        summary = (curve[0][0], curve[-1][0], *min(curve)) if curve else [None] * 4
        diverged = not finite([point["metric_value"] for point in points])
        yield run_id, *keys.get(run_id, (None, None)), diverged, len(curve), *summary


def stream_ingest_feed(plant):
    for message_id, m in {m["message_id"]: m for m in plant["reading_feed"]}.items():
        time = parse_time(m["ts"])
        values = [m[channel] for channel in CHANNELS]
        checks = {
            "no_key": None not in key_of(m),
            "bad_time": time,
            "incomplete": present(values),
            "non_finite": finite(values),
        }
        status = next((name for name, passed in checks.items() if not passed), "ok")
        delay = time and int(
            (m["sent_at"].replace(microsecond=0) - time).total_seconds()
        )
        output_values = values if status == "ok" else [None] * 5
        yield message_id, status, *key_of(m), time, delay, *output_values


def stream_csv_folder(plant):
    for key, rows in group_by(plant.exported(), key_of).items():
        times = [row["time"] for row in rows]
        yield *key, len(rows), len({row["file_id"] for row in rows}), min(times), max(
            times
        )


def stream_latest_readings(plant):
    for key, messages in group_by(plant.messages, series_and_time).items():
        yield *key, get_latest_message(messages)["message_id"], len(
            messages
        ), *get_latest_message(messages)["values"]


def stream_running_scaler(plant):
    for s in plant.series_of(plant.messages):
        for i, channel in enumerate(CHANNELS):
            yield *s.key, channel, s.n, s.lo[i], s.hi[i], s.span[i]


def stream_hourly_means(plant):
    return [(*key, *means) for key, means in _aggregate_by_hour(plant.messages).items()]


def stream_reporting_spells(plant):
    for s in plant.series_of(plant.messages):
        session_starts = [
            pos
            for pos in range(1, s.n)
            if s.times[pos] - s.times[pos - 1] > schedules.DAY
        ]
        for a, b in zip([0, *session_starts], [*session_starts, s.n]):
            yield *s.key, s.times[a], s.times[b - 1], b - a


def stream_range_alerts(plant):
    scalers = {series.key: series for series in plant.on_stored_scalers(plant.messages)}
    for m in plant.messages:
        if s := scalers.get(key_of(m)):
            for channel, value, z in zip(
                CHANNELS, m["values"], (m["values"] - s.lo) / s.span
            ):
                if not 0 <= z <= 1:
                    yield m["message_id"], channel, *s.key, m["time"], s.save[
                        "model_id"
                    ], value, z


def stream_one_step_scores(plant):
    for s in plant.on_stored_scalers(deduplicate_messages(plant.messages).values()):
        if s.n > 10:
            for pos, prediction in enumerate(
                s.unscaled_target(s.predicted(10, s.n)), 10
            ):
                yield *s.key, s.times[pos], s.target[pos], prediction


def stream_live_forecast(plant):
    for s in plant.on_stored_scalers(deduplicate_messages(plant.messages).values()):
        if s.n >= 10:
            for step, prediction in enumerate(s.unscaled_target(s.path()), 1):
                yield *s.key, step, s.times[-1], prediction


def exported_readings(plant):
    for file_id, (_, columns, lines) in plant.files.items():
        for line_no, line in lines:
            if fields := extract_fields(columns, line, ALL_SENSORS_SPEC.channels):
                values = [
                    float(f) if f and NUMBER_PATTERN.fullmatch(f) else None
                    for f in fields[3:]
                ]
                yield file_id, line_no, *fields[1:3], parse_time(fields[0]), *values


def selected_columns(plant):
    return [
        (*key_of(row), row["ts"], *map(row.get, CHANNELS))
        for row in plant["coil_readings"]
    ]


def parsed_times(plant):
    return [
        (*key_of(row), row["ts"], parse_time(row["ts"]))
        for row in plant["coil_readings"]
    ]


def complete_readings(plant):
    return clean_readings(plant)


def series_keys(plant):
    return [series.key for series in plant.history]


def fleet_shape(plant):
    trainable = plant.trainable
    n_rows = sum(series.n for series in plant.history)
    counts = sum(s.split - 10 for s in trainable), sum(s.n - s.split for s in trainable)
    return [(len(plant.history), len(trainable), n_rows, 5, *counts)]


def requested_series(plant):
    requested_keys = set(map(key_of, plant.requests))
    return [row for row in clean_readings(plant) if row[:2] in requested_keys]


def channel_vectors(plant):
    return [(*row[:3], row[3:]) for row in clean_readings(plant)]


def ordered_readings(plant):
    return [row[:4] + row[6:] for row in chrono_split(plant)]


def ordered_messages(plant):
    for key, messages in group_by(usable(plant["reading_feed"]), key_of).items():
        ordered = sorted((m["time"], m["sent_at"], *m["values"]) for m in messages)
        yield from ((*key, pos, *message) for pos, message in enumerate(ordered))


def restored_readings(plant):
    keys = {series.key for series in plant.trainable}
    return [row for row in ordered_readings(plant) if row[:2] in keys]


def samples(plant):
    return build_training_windows(plant, 10)


def _checkpoint_to_row(save):
    columns = (
        "model_id model_version saved_at channels hidden_size n_layers lo span weights"
    )
    return *key_of(save), *map(save.get, columns.split())


def copied_saves(plant):
    return map(_checkpoint_to_row, plant["saved_models"])


def current_saves(plant):
    return map(_checkpoint_to_row, plant.current.values())


def logged_settings(plant):
    for s in plant.served:
        architecture = s.save["hidden_size"], s.save["n_layers"]
        yield "predict", *s.key, 10, 0.001, 200, 128, *architecture, "mse", "mse", "adam"


def holdout_vectors(plant):
    for s in plant.served:
        for pos, row in enumerate(s.predicted(s.split, s.n) * s.span + s.lo, s.split):
            yield *s.key, pos, s.times[pos], *row


def holdout_pairs(plant):
    values = {series.key: series.values for series in plant.served}
    for row in holdout_vectors(plant):
        yield from (
            (*row[:4], *pair)
            for pair in zip(CHANNELS, values[row[:2]][row[2]], row[4:])
        )


def forecast_file(plant):
    return [row[:2] + row[3:] for row in forecast_from_saved(plant)]
