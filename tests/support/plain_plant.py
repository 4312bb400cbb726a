"""Plant tables as Python lists, with per-series reference implementations of the core steps."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import datetime
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from coilcast.furnace import SENSORS, DEFAULT_SPEC, TARGET
from tests.support.schedules import extrapolate_times
from tests.support.textbook import ReferenceLstm, count_weights

CHANNELS = list(DEFAULT_SPEC.channels)
NUMBER_PATTERN = re.compile(r"[+-]?(inf|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)", re.ASCII)


def key_of(row):
    return row["pass"], row["coil"]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def finite(values):
    return values is not None and all(
        v is not None and math.isfinite(v) for v in values
    )


def present(values):
    return all(value is not None and not math.isnan(value) for value in values)


def parse_time(text):
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text or "", re.ASCII
    )
    try:
        return (
            datetime(*map(int, match.groups()))
            if 1678 <= int(match[1]) <= 2261
            else None
        )
    except (TypeError, ValueError):
        return None


def usable(rows, channels=CHANNELS, test=present):
    """Return the valid rows, adding the parsed ``time`` and the channel ``values`` to each."""
    parsed = (
        {**r, "time": parse_time(r["ts"]), "values": [r[c] for c in channels]}
        for r in rows
    )
    return [
        r for r in parsed if None not in key_of(r) and r["time"] and test(r["values"])
    ]


def series_and_time(row):
    return *key_of(row), row["time"]


def get_latest_message(messages):
    return max(
        messages, key=lambda message: (message["sent_at"], message["message_id"])
    )


def deduplicate_messages(messages):
    return {
        key: get_latest_message(group)
        for key, group in group_by(messages, series_and_time).items()
    }


def split_csv(line):
    """Split a CSV line into fields with a state machine; return None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def get_export_columns(channels):
    return [
        "Timestamp",
        "pass",
        "coil",
        *(name.replace("c2h6", "C2H6") for name in channels),
    ]


def extract_fields(header, line, channels):
    """Return the time, key and channel fields (None where missing), or None for a malformed line."""
    fields = split_csv(line)
    if fields is None or len(fields) > len(header):
        return None
    fields_by_name = dict(reversed(list(zip(header, fields))))
    raw_values = [fields_by_name.get(name, "") for name in get_export_columns(channels)]
    return [None if value in STR_NA_VALUES else value for value in raw_values]


def parse_line(header, line, channels):
    """Return the line's parse status and its reading, which is None unless the status is ok."""
    fields = extract_fields(header, line, channels)
    if not set(get_export_columns(channels)) <= set(header):
        return "missing_column", None
    if fields is None:
        return "malformed", None
    if not all(
        field is None or NUMBER_PATTERN.fullmatch(field) for field in fields[3:]
    ):
        return "bad_number", None
    if None in fields:
        return "incomplete", None
    if not parse_time(fields[0]):
        return "bad_time", None
    return "ok", dict(
        zip(["ts", "pass", "coil", *channels], [*fields[:3], *map(float, fields[3:])])
    )


def is_sound(save):
    sizes = len(save["channels"]), save["hidden_size"], save["n_layers"]
    weights = save["weights"]
    return min(sizes) >= 1 and finite(weights) and len(weights) == count_weights(*sizes)


def is_usable(save, channels=CHANNELS):
    return save is not None and save["channels"] == channels and is_sound(save)


def has_valid_scaler(save):
    arrays = save["lo"], save["span"]
    return (
        all(finite(a) and len(a) == len(save["channels"]) for a in arrays)
        and min(arrays[1]) > 0
    )


class ScaledSeries:
    """A time-ordered series with its min-max scaler and scaled values ``z``."""

    def __init__(self, rows, save=None):
        rows = sorted(rows, key=lambda row: (row["time"], row["values"]))
        self.key, self.save = key_of(rows[0]), save
        self.times = [row["time"] for row in rows]
        self.values = np.array([row["values"] for row in rows])
        self.target = self.values[:, -1]
        self.n, self.split = len(rows), len(rows) * 4 // 5
        self.is_finite = bool(np.isfinite(self.values).all())
        if self.is_finite:
            self.hi, span = self.values.max(axis=0), np.ptp(self.values, axis=0)
            self.rescale(self.values.min(axis=0), np.where(span == 0, 1.0, span))

    def rescale(self, lo, span):
        self.lo, self.span = np.array(lo), np.array(span)
        self.z = (self.values - self.lo) / self.span
        return self

    def fits(self, window=10):
        return self.is_finite and self.split > window

    def windows(self, start, stop, window=10):
        return np.array([self.z[pos - window : pos] for pos in range(start, stop)])

    def predicted(self, start, stop, window=10, save=None):
        return ReferenceLstm.of(save or self.save).predict(
            self.windows(start, stop, window)
        )

    def errors(self, start, stop, window=10, save=None):
        return self.predicted(start, stop, window, save) - self.z[start:stop]

    @cached_property
    def holdout_errors(self):
        return self.errors(self.split, self.n)

    def unscaled_target(self, scaled_rows):
        return scaled_rows[:, -1] * self.span[-1] + self.lo[-1]

    def path(self, window=10, steps=50):
        return ReferenceLstm.of(self.save).feed_back(self.z[-window:], steps)

    def forecast(self, window=10, steps=50):
        """Return a ``(step, time, prediction)`` tuple for each forecast step."""
        times = extrapolate_times(self.times[-10 * window :], steps)
        return list(
            zip(
                range(1, steps + 1),
                times,
                self.unscaled_target(self.path(window, steps)),
            )
        )


class PlainPlant:
    def __init__(self, folder):
        self.folder, self.tables = folder, {}

    def __getitem__(self, name):
        if name not in self.tables:
            self.tables[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self.tables[name]

    @cached_property
    def current(self):
        models = sorted(
            self["saved_models"], key=lambda m: (m["model_version"], m["model_id"])
        )
        return {key_of(model): model for model in models}

    def series_of(self, rows):
        return [
            ScaledSeries(group, self.current.get(key))
            for key, group in group_by(rows, key_of).items()
        ]

    @cached_property
    def history(self):
        return self.series_of(usable(self["coil_readings"]))

    @cached_property
    def trainable(self):
        return [series for series in self.history if series.fits()]

    @cached_property
    def served(self):
        return [series for series in self.trainable if is_usable(series.save)]

    def on_stored_scalers(self, rows):
        all_series = self.series_of(rows)
        valid_series = [
            s
            for s in all_series
            if s.is_finite and is_usable(s.save) and has_valid_scaler(s.save)
        ]
        return [
            series.rescale(series.save["lo"], series.save["span"])
            for series in valid_series
        ]

    @cached_property
    def messages(self):
        """Valid feed messages with finite values, deduplicated by message ID."""
        return usable(
            {m["message_id"]: m for m in self["reading_feed"]}.values(), test=finite
        )

    @cached_property
    def files(self):
        """Map each file ID to its header line, column names and non-empty data lines."""
        files = {}
        for file_id, lines in group_by(
            self["export_lines"], lambda line: line["file_id"]
        ).items():
            sorted_lines = sorted(
                (x["line_no"], x["line_text"]) for x in lines if x["line_text"]
            )
            header = sorted_lines[0][1] if sorted_lines else None
            files[file_id] = (
                header,
                (header and split_csv(header)) or [],
                sorted_lines[1:],
            )
        return files

    def exported(self, channels=CHANNELS):
        parsed = (
            (file_id, parse_line(columns, text, channels)[1])
            for file_id, (_, columns, lines) in self.files.items()
            for _, text in lines
        )
        return usable(
            [{**row, "file_id": file_id} for file_id, row in parsed if row], channels
        )

    @cached_property
    def requests(self):
        resolved = []
        defaults = {
            "in_window": 10,
            "future_steps": 50,
            "target_name": TARGET,
            "in_features": "",
        }
        for request in self["forecast_requests"]:
            request = {
                **request,
                **{k: v for k, v in defaults.items() if request[k] is None},
            }
            channels = [*request["in_features"].split(), request["target_name"]]
            has_known_channels = set(channels) <= set(SENSORS)
            resolved.append(
                {**request, "channels": channels, "known": has_known_channels}
            )
        return resolved

    @cached_property
    def raw_series(self):
        return group_by(
            (r for r in self["coil_readings"] if None not in key_of(r)), key_of
        )

    def requested_rows(self, request):
        rows = self.raw_series.get(key_of(request), []) if request["known"] else []
        return usable(rows, request["channels"])
