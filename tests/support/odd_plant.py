"""A small plant dataset covering edge cases and invalid rows. All of it, including the corrupted
CSV text and the invalid model weights, is synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coilcast.furnace import FEATURES, SENSORS, DEFAULT_SPEC, TARGET
from tests.support.schedules import DAY, HOUR, generate_times
from tests.support.textbook import count_weights

NAN, INF = math.nan, math.inf
CHANNELS = list(DEFAULT_SPEC.channels)
HOT_KEY = ("P1", "pilot")

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_KEY_FIELDS = {"pass": _TEXT, "coil": _TEXT}
_READING_FIELDS = {
    "ts": _TEXT,
    **_KEY_FIELDS,
    **dict.fromkeys(SENSORS, _REAL),
    "operator_note": _TEXT,
}
SCHEMAS = {
    "coil_readings": _READING_FIELDS,
    "reading_feed": {"message_id": _LONG, "sent_at": _TIME, **_READING_FIELDS},
    "export_lines": {"file_id": _LONG, "line_no": _LONG, "line_text": _TEXT},
    "saved_models": {
        "model_id": _LONG,
        **_KEY_FIELDS,
        "model_version": _LONG,
        "saved_at": _TIME,
        "channels": pa.list_(_TEXT),
        **dict.fromkeys(["hidden_size", "n_layers"], _INT),
        **dict.fromkeys(["lo", "span"], pa.list_(_REAL)),
        "weights": pa.list_(pa.float32()),
    },
    "forecast_requests": {
        "request_id": _LONG,
        **_KEY_FIELDS,
        **dict.fromkeys(["in_features", "target_name"], _TEXT),
        **dict.fromkeys(["in_window", "future_steps", "train_flag"], _INT),
    },
    "tracked_runs": {
        "run_id": _LONG,
        **dict.fromkeys(["started_at", "ended_at"], _TIME),
        "run_mode": _TEXT,
        **_KEY_FIELDS,
        "in_window": _INT,
        "learning_rate": _REAL,
        **dict.fromkeys(["epochs", "batch_size", "hidden_size", "n_layers"], _INT),
        **dict.fromkeys(["loss_function", "metric_function", "optimizer"], _TEXT),
    },
    "tracked_metrics": {
        "run_id": _LONG,
        "metric_name": _TEXT,
        "step": _INT,
        "metric_value": _REAL,
        "logged_at": _TIME,
    },
    "lineitem": {
        **dict.fromkeys(["l_returnflag", "l_linestatus"], _TEXT),
        "l_shipdate": _TIME,
        **dict.fromkeys(["l_quantity", "l_extendedprice"], _REAL),
    },
    "events": {"event_type": _TEXT, "ts": _TIME, "value": _REAL},
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "clock fault",
    "2024-02-30 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
    "2024-01-01T00:00:00",
    "2024-01-01 00:00",
    "2024-01-01 00:00:00.5",
    "2024-01-01 00:00:00\n",
    " 2024-01-01 00:00:00",
    "2024-001-01 00:00:00",
    "2024-01-0\u0661 00:00:00",
    "1677-12-31 23:59:59",
    "2262-01-01 00:00:00",
]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), path)


def hourly_timestamps(count, start=datetime(2024, 3, 9, 12)):
    """Return hourly timestamps. The default range crosses the start of US daylight saving time."""
    return [start + index * HOUR for index in range(count)]


def series(key, times, **fixed):
    """Generate noisy sinusoidal readings; sensors in ``fixed`` get the given constant values."""
    rng = random.Random(repr((key, times[0])))
    rows = []
    for index, time in enumerate(times):
        row = {"ts": str(time), "pass": key[0], "coil": key[1]}
        if index % 5 == 0:
            row["ts"] = "{}-{}-{} {}:{}:{}".format(*time.timetuple())
        for phase, sensor in enumerate(SENSORS):
            row[sensor] = round(
                20 + 5 * math.sin(index / 2 + phase) + rng.gauss(0, 0.1), 3
            )
        rows.append(
            {**row, "cracking_days": float(index % 9), "tube_metal_temp": None, **fixed}
        )
    return rows


def _make_history():
    rows = series(HOT_KEY, hourly_timestamps(560))
    rows += [rows[300]] * 70 + series(HOT_KEY, [hourly_timestamps(560)[470]] * 60)
    rows[540] = {**rows[540], TARGET: 400.0}
    for kind, interval, start in [
        ("month_start", 3, datetime(2020, 1, 1, 6, 30)),
        ("month_end", 1, datetime(2022, 10, 31)),
        ("business_month_start", 1, datetime(2023, 1, 2, 8)),
        ("business_month_end", 2, datetime(2022, 1, 31, 23, 59, 59)),
        ("business_day", 1, datetime(2024, 12, 2, 7)),
        ("business_hour", 1, datetime(2024, 12, 19, 14)),
        ("week_of_month", 1, datetime(2023, 1, 28, 12)),
    ]:
        rows += series(("calendar", kind), generate_times(kind, interval, start, 16))
    rows += series(
        ("calendar", "mid_month"), [datetime(2024, m, 15) for m in range(1, 13)]
    )
    rows += series(
        ("calendar", "extremes"), [datetime(1678, 1, 1), datetime(2261, 12, 31, 23)]
    )
    rows += series(("calendar", "stuck"), hourly_timestamps(1) * 15)
    for count in (1, 2, 3, 11, 13, 14, 26, 27, 31, 32):
        rows += series(("sizes", f"{count:02d}"), hourly_timestamps(count))
    for key in [
        ("a_b", "c"),
        ("a", "b_c"),
        ("P2, north", 'C "spare"'),
        ("", ""),
        ("P1", " x "),
    ]:
        rows += series(key, hourly_timestamps(34))
    rows += series(("P1", "\u00e9"), hourly_timestamps(20)) + series(
        ("P1", "e\u0301"), hourly_timestamps(21)
    )
    rows += series(("p1", "Pilot"), hourly_timestamps(1)) + series(
        (" P1", "pilot "), hourly_timestamps(2)
    )
    gaps = {3, 6, 7, 10, 11, 12, 20, 21, 22, 23}
    rows += series(
        ("P3", "gaps"),
        [t for i, t in enumerate(hourly_timestamps(50)) if i not in gaps],
    )
    rows += series(
        ("P3", "fast"),
        [hourly_timestamps(1)[0] + i * timedelta(minutes=25) for i in range(33)],
    )
    # One of these gaps spans 15 March 08:00, a period boundary of the hourly grid.
    rows += series(("P3", "sparse"), hourly_timestamps(360)[2::4])
    rows += series(
        ("P3", "flat"), hourly_timestamps(33), **{TARGET: 0.1, FEATURES[1]: 0.7}
    )
    rows += series(("P3", "infinite"), hourly_timestamps(33))
    rows[-4][FEATURES[0]], rows[-9][TARGET] = INF, -INF
    for coil in (
        "absent",
        "cut",
        "nan",
        "hole",
        "null",
        "huge",
        "swapped",
        "single",
        "twice",
    ):
        rows += series(("models", coil), hourly_timestamps(15))
    for coil in ("none", "zero", "short", "narrow"):
        rows += series(("scalers", coil), hourly_timestamps(18))
    rows += [{**rows[0], "ts": text} for text in INVALID_TIMESTAMPS]
    for column, value in [
        ("pass", None),
        ("coil", None),
        (TARGET, None),
        (FEATURES[2], NAN),
    ]:
        rows.append({**rows[1], column: value})
    return rows + series(("P4", "all dirty"), hourly_timestamps(2), **{TARGET: NAN})


def save(key, version=1, channels=CHANNELS, hidden=3, layers=2, **overrides):
    rng = random.Random(repr((key, version, hidden)))
    n_weights = count_weights(len(channels), hidden, layers)
    return {
        "pass": key[0],
        "coil": key[1],
        "model_version": version,
        "saved_at": datetime(2024, 6, 1) - version * DAY,
        "channels": channels,
        "hidden_size": hidden,
        "n_layers": layers,
        "lo": [0.0] * len(channels),
        "span": [25.5] * len(channels),
        "weights": [rng.uniform(-1, 1) for _ in range(n_weights)],
        **overrides,
    }


def _make_saved_models(history):
    keys = sorted(
        {(row["pass"], row["coil"]) for row in history if None not in _series_key(row)}
    )
    models = [save(key) for key in keys if key != ("models", "absent")]
    weights = models[0]["weights"]
    models += [
        save(HOT_KEY, 2, hidden=4, layers=1),
        save(HOT_KEY, 2, hidden=2, layers=3),
    ]
    models += [save(("a", "b_c"), version, weights=weights) for version in (2, 3, 3)]
    models += [save(("sizes", "14"), version) for version in range(2, 50)]
    models += [
        save(("models", "cut"), 2, weights=weights[:-1]),
        save(("models", "nan"), 2, weights=[NAN, *weights[1:-1], -INF]),
        save(("models", "hole"), 2, weights=[None, *weights[1:]]),
        save(("models", "null"), 2, weights=None),
        save(("models", "huge"), 2, hidden_size=2**31 - 1, n_layers=2**31 - 1),
        save(("models", "swapped"), 2, channels=CHANNELS[::-1]),
        save(("models", "single"), 2, channels=[TARGET]),
        save(("models", "twice"), 2, channels=["feed_rate", "feed_rate"]),
        save(("scalers", "none"), 2, lo=None),
        save(("scalers", "zero"), 2, span=[1.0, 1.0, 0.0, 1.0, 1.0]),
        save(("scalers", "short"), 2, lo=[0.0]),
        save(("scalers", "narrow"), 2, lo=[18.0] * 5, span=[3.0] * 5),
        save(("live", "only"), 0),
        save(("retired", "empty"), channels=[], weights=[]),
        save(("models", "retired"), hidden=2, layers=1),
        *[save(("models", coil), weights=weights) for coil in ("spare", "same spare")],
    ]
    model_ids = random.Random(1).sample(range(-50, 950), len(models))
    return [{**row, "model_id": model_id} for row, model_id in zip(models, model_ids)]


def _series_key(row):
    return row["pass"], row["coil"]


def _build_feed_messages():
    start = datetime(2025, 3, 8, 20)
    rows = series(HOT_KEY, hourly_timestamps(620)[555:]) + series(
        HOT_KEY, hourly_timestamps(620)[565:575]
    )
    rows += series(("live", "only"), hourly_timestamps(16, start)) + series(
        ("live", "new"), hourly_timestamps(12, start)
    )
    rows += series(("scalers", "narrow"), hourly_timestamps(10, start))
    rows += series(("scalers", "none"), hourly_timestamps(12, start)) + series(
        ("sizes", "13"), hourly_timestamps(14)[-1:]
    )
    rows += series(("a", "b_c"), hourly_timestamps(35)[-1:], **{FEATURES[0]: INF})
    rows += series(("a_b", "c"), hourly_timestamps(37)[-3:], **{FEATURES[0]: None})
    rows += series(HOT_KEY, hourly_timestamps(620)[570:571], **{TARGET: NAN}) + series(
        HOT_KEY, hourly_timestamps(301)[-1:]
    )
    second = timedelta(seconds=1)
    offsets = [0 * DAY, DAY, 2 * DAY + second, 3 * DAY, 4 * DAY, 9 * DAY, 9 * DAY]
    rows += series(("P3", "gaps"), [start + offset for offset in offsets])
    rows += [{**rows[0], "ts": text} for text in INVALID_TIMESTAMPS] + [
        {**rows[0], "coil": None}
    ]
    rng = random.Random(2)
    sent_times = [
        start + rng.randrange(-9, 3) * 900 * HOUR + 0.75 * second for _ in rows
    ]
    rows = [
        {**row, "message_id": 7 * i - 99, "sent_at": sent_times[i]}
        for i, row in enumerate(rows)
    ]
    return rows + rng.sample(rows, 25) + [rows[8]] * 45


def _build_export_files():
    def to_csv_lines(header, rows, quote_all=False):
        def format_field(value):
            text = "" if value is None else str(value)
            needs_quotes = quote_all or "," in text or '"' in text
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        columns = [{"Timestamp": "ts"}.get(name, name.lower()) for name in header]
        table = [header] + [[row.get(name) for name in columns] for row in rows]
        return [",".join(map(format_field, values)) for values in table]

    header = [
        "Timestamp",
        "pass",
        "coil",
        *FEATURES[:3],
        "feed_C2H6",
        TARGET,
        "pressure_drop",
    ]
    pilot_rows = series(HOT_KEY, hourly_timestamps(70))
    quoted_rows = series(("P2, north", 'C "spare"'), hourly_timestamps(36))
    prefix = "2024-1-1 0:0:0,P9,C9,1,2,3"
    edge_cases = [
        f"{prefix},4,{text},6"
        for text in ("NA", '""', '"null"', "#N/A N/A", "-1.#IND", "")
    ]
    numeric_cases = (
        "inf",
        "-inf",
        "+.5e-3",
        "5.",
        "1e999",
        "Inf",
        " 1",
        "1f",
        "0x1p3",
        ".",
        "1e",
        "low",
    )
    edge_cases += [f"{prefix},4,{text},6" for text in numeric_cases]
    edge_cases += [
        prefix,
        f"{prefix},4,5",
        f"{prefix},4,5,6,7",
        f"{prefix},x,,6",
        " ",
        ",,,,,,,,",
    ]
    edge_cases += [
        f"{prefix},4,5,{suffix}"
        for suffix in ('"open', 'a"b', '"a"b', '"' + '"",' * 9000 + '"')
    ]
    edge_cases += [
        "soon,P9,C9,1,2,3,4,5,6",
        "2024-1-1 0:0:0,NA,C9,1,2,3,4,5,6",
        ",".join(header),
    ]
    return [
        to_csv_lines(header, pilot_rows[:50] + quoted_rows[:20]),
        [
            "",
            "",
            *to_csv_lines(
                ["", *header[::-1], "note"],
                pilot_rows[45:] + quoted_rows[20:],
                quote_all=True,
            ),
            "",
        ],
        to_csv_lines(
            header,
            series(("P1", " x "), hourly_timestamps(33))
            + series(("P1", "03"), hourly_timestamps(15)),
        )
        + edge_cases,
        to_csv_lines(
            [name.lower() if name == "feed_C2H6" else name for name in header],
            pilot_rows[:3],
        ),
        [",".join([*header, TARGET]), f"{prefix},4,5,6,ignored"],
        ['Timestamp,"pass', prefix],
        [",".join(header)],
        [""],
    ]


def _build_requests():
    default_features = " ".join(FEATURES)
    requests = [
        (HOT_KEY, window, default_features, None, 1 + i % 7, 0)
        for i, window in enumerate([5, 24] * 46)
    ]
    requests += [
        (HOT_KEY, None, "\u2003" + "\t\u00a0".join(FEATURES) + "\n", TARGET, None, 0),
        (HOT_KEY, 120, default_features, None, 3, 0),
        (HOT_KEY, 2**31 - 1, default_features, None, 3, 0),
        (HOT_KEY, 0, "nonsense", None, -1, 0),
        (HOT_KEY, 1, default_features, None, 0, 0),
        (HOT_KEY, 1, default_features, None, 4, 0),
        (HOT_KEY, 3, default_features, f"{TARGET} ", 4, 0),
        (HOT_KEY, 3, "feed_C2H6", None, 4, 1),
        (HOT_KEY, 3, "tube_metal_temp", None, 4, None),
        (("P1", None), 3, default_features, None, 4, 0),
        (("P1", "unknown"), 3, "", None, 4, 2),
        (("P4", "all dirty"), 3, default_features, None, 4, 0),
        (("P3", "infinite"), 3, default_features, None, 4, 0),
        (("calendar", "business_hour"), 2, default_features, None, 60, 0),
        (("sizes", "03"), 1, default_features, None, 2, 0),
        (("sizes", "13"), 10, default_features, None, 2, 0),
        (("sizes", "13"), 9, default_features, None, 2, 0),
        (("models", "single"), 4, None, None, 5, 0),
        (("models", "twice"), 4, "feed_rate", "feed_rate", 5, 0),
        (("models", "twice"), 4, default_features, None, 5, 0),
        (("models", "cut"), 4, default_features, None, 5, 0),
    ]
    option_columns = (
        "in_window",
        "in_features",
        "target_name",
        "future_steps",
        "train_flag",
    )
    return [
        {
            "request_id": index,
            "pass": key[0],
            "coil": key[1],
            **dict(zip(option_columns, values)),
        }
        for index, (key, *values) in enumerate(requests)
    ]


def _build_tracking_tables():
    rng, runs, metrics = random.Random(3), [], []
    for run_id in range(150):
        started_at = datetime(2024, 5, rng.randint(1, 4))
        run = {
            "run_id": run_id,
            "started_at": started_at,
            "ended_at": rng.choice([None, *[started_at + HOUR] * 9]),
            "run_mode": rng.choice(["predict", "Train", *["train"] * 15]),
            "pass": "P1",
            "coil": rng.choice([None, "a", "b", "c", "c"]),
            "in_window": rng.choice([None, 24, *[10] * 9]),
            "learning_rate": rng.choice([None, *[0.001] * 9]),
            "epochs": 200,
        }
        runs += [run] if run_id < 145 else []
        metric_steps = [("loss", step) for step in (1, 11, 11, 21)] + [
            ("eval_loss", 200)
        ] * 3
        for name, step in rng.sample([*metric_steps, ("Loss", 1)], rng.randint(1, 8)):
            value = rng.choice([None, NAN, INF, *[i / 8 for i in range(20)]])
            metric = {"metric_name": name, "step": step, "metric_value": value}
            metrics.append(
                {
                    "run_id": run_id,
                    **metric,
                    "logged_at": rng.choice(hourly_timestamps(2)),
                }
            )
    return runs, metrics


def _build_sales_and_events():
    rng = random.Random(4)
    invalid_values = [None, NAN, INF]
    sales = [
        {
            "l_returnflag": rng.choice(["A", "A", "R", "R", None]),
            "l_linestatus": "F",
            "l_shipdate": datetime(
                rng.choice([1995, 1997]), rng.randint(1, 12), 28, 23
            ),
            "l_quantity": rng.choice([*invalid_values, *map(float, range(1, 30))]),
            "l_extendedprice": rng.uniform(10, 900),
        }
        for _ in range(400)
    ]
    events = [
        {
            "event_type": rng.choice(["click"] * 40 + ["rare", None]),
            "ts": rng.choice(hourly_timestamps(90)[::2])
            + timedelta(seconds=rng.uniform(0, 3599)),
            "value": rng.choice([*invalid_values, *map(float, range(30))]),
        }
        for _ in range(300)
    ]
    return [*sales, {**sales[0], "l_shipdate": None}], [
        *events,
        {**events[0], "ts": None},
    ]


def build_empty_dataset(folder: Path) -> Path:
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, [])
    return folder


def build_dataset(folder: Path) -> Path:
    history = _make_history()
    files = _build_export_files()
    tables = {
        "coil_readings": history,
        "reading_feed": _build_feed_messages(),
        "saved_models": _make_saved_models(history),
        "forecast_requests": _build_requests(),
        "export_lines": [
            {"file_id": file_id, "line_no": 3 * index - 4, "line_text": text}
            for file_id, lines in enumerate(files)
            for index, text in enumerate(lines)
        ],
    }
    tables["tracked_runs"], tables["tracked_metrics"] = _build_tracking_tables()
    tables["lineitem"], tables["events"] = _build_sales_and_events()
    for name, rows in tables.items():
        write_rows(
            folder / f"{name}.parquet", name, random.Random(5).sample(rows, len(rows))
        )
    return folder
