"""Column definitions for cracking-furnace data: series keys, sensors and default channels."""

from __future__ import annotations

from collections.abc import Sequence

from coilcast.settings import SeriesSpec

# A furnace pass has several coils; each (pass, coil) pair identifies one series.
KEYS = ("pass", "coil")
KEY_SCHEMA = "pass STRING, coil STRING"

# The recommended features and the default target.
FEATURES = (
    "venturi_outlet_pressure",
    "coil_venturi_ratio",
    "cracking_days",
    "feed_c2h6",
)
TARGET = "pressure_drop_adjusted"

# All measurement columns that a reading can contain.
SENSORS = (
    *FEATURES,
    TARGET,
    "pressure_drop",
    "feed_rate",
    "steam_ratio",
    "coil_outlet_temp",
    "tube_metal_temp",
)

# Maps table column names to CSV export headers where the two differ.
EXPORT_COLUMN_NAMES = {"ts": "Timestamp", "feed_c2h6": "feed_C2H6"}


def build_coil_spec(
    features: Sequence[str] | str = FEATURES,
    target: str = TARGET,
    tiebreak: str | None = None,
) -> SeriesSpec:
    """Build a ``SeriesSpec`` for coil series from table column names or CSV export headers."""
    header_to_column = {header: name for name, header in EXPORT_COLUMN_NAMES.items()}
    names = [
        *(features.split() if isinstance(features, str) else features),
        target,
        tiebreak,
    ]
    *features, target, tiebreak = (header_to_column.get(name, name) for name in names)
    return SeriesSpec(KEYS, "ts", features, target, tiebreak)


DEFAULT_SPEC = build_coil_spec()
CHANNEL_SCHEMA = ", ".join(f"{channel} DOUBLE" for channel in DEFAULT_SPEC.channels)

# Covers every sensor that a request can select, with the default target.
ALL_SENSORS_SPEC = build_coil_spec([sensor for sensor in SENSORS if sensor != TARGET])
