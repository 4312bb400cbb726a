"""Numeric validity checks and min-max scaling."""

from __future__ import annotations

from collections.abc import Iterable


def is_finite(value: str) -> str:
    """Return false for NaN and both infinities (Spark orders NaN above infinity), null for null."""
    return f"abs({value}) < double('inf')"


def all_finite(values: Iterable[str]) -> str:
    return (
        "(" + " AND ".join(f"{v} IS NOT NULL AND {is_finite(v)}" for v in values) + ")"
    )


def all_present(values: Iterable[str]) -> str:
    """Check that no value is null or NaN. Infinities count as present."""
    return (
        "(" + " AND ".join(f"{v} IS NOT NULL AND NOT isnan({v})" for v in values) + ")"
    )


def is_finite_array(array: str) -> str:
    """Check that the array is non-empty and all its elements are finite.

    A null element makes ``array_contains`` return null, which is coalesced to false.
    """
    no_missing = f"NOT array_contains({array}, float('nan'))"
    bounded = (
        f"{is_finite(f'array_min({array})')} AND {is_finite(f'array_max({array})')}"
    )
    return f"coalesce({no_missing} AND {bounded}, false)"


def scaling_range(lo: str, hi: str) -> str:
    """Return a channel's range, or 1 for a constant channel so that it scales to 0."""
    return f"if({hi} = {lo}, 1D, {hi} - {lo})"


def scaled(value: str, channel: int | str) -> str:
    """Min-max scale a value using the row's ``lo`` and ``span`` array columns."""
    return f"(({value} - lo[{channel}]) / span[{channel}])"


def unscaled(value: str, channel: int | str) -> str:
    """Apply the inverse transform of ``scaled``."""
    return f"({value} * span[{channel}] + lo[{channel}])"


def split_index(n_rows: str, holdout_ratio: float) -> str:
    """Return the number of leading rows in a series' training split, computed in doubles."""
    return f"floor({n_rows} * {1 - holdout_ratio!r}D)"
