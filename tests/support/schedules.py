"""Reference schedule inference and generation, iterating one day or hour at a time."""

from __future__ import annotations

import calendar
from datetime import timedelta

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
MONTHLY_KINDS = (
    "month_start",
    "month_end",
    "business_month_start",
    "business_month_end",
)


def _get_month_anchor(kind, time, month_offset):
    year, month = divmod(time.year * 12 + time.month - 1 + month_offset, 12)
    days_in_month = calendar.monthrange(year, month + 1)[1]
    days = [time.replace(year, month + 1, day) for day in range(1, days_in_month + 1)]
    if kind == "week_of_month":
        return [d for d in days if d.weekday() == time.weekday()][
            min((time.day - 1) // 7, 3)
        ]
    if kind.startswith("business"):
        days = [day for day in days if day.weekday() < 5]
    return days[0] if kind.endswith("start") else days[-1]


def is_on_schedule(kind, time):
    if "month" in kind:
        return _get_month_anchor(kind, time, 0) == time
    if kind == "business_hour":
        return (
            time.weekday() < 5
            and 9 <= time.hour <= 16
            and time.minute == time.second == 0
        )
    return kind != "business_day" or time.weekday() < 5


def get_next_time(kind, interval, time):
    if "month" in kind:
        return _get_month_anchor(kind, time, interval)
    if kind == "fixed":
        return time + interval * MICROSECOND
    step = HOUR if kind == "business_hour" else DAY
    time += step
    while not is_on_schedule(kind, time):
        time += step
    return time


def generate_times(kind, interval, start, count):
    """Return the next ``count`` scheduled timestamps after ``start``."""
    times = [start]
    for _ in range(count):
        times.append(get_next_time(kind, interval, times[-1]))
    return times[1:]


def infer(times):
    if len(times) < 3:
        return "too_short", None
    first, second = times[:2]
    months = (second.year - first.year) * 12 + second.month - first.month
    candidates = [(kind, months) for kind in MONTHLY_KINDS] + [
        ("fixed", (second - first) // MICROSECOND)
    ]
    for kind, interval in [
        *candidates,
        ("business_day", 1),
        ("business_hour", 1),
        ("week_of_month", 1),
    ]:
        if interval > 0 and is_on_schedule(kind, first):
            if all(
                get_next_time(kind, interval, previous) == time
                for previous, time in zip(times, times[1:])
            ):
                return kind, interval
    return "fallback_daily", 1


def extrapolate_times(times, count):
    return generate_times(*infer(times), times[-1], count)
