"""Parsing and calendar arithmetic for TIMESTAMP_NTZ, independent of the session time zone."""

from __future__ import annotations

MICROSECOND = "INTERVAL '0.000001' SECOND"

# YYYY-M-D H:M:S with optional zero padding and no leading or trailing characters.
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

# The full years within the nanosecond timestamp range, so that results also load in pandas.
_FIRST_YEAR, _LAST_YEAR = 1678, 2261


def parse_time(text: str) -> str:
    """Parse ``text`` as a timestamp, or return null if it is malformed, invalid or out of range."""
    in_range = f"{text} >= '{_FIRST_YEAR}' AND {text} < '{_LAST_YEAR + 1}'"
    is_valid = f"{text} RLIKE r'{_TIME_PATTERN}' AND {in_range}"
    return f"if({is_valid}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def seconds_between(start: str, end: str) -> str:
    return f"(({end} - {start}) DIV INTERVAL '1' SECOND)"


def start_of_day(day: str) -> str:
    return f"CAST(CAST({day} AS DATE) AS TIMESTAMP_NTZ)"


def time_of_day(ts: str) -> str:
    return f"({ts} - {start_of_day(ts)})"


def hour_start(ts: str) -> str:
    return f"({start_of_day(ts)} + make_dt_interval(0, hour({ts})))"


def truncate_to_second(ts: str) -> str:
    return f"({start_of_day(ts)} + INTERVAL '1' SECOND * {seconds_between(start_of_day(ts), ts)})"


def advance_time(ts: str, kind: str, units: str) -> str:
    """Advance ``ts`` by ``units`` periods of the frequency given by ``kind``.

    Unrecognized kinds fall back to calendar days.
    """
    units, time_part = f"({units})", time_of_day(ts)
    day = f"CAST({ts} AS DATE)"
    first_day = f"add_months(trunc({day}, 'MM'), int({units}))"
    last_day = f"last_day({first_day})"
    day_offset = f"pmod(weekday({day}) - weekday({first_day}), 7) + int((day({day}) - 1) DIV 7) * 7"
    business_hour = f"(hour({ts}) - 9 + {units})"
    date = f"""CASE {kind}
        WHEN 'month_start' THEN {first_day}
        WHEN 'month_end' THEN {last_day}
        WHEN 'business_month_start' THEN {first_day} + if(weekday({first_day}) > 4, 7 - weekday({first_day}), 0)
        WHEN 'business_month_end' THEN {last_day} - greatest(weekday({last_day}) - 4, 0)
        WHEN 'business_day' THEN {_add_weekdays(day, units)}
        WHEN 'week_of_month' THEN {first_day} + ({day_offset})
        ELSE {day} + int({units}) END"""
    return f"""CASE {kind}
        WHEN 'fixed' THEN {ts} + {MICROSECOND} * {units}
        WHEN 'business_hour' THEN {start_of_day(_add_weekdays(day, f"floor({business_hour} / 8)"))}
            + make_dt_interval(0, 9 + int(pmod({business_hour}, 8)))
        ELSE {start_of_day(date)} + {time_part} END"""


def _add_weekdays(day: str, count: str) -> str:
    since_monday = f"(least(weekday({day}), 4) + {count})"
    calendar_days = f"floor({since_monday} / 5) * 7 + pmod({since_monday}, 5)"
    return f"({day} + int({calendar_days} - weekday({day})))"
