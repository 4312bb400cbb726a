"""Infer the cadence (sampling frequency) of each series and generate future timestamps from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coilcast.functions.text import comma_join
from coilcast.functions.times import MICROSECOND, advance_time, time_of_day
from coilcast.operators.grouping import aggregate
from coilcast.settings import CADENCE_KINDS, Cadence

# Approximate number of days until ``step``, erring on the high side.
_DAYS_AHEAD = """double(cadence_n) * step * CASE
    WHEN cadence_kind = 'fixed' THEN 1 / 86400e6
    WHEN contains(cadence_kind, 'month') THEN 31
    ELSE 1.4 END"""

# Timestamp of ``step``, given the columns ``last_ts``, ``cadence_kind`` and ``cadence_n``. Near the
# maximum timestamp (about 290,000 years ahead) it is null, so an overflow does not fail the job.
FORECAST_STEP_TIME = f"if({_DAYS_AHEAD} < 1e8, {advance_time('last_ts', 'cadence_kind', 'cadence_n * step')}, NULL)"


def _is_constant(expr: str) -> str:
    return f"min({expr}) = max({expr})"


_IS_MONTHLY = (
    f"min(_months) > 0 AND {_is_constant('_months')} AND {_is_constant('_clock')}"
)

# Conditions a series' recent timestamps must satisfy to match each cadence. Monday is weekday 0.
_SCHEDULE_CONDITIONS = {
    "month_start": f"{_IS_MONTHLY} AND every(_day = 1)",
    "month_end": f"{_IS_MONTHLY} AND every(_days_left = 0)",
    "business_month_start": (
        f"{_IS_MONTHLY} AND every(_weekday < 5 AND _day <= if(_weekday = 0, 3, 1))"
    ),
    "business_month_end": (
        f"{_IS_MONTHLY} AND every(_weekday < 5 AND _days_left <= if(_weekday = 4, 2, 0))"
    ),
    "fixed": f"min(_gap) >= {MICROSECOND} AND {_is_constant('_gap')}",
    "business_day": "every(_weekday < 5 AND _gap = make_dt_interval(if(_weekday = 0, 3, 1)))",
    "business_hour": """every(
        _weekday < 5 AND _hour BETWEEN 9 AND 16 AND _clock = make_dt_interval(0, _hour)
        AND _gap = make_dt_interval(0, if(_hour > 9, 1, if(_weekday = 0, 65, 17))))""",
    "week_of_month": f"""{_IS_MONTHLY} AND min(_months) = 1 AND every(_day <= 28)
        AND {_is_constant("_weekday")} AND {_is_constant("(_day - 1) DIV 7")}""",
}


def describe_tails(
    tails: DataFrame,
    keys: Sequence[str],
    *agg_exprs: str,
    stated: Cadence | None = None,
) -> DataFrame:
    """Aggregate each series' bounded tail of recent rows into its last timestamp and cadence.

    ``cadence_kind`` comes from ``stated`` if given. Otherwise it is the first matching cadence,
    ``fallback_daily`` if gaps or duplicates rule them all out, or ``too_short`` for fewer than three
    rows. ``cadence_n`` is the interval, in microseconds for ``fixed`` and in the kind's own unit
    otherwise. Additional SQL aggregates in ``agg_exprs`` are computed in the same pass.
    """
    agg_exprs = ("max(ts) AS last_ts", *agg_exprs)
    if stated:
        cadence_exprs = (
            f"'{stated.kind}' AS cadence_kind",
            f"{stated.n}L AS cadence_n",
        )
        return aggregate(tails, keys, *agg_exprs).selectExpr("*", *cadence_exprs)

    window_spec = f"PARTITION BY {comma_join(keys)} ORDER BY ts"
    with_previous = tails.selectExpr("*", f"lag(ts) OVER ({window_spec}) AS _before")
    with_calendar = with_previous.selectExpr(
        "*",
        "ts - _before AS _gap",
        "(year(ts) - year(_before)) * 12 + month(ts) - month(_before) AS _months",
        f"{time_of_day('ts')} AS _clock",
        "hour(ts) AS _hour",
        "weekday(ts) AS _weekday",
        "day(ts) AS _day",
        "day(last_day(ts)) - day(ts) AS _days_left",
    )
    when_clauses = " ".join(
        f"WHEN {_SCHEDULE_CONDITIONS[kind]} THEN '{kind}'" for kind in CADENCE_KINDS
    )
    first_match = f"CASE WHEN count(*) < 3 THEN 'too_short' {when_clauses} ELSE 'fallback_daily' END"
    classified = aggregate(
        with_calendar,
        keys,
        *agg_exprs,
        f"{first_match} AS cadence_kind",
        "min(_gap) AS _gap",
        "min(_months) AS _months",
    )
    interval_expr = f"""CASE
        WHEN cadence_kind = 'fixed' THEN _gap DIV {MICROSECOND}
        WHEN contains(cadence_kind, 'month') THEN _months
        WHEN cadence_kind != 'too_short' THEN 1 END"""
    return classified.selectExpr("*", f"{interval_expr} AS cadence_n").drop(
        "_gap", "_months"
    )


def generate_future_times(
    cadences: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Generate the next ``horizon`` timestamps for each series that has a cadence."""
    steps = cadences.filter("cadence_n IS NOT NULL").selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS step"
    )
    return steps.selectExpr(*keys, "step", f"{FORECAST_STEP_TIME} AS ts")
