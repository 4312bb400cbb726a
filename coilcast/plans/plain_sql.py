"""The model-free reports as DuckDB SQL over the plant's tables.

They say what the jobs of the same name return, without any of the provisions for long series, and
the tests hold the jobs to them.
"""

from __future__ import annotations

from coilcast.functions.csv_fields import NULL_TOKENS
from coilcast.furnace import (
    ALL_SENSORS_SPEC,
    EXPORT_COLUMN_NAMES,
    KEYS,
    SENSORS,
    DEFAULT_SPEC,
    TARGET,
)

_CHANNELS = ", ".join(DEFAULT_SPEC.channels)

# Values are tested inside lists. On a bare column DuckDB may answer from Parquet statistics, which
# leave out NaN.
_IS_FINITE_METRIC = "[isfinite(v) FOR v IN [metric_value]][1]"


def _format_per_column(
    template: str, columns: tuple[str, ...] = DEFAULT_SPEC.channels
) -> str:
    """``template`` once for each column, with its name as ``{0}`` and its CSV header as ``{1}``."""
    return ", ".join(
        template.format(name, EXPORT_COLUMN_NAMES.get(name, name)) for name in columns
    )


def _valid_readings_sql(table: str) -> str:
    return rf"""
    SELECT * REPLACE (try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS ts),
        list_bool_and([isfinite(v) FOR v IN [{_CHANNELS}]]) AS finite
    FROM {table}
    WHERE pass IS NOT NULL AND coil IS NOT NULL
        AND len([v FOR v IN [{_CHANNELS}] IF NOT isnan(v)]) = {len(DEFAULT_SPEC.channels)}
        AND regexp_full_match(ts, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
        AND year(try_strptime(ts, '%Y-%m-%d %H:%M:%S')) BETWEEN 1678 AND 2261"""


_HISTORY_CTES = f"""
WITH clean AS ({_valid_readings_sql("coil_readings")}),
ordered AS (
    SELECT pass, coil, ts, {_CHANNELS}, finite,
        row_number() OVER (PARTITION BY pass, coil ORDER BY ts, {_CHANNELS}) - 1 AS pos,
        count(*) OVER series AS n,
        count(*) OVER series * 4 // 5 AS split,
        bool_and(finite) OVER series AS all_finite
    FROM clean WINDOW series AS (PARTITION BY pass, coil)),
by_channel AS (SELECT * FROM ordered UNPIVOT (v FOR channel IN ({_CHANNELS})))"""

_CURRENT_MODELS = """
    SELECT *, len(channels) AS c, hidden_size::HUGEINT AS h,
        4 * h * (c + h + 2) + (n_layers - 1) * h * 4 * (2 * h + 2) AS lstm,
        c * (h + 1) AS linear,
        coalesce(least(c, h, n_layers) >= 1 AND len(weights) = lstm + linear
            AND len([w FOR w IN weights IF isfinite(w)]) = len(weights), false) AS sound
    FROM saved_models
    QUALIFY row_number() OVER (
        PARTITION BY pass, coil ORDER BY model_version DESC, model_id DESC) = 1"""

_REQUIRED_COLUMNS = ("ts", *KEYS, *DEFAULT_SPEC.channels)
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'
_NUMBER_PATTERN = r"[+-]?(inf|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"
_PARSE_NUMBER_TEMPLATE = f"if(regexp_full_match({{0}}_text, '{_NUMBER_PATTERN}'), try_cast({{0}}_text AS DOUBLE), NULL)"

_EXPORTS_CTES = rf"""
WITH lines AS MATERIALIZED (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        if(regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})*'), [
            if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)
        ], NULL) AS fields
    FROM export_lines WHERE line_text != ''),
headers AS (
    SELECT file_id, line_text AS header_text, coalesce(fields, []) AS names,
        [name FOR name IN [{_format_per_column("'{1}'", _REQUIRED_COLUMNS)}]
            IF NOT list_contains(coalesce(fields, []), name)] AS missing_columns
    FROM (SELECT DISTINCT file_id FROM export_lines)
    LEFT JOIN (FROM lines WHERE is_header) USING (file_id)),
body AS (
    SELECT *, coalesce(len(fields) <= len(names), false) AS well_formed,
        [if(f IN {NULL_TOKENS}, NULL, f) FOR f IN fields] AS present
    FROM lines JOIN headers USING (file_id) WHERE NOT is_header),
texts AS (
    SELECT *, {_format_per_column("present[list_position(names, '{1}')] AS {0}_text", ("ts", *KEYS, *SENSORS))}
    FROM body),
typed AS (
    SELECT *, {_format_per_column("{0}_text AS {0}", KEYS)}, {_format_per_column(_PARSE_NUMBER_TEMPLATE + " AS {0}", SENSORS)},
        try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AS any_time,
        if(regexp_full_match(ts_text, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            AND year(any_time) BETWEEN 1678 AND 2261, any_time, NULL) AS ts
    FROM texts)"""

EXPORTED_READINGS = f"""{_EXPORTS_CTES}
SELECT file_id, line_no, pass, coil, ts, {", ".join(ALL_SENSORS_SPEC.channels)}
FROM typed WHERE well_formed"""

CSV_INGEST = f"""{_EXPORTS_CTES},
judged AS (
    SELECT *, CASE WHEN missing_columns != [] THEN 'missing_column'
        WHEN NOT well_formed THEN 'malformed'
        WHEN list_bool_or([{_format_per_column("{0}_text IS NOT NULL AND {0} IS NULL")}]) THEN 'bad_number'
        WHEN list_bool_or([{_format_per_column("{0}_text IS NULL", _REQUIRED_COLUMNS)}]) THEN 'incomplete'
        WHEN ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status
    FROM typed)
SELECT file_id, line_no, status,
    {_format_per_column("if(status = 'ok', {0}, NULL) AS {0}", (*KEYS, "ts", *DEFAULT_SPEC.channels))}
FROM judged"""

CSV_FILE_AUDIT = f"""{_EXPORTS_CTES},
counts AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (NOT well_formed) AS n_malformed,
        count(*) FILTER (len(fields) < len(names)) AS n_short,
        count(*) FILTER (line_text = header_text) AS n_repeated_headers
    FROM body GROUP BY file_id)
SELECT file_id, len(names)::INT AS n_columns, missing_columns,
    {_format_per_column("coalesce({0}, 0) AS {0}", ("n_lines", "n_malformed", "n_short", "n_repeated_headers"))}
FROM headers LEFT JOIN counts USING (file_id)"""

CLEAN_READINGS = f"{_HISTORY_CTES} SELECT pass, coil, ts, {_CHANNELS} FROM clean"

READINGS_UPSERT = f"""{_HISTORY_CTES},
candidates AS (SELECT * FROM clean UNION ALL BY NAME {_valid_readings_sql("reading_feed")})
SELECT pass, coil, ts, {_CHANNELS}, message_id,
    CASE WHEN message_id IS NULL THEN 'kept'
        WHEN bool_or(message_id IS NULL) OVER (PARTITION BY pass, coil, ts) THEN 'updated'
        ELSE 'inserted' END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY pass, coil, ts
    ORDER BY sent_at DESC NULLS LAST, message_id DESC, [{_CHANNELS}] DESC) = 1"""

ORDERED_READINGS = (
    f"{_HISTORY_CTES} SELECT pass, coil, pos, ts, {_CHANNELS} FROM ordered"
)

ORDERED_MESSAGES = f"""
SELECT pass, coil,
    row_number() OVER (PARTITION BY pass, coil ORDER BY ts, sent_at, {_CHANNELS}) - 1 AS pos,
    ts, sent_at, {_CHANNELS}
FROM ({_valid_readings_sql("reading_feed")})"""

CURRENT_SAVES = f"""
SELECT pass, coil, model_id, model_version, saved_at, channels, hidden_size, n_layers, lo, span,
    weights
FROM ({_CURRENT_MODELS})"""

MODEL_STORE_UPSERT = f"""
SELECT pass, coil, model_id, model_version, saved_at, channels, len(weights) AS n_weights,
    if(weights IS NULL, NULL,
        coalesce(list_sum([abs(w::DOUBLE) FOR w IN weights IF isfinite(w)]), 0)) AS weight_abs_sum
FROM ({_CURRENT_MODELS})"""

SCALER_DRIFT = f"""{_HISTORY_CTES},
scalers AS (
    SELECT pass, coil, model_id, unnest(channels) AS channel, unnest(lo) AS low,
        unnest(span) AS divisor
    FROM ({_CURRENT_MODELS})
    WHERE sound AND channels = {list(DEFAULT_SPEC.channels)} AND len(lo) = c AND len(span) = c
        AND len([v FOR v IN lo || span IF isfinite(v)]) = 2 * c AND list_min(span) > 0),
scaled AS (
    SELECT *, (v - low) / divisor AS z
    FROM by_channel JOIN scalers USING (pass, coil, channel) WHERE all_finite)
SELECT pass, coil, channel, model_id, count(*) AS n_rows,
    count(*) FILTER (z < 0) AS n_below, count(*) FILTER (z > 1) AS n_above,
    min(z) AS min_scaled, max(z) AS max_scaled
FROM scaled GROUP BY ALL"""

SERIES_SHAPE = f"""{_HISTORY_CTES}
SELECT pass, coil, n AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts, split AS split_idx,
    CASE WHEN NOT all_finite THEN 'non_finite' WHEN split <= 10 THEN 'too_short' ELSE 'ok' END
        AS status,
    if(status = 'ok', split - 10, NULL) AS train_samples,
    if(status = 'ok', n - split, NULL) AS holdout_samples,
    if(status = 'ok', n - split + 10, NULL) AS test_rows
FROM ordered GROUP BY pass, coil, n, split, all_finite"""

CHRONO_SPLIT = f"""{_HISTORY_CTES}
SELECT pass, coil, pos, ts, pos < split AS in_train, pos >= split - 10 AS in_test, {_CHANNELS}
FROM ordered"""

MINMAX_FIT = f"""{_HISTORY_CTES}
SELECT pass, coil, channel, count(*) AS n_rows, min(v) AS lo, max(v) AS hi,
    coalesce(nullif(max(v) - min(v), 0), 1) AS span
FROM by_channel WHERE all_finite GROUP BY ALL"""

RECENT_TAIL = f"""{_HISTORY_CTES}
SELECT pass, coil, pos, ts, {TARGET} AS target_value,
    max(ts) OVER (PARTITION BY pass, coil) AS origin_ts
FROM ordered WHERE pos >= n - 100"""

MISSING_VALUE_PROFILE = f"""
SELECT pass, sensor, count(*) AS n_rows,
    count(*) FILTER (v IS NULL) AS n_null,
    count(*) FILTER (isnan(v)) AS n_nan,
    count(*) FILTER (isinf(v)) AS n_infinite,
    min(v) FILTER (isfinite(v)) AS min_value,
    max(v) FILTER (isfinite(v)) AS max_value
FROM coil_readings UNPIVOT INCLUDE NULLS (v FOR sensor IN ({", ".join(SENSORS)}))
GROUP BY pass, sensor"""

REPEATED_TIME_REPORT = f"""{_HISTORY_CTES}
SELECT pass, coil, ts, count(*) AS n_rows, count(DISTINCT [{_CHANNELS}]) AS n_variants,
    min({TARGET}) AS min_target, max({TARGET}) AS max_target
FROM clean GROUP BY ALL HAVING count(*) > 1"""

WINDOW_GAP_AUDIT = f"""{_HISTORY_CTES},
gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY pass, coil ORDER BY pos), ts) AS gap
    FROM ordered),
usual AS (
    SELECT pass, coil, gap AS usual_gap FROM gaps WHERE gap > 0 GROUP BY pass, coil, gap
    QUALIFY row_number() OVER (PARTITION BY pass, coil ORDER BY count(*) DESC, gap) = 1),
samples AS (
    SELECT *, bool_or(gap IS DISTINCT FROM usual_gap)
        OVER (PARTITION BY pass, coil ORDER BY pos ROWS 9 PRECEDING) AS broken
    FROM gaps LEFT JOIN usual USING (pass, coil))
SELECT pass, coil, usual_gap, max(gap) AS longest_gap, n - 10 AS n_samples,
    count(*) FILTER (pos >= 10 AND broken) AS n_broken
FROM samples WHERE n > 10 GROUP BY pass, coil, usual_gap, n"""

CRACKING_CYCLES = f"""{_HISTORY_CTES},
falls AS (
    SELECT *, cracking_days < lag(cracking_days) OVER (PARTITION BY pass, coil ORDER BY pos) AS fell
    FROM ordered WHERE finite),
cycles AS (
    SELECT *, 1 + count(*) FILTER (fell) OVER (PARTITION BY pass, coil ORDER BY pos) AS cycle_no
    FROM falls)
SELECT pass, coil, cycle_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
    max(cracking_days) AS max_days, arg_min({TARGET}, pos) AS first_target,
    arg_max({TARGET}, pos) AS last_target, max({TARGET}) AS peak_target
FROM cycles GROUP BY ALL"""

SCALER_LEAKAGE = f"""{_HISTORY_CTES},
bounded AS (
    SELECT *, min(v) FILTER (pos < split) OVER own AS low,
        max(v) FILTER (pos < split) OVER own AS top
    FROM by_channel WHERE all_finite AND split > 10
    WINDOW own AS (PARTITION BY pass, coil, channel))
SELECT pass, coil, channel, low AS train_lo, coalesce(nullif(top - low, 0), 1) AS train_span,
    min(v) AS lo, coalesce(nullif(max(v) - min(v), 0), 1) AS span,
    count(*) FILTER (v NOT BETWEEN low AND top) AS n_outside
FROM bounded GROUP BY pass, coil, channel, low, top"""

ATTACH_MODEL = f"""{_HISTORY_CTES},
sizes AS (SELECT pass, coil, count(*) AS n FROM clean GROUP BY ALL)
SELECT pass, coil, coalesce(n, 0) AS n_rows, model_id, model_version,
    CASE WHEN n IS NULL THEN 'no_readings' WHEN model_id IS NULL THEN 'no_model'
        WHEN NOT sound THEN 'unsound'
        WHEN channels IS DISTINCT FROM {list(DEFAULT_SPEC.channels)} THEN 'channel_mismatch'
        ELSE 'ok' END AS status
FROM sizes FULL JOIN ({_CURRENT_MODELS}) USING (pass, coil)"""

MODEL_SUMMARY = f"""
SELECT pass, coil, unnest(['lstm', 'linear', 'sigmoid']) AS layer, model_id,
    unnest([lstm, linear, 0])::BIGINT AS n_params, len(weights) AS total_params
FROM ({_CURRENT_MODELS}) WHERE sound"""

BEST_RUN_PER_SERIES = f"""
WITH losses AS (
    SELECT run_id, last(metric_value ORDER BY logged_at, metric_value) AS loss
    FROM tracked_metrics WHERE metric_name = 'eval_loss' AND {_IS_FINITE_METRIC} GROUP BY run_id)
SELECT pass, coil, count(*) AS n_runs,
    first(run_id ORDER BY loss, run_id DESC) AS best_run_id,
    min(loss) AS best_loss,
    first(in_window ORDER BY loss, run_id DESC) AS best_window,
    last(run_id ORDER BY started_at, run_id) AS latest_run_id,
    last(loss ORDER BY started_at, run_id) AS latest_loss
FROM tracked_runs JOIN losses USING (run_id)
WHERE ended_at IS NOT NULL AND pass IS NOT NULL AND coil IS NOT NULL
GROUP BY pass, coil"""

CONVERGENCE_REPORT = f"""
WITH logged AS (SELECT * FROM tracked_metrics WHERE metric_name = 'loss'),
points AS (
    SELECT run_id, step, last(metric_value ORDER BY logged_at, metric_value) AS loss
    FROM logged WHERE {_IS_FINITE_METRIC} GROUP BY ALL),
curves AS (
    SELECT run_id, bool_or({_IS_FINITE_METRIC} IS NOT TRUE) AS diverged FROM logged GROUP BY ALL)
SELECT run_id, pass, coil, diverged, count(loss) AS n_points,
    arg_min(loss, step) AS first_loss, arg_max(loss, step) AS last_loss,
    min(loss) AS best_loss, first(step ORDER BY loss, step) AS best_step
FROM curves LEFT JOIN points USING (run_id) LEFT JOIN tracked_runs USING (run_id)
GROUP BY run_id, pass, coil, diverged"""
