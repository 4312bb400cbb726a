"""Parse CSV exports, given as files or as a table of ``file_id``, ``line_no`` and ``line_text``.

Every file has its own header, so columns are resolved by name per file. Headers are joined to the
lines, which keeps even a very large file distributed across the cluster.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from coilcast.folders import materialize
from coilcast.functions.csv_fields import (
    null_if_missing,
    parse_number,
    split_fields,
    unquote,
)
from coilcast.functions.text import comma_join, literal, quoted, string_array
from coilcast.functions.times import parse_time
from coilcast.furnace import EXPORT_COLUMN_NAMES
from coilcast.operators.grouping import aggregate
from coilcast.operators.skew import KeyStats
from coilcast.settings import SeriesSpec
from coilcast.sources.text_files import TextFiles

_IS_WELL_FORMED = "(fields IS NOT NULL AND size(fields) <= n_columns)"


class Exports:
    """Parses the ``spec`` columns from CSV lines, excluding any ``file_id`` in ``leave_out``."""

    def __init__(
        self, lines_df: DataFrame, spec: SeriesSpec, leave_out: DataFrame | None = None
    ):
        self.lines = lines_df
        self.leave_out = leave_out
        self.spec = spec
        self.sensors = list(dict.fromkeys(spec.channels))
        self.needed = [spec.time, *spec.keys, *self.sensors]
        self.columns = [*spec.keys, spec.time, *self.sensors]

    @cached_property
    def headers(self) -> DataFrame:
        """Each file's header (its first non-empty line) and the index of each required column."""
        headers_df = self._first_lines()
        if self.leave_out is not None:
            headers_df = headers_df.join(self.leave_out, "file_id", "left_anti")
        names_expr = f"transform({split_fields('header.line_text')}, field -> {unquote('field')})"
        source_names = [
            EXPORT_COLUMN_NAMES.get(column, column) for column in self.needed
        ]
        positions = (
            f"int(array_position(names, {literal(name)})) - 1" for name in source_names
        )
        return materialize(
            headers_df.selectExpr(
                "*", f"coalesce({names_expr}, array()) AS names"
            ).selectExpr(
                "file_id",
                "n",
                "header.line_no AS header_no",
                "header.line_text AS header_text",
                "size(names) AS n_columns",
                f"array_except({string_array(source_names)}, names) AS missing_columns",
                f"array({comma_join(positions)}) AS positions",
            )
        )

    def check_columns(self) -> None:
        """Raise if the tiebreak is unsupported, or files exist but all lack a required column."""
        if self.spec.tiebreak not in (None, "file_id", "line_no", *self.columns):
            raise ValueError(
                "equal times in CSV can be ordered by file_id, line_no or a channel"
            )
        best_match_df = self.headers.selectExpr(
            "min_by(missing_columns, size(missing_columns))"
        )
        if missing := best_match_df.first()[0]:
            raise ValueError(
                f"no input file has all the needed columns; the best lacks {missing}"
            )

    def incomplete_files(self) -> DataFrame:
        """Return the files whose header is missing a required column."""
        incomplete_df = self.headers.filter("size(missing_columns) > 0")
        return incomplete_df.selectExpr("file_id", "missing_columns")

    def scan(self) -> DataFrame:
        """Parse well-formed lines into typed columns, with nulls for missing or invalid fields."""
        typed_df = self._typed(self._body().filter(_IS_WELL_FORMED))
        return typed_df.selectExpr("file_id", "line_no", *map(quoted, self.columns))

    def parse(self) -> DataFrame:
        """Parse every data line and add its validation ``status``.

        Valid rows have status ``ok`` and typed columns. Invalid rows keep their raw ``line_text``
        and report the first error that applies: ``missing_column``, ``malformed``, ``bad_number``,
        ``incomplete`` or ``bad_time``.
        """
        text_cols = self._text_columns()
        bad_numbers = (
            f"{text_cols[s]} IS NOT NULL AND {quoted(s)} IS NULL" for s in self.sensors
        )
        status_expr = f"""CASE
            WHEN size(missing_columns) > 0 THEN 'missing_column'
            WHEN NOT {_IS_WELL_FORMED} THEN 'malformed'
            WHEN {" OR ".join(bad_numbers)} THEN 'bad_number'
            WHEN {" OR ".join(f"{field} IS NULL" for field in text_cols.values())} THEN 'incomplete'
            WHEN {quoted(self.spec.time)} IS NULL THEN 'bad_time'
            ELSE 'ok' END"""
        validated_df = self._typed(self._body()).selectExpr(
            "*", f"{status_expr} AS status"
        )
        return validated_df.selectExpr(
            "file_id",
            "line_no",
            "status",
            *[
                f"if(status = 'ok', {name}, NULL) AS {name}"
                for name in map(quoted, self.columns)
            ],
            "if(status = 'ok', NULL, line_text) AS line_text",
        )

    def audit(self) -> DataFrame:
        """Return per-file header details and total, malformed, short and repeated header counts."""
        conditions = {
            "n_lines": "true",
            "n_malformed": f"NOT {_IS_WELL_FORMED}",
            "n_short": f"{_IS_WELL_FORMED} AND size(fields) < n_columns",
            "n_repeated_headers": "line_text = header_text",
        }
        agg_exprs = [
            f"count_if({condition}) AS {name}" for name, condition in conditions.items()
        ]
        counts_df = aggregate(self._body(), ["file_id"], *agg_exprs)
        return self.headers.join(counts_df, "file_id", "left").selectExpr(
            "file_id",
            "n_columns",
            "missing_columns",
            *[f"coalesce({name}, 0) AS {name}" for name in conditions],
        )

    def _first_lines(self) -> DataFrame:
        header_expr = (
            "min(struct(line_no, line_text)) FILTER (WHERE line_text != '') AS header"
        )
        return aggregate(self.lines, ["file_id"], "count(*) AS n", header_expr)

    def _beside_headers(self) -> DataFrame:
        non_empty_df = self.lines.filter("line_text != ''")
        return KeyStats.from_counts(self.headers, ["file_id"]).join(
            non_empty_df, self.headers
        )

    def _body(self) -> DataFrame:
        data_lines_df = self._beside_headers().filter("line_no > nvl(header_no, 0)")
        return data_lines_df.selectExpr("*", f"{split_fields('line_text')} AS fields")

    def _text_columns(self) -> dict[str, str]:
        return {column: f"_text{index}" for index, column in enumerate(self.needed)}

    def _typed(self, body_df: DataFrame) -> DataFrame:
        """Add each required column, both as a string and as a typed value."""
        text_cols = self._text_columns()
        indexes = range(len(self.needed))
        typed_exprs = {key: text_cols[key] for key in self.spec.keys}
        typed_exprs[self.spec.time] = parse_time(text_cols[self.spec.time])
        typed_exprs.update(
            {sensor: parse_number(text_cols[sensor]) for sensor in self.sensors}
        )
        return (
            body_df.selectExpr(
                "*", *[f"get(fields, positions[{i}]) AS _raw{i}" for i in indexes]
            )
            .selectExpr("*", *[f"{unquote(f'_raw{i}')} AS _bare{i}" for i in indexes])
            .selectExpr(
                "*", *[f"{null_if_missing(f'_bare{i}')} AS _text{i}" for i in indexes]
            )
            .selectExpr(
                "*",
                *[f"{expr} AS {quoted(name)}" for name, expr in typed_exprs.items()],
            )
        )


class ExportFiles(Exports):
    """Parses CSV exports directly from text files in a single pass."""

    def __init__(self, files: TextFiles, spec: SeriesSpec):
        super().__init__(files.lines(), spec)
        self.files = files

    def _first_lines(self) -> DataFrame:
        return self.files.first_lines()

    def _beside_headers(self) -> DataFrame:
        return self.files.lines(self.headers).filter("line_text != ''")
