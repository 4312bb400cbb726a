"""Strict, line-by-line CSV field parsing.

Spark's CSV reader repairs malformed quotes and applies a schema by position. Exports differ in
column order and errors must be reported per line, so fields are split with SQL expressions instead.
"""

from __future__ import annotations

from coilcast.functions.text import comma_join, literal

# Strings parsed as null: the empty string and pandas' default NA values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_LINE_PATTERN = rf"^(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = (
    r"^[+-]?+(?:inf|(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)\z"
)


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE r'{_LINE_PATTERN}' THEN regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),', 1)
    END"""


def unquote(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def null_if_missing(text: str) -> str:
    return f"if({text} IN ({comma_join(map(literal, NULL_TOKENS))}), NULL, {text})"


def parse_number(text: str) -> str:
    """Parse a double, or return null. Stricter than a cast, which trims and accepts ``1f``."""
    return f"if({text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
