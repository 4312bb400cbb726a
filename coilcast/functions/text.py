"""Helpers for identifiers and string literals in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name, which may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def string_array(values: Iterable[str]) -> str:
    return f"array({comma_join(map(literal, values))})"


def words(text: str) -> str:
    """Tokenize on Unicode whitespace. Null input returns an empty array."""
    return rf"regexp_extract_all(coalesce({text}, ''), r'\P{{IsWhite_Space}}+', 0)"
