"""Regex-based reference implementation of base span detection, used to verify scan reports."""

from __future__ import annotations

import re


def reference_spans(text: str | None, rules: dict) -> list[str]:
    spans = [
        (match.start(), precedence, f"{kind}:{match.start()}:{match.end()}")
        for precedence, (kind, (pattern, is_valid)) in enumerate(rules.items())
        if "@" not in pattern or "@" in (text or "")
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return [span for *_, span in sorted(spans)]
