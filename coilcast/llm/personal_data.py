"""Detect PII in text in a single shuffle-free pass, using only Spark SQL functions.

A regex finds candidate spans, a validator (such as a checksum) confirms them, and nearby context
words raise or lower each span's score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilcast.llm.corpus import bind_once, coalesce_empty, read_table
from coilcast.llm.spans import SPANS_TYPE, summarize_spans

# Context window on each side of a span, in characters, and the score adjustment for a context hit.
_CONTEXT_CHARS, _CONTEXT_WEIGHT = 40, 0.3


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rule for one kind of PII.

    Attributes:
        kind: Name of the PII kind.
        pattern: Java regex that finds candidate spans. It must not match an empty string.
        confirms: Validator that returns whether a candidate match is valid.
        score: Base confidence of a validated span, before the context adjustment.
        raised_by, lowered_by: Context words that raise or lower the score, as regex alternations.
        needs_context: Whether to report a match only if a ``raised_by`` word is nearby. Use this
            for formats that are too common to report on their own.
        sign: Substring present in every match, used as a prefilter. Texts without it are skipped.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    raised_by: str
    lowered_by: str = "dummy|placeholder|fictitious"
    needs_context: bool = False
    sign: str = ""


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check that ``value`` has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(_digits(value).rlike("^.{12,19}$"), passes_luhn).otherwise(False)


def is_iban(value: Column) -> Column:
    """Check that ``value`` has 15 to 34 letters and digits and passes the IBAN mod-97 check."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    chars = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    return value.rlike("^( ?[A-Z0-9]){15,34}$") & (
        F.aggregate(chars, F.lit(0), mod97_step) == 1
    )


# The possessive quantifiers and lookbehinds don't change what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
RECOGNIZERS = (
    PiiRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        score=0.7,
        raised_by="e-?mail|mail|mailto|contact|reply",
        sign="@",
    ),
    PiiRecognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"),
        score=0.6,
        raised_by="ip|address|host|client|server",
        lowered_by="version|release|section",
    ),
    PiiRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        score=0.7,
        raised_by="card|credit|debit|visa|mastercard|amex|payment",
        lowered_by="isbn|imei|serial|tracking",
    ),
    PiiRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digits(value).rlike("^.{9,15}$"),
        score=0.6,
        raised_by="phone|telephone|tel|mobile|call|fax",
        sign="+",
    ),
    PiiRecognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        is_iban,
        score=0.8,
        raised_by="iban|bank|account|transfer",
    ),
    PiiRecognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        score=0.3,
        raised_by="ssn|social security",
        needs_context=True,
        sign="-",
    ),
    PiiRecognizer(
        "local_phone",
        r"(?<![\w+-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}-[0-9]{4}(?![\w-])",
        lambda value: _digits(value).rlike("^[2-9]..[2-9]"),
        score=0.3,
        raised_by="phone|telephone|tel|mobile|call|fax",
        needs_context=True,
        sign="-",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array, using a Hillis-Steele scan."""

    def scan_step(sums: Column, power: Column) -> Column:
        offset = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(terms: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(terms)))), terms, scan_step
        )

    return bind_once(values, scan)


def _find_spans(text: Column, recognizer: PiiRecognizer, precedence: int) -> Column:
    """Return one recognizer's spans as structs that sort by start, then by ``precedence``.

    The matches and the gaps between them cover the whole text, so offsets come from their lengths
    and context comes from the adjacent gaps. This avoids searching the text again for each match.
    """

    def build_span(match: Column, end: Column, before: Column, after: Column) -> Column:
        context_chars = F.lit(_CONTEXT_CHARS)
        context = F.concat_ws(
            " ", F.right(before, context_chars), F.left(after, context_chars)
        )
        raised, lowered = (
            context.rlike(rf"(?i)\b(?:{words})\b")
            for words in (recognizer.raised_by, recognizer.lowered_by)
        )
        score = recognizer.score + _CONTEXT_WEIGHT * (
            raised.cast("int") - lowered.cast("int")
        )
        return F.when(
            recognizer.confirms(match) & (raised | F.lit(not recognizer.needs_context)),
            F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(precedence).alias("precedence"),
                F.lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6).alias(
                    "score"
                ),
            ),
        )

    def locate(matches: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return F.transform(
                matches, lambda m, i: build_span(m, ends[i], gaps[i], gaps[i + 1])
            )

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(bind_once(_prefix_sums(strides), build_spans))

    def locate_if_any_valid(matches: Column) -> Column:
        located = bind_once(
            F.split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
        )
        return F.when(
            F.exists(matches, lambda match: recognizer.confirms(match)), located
        )

    spans = bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_if_any_valid
    )
    return F.coalesce(F.when(text.contains(recognizer.sign), spans), F.array())


def find_pii(
    docs: DataFrame, recognizers: Sequence[PiiRecognizer] = RECOGNIZERS
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (kind, start, end and a score from 0 to 1).

    Each recognizer finds its leftmost matches independently, so spans of different kinds may
    overlap. A match that fails validation is dropped entirely. Spans are sorted by start offset,
    then by recognizer order.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows and rows
    with null ids are preserved. Only ``doc_id`` and ``text`` are read, so other columns can't cause
    name collisions. Empty input produces empty output.
    """
    spans_by_kind = [
        _find_spans(coalesce_empty("text"), r, i) for i, r in enumerate(recognizers)
    ]
    ordered = F.sort_array(F.concat(*spans_by_kind))
    spans = F.transform(
        ordered, lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"])
    )
    # Wrap in a generator (explode) so Spark evaluates the spans once, however often they are used.
    return docs.select(
        "doc_id", F.explode(F.array(spans.cast(SPANS_TYPE))).alias("spans")
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone counts, plus all its PII spans."""
    return summarize_spans(
        find_pii(read_table(spark, data_dir, "documents")), BASE_KINDS
    )
