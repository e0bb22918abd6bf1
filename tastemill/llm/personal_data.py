"""Detect and redact plain or obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run twice: on the original text, and on the text deobfuscated by the transducers in ``disguises``. Spans
from the second run are mapped back to cover the obfuscated form, such as ``ann [at] example (dot) org``. Offsets are
in code points, end-exclusive. Both operators make a single pass with no shuffle, in time linear in the text length.

Texts are never truncated. Each input row produces one output row, so duplicates are preserved and empty input produces
empty output. Only the columns in ``keep`` pass through, and a result column replaces one of the same name.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastemill.llm.blocks import (
    ID_ONLY,
    column,
    map_texts,
    replace_spans,
    replace_texts,
)
from tastemill.llm.disguises import (
    AMBIGUOUS_DIGIT_NAMES,
    DIGIT_BY_NAME,
    OBFUSCATED_DOT_PATTERN,
    OBFUSCATED_AT_PATTERN,
    UNUSUAL_CHAR_PATTERN,
    deobfuscate,
)

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)

CARD_DIGITS = range(13, 20)
PHONE_DIGITS = range(9, 16)

_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every PII match needs an at sign or a digit in some spelling, and Arrow filters out texts without one much faster.
# A bare "at" is caught by the obfuscated dot it requires. Single characters are matched case-sensitively, because
# Arrow would case-fold "ſ" to ASCII, and only Python treats "İ" and "ı" as an "i".
_PII_PREFILTER_PATTERN = (
    rf"(?i)(?-i:[0-9@İı]|{UNUSUAL_CHAR_PATTERN})|{OBFUSCATED_AT_PATTERN}|{OBFUSCATED_DOT_PATTERN}"
    rf"|\b(?:{'|'.join(sorted(DIGIT_BY_NAME.keys() - AMBIGUOUS_DIGIT_NAMES))})\b"
    rf"|\b(?:{'|'.join(sorted(AMBIGUOUS_DIGIT_NAMES))})[ ,-]+(?:{'|'.join(sorted(AMBIGUOUS_DIGIT_NAMES))})\b|double|triple"
)


class Span(NamedTuple):
    """A PII match. ``disguised`` is true if it was detected only after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(
    documents: DataFrame, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Return each text's PII ``spans``, sorted by kind in ``PII_KINDS`` order and then by start. A null text has none.

    Spans of different kinds may overlap, and an obfuscated span may extend a plain one.
    """

    def find_spans(texts: pa.Array) -> list[list[list[Span]]]:
        row_spans = _spans_by_row(texts)
        return [[row_spans.get(row, []) for row in range(len(texts))]]

    return map_texts(documents, lambda: find_spans, f"spans {SPANS_TYPE}", keep)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``. Nulls and texts without PII are unchanged."""

    def redact_texts(texts: pa.Array) -> list[pa.Array]:
        replacements = {
            row: replace_spans(
                texts[row].as_py(),
                ((span.start, span.end, f"[{span.kind.upper()}]") for span in spans),
            )
            for row, spans in _spans_by_row(texts).items()
        }
        return [replace_texts(texts, replacements)]

    redacted = map_texts(
        documents, lambda: redact_texts, "text string", documents.drop("text").columns
    )
    return redacted.select(*map(column, documents.columns))


def spans_in(text: str) -> list[Span]:
    """Return the plain PII spans in ``text``, plus any additional spans found after deobfuscation."""
    spans = {span[:3]: span for span in _detect_pii(text)}
    deobfuscated = deobfuscate(text)
    if deobfuscated.text != text:
        for kind, start, end, _ in _detect_pii(deobfuscated.text):
            source_span = (kind, *deobfuscated.source_span(start, end))
            spans.setdefault(source_span, Span(*source_span, disguised=True))
    return sorted(spans.values(), key=lambda span: (PII_KINDS.index(span.kind), span))


def _spans_by_row(texts: pa.Array) -> dict[int, list[Span]]:
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, _PII_PREFILTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    row_spans = zip(
        candidate_rows.tolist(), map(spans_in, texts.take(candidate_rows).to_pylist())
    )
    return {row: spans for row, spans in row_spans if spans}


def _detect_pii(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, dropping those that fail validation."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        if all(float(octet) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if len(digits := _extract_digits(match[0])) in CARD_DIGITS and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if len(_extract_digits(match[0])) in PHONE_DIGITS:
            yield Span("phone", *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by their at sign; a regex starting at the local part would be quadratic on long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0
