"""Transducers that deobfuscate identifiers and map each output character back to its source span."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

# ASCII lookalikes that Unicode normalization doesn't convert: Cyrillic and Greek letters, dashes and full stops.
HOMOGLYPHS = {
    "авеѕіјкмнорстухԁһԛԝ": "abesijkmhopctyxdhqw",
    "АВЕЅІЈКМНОРСТУХ": "ABESIJKMHOPCTYX",
    "αεικνορτυχ": "aeikvoptux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−": "-----",
    "。｡·": "...",
}

# The names of the digits 0 to 9.
DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf",
}
REPEAT_WORDS = {"double": 2, "triple": 3}

# These are also common words, so they count as digits only next to a different digit name.
AMBIGUOUS_DIGIT_NAMES = {"oh", "null", "uno", "dos", "tres", "un", "neuf"}

DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES.values()
    for digit, name in enumerate(names.split())
} | {"oh": "0"}

_HOMOGLYPH_TO_ASCII = {
    glyph: char
    for glyphs, chars in HOMOGLYPHS.items()
    for glyph, char in zip(glyphs, chars, strict=True)
}
_NAMED_DIGIT = rf"(?:(?:{'|'.join(REPEAT_WORDS)})[ -])?(?:{'|'.join(DIGIT_BY_NAME)})\b"
# Skip accented Latin letters: they aren't obfuscation and are too common to check individually.
UNUSUAL_CHAR_PATTERN = r"[^\x00-\x7FÀ-ž]"
OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?|[ _]dot[ _])"
OBFUSCATED_AT_PATTERN = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ |_at_"
# A bare "at" is usually a preposition, so match it only before a domain that is also obfuscated.
_BARE_AT = rf" at (?=[a-z0-9.-]{{1,253}}{OBFUSCATED_DOT_PATTERN})"
_LONG_NUMBER = "[0-9]{13}"
_DOTTED_QUAD = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b(?!\.[0-9])"


class Edit(NamedTuple):
    """The span ``start:end`` of a transducer's output, and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Scans a text from left to right and replaces each match of ``pattern`` with the result of ``output``."""

    pattern: re.Pattern
    output: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and its edits in order."""
        edits = []

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match[0])
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


@dataclass(frozen=True)
class DeobfuscatedText:
    """A deobfuscated text and the edits that each transducer applied to produce it."""

    text: str
    steps: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``start:end`` back to the corresponding span of the original text."""
        for edits in reversed(self.steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    """Convert homoglyphs and spelled-out digits and symbols to their ASCII equivalents."""
    steps = []
    for transducer in TRANSDUCERS:
        text, edits = transducer.apply(text)
        steps.append(edits)
    return DeobfuscatedText(text, steps)


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    if insertion_point := bisect_right(edits, position, key=attrgetter("start")):
        edit = edits[insertion_point - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in (
        "Cf",
        "Me",
    ) or "VARIATION SELECTOR" in unicodedata.name(character, ""):
        return ""
    if character.isdigit():
        return str(unicodedata.digit(character))
    normalized = unicodedata.normalize("NFKC", character)
    return (
        normalized
        if normalized.isascii()
        else _HOMOGLYPH_TO_ASCII.get(character, character)
    )


def _normalize_spelled_digits(spelled: str) -> str:
    names = re.split("[ ,-]+", spelled.casefold())
    if AMBIGUOUS_DIGIT_NAMES.issuperset(names) and len(set(names)) == 1:
        return spelled
    return "".join(
        DIGIT_BY_NAME.get(name, "") * REPEAT_WORDS.get(previous, 1)
        for previous, name in zip(["", *names], names)
    )


TRANSDUCERS = (
    Transducer(re.compile(UNUSUAL_CHAR_PATTERN), _normalize_character),
    Transducer(
        re.compile(rf"\b{_NAMED_DIGIT}(?:(?:,? |-){_NAMED_DIGIT})*", re.IGNORECASE),
        _normalize_spelled_digits,
    ),
    Transducer(re.compile(r"\bplus ?(?=[0-9])", re.IGNORECASE), lambda _: "+"),
    Transducer(
        re.compile(
            rf"(?<=[a-z0-9])(?:{OBFUSCATED_AT_PATTERN}|{_BARE_AT})(?=[a-z0-9])",
            re.IGNORECASE,
        ),
        lambda _: "@",
    ),
    Transducer(
        re.compile(
            rf"(?<=[a-z0-9]){OBFUSCATED_DOT_PATTERN}(?=[a-z0-9])", re.IGNORECASE
        ),
        lambda _: ".",
    ),
    # Delimit complete card numbers and IP addresses so that adjacent numbers aren't parsed as one overlong number.
    Transducer(
        re.compile(rf" (?:(?<={_LONG_NUMBER} )|(?={_LONG_NUMBER}|{_DOTTED_QUAD}))"),
        lambda _: "|",
    ),
)
