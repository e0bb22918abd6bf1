"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import personal_data, queries
from tastemill.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    spans_in,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

OBFUSCATED_PII = [
    ("email", "ann [at] example (dot) org"),
    ("email", "ann dot lee AT mail3 DOT example DOT com"),
    ("email", "ann.78 at mail3.example dot com"),
    ("email", "ann{at}example[.]org"),
    ("email", "аnn＠ехаmple．org"),
    ("email", "an\u200bn@exam\u00adple.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four triple one 1111 1111 one one double one"),
    ("card", "٤١١١\u00a0١١١١\u00a0١١١١\u00a0١١١١"),
    ("phone", "plus one (five five five) five-five-five, zero one oh nine"),
    ("phone", "+33 un deux trois quatre cinq six sept huit neuf"),
    ("phone", "＋49 30 fünf fünf fünf null eins zwei drei"),
]
FRAGMENTS = [*"a.@+- ()01", "Z9", "25", "256", "4111", "1111 1111", "é", "b.c", "1.2"]
OBFUSCATION_FRAGMENTS = [
    "at",
    " at ",
    "[at]",
    "dot",
    " dot ",
    "(.)",
    "un",
    "oh",
    "dos",
    "double",
    "SIX",
    "ſix",
    "plus",
    "＠",
    "①",
    ", ",
]


def reference_pii_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_luhn_valid(candidate):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(extract_digits(candidate)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in spans_in(text) if not span.disguised
    ] == reference_pii_spans(text)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "b.c", " ", ".", *OBFUSCATION_FRAGMENTS]), max_size=20
    ).map("".join)
)
def test_prefilter_has_no_false_negatives(text):
    assert personal_data._spans_by_row(pa.array([text])).get(0, []) == spans_in(text)


@pytest.mark.parametrize("kind, written", OBFUSCATED_PII)
def test_obfuscated_span_offsets_match_original_text(kind, written):
    text = f"\U0001d400ﬁ\u200b three… see: {written}; thanks"
    assert (kind, written) in [
        (span.kind, text[span.start : span.end])
        for span in spans_in(text)
        if span.disguised
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at one.",
        "One or two of the nine dots",
        "un un un un un un un un un un un un un un",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert spans_in(text) == []


def test_adjacent_numbers_are_detected_separately():
    text = "+1 (555) 555-0109 192.0.2.177 4111111111111111 4111111111111111"
    matches = {text[span.start : span.end] for span in spans_in(text)}
    assert matches == {"+1 (555) 555-0109", "192.0.2.177", "4111111111111111"}


def test_very_long_words_and_numbers_take_linear_time():
    text = (
        " ".join(
            fragment * 100_000
            for fragment in ("a", "1", "a.", "@a", "+1 ", "one ", " ", "x at ")
        )
        + " bo@example.org"
    )
    assert [text[span.start : span.end] for span in spans_in(text)] == [
        "bo@example.org"
    ]


def test_detects_and_redacts_pii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "é bo [at] example.org, 192.0.2.1 or a dot b@example.org!",
    ]
    span_rows = collect_sorted_by_id(find_personal_data(documents(spark, texts)))
    assert [row.spans for row in span_rows[:-1]] == [[]] * len(EDGE_CASE_TEXTS)
    assert span_rows[-1].spans[0] == ("email", 2, 21, True)
    redacted_rows = collect_sorted_by_id(redact_personal_data(documents(spark, texts)))
    assert [row.text for row in redacted_rows] == [
        *EDGE_CASE_TEXTS,
        "é [EMAIL], [IP] or [EMAIL]!",
    ]


def test_detects_obfuscated_pii_without_surrounding_text(spark):
    cases = [
        ("email", f"ann at example{dot}org")
        for dot in ("[.]", "(.)", "{.}", "<.>", " [ . ] ")
    ]
    cases += [("ip", ".".join([octet] * 4)) for octet in ("ſix", "un sıx")]
    docs_df = documents(spark, [text for _, text in cases])
    actual_spans = [
        row.spans for row in collect_sorted_by_id(find_personal_data(docs_df))
    ]
    assert actual_spans == [[(kind, 0, len(text), True)] for kind, text in cases]
    assert [
        row.text for row in collect_sorted_by_id(redact_personal_data(docs_df))
    ] == [f"[{kind.upper()}]" for kind, _ in cases]


def test_query_reports_unobfuscated_spans(spark, medium_dir):
    doc_rows = collect_sorted_by_id(
        spark.read.parquet(f"{medium_dir}/documents.parquet")
    )
    for row, document in zip(
        collect_sorted_by_id(queries.personal_data_spans(spark, medium_dir)),
        doc_rows,
        strict=True,
    ):
        expected_spans = reference_pii_spans(document.text)
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert {":".join(map(str, span)) for span in expected_spans} <= set(
            row.spans.split(",")
        )
