import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import decontamination
from tastemill.llm.decontamination import find_contamination, remove_contamination
from tastemill.llm.fm_index import FmIndex, suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    generate_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
symbols = st.integers(1, 3)


@settings(max_examples=300, deadline=None)
@given(st.lists(symbols, max_size=150), st.lists(symbols, min_size=1, max_size=5))
def test_fm_index_finds_all_occurrences(text, phrase):
    assert list(suffix_array(np.array([*text, 0]))) == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    index = FmIndex(np.array(text))
    query = [symbol if symbol in text else -1 for symbol in phrase]
    [first], [count] = index.search(
        np.array(query), np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def brute_force_contamination(text, items, window_words):
    def tokenize(raw_text):
        return [
            word.encode().lower() for word in re.findall(WORD_PATTERN, raw_text or "")
        ]

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(window_words, len(item_words))
        windows = (
            [
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
            ]
            if item_words
            else []
        )
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in windows
        ):
            hit_positions |= set(range(start, start + size))
            matched_ids |= {item_id} - {None}
    return len(words), hit_positions, sorted(matched_ids)


@pytest.mark.parametrize("part_bytes", [150, 1 << 20])
def test_contamination_matches_brute_force_regardless_of_benchmark_part_size(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", part_bytes)
    rng = random.Random(2)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "c1"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [
        *enumerate(generate_text(n) for n in (3, 4, 6, 9, 12, 12)),
        (6, None),
        (7, "?"),
        (None, "la la"),
    ]
    items += [items[3], (9, "two words"), (10, items[3][1]), (11, "one two")]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng.randrange(60)) for _ in range(60))]
    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts), make_df(spark, items, ITEMS_SCHEMA), window_words=4
        )
    )
    for row, text in zip(rows, texts, strict=True):
        n_words, hit_positions, matched_ids = brute_force_contamination(text, items, 4)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            matched_ids,
        )
        assert [
            position
            for span in row.spans
            for position in range(span.first_word, span.end_word)
        ] == sorted(hit_positions)
        words = list(re.finditer(WORD_PATTERN, text or ""))
        for span in row.spans:
            assert (span.start, span.end) == (
                words[span.first_word].start(),
                words[span.end_word - 1].end(),
            )
            assert span.end_word not in hit_positions


def test_removes_only_contaminated_passages_even_from_long_texts(spark):
    passage = " ".join(f"W{i}" for i in range(12))
    filler = " ".join(generate_words(0, 200_000))
    benchmark_df = make_df(
        spark, [("q1", passage.lower())], "item_id string, text string"
    )
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, f"{filler} «, {passage}. End", f"({passage})"]
    )
    cleaned_df = remove_contamination(docs_df, benchmark_df)
    assert [row.text for row in collect_sorted_by_id(cleaned_df)] == [
        *EDGE_CASE_TEXTS,
        f"{filler} «, […]. End",
    ]


def test_empty_benchmark_produces_no_matches(spark):
    rows = find_contamination(
        documents(spark, EDGE_CASE_TEXTS), make_df(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert [(row.n_hit, row.spans, row.item_ids) for row in rows] == [
        (0, [], [])
    ] * len(EDGE_CASE_TEXTS)
