import math
import random
import re
from collections import Counter

import pytest

from tastemill.llm.quality import QualityRules, evaluate_quality
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_df,
    generate_words,
)

SCHEMA = "doc_id bigint, lang string, text string"


def run_quality_checks(spark, rows, rules=QualityRules()):
    return collect_sorted_by_id(
        evaluate_quality(
            make_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA),
            rules,
        )
    )


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_base_counts_match_brute_force(spark):
    rng, fragments = random.Random(3), [
        "a",
        "b",
        "A",
        "#<",
        "é\U0001f600",
        " ",
        " ",
        "\n",
        "\r",
        "\u2028",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(0, 900, 15)),
        " ".join(generate_words(0, 150_000)),
    ]
    for row, text in zip(
        run_quality_checks(spark, [(None, text) for text in texts]), texts, strict=True
    ):
        assert row[1:7] == reference_quality_counts(text or "") and not (
            row.kept and row.base_failed
        )


def test_jensen_shannon_distances_match_hand_computed_values(spark):
    rules = QualityRules(min_words=2, n_common_words=1, min_reference_words=1)
    letters_row, digits_row, _, short_row = run_quality_checks(
        spark, [("x", "aa aa"), ("x", "11 22"), ("x", "11 22"), ("x", "aa")], rules
    )
    # All of each text's words and 80% of its characters fall in a bin where the reference has half as much mass.
    divergence = (math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2
    assert (
        letters_row.word_distance
        == digits_row.word_distance
        == pytest.approx(math.sqrt(divergence))
    )
    assert letters_row.character_distance == pytest.approx(math.sqrt(0.8 * divergence))
    assert (short_row.word_distance, short_row.character_distance, short_row.kept) == (
        None,
        None,
        False,
    )


def test_rejects_corrupted_and_wrong_language_text_and_keeps_clean_prose(spark):
    clean_rows = [
        ("x", " ".join(generate_words(seed, 60 + 10 * seed))) for seed in range(80)
    ]
    rare_language_rows = [("rare", " ".join(generate_words(1, 80, "pqrs")))]
    # Deliberately corrupted prose, plus text in another synthetic language with the wrong language label.
    words = generate_words(500, 300)
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        "-42 ".join(words),
        " ".join(generate_words(7, 300, "defghijk")),
    ]
    rows = run_quality_checks(
        spark,
        [
            *clean_rows,
            *rare_language_rows,
            *(("x", text) for text in low_quality_texts),
        ],
    )
    assert [row.kept for row in rows] == [True] * 81 + [False] * 4
    assert (
        not any(row.base_failed for row in rows) and rows[80].character_distance is None
    )
