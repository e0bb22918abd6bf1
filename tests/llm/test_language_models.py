import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tastemill.llm import context_tree, queries
from tastemill.llm.context_tree import fit_context_tree
from tastemill.llm.word_baseline import baseline_scores
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_lowercase_words,
    generate_words,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_words(seed, 40)) for seed in range(6)),
]
TEXTS_TO_SCORE = [
    *EDGE_CASE_TEXTS,
    " ".join(generate_words(1, 40)),
    " ".join(generate_words(99, 40)),
    "Never Seen ‽",
]


def iter_bits_with_context(text, depth):
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - depth : offset][::-1], int(bits[n]))
            for n in range(8)
        )


def reference_code_bits(training_texts, texts, depth):
    """Return each text's code length under context tree weighting (CTW).

    Each bit costs the decrease in the root's weighted log2 probability if that bit were added to the training data.
    """
    events_by_prefix = defaultdict(list)
    for text in training_texts:
        for prefix, context, bit in iter_bits_with_context(text, depth):
            events_by_prefix[prefix].append((context, bit))

    @cache
    def weighted_log_prob(events, level):
        counts = [0, 0]
        log_kt = 0.0
        children = defaultdict(list)
        for context, bit in events:
            log_kt += math.log2((counts[bit] + 0.5) / (sum(counts) + 1))
            counts[bit] += 1
            children[context[level : level + 1]].append((context, bit))
        if level == depth:
            return log_kt
        log_children = sum(
            weighted_log_prob(tuple(child_events), level + 1)
            for child_events in children.values()
        )
        return (
            max(log_kt, log_children)
            + math.log2(1 + 2 ** -abs(log_kt - log_children))
            - 1
        )

    def bit_cost(prefix, context, bit):
        return weighted_log_prob(
            tuple(events_by_prefix[prefix]), 0
        ) - weighted_log_prob((*events_by_prefix[prefix], (context, bit)), 0)

    return [
        sum(bit_cost(*event) for event in iter_bits_with_context(text, depth))
        for text in texts
    ]


@pytest.mark.parametrize("depth, broadcast_keys", [(2, 0), (4, 30)])
def test_code_lengths_match_reference_ctw_recursion(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(context_tree, "GRAMS_PER_TASK", (50, 100))
    model = fit_context_tree(documents(spark, TRAINING_TEXTS), depth)
    rows = collect_sorted_by_id(
        model.score(documents(spark, TEXTS_TO_SCORE), broadcast_keys=broadcast_keys)
    )
    expected = reference_code_bits(TRAINING_TEXTS, TEXTS_TO_SCORE, depth)
    assert [row.code_bits for row in rows] == pytest.approx(expected)
    assert [row.score for row in rows] == pytest.approx(
        [-bits * math.log10(2) for bits in expected]
    )
    assert rows[3].bits_per_byte == pytest.approx(expected[3] / len("one."))
    assert model.grams.most_frequent(broadcast_keys).count() <= broadcast_keys


def test_untrained_tree_uses_eight_bits_per_byte_on_long_text(spark):
    rows = collect_sorted_by_id(
        fit_context_tree(documents(spark, [])).score(
            documents(spark, [None, "abc " * 300_000])
        )
    )
    assert [row.code_bits for row in rows] == pytest.approx([8, 8 * 1_200_001])


def test_rejects_invalid_depth(spark):
    with pytest.raises(ValueError, match="depth"):
        fit_context_tree(documents(spark, []), depth=7)


@pytest.mark.parametrize("broadcast_keys", [5, 10_000])
def test_baseline_scores_match_smoothed_unigram_model(spark, broadcast_keys):
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = collect_sorted_by_id(
        baseline_scores(
            documents(spark, TRAINING_TEXTS),
            documents(spark, TEXTS_TO_SCORE),
            broadcast_keys=broadcast_keys,
        )
    )
    for row, text in zip(rows, TEXTS_TO_SCORE, strict=True):
        token_freqs = [counts[token] for token in [*split_lowercase_words(text), None]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_freqs),
            sum(map(bool, token_freqs)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_freqs)
        )


def test_held_out_documents_compress_well(spark, small_dir):
    rows = collect_sorted_by_id(queries.language_model_scores(spark, small_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(row.doc_id).encode()) % 5 == 1 for row in rows
    ]
    bits_per_byte = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert bits_per_byte[len(bits_per_byte) // 2] < 2.6
