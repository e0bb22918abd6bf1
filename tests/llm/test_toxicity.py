import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tastemill.llm import queries, toxicity
from tastemill.llm.toxicity import (
    FtrlSettings,
    extract_features,
    fit_toxicity_model,
    fit_ftrl,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    generate_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def labelled_text(number):
    """Generate a synthetic text that is toxic when `number` is a multiple of 4.

    Every text contains "you" and "turnip", but they are toxic only as a skip-gram with one word between them.
    """
    words = generate_words(number, 30)
    words[5], words[7 if number % 4 == 0 else 20] = "you", "turnip"
    return " ".join(words)


def test_ftrl_matches_per_coordinate_update_rule():
    settings = FtrlSettings(alpha=0.5, l1=0.1, epochs=3)
    example = (np.array([3, 8], np.int32), np.array([1, 0.25], np.float32), 1)
    z = defaultdict(float)
    n = defaultdict(float)
    bias = -1.0
    bias_n = 0.0

    def compute_weight(index, l1):
        learning_rate = settings.alpha / (settings.beta + math.sqrt(n[index]))
        return (
            0.0
            if abs(z[index]) <= l1
            else -learning_rate * (z[index] - math.copysign(l1, z[index]))
        )

    for epoch in (1, 2, 3):
        weights = {index: compute_weight(index, 0.1 * epoch**0.5) for index in (3, 8)}
        error = 1 / (1 + math.exp(-bias - weights[3] - weights[8] / 4)) - 1
        for index, gradient in ((3, error), (8, error / 4)):
            z[index] += (
                gradient
                - (math.sqrt(n[index] + gradient**2) - math.sqrt(n[index]))
                / 0.5
                * weights[index]
            )
            n[index] += gradient**2
        bias_n += error**2
        bias -= error / (1 + math.sqrt(bias_n))
    fitted_weights, fitted_bias = fit_ftrl([example], settings)
    assert [*fitted_weights[[3, 8]], fitted_bias] == pytest.approx(
        [compute_weight(3, 0.1 * 3**0.5), compute_weight(8, 0.1 * 3**0.5), bias]
    )


def test_features_ignore_case_and_punctuation_and_respect_document_boundaries():
    feature_indices, _, offsets = extract_features(
        pa.array(["A b, c!", None, "a b c", "d"])
    )
    assert list(offsets) == [0, 6, 6, 12, 13]
    assert list(feature_indices[:6]) == list(feature_indices[6:12])


@pytest.mark.parametrize("features_per_learner", [15_000, 1_000_000])
def test_learns_skip_gram_from_sample_regardless_of_partitioning(
    spark, monkeypatch, features_per_learner
):
    monkeypatch.setattr(toxicity, "FEATURES_PER_LEARNER", features_per_learner)
    docs_df = documents(
        spark, [*map(labelled_text, range(600)), *EDGE_CASE_TEXTS, "ba ko " * 300_000]
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(500)]
    labels = make_df(
        spark,
        [*labels, *labels[:9], (None, 1), (501, None), (502, 7), (9_999, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(docs_df, labels, examples_per_label=200)
    rows = collect_sorted_by_id(model.score(docs_df))
    assert [row.doc_id for row in rows if row.predicted] == list(range(0, 600, 4))
    assert (
        all(0 <= row.score <= 1 for row in rows) and rows[600].score == rows[601].score
    )
    assert len(model.slots) < 100
    assert model.reject(docs_df).count() == len(rows) - 150
    assert list(
        fit_toxicity_model(
            docs_df.repartition(5), labels, examples_per_label=200
        ).weights
    ) == list(model.weights)


def test_detects_toxic_passage_at_any_position_in_long_clean_text(spark):
    labels_df = make_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(500)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, list(map(labelled_text, range(500)))), labels_df
    )
    clean_words = generate_words(1_000, 20_000)
    cases = [(20_000, offset) for offset in (0, 194, 394, 9_994, 20_000)] + [
        (371, 371),
        (4_000, 2_000),
    ]
    toxic_texts = [
        " ".join(
            [*clean_words[:offset], labelled_text(0), *clean_words[offset:n_words]]
        )
        for n_words, offset in cases
    ]
    docs_df = documents(spark, [" ".join(clean_words), None, *toxic_texts])
    assert [row.predicted for row in collect_sorted_by_id(model.score(docs_df))] == [
        0,
        0,
    ] + [1] * len(toxic_texts)
    assert [row.doc_id for row in collect_sorted_by_id(model.reject(docs_df))] == [0, 1]


def test_model_trained_without_labels_keeps_all_documents(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert fit_toxicity_model(docs_df, make_df(spark, [], LABELS_SCHEMA)).reject(
        docs_df
    ).count() == len(EDGE_CASE_TEXTS)


def test_held_out_accuracy(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = (
        queries.toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.8 and positive_rate_by_label[0] < 0.01
