"""Score toxicity with logistic regression trained by FTRL-Proximal (McMahan et al., 2013).

The features are word unigrams, bigrams and one-skip bigrams, hashed into a fixed number of buckets. Each bucket has
its own learning rate, and the L1 penalty leaves most weights at exactly zero. The model stores only the nonzero
weights and its size is bounded by the bucket count, so scoring takes a broadcast and a single pass over the texts.

Texts are never truncated. Each input row produces one output row, so duplicates are preserved and empty input gives
empty output. Only the columns in ``keep`` pass through, and a result column replaces one of the same name.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tastemill.frames import with_sql_columns, union_by_name, aggregate_by
from tastemill.functions.arrays import expand_ranges, mix64
from tastemill.llm.arrays import ragged_to_list_array, offsets_to_row_indices
from tastemill.llm.blocks import (
    SPLIT_ON_PUNCTUATION,
    ID_ONLY,
    Block,
    Kernel,
    map_texts,
    packed,
    expand_passthrough,
)
from tastemill.workspace import stage_with_metrics

HASH_BITS = 22
N_BUCKETS = 1 << HASH_BITS
EXAMPLES_PER_LABEL = 8_000
FEATURES_PER_LEARNER = 20_000_000
INITIAL_BIAS = -1.0

# Distances between the words of a pair. Pairs use the odd buckets and get half the feature value, because they are
# rarer and noisier than unigrams.
PAIR_DISTANCES = (1, 2)
PAIR_VALUE = 0.5

# A feature saturates at one occurrence per this many words, so length alone doesn't inflate a text's score.
WORDS_PER_OCCURRENCE = 400

# Longer texts are also scored in sliding-window passages, short enough for every feature to get its full value.
PASSAGE_WORDS = WORDS_PER_OCCURRENCE
PASSAGE_STRIDE = PASSAGE_WORDS // 2

# Sentinel bucket for each learner's intercept. It sorts before all feature buckets.
_BIAS_BUCKET = -1

# A training example: (bucket indices, feature values, label).
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    A bucket's learning rate is ``alpha / (beta + norm of its past gradients)``. The L1 threshold is
    ``l1 * sqrt(epoch)``. Clean examples are weighted by ``clean_weight``, because toxic is the minority class.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 1.0
    epochs: int = 6
    clean_weight: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: the buckets with nonzero weights, those weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, keep: Sequence[str] = ID_ONLY) -> DataFrame:
        """Return each text's toxicity probability ``score``, and ``predicted``, which is 1 if ``score >= 0.5``.

        The score is the maximum over the full text and its overlapping passages, so surrounding clean text can't
        dilute a toxic passage. A null or empty text has no features and is scored by the intercept alone.
        """
        model_broadcast = documents.sparkSession.sparkContext.broadcast(
            (self.slots, self.weights, self.bias)
        )

        def make_kernel() -> Kernel:
            active_buckets, active_weights, bias = model_broadcast.value
            weights = np.zeros(N_BUCKETS)
            weights[active_buckets] = active_weights
            bucket_mask = weights != 0

            def score_rows(hashes: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
                buckets, values, offsets = _features_from_hashes(
                    hashes, word_offsets, bucket_mask
                )
                return _sigmoid(
                    bias
                    + np.bincount(
                        offsets_to_row_indices(offsets),
                        weights[buckets] * values,
                        len(offsets) - 1,
                    )
                )

            def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
                words = _hash_words(texts)
                row_indices, *passages = _split_passages(*words)
                scores = score_rows(*words)
                np.maximum.at(scores, row_indices, score_rows(*passages))
                return scores, (scores >= 0.5).astype(np.int32)

            return predict

        return map_texts(documents, make_kernel, "score double, predicted int", keep)

    def reject(self, documents: DataFrame) -> DataFrame:
        """Filter out documents predicted to be toxic, preserving all columns."""
        scored_df = self.score(
            documents.select(packed(documents.columns), "text"), ["passed"]
        )
        return expand_passthrough(scored_df.filter("predicted = 0"))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Each class is downsampled by ID hash to at most ``examples_per_label`` documents, and the intercept is corrected
    for the sampling. FTRL is sequential, so the sample is sharded across enough learners to bound the number of
    features per learner, and their weights are averaged.

    Null and other labels are ignored, and a document with conflicting labels counts as toxic. With no training
    examples, the model predicts every text as clean.
    """
    valid_labels = aggregate_by(
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)"),
        ["doc_id"],
        toxic="max(toxic)",
    )
    valid_labels, label_counts = stage_with_metrics(
        valid_labels, clean="count_if(toxic = 0)", toxic="count_if(toxic = 1)"
    )
    sort_keys = (xxhash64("doc_id"), "doc_id")
    sampled_labels = union_by_name(
        valid_labels.filter(f"toxic = {label}")
        .orderBy(*sort_keys)
        .limit(examples_per_label)
        for label in (0, 1)
    )

    def featurize(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        buckets, values, offsets = extract_features(texts)
        return ragged_to_list_array(buckets, offsets), ragged_to_list_array(
            values, offsets
        )

    train_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = map_texts(
        train_df,
        lambda: featurize,
        "slots array<int>, values array<float>",
        ["doc_id", "toxic"],
    )
    model = _fit_averaged_model(examples, settings)
    downsampling_factors = {
        label: max(1, count / examples_per_label)
        for label, count in label_counts.items()
    }
    return replace(
        model,
        bias=model.bias
        + math.log(downsampling_factors["toxic"] / downsampling_factors["clean"]),
    )


def _fit_averaged_model(examples: DataFrame, settings: FtrlSettings) -> ToxicityModel:
    def fit_shard(shard: pa.Table) -> pa.Table:
        weights, bias = fit_ftrl(_table_to_examples(shard), settings)
        buckets = np.flatnonzero(weights)
        return pa.table(
            {
                "slot": np.append(buckets, _BIAS_BUCKET),
                "weight": np.append(weights[buckets], bias),
            }
        )

    examples, metrics = stage_with_metrics(examples, n_features="sum(size(slots) + 1)")
    if not metrics["n_features"]:
        return ToxicityModel(np.empty(0, int), np.empty(0), INITIAL_BIAS)
    sharded_df = with_sql_columns(
        examples,
        learner=f"pmod(hash(doc_id), {math.ceil(metrics['n_features'] / FEATURES_PER_LEARNER)})",
    )
    weights_df = sharded_df.groupBy("learner").applyInArrow(
        fit_shard, "slot bigint, weight double"
    )
    sums = (
        aggregate_by(weights_df, ["slot"], weight="sum(weight)", n_learners="count(*)")
        .toArrow()
        .sort_by("slot")
    )
    buckets, weights, n_learners = (column.to_numpy() for column in sums.columns)
    return ToxicityModel(
        buckets[1:], weights[1:] / n_learners[0], weights[0] / n_learners[0]
    )


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR layout, one row per text: bucket indices, values and row offsets."""
    return _features_from_hashes(*_hash_words(texts))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Block.of(texts).lowered().words(SPLIT_ON_PUNCTUATION)
    return words.hashes(), words.bounds


def _split_passages(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split long texts into overlapping passages and return their source row indices, word hashes and offsets.

    The last passage of each text is shifted back so that it is full length.
    """
    excess = np.diff(offsets) - PASSAGE_WORDS
    counts = np.where(excess > 0, (excess - 1) // PASSAGE_STRIDE + 2, 0)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[row_indices] + np.minimum(
        expand_ranges(np.zeros_like(counts), counts) * PASSAGE_STRIDE,
        excess[row_indices],
    )
    passage_hashes = hashes[np.add.outer(starts, np.arange(PASSAGE_WORDS))]
    return (
        row_indices,
        passage_hashes.ravel(),
        np.arange(len(row_indices) + 1) * PASSAGE_WORDS,
    )


def _features_from_hashes(
    hashes: np.ndarray, offsets: np.ndarray, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build features for each row of word hashes, optionally restricted to the buckets in ``bucket_mask``."""
    row_indices = offsets_to_row_indices(offsets)
    remaining = offsets[1:][row_indices] - np.arange(len(hashes))
    feature_keys = []
    for distance in (0, *PAIR_DISTANCES):
        ngram_hashes = (
            mix64(hashes + distance) + np.roll(hashes, -distance)
            if distance
            else hashes
        )
        buckets = 2 * (ngram_hashes >> 65 - HASH_BITS).view(np.int64) + bool(distance)
        mask = (
            remaining > distance
            if bucket_mask is None
            else (remaining > distance) & bucket_mask[buckets]
        )
        feature_keys.append(row_indices[mask] * N_BUCKETS + buckets[mask])
    unique_keys, counts = np.unique(np.concatenate(feature_keys), return_counts=True)
    row_indices, buckets = np.divmod(unique_keys, N_BUCKETS)
    frequencies = np.minimum(
        1, counts * WORDS_PER_OCCURRENCE / np.diff(offsets)[row_indices]
    )
    values = frequencies * np.where(buckets & 1, PAIR_VALUE, 1)
    return (
        buckets.astype(np.int32),
        values.astype(np.float32),
        np.searchsorted(row_indices, np.arange(len(offsets))),
    )


def fit_ftrl(
    examples: Sequence[Example], settings: FtrlSettings
) -> tuple[np.ndarray, float]:
    """Run FTRL-Proximal and return the dense weight vector and the intercept.

    In the paper's notation, ``z`` is a bucket's gradient sum minus the proximal terms, and ``norm`` is sqrt(n).
    """
    z_values = np.zeros(N_BUCKETS)
    norms = np.zeros(N_BUCKETS)
    bias, bias_norm = INITIAL_BIAS, 0.0

    def compute_weights(z: np.ndarray, norm: np.ndarray, epoch: int) -> np.ndarray:
        threshold = settings.l1 * math.sqrt(epoch)
        return (
            (z.clip(-threshold, threshold) - z)
            * settings.alpha
            / (settings.beta + norm)
        )

    rng = np.random.default_rng(0)
    for epoch in range(1, settings.epochs + 1):
        for buckets, values, label in map(
            examples.__getitem__, rng.permutation(len(examples))
        ):
            z, norm = z_values[buckets], norms[buckets]
            weights = compute_weights(z, norm, epoch)
            error = (_sigmoid(bias + weights @ values) - label) * (
                1 if label else settings.clean_weight
            )
            gradient = error * values
            norms[buckets] = new_norm = np.sqrt(norm**2 + gradient**2)
            z_values[buckets] = (
                z + gradient - (new_norm - norm) / settings.alpha * weights
            )
            bias_norm = math.hypot(bias_norm, error)
            bias -= error / (settings.beta + bias_norm)
    return compute_weights(z_values, norms, settings.epochs), bias


def _table_to_examples(table: pa.Table) -> list[Example]:
    """Convert rows to zero-copy examples, sorted by ``doc_id`` so that their order doesn't depend on the shuffle."""
    keyed_examples = []
    for batch in table.to_batches():
        buckets = batch["slots"].values.to_numpy()
        values = batch["values"].values.to_numpy()
        row_slices = starmap(slice, pairwise(batch["slots"].offsets.to_pylist()))
        for doc_id, row_slice, label in zip(
            batch["doc_id"].to_pylist(), row_slices, batch["toxic"].to_pylist()
        ):
            keyed_examples.append(
                (doc_id, (buckets[row_slice], values[row_slice], label))
            )
    return [example for _, example in sorted(keyed_examples, key=itemgetter(0))]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
