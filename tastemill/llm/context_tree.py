"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is coded as eight binary decisions. Each decision, identified by the preceding bits of the byte, has a tree
whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node averages its own Krichevsky-Trofimov (KT)
estimate and the product of its children's probabilities, which gives a mixture over all prunings of the tree.

These probabilities don't depend on the order of the training bytes, so the model needs only n-gram counts, where an
n-gram is a byte with its full context. The trees are partitioned into branches by the last two context bytes. The
branches are weighted in parallel; each has at most ``256 ** (depth - 1)`` n-grams, regardless of the corpus. Only the
trunk (the levels above the branches) is sent to every task, and it has a fixed size of 2 MB.

An n-gram is packed into an integer with the predicted byte in the highest position, followed by the context from
newest byte to oldest. A node key has the decision in place of the predicted byte, so dropping its lowest byte gives
its parent's key.

Texts are never truncated. Each input row produces one output row, so duplicates are preserved and empty input gives
empty output. Only the columns in ``keep`` pass through, and a result column replaces one of the same name.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from tastemill.frames import with_sql_columns, union_by_name, aggregate_by, task_count
from tastemill.functions.arrays import expand_ranges
from tastemill.llm.blocks import ID_ONLY, Block, expand_passthrough
from tastemill.llm.frequencies import (
    MAX_BROADCAST_KEYS,
    KeyCounts,
    count_keys,
    sum_over_keys,
)

DEPTH = 4
BRANCH_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_TASK = (20_000, 500_000)

# This byte never occurs in UTF-8. It terminates each text and pads the context before its start.
BOUNDARY_BYTE = 0xFF


@dataclass(frozen=True)
class _Level:
    """The sorted node keys at one depth, with their counts of zeros and ones and their weights."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        counts: Sequence[np.ndarray],
        log_children: np.ndarray | None = None,
    ) -> "_Level":
        """Sum the counts and child log probabilities by node. If ``log_children`` is None, the nodes are leaves."""
        nodes, inverse = np.unique(nodes, return_inverse=True)
        counts = np.stack(
            [np.bincount(inverse, bit_counts, len(nodes)) for bit_counts in counts]
        )
        log_kt = _log_kt_estimate(*counts)
        if log_children is None:
            return cls(nodes, counts, log_kt, np.ones(len(nodes)))
        log_sum = np.logaddexp(log_kt, np.bincount(inverse, log_children, len(nodes)))
        return cls(nodes, counts, log_sum - math.log(2), np.exp(log_kt - log_sum))

    def parents(self) -> "_Level":
        return self.of(self.nodes >> 8, self.counts, self.log_weighted)

    def mixed(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Mix each bit's KT estimate at its node with ``child_probs``. Unseen nodes keep the child probability."""
        if not len(self.nodes):
            return child_probs
        indices = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        estimate = (self.counts[bits, indices] + 0.5) / (
            self.counts[:, indices].sum(axis=0) + 1
        )
        weight = np.where(self.nodes[indices] == nodes, self.own_share[indices], 0)
        return weight * estimate + (1 - weight) * child_probs


@dataclass(frozen=True)
class ContextTree:
    """A fitted model: the counts of all training n-grams, and the tree levels at depths 1 and 0."""

    depth: int
    grams: KeyCounts
    trunk: tuple[_Level, _Level]

    def score(
        self,
        documents: DataFrame,
        keep: Sequence[str] = ID_ONLY,
        broadcast_keys: int = MAX_BROADCAST_KEYS,
    ) -> DataFrame:
        """Compute ``score`` (log10 probability), ``code_bits`` and ``bits_per_byte`` for each text.

        Every byte is predicted from the training counts alone, so texts are scored independently. The end-of-text
        marker counts as one extra byte, and is the only byte scored for a null or empty text.
        """
        frequent_ngrams = self.grams.most_frequent(broadcast_keys)
        sums_df = sum_over_keys(
            documents,
            partial(_extract_ngrams, depth=self.depth),
            self._code_lengths,
            frequent_ngrams,
            keep,
        )
        scores_df = with_sql_columns(
            sums_df, score="-code_bits * log10(2)", bits_per_byte="code_bits / n_keys"
        )
        return expand_passthrough(scores_df, "score", "code_bits", "bits_per_byte")

    def _code_lengths(self, keys_df: DataFrame) -> DataFrame:
        """Compute ``code_bits`` for the distinct n-grams in column ``key``, including those unseen in training."""
        depth, trunk = self.depth, self.trunk

        def compute_code_bits(branches: pa.Table) -> pa.Table:
            ngrams = branches["key"].to_numpy()
            counts = branches["n"].to_numpy()
            is_query = counts == 0
            code_bits = np.zeros(is_query.sum())
            for nodes, bits, levels in _weighted_branches(ngrams, counts, depth):
                probability = np.full(len(code_bits), 0.5)
                for height, level in enumerate([*levels, *trunk]):
                    probability = level.mixed(
                        nodes[is_query] >> 8 * height, bits[is_query], probability
                    )
                code_bits -= np.log2(probability)
            return pa.table({"key": ngrams[is_query], "code_bits": code_bits})

        ngrams_df = union_by_name([self.grams.table, with_sql_columns(keys_df, n="0L")])
        return _group_by_branch(ngrams_df, depth, self.grams.n_keys).applyInArrow(
            compute_code_bits, "key bigint, code_bits double"
        )


def fit_context_tree(training_df: DataFrame, depth: int = DEPTH) -> ContextTree:
    """Fit a model on all bytes of the ASCII-lowercased texts. With no training data, every byte costs eight bits."""
    if not BRANCH_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(
            f"The depth must be from {BRANCH_DEPTH} to {MAX_DEPTH} bytes, not {depth}"
        )

    def compute_branch_roots(branches: pa.Table) -> pa.Table:
        weighted = _weighted_branches(
            branches["key"].to_numpy(), branches["n"].to_numpy(), depth
        )
        column_sets = (
            [roots.nodes >> 8, *roots.counts, roots.log_weighted]
            for _, _, (*_, roots) in weighted
        )
        return pa.concat_tables(
            pa.table(columns, ["node", "zeros", "ones", "log_children"])
            for columns in column_sets
        )

    ngram_counts = count_keys(training_df, partial(_extract_ngrams, depth=depth))
    schema = "node bigint, zeros double, ones double, log_children double"
    children_df = _group_by_branch(
        ngram_counts.table, depth, ngram_counts.n_keys
    ).applyInArrow(compute_branch_roots, schema)
    sums_df = aggregate_by(
        children_df,
        ["node"],
        zeros="sum(zeros)",
        ones="sum(ones)",
        log_children="sum(log_children)",
    )
    nodes, zeros, ones, log_children = (
        values.to_numpy() for values in sums_df.toArrow().columns
    )
    root_children = _Level.of(nodes, (zeros, ones), log_children)
    return ContextTree(depth, ngram_counts, (root_children, root_children.parents()))


def _extract_ngrams(block: Block, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram of every byte and end-of-text marker, with per-text offsets."""
    padded = np.insert(
        np.frombuffer(block.lowered().data, np.uint8),
        np.repeat(block.bounds, depth),
        BOUNDARY_BYTE,
    )
    sliding_windows = np.ndarray(
        len(padded), "<i8", padded.tobytes() + bytes(8), strides=(1,)
    )
    text_indices = np.arange(len(block.bounds))
    positions = expand_ranges(
        (block.bounds + depth * text_indices)[:-1], np.diff(block.bounds) + 1
    )
    return (
        sliding_windows[positions] & (256 ** (depth + 1) - 1),
        block.bounds + text_indices,
    )


def _group_by_branch(ngrams_df: DataFrame, depth: int, n_ngrams: int) -> GroupedData:
    branch_key = shiftright("key", 8 * (depth - BRANCH_DEPTH)) % 256**BRANCH_DEPTH
    n_tasks = task_count(ngrams_df.sparkSession, n_ngrams, *GRAMS_PER_TASK)
    return ngrams_df.withColumn(
        "task", pmod(xxhash64(branch_key), lit(n_tasks))
    ).groupBy("task")


def _weighted_branches(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """For each of a byte's eight decisions, yield every n-gram's leaf and bit, and the branch levels, leaves first."""
    target_bytes, contexts = np.divmod(ngrams, 256**depth)
    for shift in reversed(range(8)):
        bits = target_bytes >> shift & 1
        leaves = (256 + target_bytes) >> (shift + 1) << 8 * depth | contexts
        levels = [_Level.of(leaves, (counts * (1 - bits), counts * bits))]
        for _ in range(depth - BRANCH_DEPTH):
            levels.append(levels[-1].parents())
        yield leaves, bits, levels


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(
        map(math.lgamma, unique_values.tolist()), float, len(unique_values)
    )[inverse]
