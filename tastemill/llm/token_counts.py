"""Count WordPiece tokens without materializing them, using the LinMaxMatch automaton (Song et al., 2021).

WordPiece tokenizers repeatedly take the longest matching piece. A naive implementation rescans bytes after every
piece. Here each node of the vocabulary trie precomputes what happens on a mismatch: how many pieces are emitted, and
the node at which matching resumes. Each byte is therefore read only once.

Texts are never truncated. Each input row produces one output row, so duplicates are preserved and empty input gives
empty output. Only the columns in ``keep`` pass through, and a result column replaces one of the same name.
"""

import string
from collections import deque
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.llm.arrays import BoundedCache, row_sums
from tastemill.llm.blocks import (
    ID_ONLY,
    WHITE_SPACE,
    Block,
    Kernel,
    build_byte_classes,
    map_texts,
)
from tastemill.llm.byte_pairs import read_ranks

SPLIT_WORDS_AND_PUNCTUATION = build_byte_classes(
    WHITE_SPACE, lone=string.punctuation.encode()
)

WORD_START, INSIDE_WORD, DEAD_END = 0, 1, -1


class WordPieces(NamedTuple):
    """A vocabulary of word-initial and continuation pieces, encoded as UTF-8."""

    initial: set[bytes]
    continuing: set[bytes]


def read_word_pieces(path: str) -> WordPieces:
    """Read a vocabulary with one piece per line, where ``##`` marks continuation pieces, or a ``.tiktoken`` file.

    In a ``.tiktoken`` file, tokens with a leading space are word-initial and all others are continuation pieces.
    Any single byte can be either.
    """
    if path.endswith(".tiktoken"):
        tokens = read_ranks(path).keys()
        initial = {token for token in tokens if token.startswith(b" ")}
        return WordPieces(
            {token[1:] for token in initial} | {bytes([byte]) for byte in range(256)},
            tokens - initial,
        )
    lines = set(Path(path).read_bytes().splitlines())
    continuations = {line for line in lines if line.startswith(b"##")}
    return WordPieces(lines - continuations, {line[2:] for line in continuations})


def count_tokens(
    documents: DataFrame, pieces: WordPieces, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Compute ``n_words``, ``n_tokens`` and ``n_unknown`` for each text, in one pass without a shuffle.

    Words are split on ASCII whitespace, and each ASCII punctuation character is a separate word. Case is preserved.
    A word that greedy matching can't tokenize counts as one unknown token. All counts are zero for null or empty text.
    """
    matcher_broadcast = documents.sparkSession.sparkContext.broadcast(
        tuple(LongestMatch.build(pieces))
    )

    def make_kernel() -> Kernel:
        cache = BoundedCache(LongestMatch(*matcher_broadcast.value).count)

        def count_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words = Block.of(texts).words(SPLIT_WORDS_AND_PUNCTUATION)
            word_ids, unique_words = words.numbered()
            n_pieces = np.fromiter(
                map(cache.__getitem__, unique_words.to_numpy(zero_copy_only=False)), int
            )[word_ids]
            n_unknown = row_sums(n_pieces == 0, words.bounds)
            return (
                np.diff(words.bounds),
                row_sums(n_pieces, words.bounds) + n_unknown,
                n_unknown,
            )

        return count_batch

    return map_texts(
        documents,
        make_kernel,
        "n_words bigint, n_tokens bigint, n_unknown bigint",
        keep,
    )


class LongestMatch(NamedTuple):
    """A trie stored as ``children[node << 8 | byte]``, with each node's failure link and failure pop count."""

    children: dict[int, int]
    failures: list[int]
    popped: list[int]

    @classmethod
    def build(cls, pieces: WordPieces) -> "LongestMatch":
        """Build the trie, then compute failure links breadth-first, since each link points to a shallower node."""
        trie, terminal_nodes = [{}, {}], set()
        for root, vocabulary in zip((WORD_START, INSIDE_WORD), pieces):
            for piece in sorted(vocabulary):
                node = root
                for byte in piece:
                    node = trie[node].setdefault(byte, len(trie))
                    if node == len(trie):
                        trie.append({})
                terminal_nodes.add(node)

        failure_links = [DEAD_END] * len(trie)
        pop_counts = [0] * len(trie)
        queue = deque([WORD_START, INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            queue += trie[parent].values()
            for byte, node in trie[parent].items():
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = INSIDE_WORD, 1
                    continue
                fallback = failure_links[parent]
                n_popped = pop_counts[parent]
                while fallback != DEAD_END and byte not in trie[fallback]:
                    fallback, n_popped = (
                        failure_links[fallback],
                        n_popped + pop_counts[fallback],
                    )
                if fallback != DEAD_END:
                    failure_links[node], pop_counts[node] = (
                        trie[fallback][byte],
                        n_popped,
                    )
        children = {
            node << 8 | byte: child
            for node, edges in enumerate(trie)
            for byte, child in edges.items()
        }
        return cls(children, failure_links, pop_counts)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching can't tokenize it."""
        children, failure_links, pop_counts = self
        node, n_pieces = WORD_START, 0
        for byte in word:
            while (child := children.get(node << 8 | byte)) is None:
                node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
                if node == DEAD_END:
                    return 0
            node = child
        while node not in (INSIDE_WORD, DEAD_END):
            node, n_pieces = failure_links[node], n_pieces + pop_counts[node]
        return n_pieces if node == INSIDE_WORD else 0
