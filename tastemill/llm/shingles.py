"""Word shingle sets, with b-bit MinHash signatures and exact intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tastemill.functions.arrays import mix64
from tastemill.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    run_start_mask,
)
from tastemill.llm.blocks import SPLIT_ON_WHITESPACE, Block

CELLS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, stored as a ragged array of 64-bit hashes."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build ASCII-lowercased shingles of ``width`` words. Shorter texts yield one shingle, or none if blank."""
        words = Block.of(texts).lowered().words(SPLIT_ON_WHITESPACE)
        word_hashes = words.hashes()
        remaining = words.remaining()
        ngram_hashes = word_hashes
        for distance in range(1, width):
            ngram_hashes = mix64(ngram_hashes) + np.roll(word_hashes, -distance) * (
                remaining > distance
            )
        is_shingle = (remaining >= width) | run_start_mask(
            offsets_to_row_indices(words.bounds)
        )
        hashes = ngram_hashes[is_shingle]
        offsets = lengths_to_offsets(row_sums(is_shingle, words.bounds))
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes) | run_start_mask(
            offsets_to_row_indices(offsets)
        )
        return cls(hashes[is_first], lengths_to_offsets(row_sums(is_first, offsets)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest for each set. Equal sets have equal digests."""
        prefix_sums = (
            np.cumulative_sum(mix64(self.hashes + salt), include_initial=True)
            for salt in (1, 2)
        )
        return [
            digest.tobytes()
            for digest in np.column_stack(
                [np.diff(sums[self.bounds]) for sums in prefix_sums]
            )
        ]

    def signatures(self, n_permutations: int, bits: int) -> np.ndarray:
        """Return each set's MinHash signature, keeping ``bits`` bits of the minimum hash under each permutation."""
        non_empty = self.sizes > 0
        starts = self.bounds[:-1][non_empty]
        values = (mix64(self.hashes) >> 32).astype(np.uint32)
        coefficients = (
            mix64(np.arange(2 * n_permutations, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(n_permutations, 2)
            | 1
        )
        min_hashes = np.zeros((n_permutations, len(non_empty)), np.uint64)
        permuted = np.empty_like(values)
        for i, (multiplier, increment) in enumerate(coefficients):
            np.add(
                np.multiply(values, multiplier, out=permuted), increment, out=permuted
            )
            min_hashes[i, non_empty] = np.minimum.reduceat(permuted, starts)
        return (mix64(min_hashes.T) >> 64 - bits).astype(np.int16)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes.

        Shingles that occur in only one set are skipped, so only the off-diagonal entries are valid.
        """
        order = np.argsort(self.hashes)
        is_first = run_start_mask(self.hashes[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        set_ids = offsets_to_row_indices(self.bounds)[order[is_shared]]
        shingle_ids = np.cumsum(is_first[is_shared]) - 1
        n_sets = len(self.sizes)
        n_shared = shingle_ids.max(initial=-1) + 1
        overlaps = np.zeros((n_sets, n_sets), np.int64)
        chunk_size = CELLS_PER_CHUNK // n_sets
        for start in range(0, n_shared, chunk_size):
            chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
            incidence = np.zeros(
                (n_sets, min(chunk_size, n_shared - start)), np.float32
            )
            incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return overlaps
