"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with vectorized batch search."""

import numpy as np

from tastemill.llm.arrays import run_start_mask

SAMPLE_STEP = 16


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = np.cumulative_sum(
            np.bitwise_count(self.words), dtype=np.int64, include_initial=True
        )
        self.n_zeros = len(bits) - self.before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_bits_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self.before[word_indices] + np.bitwise_count(
            self.words[word_indices] & low_bits_mask
        )

    def sorted_place(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map each (position, bit) pair to its position after a stable partition with zeros before ones."""
        ones = self.rank(positions)
        return np.where(bits, self.n_zeros + ones, positions - ones)


class WaveletTree:
    """Answers symbol rank queries over a sequence, using one bit vector per tree level.

    Each level partitions the sequence by one bit, least significant first, so it is stably sorted after the last.
    A traversal therefore ends at the number of smaller symbols plus the rank, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & 1 << level != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus equal ones before each position. Defaults to the symbols at ``positions``."""
        for level, bit_vector in enumerate(self.levels):
            positions = bit_vector.sorted_place(
                positions,
                bit_vector.at(positions) if symbols is None else symbols >> level & 1,
            )
        return positions


class FmIndex:
    """Finds phrases in a sequence of positive integers using its Burrows-Wheeler transform and sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self.n_rows = len(text)
        self.preceding = WaveletTree(text[suffixes - 1])
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and the number of occurrences of each phrase ``symbols[end - length:end]``.

        Runs backward search on all phrases in lockstep, dropping each once its suffix range is empty. Symbols that
        don't occur in the indexed sequence must be passed as negative numbers.
        """
        rows = np.tile([[0], [self.n_rows]], len(ends))
        pending, step = np.arange(len(ends)), 0
        while len(
            pending := pending[
                (lengths[pending] > step) & (rows[0, pending] < rows[1, pending])
            ]
        ):
            step += 1
            query_symbols = symbols[ends[pending] - step]
            rows[:, pending] = self.preceding.descend(
                rows[:, pending], query_symbols
            ) * (query_symbols > 0)
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] += self.samples[
                self.sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self.preceding.descend(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique 0 sentinel.

    Uses prefix doubling: each pass doubles the compared length and sorts only the suffixes that are still tied.
    """
    order = np.arange(len(text))
    tied = np.arange(len(text))
    ranks, prefix_length = text.astype(np.int64), 1
    while len(tied):
        starts = order[tied]
        keys = ranks[starts] << 32 | ranks.take(starts + prefix_length, mode="clip")
        sort_indices = np.argsort(keys)
        starts = starts[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        order[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        prefix_length *= 2
    return order
