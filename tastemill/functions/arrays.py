"""Helpers for the numpy code that runs on executors. A *run* is a sequence of equal values in a sorted vector."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.scores import SCORE_SCALE

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a vector, or a non-empty column of equal-length lists to a matrix."""
    if pa.types.is_list(column.type):
        return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
    return column.to_numpy()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Pickle named arrays into one binary value, to be read by a later task of the same job."""
    return pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)


def deserialize_arrays(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[dict[str, np.ndarray]]:
    """Unpickle the named arrays in each value of a binary column."""
    return (pickle.loads(value.as_buffer()) for value in column)


def lookup_indices(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each value in the distinct ``ids``, or -1 if it is absent."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(ids))
        .fill_null(-1)
        .to_numpy()
        .astype(np.intp)
    )


def factorize_ids(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices. Fast for low-cardinality input."""
    ids = np.sort(pc.unique(pa.array(values)).to_numpy())
    return ids, lookup_indices(values, ids)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, start + 1, ...`` of each range."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all keys are constant."""
    is_run_start = np.ones(len(keys[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def factorize_bounded_keys(
    keys: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices, for keys in ``[0, upper_bound)``."""
    if upper_bound > 16 * len(keys):
        return np.unique(keys, return_inverse=True)
    is_present = np.zeros(upper_bound, dtype=bool)
    is_present[keys] = True
    unique_keys = np.flatnonzero(is_present)
    key_to_index = np.empty(upper_bound, dtype=np.intp)
    key_to_index[unique_keys] = np.arange(len(unique_keys))
    return unique_keys, key_to_index[keys]


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Quantize scores to integers with nine-decimal precision, matching ``scores.quantize_score`` in SQL."""
    return np.floor(scores.astype(np.float64, copy=False) * SCORE_SCALE + 0.5).astype(
        np.int64
    )


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, k: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of the ``k`` highest scores in each run of ``groups``.

    Ties go to the lower index. Run, score and index are packed into one integer, because sorting values directly
    is several times faster than an indirect sort by keys.
    """
    starts, lengths = find_runs(groups)
    quantized = quantize_scores(scores)
    gap_to_max = quantized.max(initial=0) - quantized
    span = gap_to_max.max(initial=0) + 1
    keys = (
        np.repeat(starts * (span - 1), lengths)
        + gap_to_max * np.repeat(lengths, lengths)
        + np.arange(len(groups))
    )
    keys.sort()
    top_counts = np.minimum(lengths, np.broadcast_to(k, groups.shape)[starts])
    top_indices = expand_ranges(starts, top_counts)
    start = np.repeat(starts, top_counts)
    return (
        start + (keys[top_indices] - start * span) % np.repeat(lengths, top_counts),
        top_indices - start + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hashed_uniform(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate a deterministic row of pseudo-random numbers in [0, 1) per id, independent of partitioning."""
    column_seeds = mix64(
        mix64(np.array([seed]).astype(np.uint64)) + np.arange(width, dtype=np.uint64)
    )
    return (mix64(mix64(ids.astype(np.uint64))[:, None] ^ column_seeds) >> 11) / 2.0**53
