"""Detect and remove passages of a training corpus that also occur in a benchmark.

Each task splits its documents into shards, builds a word-level FM-index for one shard at a time, and searches it for
every benchmark window. The corpus is therefore never shuffled, and matches are exact. The benchmark is broadcast in
size-limited chunks, each of which requires one pass over the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is
``window_words`` consecutive words of an item, or the whole item if it is shorter. Items without words have no windows.

Texts are never truncated. Each input row produces one output row, so duplicates are preserved and empty input gives
empty output. Only the columns in ``keep`` pass through, and a result column replaces one of the same name.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_union, sort_array

from tastemill.frames import with_sql_columns, collect_aggregates
from tastemill.functions.arrays import expand_ranges
from tastemill.llm.arrays import ragged_to_list_array, distinct, row_sums
from tastemill.llm.blocks import (
    SPLIT_ON_PUNCTUATION,
    ID_ONLY,
    Block,
    Words,
    column,
    map_texts,
    packed,
    replace_spans,
    expand_passthrough,
    sanitize_utf8,
    replace_texts,
)
from tastemill.llm.fm_index import FmIndex
from tastemill.workspace import staged

WINDOW_WORDS = 10
BENCHMARK_PART_BYTES = 32 << 20
SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)

# The marker is itself a word, so the words on either side of a removed span can't form a new match.
OMISSION_MARKER = "[…]"

BETWEEN_TEXTS, FIRST_WORD = 1, 2

Pairs = tuple[np.ndarray, np.ndarray]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Match each document against the ``text`` of every ``item_id`` in the benchmark.

    Returns ``n_words``; ``n_hit``, the number of words covered by any matched window; ``spans``, the runs of those
    words as half-open ranges of words and of code points; and the sorted ``item_ids`` that matched. A null text has
    no words. Duplicate items count once, and items with a null id are matched but not listed.
    """
    marked_df = _mark_contamination(documents, benchmark, window_words, keep, None)
    return expand_passthrough(marked_df, "n_words", "n_hit", "spans", "item_ids")


def remove_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    replacement: str = OMISSION_MARKER,
) -> DataFrame:
    """Replace each contaminated span with ``replacement`` and drop fully contaminated documents."""
    marked_df = _mark_contamination(
        documents, benchmark, window_words, documents.drop("text").columns, replacement
    )
    return expand_passthrough(
        marked_df.filter("n_hit = 0 OR n_hit < n_words"), "text"
    ).select(*map(column, documents.columns))


def _mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    keep: Sequence[str],
    replacement: str | None,
) -> DataFrame:
    items_df = benchmark.select("item_id", sanitize_utf8().alias("text"))
    n_bytes = collect_aggregates(
        items_df, n_bytes="coalesce(sum(octet_length(text)), 0) + 8 * count(*)"
    )["n_bytes"]
    n_chunks = max(1, math.ceil(n_bytes / BENCHMARK_PART_BYTES))
    *leading_chunks, last_chunk = (
        items_df.filter(f"pmod(xxhash64(*), {n_chunks}) = {chunk}")
        for chunk in range(n_chunks)
    )
    item_ids_type = f"array<{items_df.dtypes[0][1]}>"
    initial_columns = {
        "spans": f"CAST(array() AS {SPANS_TYPE})",
        "item_ids": f"CAST(array() AS {item_ids_type})",
    }
    rows = with_sql_columns(documents.select(packed(keep), "text"), **initial_columns)
    for chunk in leading_chunks:
        rows = staged(
            _search(rows, chunk, window_words, None, ["passed", "item_ids", "text"])
        )
    return _search(rows, last_chunk, window_words, replacement, ["passed", "item_ids"])


def _search(
    rows: DataFrame,
    items_df: DataFrame,
    window_words: int,
    replacement: str | None,
    keep: Sequence[str],
) -> DataFrame:
    """Merge one benchmark chunk's matches into ``spans`` and ``item_ids``, and redact if ``replacement`` is given."""
    broadcast_windows = rows.sparkSession.sparkContext.broadcast(
        _build_benchmark_windows(items_df.toArrow(), window_words)
    )

    def search_shard(texts: pa.Array, previous_spans: pa.Array) -> list:
        block = Block.of(texts)
        words = block.lowered().words(SPLIT_ON_PUNCTUATION)
        starts, ends, matched_ids = _find_occurrences(words, **broadcast_windows.value)
        is_hit = _coverage_mask(words, starts, ends, previous_spans)
        spans = _merge_hit_spans(block, words, is_hit)
        results = [
            np.diff(words.bounds),
            row_sums(is_hit, words.bounds),
            spans,
            matched_ids,
        ]
        return (
            results
            if replacement is None
            else [*results, _redact_spans(texts, spans, replacement)]
        )

    schema = f"n_words bigint, n_hit bigint, spans {SPANS_TYPE}, found {dict(rows.dtypes)['item_ids']}"
    schema += "" if replacement is None else ", text string"
    matches_df = map_texts(rows, lambda: search_shard, schema, keep, also=["spans"])
    return matches_df.withColumn(
        "item_ids", sort_array(array_union("item_ids", array_compact("found")))
    )


def _build_benchmark_windows(items: pa.Table, window_words: int) -> dict:
    """Encode the items' words as vocabulary indices and compute the end, length and item index of each window."""
    words = (
        Block.of(items["text"].combine_chunks()).lowered().words(SPLIT_ON_PUNCTUATION)
    )
    word_ids, vocabulary = words.numbered()
    word_counts = np.diff(words.bounds)
    lengths = np.minimum(word_counts, window_words)
    n_windows = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    return {
        "vocabulary": vocabulary,
        "numbers": word_ids,
        "ends": expand_ranges(words.bounds[:-1] + lengths, n_windows).astype(np.int32),
        "lengths": np.repeat(lengths.astype(np.int32), n_windows),
        "owners": np.repeat(np.arange(len(word_counts), dtype=np.int32), n_windows),
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_occurrences(
    words: Words,
    vocabulary: pa.Array,
    numbers: np.ndarray,
    ends: np.ndarray,
    lengths: np.ndarray,
    owners: np.ndarray,
    item_ids: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the start and end word offsets of every window match in the shard, and the matched item ids per text."""
    shard_word_ids, shard_vocabulary = words.numbered()
    index = FmIndex(
        np.insert(shard_word_ids + FIRST_WORD, words.bounds[1:], BETWEEN_TEXTS)
    )
    word_to_symbol = (
        pc.add(pc.index_in(vocabulary, shard_vocabulary), FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.search(word_to_symbol[numbers], ends, lengths)

    # Identical windows match the same index rows, so deduplicate them and locate each phrase once.
    matched_windows = np.flatnonzero(counts)
    matches = np.column_stack(
        [first_rows[matched_windows], counts[matched_windows], lengths[matched_windows]]
    )
    phrases, window_to_phrase = np.unique(matches, axis=0, return_inverse=True)
    first_rows, counts, lengths = phrases.T
    positions = index.locate(expand_ranges(first_rows, counts))
    phrase_indices = np.repeat(np.arange(len(phrases)), counts)
    text_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    starts = positions - text_indices

    texts, items = _join_on_phrase(
        (phrase_indices, text_indices), (window_to_phrase, owners[matched_windows])
    )
    matched_ids = ragged_to_list_array(
        item_ids.take(items), np.searchsorted(texts, np.arange(len(words.bounds)))
    )
    return starts, starts + lengths[phrase_indices], matched_ids


def _join_on_phrase(text_pairs: Pairs, item_pairs: Pairs) -> Pairs:
    """Join (phrase, text) pairs with (phrase, item) pairs and return the distinct (text, item) pairs."""
    (text_phrases, texts), (item_phrases, items) = _distinct_pairs(
        *text_pairs
    ), _distinct_pairs(*item_pairs)
    starts, ends = np.searchsorted(item_phrases, [text_phrases, text_phrases + 1])
    return _distinct_pairs(
        np.repeat(texts, ends - starts), items[expand_ranges(starts, ends - starts)]
    )


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> Pairs:
    return np.divmod(distinct(left << 32 | right), 1 << 32)


def _coverage_mask(
    words: Words, starts: np.ndarray, ends: np.ndarray, previous_spans: pa.Array
) -> np.ndarray:
    """Return a mask of the shard's words that are covered by a new match or a span from a previous pass."""
    text_starts = words.bounds[pc.list_parent_indices(previous_spans).to_numpy()]
    flat_spans = previous_spans.flatten()
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        np.append(starts, text_starts + flat_spans.field("first_word").to_numpy()),
        1,
    )
    np.add.at(
        coverage_deltas,
        np.append(ends, text_starts + flat_spans.field("end_word").to_numpy()),
        -1,
    )
    return np.cumsum(coverage_deltas[:-1]) > 0


def _merge_hit_spans(block: Block, words: Words, is_hit: np.ndarray) -> pa.Array:
    """Merge consecutive matched words into spans within each text."""
    hits = np.flatnonzero(is_hit)
    text_indices = np.searchsorted(words.bounds, hits, "right") - 1
    is_span_start = np.diff(hits + text_indices, prepend=-2) > 1
    first_words = hits[is_span_start]
    last_words = hits[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    word_offsets = np.stack([first_words, last_words + 1]) - words.bounds[text_indices]
    char_offsets = block.code_points(
        np.stack(
            [
                block.bounds[text_indices],
                words.starts[first_words],
                words.ends[last_words],
            ]
        )
    )
    spans = pa.StructArray.from_arrays(
        [*word_offsets, *char_offsets[1:] - char_offsets[0]],
        ["first_word", "end_word", "start", "end"],
    )
    return ragged_to_list_array(
        spans, np.searchsorted(text_indices, np.arange(len(words.bounds)))
    )


def _redact_spans(texts: pa.Array, spans: pa.Array, replacement: str) -> pa.Array:
    redacted_texts = {
        row: replace_spans(
            texts[row].as_py(),
            ((span["start"], span["end"], replacement) for span in spans[row].as_py()),
        )
        for row in np.flatnonzero(spans.value_lengths().to_numpy())
    }
    return replace_texts(texts, redacted_texts)
