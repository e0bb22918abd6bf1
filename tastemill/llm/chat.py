"""Format conversations as training windows that fit a token budget without splitting a turn.

A window contains the conversation's system prompt, a few history turns repeated from earlier windows, and as many
new turns as the prefix sums of their token counts allow. The loss mask covers only the new assistant messages, so
each one is trained on exactly once.

Long conversations are split into segments, each with the system prompt and the history it needs, so that their text
is distributed across many tasks. Segment boundaries always align with window boundaries. To find them, a single
task streams through the token counts of the whole conversation.
"""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.frames import with_sql_columns, union_by_name, aggregate_by
from tastemill.llm.arrays import iter_bounded_slices
from tastemill.llm.blocks import (
    Block,
    split_into_blocks,
    sanitize_utf8,
    rebatch_by_group,
)
from tastemill.llm.byte_pairs import Codec, Ranks, broadcast_codec
from tastemill.workspace import staged_for_lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# The two special tokens and the trailing newline.
TURN_OVERHEAD_TOKENS = 3
SEGMENT_TURNS = 128
TURNS_PER_BATCH = 2_000

WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, n_tokens bigint, over_budget boolean"
)

_TURN_ORDER_BY = "ORDER BY stretch, turn, role, text"


@dataclass(frozen=True)
class TokenBudget:
    """Per-window limits on total tokens, history tokens and history turns."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4


class _Turn(NamedTuple):
    place: int
    role: str
    body: str
    n_tokens: int


class _WindowBounds(NamedTuple):
    """The index range ``start:end`` of a window's new turns, and the number of history turns it repeats."""

    start: int
    end: int
    n_history: int


def escape(text: str) -> str:
    """Insert a backslash into every ``<|``. Already escaped sequences get one more, so escaping is reversible."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Return the role and the original text of each turn in a window."""
    bodies = (
        turn.removesuffix(TURN_END).split("\n", 1)
        for turn in text.split(TURN_START)[1:]
    )
    return [(unquote(role), unescape(content)) for role, content in bodies]


def format_conversations(
    turns: DataFrame, ranks: Ranks, budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Return one row per window from rows of ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    ``first_turn`` is the zero-based index of the window's first new turn, and orders a conversation's windows.
    The first ``n_repeated`` turns of ``text`` appeared in an earlier window. ``loss_spans`` are in code points.
    ``n_tokens`` is counted with the byte-level BPE defined by ``ranks``. A turn that doesn't fit even on its own is
    not truncated; its window is flagged ``over_budget``.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped.
    """
    codec_factory = broadcast_codec(turns.sparkSession, ranks)
    schema = to_arrow_schema(StructType.fromDDL(WINDOW_SCHEMA))

    def pack_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_factory()
        for batch, all_bounds in rebatch_by_group(batches, "conv_id", "segment"):
            for segment_slice in iter_bounded_slices(all_bounds, TURNS_PER_BATCH):
                bounds = all_bounds[segment_slice.start : segment_slice.stop + 1]
                rows = batch[bounds[0] : bounds[-1]].to_pydict()
                counted_turns = _count_turn_tokens(rows, codec)
                windows = [
                    {"conv_id": rows["conv_id"][start], **window}
                    for start, end in pairwise(bounds - bounds[0])
                    for window in _build_windows(
                        counted_turns[start:end], rows["segment"][start], budget
                    )
                ]
                yield pa.RecordBatch.from_pylist(windows, schema)

    partitioned_df = _partition_by_segment(turns, codec_factory, budget).select(
        "conv_id", "segment", "place", "role", "text"
    )
    return partitioned_df.sortWithinPartitions(
        "conv_id", "segment", "place"
    ).mapInArrow(pack_windows, WINDOW_SCHEMA)


def _count_turn_tokens(rows: dict[str, list], codec: Codec) -> list[_Turn]:
    bodies = [
        f"{quote(role)}\n{escape(text)}"
        for role, text in zip(rows["role"], rows["text"])
    ]
    n_tokens = (
        np.diff(codec.encode(Block.of(pa.array(bodies)))[1]) + TURN_OVERHEAD_TOKENS
    )
    return list(map(_Turn, rows["place"], rows["role"], bodies, n_tokens.tolist()))


def _partition_by_segment(
    turns: DataFrame, codec_factory: Callable[[], Codec], budget: TokenBudget
) -> DataFrame:
    """Add the zero-based turn index ``place`` and partition by conversation and ``segment``, the segment's start index.

    A turn appears once in its own segment and once in every later segment that may repeat it. Most conversations
    are a single segment and are indexed in the same shuffle that co-locates their turns.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"),
        "turn",
        coalesce(floor(col("turn") / SEGMENT_TURNS), lit(np.iinfo(np.int64).max)).alias(
            "stretch"
        ),
        *(
            coalesce(sanitize_utf8(name), lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    long_convs_df = staged_for_lookup(
        aggregate_by(rows, ["conv_id"], n_turns="count(*)").where(
            f"n_turns > {SEGMENT_TURNS}"
        )
    )
    indexed_df = _with_turn_index(rows.join(long_convs_df, "conv_id"))
    indices_expr = f"array_union(array(0L), sequence(greatest(segment - {budget.history_turns}, 0), segment_end - 1))"
    required_df = _compute_segments(indexed_df, codec_factory, budget).selectExpr(
        "conv_id", "segment", f"explode({indices_expr}) AS place"
    )
    segmented_df = indexed_df.join(required_df, ["conv_id", "place"])
    combined_df = union_by_name(
        [
            segmented_df,
            with_sql_columns(
                rows.join(long_convs_df, "conv_id", "left_anti"), segment="0L"
            ),
        ]
    )
    return with_sql_columns(
        combined_df,
        place=f"coalesce(place, row_number() OVER (PARTITION BY conv_id, segment {_TURN_ORDER_BY}) - 1)",
    )


def _with_turn_index(rows: DataFrame) -> DataFrame:
    """Add the turn index ``place`` by numbering rows within buckets of turn numbers and adding each bucket's offset."""
    bucket_sizes_df = aggregate_by(rows, ["conv_id", "stretch"], size="count(*)")
    bucket_offsets_df = with_sql_columns(
        bucket_sizes_df,
        n_before="sum(size) OVER (PARTITION BY conv_id ORDER BY stretch) - size",
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY conv_id, stretch {_TURN_ORDER_BY})"
    )
    return with_sql_columns(
        rows.join(bucket_offsets_df, ["conv_id", "stretch"]),
        place=f"n_before + {row_number_expr} - 1",
    )


def _compute_segments(
    indexed_df: DataFrame, codec_factory: Callable[[], Codec], budget: TokenBudget
) -> DataFrame:
    """Return index ranges ``segment:segment_end``, grouping windows that start in the same ``SEGMENT_TURNS`` bucket."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_factory()
        for block in split_into_blocks(batches):
            n_tokens = pa.array(
                turn.n_tokens for turn in _count_turn_tokens(block.to_pydict(), codec)
            )
            yield block.drop_columns("text").append_column("n_tokens", n_tokens)

    def iter_segments(conv_id: int, chunks: Iterable[dict]) -> Iterator[dict]:
        turns = (_Turn(**turn, body="") for chunk in chunks for turn in chunk["turns"])
        for _, group in groupby(
            _iter_window_bounds(turns, budget),
            lambda window: window.start // SEGMENT_TURNS,
        ):
            windows = list(group)
            yield {
                "conv_id": conv_id,
                "segment": windows[0].start,
                "segment_end": windows[-1].end,
            }

    def split_conversations(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk.as_py() for batch in batches for chunk in batch.to_struct_array()
        )
        segments = (
            segment
            for group in groupby(chunks, itemgetter("conv_id"))
            for segment in iter_segments(*group)
        )
        return (
            pa.RecordBatch.from_pylist(records)
            for records in batched(segments, TURNS_PER_BATCH)
        )

    texts_df = indexed_df.select("conv_id", "place", "role", "text")
    token_counts_df = texts_df.mapInArrow(
        count_tokens, "conv_id bigint, place bigint, role string, n_tokens bigint"
    )
    sorted_turns_expr = "sort_array(collect_list(struct(place, role, n_tokens)))"
    chunks_df = aggregate_by(
        token_counts_df,
        ["conv_id", f"place DIV {SEGMENT_TURNS} AS run"],
        turns=sorted_turns_expr,
    )
    sorted_chunks_df = chunks_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "run"
    )
    return sorted_chunks_df.mapInArrow(
        split_conversations, "conv_id bigint, segment bigint, segment_end bigint"
    )


def _iter_window_bounds(
    turns: Iterable[_Turn], budget: TokenBudget, first_index: int = 0
) -> Iterator[_WindowBounds]:
    """Greedily pack turns into windows, starting at ``first_index``. Earlier turns are used only as context."""
    capacity = budget.tokens
    recent_counts = deque(maxlen=budget.history_turns)
    start = first_index
    end = first_index
    used_tokens = 0
    history_totals = []
    for turn in turns:
        end = turn.place + 1
        if _is_system_prompt(turn):
            capacity -= turn.n_tokens
            continue
        if turn.place >= first_index:
            if used_tokens and used_tokens + turn.n_tokens > capacity:
                yield _WindowBounds(start, turn.place, len(history_totals))
                start, used_tokens = turn.place, 0
            if not used_tokens:
                history_limit = min(budget.history_tokens, capacity - turn.n_tokens)
                history_totals = [
                    total
                    for total in accumulate(reversed(recent_counts))
                    if total <= history_limit
                ]
                used_tokens = max(history_totals, default=0)
            used_tokens += turn.n_tokens
        recent_counts.append(turn.n_tokens)
    yield _WindowBounds(start, end, len(history_totals))


def _build_windows(
    turns: list[_Turn], first_index: int, budget: TokenBudget
) -> Iterator[dict]:
    """Yield the windows of a segment. Its turns must be consecutive, apart from the conversation's first turn."""
    system_turns = list(filter(_is_system_prompt, turns[:1]))
    index_offset = turns[-1].place + 1 - len(turns)
    for window in _iter_window_bounds(turns, budget, first_index):
        start = window.start - index_offset
        end = window.end - index_offset
        repeated_turns = (
            system_turns + turns[start - window.n_history : start]
            if window.start
            else []
        )
        yield _render_window(repeated_turns, turns[start:end], budget)


def _is_system_prompt(turn: _Turn) -> bool:
    return turn.place == 0 and turn.role == "system"


def _render_window(
    repeated_turns: Sequence[_Turn], new_turns: Sequence[_Turn], budget: TokenBudget
) -> dict:
    turns = [*repeated_turns, *new_turns]
    parts = [f"{TURN_START}{turn.body}{TURN_END}" for turn in turns]
    turn_spans = list(pairwise(accumulate(map(len, parts), initial=0)))[
        len(repeated_turns) :
    ]
    header_length = len(f"{TURN_START}assistant\n")
    loss_spans = [
        (start + header_length, end - len(TURN_END))
        for turn, (start, end) in zip(new_turns, turn_spans)
        if turn.role == "assistant"
    ]
    n_tokens = sum(turn.n_tokens for turn in turns)
    return {
        "first_turn": new_turns[0].place,
        "n_repeated": len(repeated_turns),
        "text": "".join(parts),
        "loss_spans": loss_spans,
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.tokens,
    }
