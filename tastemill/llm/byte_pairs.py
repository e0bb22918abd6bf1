"""Byte-level BPE encoding and decoding based on a rank file, without special tokens.

The pretokenizer splits a block of texts into pieces. Each distinct piece is merged once, and each task caches the
result for later blocks. All operators run in a single pass without a shuffle and broadcast only the vocabulary.

Texts are never truncated. Each input row produces one output row, so duplicates are preserved and empty input gives
empty output. Only the columns in ``keep`` pass through, and a result column replaces one of the same name.
"""

import base64
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructType

from tastemill.functions.arrays import expand_ranges
from tastemill.llm.arrays import (
    BoundedCache,
    to_binary_array,
    ragged_to_list_array,
    lengths_to_offsets,
    iter_bounded_slices,
)
from tastemill.llm.blocks import (
    BLOCK_BYTES,
    ID_ONLY,
    Block,
    Kernel,
    map_texts,
    packed,
    expand_passthrough,
)
from tastemill.llm.pretokenizer import Pretokenizer

ENCODED_SCHEMA = "n_tokens bigint, token_ids array<int>, token_offsets array<int>"

Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a rank file with one base64 token and its rank (the token id) per line. Only the driver needs the file."""
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no token"
        )
    return ranks


def encode(
    documents: DataFrame,
    ranks: Ranks,
    keep: Sequence[str] = ID_ONLY,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into ``n_tokens``, ``token_ids`` and ``token_offsets`` (each token's starting byte offset).

    Null and empty texts produce no tokens. If ``decoded`` is set, the same pass also decodes the ids into a binary
    ``decoded`` column.
    """
    codec_factory = broadcast_codec(documents.sparkSession, ranks)

    def make_kernel() -> Kernel:
        codec = codec_factory()

        def encode_block(texts: pa.Array) -> list:
            ids, offsets = codec.encode(Block.of(texts))
            columns = [
                np.diff(offsets),
                ragged_to_list_array(ids, offsets),
                ragged_to_list_array(codec.offsets(ids, offsets), offsets),
            ]
            return [*columns, codec.decode(ids, offsets)] if decoded else columns

        return encode_block

    return map_texts(
        documents,
        make_kernel,
        f"{ENCODED_SCHEMA}, decoded binary" if decoded else ENCODED_SCHEMA,
        keep,
    )


def decode(
    encoded_df: DataFrame, ranks: Ranks, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null lists count as empty; unknown ids raise an error."""
    codec_factory = broadcast_codec(encoded_df.sparkSession, ranks)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_factory()
        for batch in batches:
            lengths = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in iter_bounded_slices(
                lengths_to_offsets(lengths), BLOCK_BYTES
            ):
                ids = batch["token_ids"][row_slice].flatten().fill_null(-1).to_numpy()
                decoded = codec.decode(
                    ids, lengths_to_offsets(lengths[row_slice])
                ).cast(pa.binary())
                yield pa.record_batch(
                    {"passed": batch["passed"][row_slice], "decoded": decoded}
                )

    df = encoded_df.select(packed(keep), "token_ids")
    schema = StructType([df.schema["passed"]]).add("decoded", BinaryType())
    return expand_passthrough(df.mapInArrow(decode_batches, schema), "decoded")


def broadcast_codec(spark: SparkSession, ranks: Ranks) -> Callable[[], "Codec"]:
    """Broadcast the vocabulary and return a factory that each task calls to create its own codec."""
    broadcast = spark.sparkContext.broadcast((ranks, tuple(Pretokenizer.build())))
    return lambda: Codec(broadcast.value[0], Pretokenizer(*broadcast.value[1]))


class Codec:
    """BPE encoder and decoder for blocks of texts. Token ids are represented as a ragged array."""

    def __init__(self, ranks: Ranks, pretokenizer: Pretokenizer):
        self.pretokenizer = pretokenizer
        self.merged = BoundedCache(lambda piece: _pack_ids(merge_pairs(piece, ranks)))
        id_to_token = dict(zip(ranks.values(), ranks))
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self.token_lengths = np.diff(Block.of(self.tokens).bounds)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Encode a block, returning the flat token ids and the row offsets that delimit each text."""
        starts = self.pretokenizer.piece_starts(block)
        pieces = to_binary_array(
            block.data, np.append(starts, len(block.data))
        ).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = Block.of(
            pa.array(
                list(map(self.merged.__getitem__, unique_pieces)), pa.large_binary()
            )
        )
        id_offsets = packed_ids.bounds // 4
        piece_indices = pieces.indices.to_numpy()
        lengths = np.diff(id_offsets)[piece_indices]
        ids = np.frombuffer(packed_ids.data, "<i4")[
            expand_ranges(id_offsets[piece_indices], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(starts, block.bounds)]

    def offsets(self, ids: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each token within its text."""
        byte_offsets = lengths_to_offsets(self.token_lengths[ids])
        return (
            byte_offsets[:-1]
            - np.repeat(byte_offsets[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode each row of token ids to bytes."""
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        if tokens.null_count:
            raise ValueError(
                f"The vocabulary has no token {pa.array(ids).filter(tokens.is_null())[0]}"
            )
        token_block = Block.of(tokens)
        return to_binary_array(token_block.data, token_block.bounds[row_offsets])


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Return a piece's token ids: its own id if it is in the vocabulary, otherwise the result of all BPE merges.

    The lowest-ranked pair is merged first, with ties going to the leftmost. A heap keeps this fast for long pieces.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Linked list of segments by start byte: each segment's end (0 once merged away) and the previous segment's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if 0 < middle < end and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)
