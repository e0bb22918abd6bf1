"""Size-bounded text blocks and their words, stored as flat arrays for vectorized processing with numpy."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.functions.arrays import GOLDEN_GAMMA, expand_ranges, mix64
from tastemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_bounded_slices,
)
from tastemill.session import ESSENTIAL_SETTINGS, apply_default_settings

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"
ID_ONLY = ("doc_id",)

# Limit the Arrow batch size: both the JVM and Python hold several off-heap copies of each batch.
TEXT_SETTINGS = ESSENTIAL_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m"
}

SEPARATOR, LONE, JOINING = range(3)

Kernel = Callable[..., Sequence[Any]]


def build_byte_classes(separators: bytes, lone: bytes = b"") -> bytes:
    """Build the byte-class lookup table used to split text into words.

    ``separators`` delimit words, each byte in ``lone`` is a single-byte word, and runs of other bytes form words.
    """
    return bytes(
        SEPARATOR if byte in separators else LONE if byte in lone else JOINING
        for byte in range(256)
    )


SPLIT_ON_WHITESPACE = build_byte_classes(WHITE_SPACE)
SPLIT_ON_PUNCTUATION = build_byte_classes(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a block as byte spans in ``data``. ``bounds`` holds each text's range of word indices."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the dictionary of unique words."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        encoded = (
            to_binary_array(self.data, offsets)
            .take(np.arange(0, len(offsets) - 1, 2))
            .dictionary_encode()
        )
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        offsets = expand_ranges(np.zeros_like(lengths), n_chunks) << 3
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        excess_bytes = np.maximum(offsets + 8 - np.repeat(lengths, n_chunks), 0).view(
            np.uint64
        )
        chunks = uint64_view[np.repeat(self.starts, n_chunks) + offsets] << (
            excess_bytes << 3
        )
        prefix_sums = np.cumulative_sum(
            mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA), include_initial=True
        )
        return mix64(
            np.diff(prefix_sums[lengths_to_offsets(n_chunks)]) + lengths.view(np.uint64)
        )

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word, inclusive, to the end of its text."""
        return self.bounds[1:][offsets_to_row_indices(self.bounds)] - np.arange(
            len(self.starts)
        )


@dataclass(frozen=True)
class Block:
    """A batch of texts stored as concatenated UTF-8 bytes, with their offsets in ``bounds``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Block":
        """Build a block from an Arrow column, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def lowered(self) -> "Block":
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return Block(self.data.lower(), self.bounds)

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the block to code point offsets."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        return offsets - np.searchsorted(continuation_offsets, offsets)

    def words(self, class_table: bytes) -> Words:
        """Split the texts into words using a lookup table from ``build_byte_classes``."""
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        in_word = byte_classes != SEPARATOR
        is_joining = byte_classes == JOINING
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = ~(is_joining[1:] & is_joining[:-1])
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column with the Unicode replacement character."""
    return make_valid_utf8(col(name).cast("string"))


def packed(keep: Sequence[str]) -> Column:
    """Pack the passthrough columns into a ``passed`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(column, keep)).alias("passed")


def expand_passthrough(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of ``passed`` followed by ``result_cols``, which replace any fields of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["passed"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(col("passed")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most ``block_bytes`` of ``text``. A longer text gets its own block."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in iter_bounded_slices(lengths_to_offsets(sizes), block_bytes)
        )


def map_texts(
    documents: DataFrame,
    kernel_factory: Callable[[], Kernel],
    schema: str,
    keep: Sequence[str],
    also: Sequence[str] = (),
) -> DataFrame:
    """Compute the columns in ``schema`` from ``text``, block by block and without a shuffle.

    Each task calls ``kernel_factory`` once. The kernel takes a block's texts followed by the extra input columns
    in ``also``, and returns one array per column in ``schema``.
    """
    apply_default_settings(documents.sparkSession, TEXT_SETTINGS)
    fields = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(fields).types

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for block in split_into_blocks(batches):
            columns = map(pa.array, kernel(*block.columns[1:]), arrow_types)
            yield pa.record_batch(
                [block["passed"], *columns], ["passed", *fields.names]
            )

    df = documents.select(packed(keep), sanitize_utf8().alias("text"), *also)
    return expand_passthrough(
        df.mapInArrow(apply_kernel, StructType([df.schema["passed"], *fields])),
        *fields.names
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch so that no group spans two batches. The input must be sorted by ``keys``, which must be non-null.

    Yields each batch with its group offsets. Unlike ``applyInArrow``, this avoids a round trip per group.
    """
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        key_arrays = (batch[key].to_numpy(zero_copy_only=False) for key in keys)
        offsets = np.append(
            0,
            np.flatnonzero(
                np.any([array[1:] != array[:-1] for array in key_arrays], axis=0)
            )
            + 1,
        )
        pending = batch[offsets[-1] :]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
    if pending:
        yield pending, np.array([0, len(pending)])


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Replace each ``start:end`` span with its string. Overlapping spans are merged and use the first replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(replacements):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def replace_texts(texts: pa.Array, replacements: dict[int, str]) -> pa.Array:
    """Return a copy of ``texts`` with the values at the given indices replaced."""
    indices = np.arange(len(texts))
    indices[list(replacements)] = len(texts) + np.arange(len(replacements))
    return pa.concat_arrays([texts, pa.array(replacements.values(), texts.type)]).take(
        indices
    )
