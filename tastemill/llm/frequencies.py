"""Count 64-bit keys over a corpus and sum per-key values for each text, at any key cardinality.

The most frequent keys, up to a fixed limit, are broadcast with their values, which resolves nearly all occurrences
map-side. Only occurrences of the remaining keys go through a shuffle join. Texts are therefore never shuffled, and
hot keys cannot skew the join.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, monotonically_increasing_id

from tastemill.frames import with_sql_columns, lookup, aggregate_by
from tastemill.llm.arrays import ragged_to_list_array
from tastemill.llm.blocks import (
    Block,
    Kernel,
    split_into_blocks,
    map_texts,
    packed,
    sanitize_utf8,
)
from tastemill.workspace import staged, stage_with_metrics

MAX_BROADCAST_KEYS = 1_000_000
BLOCKS_PER_PARTIAL_COUNT = 16

# Returns the keys of a block's texts as a ragged array. Every text must have at least one key.
KeyFunction = Callable[[Block], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class KeyCounts:
    """A table of each ``key`` and its count ``n``, with the total count and the number of distinct keys."""

    table: DataFrame
    n_occurrences: int
    n_keys: int

    def most_frequent(self, limit: int) -> DataFrame:
        """Return at most ``limit`` keys, each more frequent than any omitted key. Uses a histogram to avoid a sort."""
        binned = with_sql_columns(self.table, grade="floor(4 * log2(n))")
        cutoff_bin = -1
        for bin_index, bin_size in sorted(
            binned.groupBy("grade").count().collect(), reverse=True
        ):
            limit -= bin_size
            if limit < 0:
                cutoff_bin = bin_index
                break
        return binned.where(col("grade") > cutoff_bin).select("key")


def count_keys(documents: DataFrame, extract_keys: KeyFunction) -> KeyCounts:
    """Count key occurrences across all texts, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_counts = (
            np.unique(extract_keys(Block.of(block["text"]))[0], return_counts=True)
            for block in split_into_blocks(batches)
        )
        for chunk in batched(block_counts, BLOCKS_PER_PARTIAL_COUNT):
            keys, counts = map(np.concatenate, zip(*chunk))
            codes, keys = pd.factorize(keys)
            yield pa.record_batch(
                {"key": keys, "n": np.bincount(codes, counts).astype(np.int64)}
            )

    partial_counts = documents.select(sanitize_utf8().alias("text")).mapInArrow(
        count_partition, "key bigint, n bigint"
    )
    counts = aggregate_by(partial_counts, ["key"], n="sum(n)")
    table, metrics = stage_with_metrics(
        counts, n_occurrences="coalesce(sum(n), 0)", n_keys="count(*)"
    )
    return KeyCounts(table, **metrics)


def sum_over_keys(
    documents: DataFrame,
    extract_keys: KeyFunction,
    add_values: Callable[[DataFrame], DataFrame],
    frequent_keys: DataFrame,
    keep: Sequence[str],
) -> DataFrame:
    """Return each document's passthrough struct ``passed``, key count ``n_keys``, and summed key values.

    ``add_values`` adds one or more double columns to a DataFrame of distinct keys. ``frequent_keys`` holds the keys
    to broadcast; it affects performance but not the result.
    """
    frequent_values = add_values(frequent_keys).toArrow()
    value_columns = [name for name in frequent_values.column_names if name != "key"]
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {
            name: frequent_values[name].to_numpy()
            for name in frequent_values.column_names
        }
    )

    def make_kernel() -> Kernel:
        key_index = pd.Index(broadcast.value["key"])
        # A key missing from the index gets position -1, which selects the appended zero.
        value_arrays = [np.append(broadcast.value[name], 0.0) for name in value_columns]

        def sum_frequent_values(texts: pa.Array) -> list:
            keys, bounds = extract_keys(Block.of(texts))
            positions = key_index.get_indexer(keys)
            rare_indices = np.flatnonzero(positions < 0)
            sums = (
                np.add.reduceat(values[positions], bounds[:-1])
                for values in value_arrays
            )
            return [
                np.diff(bounds),
                ragged_to_list_array(
                    keys[rare_indices], np.searchsorted(rare_indices, bounds)
                ),
                *sums,
            ]

        return sum_frequent_values

    schema = ", ".join(
        [
            "n_keys bigint",
            "rare array<bigint>",
            *(f"{name} double" for name in value_columns),
        ]
    )
    partial_sums = map_texts(
        documents.select(packed(keep), "text"), make_kernel, schema, ["passed"]
    )
    partial_sums = staged(
        partial_sums.withColumn("row_no", monotonically_increasing_id())
    )
    rare_keys = partial_sums.select("row_no", explode("rare").alias("key"))
    rare_values = lookup(
        rare_keys, add_values(rare_keys.select("key").distinct()), "key"
    )
    rare_sums = aggregate_by(
        rare_values,
        ["row_no"],
        **{f"rare_{name}": f"sum({name})" for name in value_columns},
    )
    total_exprs = {name: f"{name} + coalesce(rare_{name}, 0)" for name in value_columns}
    return with_sql_columns(
        partial_sums.join(rare_sums, "row_no", "left"), **total_exprs
    ).select("passed", "n_keys", *value_columns)
