"""Compare two sets of sparse vectors in tiles, without shuffling the candidate pairs.

Vectors are rows of ``entity``, ``feature`` and any additional numeric columns. A self-join on the feature would emit
every pair of a popular movie's raters. Instead, left entities are hash-partitioned into blocks and right entities into
shards, and each task compares one block with one shard (a tile). It receives only the right entries whose feature
occurs in its block, and reduces the matches locally to sums or top-k results. This spreads a hot feature across all
tiles. The number of tiles is derived from input statistics.

A left vector that is too long for one block, such as the most-rated movie's, is partitioned by feature. Its tiles
produce partial results for each pair, which the caller must sum.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tastemill.frames import (
    broadcast_if_small,
    with_sql_columns,
    union_by_name,
    union_for_arrow,
    aggregate_by,
    task_count,
    collect_aggregates,
)
from tastemill.functions.arrays import (
    expand_ranges,
    factorize_bounded_keys,
    factorize_ids,
    lookup_indices,
    find_runs,
    to_numpy,
)

MATCHES_PER_CHUNK = 1 << 16
MIN_TILE_MATCHES = 200_000
MAX_PARTITIONS = 100_000
BLOCK_COUNTS = tuple(2**power for power in range(1, 17))


@dataclass(frozen=True)
class TileLimits:
    """Per-task size limits.

    A feature with more than ``crowd`` right entities is hot. ``matches`` is the number of hot-feature matches at
    which avoiding them becomes worthwhile. For ``shard_cost``, see ``build_tiling``.
    """

    left_entries: int = 1_000_000
    right_entries: int = 6_000_000
    matches: int = 200_000_000
    crowd: int = 500
    shard_cost: float = 0


DEFAULT_LIMITS = TileLimits()


class Matches(NamedTuple):
    """Indices of left and right entries that share a feature, and the entity ``pair`` index of each match.

    Pairs are ordered by left, then right entity; ``pair_left`` and ``pair_right`` index one entry of each entity.
    """

    left: np.ndarray
    right: np.ndarray
    pair: np.ndarray
    pair_left: np.ndarray
    pair_right: np.ndarray


class Tile(NamedTuple):
    """Column arrays for both sides. Each left entry matches ``lengths`` right entries at offset ``starts``, in id order."""

    left: dict[str, np.ndarray]
    right: dict[str, np.ndarray]
    starts: np.ndarray
    lengths: np.ndarray

    def matches(self) -> Iterator[Matches]:
        """Yield all matches in chunks, never splitting a left entity across chunks."""
        right_ids, right_codes = factorize_ids(self.right["entity"])
        right_entry_by_code = np.empty(len(right_ids), dtype=np.intp)
        right_entry_by_code[right_codes] = np.arange(len(right_codes))

        entity_starts, n_entries = find_runs(self.left["entity"])
        match_offsets = (np.cumsum(self.lengths) - self.lengths)[entity_starts]
        chunk_starts, _ = find_runs(match_offsets // MATCHES_PER_CHUNK)
        for start, end in pairwise([*chunk_starts, len(n_entries)]):
            left_codes = np.repeat(np.arange(end - start), n_entries[start:end])
            left_indices = entity_starts[start] + np.arange(len(left_codes))
            lengths = self.lengths[left_indices]
            right_indices = expand_ranges(self.starts[left_indices], lengths)
            pair_keys = (
                np.repeat(left_codes * len(right_ids), lengths)
                + right_codes[right_indices]
            )
            pair_keys, pair_indices = factorize_bounded_keys(
                pair_keys, (end - start) * len(right_ids)
            )
            rows = pair_keys // len(right_ids)
            pair_left = entity_starts[start + rows]
            pair_right = right_entry_by_code[pair_keys - rows * len(right_ids)]
            yield Matches(
                np.repeat(left_indices, lengths),
                right_indices,
                pair_indices,
                pair_left,
                pair_right,
            )

    def pair_ids(self, matches: Matches) -> dict[str, np.ndarray]:
        return {
            "entity": self.left["entity"][matches.pair_left],
            "other": self.right["entity"][matches.pair_right],
        }


type Kernel = Callable[[Tile], Iterator[dict[str, np.ndarray]]]
type Answer = Callable[[Tile, pa.Table], np.ndarray]


@dataclass(frozen=True)
class Tiling:
    """The left entries of ``short`` and ``long`` vectors, the right entries, and their partition layout."""

    short: DataFrame
    long: DataFrame | None
    right: DataFrame
    n_blocks: int
    n_shards: int
    n_crowded_matches: float
    n_matches: float
    n_right: int

    def parts(self, n_parts: int) -> Iterator[Self]:
        """Split the tiling by left entity, so that each part's files can be deleted before the next part runs."""
        n_tiles = task_count(
            self.short.sparkSession,
            self.n_blocks * self.n_shards / n_parts,
            1 / n_parts,
            1,
        )
        for part in range(n_parts):
            in_part = f"pmod(hash(entity), {n_parts}) = {part}"
            long = None if self.long is None else self.long.filter(in_part)
            yield replace(
                self,
                short=self.short.filter(in_part),
                long=long,
                n_blocks=math.ceil(n_tiles / self.n_shards),
            )

    def map_short(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply a kernel to the short vectors' tiles, each of which contains all matches for its pairs."""
        return self._map(self.short, "entity", kernel, schema)

    def map_long(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply a kernel to the long vectors' tiles, each of which contains a subset of the matches for its pairs."""
        return self._map(self.long, "feature", kernel, schema)

    def answer_short(
        self, queries: DataFrame, answer_fn: Answer, *drop_columns: str
    ) -> DataFrame:
        """Evaluate each query on the tiles of its short left ``entity``, returning a row per nonzero ``answer``.

        Each tile receives its queries sorted by entity. ``drop_columns`` are omitted from the output.
        """
        left_columns = self.short.columns
        right_columns = self._right_columns()

        def evaluate_queries(table: pa.Table, tile_queries: pa.Table) -> pa.Table:
            tile_queries = tile_queries.sort_by("entity")
            tile = len(tile_queries) and _read_tile(table, left_columns, right_columns)
            answers = (
                answer_fn(tile, tile_queries) if tile else np.zeros(len(tile_queries))
            )
            return (
                tile_queries.drop_columns(["tile", *drop_columns])
                .append_column("answer", pa.array(answers))
                .filter(answers != 0)
            )

        cogrouped = self._tiles(self.short, "entity").cogroup(
            self._by_tile(self._addressed(queries, "entity"))
        )
        return cogrouped.applyInArrow(
            evaluate_queries,
            with_sql_columns(queries.drop(*drop_columns), answer="DOUBLE(NULL)").schema,
        )

    def _map(
        self, left: DataFrame, block_key: str, kernel: Kernel, schema: str
    ) -> DataFrame:
        left_columns = left.columns
        right_columns = self._right_columns()

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if tile := _read_tile(
                pa.Table.from_batches(list(batches)), left_columns, right_columns
            ):
                yield from map(pa.record_batch, kernel(tile))

        return self._tiles(left, block_key).applyInArrow(apply_kernel, schema)

    def _right_columns(self) -> list[str]:
        return [
            "entity",
            *(name for name in self.right.columns if name not in ("entity", "feature")),
        ]

    def _addressed(self, df: DataFrame, block_key: str) -> DataFrame:
        return with_sql_columns(
            df,
            block=f"pmod(xxhash64(BIGINT({block_key})), {self.n_blocks})",
            shard=f"explode(sequence(0L, {self.n_shards - 1}))",
        )

    def _by_tile(self, df: DataFrame) -> GroupedData:
        tiled = df.selectExpr(
            f"INT(block * {self.n_shards} + shard) AS tile", "* EXCEPT (block, shard)"
        )
        return tiled.repartitionById(
            min(self.n_blocks * self.n_shards, MAX_PARTITIONS), "tile"
        ).groupBy("tile")

    def _tiles(self, left: DataFrame, block_key: str) -> GroupedData:
        entries = self._addressed(left, block_key)
        right_columns = self._right_columns()
        shard_expr = f"pmod(xxhash64(entity), {self.n_shards}) AS shard"
        sharded = self.right.selectExpr(
            "feature", shard_expr, f"struct({', '.join(right_columns)}) AS entry"
        )
        inverted_index = aggregate_by(
            union_by_name([entries.select("feature", "shard", "block"), sharded]),
            ["feature", "shard"],
            blocks="collect_set(block)",
            posting="sort_array(collect_list(entry))",
        ).filter("size(posting) > 0")
        postings = with_sql_columns(
            inverted_index,
            **{f"right_{name}": f"posting.{name}" for name in right_columns},
        )
        postings = postings.selectExpr(
            "* EXCEPT (blocks, posting)", "explode(blocks) AS block"
        )
        return self._by_tile(union_for_arrow([entries, postings]))


def _read_tile(
    table: pa.Table, left_columns: list[str], right_columns: list[str]
) -> Tile | None:
    is_left = table["entity"].is_valid()
    postings, entries = table.filter(pc.invert(is_left)), table.select(
        left_columns
    ).filter(is_left)
    entries = entries.filter(pc.is_in(entries["feature"], postings["feature"]))
    if not len(entries):
        return None
    entries = entries.sort_by([("entity", "ascending"), ("feature", "ascending")])
    posting_indices = lookup_indices(
        to_numpy(entries["feature"]), to_numpy(postings["feature"])
    )
    lengths = to_numpy(pc.list_value_length(postings["right_entity"])).astype(np.intp)
    return Tile(
        {name: to_numpy(entries[name]) for name in left_columns},
        {
            name: to_numpy(pc.list_flatten(postings[f"right_{name}"]))
            for name in right_columns
        },
        (np.cumsum(lengths) - lengths)[posting_indices],
        lengths[posting_indices],
    )


def build_tiling(
    left: DataFrame, right: DataFrame, limits: TileLimits = DEFAULT_LIMITS
) -> Tiling:
    """Choose a tile layout from the statistics of two materialized sets of vectors. Columns must not contain nulls.

    Right entries are replicated to every block that needs them, so the block count is only as high as memory and
    parallelism require. Each tile processes its matches in chunks, regardless of how many there are.

    Each shard in turn replicates the left entries and the kernel's output per left entity. ``limits.shard_cost``
    expresses that cost in right entries per left entry. When set, shards are traded for more blocks if that is cheaper.
    """
    shard_cost = limits.shard_cost
    keys = union_by_name(
        [
            left.selectExpr(
                "stack(2, true, entity, false, feature) AS (is_entity, id)",
                "true AS is_left",
            ),
            right.selectExpr("false AS is_entity", "feature AS id", "false AS is_left"),
        ]
    )
    counts = aggregate_by(
        keys,
        ["is_entity", "id"],
        n_left="count_if(is_left)",
        n_right="count_if(NOT is_left)",
    )
    right_size_exprs = {
        n: f"sum(n_right * (1 - pow(1 - 1D / {n}, n_left)))"
        for n in BLOCK_COUNTS
        if shard_cost
    }
    raw_stats = collect_aggregates(
        counts,
        n_left="sum(n_left) DIV 2",
        n_right="sum(n_right)",
        n_matches="sum(DOUBLE(n_left) * n_right)",
        n_crowded_matches=f"sum(DOUBLE(n_left) * greatest(n_right - {limits.crowd}, 0))",
        longest_vector="max(IF(is_entity, n_left, 0))",
        longest_posting="max(n_right)",
        **{f"reach_{n}": sql for n, sql in right_size_exprs.items()},
    )
    stats = {name: value or 0 for name, value in raw_stats.items()}

    spark = left.sparkSession
    n_blocks = max(
        task_count(
            spark, stats["n_left"], limits.left_entries / 4, limits.left_entries
        ),
        task_count(spark, stats["n_matches"], MIN_TILE_MATCHES, math.inf),
    )
    right_per_block = max(
        min(stats["n_right"], stats["n_matches"] / n_blocks),
        stats["longest_posting"],
        1,
    )
    n_shards = math.ceil(right_per_block / limits.right_entries)
    if shard_cost and n_shards > 1:
        layouts = [
            (
                n_blocks * right_per_block + n_shards * stats["n_left"] * shard_cost,
                n_blocks,
                n_shards,
            )
        ]
        for n in (n for n in BLOCK_COUNTS if n >= n_blocks):
            right_size = max(stats[f"reach_{n}"], stats["longest_posting"])
            shards = math.ceil(right_size / limits.right_entries)
            layouts.append(
                (n * right_size + shards * stats["n_left"] * shard_cost, n, shards)
            )
        _, n_blocks, n_shards = min(layouts)

    short, long = left, None
    if stats["longest_vector"] > limits.left_entries:
        oversized = aggregate_by(left, ["entity"], n="count(*)").filter(
            f"n > {limits.left_entries}"
        )
        oversized = broadcast_if_small(
            oversized, stats["n_left"] // limits.left_entries
        )
        short = left.join(oversized, "entity", "left_anti")
        long = left.join(oversized, "entity", "left_semi")
    totals = (stats[name] for name in ("n_crowded_matches", "n_matches", "n_right"))
    return Tiling(short, long, right, n_blocks, n_shards, *totals)
