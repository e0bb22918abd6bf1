"""Self-join signatures by Hamming distance using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is an array of small integers, and the distance between two is the number of positions where they differ.
By the pigeonhole principle, two signatures split into ``m`` chunks that differ in fewer than ``m * (e + 1)`` positions
have a chunk with at most ``e`` mismatches. Each chunk is therefore indexed once for every choice of ``e`` positions to
ignore, which guarantees that every pair within that radius shares a bucket.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemill.frames import (
    with_sql_columns,
    lookup,
    union_by_name,
    aggregate_by,
    task_count,
)
from tastemill.llm.components import connected_components
from tastemill.llm.pair_tiles import link_labels, build_overlapping_group_tiles
from tastemill.workspace import staged

MAX_LENGTH = 128
SIGNATURES_PER_BLOCK = 1024
INDEX_ENTRIES_PER_TASK = (200_000, 1_000_000)


@dataclass(frozen=True)
class Chunking:
    """How signatures are split into chunks, and how many mismatches are tolerated per chunk."""

    n_chunks: int
    chunk_length: int
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        """The number of positions in a signature."""
        return self.n_chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The largest Hamming distance at which every pair is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability of exceeding the radius when each position matches with probability ``similarity``."""
        distances = range(self.radius + 1, self.length + 1)
        return sum(
            math.comb(self.length, k)
            * (1 - similarity) ** k
            * similarity ** (self.length - k)
            for k in distances
        )

    @classmethod
    def choose(cls, similarity: float, max_miss_rate: float) -> "Chunking":
        """Choose the longest chunks (for the smallest buckets), then the fewest, that satisfy ``max_miss_rate``."""
        for chunk_length in range(MAX_LENGTH // 8, 1, -1):
            for n_chunks in range(1, MAX_LENGTH // chunk_length + 1):
                if cls(n_chunks, chunk_length).miss_rate(similarity) <= max_miss_rate:
                    return cls(n_chunks, chunk_length)
        raise ValueError(
            f"Signatures of {MAX_LENGTH} places miss over {max_miss_rate} of the pairs at {similarity}"
        )

    def filings(self) -> list[list[int]]:
        """Return the signature positions that are hashed into each bucket key."""
        chunks = (
            range(start, start + self.chunk_length)
            for start in range(0, self.length, self.chunk_length)
        )
        return [
            list(positions)
            for chunk in chunks
            for positions in combinations(chunk, self.chunk_length - self.chunk_errors)
        ]


@dataclass(frozen=True)
class MultiIndex:
    """A hash index over ``signatures`` keyed by ``id``. ``entries`` lists the ids in each non-singleton ``bucket``.

    An entry's ``centrality`` is the total size of all non-singleton buckets that contain its id.
    """

    chunking: Chunking
    signatures: DataFrame
    entries: DataFrame

    @classmethod
    def build(cls, signatures: DataFrame, chunking: Chunking) -> "MultiIndex":
        """Index rows of ``id`` and ``signature``. The input is read several times, so it should be materialized."""
        key_positions = chunking.filings()
        positions_sql = ", ".join(
            f"array({', '.join(map(str, positions))})" for positions in key_positions
        )
        symbols_sql = ", ".join(
            f"signature[places[{i}]]" for i in range(len(key_positions[0]))
        )
        n_tasks = task_count(
            signatures.sparkSession,
            signatures.count() * len(key_positions),
            *INDEX_ENTRIES_PER_TASK,
        )
        repartitioned = signatures.select("id", "signature").repartition(n_tasks, "id")
        bucketed = repartitioned.selectExpr(
            "*", f"posexplode(array({positions_sql})) AS (filing, places)"
        )
        bucketed = bucketed.selectExpr(
            "id", f"xxhash64(filing, {symbols_sql}) AS bucket"
        )
        shared_buckets = aggregate_by(bucketed, ["bucket"], size="count(*)").filter(
            "size > 1"
        )
        entries = with_sql_columns(
            lookup(bucketed, shared_buckets, "bucket"),
            centrality="sum(size) OVER (PARTITION BY id)",
        )
        return cls(
            chunking, signatures.select("id", "signature"), staged(entries.drop("size"))
        )

    def hubs(self) -> DataFrame:
        """Assign each ``id`` at most one ``hub``: the most central of its buckets' leaders within the radius.

        A bucket's leader is its most central id. This is linear in the number of entries, and links most of a cluster
        of variants to their common original.
        """
        leaders = aggregate_by(
            self.entries, ["bucket"], leader="max(struct(centrality, id))"
        )
        pairs = lookup(self.entries, leaders, "bucket").filter("id != leader.id")
        pairs = pairs.selectExpr(
            "id", "leader.id AS hub", "leader.centrality"
        ).distinct()
        signature_pairs = pairs.join(self.signatures, "id").join(
            self.signatures.toDF("hub", "hub_signature"), "hub"
        )
        distance = expr(
            "size(array_remove(zip_with(signature, hub_signature, (a, b) -> a = b), true))"
        )
        matches = signature_pairs.filter(distance <= self.chunking.radius)
        return aggregate_by(matches, ["id"], hub="max(struct(centrality, hub)).hub")

    def neighbourhoods(self, hubs: DataFrame) -> DataFrame:
        """Return the ``connected_components`` of all pairs within the radius.

        ``hubs`` should be materialized. Ids that share a hub are already connected and aren't compared with each other.
        """
        radius = self.chunking.radius

        def make_hamming_matcher(
            signatures: pa.Array,
        ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
            symbols = signatures.flatten().to_numpy().reshape(len(signatures), -1)
            return (
                lambda rows, columns: (symbols[rows, None] != symbols[columns]).sum(
                    2, np.int16
                )
                <= radius
            )

        members = self.entries.join(hubs, "id", "left").selectExpr(
            "bucket AS group_id",
            "id",
            "coalesce(hub, id) AS label",
            f"1D / {SIGNATURES_PER_BLOCK} AS weight",
        )
        tile_sets = (
            tiles.join(self.signatures, "id")
            for tiles in build_overlapping_group_tiles(staged(members))
        )
        edges = staged(
            union_by_name(
                link_labels(tiles, "signature", make_hamming_matcher)
                for tiles in tile_sets
            )
        )
        return connected_components(
            union_by_name([edges, hubs.selectExpr("id", "hub AS root")])
        )
