"""Compare members pairwise within groups of any size, without materializing the pairs.

A group is split into blocks of bounded size, and a tile compares one block with itself or with another. Each member
has an ``id``, a ``weight`` (the fraction of a block it occupies) and a ``label``. Members with the same label are
already connected and need no comparison. Each task evaluates its tiles as matrices and emits only enough edges
between labels to preserve connectivity.

Tile rows have ``group_id``, the block pair ``one`` and ``other``, and a member's ``block``, ``id`` and ``label``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, lookup, union_by_name, aggregate_by
from tastemill.llm.blocks import rebatch_by_group
from tastemill.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    local_component_roots,
)
from tastemill.workspace import staged

TILE_KEY = ("group_id", "one", "other")
ROWS_PER_CHUNK = 32

# Minimum fraction of a label's members a group must contain for its other members to be compared with the whole label.
DOMINANT_LABEL_FRACTION = 0.25

# Takes the payloads of a tile's members and returns a function from row and column indices to a boolean match matrix.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each ``id`` with its ``hub`` and some of the hub's other members. Output size is linear."""
    block_counts = staged(aggregate_by(members, ["hub"], n_blocks="ceil(sum(weight))"))
    assignments = members.join(block_counts, "hub").selectExpr(
        "hub AS group_id", "pmod(xxhash64(id), n_blocks) AS block", "id"
    )
    replicated_hubs = block_counts.selectExpr(
        "hub AS group_id", "explode(sequence(0, n_blocks - 1)) AS block", "hub AS id"
    )
    return with_sql_columns(
        union_by_name([assignments, replicated_hubs]),
        one="block",
        other="block",
        label="id",
    )


def build_cross_label_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of members with the same ``group_id`` and different labels.

    In a large group, the label with the highest total weight (``core``) gets dedicated blocks that are never compared
    with each other. The cost is therefore linear for a group that is already mostly connected.
    """
    label_weights = aggregate_by(members, ["group_id", "label"], weight="sum(weight)")
    group_stats = aggregate_by(
        label_weights,
        ["group_id"],
        n="count(*)",
        total="sum(weight)",
        heaviest="max(weight)",
        core="max_by(label, weight)",
    )
    layouts = group_stats.filter("n > 1").selectExpr(
        "group_id",
        "IF(total > 1, core, NULL) AS core",
        "IF(total > 1, ceil(total - heaviest), 1) AS n_mixed",
        "IF(total > 1, ceil(heaviest), 0) AS n_core",
    )
    assignments = with_sql_columns(
        members.join(staged(layouts), "group_id"),
        block="IF(label = core, n_mixed + pmod(xxhash64(id), n_core), pmod(xxhash64(id), n_mixed))",
        partner="explode(sequence(0, IF(label = core, n_mixed, n_mixed + n_core) - 1))",
    )
    return with_sql_columns(
        assignments, one="least(block, partner)", other="greatest(block, partner)"
    ).select(*TILE_KEY, "block", "id", "label")


def build_overlapping_group_tiles(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like ``build_cross_label_tiles``, but return two sets of tiles for members that may belong to many groups.

    A dominant label tends to fill many groups alongside mostly the same few minority members. It is removed from those
    groups and compared with each minority member once, however many groups they share. ``members`` should be
    materialized.
    """
    label_counts = aggregate_by(members, ["group_id", "label"], n="count(*)")
    group_stats = aggregate_by(
        label_counts,
        ["group_id"],
        total="sum(n)",
        most="max(n)",
        crowd="max_by(label, n)",
    )
    distinct_members = staged(members.select("id", "label", "weight").distinct())
    label_sizes = aggregate_by(distinct_members, ["label AS crowd"], size="count(*)")
    dominated_groups = group_stats.filter("most < total AND 2 * most > total").join(
        label_sizes, "crowd"
    )
    dominated_groups = staged(
        dominated_groups.filter(f"most >= {DOMINANT_LABEL_FRACTION} * size").select(
            "group_id", "crowd"
        )
    )

    remaining = staged(
        members.join(
            dominated_groups.withColumnRenamed("crowd", "label"),
            ["group_id", "label"],
            "left_anti",
        )
    )
    minority_members = (
        remaining.join(dominated_groups, "group_id")
        .select("crowd", *distinct_members.columns)
        .distinct()
    )
    dominant_members = with_sql_columns(distinct_members, crowd="label").join(
        dominated_groups, "crowd", "left_semi"
    )
    return build_cross_label_tiles(remaining), _build_dominant_label_tiles(
        staged(union_by_name([minority_members, dominant_members]))
    )


def _build_dominant_label_tiles(members: DataFrame) -> DataFrame:
    """Build bipartite tiles pairing the members of each dominant label (``crowd``) with its minority members only."""
    layouts = aggregate_by(
        members,
        ["crowd"],
        n_outside="ceil(sum(IF(label = crowd, 0, weight)))",
        n_inside="ceil(sum(IF(label = crowd, weight, 0)))",
    )
    dominant_blocks = "sequence(n_outside, n_outside + n_inside - 1)"
    minority_blocks = "sequence(0, n_outside - 1)"
    assignments = with_sql_columns(
        lookup(members, layouts, "crowd"),
        block="IF(label = crowd, n_outside + pmod(xxhash64(id), n_inside), pmod(xxhash64(id), n_outside))",
        partner=f"explode(IF(label = crowd, {minority_blocks}, {dominant_blocks}))",
    )
    tiles = with_sql_columns(
        assignments,
        group_id="crowd",
        one="least(block, partner)",
        other="greatest(block, partner)",
    )
    return tiles.select(*TILE_KEY, "block", "id", "label")


def link_labels(tiles: DataFrame, payload_column: str, matcher: Matcher) -> DataFrame:
    """Return edges connecting the labels that match, directly or transitively, in ``tiles``."""

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch, bounds in rebatch_by_group(batches, *TILE_KEY):
            left_block, right_block, block, labels = (
                batch[name].to_numpy() for name in ("one", "other", "block", "label")
            )
            in_left = block == left_block
            in_right = block == right_block
            payloads = batch[payload_column]
            for start, end in pairwise(bounds.tolist()):
                side_indices = np.flatnonzero(in_left[start:end]), np.flatnonzero(
                    in_right[start:end]
                )
                yield _link_tile(
                    labels[start:end], *side_indices, matcher(payloads[start:end])
                )

    sorted_tiles = (
        tiles.select(*TILE_KEY, "block", "label", payload_column)
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
    )
    return sorted_tiles.mapInArrow(
        lambda batches: contract_to_stars(generate_edges(batches)), EDGE_SCHEMA
    )


def _link_tile(
    labels: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    match_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the label pairs that a tile connects, merging components incrementally to skip redundant comparisons."""
    unique_labels, label_codes = np.unique(labels, return_inverse=True)
    roots = np.arange(len(unique_labels))
    for start in range(0, len(right), ROWS_PER_CHUNK):
        rows = right[start : start + ROWS_PER_CHUNK]
        components = roots[label_codes]
        columns = (
            left[components[left] != components[rows[0]]]
            if (components[rows] == components[rows[0]]).all()
            else left
        )
        row_indices, column_indices = np.nonzero(match_pairs(rows, columns))
        if len(row_indices):
            roots = local_component_roots(
                len(unique_labels),
                components[rows[row_indices]],
                components[columns[column_indices]],
            )[roots]
    return np.column_stack([unique_labels, unique_labels[roots]])[
        unique_labels != unique_labels[roots]
    ]
