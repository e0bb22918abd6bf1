"""Rank the full catalog for every user, excluding the items that the user already knows.

For dot-product scores of dense vectors, users are hash-partitioned into blocks and items are split into shards. Each
task multiplies one block by one shard, masks the known items and returns only each user's top k, so the full cross
join is never materialised. Shards are ordered by descending vector norm. A score cannot exceed the product of the two
norms, so after the first shard a user is scored only against shards that could still beat their k-th best score.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.frames import (
    broadcast_if_small,
    with_sql_columns,
    union_by_name,
    union_for_arrow,
    task_count,
    collect_aggregates,
)
from tastemill.functions.arrays import top_k_per_group, lookup_indices, to_numpy
from tastemill.functions.scores import (
    TIE_MARGIN,
    array_of,
    dot,
    descending_score_key,
    double_literal,
)
from tastemill.operators.ordering import add_row_numbers, top_k
from tastemill.operators.tiles import MAX_PARTITIONS
from tastemill.reporting import report
from tastemill.workspace import staged, staged_for_lookup, stage_with_metrics

ITEMS_PER_SHARD = 50_000
USERS_PER_BLOCK = 100_000
KNOWN_PER_BLOCK = 2_000_000
MIN_TILE_SCORES = 2_000_000
SCORES_PER_CHUNK = 1 << 19
LANES = 256
RANKS_PER_ARRAY = 10_000

# A single-precision dot product may exceed the exact value by up to this factor.
ROUNDING_SAFETY_FACTOR = 1.0001

_VECTOR_NORM_EXPR = f"sqrt({dot('vector', 'vector')})"


def top_k_by_global_score(
    users: DataFrame, items: DataFrame, known: DataFrame, k: int
) -> DataFrame:
    """Like ``top_k_items``, but each item has one global ``score``. ``users`` has columns ``user_id, n_known``.

    A user with n known items needs only the top n + k candidates, so the cost is linear in the size of ``known``.
    """
    n_candidates = collect_aggregates(
        users, n_places=f"coalesce(max(n_known), 0) + {k}"
    )["n_places"]
    ranked_items = add_row_numbers(
        items, ["-round(score, 9)", "item_id"], "chart_place"
    ).filter(f"chart_place < {n_candidates}")
    last_rank = f"n_known + {k - 1}"
    rank_chunks = users.selectExpr(
        "*", f"explode(sequence(0L, {last_rank}, {RANKS_PER_ARRAY})) AS first"
    )
    user_ranks = rank_chunks.selectExpr(
        "user_id",
        f"explode(sequence(first, least(first + {RANKS_PER_ARRAY - 1}, {last_rank}))) AS chart_place",
    )
    candidates = user_ranks.join(staged_for_lookup(ranked_items), "chart_place")
    unseen = candidates.join(known.hint("merge"), ["user_id", "item_id"], "left_anti")
    return top_k(unseen, ["user_id"], ["chart_place"], k).select(
        "user_id", "place", "item_id", "score"
    )


def top_k_items(
    users: DataFrame,
    items: DataFrame,
    known: DataFrame,
    k: int,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Return each user's top ``k`` unseen items with ``place`` and ``score``, breaking ties by lowest item id.

    The inputs must be materialised, with columns ``user_id, vector``, ``item_id, vector`` and ``user_id, item_id``.
    """
    counts = collect_aggregates(
        union_by_name([users, items]),
        n_users="count(user_id)",
        n_items="count(item_id)",
    )
    min_block_users = MIN_TILE_SCORES / max(1, min(counts["n_items"], items_per_shard))
    # A task also holds its users' known items, so blocks shrink as the known items per user grow.
    max_block_users = min(
        USERS_PER_BLOCK,
        max(1, counts["n_users"] * KNOWN_PER_BLOCK / max(1, known.count())),
    )
    n_blocks = task_count(
        users.sparkSession, counts["n_users"], min_block_users, max_block_users
    )
    if counts["n_items"] <= items_per_shard:
        return _search(
            *(with_sql_columns(df, shard="0L") for df in (users, items, known)),
            k,
            n_blocks,
            range(1),
        )

    items = add_row_numbers(
        with_sql_columns(items, length=_VECTOR_NORM_EXPR),
        ["-length", "item_id"],
        "position",
    )
    items = staged(with_sql_columns(items, shard=f"position DIV {items_per_shard}"))
    known = staged(
        known.join(
            broadcast_if_small(items.select("item_id", "shard"), counts["n_items"]),
            "item_id",
        )
    )
    first_shard_results = staged(
        _search(
            with_sql_columns(users, shard="0L"), items, known, k, n_blocks, range(1)
        )
    )

    shard_max_norms = (
        items.filter(f"position % {items_per_shard} = 0 AND shard > 0")
        .select("length")
        .collect()
    )
    can_reach_threshold = f"bar IS NULL OR length * longest * {ROUNDING_SAFETY_FACTOR} + {double_literal(TIE_MARGIN)} >= bar"
    shard_count_expr = f"size(filter({array_of(double_literal(row.length) for row in shard_max_norms)}, longest -> {can_reach_threshold}))"
    thresholds = first_shard_results.filter(f"place = {k}").selectExpr(
        "user_id", "score AS bar"
    )
    user_bounds = with_sql_columns(
        staged(with_sql_columns(users, length=_VECTOR_NORM_EXPR)).join(
            thresholds, "user_id", "left"
        ),
        n_more=shard_count_expr,
    )
    user_bounds, metrics = stage_with_metrics(
        user_bounds, n_more="coalesce(max(n_more), 0)", n_visits="sum(n_more)"
    )
    report(
        "catalog search",
        {"n_later_shards": len(shard_max_norms), "n_visits": metrics["n_visits"]}
        | counts,
    )
    user_shards = with_sql_columns(
        user_bounds.filter("n_more > 0"), shard="explode(sequence(1L, n_more))"
    )
    remaining_results = _search(
        user_shards, items, known, k, n_blocks, range(1, metrics["n_more"] + 1)
    )
    return top_k(
        union_by_name([first_shard_results, remaining_results]),
        ["user_id"],
        [descending_score_key("score"), "item_id"],
        k,
    )


def _search(
    users: DataFrame,
    items: DataFrame,
    known: DataFrame,
    k: int,
    n_blocks: int,
    shards: range,
) -> DataFrame:
    """Return the top ``k`` items for each user and ``shard`` in ``users``, restricted to the range ``shards``."""
    block_expr = f"pmod(xxhash64(user_id), {n_blocks}) AS block"
    rows = union_for_arrow(
        [
            users.selectExpr("user_id", "vector", block_expr, "shard"),
            items.selectExpr(
                "item_id",
                "vector",
                "shard",
                f"explode(sequence(0L, {n_blocks - 1})) AS block",
            ),
            known.selectExpr("user_id", "item_id", block_expr, "shard"),
        ]
    ).filter(f"shard >= {shards.start} AND shard < {shards.stop}")

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_tile(pa.Table.from_batches(list(batches)), k)

    tiles = rows.selectExpr(
        f"INT(shard * {n_blocks} + block) AS tile", "user_id", "item_id", "vector"
    )
    tiles = tiles.repartitionById(
        min(n_blocks * max(1, len(shards)), MAX_PARTITIONS), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(
        search_batches, "user_id bigint, place int, item_id bigint, score double"
    )


def _search_tile(rows: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    users = rows.filter(rows["item_id"].is_null())
    items = rows.filter(rows["user_id"].is_null()).sort_by("item_id")
    if not len(users) or not len(items):
        return
    user_ids = to_numpy(users["user_id"])
    item_ids = to_numpy(items["item_id"])
    user_vectors = to_numpy(users["vector"])
    item_vectors = to_numpy(items["vector"]).T.copy()

    known = rows.select(["user_id", "item_id"]).drop_null()
    row_idx = lookup_indices(to_numpy(known["user_id"]), user_ids)
    col_idx = lookup_indices(to_numpy(known["item_id"]), item_ids)
    known_flat_idx = np.sort(
        (row_idx * len(items) + col_idx)[(row_idx >= 0) & (col_idx >= 0)]
    )

    chunk_size = math.ceil(SCORES_PER_CHUNK / len(items))
    for offset in range(0, len(users), chunk_size):
        scores = user_vectors[offset : offset + chunk_size] @ item_vectors
        flat_offset = offset * len(items)
        start, end = np.searchsorted(
            known_flat_idx, [flat_offset, flat_offset + scores.size]
        )
        scores.ravel()[known_flat_idx[start:end] - flat_offset] = -np.inf

        user_idx, item_idx = np.divmod(
            np.flatnonzero(scores >= _top_k_lower_bound(scores, k)[:, None]), len(items)
        )
        candidate_scores = scores[user_idx, item_idx].astype(np.float64)
        top_idx, ranks = top_k_per_group(user_idx, candidate_scores, k)
        columns = [
            user_ids[offset + user_idx[top_idx]],
            ranks.astype(np.int32),
            item_ids[item_idx[top_idx]],
            candidate_scores[top_idx],
        ]
        yield pa.record_batch(columns, names=["user_id", "place", "item_id", "score"])


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a finite lower bound on each row's top ``k`` scores: the k-th highest maximum of its strided slices."""
    n_lanes = min(max(LANES, k), scores.shape[1])
    maxima = (
        scores[:, : scores.shape[1] // n_lanes * n_lanes]
        .reshape(len(scores), -1, n_lanes)
        .max(axis=1)
    )
    kth_largest = np.sort(maxima, axis=1)[:, -min(k, n_lanes)]
    return np.maximum(kth_largest - TIE_MARGIN, np.finfo(scores.dtype).min)
