"""Connected components of a graph with 64-bit node ids."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.frames import lookup, aggregate_by
from tastemill.workspace import staged, stage_with_metrics

EDGE_SCHEMA = "id bigint, root bigint"
LINKS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(id, root)`` edges, map each ``id`` to the smallest id in its component, which gets no row itself.

    In each round, every task contracts a bounded number of edges to stars. A large-star and a small-star step
    follow (Kiveris et al., 2014), which converge in few rounds even on long chains. Both steps use partial
    aggregations and joins, so no task has to hold all edges of a node.
    """
    while True:
        edges, metrics = stage_with_metrics(
            edges.select("id", "root"), n_links="count(*)"
        )
        coalesced_df = edges.coalesce(
            max(1, math.ceil(metrics["n_links"] / LINKS_PER_TASK))
        )
        stars_df = staged(coalesced_df.mapInArrow(_contract_partition, EDGE_SCHEMA))
        if metrics["n_links"] <= LINKS_PER_TASK or _are_disjoint_stars(stars_df):
            return stars_df
        edges = _small_star(_large_star(stars_df))


def local_component_roots(
    n_nodes: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node 0 to ``n_nodes - 1`` over the edges ``(one[i], other[i])``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[one] != roots[other]).any():
        one = roots[one[is_unmerged]]
        other = roots[other[is_unmerged]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def contract_to_stars(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce arrays of id pairs to the fewest edges that preserve connectivity, one bounded batch at a time."""
    pending, n_pending = [], 0
    for pairs in filter(len, edge_arrays):
        if n_pending + len(pairs) > LINKS_PER_TASK and pending:
            yield _build_star_edges(pending)
            pending, n_pending = [], 0
        pending.append(pairs)
        n_pending += len(pairs)
    if pending:
        yield _build_star_edges(pending)


def _build_star_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
    ids, inverse = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = ids[local_component_roots(len(ids), *inverse.reshape(-1, 2).T)]
    return pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.column_stack([ids.to_numpy() for ids in batch.columns]) for batch in batches
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, id, root, root, id) AS (node, neighbour)")


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = aggregate_by(
        _symmetrize_edges(edges), ["node"], lowest="min(neighbour)", n_links="count(*)"
    )
    return nodes_df.filter("lowest < node AND n_links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest id among the node and its neighbours."""
    neighbours_df = _symmetrize_edges(edges)
    min_ids_df = aggregate_by(
        neighbours_df, ["node"], root="least(node, min(neighbour))"
    )
    return (
        lookup(neighbours_df.filter("neighbour > node"), min_ids_df, "node")
        .selectExpr("neighbour AS id", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest id among them."""
    joined_df = lookup(edges, aggregate_by(edges, ["id"], lowest="min(root)"), "id")
    return joined_df.selectExpr(
        "IF(root = lowest, id, root) AS id", "lowest AS root"
    ).distinct()
