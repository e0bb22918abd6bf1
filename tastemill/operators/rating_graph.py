"""A bipartite rating graph for iterative jobs that update each user and movie from its neighbors' vectors.

The ratings are partitioned twice, into user blocks and movie blocks, and checkpointed. Each step is one cogroup:
a block receives the neighbor (``partner``) vectors it needs, computes its own and sends them to the blocks of the
opposite side. A user or movie with too many ratings for one block is salted across several, which compute partial
sums that are then merged.

Rows are ``(block, packed)``: an entire block or message of vectors is serialized as one value, because converting
millions of small rows to Python at every step would cost several times as much as the computation itself.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.frames import (
    broadcast_if_small,
    run_concurrently,
    union_by_name,
    aggregate_by,
    task_count,
    collect_aggregates,
)
from tastemill.functions.arrays import (
    factorize_ids,
    serialize_arrays,
    lookup_indices,
    find_runs,
    matrix_to_list_array,
    to_numpy,
    deserialize_arrays,
)
from tastemill.workspace import checkpoint_rows

OPPOSITE_SIDE = {"user": "movie", "movie": "user"}

MAX_BLOCK_RATINGS = 8_000_000
VECTORS_PER_MESSAGE = 4096

# Salting adds a shuffle to every step, which isn't worthwhile below this many ratings.
MIN_SALTED_RATINGS = 1_000_000

# In ratings times vector width: the minimum that justifies a task, and the maximum size of a task's vectors.
MIN_BLOCK_ELEMENTS = 500_000
MAX_BLOCK_ELEMENTS = 100_000_000

_ARROW_SCHEMA = pa.schema({"block": pa.int32(), "packed": pa.binary()})
_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)

# Reserved block ids for messages that aren't sent to the opposite side: this id holds a step's results, and lower
# ids collect the partial sums of salted entities.
_RESULT_BLOCK_ID = -1
_N_MERGE_BUCKETS = 1_000_003


class Block(NamedTuple):
    """One task's ratings: each entity has ``counts`` ratings at offset ``starts``, each with a neighbor vector."""

    starts: np.ndarray
    counts: np.ndarray
    columns: dict[str, np.ndarray]
    partner: np.ndarray
    vectors: np.ndarray

    def only(self, entities: np.ndarray) -> Self:
        return self._replace(starts=self.starts[entities], counts=self.counts[entities])


class UpdateStep(NamedTuple):
    """Callbacks that compute one row per entity: ``solve`` directly, or ``finish`` on summed ``add_up`` partials."""

    solve: Callable[[Block], np.ndarray]
    add_up: Callable[[Block], np.ndarray]
    finish: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class RatingGraph:
    """The rating blocks of each side; ``salted`` lists the sides with an entity split across several blocks."""

    blocks: Mapping[str, GroupedData]
    n_blocks: int
    salted: set[str]

    def update(
        self,
        side: str,
        step: UpdateStep,
        neighbors: DataFrame | Callable[[np.ndarray], np.ndarray],
        keep: bool = False,
    ) -> DataFrame:
        """Compute one side's vectors as messages to the opposite side. With ``keep``, also emit results for ``kept``.

        ``neighbors`` is either the opposite side's messages or a function that initializes vectors from ids.
        """

        def update_from_messages(block: pa.Table, messages: pa.Table) -> pa.Table:
            received = list(deserialize_arrays(messages["packed"]))
            ids, vectors = (
                np.concatenate([message[name] for message in received])
                for name in ("ids", "vectors")
            )
            return _to_arrow_table(
                row
                for arrays in deserialize_arrays(block["packed"])
                for row in _run_step(step, arrays, ids, vectors, keep)
            )

        def update_from_initializer(block: pa.Table) -> pa.Table:
            (arrays,) = deserialize_arrays(block["packed"])
            return _to_arrow_table(
                _run_step(
                    step,
                    arrays,
                    arrays["partner_ids"],
                    neighbors(arrays["partner_ids"]),
                    keep,
                )
            )

        if isinstance(neighbors, DataFrame):
            incoming = _group_by_block(
                neighbors.where(f"block > {_RESULT_BLOCK_ID}"), self.n_blocks
            )
            outgoing = (
                self.blocks[side]
                .cogroup(incoming)
                .applyInArrow(update_from_messages, _SCHEMA)
            )
        else:
            outgoing = self.blocks[side].applyInArrow(update_from_initializer, _SCHEMA)
        return (
            _merge_salted_partials(checkpoint_rows(outgoing), step, self.n_blocks, keep)
            if side in self.salted
            else outgoing
        )


def kept(messages: DataFrame) -> DataFrame:
    """Select the result messages of an update run with ``keep``, which hold each entity's vector exactly once."""
    return messages.where(f"block = {_RESULT_BLOCK_ID}")


def messages_to_rows(messages: DataFrame, element_type: str) -> DataFrame:
    """Deserialize result messages into rows of ``entity``, ``n_ratings`` and ``vector``."""

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message in (
            message
            for batch in batches
            for message in deserialize_arrays(batch["packed"])
        ):
            columns = [
                message["ids"],
                message["counts"],
                matrix_to_list_array(message["vectors"]),
            ]
            yield pa.record_batch(columns, names=["entity", "n_ratings", "vector"])

    return messages.mapInArrow(
        deserialize, f"entity bigint, n_ratings bigint, vector array<{element_type}>"
    )


def rows_to_messages(routed_vectors: DataFrame) -> DataFrame:
    """Serialize rows of ``block``, ``entity`` and ``vector`` into messages for ``update``."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("block") for batch in batches):
            block_ids, ids, vectors = (
                to_numpy(batch[name]) for name in ("block", "entity", "vector")
            )
            yield from _to_arrow_table(
                _build_messages(
                    block_ids, np.arange(len(ids)), ids=ids, vectors=vectors
                )
            ).to_batches()

    return routed_vectors.mapInArrow(serialize, _SCHEMA)


def _group_by_block(df: DataFrame, n_blocks: int) -> GroupedData:
    return df.repartitionById(n_blocks, "block").groupBy("block")


def _to_arrow_table(rows: Iterable[tuple[int, bytes]]) -> pa.Table:
    """Build a table with one record batch per row, so no single buffer has to hold all of a block's messages."""
    batches = (
        pa.record_batch([[block_id], [payload]], schema=_ARROW_SCHEMA)
        for block_id, payload in rows
    )
    return pa.Table.from_batches(batches, _ARROW_SCHEMA)


def _build_messages(
    block_ids: np.ndarray, entities: np.ndarray, **payload: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Serialize the entities' payload per destination block. ``block_ids`` is sorted and aligned with ``entities``."""
    for start, length in zip(*find_runs(block_ids)):
        for chunk in np.split(
            entities[start : start + length],
            range(VECTORS_PER_MESSAGE, length, VECTORS_PER_MESSAGE),
        ):
            yield block_ids[start], serialize_arrays(
                **{name: values[chunk] for name, values in payload.items()}
            )


def _run_step(
    step: UpdateStep,
    arrays: dict[str, np.ndarray],
    neighbor_ids: np.ndarray,
    neighbor_vectors: np.ndarray,
    keep: bool,
) -> Iterator[tuple[int, bytes]]:
    neighbor_idx = lookup_indices(arrays["partner_ids"], neighbor_ids)[
        arrays["partner"]
    ]
    block = Block(
        np.cumsum(arrays["counts"]) - arrays["counts"],
        arrays["counts"],
        arrays,
        neighbor_idx,
        neighbor_vectors,
    )
    unsalted = np.flatnonzero(~arrays["is_piece"])
    salted = np.flatnonzero(arrays["is_piece"])

    results = {
        "ids": arrays["ids"][unsalted],
        "vectors": step.solve(block.only(unsalted)),
    }
    yield from _build_messages(arrays["needed_by"], arrays["needed"], **results)
    if keep:
        yield from _build_messages(
            np.full(len(unsalted), _RESULT_BLOCK_ID),
            np.arange(len(unsalted)),
            counts=block.counts[unsalted],
            **results,
        )
    for idx, sums in zip(salted, step.add_up(block.only(salted))):
        entity_id = arrays["ids"][idx]
        yield _RESULT_BLOCK_ID - 1 - entity_id % _N_MERGE_BUCKETS, serialize_arrays(
            id=entity_id, count=block.counts[idx], sums=sums
        )


def _merge_salted_partials(
    messages: DataFrame, step: UpdateStep, n_blocks: int, keep: bool
) -> DataFrame:
    """Merge the partial sums of salted entities. They have so many neighbors that their vectors go to every block."""
    block_ids = np.arange(_RESULT_BLOCK_ID if keep else 0, n_blocks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = {}, {}
        for message in (
            message
            for batch in batches
            for message in deserialize_arrays(batch["packed"])
        ):
            counts[message["id"]] = counts.get(message["id"], 0) + message["count"]
            sums[message["id"]] = sums.get(message["id"], 0) + message["sums"]
        merged = {"ids": np.array([*counts]), "counts": np.array([*counts.values()])}
        merged["vectors"] = step.finish(np.array([*sums.values()]))
        entity_idx = np.tile(np.arange(len(counts)), len(block_ids))
        yield from _to_arrow_table(
            _build_messages(block_ids.repeat(len(counts)), entity_idx, **merged)
        ).to_batches()

    merged_messages = (
        messages.where(f"block < {_RESULT_BLOCK_ID}")
        .groupBy("block")
        .applyInArrow(merge, _SCHEMA)
    )
    return union_by_name(
        [messages.where(f"block >= {_RESULT_BLOCK_ID}"), merged_messages]
    )


def _pack_block(ratings: pa.Table) -> pa.Table:
    """Index and serialize a block's ratings once, with a routing table of the unsalted entities each block needs."""
    ids, entity_idx = factorize_ids(to_numpy(ratings["entity"]))
    neighbor_ids, neighbor_idx = factorize_ids(to_numpy(ratings["partner"]))
    order = np.argsort(entity_idx * len(neighbor_ids) + neighbor_idx)
    is_salted = np.zeros(len(ids), dtype=bool)
    is_salted[entity_idx] = to_numpy(ratings["is_piece"])

    route_keys = (
        to_numpy(ratings["partner_block"]) * np.int64(len(ids))
        + (np.cumsum(~is_salted) - 1)[entity_idx]
    )
    route_blocks, route_entities = np.divmod(
        factorize_ids(route_keys[~is_salted[entity_idx]])[0], len(ids)
    )
    edge_attrs = ratings.drop_columns(
        ["block", "entity", "partner", "partner_block", "is_piece"]
    )
    payload = serialize_arrays(
        ids=ids,
        counts=np.bincount(entity_idx),
        is_piece=is_salted,
        partner_ids=neighbor_ids,
        partner=neighbor_idx[order].astype(np.int32),
        needed=route_entities.astype(np.int32),
        needed_by=route_blocks.astype(np.int32),
        **{name: to_numpy(edge_attrs[name])[order] for name in edge_attrs.column_names},
    )
    return _to_arrow_table([(ratings["block"][0].as_py(), payload)])


class BlockAssignment(NamedTuple):
    """Ratings with added ``user_block``, ``movie_block``, ``user_salted`` and ``movie_salted`` columns."""

    ratings: DataFrame
    n_blocks: int
    salted: set[str]
    n_ratings: int
    n_movies: int

    def routes(self, side: str) -> DataFrame:
        """Return a side's routing table: each ``block`` with every neighbor ``entity`` whose vector it needs."""
        return self.ratings.selectExpr(
            f"{OPPOSITE_SIDE[side]}_id AS entity", f"{side}_block AS block"
        ).distinct()


def place_ratings(
    ratings: DataFrame, width: int, max_block_ratings: int = MAX_BLOCK_RATINGS
) -> BlockAssignment:
    """Profile materialized ratings and assign them to blocks sized for vectors of length ``width``."""
    endpoints = ratings.selectExpr(
        "stack(2, true, user_id, false, movie_id) AS (is_user, entity)"
    )
    degrees = aggregate_by(endpoints, ["is_user", "entity"], n="count(*)")
    side_filters = {"user": "is_user", "movie": "NOT is_user"}
    stats = collect_aggregates(
        degrees,
        n_ratings="coalesce(sum(n) DIV 2, 0)",
        n_movies="count_if(NOT is_user)",
        larger_side="greatest(count_if(is_user), count_if(NOT is_user))",
        **{
            side: f"coalesce(max(IF({side_filters[side]}, n, 0)), 0)"
            for side in OPPOSITE_SIDE
        },
    )
    capacity = max_block_ratings
    if stats["larger_side"] * width > MAX_BLOCK_ELEMENTS:
        capacity = min(capacity, MAX_BLOCK_ELEMENTS // width)
    n_blocks = task_count(
        ratings.sparkSession, stats["n_ratings"], MIN_BLOCK_ELEMENTS / width, capacity
    )
    skew_threshold = min(
        capacity, max(MIN_SALTED_RATINGS, stats["n_ratings"] // n_blocks // 2)
    )
    salted_sides = {side for side in OPPOSITE_SIDE if stats[side] > skew_threshold}

    for side, other_side in OPPOSITE_SIDE.items():
        columns, n_salts = ratings.columns, "1"
        if side in salted_sides:
            hot_keys = degrees.where(
                f"{side_filters[side]} AND n > {skew_threshold}"
            ).withColumnRenamed("entity", f"{side}_id")
            ratings = ratings.join(
                broadcast_if_small(hot_keys, stats["n_ratings"] // skew_threshold),
                f"{side}_id",
                "left",
            )
            n_salts = f"least(coalesce(ceil(8 * n / {skew_threshold}), 1), {n_blocks})"
        block_expr = f"(pmod(xxhash64({side}_id), {n_blocks}) + pmod(hash({other_side}_id), {n_salts})) % {n_blocks}"
        ratings = ratings.selectExpr(
            *columns,
            f"INT({block_expr}) AS {side}_block",
            f"{n_salts} > 1 AS {side}_salted",
        )
    return BlockAssignment(
        ratings, n_blocks, salted_sides, stats["n_ratings"], stats["n_movies"]
    )


def rating_graph(
    placement: BlockAssignment,
    columns: Mapping[str, str],
    sides: Iterable[str] = OPPOSITE_SIDE,
) -> RatingGraph:
    """Build and checkpoint the blocks of ``sides``. ``columns`` names SQL expressions to store with each rating."""

    def build_blocks(side: str) -> GroupedData:
        edges = placement.ratings.selectExpr(
            f"{side}_block AS block",
            f"{side}_id AS entity",
            f"{OPPOSITE_SIDE[side]}_id AS partner",
            f"{OPPOSITE_SIDE[side]}_block AS partner_block",
            f"{side}_salted AS is_piece",
            *(f"{sql} AS {name}" for name, sql in columns.items()),
        )
        packed = _group_by_block(edges, placement.n_blocks).applyInArrow(
            _pack_block, _SCHEMA
        )
        return _group_by_block(checkpoint_rows(packed), placement.n_blocks)

    blocks = run_concurrently(
        placement.ratings.sparkSession, [partial(build_blocks, side) for side in sides]
    )
    return RatingGraph(dict(zip(sides, blocks)), placement.n_blocks, placement.salted)
