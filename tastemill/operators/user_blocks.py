"""User-partitioned ratings for iterative jobs where the catalog is small relative to the number of ratings.

Sending every user vector to its movies' blocks shuffles about one vector per rating per iteration. Instead, the
ratings are partitioned once by user, and neither they nor the user vectors are shuffled again. Movie vectors are
broadcast. Each task processes its blocks sequentially, computes their user vectors, and accumulates a partial sum
per movie. Only those sums are shuffled, so memory and network I/O scale with the catalog size, which is bounded.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.frames import aggregate_by
from tastemill.functions.arrays import (
    factorize_ids,
    serialize_arrays,
    lookup_indices,
    find_runs,
    matrix_to_list_array,
    to_numpy,
    deserialize_arrays,
)
from tastemill.operators.rating_graph import (
    VECTORS_PER_MESSAGE,
    Block,
    BlockAssignment,
    UpdateStep,
)
from tastemill.workspace import checkpoint_rows, release_shuffles

BLOCK_RATINGS = 1_000_000
MAX_TASK_BLOCKS = 50
MOVIES_PER_CHUNK = 256
MOVIES_PER_STEP = 2048

# Limits on n_movies * width for the broadcast vectors and for each task's partial sums.
MAX_VECTOR_ELEMENTS = 4_000_000
MAX_SUM_ELEMENTS = 60_000_000

_SCHEMA = "block int, packed binary"


def can_use_user_blocks(
    assignment: BlockAssignment, vector_width: int, sum_width: int
) -> bool:
    """Return whether the ratings exceed one block, each user fits in a block, and the catalog is within the limits."""
    return (
        assignment.n_ratings > BLOCK_RATINGS
        and "user" not in assignment.salted
        and assignment.n_movies * vector_width <= MAX_VECTOR_ELEMENTS
        and assignment.n_movies * sum_width <= MAX_SUM_ELEMENTS
    )


def tasks_per_pass(assignment: BlockAssignment, n_concurrent_passes: int = 1) -> int:
    """Return the fewest tasks per concurrent pass that keep all cores busy, since each task shuffles its own sums."""
    n_blocks = math.ceil(assignment.n_ratings / BLOCK_RATINGS)
    cores = math.ceil(
        assignment.ratings.sparkSession.sparkContext.defaultParallelism
        / n_concurrent_passes
    )
    return min(n_blocks, cores * math.ceil(n_blocks / MAX_TASK_BLOCKS / cores))


@dataclass(frozen=True)
class UserBlocks:
    """Checkpointed rating blocks. Movie vector matrices have one row per id in the sorted ``movie_ids``."""

    blocks: DataFrame
    n_tasks: int
    movie_ids: np.ndarray
    movie_counts: np.ndarray

    @classmethod
    def build(
        cls, assignment: BlockAssignment, columns: dict[str, str], n_tasks: int
    ) -> Self:
        """Partition ratings by user and checkpoint them. ``columns`` maps names to SQL expressions stored per rating."""
        n_blocks = n_tasks * math.ceil(assignment.n_ratings / BLOCK_RATINGS / n_tasks)
        df = assignment.ratings.selectExpr(
            f"INT(pmod(xxhash64(user_id), {n_blocks})) AS block",
            "BIGINT(user_id) AS user_id",
            "BIGINT(movie_id) AS movie_id",
            *(f"{sql} AS {name}" for name, sql in columns.items()),
        )
        ids, counts = map(
            to_numpy,
            aggregate_by(df, ["movie_id"], n="count(*)")
            .toArrow()
            .sort_by("movie_id")
            .columns,
        )
        blocks = df.repartitionById(n_blocks, "block").groupBy("block")
        packed = blocks.applyInArrow(lambda ratings: _pack_block(ratings, ids), _SCHEMA)
        return cls(checkpoint_rows(packed), n_tasks, ids, counts)

    def next_movies(
        self,
        user_step: UpdateStep,
        movie_step: UpdateStep,
        movies: np.ndarray | Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Run one iteration: solve for user vectors given the movie vectors, then return updated movie vectors.

        ``movies`` may instead be a function that initializes user vectors from their ids.
        """
        movies_broadcast = self.blocks.sparkSession.sparkContext.broadcast(movies)
        n_movies = len(self.movie_ids)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            source, sums = movies_broadcast.value, {}
            for arrays in _unpack_batches(batches):
                users = (
                    source(arrays["ids"])
                    if callable(source)
                    else user_step.solve(_group_by_user(arrays, source))
                )
                _accumulate_partial_sums(
                    sums, movie_step, _group_by_movie(arrays, users, n_movies)
                )
            while sums:
                chunk_id, total = sums.popitem()
                yield _pack_record_batch(chunk_id, sums=total)

        def solve_movies(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield _pack_record_batch(
                key[0].as_py(),
                vectors=movie_step.finish(
                    sum(partial["sums"] for partial in _unpack_batches(batches))
                ),
            )

        partial_sums = self.blocks.coalesce(self.n_tasks).mapInArrow(
            compute_partial_sums, _SCHEMA
        )
        solved = (
            partial_sums.repartitionById(2 * self.n_tasks, "block")
            .groupBy("block")
            .applyInArrow(solve_movies, _SCHEMA)
        )
        chunks = solved.toArrow().sort_by("block")
        release_shuffles(solved)
        movies_broadcast.destroy()
        return np.concatenate(
            [chunk["vectors"] for chunk in deserialize_arrays(chunks["packed"])]
        )

    def user_rows(self, step: UpdateStep, movies: np.ndarray) -> DataFrame:
        """Solve for user vectors given the movie vectors, returning ``entity``, ``n_ratings`` and a float ``vector``."""
        movies_broadcast = self.blocks.sparkSession.sparkContext.broadcast(movies)

        def solve_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for arrays in _unpack_batches(batches):
                users = _build_vector_table(
                    arrays["ids"],
                    arrays["counts"],
                    step.solve(_group_by_user(arrays, movies_broadcast.value)),
                )
                yield from users.to_batches(VECTORS_PER_MESSAGE)

        return self.blocks.mapInArrow(
            solve_users, "entity bigint, n_ratings bigint, vector array<float>"
        )

    def movie_rows(self, movies: np.ndarray) -> DataFrame:
        """Convert movie vectors to a DataFrame of ``entity``, ``n_ratings`` and ``vector``."""
        return self.blocks.sparkSession.createDataFrame(
            _build_vector_table(self.movie_ids, self.movie_counts, movies)
        )


def _pack_record_batch(block: int, **arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "packed": pa.array([serialize_arrays(**arrays)], pa.binary()),
        }
    )


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[str, np.ndarray]]:
    return (
        arrays for batch in batches for arrays in deserialize_arrays(batch["packed"])
    )


def _build_vector_table(
    ids: np.ndarray, counts: np.ndarray, vectors: np.ndarray
) -> pa.Table:
    return pa.table(
        {"entity": ids, "n_ratings": counts, "vector": matrix_to_list_array(vectors)}
    )


def _pack_block(ratings: pa.Table, movie_ids: np.ndarray) -> pa.Table:
    """Serialize a block's ratings sorted by user, with a ``by_movie`` permutation that sorts them by movie."""
    ids, user_indices = factorize_ids(to_numpy(ratings["user_id"]))
    movie_indices = lookup_indices(to_numpy(ratings["movie_id"]), movie_ids)
    order = np.argsort(user_indices * len(movie_ids) + movie_indices)
    movie_indices = movie_indices[order].astype(np.min_scalar_type(len(movie_ids)))
    payload = ratings.drop_columns(["block", "user_id", "movie_id"])
    batch = _pack_record_batch(
        ratings["block"][0].as_py(),
        ids=ids,
        counts=np.bincount(user_indices),
        movie=movie_indices,
        by_movie=np.argsort(movie_indices, kind="stable").astype(np.int32),
        columns={name: to_numpy(payload[name])[order] for name in payload.column_names},
    )
    return pa.Table.from_batches([batch])


def _group_by_user(arrays: dict[str, np.ndarray], movies: np.ndarray) -> Block:
    return Block(
        np.cumsum(arrays["counts"]) - arrays["counts"],
        arrays["counts"],
        arrays["columns"],
        arrays["movie"],
        movies,
    )


def _group_by_movie(
    arrays: dict[str, np.ndarray], users: np.ndarray, n_movies: int
) -> Block:
    counts = np.bincount(arrays["movie"], minlength=n_movies)
    order = arrays["by_movie"]
    columns = {name: values[order] for name, values in arrays["columns"].items()}
    return Block(
        np.cumsum(counts) - counts,
        counts,
        columns,
        np.arange(len(users)).repeat(arrays["counts"])[order],
        users,
    )


def _accumulate_partial_sums(
    sums: dict[int, np.ndarray], step: UpdateStep, block: Block
) -> None:
    """Add a block's partial sums to ``sums`` in place. Each key identifies a chunk of consecutive movies."""
    for first_movie in range(0, len(block.counts), MOVIES_PER_STEP):
        rated_movies = first_movie + np.flatnonzero(
            block.counts[first_movie : first_movie + MOVIES_PER_STEP]
        )
        partial_sums, (chunk_ids, offsets) = step.add_up(
            block.only(rated_movies)
        ), np.divmod(rated_movies, MOVIES_PER_CHUNK)
        for start, length in zip(*find_runs(chunk_ids)):
            chunk_id = int(chunk_ids[start])
            chunk_slice = slice(start, start + length)
            if chunk_id not in sums:
                n_movies = min(
                    MOVIES_PER_CHUNK, len(block.counts) - chunk_id * MOVIES_PER_CHUNK
                )
                sums[chunk_id] = np.zeros((n_movies, partial_sums.shape[1]))
            sums[chunk_id][offsets[chunk_slice]] += partial_sums[chunk_slice]
