"""Matrix factorisation of explicit ratings by alternating least squares (ALS).

The loss matches MLlib's ALS: squared error plus, for every rating, the penalty times the squared norms of its
two vectors. Training uses ``rating_graph`` instead of MLlib because it has to support 64-bit ids, split a hot
movie across several tasks, learn biases and drift jointly with the factors, and fit a whole hyperparameter grid
in one series of shuffles. With many ratings and a small catalog, it uses ``user_blocks``, which produces the
same models without shuffling the user vectors.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tastemill.frames import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    union_by_name,
    collect_aggregates,
)
from tastemill.functions.arrays import hashed_uniform
from tastemill.functions.scores import array_of, dot, struct_of
from tastemill.operators.rating_graph import (
    MAX_BLOCK_RATINGS,
    OPPOSITE_SIDE,
    Block,
    RatingGraph,
    UpdateStep,
    rows_to_messages,
    messages_to_rows,
    kept,
    place_ratings,
    rating_graph,
)
from tastemill.operators.user_blocks import (
    UserBlocks,
    can_use_user_blocks,
    tasks_per_pass,
)
from tastemill.reporting import report
from tastemill.workspace import checkpoint_rows, staged

ROUNDS = 10
SEED = 45
ROUNDS_PER_CHECKPOINT = 3
BATCH_RATINGS = 4096
MAX_GROUP_WIDTH = 256
MAX_BROADCAST_BYTES = 40_000_000
MAX_TURN_USER_BYTES = 400_000_000
ROW_OVERHEAD_BYTES = 100

# Large blocks reduce shuffle traffic over many rounds. For a single step they save little and need far more memory.
SINGLE_STEP_BLOCK_RATINGS = 1_000_000

# Pass as ``rounds`` to iterate until no loss improves by more than the relative tolerance per round.
UNTIL_CONVERGED = None
CONVERGENCE_TOLERANCE = 0.005

# Keeps the normal equations non-singular for an entity whose targets are all null.
MIN_RIDGE = 1e-12


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters of one factor model.

    ``target`` is the SQL expression to predict; ratings for which it is null are excluded from training. ``biased``
    adds a bias term to every user and movie. ``drift`` is a SQL expression for a rating's time offset: each user
    then gets a second vector, which is scaled by the offset and added to the first.
    """

    rank: int = 20
    penalty: float = 0.1
    target: str = "rating"
    biased: bool = False
    drift: str | None = None

    def __post_init__(self) -> None:
        if self.rank < 1 or self.penalty <= 0:
            raise ValueError(
                f"Rank and penalty must be positive, not {self.rank} and {self.penalty}"
            )

    def width(self, side: str) -> int:
        """Return the number of parameters per user or movie, laid out as bias, factors, then drift."""
        return self.biased + self.rank * (2 if self.drift and side == "user" else 1)


@dataclass(frozen=True)
class FactorModel:
    """User and movie tables with columns ``entity_id``, ``n_ratings``, ``bias``, ``factors`` and ``drift``."""

    settings: FactorSettings
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame, name: str, base: str = "0") -> DataFrame:
        """Add a column ``name`` containing ``base`` plus the model's prediction.

        For an unknown user or movie, a biased model falls back to any available bias; other models return null.
        """
        joined = _attach(pairs, self.users, self.movies)
        return joined.selectExpr(
            *pairs.columns, f"{base} + {_prediction_expr(self.settings)} AS {name}"
        )


@dataclass(frozen=True)
class FactorGrid:
    """Several models in shared tables, keyed by their grid index in the ``setting`` column."""

    grid: Sequence[FactorSettings]
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame, name: str, base: str = "0") -> DataFrame:
        """Like ``FactorModel.predict``, using the model selected by each row's ``setting``.

        A large grid is scored and staged in batches of settings, so ``pairs`` should be materialised or cheap to
        recompute.
        """
        batch_ids = self._turns()
        if not any(batch_ids):
            return self._predict_at_once(pairs, name, base)

        def predict_batch(batch_id: int) -> DataFrame:
            batch_filter = f"setting IN ({', '.join(str(i) for i, assigned_id in enumerate(batch_ids) if assigned_id == batch_id)})"
            batch_models = replace(
                self,
                users=self.users.filter(batch_filter),
                movies=self.movies.filter(batch_filter),
            )
            batch_pairs = pairs.filter(
                f"coalesce(get({array_of(batch_ids)}, setting), 0) = {batch_id}"
            )
            return staged(batch_models._predict_at_once(batch_pairs, name, base))

        return union_by_name(map(predict_batch, range(batch_ids[-1] + 1)))

    def _turns(self) -> list[int]:
        """Return each setting's zero-based batch id. If each model's movie table can be broadcast, so can each batch's.

        A batch's user factors occupy shuffle files at the same time, so their total size also limits the batch.
        """
        n_users, n_movies = (
            table.count() // len(self.grid) for table in (self.users, self.movies)
        )
        row_sizes = [4 * settings.rank + ROW_OVERHEAD_BYTES for settings in self.grid]
        max_bytes_per_entity = MAX_TURN_USER_BYTES / max(n_users, 1)
        if 0 < n_movies * max(row_sizes) <= MAX_BROADCAST_BYTES:
            max_bytes_per_entity = min(
                max_bytes_per_entity, MAX_BROADCAST_BYTES / n_movies
            )
        batch_ids, used_bytes = [0], row_sizes[0]
        for size in row_sizes[1:]:
            is_full = used_bytes + size > max_bytes_per_entity
            batch_ids.append(batch_ids[-1] + is_full)
            used_bytes = size if is_full else used_bytes + size
        return batch_ids

    def _predict_at_once(self, pairs: DataFrame, name: str, base: str) -> DataFrame:
        indices_by_expr = defaultdict(list)
        for i, settings in enumerate(self.grid):
            indices_by_expr[_prediction_expr(settings)].append(str(i))
        cases = " ".join(
            f"WHEN setting IN ({', '.join(indices)}) THEN {sql}"
            for sql, indices in indices_by_expr.items()
        )
        joined = _attach(pairs, self.users, self.movies, "setting")
        return joined.selectExpr(*pairs.columns, f"{base} + CASE {cases} END AS {name}")

    def pick(self, index: int) -> FactorModel:
        """Return the model at the given grid index."""
        users, movies = (
            table.filter(f"setting = {index}").drop("setting")
            for table in (self.users, self.movies)
        )
        return FactorModel(self.grid[index], users, movies)


def _prediction_expr(settings: FactorSettings) -> str:
    product = dot("learned_user.factors", "learned_movie.factors", settings.rank)
    if settings.drift:
        product += f" + ({settings.drift}) * {dot('learned_user.drift', 'learned_movie.factors', settings.rank)}"
    if not settings.biased:
        return product
    return " + ".join(
        f"coalesce({term}, 0D)"
        for term in ("learned_user.bias", "learned_movie.bias", product)
    )


def _attach(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, *keys: str
) -> DataFrame:
    """Left-join the model tables to ``pairs``, broadcasting a small catalog to avoid shuffling user vectors by movie."""
    if (
        collect_aggregates(
            movies, n=f"coalesce(sum(4 * size(factors) + {ROW_OVERHEAD_BYTES}), 0)"
        )["n"]
        <= MAX_BROADCAST_BYTES
    ):
        movies = broadcast(movies)
    for side, table in (("user", users), ("movie", movies)):
        model_params = table.selectExpr(
            *keys,
            f"entity_id AS {side}_id",
            f"struct(bias, factors, drift) AS learned_{side}",
        )
        pairs = pairs.join(model_params, [*keys, f"{side}_id"], "left")
    return pairs


def fit_factors(
    train: DataFrame,
    settings: FactorSettings,
    rounds: int | None = ROUNDS,
    seed: int = SEED,
) -> FactorModel:
    """Fit one model. See ``fit_factor_grid``."""
    return fit_factor_grid(train, [settings], rounds, seed).pick(0)


def fit_factor_grid(
    train: DataFrame,
    grid: Sequence[FactorSettings],
    rounds: int | None = ROUNDS,
    seed: int = SEED,
    max_block_ratings: int = MAX_BLOCK_RATINGS,
) -> FactorGrid:
    """Fit every setting in ``grid`` on materialised ratings, for a fixed number of ``rounds`` or ``UNTIL_CONVERGED``.

    Each round updates the movies, then the users. Settings are fitted in groups of bounded width over the same blocks,
    so a larger grid doesn't reduce the block size. Initialisation depends only on the seed and the ids, not on the
    cluster. Entities whose targets are all null get zero vectors.
    """
    if rounds is not UNTIL_CONVERGED and rounds < 1:
        raise ValueError(f"A fit takes at least one round, not {rounds}")
    expressions = dict.fromkeys(
        sql for settings in grid for sql in (settings.target, settings.drift) if sql
    )
    column_by_expr = {sql: f"input_{i}" for i, sql in enumerate(expressions)}
    groups = _group_settings(
        [
            replace(
                s, target=column_by_expr[s.target], drift=column_by_expr.get(s.drift)
            )
            for s in grid
        ]
    )
    placement = place_ratings(
        train, max(_total_width(group.values()) for group in groups), max_block_ratings
    )
    columns = {name: f"FLOAT({sql})" for sql, name in column_by_expr.items()}

    equation_sizes = [_equation_size(settings.width("movie")) for settings in grid]
    n_tasks = tasks_per_pass(
        placement, min(equation_sizes.count(max(equation_sizes)), MAX_CONCURRENT_JOBS)
    )
    partial_sums_are_smaller = 8 * n_tasks * placement.n_movies * sum(
        equation_sizes
    ) <= 4 * placement.n_ratings * _total_width(grid)
    if partial_sums_are_smaller and can_use_user_blocks(
        placement,
        max(settings.width("movie") for settings in grid),
        max(equation_sizes),
    ):
        fit_group = partial(
            _run_local_als, UserBlocks.build(placement, columns, n_tasks)
        )
    else:
        fit_group = partial(_run_als, rating_graph(placement, columns))

    spark = train.sparkSession
    fitted = run_concurrently(
        spark, [partial(fit_group, group, rounds, seed) for group in groups]
    )
    return FactorGrid(
        grid,
        *run_concurrently(
            spark, [partial(staged, union_by_name(tables)) for tables in zip(*fitted)]
        ),
    )


def solve_side(
    ratings: DataFrame, side: str, fixed_factors: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Solve for one side's ``FactorModel`` table, using only ratings that have a vector in ``fixed_factors``."""
    vectors = fixed_factors.selectExpr(
        "entity_id AS entity",
        f"concat({'array(bias), ' * settings.biased}factors, drift) AS vector",
    )
    join_key = f"{OPPOSITE_SIDE[side]}_id"
    matched_ratings = staged(
        ratings.join(
            vectors.withColumnRenamed("entity", join_key), join_key, "left_semi"
        )
    )
    placement = place_ratings(
        matched_ratings, settings.width("user"), SINGLE_STEP_BLOCK_RATINGS
    )
    columns = {
        "target": f"FLOAT({settings.target})",
        "phase": f"FLOAT({settings.drift or 0})",
    }
    step = _RidgeSolver(
        [replace(settings, target="target", drift=settings.drift and "phase")], side
    ).step()
    messages = rows_to_messages(placement.routes(side).join(vectors, "entity"))
    solved = rating_graph(placement, columns, [side]).update(
        side, step, messages, keep=True
    )
    return staged(
        _split_by_setting(
            messages_to_rows(kept(solved), "float"), {0: settings}, side
        ).drop("setting")
    )


def _total_width(grid: Iterable[FactorSettings]) -> int:
    return sum(settings.width("user") for settings in grid)


def _group_settings(grid: Sequence[FactorSettings]) -> list[dict[int, FactorSettings]]:
    groups = [{}]
    for i, settings in enumerate(grid):
        if (
            groups[-1]
            and _total_width([*groups[-1].values(), settings]) > MAX_GROUP_WIDTH
        ):
            groups.append({})
        groups[-1][i] = settings
    return groups


def _run_als(
    graph: RatingGraph, group: dict[int, FactorSettings], rounds: int | None, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie tables for a group of settings. With ``UNTIL_CONVERGED``, all run until the last converges."""
    grid = list(group.values())
    steps = {side: _RidgeSolver(grid, side).step() for side in OPPOSITE_SIDE}
    users = partial(_init_user_factors, grid, seed)
    losses = np.inf
    for round_no in count(1):
        should_checkpoint = (round_no - (rounds or 0)) % ROUNDS_PER_CHECKPOINT == 0
        is_last = round_no == rounds
        should_check_convergence = should_checkpoint and rounds is UNTIL_CONVERGED
        movies = graph.update(
            "movie", steps["movie"], users, keep=is_last or should_check_convergence
        )
        if should_checkpoint:
            movies = checkpoint_rows(movies)
        if should_check_convergence:
            previous_losses = losses
            losses = _collect_losses(kept(movies), len(grid))
            is_last = _has_converged(round_no, previous_losses, losses)
        users = graph.update("user", steps["user"], movies, keep=is_last)
        if is_last:
            users = messages_to_rows(checkpoint_rows(kept(users)), "float")
            movies = messages_to_rows(kept(movies), "float")
            return _split_by_setting(users, group, "user"), _split_by_setting(
                movies, group, "movie"
            )


def _run_local_als(
    blocks: UserBlocks, group: dict[int, FactorSettings], rounds: int | None, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Like ``_run_als``, on user blocks. Settings run as concurrent jobs, so a task holds only one setting's sums."""
    steps = {
        i: [_RidgeSolver([s], side).step() for side in ("user", "movie")]
        for i, s in group.items()
    }
    movies = {
        i: partial(_init_user_factors, [settings], seed)
        for i, settings in group.items()
    }
    rounds_per_check = rounds or ROUNDS_PER_CHECKPOINT
    losses = np.inf

    def run_rounds(i: int) -> None:
        for _ in range(rounds_per_check):
            movies[i] = blocks.next_movies(*steps[i], movies[i])

    for round_no in count(rounds_per_check, rounds_per_check):
        run_concurrently(
            blocks.blocks.sparkSession, [partial(run_rounds, i) for i in group]
        )
        previous_losses = losses
        losses = np.array(
            [solved[:, -1].sum(dtype=np.float64) for solved in movies.values()]
        )
        if round_no == rounds or _has_converged(round_no, previous_losses, losses):
            return (
                union_by_name(
                    _split_by_setting(
                        blocks.user_rows(steps[i][0], movies[i]), {i: group[i]}, "user"
                    )
                    for i in group
                ),
                union_by_name(
                    staged(
                        _split_by_setting(
                            blocks.movie_rows(movies[i]), {i: group[i]}, "movie"
                        )
                    )
                    for i in group
                ),
            )


def _has_converged(
    round_no: int, previous_losses: np.ndarray, losses: np.ndarray
) -> bool:
    report("factor losses", {f"round_{round_no}": losses.tolist()})
    return not any(
        (previous_losses - losses) / ROUNDS_PER_CHECKPOINT
        > CONVERGENCE_TOLERANCE * abs(losses)
    )


def _collect_losses(solved: DataFrame, n_settings: int) -> np.ndarray:
    loss_exprs = {
        f"loss_{i}": f"coalesce(sum(element_at(vector, {i - n_settings})), 0)"
        for i in range(n_settings)
    }
    return np.array(
        [*collect_aggregates(messages_to_rows(solved, "float"), **loss_exprs).values()]
    )


def _init_user_factors(
    grid: Sequence[FactorSettings], seed: int, ids: np.ndarray
) -> np.ndarray:
    """Initialise user factors as positive unit vectors with zero bias and drift."""
    noise = hashed_uniform(ids, max(settings.rank for settings in grid), seed).astype(
        np.float32
    )
    parts = []
    for settings in grid:
        unit_vectors = noise[:, : settings.rank] / np.linalg.norm(
            noise[:, : settings.rank], axis=1, keepdims=True
        )
        parts.append(
            np.pad(
                unit_vectors,
                [
                    (0, 0),
                    (int(settings.biased), settings.rank if settings.drift else 0),
                ],
            )
        )
    return np.hstack(parts)


def _split_by_setting(
    solved: DataFrame, group: dict[int, FactorSettings], side: str
) -> DataFrame:
    """Split each entity's concatenated parameter vector into one row per setting."""
    model_structs, offset = [], 0
    for i, settings in group.items():
        start = offset + settings.biased
        end = offset + settings.width(side)
        model_structs.append(
            struct_of(
                setting=i,
                bias=f"vector[{offset}]" if settings.biased else "FLOAT(0)",
                factors=f"slice(vector, {start + 1}, {settings.rank})",
                drift=f"slice(vector, {start + settings.rank + 1}, {end - start - settings.rank})",
            )
        )
        offset = end
    return solved.selectExpr(
        "entity AS entity_id", "n_ratings", f"inline({array_of(model_structs)})"
    )


@dataclass(frozen=True)
class _RidgeSolver:
    """Solves the ridge regressions of one side's entities on the opposite side's vectors, for every setting.

    Each entity's result contains the solutions for all settings, followed by its loss for each setting.
    """

    grid: Sequence[FactorSettings]
    side: str

    def step(self) -> UpdateStep:
        return UpdateStep(self.solve, self.add_up, self.finish)

    def solve(self, block: Block) -> np.ndarray:
        widths = [settings.width(self.side) for settings in self.grid]
        results = np.empty(
            (len(block.starts), sum(widths) + len(widths)), dtype=np.float32
        )
        *solutions, losses = np.hsplit(results, np.cumsum(widths))
        for i, problem in enumerate(self._problems(block)):
            for entities, positions in batch_by_rating_count(block):
                solutions[i][entities], losses[entities, i : i + 1] = problem.solve(
                    positions
                )
        return results

    def add_up(self, block: Block) -> np.ndarray:
        sizes = self._equation_sizes()
        sums = np.empty((len(block.starts), sum(sizes)))
        for problem, problem_sums in zip(
            self._problems(block), np.hsplit(sums, np.cumsum(sizes)[:-1])
        ):
            for entities, positions in batch_by_rating_count(block):
                problem_sums[entities] = _pack_upper_triangle(
                    problem.equations(positions)
                )
        return sums

    def finish(self, sums: np.ndarray) -> np.ndarray:
        parts = np.split(sums, np.cumsum(self._equation_sizes())[:-1], axis=1)
        equations = (
            _unpack_symmetric(part, s.width(self.side) + 1)
            for part, s in zip(parts, self.grid)
        )
        return _concat_results(map(_solve_equations, equations))

    def _equation_sizes(self) -> list[int]:
        return [_equation_size(s.width(self.side)) for s in self.grid]

    def _problems(self, block: Block) -> Iterator["_Problem"]:
        start = 0
        for settings in self.grid:
            end = start + settings.width(OPPOSITE_SIDE[self.side])
            yield _Problem(
                settings, self.side, block._replace(vectors=block.vectors[:, start:end])
            )
            start = end


@dataclass(frozen=True)
class _Problem:
    """The ridge regressions for one setting. ``positions`` has one row of rating indices per entity, padded with -1."""

    settings: FactorSettings
    side: str
    block: Block

    def solve(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if positions.shape[1] >= self.settings.width(self.side):
            return _solve_equations(self.equations(positions))
        # With fewer ratings than parameters, the dual form (one unknown per rating) is the smaller system.
        design, phase, ridge, partner_penalty = self._design(positions)
        x, y = design[..., :-1], design[..., -1]
        gram = x @ x.mT
        if phase is not None:
            gram += (gram - self.settings.biased) * (phase * phase.mT)
        dual_weights = _solve_batch(_add_ridge(gram, ridge), y)
        solution = (dual_weights[:, None] @ x)[:, 0]
        if phase is not None:
            solution = np.hstack(
                [
                    solution,
                    (dual_weights[:, None] * phase.mT @ x)[:, 0, -self.settings.rank :],
                ]
            )
        return (
            solution,
            ridge * np.einsum("ij,ij->i", dual_weights, y)[:, None] + partner_penalty,
        )

    def equations(self, positions: np.ndarray) -> np.ndarray:
        """Build the normal equations, bordered by their right-hand side, with the loss at zero as the last entry.

        The penalty is applied per rating, so the equations are additive over ratings.
        """
        batch_starts = range(0, positions.shape[1], BATCH_RATINGS)
        return reduce(
            np.add,
            (
                self._batch_equations(positions[:, start : start + BATCH_RATINGS])
                for start in batch_starts
            ),
        )

    def _batch_equations(self, positions: np.ndarray) -> np.ndarray:
        design, phase, ridge, partner_penalty = self._design(positions)
        if phase is not None:
            design = np.dstack(
                [
                    design[..., :-1],
                    phase * design[..., -1 - self.settings.rank : -1],
                    design[..., -1:],
                ]
            )
        bordered = design.mT @ design
        _add_ridge(bordered[:, :-1, :-1], ridge)
        bordered[:, -1, -1:] += partner_penalty
        return bordered

    @cached_property
    def _partners(self) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """The opposite side's regressors (with a placeholder target column), optional drift vectors and penalties.

        Excluded ratings map to a trailing row of zeros.
        """
        settings = self.settings
        vectors = self.block.vectors
        n_static = settings.biased + settings.rank
        static_features = np.pad(vectors[:, :n_static], (0, 1))
        drift = None
        if settings.biased:
            static_features[:-1, 0] = 1
        if settings.drift and self.side == "movie":
            drift = np.pad(vectors[:, n_static:], [(0, 1), (int(settings.biased), 1)])
        return (
            static_features,
            drift,
            np.pad(settings.penalty * np.einsum("ij,ij->i", vectors, vectors), (0, 1)),
        )

    def _design(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | None, np.ndarray, np.ndarray]:
        """Return the design matrices (target column last), phases, and per-entity ridge and opposite-side penalties.

        The phase is None unless solving for the entity's own drift, whose regressors are the factor regressors
        scaled by the phase.
        """
        settings, block = self.settings, self.block
        static_features, drift, penalties = self._partners
        y = block.columns[settings.target].take(positions).astype(np.float64)
        partner_idx = block.partner.take(positions).astype(np.intp)
        if settings.biased:
            y -= block.vectors[:, 0][partner_idx]
        is_excluded = (positions < 0) | np.isnan(y)
        partner_idx[is_excluded], y[is_excluded] = -1, 0
        design = static_features.take(partner_idx, axis=0).astype(np.float64)
        phase = None
        if settings.drift:
            phase = np.where(
                is_excluded, 0, block.columns[settings.drift].take(positions)
            ).astype(np.float64)[..., None]
        if drift is not None:
            drift_term = drift.take(partner_idx, axis=0).astype(np.float64)
            drift_term *= phase
            design += drift_term
        design[..., -1] = y
        ridge = settings.penalty * (~is_excluded).sum(axis=1, keepdims=True) + MIN_RIDGE
        return (
            design,
            phase if drift is None else None,
            ridge,
            penalties.take(partner_idx).sum(axis=1, keepdims=True),
        )


def _add_ridge(matrices: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    np.einsum("ijj->ij", matrices)[:] += ridge
    return matrices


def _solve_batch(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrices, rhs[..., None])[..., 0]


def _equation_size(width: int) -> int:
    """Return the packed size of the symmetric bordered equations; only the upper triangle is summed and sent."""
    return (width + 1) * (width + 2) // 2


@cache
def _upper_triangle_indices(size: int) -> np.ndarray:
    return np.ravel_multi_index(np.triu_indices(size), (size, size))


def _pack_upper_triangle(equations: np.ndarray) -> np.ndarray:
    return equations.reshape(len(equations), -1).take(
        _upper_triangle_indices(equations.shape[1]), axis=1
    )


def _unpack_symmetric(packed: np.ndarray, size: int) -> np.ndarray:
    (row_idx, col_idx), packed_idx = np.triu_indices(size), np.empty(
        (size, size), dtype=np.intp
    )
    packed_idx[row_idx, col_idx] = packed_idx[col_idx, row_idx] = np.arange(
        len(row_idx)
    )
    return packed.take(packed_idx, axis=1)


def _solve_equations(equations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rhs = equations[:, :-1, -1]
    solution = _solve_batch(equations[:, :-1, :-1], rhs)
    return solution, equations[:, -1, -1:] - (solution * rhs).sum(axis=1, keepdims=True)


def _concat_results(results: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    solutions, losses = zip(*results)
    return np.hstack([*solutions, *losses], dtype=np.float32)


def batch_by_rating_count(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of entities with similar rating counts and their padded rating indices, for vectorised solving."""
    bucket_ids = np.ceil(3 * np.log2(block.counts))
    for members in (
        np.flatnonzero(bucket_ids == bucket_id) for bucket_id in np.unique(bucket_ids)
    ):
        offsets = np.arange(block.counts[members].max())
        batch_size = math.ceil(BATCH_RATINGS / len(offsets))
        for entities in np.split(members, range(batch_size, len(members), batch_size)):
            is_valid = offsets < block.counts[entities, None]
            yield entities, np.where(
                is_valid, block.starts[entities, None] + offsets, -1
            )
