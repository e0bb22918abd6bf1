"""Implicit-feedback matrix factorization of play counts with confidence-weighted ALS (Hu, Koren and Volinsky, 2008).

Unplayed artists are low-confidence negatives; played artists are positives whose confidence grows with the log of
the play count. The negatives reduce to one small shared Gram matrix, so each step only reads observed pairs. Training
runs on ``rating_graph``, with listeners as users and artists as movies, which salts hot artists across tasks.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tastemill.operators.factors import (
    BATCH_RATINGS,
    ROUNDS,
    SEED,
    batch_by_rating_count,
)
from tastemill.operators.rating_graph import (
    MAX_BLOCK_RATINGS,
    Block,
    UpdateStep,
    rows_to_messages,
    messages_to_rows,
    kept,
    place_ratings,
    rating_graph,
)
from tastemill.operators.statistics import inner_products
from tastemill.workspace import checkpoint_rows, staged


def fit_implicit_factors(
    train: DataFrame,
    rank: int,
    reg_param: float,
    n_iterations: int = ROUNDS,
    max_block_ratings: int = MAX_BLOCK_RATINGS,
) -> tuple[DataFrame, DataFrame]:
    """Fit listener and artist factors as ``(entity, vector)`` rows. ``reg_param`` applies once per observed pair."""
    interactions = train.selectExpr(
        "listener_id AS user_id", "artist_id AS movie_id", "log_weight"
    )
    placement = place_ratings(interactions, rank, max_block_ratings)
    graph = rating_graph(placement, {"log_weight": "log_weight"})

    init_expr = f"transform(sequence(1, {rank}), i -> FLOAT(xxhash64(entity, i, {SEED}) / pow(2, 63) / sqrt({rank})))"
    routes = staged(placement.routes("movie"))
    messages = rows_to_messages(routes.selectExpr("*", f"{init_expr} AS vector"))
    factors = [routes.select("entity").distinct().selectExpr(f"{init_expr} AS vector")]
    for side in ("movie", "user") * n_iterations:
        step = _ImplicitSolver(inner_products(factors[-1], rank), reg_param).step()
        messages = checkpoint_rows(graph.update(side, step, messages, keep=True))
        factors = [
            factors[-1],
            messages_to_rows(kept(messages), "float").drop("n_ratings"),
        ]
    artist_factors, listener_factors = factors
    return staged(listener_factors), staged(artist_factors)


@dataclass(frozen=True)
class _ImplicitSolver:
    """Solver for one side's normal equations: the opposite side's ``gram`` matrix plus each entity's observed terms."""

    gram: np.ndarray
    penalty: float

    def step(self) -> UpdateStep:
        return UpdateStep(self.solve, self.add_up, self.finish)

    def solve(self, block: Block) -> np.ndarray:
        factors = np.empty((len(block.starts), len(self.gram)), dtype=np.float32)
        for entities, positions in batch_by_rating_count(block):
            factors[entities] = self.finish(self._own_terms(block, positions))
        return factors

    def add_up(self, block: Block) -> np.ndarray:
        sums = np.empty((len(block.starts), len(self.gram), len(self.gram) + 1))
        for entities, positions in batch_by_rating_count(block):
            sums[entities] = self._own_terms(block, positions)
        return sums

    def finish(self, sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(self.gram + sums[..., :-1], sums[..., -1:])[
            ..., 0
        ].astype(np.float32)

    def _own_terms(self, block: Block, positions: np.ndarray) -> np.ndarray:
        total = 0.0
        for chunk in np.hsplit(
            positions, range(BATCH_RATINGS, positions.shape[1], BATCH_RATINGS)
        ):
            valid_mask = (chunk >= 0)[..., None]
            x = block.vectors[block.partner[chunk]].astype(np.float64) * valid_mask
            extra_confidence = block.columns["log_weight"][chunk][..., None]
            ridge = (
                self.penalty
                * valid_mask.sum(axis=1, keepdims=True)
                * np.eye(len(self.gram))
            )
            total += np.concatenate(
                [x.mT @ (extra_confidence * x) + ridge, x.mT @ (1 + extra_confidence)],
                axis=2,
            )
        return total
