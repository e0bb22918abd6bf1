"""Tests for the per-task least-squares computations used to fit factor models."""

from unittest.mock import Mock

import numpy as np
import pytest

from tastemill.operators import factors, user_blocks
from tastemill.operators.factors import FactorSettings
from tastemill.operators.rating_graph import OPPOSITE_SIDE, Block


def make_random_block(settings, side, counts):
    rng, counts = np.random.default_rng(1), np.array(counts)
    columns = {
        name: rng.normal(size=counts.sum()).astype(np.float32)
        for name in ("rating", "phase")
    }
    columns["rating"][2::7] = columns["phase"][2::7] = np.nan
    vectors = rng.normal(size=(256, settings.width(OPPOSITE_SIDE[side]))).astype(
        np.float32
    )
    return Block(
        np.cumsum(counts) - counts,
        counts,
        columns,
        rng.integers(256, size=counts.sum(), dtype="u1"),
        vectors,
    )


def reference_ridge_regression(settings, side, block, entity):
    """Solve one entity's normal equations directly and return its coefficients followed by its loss."""
    indices = block.starts[entity] + np.arange(block.counts[entity])
    indices = indices[~np.isnan(block.columns["rating"][indices])]
    fixed_factors = block.vectors[block.partner[indices]].astype(float)
    phase = block.columns["phase"][indices, None]
    bias, vector, drift = np.hsplit(
        fixed_factors, [int(settings.biased), settings.biased + settings.rank]
    )
    if settings.drift:
        vector = (
            np.hstack([vector, phase * vector])
            if side == "user"
            else vector + phase * drift
        )
    x = np.hstack([np.ones_like(bias), vector])
    y = block.columns["rating"][indices] - bias.sum(axis=1)
    coef = np.linalg.solve(
        x.T @ x + settings.penalty * len(indices) * np.eye(x.shape[1]), x.T @ y
    )
    return [
        *coef,
        ((y - x @ coef) ** 2).sum()
        + settings.penalty * (len(indices) * coef @ coef + (fixed_factors**2).sum()),
    ]


@pytest.mark.parametrize("side", OPPOSITE_SIDE)
@pytest.mark.parametrize("drift", [None, "phase"])
@pytest.mark.parametrize("biased", [False, True])
def test_ridge_solver_matches_reference_across_rating_counts(side, drift, biased):
    settings = FactorSettings(rank=4, biased=biased, drift=drift)
    block = make_random_block(
        settings, side, [1, 2, 3, 7, 8, 30, 31, factors.BATCH_RATINGS + 5]
    )
    step = factors._RidgeSolver([settings], side).step()
    expected = [
        reference_ridge_regression(settings, side, block, entity)
        for entity in range(len(block.counts))
    ]
    np.testing.assert_allclose(step.solve(block), expected, rtol=1e-5, atol=1e-6)
    np.testing.assert_allclose(
        step.finish(step.add_up(block)), expected, rtol=1e-5, atol=1e-6
    )


def test_partial_sums_are_batched_across_movie_chunks():
    settings = FactorSettings(rank=2)
    partial_sums = {}
    block = make_random_block(settings, "movie", np.arange(3000) % 4)
    step = factors._RidgeSolver([settings], "movie").step()
    rated_indices = np.flatnonzero(block.counts)
    add_up_spy = Mock(wraps=step.add_up)
    user_blocks._accumulate_partial_sums(
        partial_sums, step._replace(add_up=add_up_spy), block
    )
    totals = np.concatenate(
        [partial_sums[chunk_id] for chunk_id in sorted(partial_sums)]
    )
    assert add_up_spy.call_count == 2 and not totals[block.counts == 0].any()
    np.testing.assert_allclose(
        totals[rated_indices], step.add_up(block.only(rated_indices))
    )


def test_drift_does_not_double_regressors_for_users_with_few_ratings():
    settings = FactorSettings(rank=20, drift="phase")
    design_matrix, *_ = factors._Problem(
        settings, "user", make_random_block(settings, "user", [2])
    )._design(np.array([[0, 1]]))
    assert design_matrix.shape == (1, 2, settings.rank + 1)
