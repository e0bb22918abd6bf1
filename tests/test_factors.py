from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from tastemill.functions.arrays import hashed_uniform
from tastemill.operators import factors, user_blocks
from tastemill.operators.catalog_search import top_k_items
from tastemill.operators.factors import UNTIL_CONVERGED, FactorSettings, fit_factor_grid
from tastemill.operators.implicit import fit_implicit_factors
from tastemill.operators.spectrum import compute_singular_values
from tastemill.plans.factorization import rating_singular_values
from tests.support import assert_same_rows, run_sql_definition, make_df, to_tuples

ROUNDS = 2
GRID = [
    FactorSettings(rank=3),
    FactorSettings(rank=12, penalty=0.02, target="centred", biased=True),
    FactorSettings(rank=4, penalty=0.3, target="centred", drift="phase"),
]


@pytest.fixture(scope="module")
def crowd(spark):
    """Return ratings from many users for 12 movies, plus one movie whose only rating has a null `centred` target."""
    rng = np.random.default_rng(7)
    pairs = [
        (movie, user)
        for user in [*range(300), -3, 2**40]
        for movie in range(12)
        if rng.random() < 0.4
    ]
    ratings = rng.integers(1, 6, len(pairs)).tolist()
    rows = [
        (*pairs[i], rating, rating - 3.0 if i % 5 else None, i % 3 - 1)
        for i, rating in enumerate(ratings)
    ]
    schema = (
        "movie_id bigint, user_id bigint, rating tinyint, centred double, phase double"
    )
    return make_df(spark, [*rows, (2**41, 1, 4, None, 0)], schema)


@pytest.mark.parametrize("rounds", [ROUNDS, UNTIL_CONVERGED])
def test_small_catalog_fits_same_models_without_shuffling_user_vectors(
    spark, crowd, monkeypatch, rounds
):
    expected = fit_factor_grid(crowd, GRID, rounds)
    monkeypatch.setattr(user_blocks, "BLOCK_RATINGS", 150)
    monkeypatch.setattr(factors, "tasks_per_pass", lambda *_: 2)
    monkeypatch.setattr(
        factors,
        "rating_graph",
        Mock(side_effect=AssertionError("user vectors are shuffled")),
    )
    actual = fit_factor_grid(crowd, GRID, rounds)
    exprs = (
        "setting",
        "entity_id",
        "n_ratings",
        "posexplode(concat(array(bias), factors, drift))",
    )
    assert_same_rows(
        actual.users.selectExpr(*exprs), expected.users.selectExpr(*exprs), 1e-4
    )
    assert_same_rows(
        actual.movies.selectExpr(*exprs), expected.movies.selectExpr(*exprs), 1e-4
    )


@pytest.fixture(scope="module")
def grid_trials(crowd):
    """Return a fitted grid, user-movie pairs with valid and invalid setting indices, and their predictions."""
    models = fit_factor_grid(crowd, GRID, rounds=1)
    trials = crowd.where("user_id < 9").selectExpr(
        "*", "explode(array(0, 1, 2, 3, -1, NULL)) AS setting"
    )
    return models, trials, to_tuples(models.predict(trials, "estimate", base="3"))


def test_movie_factors_over_size_limit_are_broadcast_in_batches(
    grid_trials, monkeypatch
):
    models, trials, expected = grid_trials
    broadcast_spy = Mock(wraps=factors.F.broadcast)
    monkeypatch.setattr(factors.F, "broadcast", broadcast_spy)
    monkeypatch.setattr(factors, "MAX_BROADCAST_BYTES", 3500)
    assert_same_rows(models.predict(trials, "estimate", base="3"), expected)
    assert [call.args[0].count() for call in broadcast_spy.call_args_list] == [26, 13]


def test_user_factors_over_size_limit_are_shuffled_per_setting(
    grid_trials, monkeypatch
):
    models, trials, expected = grid_trials
    attach_spy = Mock(wraps=factors._attach)
    monkeypatch.setattr(factors, "_attach", attach_spy)
    monkeypatch.setattr(factors, "MAX_TURN_USER_BYTES", 1000)
    assert_same_rows(models.predict(trials, "estimate", base="3"), expected)
    assert [call.args[1].count() for call in attach_spy.call_args_list] == [
        models.pick(0).users.count()
    ] * 3


def test_solve_side_adds_blocks_to_limit_block_size(crowd, grid_trials, monkeypatch):
    model = grid_trials[0].pick(0)
    graph_spy = Mock(wraps=factors.rating_graph)
    monkeypatch.setattr(factors, "rating_graph", graph_spy)
    monkeypatch.setattr(factors, "SINGLE_STEP_BLOCK_RATINGS", 400)
    user_factors = factors.solve_side(crowd, "user", model.movies, model.settings)
    assert graph_spy.call_args.args[0].n_blocks >= crowd.count() / 400
    exprs = ("entity_id", "n_ratings", "posexplode(factors)")
    assert_same_rows(
        user_factors.selectExpr(*exprs), model.users.selectExpr(*exprs), 1e-5
    )


def test_larger_grid_does_not_reduce_block_size(spark, monkeypatch):
    place_ratings_mock = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(factors, "place_ratings", place_ratings_mock)
    for n_settings in (4, 400):
        with pytest.raises(InterruptedError):
            fit_factor_grid(None, [FactorSettings(rank=64)] * n_settings)
    assert [call.args[1] for call in place_ratings_mock.call_args_list] == [
        factors.MAX_GROUP_WIDTH
    ] * 2


def test_implicit_factors_minimize_weighted_loss_with_salted_artist(spark, odd_dir):
    plays = (
        run_sql_definition("train_plays", odd_dir)
        .to_pandas()
        .eval("log_weight = log1p(weight)")
    )
    assert plays.artist_id.value_counts().max() > 40
    fits = (
        fit_implicit_factors(spark.createDataFrame(plays), 3, 0.1, 1, threshold)
        for threshold in (40, 1_000_000)
    )
    (listeners, artists), (_, unsalted) = (
        [dict(to_tuples(side)) for side in fit] for fit in fits
    )
    x = np.stack([*artists.values()])
    assert x == pytest.approx(
        np.stack([unsalted[artist] for artist in artists]), abs=1e-5
    )
    for listener, listener_plays in plays.groupby("listener_id"):
        extra_confidence = (
            listener_plays.set_index("artist_id")
            .log_weight.reindex(artists, fill_value=0)
            .to_numpy()
        )
        weighted = x.T * (1 + extra_confidence)
        expected = np.linalg.solve(
            weighted @ x + 0.1 * len(listener_plays) * np.eye(3),
            weighted @ (extra_confidence > 0),
        )
        assert listeners[listener] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    ("n_items", "items_per_shard"), [(3, 1000), (700, 1000), (700, 90)]
)
def test_top_k_items_matches_full_sort(spark, n_items, items_per_shard):
    rng = np.random.default_rng(3)
    users = dict(zip([2**40, -1, *range(18)], rng.integers(-2, 3, (20, 3)) / 10)) | {
        99: np.zeros(3)
    }
    items = dict(enumerate(rng.integers(-2, 3, (n_items, 3)) / 10))
    known = {
        (user, item)
        for user in users
        for item in items
        if user == 5 or rng.random() < 0.3
    } | {(1, -9), (-9, 1)}
    expected = []
    for user, user_vector in users.items():
        ranking = sorted(
            (-round(user_vector @ items[item], 9), item)
            for item in items
            if (user, item) not in known
        )
        expected += [
            (user, rank, item, -score)
            for rank, (score, item) in enumerate(ranking[:5], 1)
        ]
    actual = top_k_items(
        make_df(spark, users.items(), "user_id bigint, vector array<double>"),
        make_df(spark, items.items(), "item_id bigint, vector array<double>"),
        make_df(spark, known, "user_id bigint, item_id bigint"),
        5,
        items_per_shard,
    )
    assert_same_rows(actual, expected)


def test_top_k_items_prunes_low_norm_shards(spark, reported):
    users = make_df(
        spark, [(1, [1, 0]), (2, [0, 1])], "user_id bigint, vector array<double>"
    )
    items = [(item, [1 / item, 0]) for item in range(1, 100)] + [(100, [0, 0.06])]
    known = make_df(spark, [], "user_id bigint, item_id bigint")
    actual = top_k_items(
        users,
        make_df(spark, items, "item_id bigint, vector array<double>"),
        known,
        1,
        10,
    )
    assert_same_rows(actual, [(1, 1, 1, 1.0), (2, 1, 100, 0.06)])
    assert (
        reported("catalog search")["n_visits"]
        == reported("catalog search")["n_later_shards"]
        == 9
    )


def test_constant_ratings_have_zero_singular_values(spark):
    ratings = make_df(
        spark, [(1, 1, 4), (2, 2, 4)], "movie_id bigint, user_id bigint, rating tinyint"
    )
    assert to_tuples(compute_singular_values(ratings, 20)) == [
        (1, 0, None),
        (2, 0, None),
    ]
