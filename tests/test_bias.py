from datetime import date

import numpy as np
import pandas as pd
import pytest

from tastemill.operators.bias import (
    STATIC_SETTINGS,
    TEMPORAL_SETTINGS,
    BiasSettings,
    fit_bias_grid,
    fit_bias_model,
)
from tastemill.operators.joint_bias import fit_joint_biases
from tastemill.plans import inputs, ladder
from tastemill.sources.folders import Location
from tastemill.sources.models import save_bias_model
from tests.support import assert_same_rows, run_sql_definition, make_df, to_tuples

RATINGS_SCHEMA = "movie_id bigint, user_id bigint, rating tinyint, rated_on date"
DAY_0 = date(1999, 1, 1)
DAY_30 = date(1999, 1, 31)
DAY_60 = date(1999, 3, 2)
THREE_RATINGS = [(1, 1, 5, DAY_0), (2, 1, 1, DAY_60), (1, 2, 3, DAY_60)]


def test_temporal_predictions_match_hand_computed_values(spark):
    settings = BiasSettings(
        lambda_bin=1, lambda_drift=200, lambda_movie=2, lambda_user=2
    )
    model = fit_bias_model(make_df(spark, THREE_RATINGS, RATINGS_SCHEMA), settings)
    movie_bias_1, movie_bias_2 = 2 / 4, -2 / 3
    early_bin_bias_1 = (2 + movie_bias_1) / 2
    late_bin_bias_2 = (-2 + movie_bias_2) / 2
    residual_1 = 2 - early_bin_bias_1
    residual_2 = -2 - late_bin_bias_2
    user_bias = (residual_1 + residual_2) / 4
    slope = 30 * (residual_2 - residual_1) / (2 * 30**2 + 200)

    expected = [
        (1, 1, DAY_0, 3 + early_bin_bias_1 + user_bias - 30 * slope),
        (1, 1, DAY_30, 3 + movie_bias_1 + user_bias),
        (1, 1, None, 3 + movie_bias_1 + user_bias),
        (9, 1, date(2020, 1, 1), 3 + user_bias + 30 * slope),
        (2, 9, DAY_60, 3 + late_bin_bias_2),
        (9, 9, DAY_0, 3.0),
    ]
    scored = model.predict(
        make_df(spark, expected, "movie_id bigint, user_id bigint, asked_on date"),
        "asked_on",
    )
    assert "residual" not in scored.columns
    assert_same_rows(
        scored.select("movie_id", "user_id", "asked_on", "bias_pred"), expected
    )


def test_temporal_model_matches_static_model_under_extreme_regularization(
    spark, odd_dir
):
    ratings = inputs.ratings(spark, odd_dir)
    scored = fit_bias_grid(
        ratings, [STATIC_SETTINGS, BiasSettings(lambda_bin=1e15, lambda_drift=1e18)]
    ).predict(ratings)
    assert scored.where("abs(bias_pred_0 - bias_pred_1) > 1e-9").isEmpty()


@pytest.mark.parametrize("settings", [STATIC_SETTINGS, TEMPORAL_SETTINGS])
def test_saved_model_preserves_predictions(spark, odd_dir, tmp_path, settings):
    ratings = inputs.ratings(spark, odd_dir)
    model = fit_bias_model(ratings, settings)
    loaded = save_bias_model(model, Location(spark, str(tmp_path)))
    assert (loaded.settings, (tmp_path / "bins").exists()) == (
        settings,
        settings.temporal,
    )
    assert_same_rows(loaded.predict(ratings), model.predict(ratings), tolerance=0)


def solve_exact_baselines(train):
    """Solve the dense normal equations for the baselines that minimize the joint loss."""
    one_hot = {
        side: pd.get_dummies(train[f"{side}_id"], dtype=float)
        for side in ("movie", "user")
    }
    design = pd.concat(one_hot, axis=1)
    x = design.to_numpy()
    penalties = [25 if side == "movie" else 10 for side, _ in design.columns]
    biases = np.linalg.solve(
        x.T @ x + np.diag(penalties), x.T @ (train.rating - train.rating.mean())
    )
    rows = zip(design.columns, x.sum(axis=0), train.rating.mean() + biases)
    return [
        (side, int(entity_id), int(n), float(baseline))
        for (side, entity_id), n, baseline in rows
    ]


def test_joint_biases_converge_to_exact_solution_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    train = make_df(session, [*THREE_RATINGS, (2**40, 2, 4, DAY_0)], RATINGS_SCHEMA)
    biases = fit_joint_biases(train).biases()
    actual = biases.selectExpr("side", "entity_id", "n_ratings", "global_mean + bias")
    assert_same_rows(actual, solve_exact_baselines(train.toPandas()))


def test_stage_combines_movie_ranges_and_rejects_unknown_ranges(spark, odd_dir):
    train_counts = (
        run_sql_definition("staged_bias_ladder", odd_dir)
        .to_pandas()
        .groupby("stage")
        .n_train.first()
    )
    combined = ladder.staged_bias_ladder(spark, odd_dir, ["file_2+file_4"])
    assert (
        to_tuples(combined.select("n_train"))
        == [(train_counts["file_2"] + train_counts["file_4"],)] * 3
    )
    with pytest.raises(ValueError, match="Unknown movie range file_5"):
        ladder.staged_bias_ladder(spark, odd_dir, ["file_1+file_5"])
