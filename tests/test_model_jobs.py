"""Tests for factor model jobs: holdout accuracy, invariants and output files."""

import json
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tastemill.cli import get_jobs
from tastemill.plans import factorization, ladder
from tests.support import get_current_version_dir, run_sql_definition, to_tuples


def rmse(ratings, predictions):
    return np.sqrt(np.mean((ratings - np.clip(predictions, 1, 5)) ** 2))


def load_saved_vectors(model_path):
    factor_series = (
        pd.read_parquet(model_path / side).set_index("entity_id").factors
        for side in ("users", "movies")
    )
    return [pd.DataFrame(np.stack(series), series.index) for series in factor_series]


def test_ablation_reports_expected_metrics_and_saves_artifacts(
    spark, medium_dir, tmp_path, caplog, reported
):
    metrics_pdf = (
        ladder.ablation_ladder(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("model")
    )
    expected_pdf = (
        run_sql_definition("staged_bias_ladder", medium_dir)
        .to_pandas()
        .query("stage == 'all'")
        .set_index("model")
    )
    profile = run_sql_definition("holdout_profile", medium_dir).to_pylist()[0]
    assert list(metrics_pdf.rung) == [1, 2, 3, 4, 5]
    assert list(metrics_pdf.rmse[expected_pdf.index]) == pytest.approx(
        list(expected_pdf.rmse)
    )
    assert list(metrics_pdf.n_dropped) == [
        0,
        0,
        0,
        profile["n_dropped"],
        profile["n_dropped"],
    ]
    assert metrics_pdf.rmse["raw_als"] < 1.2 * metrics_pdf.rmse["global_mean"]
    assert metrics_pdf.rmse["residual_als"] < metrics_pdf.rmse["static_bias"]
    assert reported("hold-out split") == {
        "train": profile["n_train"],
        "test": profile["n_test"],
    }
    assert "   5  residual_als" in caplog.text
    assert (
        get_current_version_dir(spark, tmp_path / "ladder_model") / "ladder.txt"
    ).read_text() in caplog.text
    assert (
        get_current_version_dir(spark, tmp_path / "ladder_model")
        / "residual_factors"
        / "settings.json"
    ).exists()


@pytest.mark.parametrize(
    "job", [factorization.als_raw_predictions, factorization.als_residual_predictions]
)
def test_predictions_fit_training_data_and_flag_cold_start_ratings(
    spark, odd_dir, job, reported
):
    scored_pdf = job(spark, odd_dir).toPandas()
    train_pdf = scored_pdf.query("split == 'train'")
    is_cold_start = ~(
        scored_pdf.user_id.isin(train_pdf.user_id)
        & scored_pdf.movie_id.isin(train_pdf.movie_id)
    )
    assert len(scored_pdf) == len(run_sql_definition("clean_ratings", odd_dir))
    assert (scored_pdf.cold == is_cold_start).all() and (
        scored_pdf.prediction.isna() == is_cold_start
    ).all()
    assert reported("cold test ratings")["n_dropped"] == is_cold_start.sum() > 0
    assert rmse(train_pdf.rating, train_pdf.prediction) < 0.8 * train_pdf.rating.std()
    if "bias_pred" in train_pdf:
        assert rmse(train_pdf.rating, train_pdf.prediction) < rmse(
            train_pdf.rating, train_pdf.bias_pred
        )


def test_drifting_factor_model_outperforms_baselines(spark, medium_dir):
    test_pdf = (
        factorization.drifting_factor_model(spark, medium_dir)
        .toPandas()
        .query("split == 'test'")
    )
    assert test_pdf.prediction.between(1, 5).all()
    assert rmse(test_pdf.rating, test_pdf.prediction) < rmse(
        test_pdf.rating, test_pdf.steady_prediction
    )
    assert rmse(test_pdf.rating, test_pdf.drifting_prediction) < rmse(
        test_pdf.rating, test_pdf.bias_prediction
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("model")


@pytest.fixture(scope="module")
def sweep_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("sweeps")
