"""Ablation study measuring each model component's contribution on the same holdout set."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import (
    run_concurrently,
    with_sql_columns,
    records,
    create_small_df,
)
from tastemill.functions.scores import double_literal, safe_divide
from tastemill.operators.bias import (
    STATIC_SETTINGS,
    TEMPORAL_SETTINGS,
    BiasGrid,
    fit_bias_grid,
)
from tastemill.operators.factors import FactorSettings
from tastemill.operators.metrics import compute_model_errors
from tastemill.operators.recommender import Recommender, fit_recommender
from tastemill.operators.subsets import MOVIE_RANGES, filter_by_movie_ranges
from tastemill.plans import inputs
from tastemill.reporting import show, format_text_table
from tastemill.sources.folders import new_version
from tastemill.sources.models import build_provenance, save_recommender
from tastemill.workspace import resolve_output_folder

ALL_MOVIES = "all"
LADDER_FILE = "ladder.txt"
ACTIVITY_BANDS = (30, 10, 1)

_LADDER_SCHEMA = "rung int, model string, n_scored bigint, n_dropped bigint, drop_rate double, rmse double, mae double"


def _fit_bias_baselines(train: DataFrame) -> tuple[BiasGrid, dict[str, str]]:
    """Fit the three baselines and return the grid with each one's SQL expression over the ``predict`` output."""
    bias_grid = fit_bias_grid(train, [STATIC_SETTINGS, TEMPORAL_SETTINGS])
    mean = double_literal(bias_grid.global_mean)
    return bias_grid, {
        "global_mean": mean,
        "static_bias": "bias_pred_0",
        "temporal_bias": "bias_pred_1",
    }


def ablation_ladder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate five models, from the global mean to ALS on bias residuals, and save the last one.

    The factor models can't score unknown users and movies; those ratings are counted as dropped.
    """
    split = inputs.load_holdout_split(spark, data_dir, ranges)
    bias_grid, prediction_exprs = _fit_bias_baselines(split.part("train"))
    recommender = fit_recommender(
        split.part("train"), bias_grid.pick(1), FactorSettings(), with_raw=True
    )
    with new_version(
        resolve_output_folder(spark, output_dir) / "ladder_model"
    ) as version:
        save_recommender(
            Recommender(recommender.bias, recommender.residual),
            version,
            build_provenance(None, ranges),
        )

    scored = recommender.raw.predict(bias_grid.predict(split.part("test")), "raw_als")
    scored = recommender.residual.predict(
        scored, "residual_als", base=prediction_exprs["temporal_bias"]
    )
    n_dropped = f"IF(model IN {tuple(prediction_exprs)}, 0, n_ratings - n_scored)"
    prediction_exprs |= {"raw_als": "raw_als", "residual_als": "residual_als"}
    errors = with_sql_columns(
        compute_model_errors(scored, prediction_exprs),
        n_scored=f"n_ratings - {n_dropped}",
        n_dropped=n_dropped,
        drop_rate=safe_divide(n_dropped, "n_ratings"),
    )
    rows = [
        row | {"rung": list(prediction_exprs).index(row["model"]) + 1}
        for row in records(errors)
    ]
    results = create_small_df(spark, rows, _LADDER_SCHEMA)
    show(
        "ablation ladder",
        format_text_table(rows, results.columns),
        version / LADDER_FILE,
    )
    return results


def staged_bias_ladder(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[str] = (*MOVIE_RANGES, ALL_MOVIES),
) -> DataFrame:
    """Evaluate the bias baselines on subsets of the catalog before fitting the expensive models.

    A stage is ``all``, the name of a movie range, or several such names joined by ``+``.
    """
    ratings = inputs.load_holdout_split(spark, data_dir).rows
    subsets = {
        stage: filter_by_movie_ranges(
            ratings, None if stage == ALL_MOVIES else stage.split("+")
        )
        for stage in stages
    }

    def evaluate_stage(stage: str) -> list[dict]:
        train, test = (
            subsets[stage].filter(f"split = '{part}'") for part in ("train", "test")
        )
        bias_grid, prediction_exprs = _fit_bias_baselines(train)
        errors = compute_model_errors(
            bias_grid.predict(test), prediction_exprs
        ).withColumnRenamed("n_ratings", "n_test")
        stage_info = {"stage": stage, "n_train": train.count()}
        return [stage_info | row for row in records(errors)]

    rows = [
        row
        for stage_rows in run_concurrently(
            spark, [partial(evaluate_stage, stage) for stage in subsets]
        )
        for row in stage_rows
    ]
    schema = "stage string, model string, n_train bigint, n_test bigint, rmse double, mae double"
    return create_small_df(spark, rows, schema)


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bias baseline errors across users bucketed by their number of training ratings."""
    split = inputs.load_holdout_split(spark, data_dir)
    bias_grid, prediction_exprs = _fit_bias_baselines(split.part("train"))
    bucket_expr = f"CASE {' '.join(f'WHEN user_count >= {threshold} THEN {threshold}' for threshold in ACTIVITY_BANDS)} ELSE 0 END"
    bucketed = bias_grid.predict(split.part("test")).selectExpr(
        "*", f"{bucket_expr} AS min_ratings"
    )
    errors = compute_model_errors(
        bucketed, prediction_exprs, ["min_ratings"], n_users="count(DISTINCT user_id)"
    )
    return errors.selectExpr(
        "model", "min_ratings", "n_users", "n_ratings AS n_scored", "rmse", "mae"
    )
