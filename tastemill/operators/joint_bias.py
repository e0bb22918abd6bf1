"""Movie and user biases fitted jointly to the exact minimum of their regularized squared error.

Given the movie biases, the user biases have a closed form. Eliminating them leaves one linear system in the movie
biases, which conjugate gradient solves in far fewer iterations than alternating updates. With the Chronopoulos-Gear
variant, each iteration is a single job of joins and partial aggregations over a table with one row per movie.
"""

from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, lookup, aggregate_by
from tastemill.functions.scores import double_literal
from tastemill.operators.bias import (
    STATIC_SETTINGS,
    BiasModel,
    BiasSettings,
    BiasTables,
    fit_bias_model,
)
from tastemill.workspace import staged, stage_with_metrics

# Convergence threshold for the relative residual of the linear system.
TOLERANCE = 1e-9


def fit_joint_biases(
    train: DataFrame, settings: BiasSettings = STATIC_SETTINGS
) -> BiasModel:
    """Fit a static bias model to materialized ratings, using the movie and user lambdas from ``settings``."""
    user_weight = f"(count(*) + {double_literal(settings.lambda_user)})"
    users = aggregate_by(
        train, ["user_id"], n="count(*)", total="sum(rating)", weight=user_weight
    )
    users, global_stats = stage_with_metrics(users, mean="sum(total) / sum(n)")
    if global_stats["mean"] is None:
        return fit_bias_model(train, settings)
    mean = double_literal(global_stats["mean"])

    equations = aggregate_by(
        train.join(users, "user_id"),
        ["movie_id"],
        n_ratings="count(*)",
        diagonal=f"count(*) + {double_literal(settings.lambda_movie)}",
        residual=f"sum(rating - {mean} - (total - n * {mean}) / weight)",
    )
    movies = _solve_conjugate_gradient(
        staged(equations), train.select("movie_id", "user_id"), user_weight
    )
    user_bias = f"sum(rating - {mean} - overall_bias) / {user_weight}"
    users = aggregate_by(
        train.join(movies, "movie_id"),
        ["user_id"],
        n_ratings="count(*)",
        user_bias=user_bias,
    )
    return BiasModel(settings, global_stats["mean"], BiasTables(movies, None, users))


def _solve_conjugate_gradient(
    equations: DataFrame, pairs: DataFrame, user_weight: str
) -> DataFrame:
    """Solve for the movie biases with diagonally preconditioned conjugate gradient. ``trial`` is the preconditioned
    residual; ``effect`` and ``change`` are the system matrix times ``trial`` and ``direction``, respectively.
    """
    movies = with_sql_columns(equations, overall_bias="0D", direction="0D", change="0D")
    prev_error = float("inf")
    alpha = 1.0
    threshold = None
    while True:
        movies = with_sql_columns(movies, trial="residual / diagonal")
        user_terms = aggregate_by(
            pairs.join(movies, "movie_id"),
            ["user_id"],
            pull=f"sum(trial) / {user_weight}",
        )
        movie_terms = aggregate_by(
            lookup(pairs, user_terms, "user_id"), ["movie_id"], pull="sum(pull)"
        )
        with_matvec = with_sql_columns(
            movies.join(movie_terms, "movie_id"), effect="residual - pull"
        ).drop("pull")
        movies, metrics = stage_with_metrics(
            with_matvec, error="sum(residual * trial)", curvature="sum(effect * trial)"
        )
        error = metrics["error"]
        threshold = threshold or max(error, 1e-6) * TOLERANCE**2
        if error <= threshold:
            return movies.select("movie_id", "n_ratings", "overall_bias")

        beta, prev_error = error / prev_error, error
        alpha = error / (metrics["curvature"] - beta * error / alpha)
        updates = {
            "direction": f"trial + {double_literal(beta)} * direction",
            "change": f"effect + {double_literal(beta)} * change",
        }
        movies = with_sql_columns(
            with_sql_columns(movies, **updates),
            overall_bias=f"overall_bias + {double_literal(alpha)} * direction",
            residual=f"residual - {double_literal(alpha)} * change",
        )
