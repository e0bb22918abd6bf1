"""Baseline predictors: the global mean plus a movie bias and a user bias.

Biases shrink towards zero when there are few ratings. In the temporal model, each movie has a bias per time bin that
shrinks towards its overall bias, and each user's bias follows a linear trend fitted by ridge regression.

Fitting takes two passes of partial aggregation, so a hot movie or user costs no more than its share of the rows.
Any number of hyperparameter settings can share the same two passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from tastemill.frames import (
    broadcast_if_small,
    with_sql_columns,
    union_by_name,
    aggregate_by,
)
from tastemill.functions.dates import BIN_DAYS, day_number, time_bin
from tastemill.functions.scores import double_literal, safe_divide, snap_to_zero
from tastemill.workspace import staged, stage_with_metrics


@dataclass(frozen=True)
class BiasSettings:
    """Bias model hyperparameters. Each lambda is the regularization strength that shrinks a term towards its prior."""

    temporal: bool = True
    lambda_bin: float = 50.0
    lambda_drift: float = 500.0
    lambda_movie: float = 25.0
    lambda_user: float = 10.0
    bin_days: int = BIN_DAYS


STATIC_SETTINGS = BiasSettings(temporal=False)
TEMPORAL_SETTINGS = BiasSettings()


class BiasTables(NamedTuple):
    """Fitted parameters per movie, per movie and time bin (None for a static model), and per user."""

    movies: DataFrame
    bins: DataFrame | None
    users: DataFrame

    def attach(self, pairs: DataFrame, date_col: str, bin_days: int) -> DataFrame:
        joined_df = pairs.join(
            self.movies.withColumnRenamed("n_ratings", "movie_count"),
            "movie_id",
            "left",
        )
        if self.bins is not None:
            binned_df = with_sql_columns(
                joined_df, time_bin=time_bin(date_col, bin_days)
            )
            joined_df = binned_df.join(
                self.bins.drop("n_ratings"), ["movie_id", "time_bin"], "left"
            )
        return joined_df.join(
            self.users.withColumnRenamed("n_ratings", "user_count"), "user_id", "left"
        )


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. If the training set was empty, ``global_mean`` is None and all predictions are null."""

    settings: BiasSettings
    global_mean: float | None
    tables: BiasTables

    def predict(self, pairs: DataFrame, date_col: str = "rated_on") -> DataFrame:
        """Add the unclipped ``bias_pred`` and, if there is a ``rating`` column, the ``residual``.

        ``user_count`` and ``movie_count`` are training rating counts. An unseen user or movie contributes zero bias.
        """
        scored_df = self.tables.attach(
            pairs, date_col, self.settings.bin_days
        ).selectExpr(
            *pairs.columns,
            "coalesce(user_count, 0) AS user_count",
            "coalesce(movie_count, 0) AS movie_count",
            f"{_prediction_expr(self.settings, self.global_mean, date_col)} AS bias_pred",
        )
        return (
            scored_df.selectExpr("*", "rating - bias_pred AS residual")
            if "rating" in pairs.columns
            else scored_df
        )

    def narrowed_to(self, pairs: DataFrame, n_pairs: int) -> "BiasModel":
        """Restrict the model to the users and movies in the materialized ``pairs``.

        This avoids shuffling the whole model to score a small batch.
        """

        def filter_by_key(table: DataFrame | None, join_key: str) -> DataFrame | None:
            keys_df = broadcast_if_small(pairs.select(join_key).distinct(), n_pairs)
            return None if table is None else table.join(keys_df, join_key, "left_semi")

        return replace(
            self,
            tables=BiasTables(
                *map(filter_by_key, self.tables, ("movie_id", "movie_id", "user_id"))
            ),
        )

    def biases(self) -> DataFrame:
        """Return the overall bias of each movie and user."""
        movies = self.tables.movies.selectExpr(
            "'movie' AS side", "movie_id AS id", "n_ratings", "overall_bias AS bias"
        )
        users = self.tables.users.selectExpr(
            "'user' AS side", "user_id AS id", "n_ratings", "user_bias AS bias"
        )
        return union_by_name([movies, users]).selectExpr(
            "side",
            "id AS entity_id",
            "n_ratings",
            f"{snap_to_zero('bias')} AS bias",
            f"{double_literal(self.global_mean)} AS global_mean",
        )


@dataclass(frozen=True)
class BiasGrid:
    """Models for a hyperparameter grid, stored in shared tables with fitted columns suffixed by grid index."""

    grid: Sequence[BiasSettings]
    global_mean: float | None
    tables: BiasTables

    def predict(self, pairs: DataFrame, date_col: str = "rated_on") -> DataFrame:
        """Add ``user_count`` and the unclipped ``bias_pred_0``, ``bias_pred_1`` and so on."""
        prediction_exprs = (
            f"{_prediction_expr(settings, self.global_mean, date_col, f'_{i}')} AS bias_pred_{i}"
            for i, settings in enumerate(self.grid)
        )
        joined_df = self.tables.attach(pairs, date_col, self.grid[0].bin_days)
        return joined_df.selectExpr(
            *pairs.columns, "coalesce(user_count, 0) AS user_count", *prediction_exprs
        )

    def pick(self, i: int) -> BiasModel:
        """Return the model at grid index ``i``."""
        is_temporal = self.grid[i].temporal
        movies, bins, users = self.tables
        drift_columns = (
            [f"slope_{i} AS slope", "mean_day", "first_day", "last_day"]
            if is_temporal
            else []
        )
        tables = BiasTables(
            movies.selectExpr(
                "movie_id", "n_ratings", f"overall_bias_{i} AS overall_bias"
            ),
            (
                bins.selectExpr(
                    "movie_id", "time_bin", "n_ratings", f"bin_bias_{i} AS bin_bias"
                )
                if is_temporal
                else None
            ),
            users.selectExpr(
                "user_id", "n_ratings", f"user_bias_{i} AS user_bias", *drift_columns
            ),
        )
        return BiasModel(self.grid[i], self.global_mean, tables)


def _prediction_expr(
    settings: BiasSettings, global_mean: float | None, date_col: str, suffix: str = ""
) -> str:
    movie_terms = f"overall_bias{suffix}"
    user_term = f"user_bias{suffix}"
    if settings.temporal:
        # Clamp the day to the user's observed date range to avoid extrapolating the trend.
        day = f"least(greatest(coalesce({day_number(date_col)}, mean_day), first_day), last_day)"
        movie_terms = f"bin_bias{suffix}, {movie_terms}"
        user_term = f"{user_term} + slope{suffix} * ({day} - mean_day)"
    return f"{double_literal(global_mean)} + coalesce({movie_terms}, 0D) + coalesce({user_term}, 0D)"


def fit_bias_model(
    train_df: DataFrame, settings: BiasSettings, lazy: bool = False
) -> BiasModel:
    """Fit movie biases, then fit user biases on the residuals. See ``fit_bias_grid``."""
    return fit_bias_grid(train_df, [settings], lazy).pick(0)


def fit_bias_grid(
    train_df: DataFrame,
    grid: Sequence[BiasSettings],
    lazy: bool = False,
    cells: DataFrame | None = None,
) -> BiasGrid:
    """Fit all settings on materialized ratings. ``lazy`` defers the second pass until the user table is read or saved.

    To skip the first pass, supply ``cells`` with ``cell_count`` and ``cell_sum`` per movie (and time bin, if temporal).
    """
    if len({settings.bin_days for settings in grid}) != 1:
        raise ValueError("Settings that are fitted together must share their bin width")
    temporal_grid = {
        i: settings for i, settings in enumerate(grid) if settings.temporal
    }
    if temporal_grid:
        train_df = with_sql_columns(
            train_df,
            day=day_number("rated_on"),
            time_bin=time_bin("rated_on", grid[0].bin_days),
        )
    group_keys = ["movie_id", "time_bin"] if temporal_grid else ["movie_id"]
    if cells is None:
        cells = aggregate_by(
            train_df, group_keys, cell_count="count(*)", cell_sum="sum(rating)"
        )
    sums_df, global_mean = _movie_sums(cells, group_keys)
    mean = double_literal(global_mean)

    movies = sums_df.filter("is_first").selectExpr(
        "movie_id",
        "movie_count AS n_ratings",
        *(
            f"{_movie_bias_expr(settings, mean)} AS overall_bias_{i}"
            for i, settings in enumerate(grid)
        ),
    )
    bin_bias_exprs = [
        f"{_bin_bias_expr(settings, mean)} AS bin_bias_{i}"
        for i, settings in temporal_grid.items()
    ]
    bins = (
        sums_df.selectExpr(*group_keys, "cell_count AS n_ratings", *bin_bias_exprs)
        if temporal_grid
        else None
    )
    users = aggregate_by(
        train_df.join(sums_df, group_keys),
        ["user_id"],
        **_user_aggregate_exprs(grid, mean),
    )
    return BiasGrid(
        grid, global_mean, BiasTables(movies, bins, users if lazy else staged(users))
    )


def _movie_sums(
    cells: DataFrame, group_keys: list[str]
) -> tuple[DataFrame, float | None]:
    """Return rating counts and sums per cell and per movie, and the global mean. None depend on regularization."""
    movie_window = "OVER (PARTITION BY movie_id)"
    cells = cells.selectExpr(
        "*",
        f"sum(cell_count) {movie_window} AS movie_count",
        f"sum(cell_sum) {movie_window} AS movie_sum",
        f"{group_keys[-1]} = min({group_keys[-1]}) {movie_window} AS is_first",
    )
    sums_df, metrics = stage_with_metrics(cells, mean="sum(cell_sum) / sum(cell_count)")
    return sums_df, metrics["mean"]


def _movie_bias_expr(settings: BiasSettings, mean: str) -> str:
    return f"((movie_sum - movie_count * {mean}) / (movie_count + {double_literal(settings.lambda_movie)}))"


def _bin_bias_expr(settings: BiasSettings, mean: str) -> str:
    prior_weight = double_literal(settings.lambda_bin)
    return f"((cell_sum - cell_count * {mean} + {prior_weight} * {_movie_bias_expr(settings, mean)}) / (cell_count + {prior_weight}))"


def _user_aggregate_exprs(grid: Sequence[BiasSettings], mean: str) -> dict[str, str]:
    """Build per-user aggregates. Settings with the same movie term yield identical sums, which Spark computes once."""
    agg_exprs = {"n_ratings": "count(*)"}
    for i, settings in enumerate(grid):
        movie_term = (
            _bin_bias_expr(settings, mean)
            if settings.temporal
            else _movie_bias_expr(settings, mean)
        )
        residual = f"(rating - {mean} - {movie_term})"
        agg_exprs[f"user_bias_{i}"] = (
            f"sum({residual}) / (count(*) + {double_literal(settings.lambda_user)})"
        )
        if settings.temporal:
            numerator = f"sum(day * {residual}) - avg(day) * sum({residual})"
            denominator = f"sum(DOUBLE(day) * day) - avg(day) * sum(day) + {double_literal(settings.lambda_drift)}"
            agg_exprs[f"slope_{i}"] = safe_divide(numerator, denominator)
            agg_exprs |= {
                "mean_day": "avg(day)",
                "first_day": "min(day)",
                "last_day": "max(day)",
            }
    return agg_exprs


def fit_unregularized_biases(train_df: DataFrame) -> BiasModel:
    """Fit unregularized biases on materialized ratings: user biases first, then movie biases on the residuals."""
    user_means = aggregate_by(
        train_df,
        ["user_id"],
        n_ratings="count(*)",
        total="sum(rating)",
        user_mean="avg(rating)",
    )
    user_means, metrics = stage_with_metrics(
        user_means, mean="sum(total) / sum(n_ratings)"
    )
    users = user_means.selectExpr(
        "user_id",
        "n_ratings",
        f"user_mean - {double_literal(metrics['mean'])} AS user_bias",
    )
    joined_df = train_df.join(user_means.select("user_id", "user_mean"), "user_id")
    movies = staged(
        aggregate_by(
            joined_df,
            ["movie_id"],
            n_ratings="count(*)",
            overall_bias="avg(rating - user_mean)",
        )
    )
    settings = BiasSettings(temporal=False, lambda_movie=0, lambda_user=0)
    return BiasModel(settings, metrics["mean"], BiasTables(movies, None, users))
