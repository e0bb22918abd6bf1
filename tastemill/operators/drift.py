"""Two additional factor model signals, based on Koren's "Collaborative Filtering with Temporal Dynamics" (2009).

Temporal drift captures how preferences change over time. Implicit feedback captures which movies a user chose to
rate, which is informative even when the rating values are unknown.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from tastemill.frames import aggregate_by
from tastemill.functions.dates import day_number
from tastemill.functions.scores import array_of, double_literal
from tastemill.operators.bias import BiasModel
from tastemill.operators.cleaning import RATING_KEY
from tastemill.operators.factors import FactorModel, FactorSettings, fit_factor_grid
from tastemill.workspace import staged

DRIFT_EXPONENT = 0.4
DRIFT_UNIT_DAYS = 3650
AUDIENCE_PRIOR = 25


def with_phase(ratings: DataFrame, bias: BiasModel) -> DataFrame:
    """Add ``phase``: the signed, dampened offset from the user's mean rating date, clamped to their date range."""
    day_offset = (
        f"least(greatest({day_number('rated_on')}, first_day), last_day) - mean_day"
    )
    phase_expr = f"signum({day_offset}) * pow(abs({day_offset}) / {DRIFT_UNIT_DAYS}, {double_literal(DRIFT_EXPONENT)})"
    date_ranges = bias.tables.users.select(
        "user_id", "mean_day", "first_day", "last_day"
    )
    return ratings.join(date_ranges, "user_id", "left").selectExpr(
        *ratings.columns, f"coalesce({phase_expr}, 0D) AS phase"
    )


def fit_signals(
    train: DataFrame, rated_pairs: DataFrame, settings: FactorSettings
) -> dict[str, FactorModel]:
    """Fit the ``steady`` (static), ``drifting`` (time-aware) and ``choices`` (implicit feedback) models.

    ``train`` must be materialised and have a ``phase`` column.
    """
    models = fit_factor_grid(train, [settings, replace(settings, drift="phase")])
    return {
        "steady": models.pick(0),
        "drifting": models.pick(1),
        "choices": build_choice_model(models.pick(1), rated_pairs),
    }


def build_choice_model(model: FactorModel, rated_pairs: DataFrame) -> FactorModel:
    """Build a model with the same movie factors, deriving user factors from the materialised ``rated_pairs``.

    Each movie is represented by the shrunk leave-one-out mean of its raters' vectors. A user's vector is the sum
    over their rated movies, divided by the square root of the movie count.
    """
    dimensions = range(model.settings.rank)
    user_factors = model.users.selectExpr("entity_id AS user_id", "factors AS own")
    pairs = rated_pairs.select(*RATING_KEY).join(user_factors, "user_id")
    movie_totals = aggregate_by(
        pairs,
        ["movie_id"],
        n="count(*)",
        total=array_of(f"sum(own[{d}])" for d in dimensions),
    )
    leave_one_out_means = (
        f"(total[{d}] - own[{d}]) / (n - 1 + {AUDIENCE_PRIOR})" for d in dimensions
    )
    users = aggregate_by(
        pairs.join(staged(movie_totals), "movie_id"),
        ["user_id AS entity_id"],
        n_ratings="count(*)",
        bias="FLOAT(0)",
        factors=array_of(
            f"FLOAT(sum({mean_expr}) / sqrt(count(*)))"
            for mean_expr in leave_one_out_means
        ),
        drift="CAST(array() AS ARRAY<FLOAT>)",
    )
    return FactorModel(replace(model.settings, drift=None), staged(users), model.movies)
