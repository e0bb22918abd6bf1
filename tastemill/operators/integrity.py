"""Review bombing mitigation: detect rating spikes and down-weight extreme ratings from new accounts during them."""

from pyspark.sql import DataFrame

from tastemill.frames import lookup, union_by_name, aggregate_by
from tastemill.functions.scores import MAX_RATING, MIN_RATING, double_literal
from tastemill.operators.ordering import window_clause

LOOKBACK_DAYS = 30
SPIKE_MIN_RATINGS = 10
SPIKE_FACTOR = 5
NEW_ACCOUNT_DAYS = 7
SUSPECT_WEIGHT = 0.1

_MOVIE_DAY = ["movie_id", "rated_on"]


def find_rating_spikes(ratings: DataFrame) -> DataFrame:
    """Find the days on which a movie's rating count far exceeds its daily average over the lookback window.

    The window runs over daily aggregates, so even a hot movie contributes only one row per calendar day.
    """
    daily_stats = aggregate_by(
        ratings,
        _MOVIE_DAY,
        n_ratings="count(*)",
        n_one_star=f"count_if(rating = {MIN_RATING})",
        mean_rating="avg(rating)",
    )
    lookback = window_clause(
        ["movie_id"],
        ["unix_date(rated_on)"],
        f"RANGE BETWEEN {LOOKBACK_DAYS} PRECEDING AND 1 PRECEDING",
    )
    with_baseline = daily_stats.selectExpr(
        *_MOVIE_DAY,
        "n_ratings",
        f"coalesce(sum(n_ratings) {lookback}, 0) AS n_before",
        "n_one_star",
        "mean_rating",
    )
    return with_baseline.filter(
        f"n_ratings >= {SPIKE_MIN_RATINGS} AND n_ratings * {LOOKBACK_DAYS} > n_before * {SPIKE_FACTOR}"
    )


def compute_trust_weighted_scores(ratings: DataFrame) -> DataFrame:
    """Compute each movie's unweighted and trust-weighted mean from materialized ratings.

    The weighted mean down-weights extreme ratings that new accounts submit during a spike.
    """
    extreme_ratings = ratings.filter(f"rating IN ({MIN_RATING}, {MAX_RATING})")
    in_spike = lookup(
        extreme_ratings, find_rating_spikes(ratings), _MOVIE_DAY, "left_semi"
    )
    accounts = aggregate_by(ratings, ["user_id"], first_rated_on="min(rated_on)")
    suspect = lookup(in_spike, accounts, "user_id").filter(
        f"datediff(rated_on, first_rated_on) <= {NEW_ACCOUNT_DAYS}"
    )
    combined = union_by_name(
        [
            ratings.select("movie_id", "rating"),
            suspect.selectExpr("movie_id", "rating AS suspect"),
        ]
    )
    discount = double_literal(1 - SUSPECT_WEIGHT)
    return aggregate_by(
        combined,
        ["movie_id"],
        n_ratings="count(rating)",
        n_suspect="count(suspect)",
        plain_mean="avg(rating)",
        trusted_mean=f"""(sum(rating) - {discount} * coalesce(sum(suspect), 0))
                         / (count(rating) - {discount} * count(suspect))""",
    )
