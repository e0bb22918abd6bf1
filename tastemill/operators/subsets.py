"""Filter interactions to dense subsets that provide enough training data for the more expensive models."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tastemill.frames import (
    broadcast_if_small,
    with_sql_columns,
    lookup,
    union_by_name,
    aggregate_by,
)
from tastemill.functions.scores import sparsity
from tastemill.operators.cleaning import PLAY_KEY
from tastemill.operators.ordering import top_k
from tastemill.workspace import staged, stage_with_metrics

# Inclusive movie id ranges covered by the four source files.
MOVIE_RANGES = {
    "file_1": (1, 4499),
    "file_2": (4500, 9210),
    "file_3": (9211, 13367),
    "file_4": (13368, 17770),
}
MIN_DEGREE = 10

_SIDES = ("listener", "artist")


def filter_by_movie_ranges(
    df: DataFrame, range_names: Sequence[str] | None
) -> DataFrame:
    """Keep rows whose movie id is in one of the named ranges, or all rows if no range is given."""
    unknown = [name for name in range_names or () if name not in MOVIE_RANGES]
    if unknown:
        raise ValueError(
            f"Unknown movie range {', '.join(unknown)}; choose from {', '.join(MOVIE_RANGES)}"
        )
    if not range_names:
        return df
    return df.filter(
        " OR ".join(
            "movie_id BETWEEN {} AND {}".format(*MOVIE_RANGES[name])
            for name in range_names
        )
    )


def get_most_rated_movies(ratings: DataFrame, n_movies: int) -> DataFrame:
    """Return the most-rated movies with their rank in ``place``, breaking ties by ascending movie id."""
    movie_stats = aggregate_by(
        ratings, ["movie_id"], n_ratings="count(*)", mean_rating="avg(rating)"
    )
    return top_k(movie_stats, [], ["-n_ratings", "movie_id"], n_movies)


def filter_by_active_users(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """Filter materialized ratings to users with at least ``min_ratings`` ratings."""
    active_users = aggregate_by(ratings, ["user_id"], n_ratings="count(*)").filter(
        f"n_ratings >= {min_ratings}"
    )
    return lookup(ratings, active_users, "user_id", "left_semi")


def dense_subset(
    ratings: DataFrame, n_movies: int | None, min_ratings: int
) -> DataFrame:
    """Filter materialized ratings to the ``n_movies`` most-rated movies (all if None), then to active users."""
    if n_movies is not None:
        ratings = ratings.join(
            staged(get_most_rated_movies(ratings, n_movies)), "movie_id", "left_semi"
        )
    return filter_by_active_users(ratings, min_ratings)


class FilteredPlays(NamedTuple):
    """Filtered play counts, dataset statistics ``before`` filtering, and an upper bound on artists per listener."""

    pairs: DataFrame
    before: dict[str, Any]
    most_artists: int


def filter_by_min_degree(
    pairs: DataFrame, min_degree: int = MIN_DEGREE
) -> FilteredPlays:
    """Keep pairs whose listener and artist both have a degree of at least ``min_degree`` in the unfiltered input."""
    n_listeners, n_artists = (f"count_if(side = '{side}')" for side in _SIDES)
    n_pairs = "coalesce(sum(degree) DIV 2, 0)"
    degrees, input_stats = stage_with_metrics(
        _compute_degrees(pairs),
        n_listeners=n_listeners,
        n_artists=n_artists,
        n_pairs=n_pairs,
        sparsity=sparsity(n_pairs, n_listeners, n_artists),
        most_artists="coalesce(max(IF(side = 'listener', degree, 0)), 0)",
    )
    for side in _SIDES:
        pairs = pairs.join(
            _select_side_degrees(degrees.filter(f"degree >= {min_degree}"), side),
            f"{side}_id",
            "left_semi",
        )
    filtered_pairs = pairs.selectExpr(
        *PLAY_KEY, "weight", "log1p(weight) AS log_weight"
    )
    return FilteredPlays(filtered_pairs, input_stats, input_stats.pop("most_artists"))


def compute_k_core(pairs: DataFrame, min_degree: int = MIN_DEGREE) -> DataFrame:
    """Return the k-core (k = ``min_degree``) of the materialized pairs, with listener and artist degrees.

    Each iteration rewrites only the degree table: it prunes nodes below k and decrements their neighbors' degrees.
    """
    below_min_degree = f"degree < {min_degree}"
    edges = pairs.selectExpr(
        "stack(2, 'listener', listener_id, artist_id, 'artist', artist_id, listener_id) AS (side, id, partner)"
    )
    remaining = _compute_degrees(pairs)
    while True:
        degrees, metrics = stage_with_metrics(
            remaining, n_leaving=f"count_if({below_min_degree})"
        )
        if not metrics["n_leaving"]:
            break
        pruned_edges = edges.join(
            broadcast_if_small(degrees.filter(below_min_degree), metrics["n_leaving"]),
            ["side", "id"],
            "left_semi",
        )
        decrements = with_sql_columns(
            pruned_edges, side="IF(side = 'artist', 'listener', 'artist')", id="partner"
        )
        changes = union_by_name([degrees.filter(f"NOT {below_min_degree}"), decrements])
        remaining = aggregate_by(
            changes, ["side", "id"], degree="sum(degree) - count(partner)"
        ).dropna()
    for side in _SIDES:
        pairs = pairs.join(_select_side_degrees(degrees, side), f"{side}_id")
    return pairs.select(*PLAY_KEY, "weight", "listener_degree", "artist_degree")


def _compute_degrees(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.selectExpr(
        "stack(2, 'listener', listener_id, 'artist', artist_id) AS (side, id)"
    )
    return aggregate_by(endpoints, ["side", "id"], degree="count(*)")


def _select_side_degrees(degrees: DataFrame, side: str) -> DataFrame:
    return degrees.filter(f"side = '{side}'").selectExpr(
        f"id AS {side}_id", f"degree AS {side}_degree"
    )
