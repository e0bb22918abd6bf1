"""Validate submitted ratings and compute upserts for the rating store."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, union_by_name, aggregate_by
from tastemill.functions.scores import is_valid_rating
from tastemill.operators.cleaning import RATING_KEY
from tastemill.workspace import staged

# The store records each rating's source submission, so the result is independent of merge order.
STORE_SCHEMA = (
    "movie_id bigint, user_id bigint, rating tinyint, rated_on date, "
    "logged_at timestamp_ntz, feed_id bigint, origin string, replaced_rating tinyint"
)

_REJECTION_REASON_EXPR = f"""CASE WHEN movie_id IS NULL THEN 'no_movie'
                    WHEN user_id IS NULL THEN 'no_user'
                    WHEN rated_on IS NULL THEN 'no_date'
                    WHEN rating IS NULL THEN 'no_rating'
                    WHEN NOT {is_valid_rating("rating")} THEN 'off_scale' END"""

# The greater struct takes precedence. Nulls sort first, so a submission overrides an initial rating of the same date.
_PRECEDENCE_EXPR = "struct(rated_on, logged_at, feed_id, rating)"


def get_valid_submissions(feed: DataFrame) -> DataFrame:
    """Return the submissions that have a movie, a user, a date and a rating in the valid range."""
    return feed.filter(f"{_REJECTION_REASON_EXPR} IS NULL")


def get_invalid_submissions(feed: DataFrame) -> DataFrame:
    """Return the submissions that fail validation, with a ``reason`` column."""
    return with_sql_columns(feed, reason=_REJECTION_REASON_EXPR).filter(
        "reason IS NOT NULL"
    )


def build_initial_store(ratings: DataFrame) -> DataFrame:
    """Convert cleaned ratings to the store schema for the initial load."""
    return ratings.selectExpr(
        *RATING_KEY,
        "rating",
        "rated_on",
        "CAST(NULL AS TIMESTAMP_NTZ) AS logged_at",
        "BIGINT(NULL) AS feed_id",
        "'stored' AS origin",
        "TINYINT(NULL) AS replaced_rating",
    )


def compute_upserts(
    lookup_existing: Callable[[DataFrame], DataFrame], feed: DataFrame
) -> DataFrame:
    """Return each key's latest valid submission if it is new or supersedes the row found by ``lookup_existing``."""
    latest = staged(
        aggregate_by(
            get_valid_submissions(feed),
            RATING_KEY,
            submitted=f"max({_PRECEDENCE_EXPR})",
        )
    )
    existing = lookup_existing(latest).selectExpr(
        *RATING_KEY, f"{_PRECEDENCE_EXPR} AS held", "origin"
    )
    upserts = latest.join(existing, RATING_KEY, "left").filter(
        "origin IS NULL OR submitted > held"
    )
    return upserts.selectExpr(
        *RATING_KEY,
        "submitted.*",
        "IF(origin IN ('stored', 'updated'), 'updated', 'inserted') AS origin",
        "held.rating AS replaced_rating",
    )


def movie_sums(changes: DataFrame, *previous_totals: DataFrame) -> DataFrame:
    """Incrementally update each movie's rating ``cell_count`` and ``cell_sum`` from changed store rows."""
    deltas = changes.selectExpr(
        "movie_id",
        "INT(replaced_rating IS NULL) AS cell_count",
        "rating - coalesce(replaced_rating, 0) AS cell_sum",
    )
    return aggregate_by(
        union_by_name([deltas, *previous_totals]),
        ["movie_id"],
        cell_count="sum(cell_count)",
        cell_sum="sum(cell_sum)",
    )
