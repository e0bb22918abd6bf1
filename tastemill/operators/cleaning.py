"""Deduplicate and aggregate logs to one rating per user and movie and one play count per listener and artist."""

from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, union_by_name, aggregate_by
from tastemill.functions.scores import is_valid_rating

RATING_KEY = ["movie_id", "user_id"]
PLAY_KEY = ["listener_id", "artist_id"]

_VALID_RATING_CONDITION = f"rated_on IS NOT NULL AND {is_valid_rating('rating')}"

# Pack date and rating into one sortable integer so max() uses hash aggregation; a struct would force a sort.
_VERSION_EXPR = "BIGINT(unix_date(rated_on)) * 8 + rating"
_DECODE_VERSION_EXPRS = (
    "TINYINT(version & 7) AS rating",
    "date_from_unix_date(INT(shiftright(version, 3))) AS rated_on",
)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per key (the highest on ties). ``n_versions`` counts the key's valid rows."""
    latest = aggregate_by(
        ratings.filter(_VALID_RATING_CONDITION),
        RATING_KEY,
        version=f"max({_VERSION_EXPR})",
        n_versions="count(*)",
    )
    return latest.selectExpr(*RATING_KEY, *_DECODE_VERSION_EXPRS, "n_versions")


def get_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that ``get_latest_ratings`` rejects as invalid, with a ``reason`` column."""
    return with_sql_columns(
        ratings.filter(f"({_VALID_RATING_CONDITION}) IS NOT TRUE"),
        reason="IF(rated_on IS NULL, 'no_date', 'off_scale')",
    )


def match_listed_pairs(ratings: DataFrame, listed_pairs: DataFrame) -> DataFrame:
    """Combine the latest ratings with the listed pairs, adding a ``listed`` flag. Unrated pairs get a null rating.

    The pairs are merged in the shuffle that deduplication already needs, so the list may be large or have duplicates.
    """
    versions = ratings.filter(_VALID_RATING_CONDITION).selectExpr(
        *RATING_KEY, f"{_VERSION_EXPR} AS version", "false AS listed"
    )
    combined = union_by_name(
        [versions, listed_pairs.selectExpr(*RATING_KEY, "true AS listed")]
    )
    latest = aggregate_by(
        combined, RATING_KEY, version="max(version)", listed="max(listed)"
    )
    return latest.selectExpr(*RATING_KEY, *_DECODE_VERSION_EXPRS, "listed")


def summed_plays(plays: DataFrame) -> DataFrame:
    """Sum the positive play counts per listener and artist."""
    return aggregate_by(plays.filter("weight > 0"), PLAY_KEY, weight="sum(weight)")
