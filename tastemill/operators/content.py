"""Content-based recommendations using genres from an external catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemill.frames import with_sql_columns, aggregate_by
from tastemill.functions.scores import array_of, dot
from tastemill.functions.text import normalize_title
from tastemill.operators.catalog_search import top_k_items
from tastemill.sources.catalogs import N_GENRES
from tastemill.workspace import staged

_GENRE_INDICES = range(N_GENRES)


def match_titles(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Join two catalogs on normalised title and year, as they share no id. The year comparison is null-safe."""
    renamed_genres = genres.withColumnsRenamed(
        {"title_norm": "their_title", "release_year": "their_year"}
    )
    join_condition = expr("title_norm = their_title AND release_year <=> their_year")
    return (
        with_sql_columns(titles, title_norm=normalize_title("title"))
        .join(renamed_genres, join_condition)
        .drop("their_title", "their_year")
    )


def get_movie_genres(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Return one row per matched movie, with its ``title`` and the union of its matches' genre ``flags``."""
    merged_genres = aggregate_by(
        genres,
        ["title_norm", "release_year"],
        flags=array_of(f"max(flags[{g}])" for g in _GENRE_INDICES),
    )
    return match_titles(titles, merged_genres).select("movie_id", "title", "flags")


def build_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's movie ``counts`` and rating-weighted ``affinities`` as arrays indexed by genre."""
    return aggregate_by(
        ratings.join(movies.select("movie_id", "flags"), "movie_id"),
        ["user_id"],
        counts=array_of(f"sum(flags[{g}])" for g in _GENRE_INDICES),
        affinities=array_of(
            f"sum(rating * flags[{g}]) / sum(rating)" for g in _GENRE_INDICES
        ),
    )


def recommend_by_genre(ratings: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unrated movies by genre cosine similarity. ``ratings`` must be materialised."""
    users = staged(
        _as_unit_vectors(build_genre_profiles(ratings, movies), "user_id", "affinities")
    )
    items = _as_unit_vectors(movies, "movie_id AS item_id", "flags")
    top_items = top_k_items(
        users, items, ratings.selectExpr("user_id", "movie_id AS item_id"), k
    )
    recommendations = top_items.withColumnsRenamed(
        {"item_id": "movie_id", "score": "similarity"}
    )
    return recommendations.join(movies, "movie_id", "left").select(
        "user_id", "place", "movie_id", "title", "similarity"
    )


def _as_unit_vectors(df: DataFrame, key_expr: str, vector_col: str) -> DataFrame:
    with_norm = with_sql_columns(df, norm=f"sqrt({dot(vector_col, vector_col)})")
    return with_norm.selectExpr(
        key_expr, f"transform({vector_col}, x -> IF(norm > 0, x / norm, 0D)) AS vector"
    )
