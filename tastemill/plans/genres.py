"""Content-based jobs: match movies to a genre catalog, build user genre profiles and generate recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import union_by_name, aggregate_by, collect_aggregates
from tastemill.operators.content import (
    build_genre_profiles,
    match_titles,
    get_movie_genres,
    recommend_by_genre,
)
from tastemill.operators.ordering import top_k
from tastemill.plans import inputs
from tastemill.reporting import report
from tastemill.sources.catalogs import parse_genres
from tastemill.sources.tables import read_table
from tastemill.workspace import staged, stage_with_metrics

LIST_LENGTH = 10
N_FAVOURITES = 5


def _load_catalogs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        inputs.titles(spark, data_dir),
        parse_genres(read_table(spark, data_dir, "genre_lines")).entries,
    )


def _load_matched_movies_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the movies matched to the genre catalog, and return them along with their ratings."""
    movies, metrics = stage_with_metrics(
        get_movie_genres(*_load_catalogs(spark, data_dir)), n_with_genres="count(*)"
    )
    report("genre match", metrics)
    return movies, inputs.ratings(spark, data_dir).drop("rated_on").join(
        movies, "movie_id", "left_semi"
    )


def title_genre_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches between movies and genre entries on normalised title and year."""
    matches = match_titles(*_load_catalogs(spark, data_dir))
    return matches.selectExpr(
        "movie_id", "line_no AS genre_line_no", "title_norm", "release_year", "flags"
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's genre affinities as the rating-weighted share of their matched movies in each genre."""
    movies, ratings = _load_matched_movies_and_ratings(spark, data_dir)
    genres = (
        build_genre_profiles(ratings, movies)
        .selectExpr("user_id", "affinities", "posexplode(counts)")
        .filter("col > 0")
    )
    return genres.selectExpr(
        "user_id", "pos + 1 AS genre", "col AS n_movies", "affinities[pos] AS affinity"
    )


def content_recommendations(
    spark: SparkSession, data_dir: str, list_length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the unrated movies that best match each user's genre profile."""
    movies, ratings = _load_matched_movies_and_ratings(spark, data_dir)
    ratings = staged(ratings)
    report(
        "genre match",
        collect_aggregates(ratings, n_rated_with_genres="count(DISTINCT movie_id)"),
    )
    return recommend_by_genre(ratings, movies, list_length)


def busiest_user_showcase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movies and recommendations for the user with the most genre-matched ratings."""
    movies, matched_ratings = _load_matched_movies_and_ratings(spark, data_dir)
    counts = aggregate_by(matched_ratings, ["user_id"], n_movies="count(*)")
    most_active_user = top_k(counts, [], ["-n_movies", "user_id"], 1).first()
    user_filter = (
        f"user_id = {most_active_user.user_id}" if most_active_user else "false"
    )

    top_rated = top_k(
        inputs.ratings(spark, data_dir).filter(user_filter),
        [],
        ["-rating", "movie_id"],
        N_FAVOURITES,
    )
    top_rated = top_rated.join(inputs.titles(spark, data_dir), "movie_id", "left")
    recommendations = recommend_by_genre(
        matched_ratings.filter(user_filter), movies, LIST_LENGTH
    )
    columns = ("place", "user_id", "movie_id", "title")
    return union_by_name(
        [
            top_rated.selectExpr(
                "'top_rated' AS list_name", *columns, "DOUBLE(rating) AS score"
            ),
            recommendations.selectExpr(
                "'recommended' AS list_name", *columns, "similarity AS score"
            ),
        ]
    )
