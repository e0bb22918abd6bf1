"""Exploratory profiling jobs for the ratings and plays datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import (
    run_concurrently,
    with_sql_columns,
    lookup,
    concat_columns,
    union_by_name,
    aggregate_by,
)
from tastemill.functions.dates import bin_start, time_bin
from tastemill.functions.scores import array_of, is_valid_rating, safe_divide, sparsity
from tastemill.operators.cleaning import RATING_KEY, match_listed_pairs
from tastemill.operators.ordering import window_clause
from tastemill.operators.statistics import (
    approx_distinct,
    histogram,
    compute_matrix_stats,
    spread,
)
from tastemill.operators.subsets import dense_subset, get_most_rated_movies
from tastemill.plans import inputs
from tastemill.reporting import report
from tastemill.sources.catalogs import parse_artists
from tastemill.sources.sinks import publish_csv
from tastemill.sources.tables import read_table
from tastemill.workspace import resolve_output_folder, staged, stage_with_metrics

PERCENTILES = (25, 50, 75, 90, 99)
LOG_WEIGHT_BINS = 50
ARTISTS_PER_LISTENER_BINS = 40


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw ratings: size, date range, sparsity and data quality counts."""
    raw_ratings = read_table(spark, data_dir, "movie_ratings")
    summary = aggregate_by(
        raw_ratings,
        n_ratings="count(*)",
        first_date="min(rated_on)",
        last_date="max(rated_on)",
        mean_rating="avg(rating)",
        n_undated="count_if(rated_on IS NULL)",
        n_off_scale=f"count_if(NOT {is_valid_rating('rating')})",
    )
    keys = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "n_pairs": "movie_id, user_id",
    }
    distinct_counts = (
        aggregate_by(raw_ratings, **{name: f"count(DISTINCT {key})"})
        for name, key in keys.items()
    )
    return concat_columns([summary, *distinct_counts]).selectExpr(
        "n_ratings",
        "n_users",
        "n_movies",
        "first_date",
        "last_date",
        f"{sparsity('n_ratings', 'n_users', 'n_movies')} AS sparsity",
        "try_divide(n_ratings, n_users) AS ratings_per_user",
        "try_divide(n_ratings, n_movies) AS ratings_per_movie",
        "mean_rating",
        "n_undated",
        "n_off_scale",
        "n_ratings - n_pairs AS n_repeats",
    )


def most_rated_movies(
    spark: SparkSession, data_dir: str, n_movies: int = 500
) -> DataFrame:
    """Return the most-rated movies with their titles, falling back to the id for movies missing from the catalog."""
    movies = get_most_rated_movies(inputs.ratings(spark, data_dir), n_movies)
    return movies.join(inputs.titles(spark, data_dir), "movie_id", "left").selectExpr(
        "place",
        "movie_id",
        "coalesce(title, STRING(movie_id)) AS title",
        "n_ratings",
        "mean_rating",
    )


def rating_matrix_pivot(
    spark: SparkSession, data_dir: str, n_movies: int = 15, min_filled: int = 12
) -> DataFrame:
    """Pivot the most-rated movies into a user-movie matrix, keeping users who rated at least ``min_filled`` of them."""
    ratings = inputs.ratings(spark, data_dir)
    movie_by_rank = dict(
        get_most_rated_movies(ratings, n_movies).select("place", "movie_id").collect()
    )
    movie_by_column = {
        f"movie_{rank:02d}": movie_by_rank.get(rank, "NULL")
        for rank in range(1, n_movies + 1)
    }
    report("matrix columns", movie_by_column)

    subset = ratings.filter(
        f"movie_id IN ({', '.join(map(str, movie_by_column.values()))})"
    )
    pivot_exprs = {
        column: f"max(IF(movie_id = {movie}, rating, NULL))"
        for column, movie in movie_by_column.items()
    }
    matrix, metrics = stage_with_metrics(
        aggregate_by(
            subset, ["user_id"], **pivot_exprs, n_filled="INT(count(*))"
        ).filter(f"n_filled >= {min_filled}"),
        n_users="count(*)",
        n_filled="coalesce(sum(n_filled), 0)",
        sparsity=sparsity("sum(n_filled)", "count(*)", str(len(movie_by_rank))),
    )
    report("matrix", metrics)
    return matrix


def dense_subset_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_movies: int = 2500,
    min_ratings: int = 20,
) -> DataFrame:
    """Export ratings of the most-rated movies to CSV, keeping users who rated at least ``min_ratings`` of them."""
    ratings = staged(inputs.ratings(spark, data_dir).drop("rated_on"))
    subset = dense_subset(ratings, n_movies, min_ratings).select(*RATING_KEY, "rating")
    exported = publish_csv(
        subset, resolve_output_folder(spark, output_dir) / "dense_subset"
    )
    report("dense subset", compute_matrix_stats(exported, "user", "movie"))
    return exported


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts, the mean rating and the running mean for each time bin used by the models."""
    bins = aggregate_by(
        inputs.ratings(spark, data_dir),
        [f"{time_bin('rated_on')} AS time_bin"],
        n_ratings="count(*)",
        n_users="count(DISTINCT user_id)",
        n_movies="count(DISTINCT movie_id)",
        total="sum(rating)",
    )
    running_window = window_clause([], ["time_bin"])
    return bins.selectExpr(
        "time_bin",
        f"{bin_start('time_bin')} AS bin_start",
        "n_ratings",
        "n_users",
        "n_movies",
        "total / n_ratings AS mean_rating",
        f"sum(total) {running_window} / sum(n_ratings) {running_window} AS running_mean",
    )


def holdout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the hold-out set: unmatched pairs, ratings per user and cold-start ratings a factor model can't score."""
    matched = match_listed_pairs(
        read_table(spark, data_dir, "movie_ratings"),
        inputs.load_holdout_pairs(spark, data_dir),
    )
    pairs, counts = stage_with_metrics(
        matched.selectExpr(*RATING_KEY, "listed", "rating IS NOT NULL AS rated"),
        n_listed="count_if(listed)",
        n_unmatched="count_if(NOT rated)",
        n_train="count_if(NOT listed)",
        n_test="count_if(listed AND rated)",
    )
    ratings = pairs.filter("rated")
    test = flagged = ratings.filter("listed")
    for entity in ("user", "movie"):
        cold_ids = aggregate_by(
            ratings, [f"{entity}_id"], **{f"cold_{entity}": "every(listed)"}
        ).filter(f"cold_{entity}")
        flagged = lookup(flagged, cold_ids, f"{entity}_id", "left")
    cold_start_counts = aggregate_by(
        flagged,
        n_cold_user="count(cold_user)",
        n_cold_movie="count(cold_movie)",
        n_dropped="count_if(cold_user OR cold_movie)",
    )
    per_user_stats = spread(
        aggregate_by(test, ["user_id"], n_listed="count(*)"), "n_listed"
    )
    return concat_columns([per_user_stats, cold_start_counts]).selectExpr(
        *(f"{count}L AS {name}" for name, count in counts.items()),
        "n_values AS n_test_users",
        "median AS median_per_user",
        *cold_start_counts.columns,
        f"{safe_divide('n_dropped', counts['n_test'])} AS drop_rate",
    )


def approx_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users and movies per time bin and overall, in one pass that shuffles only sketches."""
    period_expr = f"coalesce(STRING({bin_start(time_bin('rated_on'))}), 'undated')"
    ratings = with_sql_columns(
        read_table(spark, data_dir, "movie_ratings"), period_name=period_expr
    )
    estimates = approx_distinct(
        ratings, "period_name", "all", approx_users="user_id", approx_movies="movie_id"
    )
    return estimates.withColumnRenamed("n_rows", "n_ratings")


def _load_known_artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    artists = parse_artists(read_table(spark, data_dir, "artist_lines")).entries
    return staged(
        lookup(
            inputs.plays(spark, data_dir),
            artists.select("artist_id"),
            "artist_id",
            "left_semi",
        )
    )


def _count_artists_per_listener(plays: DataFrame) -> DataFrame:
    return aggregate_by(plays, ["listener_id"], n_artists="count(*)")


def plays_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the plays of artists in the catalog: size, sparsity, play counts and artists per listener."""
    plays = _load_known_artist_plays(spark, data_dir)
    weight_stats, listener_stats = run_concurrently(
        spark,
        [
            partial(spread, plays, "weight"),
            partial(spread, _count_artists_per_listener(plays), "n_artists"),
        ],
    )
    summaries = [
        weight_stats.toDF("n_pairs", "min_weight", "median_weight", "max_weight"),
        listener_stats.toDF(
            "n_listeners", "min_artists", "median_artists", "max_artists"
        ),
        aggregate_by(plays, n_artists="count(DISTINCT artist_id)"),
    ]
    return concat_columns(summaries).selectExpr(
        "n_pairs",
        "n_listeners",
        "n_artists",
        f"{sparsity('n_pairs', 'n_listeners', 'n_artists')} AS sparsity",
        "min_weight",
        "median_weight",
        "max_weight",
        "median_artists",
        "max_artists",
    )


def plays_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of log play counts and of artists per listener."""
    plays = _load_known_artist_plays(spark, data_dir)
    steps = {
        "log_weight": partial(histogram, plays, "log1p(weight)", LOG_WEIGHT_BINS),
        "artists_per_listener": partial(
            histogram,
            _count_artists_per_listener(plays),
            "n_artists",
            ARTISTS_PER_LISTENER_BINS,
        ),
    }
    histograms = zip(steps, run_concurrently(spark, steps.values()))
    return union_by_name(
        bins.selectExpr(f"'{name}' AS histogram", "*") for name, bins in histograms
    )


def approx_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of play counts and of artists per listener, without a full sort."""
    plays = inputs.plays(spark, data_dir)
    probabilities = array_of(f"{pct}D / 100" for pct in PERCENTILES)

    def estimate_quantiles(measure: str, df: DataFrame, column: str) -> DataFrame:
        quantiles = aggregate_by(
            df,
            n_values="count(*)",
            estimates=f"percentile_approx({column}, {probabilities})",
        )
        return quantiles.selectExpr("n_values", "posexplode(estimates)").selectExpr(
            f"'{measure}' AS measure",
            f"{array_of(PERCENTILES)}[pos] AS pct",
            "n_values",
            "col AS estimate",
        )

    artist_count_quantiles = estimate_quantiles(
        "artists_per_listener", _count_artists_per_listener(plays), "n_artists"
    )
    return union_by_name(
        [estimate_quantiles("weight", plays, "weight"), artist_count_quantiles]
    )
