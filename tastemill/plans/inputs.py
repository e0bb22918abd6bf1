"""Loaders for the cleaned datasets and splits shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.cleaning import RATING_KEY, get_latest_ratings, summed_plays
from tastemill.operators.splits import (
    Split,
    hold_out_artists,
    split_by_holdout_list,
    materialize_split,
    validate_on_recent,
    validate_on_slice,
    assign_folds,
)
from tastemill.operators.subsets import (
    filter_by_min_degree,
    dense_subset,
    filter_by_movie_ranges,
)
from tastemill.reporting import report
from tastemill.sources.block_text import (
    IS_HOLDOUT_FILE,
    get_valid_pairs,
    classify_pair_lines,
)
from tastemill.sources.catalogs import parse_titles
from tastemill.sources.folders import Location, find_current_version
from tastemill.sources.sinks import METADATA_FILE, ROWS
from tastemill.sources.tables import fingerprint_tables, has_table, read_table
from tastemill.workspace import staged

VALIDATION_DESIGNS = {"time": validate_on_recent, "random": validate_on_slice}
SPLIT_FOLDERS = {"holdout": "holdout_split", "random": "folds"}


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid rating for each user and movie."""
    return get_latest_ratings(read_table(spark, data_dir, "movie_ratings")).drop(
        "n_versions"
    )


def load_ratings_with_folds(
    spark: SparkSession, data_dir: str, min_ratings: int, n_movies: int | None
) -> DataFrame:
    """Materialize active users' ratings with fold assignments, optionally limited to the most-rated movies."""
    all_ratings = load_random_split(spark, data_dir).rows.drop("split")
    return staged(assign_folds(dense_subset(all_ratings, n_movies, min_ratings)))


def load_holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load test pairs from the ``holdout_pairs`` table, falling back to the holdout files in ``request_lines``."""
    if has_table(spark, data_dir, "holdout_pairs") or not has_table(
        spark, data_dir, "request_lines"
    ):
        return read_table(spark, data_dir, "holdout_pairs")
    lines = read_table(spark, data_dir, "request_lines").filter(IS_HOLDOUT_FILE)
    return (
        classify_pair_lines(lines)
        .filter("kind = 'accepted'")
        .select("movie_id", "user_id")
    )


def get_split_source_fingerprint(spark: SparkSession, data_dir: str) -> str | None:
    """Return the fingerprint of a split's source tables."""
    holdout_table = (
        "holdout_pairs"
        if has_table(spark, data_dir, "holdout_pairs")
        else "request_lines"
    )
    return fingerprint_tables(spark, data_dir, "movie_ratings", holdout_table)


def read_split(version: Location, design: str) -> Split:
    """Read a split saved by its job. ``design`` is a key of ``SPLIT_FOLDERS``."""
    metadata = (version / METADATA_FILE).read_json()
    df = (version / ROWS).read_parquet(metadata["schema"])
    return Split(
        df if design == "holdout" else _first_fold_as_test(df), metadata["counts"]
    )


def _read_split_if_current(
    spark: SparkSession, data_dir: str, design: str
) -> Split | None:
    """Read the split saved in ``data_dir``, or return None if it is missing or its source tables have changed."""
    version = find_current_version(Location(spark, data_dir) / SPLIT_FOLDERS[design])
    if version is None:
        return None
    saved_fingerprint = (version / METADATA_FILE).read_json()["source"]
    is_stale = has_table(
        spark, data_dir, "movie_ratings"
    ) and saved_fingerprint != get_split_source_fingerprint(spark, data_dir)
    return None if is_stale else read_split(version, design)


def _first_fold_as_test(ratings_with_folds: DataFrame) -> DataFrame:
    return ratings_with_folds.selectExpr(
        *RATING_KEY, "rating", "IF(is_test, 'test', 'train') AS split"
    )


def load_holdout_labelled_ratings(
    spark: SparkSession, data_dir: str, ranges: Sequence[str] | None = None
) -> DataFrame:
    """Load ratings labelled train or test by the holdout list, optionally filtered to the given movie ranges."""
    if saved_split := _read_split_if_current(spark, data_dir, "holdout"):
        return filter_by_movie_ranges(saved_split.rows, ranges)
    tables = read_table(spark, data_dir, "movie_ratings"), load_holdout_pairs(
        spark, data_dir
    )
    return split_by_holdout_list(
        *(filter_by_movie_ranges(table, ranges) for table in tables)
    )


def load_holdout_split(
    spark: SparkSession, data_dir: str, ranges: Sequence[str] | None = None
) -> Split:
    """Return the materialized train/test split defined by the holdout list."""
    saved_split = None if ranges else _read_split_if_current(spark, data_dir, "holdout")
    split = saved_split or materialize_split(
        load_holdout_labelled_ratings(spark, data_dir, ranges), "train", "test"
    )
    report("hold-out split", split.counts)
    return split


def load_random_split(spark: SparkSession, data_dir: str) -> Split:
    """Return the materialized 80/20 train/test split."""
    saved_split = _read_split_if_current(spark, data_dir, "random")
    return saved_split or materialize_split(
        _first_fold_as_test(assign_folds(ratings(spark, data_dir))), "train", "test"
    )


def add_validation_split(split: Split, design: str = "time") -> Split:
    """Materialize a fit/validation/test split using one of ``VALIDATION_DESIGNS``."""
    three_way_split = materialize_split(
        VALIDATION_DESIGNS[design](split), "fit", "validation", "test"
    )
    report(f"{design} split", three_way_split.counts)
    return three_way_split


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalog."""
    return parse_titles(read_table(spark, data_dir, "title_lines")).entries


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated user-movie pairs to score, along with their source file order."""
    lines = read_table(spark, data_dir, "request_lines").filter(
        f"NOT {IS_HOLDOUT_FILE}"
    )
    return get_valid_pairs(staged(classify_pair_lines(lines)))


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one positive total play count per listener and artist."""
    return summed_plays(read_table(spark, data_dir, "artist_plays"))


def load_plays_split(spark: SparkSession, data_dir: str) -> Split:
    """Filter play counts by minimum degree and materialize their train/test split."""
    core = filter_by_min_degree(plays(spark, data_dir))
    report("plays before filtering", core.before)
    split = materialize_split(hold_out_artists(core), "train", "test")
    report("plays split", split.counts)
    return split
