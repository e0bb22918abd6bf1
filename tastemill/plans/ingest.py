"""Ingestion jobs that parse raw text files into typed tables and track every rejected line."""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import (
    run_concurrently,
    with_sql_columns,
    create_small_df,
    union_by_name,
    aggregate_by,
    collect_aggregates,
)
from tastemill.functions.scores import sparsity
from tastemill.operators.cleaning import (
    PLAY_KEY,
    get_latest_ratings,
    get_invalid_ratings,
)
from tastemill.operators.ordering import take_first_lines
from tastemill.plans import inputs
from tastemill.reporting import report
from tastemill.sources.block_text import (
    RATING_SCHEMA,
    get_valid_pairs,
    get_valid_ratings,
    classify_pair_lines,
    classify_rating_lines,
    get_rejected_lines,
)
from tastemill.sources.catalogs import parse_artists, parse_genres, parse_titles
from tastemill.sources.folders import Location, find_current_version, new_version
from tastemill.sources.sinks import QUARANTINE, ROWS, publish_table, write_parquet
from tastemill.sources.tables import fingerprint_tables, list_first_files, read_table
from tastemill.workspace import resolve_output_folder, staged, stage_with_metrics

CONVERSION_FILE = "conversion.json"
ROWS_PER_FILE = "rows_per_file"
FILES_PER_LOG_LINE = 100

_AUDIT_COLUMNS = {
    "n_empty": "empty",
    "n_headers": "header",
    "n_bad_headers": "bad_header",
    "n_no_movie": "no_movie",
    "n_malformed": "malformed",
    "n_accepted": "accepted",
}


def convert_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Convert all block-text rating files, or only ``files``, into the Parquet table ``movie_ratings``.

    Rejected lines are quarantined alongside the table. An existing complete conversion is reused if it covers the
    same file selection and no source file has since been added, removed or modified.
    """
    output = resolve_output_folder(spark, output_dir) / "movie_ratings"
    source = {
        "files": sorted(set(files or ())),
        "delivery": fingerprint_tables(spark, data_dir, "rating_lines"),
    }
    version = find_current_version(output)
    if (
        version is None
        or (version / CONVERSION_FILE).read_json().get("source") != source
    ):
        lines = read_table(spark, data_dir, "rating_lines", source["files"])
        with new_version(output) as version:
            (version / CONVERSION_FILE).write_json(
                {"source": source} | convert_lines(lines, version)
            )
    report(
        "converted ratings",
        {"folder": version.path} | (version / CONVERSION_FILE).read_json(),
    )
    return (version / ROWS).read_parquet(RATING_SCHEMA)


def convert_lines(lines: DataFrame, folder: Location) -> dict[str, int]:
    """Write ratings, rejected lines and per-file row counts to a new folder, and return the line and row totals.

    Ratings are written once, without staging, and counted by reading the output back.
    """
    classified = classify_rating_lines(lines)
    write_parquet(
        folder,
        {
            ROWS: get_valid_ratings(classified),
            QUARANTINE: get_rejected_lines(classified),
        },
    )
    written_rows = (
        (folder / ROWS)
        .read_parquet(RATING_SCHEMA)
        .selectExpr("file_name", "true AS is_row")
    )
    rows_and_lines = union_by_name([written_rows, lines.select("file_name")])
    file_counts = aggregate_by(
        rows_and_lines,
        ["file_name"],
        n_lines="count_if(is_row IS NULL)",
        n_rows="count(is_row)",
    )
    write_parquet(folder, {ROWS_PER_FILE: file_counts})
    totals = Counter(n_lines=0, n_rows=0)
    for batch in batched(
        (folder / ROWS_PER_FILE).read_parquet(file_counts.schema).toLocalIterator(),
        FILES_PER_LOG_LINE,
    ):
        report("rows per file", {row.file_name: row.n_rows for row in sorted(batch)})
        totals.update({name: sum(row[name] for row in batch) for name in totals})
    return dict(totals)


def corpus_scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile size, date range and sparsity per raw rating file and overall (``ALL``) as a completeness check."""
    lines = classify_rating_lines(read_table(spark, data_dir, "rating_lines"))
    scoped_lines = lines.selectExpr(
        "explode(array(file_name, NULL)) AS scope",
        "IF(kind = 'header', movie_id, NULL) AS movie_id",
        "user_id",
        "rated_on",
    )
    entity_stats = aggregate_by(
        scoped_lines,
        ["scope", "user_id", "movie_id"],
        n="count(user_id)",
        earliest="min(rated_on)",
        latest="max(rated_on)",
    )
    scope_stats = aggregate_by(
        union_by_name(
            [entity_stats, spark.sql("SELECT STRING(NULL) AS scope, 0L AS n")]
        ),
        ["scope"],
        n_ratings="sum(n)",
        n_users="count(user_id)",
        n_movies="count(movie_id)",
        first_date="min(earliest)",
        last_date="max(latest)",
    )
    return scope_stats.selectExpr(
        "coalesce(scope, 'ALL') AS file_name",
        "* EXCEPT (scope)",
        f"{sparsity('n_ratings', 'n_users', 'n_movies')} AS sparsity",
        "try_divide(n_ratings, n_users) AS ratings_per_user",
        "try_divide(nullif(n_ratings, 0), n_movies) AS ratings_per_movie",
    )


def block_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each block-text file by kind: empty, header, accepted and each rejection reason."""
    classifiers = {
        "rating_lines": classify_rating_lines,
        "request_lines": classify_pair_lines,
    }

    def audit_table(table: str) -> DataFrame:
        return aggregate_by(
            classifiers[table](read_table(spark, data_dir, table)),
            [f"'{table}' AS source_table", "file_name"],
            n_lines="count(*)",
            **{
                column: f"count_if(kind = '{kind}')"
                for column, kind in _AUDIT_COLUMNS.items()
            },
            n_movies="count(DISTINCT IF(kind = 'header', movie_id, NULL))",
        )

    return union_by_name(
        run_concurrently(spark, [partial(audit_table, table) for table in classifiers])
    )


def rating_file_prefix(
    spark: SparkSession, data_dir: str, limit: int = 500_000
) -> DataFrame:
    """Return the first ``limit`` ratings in source file order, for a quick trial run.

    Files are read in order, in batches of increasing size, stopping once there are enough ratings.
    """
    batches = [create_small_df(spark, [], RATING_SCHEMA)]
    n_files_read = 0
    n_ratings = 0
    while n_ratings < limit and (
        files := list_first_files(
            spark, data_dir, "rating_lines", 3 * n_files_read + 1
        )[n_files_read:]
    ):
        ratings = get_valid_ratings(
            classify_rating_lines(read_table(spark, data_dir, "rating_lines", files))
        )
        ratings, metrics = stage_with_metrics(
            ratings.drop("rated_on"), n_ratings="count(*)"
        )
        batches = [*batches, ratings]
        n_files_read = n_files_read + len(files)
        n_ratings = n_ratings + metrics["n_ratings"]
    return take_first_lines(union_by_name(batches), limit).select(
        "place", "movie_id", "user_id", "rating"
    )


def parse_pair_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse holdout lists and scoring requests into typed rows that record their source file order."""
    classified = staged(
        classify_pair_lines(read_table(spark, data_dir, "request_lines"))
    )
    output = resolve_output_folder(spark, output_dir) / "pairs"
    return publish_table(
        get_valid_pairs(classified), output, get_rejected_lines(classified)
    )


def parse_movie_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the movie catalog, preserving accents and, unless ``strict``, titles that contain commas."""
    catalog = parse_titles(read_table(spark, data_dir, "title_lines"), strict)
    return publish_table(
        catalog.entries,
        resolve_output_folder(spark, output_dir) / "titles",
        catalog.rejected,
    )


def parse_genre_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the pipe-delimited genre catalog into normalised titles, years and genre flags."""
    catalog = parse_genres(read_table(spark, data_dir, "genre_lines"))
    return publish_table(
        catalog.entries,
        resolve_output_folder(spark, output_dir) / "genres",
        catalog.rejected,
    )


def named_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join artist names onto the play counts. Rows with no match in the artist catalog are counted and dropped."""
    catalog = parse_artists(read_table(spark, data_dir, "artist_lines"))
    joined = inputs.plays(spark, data_dir).join(
        staged(with_sql_columns(catalog.entries, listed="true")), "artist_id", "left"
    )
    joined, counts = stage_with_metrics(
        joined, n_named="count(listed)", n_unlisted="count_if(listed IS NULL)"
    )
    report(
        "named plays",
        counts
        | collect_aggregates(
            catalog.rejected, n_skipped_lines="count_if(reason != 'header')"
        ),
    )
    return joined.filter("listed").select(*PLAY_KEY, "artist_name", "weight")


def clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest valid rating for each user and movie, and quarantine invalid rows."""
    raw_ratings = read_table(spark, data_dir, "movie_ratings")
    output = resolve_output_folder(spark, output_dir) / "clean_ratings"
    return publish_table(
        get_latest_ratings(raw_ratings), output, get_invalid_ratings(raw_ratings)
    )
