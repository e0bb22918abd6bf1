"""Parse and format block text: a header line ``movie_id:`` followed by that movie's lines.

Data lines are ``user_id,rating,date`` in rating files, ``user_id,date`` in request files and ``user_id`` in hold-out
files (those whose names start with ``holdout``). Prediction files have one number per request.

The parsers label every line with a ``kind``: empty, header, bad_header, no_movie (after an invalid header or before
the first header), malformed or accepted.
"""

from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, aggregate_by
from tastemill.functions.text import (
    DATE_PATTERN,
    ID_PATTERN,
    matches,
    parse_id,
    trim_line,
)
from tastemill.operators.ordering import (
    window_clause,
    bucket_expr,
    add_previous_value,
    add_running_total,
)
from tastemill.workspace import checkpoint_rows, staged_for_lookup

IS_HOLDOUT_FILE = "startswith(file_name, 'holdout')"
PAGE_BITS = 9
RATING_SCHEMA = "file_name string, line_no bigint, movie_id bigint, user_id bigint, rating tinyint, rated_on date"
PAIR_SCHEMA = "file_name string, row_order bigint, movie_id bigint, user_id bigint, requested_on date"

# Sentinel movie id for lines after an invalid header or before the first header. Real ids are never negative.
_NO_MOVIE = -1

# Most lines are well formed and need no trimming: the patterns allow for padding, and casts ignore it.
_PADDING = r"[ \t\r]*"
_TEXT = trim_line("line")
_IS_HEADER = f"(contains(line, ':') AND endswith({_TEXT}, ':'))"
_USER = "try_cast(substring_index(line, ',', 1) AS BIGINT)"
_RATING = "try_cast(substring_index(substring_index(line, ',', 2), ',', -1) AS TINYINT)"
_DATE = "try_cast(substring_index(line, ',', -1) AS DATE)"


def _matches_fields(*patterns: str) -> str:
    return matches("line", f"{_PADDING}{','.join(patterns)}{_PADDING}")


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each rating file line into ``kind``, ``movie_id``, ``user_id``, ``rating`` and ``rated_on``."""
    parsed = with_sql_columns(
        _assign_movie_blocks(lines),
        day=f"IF({_matches_fields(ID_PATTERN, '[1-5]', DATE_PATTERN)}, {_DATE}, NULL)",
    )
    return _classify(
        parsed, "day IS NOT NULL", user_id=_USER, rating=_RATING, rated_on="day"
    )


def classify_pair_lines(lines: DataFrame) -> DataFrame:
    """Parse each request or hold-out file line into ``kind``, ``movie_id``, ``user_id`` and ``requested_on``."""
    parsed = with_sql_columns(
        _assign_movie_blocks(lines),
        day=f"IF(NOT {IS_HOLDOUT_FILE} AND {_matches_fields(ID_PATTERN, DATE_PATTERN)}, {_DATE}, NULL)",
        is_listing=f"{IS_HOLDOUT_FILE} AND {_matches_fields(ID_PATTERN)}",
    )
    return _classify(
        parsed, "(is_listing OR day IS NOT NULL)", user_id=_USER, requested_on="day"
    )


def _classify(lines: DataFrame, is_well_formed: str, **field_exprs: str) -> DataFrame:
    """Label lines with a ``kind``. Only accepted lines get parsed fields, and only the rest keep the raw ``line``."""
    is_accepted = f"{is_well_formed} AND block != {_NO_MOVIE}"
    return lines.selectExpr(
        "file_name",
        "line_no",
        f"""CASE WHEN {is_accepted} THEN 'accepted'
                 WHEN {_TEXT} = '' THEN 'empty'
                 WHEN {_IS_HEADER} THEN IF(block = {_NO_MOVIE}, 'bad_header', 'header')
                 WHEN block = {_NO_MOVIE} THEN 'no_movie'
                 ELSE 'malformed' END AS kind""",
        f"nullif(block, {_NO_MOVIE}) AS movie_id",
        *(
            f"IF({is_accepted}, {expr}, NULL) AS {name}"
            for name, expr in field_exprs.items()
        ),
        f"IF({is_accepted}, NULL, line) AS line",
    )


def _assign_movie_blocks(lines: DataFrame) -> DataFrame:
    """Forward-fill each header's movie id into a ``block`` column, without sorting the lines.

    Files are bucketed into fixed-size pages, and pages are split into line ranges at each header. Only the much
    smaller range table is sorted; each line is then range-joined against the few ranges in its page.
    """
    paged = with_sql_columns(lines, page=f"shiftright(line_no, {PAGE_BITS})")
    page_key = ["file_name", "page"]
    movie_id_expr = (
        f"coalesce({parse_id(f'left({_TEXT}, length({_TEXT}) - 1)')}, {_NO_MOVIE})"
    )
    start_expr = f"IF({_IS_HEADER}, line_no, shiftleft(page, {PAGE_BITS})) AS first"
    starts = aggregate_by(
        paged,
        [*page_key, start_expr],
        header=f"max(IF({_IS_HEADER}, {movie_id_expr}, NULL))",
    )
    line_ranges = add_previous_value(
        checkpoint_rows(starts), ["file_name"], "first", "header", "earlier"
    ).selectExpr(
        *page_key,
        "first",
        f"coalesce(lead(first) {window_clause(page_key, ['first'])} - 1, first | {2**PAGE_BITS - 1}) AS last",
        f"coalesce(header, earlier, {_NO_MOVIE}) AS block",
    )
    return paged.join(staged_for_lookup(line_ranges), page_key).filter(
        "line_no BETWEEN first AND last"
    )


def get_valid_ratings(classified: DataFrame) -> DataFrame:
    """Return the accepted rating lines in ``RATING_SCHEMA``."""
    return classified.filter("kind = 'accepted'").drop("kind", "line")


def get_valid_pairs(classified: DataFrame) -> DataFrame:
    """Return the accepted pairs with a zero-based ``row_order`` per file. Expects materialized input."""
    pairs = classified.filter("kind = 'accepted'").drop("kind", "line")
    numbered = add_running_total(
        pairs, ["file_name"], ["line_no"], bucket_expr("line_no"), "1", "n_so_far"
    )
    return numbered.selectExpr(
        "file_name", "n_so_far - 1 AS row_order", "movie_id", "user_id", "requested_on"
    )


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the lines to quarantine, each with its rejection ``reason``."""
    rejected = classified.filter("kind IN ('bad_header', 'no_movie', 'malformed')")
    return rejected.selectExpr("file_name", "line_no", "kind AS reason", "line")


def format_prediction_lines(scored_requests: DataFrame) -> DataFrame:
    """Format each request's ``prediction`` as a numbered line, inserting a header wherever the movie changes."""
    requests = scored_requests.select(
        "file_name", "row_order", "movie_id", "prediction"
    )
    requests = add_previous_value(
        requests, ["file_name"], "row_order", "movie_id", "previous_movie"
    )
    requests = checkpoint_rows(
        with_sql_columns(requests, opens_block="NOT movie_id <=> previous_movie")
    )
    numbered = add_running_total(
        requests,
        ["file_name"],
        ["row_order"],
        bucket_expr("row_order"),
        "IF(opens_block, 2, 1)",
        "last_line",
    )
    return numbered.selectExpr(
        "file_name",
        """stack(2, last_line - 1, IF(opens_block, concat(movie_id, ':'), NULL),
                    last_line, CAST(CAST(prediction AS DECIMAL(12, 4)) AS STRING)) AS (line_no, line)""",
    ).filter("line IS NOT NULL")
