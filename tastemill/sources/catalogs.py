"""Parsers for the three ISO-8859-1 catalogs: movie titles, movie genres and artist names.

Their fields are unquoted, so lines are split manually instead of with a CSV reader.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tastemill.frames import with_sql_columns, aggregate_by
from tastemill.functions.text import (
    extract_title_year,
    latin1_line,
    normalize_title,
    parse_as,
    parse_id,
    trim_line,
    strip_trailing_year,
)

N_GENRES = 19
FIRST_GENRE_FIELD = 6
MAX_ARTIST_FIELDS = 4


class Catalog(NamedTuple):
    """Parsed catalog entries, and the rejected input lines with their ``reason``."""

    entries: DataFrame
    rejected: DataFrame


def _get_rejected_lines(lines: DataFrame, validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").selectExpr(*lines.columns, "reason")


def parse_titles(lines: DataFrame, strict: bool = False) -> Catalog:
    """Parse ``id,year,title`` lines and deduplicate by movie, keeping the last valid line.

    Titles may contain commas. ``strict`` rejects those lines, as a plain three-field reader would.
    """
    split = with_sql_columns(
        lines, fields=f"split({trim_line(latin1_line('raw_line'))}, ',', 3)"
    )
    parsed = with_sql_columns(
        split,
        movie_id=parse_id("get(fields, 0)"),
        release_year=parse_as("get(fields, 1)", "[0-9]{4}", "INT"),
        title="get(fields, 2)",
    )
    validated = with_sql_columns(
        parsed,
        reason=f"""CASE WHEN title IS NULL THEN 'too_few_fields'
                        WHEN movie_id IS NULL THEN 'bad_id'
                        WHEN {strict} AND contains(title, ',') THEN 'extra_commas' END""",
    )
    entries = aggregate_by(
        validated.filter("reason IS NULL"),
        ["movie_id"],
        release_year="max_by(release_year, line_no)",
        title="max_by(title, line_no)",
    )
    return Catalog(
        with_sql_columns(entries, extra_commas="contains(title, ',')"),
        _get_rejected_lines(lines, validated),
    )


def parse_genres(lines: DataFrame) -> Catalog:
    """Parse pipe-delimited lines with ``Title (year)`` in the second field and 19 genre flags starting at the sixth."""
    split = with_sql_columns(lines, fields=f"split({latin1_line('raw_line')}, '[|]')")
    parsed = with_sql_columns(
        split,
        title="get(fields, 1)",
        flags=f"slice(fields, {FIRST_GENRE_FIELD}, {N_GENRES})",
    )
    validated = with_sql_columns(
        parsed,
        reason=f"""CASE WHEN size(flags) < {N_GENRES} THEN 'too_few_fields'
                        WHEN size(array_except(flags, array('0', '1'))) > 0 THEN 'bad_flag' END""",
    )
    entries = validated.filter("reason IS NULL").selectExpr(
        "line_no",
        f"{normalize_title(strip_trailing_year('title'))} AS title_norm",
        f"{extract_title_year('title')} AS release_year",
        "CAST(flags AS ARRAY<INT>) AS flags",
    )
    return Catalog(entries, _get_rejected_lines(lines, validated))


def parse_artists(lines: DataFrame) -> Catalog:
    """Parse tab-separated ``id, name, url, picture`` lines into one name per artist, keeping the last valid line."""
    split = with_sql_columns(lines, fields=rf"split({latin1_line('raw_line')}, '\t')")
    parsed = with_sql_columns(
        split,
        artist_id=parse_id("get(fields, 0)"),
        artist_name="nullif(get(fields, 1), '')",
    )
    validated = with_sql_columns(
        parsed,
        reason=f"""CASE WHEN size(fields) > {MAX_ARTIST_FIELDS} THEN 'too_many_fields'
                        WHEN artist_id IS NULL THEN IF(line_no = 1, 'header', 'bad_id') END""",
    )
    entries = aggregate_by(
        validated.filter("reason IS NULL"),
        ["artist_id"],
        artist_name="max_by(artist_name, struct(file_name, line_no))",
    )
    return Catalog(entries, _get_rejected_lines(lines, validated))
