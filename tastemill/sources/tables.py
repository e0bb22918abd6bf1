"""Read input tables from a data directory.

A table ``name`` is resolved in this order:

1. ``name.parquet``, a Parquet file or directory;
2. ``name/`` as published by another job, so one job's output directory can be the next job's data directory;
3. ``name/`` with raw files: text for the ``*_lines`` tables, TSV with a header for the others.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tastemill.frames import content_digest, with_sql_columns, collect_aggregates
from tastemill.reporting import logger
from tastemill.session import ESSENTIAL_SETTINGS, apply_default_settings
from tastemill.sources.folders import VERSION_NAME, Location, require_current_version
from tastemill.sources.sinks import QUARANTINE, ROWS
from tastemill.sources.text_files import read_lines
from tastemill.workspace import new_temp_path

SCHEMAS = {
    "movie_ratings": "movie_id bigint, user_id bigint, rating tinyint, rated_on date",
    "holdout_pairs": "movie_id bigint, user_id bigint",
    "rating_feed": (
        "feed_id bigint, movie_id bigint, user_id bigint, rating tinyint, rated_on date, logged_at timestamp_ntz"
    ),
    "rating_lines": "file_name string, line_no bigint, line string",
    "request_lines": "file_name string, line_no bigint, line string",
    "title_lines": "line_no bigint, raw_line binary",
    "genre_lines": "line_no bigint, raw_line binary",
    "artist_plays": "listener_id bigint, artist_id bigint, weight bigint",
    "artist_lines": "file_name string, line_no bigint, raw_line binary",
    "artist_tags": "listener_id bigint, artist_id bigint, tag_id bigint, tagged_on date",
    "sweep_reports": "report_id bigint, split_mode string, report_json string",
    "experiment_listeners": "listener_id bigint, arm string",
    "experiment_events": (
        "event_id bigint, listener_id bigint, session_id bigint, artist_id bigint, action string, "
        "logged_at timestamp_ntz"
    ),
}

# A column may be stored as any type in the same family as its declared type.
TYPE_FAMILIES = (
    {"tinyint", "smallint", "int", "bigint"},
    {"timestamp", "timestamp_ntz"},
)


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in the data directory in any supported format."""
    return any(
        location.exists()
        for location in _candidate_locations(spark, data_dir, table_name)
    )


def fingerprint_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> str | None:
    """Hash the tables' file names, sizes and mtimes without opening the files. Return None if no table exists."""
    paths = [
        location.path
        for name in table_names
        for location in _candidate_locations(spark, data_dir, name)
        if location.exists()
    ]
    if not paths:
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return collect_aggregates(
        files_df,
        digest=content_digest("_metadata.file_name", "length", "modificationTime"),
    )["digest"]


def list_first_files(
    spark: SparkSession, data_dir: str, table_name: str, n_files: int
) -> list[str]:
    """Return the first ``n_files`` file names of a ``*_lines`` table, in sorted order."""
    parquet, folder = _candidate_locations(spark, data_dir, table_name)
    if folder.exists() and not parquet.exists():
        return [file for file in folder.names() if not file.startswith(("_", "."))][
            :n_files
        ]
    file_names_df = (
        read_table(spark, data_dir, table_name).select("file_name").distinct()
    )
    return [row.file_name for row in file_names_df.orderBy("file_name").take(n_files)]


def _candidate_locations(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[Location, Location]:
    return (
        Location(spark, data_dir) / f"{table_name}.parquet",
        Location(spark, data_dir) / table_name,
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its declared schema. ``files`` limits a ``*_lines`` table to those files, which must exist."""
    apply_default_settings(spark, ESSENTIAL_SETTINGS)
    parquet, folder = _candidate_locations(spark, data_dir, table_name)
    if parquet.exists():
        df = parquet.read_parquet(_read_parquet_schema(parquet, parquet.modified_at()))
        df = _filter_by_file_names(df, files) if files else df
    elif not folder.exists():
        raise FileNotFoundError(
            f"Table {table_name} is missing: neither {parquet.path} nor {folder.path} exists"
        )
    elif table_name.endswith("_lines"):
        df = with_sql_columns(
            read_lines(folder, files), raw_line="CAST(line AS BINARY)"
        )
    elif any(map(VERSION_NAME.fullmatch, folder.names())):
        df = spark.read.parquet((require_current_version(folder) / ROWS).path)
    else:
        df = read_tab_separated(
            folder,
            SCHEMAS[table_name],
            new_temp_path(spark, f"{QUARANTINE}-{table_name}"),
        )
    return enforce_schema(df, table_name)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that also picks up new files with old timestamps, which Spark skips by default."""
    apply_default_settings(spark, ESSENTIAL_SETTINGS)
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from ``<table_name>.parquet`` or ``<table_name>/``."""
    if not has_table(spark, data_dir, table_name):
        raise FileNotFoundError(f"Table {table_name} is missing from {data_dir}")
    # A streaming source path can't be a single file, but a glob pattern can match one.
    table_glob = Location(spark, data_dir) / f"{{{table_name}.parquet,{table_name}}}"
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(table_glob.path)
    )


@functools.lru_cache(maxsize=64)
def _read_parquet_schema(table: Location, modified_at: int) -> StructType:
    """Read the schema, cached by table and modification time because reading a Parquet footer runs a Spark job."""
    return table.spark.read.parquet(table.path).schema


def read_tab_separated(
    source: Location, schema: str, quarantine_path: str
) -> DataFrame:
    """Read unquoted ISO-8859-1 TSV files with a header. Columns match by position; unparseable fields become null.

    Rows where either ID (the first two fields) is null go to the new directory ``quarantine_path``, with a warning.
    """
    options = {
        "sep": "\t",
        "header": True,
        "quote": "",
        "encoding": "ISO-8859-1",
        "columnNameOfCorruptRecord": "line",
    }
    df = source.spark.read.csv(source.path, schema=f"{schema}, line string", **options)
    has_ids = " AND ".join(f"{column} IS NOT NULL" for column in df.columns[:2])
    rejected_df = df.selectExpr("_metadata.file_name", "*").filter(f"NOT ({has_ids})")
    rejected_df.write.parquet(quarantine_path)
    if (
        n_rejected := Location(source.spark, quarantine_path)
        .read_parquet(rejected_df.schema)
        .count()
    ):
        logger.warning(
            "%d lines of %s have no ids and lie in %s",
            n_rejected,
            source.path,
            quarantine_path,
        )
    return df.filter(has_ids).drop("line")


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the table's schema, cast to the declared types and drop extra columns."""
    expected_types = dict(field.split() for field in SCHEMAS[table_name].split(", "))
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {sql_type} but is {actual_types.get(column, 'missing')}"
        for column, sql_type in expected_types.items()
        if not any(
            {actual_types.get(column), sql_type} <= family
            for family in ({sql_type}, *TYPE_FAMILIES)
        )
    ]
    if mismatches:
        raise ValueError(
            f"Table {table_name} does not fit its schema: {'; '.join(mismatches)}"
        )
    if df.dtypes == list(expected_types.items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({column} AS {sql_type}) AS {column}"
            for column, sql_type in expected_types.items()
        )
    )


def _filter_by_file_names(lines_df: DataFrame, files: Sequence[str]) -> DataFrame:
    filtered_df = lines_df.filter(col("file_name").isin(list(files)))
    missing = set(files) - {
        row.file_name for row in filtered_df.select("file_name").distinct().collect()
    }
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(sorted(missing))}")
    return filtered_df
