"""Ingest block-text rating files as they arrive in a landing directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import run_concurrently, aggregate_by
from tastemill.sources.block_text import (
    RATING_SCHEMA,
    get_valid_ratings,
    classify_rating_lines,
    get_rejected_lines,
)
from tastemill.sources.folders import Location
from tastemill.sources.sinks import QUARANTINE, ROWS, append_batch, read_batches
from tastemill.sources.tables import build_file_stream_reader
from tastemill.sources.text_files import number_lines, scan_text
from tastemill.streaming.runner import FILES_PER_BATCH, run_stream
from tastemill.workspace import resolve_output_folder, staged, staging_scope


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append the ratings from each new ``rating_lines`` file exactly once and return a summary per file and movie.

    Files must appear atomically, for example via a rename. Rejected lines are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir) / "landed_ratings"

    @staging_scope(spark)
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = staged(classify_rating_lines(number_lines(batch_df)))
        tables = {
            ROWS: get_valid_ratings(lines_df),
            QUARANTINE: get_rejected_lines(lines_df),
        }
        run_concurrently(
            spark,
            [
                partial(append_batch, df, folder / name, batch_id)
                for name, df in tables.items()
            ],
        )

    landing_dir = Location(spark, data_dir) / "rating_lines"
    raw_lines_df = scan_text(
        build_file_stream_reader(spark, files_per_batch), landing_dir.path
    )
    run_stream(raw_lines_df.writeStream.foreachBatch(ingest_batch), folder, follow)
    return aggregate_by(
        read_batches(folder / ROWS, RATING_SCHEMA),
        ["file_name", "movie_id"],
        n_ratings="count(*)",
        rating_sum="sum(rating)",
        first_date="min(rated_on)",
        last_date="max(rated_on)",
    )
