"""Streaming jobs for the live feed of rating submissions.

Each submission counts exactly once, even if it arrives late or is redelivered. There is therefore no watermark, and
aggregating jobs keep every ``feed_id`` in the state store, which is RocksDB unless the session overrides it.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import with_sql_columns, schema_ddl, aggregate_by
from tastemill.functions.dates import time_bin
from tastemill.functions.scores import MIN_RATING, clip, mae, rmse
from tastemill.operators.bias import TEMPORAL_SETTINGS
from tastemill.operators.cleaning import RATING_KEY
from tastemill.operators.feed import (
    STORE_SCHEMA,
    get_invalid_submissions,
    get_valid_submissions,
)
from tastemill.plans import inputs
from tastemill.plans.baselines import BIAS_MODEL, publish_bias_model
from tastemill.plans.upkeep import upsert_submissions
from tastemill.sources.folders import Location, find_current_version
from tastemill.sources.models import load_bias_model
from tastemill.sources.sinks import QUARANTINE, ROWS, append_batch, read_batches
from tastemill.sources.tables import stream_table
from tastemill.sources.upserts import UpsertTable
from tastemill.streaming.runner import FILES_PER_BATCH, run_stream
from tastemill.workspace import resolve_output_folder, staged, staging_scope

ALERT_WINDOW_DURATION = "24 hours"
ALERT_SLIDE_DURATION = "6 hours"
ALERT_MIN_ONE_STAR = 10

_SCORED_SCHEMA = "logged_at timestamp_ntz, rating tinyint, user_count bigint, movie_count bigint, prediction double"


def _stream_deduplicated_submissions(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return get_valid_submissions(
        stream_table(spark, data_dir, "rating_feed", files_per_batch)
    ).dropDuplicates(["feed_id"])


def _upsert_streaming_totals(
    totals_df: DataFrame, key: list[str], folder: Location, follow: bool
) -> DataFrame:
    """Sync a table with a streaming aggregation by upserting the rows updated in each micro-batch."""
    table = UpsertTable(folder / ROWS, schema_ddl(totals_df), key)
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    run_stream(writer, folder, follow)
    return table.read()


def stream_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain the current rating for each user and movie, and quarantine invalid submissions."""
    folder = resolve_output_folder(spark, output_dir) / "current_ratings"
    ratings_table = UpsertTable(folder / ROWS, STORE_SCHEMA, RATING_KEY)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(get_invalid_submissions(batch_df), folder / QUARANTINE, batch_id)
        upsert_submissions(ratings_table, batch_df)

    feed_df = stream_table(spark, data_dir, "rating_feed", files_per_batch)
    run_stream(feed_df.writeStream.foreachBatch(upsert_batch), folder, follow)
    return ratings_table.read().select(*RATING_KEY, "rating", "rated_on", "feed_id")


def stream_movie_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain the rating count and mean per movie and time bin, used to compute the time-aware movie bias."""
    totals_df = aggregate_by(
        _stream_deduplicated_submissions(spark, data_dir, files_per_batch),
        ["movie_id", f"{time_bin('rated_on')} AS time_bin"],
        n_ratings="count(*)",
        rating_sum="sum(rating)",
        mean_rating="sum(rating) / count(*)",
    )
    return _upsert_streaming_totals(
        totals_df,
        ["movie_id", "time_bin"],
        resolve_output_folder(spark, output_dir) / "movie_bins",
        follow,
    )


def stream_one_star_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Alert on 24-hour sliding windows where a movie's one-star ratings reach the threshold and form a majority.

    Alerts invalidated by later ratings stay in the stored table with ``active`` set to false.
    """
    window_counts_df = aggregate_by(
        _stream_deduplicated_submissions(spark, data_dir, files_per_batch),
        [
            "movie_id",
            f"window(logged_at, '{ALERT_WINDOW_DURATION}', '{ALERT_SLIDE_DURATION}') AS period",
        ],
        n_ratings="count(*)",
        n_one_star=f"count_if(rating = {MIN_RATING})",
    )
    alerts_df = window_counts_df.filter(
        f"n_one_star >= {ALERT_MIN_ONE_STAR}"
    ).selectExpr(
        "movie_id",
        "period.start AS period_start",
        "n_ratings",
        "n_one_star",
        "2 * n_one_star > n_ratings AS active",
    )
    folder = resolve_output_folder(spark, output_dir) / "one_star_alerts"
    return (
        _upsert_streaming_totals(
            alerts_df, ["movie_id", "period_start"], folder, follow
        )
        .filter("active")
        .drop("active")
    )


def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Score each submission once with the saved bias model and return daily error metrics and cold-start counts.

    The model is loaded from ``bias_model`` in the output directory; if none exists, a time-aware model is fitted.
    """
    output_root = resolve_output_folder(spark, output_dir)
    if model_version := find_current_version(output_root / BIAS_MODEL):
        model = load_bias_model(model_version)
    else:
        model = publish_bias_model(
            inputs.load_holdout_split(spark, data_dir).part("train"),
            TEMPORAL_SETTINGS,
            output_root / BIAS_MODEL,
        )

    folder = output_root / "scored_submissions"

    @staging_scope(spark)
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful stream disables AQE in its own session. Use the outer one so joins can handle skewed movie keys.
        staged_df = staged(batch_df, spark)
        scored_df = model.narrowed_to(staged_df, staged_df.count()).predict(staged_df)
        append_batch(
            with_sql_columns(scored_df, prediction=clip("bias_pred")),
            folder / ROWS,
            batch_id,
        )

    run_stream(
        _stream_deduplicated_submissions(
            spark, data_dir, files_per_batch
        ).writeStream.foreachBatch(score_batch),
        folder,
        follow,
    )
    return aggregate_by(
        read_batches(folder / ROWS, _SCORED_SCHEMA),
        ["DATE(logged_at) AS logged_on"],
        n_scored="count(*)",
        n_cold_user="count_if(user_count = 0)",
        n_cold_movie="count_if(movie_count = 0)",
        rmse=rmse("prediction"),
        mae=mae("prediction"),
    )
