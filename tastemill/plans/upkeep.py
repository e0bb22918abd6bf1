"""Incrementally update the rating store and the saved bias model from the submission feed."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.frames import (
    run_concurrently,
    content_digest,
    with_sql_columns,
    aggregate_by,
)
from tastemill.operators.bias import STATIC_SETTINGS, fit_bias_grid
from tastemill.operators.cleaning import RATING_KEY
from tastemill.operators.feed import (
    STORE_SCHEMA,
    build_initial_store,
    movie_sums,
    compute_upserts,
    get_invalid_submissions,
)
from tastemill.plans import inputs
from tastemill.sources.folders import (
    Location,
    find_current_version,
    new_version,
    require_current_version,
)
from tastemill.sources.models import load_bias_model, save_bias_model
from tastemill.sources.sinks import publish_table, write_parquet
from tastemill.sources.tables import read_table
from tastemill.sources.upserts import UpsertTable
from tastemill.workspace import resolve_output_folder, staging_scope

APPLIED_FILE = "applied_batches.json"
MOVIE_SUMS = "movie_sums"

_SUMS_SCHEMA = "movie_id bigint, cell_count bigint, cell_sum bigint"
_MONTH = "STRING(trunc(DATE(logged_at), 'MONTH'))"


def _open_store(spark: SparkSession, data_dir: str, output: Location) -> UpsertTable:
    """Open the rating store in ``output``, initializing it with the clean ratings on first use."""
    store = UpsertTable(output / "rating_store", STORE_SCHEMA, RATING_KEY)
    if store.version() is None:
        store.upsert(build_initial_store(inputs.ratings(spark, data_dir)))
    return store


def upsert_submissions(store: UpsertTable, feed: DataFrame) -> None:
    """Upsert submissions that are new or supersede the stored rating."""
    with staging_scope(feed.sparkSession):
        store.upsert(compute_upserts(store.lookup, feed))


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the rating store. Late or duplicate submissions never overwrite newer ones."""
    feed = read_table(spark, data_dir, "rating_feed")
    output = resolve_output_folder(spark, output_dir)
    store, _ = run_concurrently(
        spark,
        [
            lambda: _open_store(spark, data_dir, output),
            lambda: publish_table(
                get_invalid_submissions(feed), output / "feed_quarantine"
            ),
        ],
    )
    upsert_submissions(store, feed)
    return store.read().select(*RATING_KEY, "rating", "rated_on", "origin")


def refresh_bias_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed in monthly batches and save an updated static bias model after each one.

    Each model version records a content digest per applied month, so later runs process only new or changed months.
    Per-movie sums are updated incrementally from the store's changes since the previous model. Any change shifts
    the global mean and therefore every user bias, so user biases need one full scan of the store.
    """
    feed = read_table(spark, data_dir, "rating_feed")
    output = resolve_output_folder(spark, output_dir)
    store = _open_store(spark, data_dir, output)
    model_folder = output / "current_bias_model"
    if find_current_version(model_folder) is None:
        _save_current_model(store, model_folder, {})
    applied_digests = (
        require_current_version(model_folder) / APPLIED_FILE
    ).read_json()["months"]
    for month, digest in sorted(
        aggregate_by(feed, [_MONTH], digest=content_digest(*feed.columns)).collect()
    ):
        if applied_digests.get(month) != digest:
            start = f"TIMESTAMP_NTZ '{month}'"
            upsert_submissions(
                store,
                feed.filter(
                    f"logged_at >= {start} AND logged_at < {start} + INTERVAL 1 MONTH"
                ),
            )
            applied_digests[month] = digest
            _save_current_model(store, model_folder, applied_digests)
    return load_bias_model(require_current_version(model_folder)).biases()


def _save_current_model(
    store: UpsertTable, model_folder: Location, applied_digests: dict[str, str]
) -> None:
    if previous_version := find_current_version(model_folder):
        changes = store.changes_after(
            (previous_version / APPLIED_FILE).read_json()["store_version"]
        )
        sums = movie_sums(
            changes, (previous_version / MOVIE_SUMS).read_parquet(_SUMS_SCHEMA)
        )
    else:
        sums = movie_sums(
            with_sql_columns(store.read(), replaced_rating="TINYINT(NULL)")
        )
    with new_version(model_folder) as version:
        write_parquet(version, {MOVIE_SUMS: sums})
        sums = (version / MOVIE_SUMS).read_parquet(_SUMS_SCHEMA)
        save_bias_model(
            fit_bias_grid(store.read(), [STATIC_SETTINGS], lazy=True, cells=sums).pick(
                0
            ),
            version,
        )
        (version / APPLIED_FILE).write_json(
            {"months": applied_digests, "store_version": store.version()}
        )
