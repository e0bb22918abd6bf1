"""Tests that stateful jobs produce the same results regardless of batching or restarts."""

import os
import random
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tastemill.plans import end_to_end, upkeep
from tastemill.sources.folders import COMPLETE_MARKER, Location
from tastemill.sources.tables import SCHEMAS
from tastemill.streaming import live_feed
from tastemill.streaming.rating_files import stream_rating_files
from tests import odd_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_current_version_dir,
    run_sql_definition,
    to_tuples,
    write_tables,
    write_text_files,
)

TABLES = odd_tables.build()
FEED = TABLES["rating_feed"]
OLD_TIMESTAMP = 1_000_000_000
N_UNUSABLE = sum(None in row or row[3] == 0 for row in FEED)


@contextmanager
def stopped_before_completing(output, error=InterruptedError):
    """Interrupt a job just before it writes the completion marker for a version whose path contains ``output``."""
    original_write_text = Location.write_text

    def write_text_or_fail(location, text):
        if output in location.path and location.path.endswith(COMPLETE_MARKER):
            raise InterruptedError
        original_write_text(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(Location, "write_text", write_text_or_fail)
        yield


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash after a write, so the stream replays that batch."""
    last_commit = max(
        Path(output).glob("*/progress/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def write_feed_file(data_dir, name, rows):
    (data_dir / "rating_feed").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, SCHEMAS["rating_feed"]),
        data_dir / "rating_feed" / f"{name}.parquet",
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_current_ratings",
        "stream_movie_bins",
        "stream_one_star_alerts",
        "stream_prediction_error",
    ],
)
def test_feed_streams_tolerate_reordering_redelivery_and_restarts(
    spark, odd_dir, tmp_path, name
):
    job = getattr(live_feed, name)
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    write_tables(
        data_dir,
        **{table: TABLES[table] for table in ("movie_ratings", "holdout_pairs")},
    )
    one_star_rows = [row for row in FEED if row[3] == 1]
    other_rows = random.Random(2).sample(
        [row for row in FEED if row[3] != 1], len(FEED) - len(one_star_rows)
    )

    write_feed_file(data_dir, "first", one_star_rows)
    write_feed_file(data_dir, "second", other_rows[:50])
    job(spark, str(data_dir), output_dir, files_per_batch=1)
    delete_last_commit(output_dir)
    write_feed_file(data_dir, "third", other_rows[50:] + one_star_rows[:5])
    assert_same_rows(
        job(spark, str(data_dir), output_dir, files_per_batch=1),
        run_sql_definition(name, odd_dir),
    )
    if name == "stream_current_ratings":
        assert (
            len(pq.read_table(f"{output_dir}/current_ratings/quarantine")) == N_UNUSABLE
        )


def test_stream_interrupted_during_upsert_does_not_double_count(
    spark, odd_dir, tmp_path
):
    with stopped_before_completing("movie_bins", StreamingQueryException):
        live_feed.stream_movie_bins(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        live_feed.stream_movie_bins(spark, odd_dir, str(tmp_path)),
        run_sql_definition("stream_movie_bins", odd_dir),
    )


def test_landing_files_are_ingested_exactly_once(spark, odd_dir, tmp_path):
    lines = TABLES["rating_lines"]
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    write_text_files(data_dir / "rating_lines", [])
    assert stream_rating_files(spark, str(data_dir), output_dir).isEmpty()
    write_text_files(
        data_dir / "rating_lines",
        [line for line in lines if line[0].startswith("ratings")],
    )
    stream_rating_files(spark, str(data_dir), output_dir, files_per_batch=1)
    delete_last_commit(output_dir)
    write_text_files(
        data_dir / "rating_lines",
        [line for line in lines if not line[0].startswith("ratings")],
    )
    os.utime(
        data_dir / "rating_lines" / "Ratings_ü.txt", (OLD_TIMESTAMP, OLD_TIMESTAMP)
    )
    assert_same_rows(
        stream_rating_files(spark, str(data_dir), output_dir),
        run_sql_definition("stream_rating_files", odd_dir),
    )

    audit_pdf = (
        run_sql_definition("block_file_audit", odd_dir)
        .to_pandas()
        .query("source_table == 'rating_lines'")
    )
    n_rejected = (
        audit_pdf.n_bad_headers + audit_pdf.n_no_movie + audit_pdf.n_malformed
    ).sum()
    assert len(pq.read_table(f"{output_dir}/landed_ratings/quarantine")) == n_rejected


def test_merge_is_idempotent_with_out_of_order_batches_and_interruption(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    later_batch_dir = write_tables(
        tmp_path / "late", movie_ratings=TABLES["movie_ratings"], rating_feed=FEED[70:]
    )
    empty_batch_dir = write_tables(tmp_path / "nothing", rating_feed=[])
    rows_before_failure = to_tuples(
        upkeep.merge_rating_feed(spark, later_batch_dir, output_dir)
    )
    with stopped_before_completing("rating_store"):
        upkeep.merge_rating_feed(spark, odd_dir, output_dir)
    assert_same_rows(
        upkeep.merge_rating_feed(spark, empty_batch_dir, output_dir),
        rows_before_failure,
    )
    for _ in range(2):
        assert_same_rows(
            upkeep.merge_rating_feed(spark, odd_dir, output_dir),
            run_sql_definition("merge_rating_feed", odd_dir),
        )
    assert (
        len(
            pq.read_table(
                get_current_version_dir(spark, tmp_path / "out" / "feed_quarantine")
                / "rows"
            )
        )
        == N_UNUSABLE
    )


def test_refresh_resumes_after_last_completed_month(spark, odd_dir, tmp_path):
    with stopped_before_completing("current_bias_model/v000003"):
        upkeep.refresh_bias_model(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        upkeep.refresh_bias_model(spark, odd_dir, str(tmp_path)),
        run_sql_definition("refresh_bias_model", odd_dir),
    )
    completed_versions = sorted(
        marker.parent.name
        for marker in tmp_path.glob(f"current_bias_model/*/{COMPLETE_MARKER}")
    )
    assert completed_versions == ["v000001", "v000002", "v000004", "v000005"]


def test_refresh_applies_new_batch_with_same_row_count(spark, tmp_path):
    ratings = TABLES["movie_ratings"]
    output_dir = str(tmp_path / "out")
    first_event, second_event = (
        (i, 1, user_id, 5, date(2007, 1, 5), datetime(2007, 1, 5))
        for i, user_id in enumerate([1, 777])
    )
    for event in (first_event, second_event):
        data_dir = write_tables(
            tmp_path / str(event[0]), movie_ratings=ratings, rating_feed=[event]
        )
        model_df = upkeep.refresh_bias_model(spark, data_dir, output_dir)
    combined_dir = write_tables(
        tmp_path / "both",
        movie_ratings=ratings,
        rating_feed=[first_event, second_event],
    )
    assert_same_rows(model_df, run_sql_definition("refresh_bias_model", combined_dir))


def compute_expected_metrics(data_dir, scratch_dir):
    """Compute each stage's expected metrics by running the SQL definitions on the parsed rating and pair files."""
    ratings = [
        row[2:]
        for row in to_tuples(run_sql_definition("convert_rating_files", data_dir))
    ]
    holdout_pairs = [
        row[2:4]
        for row in to_tuples(run_sql_definition("parse_pair_files", data_dir))
        if row[4] is None
    ]
    requests = to_tuples(pq.read_table(f"{data_dir}/request_lines.parquet"))
    converted_dir = write_tables(
        scratch_dir,
        movie_ratings=ratings,
        holdout_pairs=holdout_pairs,
        request_lines=requests,
        rating_feed=[],
    )
    scored_pdf = run_sql_definition(
        "temporal_bias_predictions", converted_dir
    ).to_pandas()
    train_pdf = scored_pdf.query("split == 'train'")
    test_pdf = scored_pdf.query("split == 'test'")
    submission_pdf = run_sql_definition("bias_answers", converted_dir).to_pandas()
    return [
        ("convert", len(ratings), None, None),
        ("split", len(train_pdf), None, None),
        ("fit", train_pdf.user_id.nunique(), None, None),
        (
            "evaluate",
            len(test_pdf),
            test_pdf.prediction.mean(),
            np.sqrt(np.mean((test_pdf.rating - test_pdf.prediction) ** 2)),
        ),
        ("submit", len(submission_pdf), submission_pdf.prediction.mean(), None),
    ]


def test_pipeline_metrics_match_sql_definitions(spark, small_dir, tmp_path):
    assert_same_rows(
        end_to_end.resumable_run_from_files(spark, small_dir),
        compute_expected_metrics(small_dir, tmp_path),
    )


def test_pipeline_recovers_from_interruption_in_every_stage(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "out"
    for stage in end_to_end.STAGES:
        with stopped_before_completing(f"out/{stage}/"):
            end_to_end.run_from_files(spark, odd_dir, str(output_dir))
    assert_same_rows(
        end_to_end.run_from_files(spark, odd_dir, str(output_dir)),
        compute_expected_metrics(odd_dir, tmp_path),
    )
    assert {
        get_current_version_dir(spark, output_dir / stage).name
        for stage in end_to_end.STAGES
    } == {"v000002"}

    expected_rows = sorted(
        to_tuples(run_sql_definition("bias_submission_file", tmp_path))
    )
    expected_lines = [
        line for name, _, line in expected_rows if name == "requests_1.txt"
    ]
    assert (
        get_current_version_dir(spark, output_dir / "submit")
        / "predictions"
        / "requests_1.txt"
    ).read_text().splitlines() == expected_lines


def test_pipeline_rejects_missing_upstream_output_and_unknown_stage(
    spark, odd_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="split holds no complete output"):
        end_to_end.run_from_files(spark, odd_dir, str(tmp_path), ["fit"])
    with pytest.raises(ValueError, match="Unknown stage deploy"):
        end_to_end.run_from_files(spark, odd_dir, str(tmp_path), ["deploy"])
