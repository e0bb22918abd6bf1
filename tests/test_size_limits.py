"""Tests that jobs produce the same results above the size thresholds where they switch execution strategy."""

import re
from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest

from tastemill import frames, workspace
from tastemill.cli import get_jobs
from tastemill.session import ESSENTIAL_SETTINGS
from tastemill.sources.sinks import append_batch
from tastemill.streaming import live_feed
from tests.support import assert_same_rows, run_sql_definition, write_tables


@pytest.mark.parametrize(
    ("name", "module", "limit"),
    [
        ("convert_rating_files", frames, "MAX_BROADCAST_ROWS"),
        ("merge_rating_feed", frames, "MAX_BROADCAST_ROWS"),
    ],
)
def test_job_matches_sql_above_size_limit_without_auto_broadcast(
    spark, odd_dir, monkeypatch, name, module, limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(module, limit, 3)
    assert_same_rows(
        get_jobs()[name](session, odd_dir), run_sql_definition(name, odd_dir)
    )


def test_jobs_apply_essential_settings_and_preserve_user_overrides(spark, odd_dir):
    session, (overridden_key, *unset_keys) = spark.newSession(), ESSENTIAL_SETTINGS
    for key in unset_keys:
        session.conf.unset(key)
    session.conf.set(overridden_key, "false")
    get_jobs()["ratings_profile"](session, odd_dir)
    assert {
        key: session.conf.get(key) for key in ESSENTIAL_SETTINGS
    } == ESSENTIAL_SETTINGS | {overridden_key: "false"}


def test_stream_uses_skew_join_for_hot_movie_key(spark, tmp_path):
    session = spark.newSession()
    rated_on = date(2007, 1, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    feed = [
        (i, 1 if i % 10 else i, i % 997, 1 + i % 5, rated_on, datetime(2007, 1, 5))
        for i in range(20_000)
    ]
    ratings = [row[1:5] for row in feed[:900]]
    data_dir = write_tables(
        tmp_path,
        movie_ratings=ratings,
        holdout_pairs=[],
        request_lines=[],
        rating_feed=feed,
    )
    executed_plans = []

    def capture_plan_and_append(batch_df, *args):
        batch_df.collect()
        executed_plans.append(batch_df._jdf.queryExecution().executedPlan().toString())
        append_batch(batch_df, *args)

    with patch.object(live_feed, "append_batch", capture_plan_and_append):
        errors_df = live_feed.stream_prediction_error(session, data_dir)
    assert_same_rows(errors_df, run_sql_definition("stream_prediction_error", data_dir))
    assert re.search(r"Join\(skew=true\) \[movie_id", executed_plans[0])


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
    workspace.get_shared_folder(
        SimpleNamespace(
            sparkContext=spark_context,
            conf={workspace.CHECKPOINT_SETTING: "hdfs:///work"},
        )
    )
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///work")
