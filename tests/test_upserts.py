"""Tests for ``UpsertTable``: correctness of upserts by key, and limits on read and write amplification."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tastemill.sources.folders import Location
from tastemill.sources.upserts import UpsertTable
from tests.support import assert_same_rows, make_df

SCHEMA = "id bigint, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return UpsertTable(
        Location(session, str(tmp_path)), SCHEMA, ["id"], max_layers=2, n_buckets=4
    )


def test_upserts_replace_rows_by_key_before_and_after_compactions(table, tmp_path):
    expected, expected_changes = {}, []
    assert table.read().isEmpty()
    for batch in range(5):
        changes = {0: batch, batch: batch, batch + 1: None}
        table.upsert(make_df(table.folder.spark, changes.items(), SCHEMA))
        expected |= changes
        expected_changes += changes.items() if batch > 1 else []
        assert_same_rows(table.read(), expected.items())
    assert list(tmp_path.glob("v*/compacted"))
    assert_same_rows(table.changes_after("v000002"), expected_changes)


def test_small_upserts_avoid_full_table_scan_shuffle_and_rewrite(table, tmp_path):
    spark = table.folder.spark
    table.upsert(spark.range(10_000).selectExpr("id", "0L AS value"))
    for value in (1, 2, 3):
        table.upsert(make_df(spark, [(7, value)], SCHEMA))
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 10_000 + 3 + 2
    )

    matched_df = table.lookup(make_df(spark, [(7,)], "id bigint"))
    assert_same_rows(matched_df, [(7, 3)])
    assert len({file.split("/")[-2] for file in matched_df.inputFiles()}) == 1
    assert (
        "Exchange hashpartitioning"
        not in table.read()._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(table.read().groupBy("value").count(), [(0, 9_999), (3, 1)])


def test_bucket_count_grows_with_row_count(table):
    spark = table.folder.spark
    table = replace(table, n_buckets=2, rows_per_bucket=100)
    expected, expected_changes = {}, []
    for value, keys in enumerate(
        [range(150), range(100, 400), range(300, 1_500), range(5)]
    ):
        changes = dict.fromkeys(keys, value)
        table.upsert(make_df(spark, changes.items(), SCHEMA))
        expected |= changes
        expected_changes += changes.items() if value else []
        assert_same_rows(table.read(), expected.items())
        matched_df = table.lookup(make_df(spark, [(120,)], "id bigint"))
        assert_same_rows(matched_df, [(120, expected[120])])
        assert spark.read.parquet(*matched_df.inputFiles()).count() <= 100
    assert_same_rows(table.lookup(spark.range(2_000)), expected.items())
    assert_same_rows(table.changes_after("v000001"), expected_changes)


def test_large_bucket_is_written_by_multiple_tasks(table, tmp_path):
    spark = table.folder.spark
    table = replace(table, n_buckets=1)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    table.upsert(spark.range(0, 100_000, 1, 8).selectExpr("id", "id AS value"))
    assert len({file.name.split("-")[1] for file in tmp_path.rglob("*.parquet")}) > 1
    assert table.read().count() == 100_000
