"""Test that multi-step jobs free each step's disk space once it is no longer needed."""

import time
from functools import partial
from pathlib import Path

import pytest

from tastemill.cli import get_jobs
from tastemill.frames import collect_aggregates
from tastemill.session import drops_shuffles
from tastemill.workspace import get_shared_folder, staged


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def list_staged_tables(spark):
    return set(Path(get_shared_folder(spark).removeprefix("file:")).glob("staged-*"))


def test_shuffle_files_are_deleted_after_action_completes(spark):
    existing_files = list_shuffle_files(spark)

    @drops_shuffles
    def job(spark):
        df = staged(spark.range(100).repartition(3, "id"))
        assert collect_aggregates(df, n="count(DISTINCT id)") == {"n": 100}
        deadline = time.monotonic() + 10
        while (
            list_shuffle_files(spark) - existing_files and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert not list_shuffle_files(spark) - existing_files
        return df

    assert job(spark).count() == 100
