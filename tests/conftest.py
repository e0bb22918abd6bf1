import logging
import os
from pathlib import Path

import pytest

from tastemill.session import build_session
from tests import odd_tables
from tests.support import write_tables

JVM_MEMORY = (
    "-XX:+UseParallelGC -Xmn600m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The test tables are tiny, so code compilation and large memory pages would cost more than they save.
        "spark.driver.extraJavaOptions": f"{JVM_MEMORY} -XX:TieredStopAtLevel=1",
        "spark.sql.codegen.wholeStage": "false",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_tables.build(), ())
    )


@pytest.fixture(scope="session")
def untrained_dir(tmp_path_factory):
    """Write the edge-case tables with every rating in the holdout set, leaving the training set empty."""
    tables = odd_tables.build()
    tables["holdout_pairs"] = [row[:2] for row in tables["movie_ratings"]]
    return write_tables(tmp_path_factory.mktemp("untrained"), **tables)


@pytest.fixture
def reported(caplog):
    """Return a function that collects the metrics logged by jobs for a given subject."""
    caplog.set_level(logging.INFO, logger="tastemill")

    def get_metrics(subject):
        records = (
            record
            for record in caplog.records
            if getattr(record, "subject", None) == subject
        )
        return {
            name: value for record in records for name, value in record.figures.items()
        }

    return get_metrics
