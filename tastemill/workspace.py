"""Materialize intermediate results on shared storage so they survive executor loss.

Everything is written under the directory set in ``spark.checkpoint.dir``. Only a local session may omit that
setting, in which case it uses a temporary directory that is deleted when the process exits.
"""

import atexit
import functools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import Any

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tastemill.frames import broadcast_if_small
from tastemill.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory on storage shared by all executors."""
    with _setup_lock:
        return _ensure_checkpoint_dir(
            spark.sparkContext, spark.conf.get(CHECKPOINT_SETTING, None)
        )


@functools.lru_cache(maxsize=1)
def _ensure_checkpoint_dir(context: SparkContext, configured: str | None) -> str:
    if configured:
        context.setCheckpointDir(configured)
    elif context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="tastemill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return a job's output location: ``output_dir`` if given, otherwise a new temporary path."""
    return Location(spark, output_dir or new_temp_path(spark, "output"))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. This is the cheapest option for a result that is only rescanned.

    Upstream shuffle files are released immediately so that long iterative jobs don't fill the executors' disks.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    release_shuffles(rows)
    return checkpointed_df


def release_shuffles(rows: DataFrame) -> None:
    """Ask Spark to clean up the shuffle files that were just used to compute ``rows``."""
    # PySpark has no public API for this. If the call fails, Spark's garbage collection releases the files later.
    with suppress(Py4JError, AttributeError):
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


def staged(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back in the same session, or in ``reader`` if given.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics, so a join
    broadcasts it only if it is actually below the broadcast threshold and shuffles it otherwise.
    """
    spark = reader or rows.sparkSession
    path = new_temp_path(spark, "staged")
    _staged_in_scope.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute SQL aggregate metrics during the write."""
    observation = Observation()
    staged_df = staged(
        rows.observe(
            observation,
            *(expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()),
        )
    )
    return staged_df, observation.get


def staged_for_lookup(rows: DataFrame) -> DataFrame:
    """Stage the narrow, smaller side of a join and add a broadcast hint if its row count is low enough."""
    staged_df, metrics = stage_with_metrics(rows, n_rows="count(*)")
    return broadcast_if_small(staged_df, metrics["n_rows"])


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged in this scope on exit. Consume any DataFrames that depend on them before then.

    Yields a function for staging DataFrames that must outlive the scope.
    """
    stage_in_outer_scope = functools.partial(copy_context().run, staged)
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield stage_in_outer_scope
    finally:
        _staged_in_scope.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), staged_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
