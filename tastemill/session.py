"""SparkSession creation and default configuration for the jobs."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings required to run at scale. Jobs apply them to any session that hasn't set them explicitly.
ESSENTIAL_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state for every submission, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = ESSENTIAL_SETTINGS | {
    "spark.sql.adaptive.enabled": "true",
    # Use a shuffled hash join, which avoids sorting, when every build-side partition is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``settings``.

    Results don't depend on these settings, so jobs can also run on an existing session.
    """
    builder = SparkSession.builder.appName("tastemill").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting that isn't already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def drops_shuffles[T](job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job to clean up shuffle files after each action, unless the session already configures cleanup.

    Shuffle files otherwise remain until driver garbage collection, so a job with many steps would need enough disk
    space for all of them at once.
    """

    @functools.wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> T:
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
            return job(spark, *args, **kwargs)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            result = job(spark, *args, **kwargs)
        finally:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        # A DataFrame captures the cleanup setting at creation. Return a new one, as the caller may run several actions.
        return result.select("*") if isinstance(result, DataFrame) else result

    return wrapper
