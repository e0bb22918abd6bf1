"""Utilities for building DataFrames and running Spark actions."""

import functools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 6
MAX_BROADCAST_ROWS = 2_500_000


def aggregate_by(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Group by the SQL expressions ``by`` and compute one column per named SQL aggregate."""
    return rows.groupBy(*map(expr, by)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace one column per named SQL expression."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def collect_aggregates(rows: DataFrame, /, **aggregates: str) -> dict[str, Any]:
    """Compute global SQL aggregates and collect them into a dict."""
    return aggregate_by(rows, **aggregates).collect()[0].asDict()


def content_digest(*columns: str) -> str:
    """Return a SQL aggregate that computes an order-independent checksum of the given columns."""
    return f"concat_ws('-', count(*), sum(CAST(xxhash64({', '.join(columns)}) AS DECIMAL(38, 0))))"


def records(rows: DataFrame) -> list[dict[str, Any]]:
    """Collect a small DataFrame, such as a report with one row per model or setting, as a list of dicts."""
    return [row.asDict() for row in rows.collect()]


def lookup(
    rows: DataFrame, agg_df: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame with an aggregate just computed on the same join keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle. The rebalance hint stops the
    join from reusing the aggregate's partitioning, and provides its size statistics for a possible broadcast.
    """
    return rows.join(agg_df.hint("rebalance"), join_keys, how)


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if the known row count is at most ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return broadcast(rows) if n_rows <= MAX_BROADCAST_ROWS else rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_for_arrow(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union like ``union_by_name``, but replace null arrays with empty ones.

    Spark takes quadratic time to transfer consecutive null arrays to Python.
    """
    union_df = union_by_name(dfs)
    array_cols = (
        name for name, sql_type in union_df.dtypes if sql_type.startswith("array")
    )
    return with_sql_columns(
        union_df, **{name: f"coalesce({name}, array())" for name in array_cols}
    )


def concat_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(dfs)
    return aggregate_by(union_df, **{name: f"max({name})" for name in union_df.columns})


def create_small_df(
    spark: SparkSession, lines: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local records. Missing keys become null and extra keys are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(lines), to_arrow_schema(spark_schema)), spark_schema
    )


def schema_ddl(rows: DataFrame) -> str:
    """Return the schema as a DDL string for DataFrame readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in rows.dtypes)


def task_count(
    spark: SparkSession, work: float, smallest: float, largest: float
) -> int:
    """Choose a task count for ``work``, ideally a multiple of the core count.

    ``smallest`` is the target minimum amount of work per task, and ``largest`` is the maximum.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(1, math.ceil(work / largest))
    return max(
        min_tasks, min(math.ceil(min_tasks / cores) * cores, math.ceil(work / smallest))
    )


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
