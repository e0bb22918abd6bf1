"""Parquet and CSV sinks. The publish functions return a DataFrame read back from the written files."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tastemill.frames import run_concurrently, schema_ddl
from tastemill.sources.folders import Location, new_version

ROWS = "rows"
QUARANTINE = "quarantine"
METADATA_FILE = "about.json"
MAX_ROWS_PER_FILE = 5_000_000


def write_parquet(
    folder: Location,
    tables: dict[str, DataFrame],
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write each table as Parquet to a subfolder named after it."""

    def write_table(name: str) -> None:
        tables[name].write.option("maxRecordsPerFile", max_rows_per_file).parquet(
            (folder / name).path
        )

    run_concurrently(folder.spark, [partial(write_table, name) for name in tables])


def publish_table(
    rows: DataFrame, output: Location, rejected: DataFrame | None = None
) -> DataFrame:
    """Publish ``rows`` as Parquet in a new version of ``output``, with any ``rejected`` rows in a quarantine table."""
    with new_version(output) as version:
        write_parquet(
            version,
            {ROWS: rows} if rejected is None else {ROWS: rows, QUARANTINE: rejected},
        )
    return (version / ROWS).read_parquet(rows.schema)


def publish_partitioned(
    rows: DataFrame,
    output: Location,
    partition_cols: Sequence[str],
    build_metadata: Callable[[DataFrame], dict[str, Any]],
) -> DataFrame:
    """Publish ``rows`` as Parquet in a new version of ``output``, partitioned by ``partition_cols``.

    ``build_metadata`` receives the rows read back from disk. It returns metadata to store with them, or raises to
    abort the commit.
    """
    with new_version(output) as version:
        rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
            *partition_cols
        ).parquet((version / ROWS).path)
        written = (version / ROWS).read_parquet(rows.schema).select(*rows.columns)
        (version / METADATA_FILE).write_json(
            {"schema": schema_ddl(rows)} | build_metadata(written)
        )
    return written


def publish_csv(rows: DataFrame, output: Location) -> DataFrame:
    """Publish ``rows`` as CSV files with headers in a new version of ``output``."""
    with new_version(output) as version:
        rows.write.csv((version / ROWS).path, header=True)
    return rows.sparkSession.read.csv(
        (version / ROWS).path, schema=rows.schema, header=True, mode="FAILFAST"
    )


def append_batch(rows: DataFrame, table: Location, batch_id: int) -> None:
    """Idempotently append a streaming micro-batch to a Parquet table, skipping replayed batches.

    The batch is written to a temporary folder that readers ignore, then committed with a rename.
    """
    target = table / f"batch={batch_id}"
    if not target.exists():
        temp_folder = table / f"_attempt-{uuid.uuid4().hex}"
        rows.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
            temp_folder.path
        )
        temp_folder.rename_to(target)


def read_batches(table: Location, schema: str) -> DataFrame:
    """Read all rows committed by ``append_batch``."""
    table.make_folder()
    return table.read_parquet(schema).drop("batch")
