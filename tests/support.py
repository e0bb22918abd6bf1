"""Test helpers for building input tables, running the SQL definitions and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tastemill.definitions import build_sql_definition
from tastemill.sources.folders import Location, require_current_version
from tastemill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "tinyint": pa.int8(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows, schema):
    fields = {
        name: ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(", "))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write each list of tuples as a Parquet input table in `folder` and return the folder's path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def write_text_files(folder, lines):
    """Write (file name, line number, line) rows to one text file per name, ordered by line number."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in {row[0] for row in lines}:
        text = "".join(
            f"{line}\n" for file_name, _, line in sorted(lines) if file_name == name
        )
        (Path(folder) / name).write_bytes(text.encode())


def get_current_version_dir(spark, output_dir):
    """Return the directory of an output's current version."""
    return Path(require_current_version(Location(spark, str(output_dir))).path)


def run_sql_definition(name, data_dir):
    """Run a SQL definition in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def to_tuples(rows):
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    table = rows.toArrow() if hasattr(rows, "toArrow") else rows
    return (
        list(zip(*table.to_pydict().values()))
        if isinstance(table, pa.Table)
        else [tuple(row) for row in table]
    )


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that the rows match, ignoring row order and comparing floats within `tolerance`."""

    def sort_key(row):
        return repr(
            [
                value
                for value in row
                if value is not None and not isinstance(value, float)
            ]
        )

    def values_match(left, right):
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual, expected = (
        sorted(to_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    assert set(map(len, actual)) == set(map(len, expected))
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(values_match, left, right))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
