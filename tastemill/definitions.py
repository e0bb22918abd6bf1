"""Reference SQL definitions of the job outputs.

The ``sql`` directories next to the jobs contain one DuckDB query per output, written for clarity rather than
scale. A query may read the input tables and the results of other queries. The tests validate the Spark jobs
against these queries.
"""

import functools
import re
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@functools.cache
def _load_queries() -> dict[str, str]:
    folders = (
        files("tastemill") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def list_definition_names() -> set[str]:
    """Return the names of all outputs that have a SQL definition."""
    return set(_load_queries())


def build_sql_definition(name: str) -> str:
    """Build a single query over the input tables, with the definition and its dependencies as CTEs."""
    queries = _load_queries()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(_TABLE_REFERENCE_PATTERN.findall(queries[current])) & queries.keys()
        )
        pending += (
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    ctes = (
        f"{cte} AS MATERIALIZED (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
