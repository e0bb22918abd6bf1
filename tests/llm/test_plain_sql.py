import duckdb
import pytest

from tastemill.llm import queries
from tastemill.llm.corpus import TABLE_COLUMNS


@pytest.mark.parametrize(
    "query",
    [queries.url_verdicts, queries.benchmark_overlap, queries.close_copy_groups],
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    conn = duckdb.connect()
    for table in TABLE_COLUMNS:
        conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(queries.get_reference_sql(query))
    result_df = query(spark, medium_dir)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
