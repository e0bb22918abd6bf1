"""Order-dependent operators that avoid sorting an entire group in a single task.

``order_by`` is a list of ascending SQL sort keys; negate a numeric key to sort descending. Running values are
computed in two stages: a window within each bounded bucket of a group, then one over the per-bucket aggregates.
This scans the input twice, so pass a DataFrame that is materialized or cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemill.frames import with_sql_columns, aggregate_by
from tastemill.workspace import checkpoint_rows

BUCKET_BITS = 16


def bucket_expr(position: str) -> str:
    """Return a SQL expression that buckets a line number or other integer position."""
    return f"shiftright({position}, {BUCKET_BITS})"


def window_clause(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {frame})"


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``group_cols`` is empty, with a 1-based rank in ``place``.

    Spark limits each task to ``k`` rows per group before the shuffle, so hot keys shuffle little data.
    """
    if not group_cols:
        df = df.orderBy(*map(expr, order_by)).limit(k)
    return with_sql_columns(
        df, place=f"row_number() {window_clause(group_cols, order_by)}"
    ).filter(f"place <= {k}")


def add_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    bucket: str,
    value: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` per group. ``bucket`` must be non-decreasing along ``order_by``."""
    bucketed = with_sql_columns(df, _piece=bucket)
    keys = [*group_cols, "_piece"]
    offsets = aggregate_by(bucketed, keys, _total=f"sum({value})").selectExpr(
        *keys,
        f"sum(_total) {window_clause(group_cols, ['_piece'])} - _total AS _offset",
    )
    within_bucket = with_sql_columns(
        bucketed,
        _inside=f"sum({value}) {window_clause(keys, order_by, 'ROWS UNBOUNDED PRECEDING')}",
    )
    return within_bucket.join(offsets, keys).selectExpr(
        *df.columns, f"_offset + _inside AS {output_col}"
    )


def add_previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    position: str,
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null value of ``column`` that precedes each row in its group, with unbounded lookback."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucketed = with_sql_columns(df, _piece=bucket_expr(position))
    keys = [*group_cols, "_piece"]
    carryover = aggregate_by(
        bucketed,
        keys,
        _last=f"max_by({column}, {position}) FILTER (WHERE {column} IS NOT NULL)",
    )
    carryover = carryover.selectExpr(
        *keys,
        f"last(_last, true) {window_clause(group_cols, ['_piece'], frame)} AS _carried",
    )
    within_bucket = with_sql_columns(
        bucketed,
        _inside=f"last({column}, true) {window_clause(keys, [position], frame)}",
    )
    return within_bucket.join(carryover, keys).selectExpr(
        *df.columns, f"coalesce(_inside, _carried) AS {output_col}"
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers by sorting and counting range partitions in parallel. Sort keys must be unique."""
    keys = [expr(key) for key in order_by]
    partitioned = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    partitioned = checkpoint_rows(
        with_sql_columns(
            partitioned,
            _range="spark_partition_id()",
            _position="monotonically_increasing_id()",
        )
    )
    offsets = aggregate_by(
        partitioned, ["_range"], _size="count(*)", _last="max(_position)"
    ).selectExpr("_range", "sum(_size) OVER (ORDER BY _range) - _last AS _shift")
    return partitioned.join(offsets, "_range").selectExpr(
        *df.columns, f"_position + _shift + {start - 1} AS {output_col}"
    )


def take_first_lines(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``file_name`` and ``line_no``, with a 1-based rank in ``place``.

    Per-bucket row counts identify the buckets needed to reach the limit; only those are sorted.
    """
    bucketed = with_sql_columns(df, _piece=bucket_expr("line_no"))
    keys = ["file_name", "_piece"]
    first_buckets = (
        aggregate_by(bucketed, keys, _size="count(*)").orderBy(*keys).limit(limit)
    )
    offsets = with_sql_columns(
        first_buckets, _offset=f"sum(_size) {window_clause([], keys)} - _size"
    ).filter(f"_offset < {limit}")
    rank_expr = f"_offset + row_number() {window_clause(keys, ['line_no'])}"
    return (
        bucketed.join(offsets, keys)
        .selectExpr(f"{rank_expr} AS place", *df.columns)
        .filter(f"place <= {limit}")
    )
