"""Descriptive statistics: matrix sizes, exact medians, histograms and distinct-count sketches."""

from typing import Any

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.frames import (
    create_small_df,
    union_by_name,
    aggregate_by,
    collect_aggregates,
)
from tastemill.functions.arrays import to_numpy
from tastemill.functions.scores import TIE_MARGIN, double_literal, sparsity
from tastemill.operators.ordering import bucket_expr, add_running_total
from tastemill.workspace import stage_with_metrics

# 2^14 registers give a relative standard error of 0.8%.
SKETCH_BITS = 14


def compute_matrix_stats(pairs: DataFrame, row: str, column: str) -> dict[str, Any]:
    """Return the dimensions, entry count and sparsity of the matrix of distinct ``<row>_id, <column>_id`` pairs."""
    n_rows = f"count(DISTINCT {row}_id)"
    n_columns = f"count(DISTINCT {column}_id)"
    dimensions = {f"n_{row}s": n_rows, f"n_{column}s": n_columns}
    return collect_aggregates(
        pairs,
        **dimensions,
        n_pairs="count(*)",
        sparsity=sparsity("count(*)", n_rows, n_columns),
    )


def value_counts(rows: DataFrame, value: str) -> tuple[DataFrame, dict[str, Any]]:
    """Return the frequency ``n`` of each ``value``, and the overall ``n_values``, ``lowest`` and ``highest``."""
    counts = aggregate_by(rows, [f"{value} AS value"], n="count(*)")
    return stage_with_metrics(
        counts,
        n_values="coalesce(sum(n), 0)",
        lowest="min(value)",
        highest="max(value)",
    )


def spread(rows: DataFrame, value: str) -> DataFrame:
    """Summarize an integer expression in one row: ``n_values``, ``lowest``, exact ``median`` and ``highest``."""
    counts, stats = value_counts(rows, value)
    cumulative_counts = add_running_total(
        counts, [], ["value"], bucket_expr("value"), "n", "n_so_far"
    )
    median_positions = ((stats["n_values"] + 1) // 2, stats["n_values"] // 2 + 1)
    lower, upper = (
        f"DOUBLE(min(value) FILTER (WHERE n_so_far >= {position}))"
        for position in median_positions
    )
    return aggregate_by(
        cumulative_counts,
        n_values="coalesce(sum(n), 0)",
        lowest="min(value)",
        median=f"({lower} + {upper}) / 2",
        highest="max(value)",
    )


def histogram(rows: DataFrame, value: str, n_bins: int) -> DataFrame:
    """Count values in equal-width bins from min to max, keeping empty bins. Inner edges belong to the upper bin."""
    counts, stats = value_counts(rows, f"DOUBLE({value})")
    if not stats["n_values"]:
        return create_small_df(
            rows.sparkSession,
            [],
            "bin_no int, lower_edge double, upper_edge double, n_values bigint",
        )
    min_value = double_literal(stats["lowest"])
    value_range = stats["highest"] - stats["lowest"]
    n_bins = n_bins if value_range else 1
    position = f"(value - {min_value}) * {n_bins} / {double_literal(value_range or 1)} + {double_literal(TIE_MARGIN)}"
    binned = counts.selectExpr(f"least(floor({position}), {n_bins - 1}) AS id", "n")
    bins = aggregate_by(
        union_by_name([binned, rows.sparkSession.range(n_bins, numPartitions=1)]),
        ["id"],
        n="sum(n)",
    )
    return bins.selectExpr(
        "INT(id + 1) AS bin_no",
        f"{min_value} + {double_literal(value_range)} * id / {n_bins} AS lower_edge",
        f"{min_value} + {double_literal(value_range)} * (id + 1) / {n_bins} AS upper_edge",
        "coalesce(n, 0) AS n_values",
    )


def approx_distinct(
    rows: DataFrame, group_column: str, total_label: str, /, **id_columns: str
) -> DataFrame:
    """Return exact ``n_rows`` and approximate distinct counts of ``id_columns`` per group, plus a ``total_label`` row."""
    sketches = {
        name: f"hll_sketch_agg({column}, {SKETCH_BITS})"
        for name, column in id_columns.items()
    }
    groups = aggregate_by(rows, [group_column], n_rows="count(*)", **sketches)
    unions = {name: f"hll_union_agg({name})" for name in id_columns}
    totals = aggregate_by(
        groups,
        **{group_column: repr(total_label)},
        n_rows="coalesce(sum(n_rows), 0)",
        **unions,
    )
    # After a union, a sketch is estimated from its registers alone, making the result independent of row order.
    estimates = (
        f"coalesce(hll_sketch_estimate(hll_union({name}, {name})), 0) AS {name}"
        for name in id_columns
    )
    return union_by_name([groups, totals]).selectExpr(
        group_column, "n_rows", *estimates
    )


def inner_products(rows: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X``, where each ``vector`` is a row of X. Tasks pre-aggregate before the shuffle."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_numpy(batch["vector"]).astype(np.float64) for batch in batches)
        total = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
        )
        row, column = np.triu_indices(width)
        yield pa.record_batch(
            {"row": row, "column": column, "value": total[row, column]}
        )

    partial_sums = rows.select("vector").mapInArrow(
        compute_partial_gram, "row bigint, column bigint, value double"
    )
    row, column, value = map(
        to_numpy,
        aggregate_by(partial_sums, ["row", "column"], value="sum(value)")
        .toArrow()
        .columns,
    )
    gram = np.zeros((width, width))
    gram[row, column] = gram[column, row] = value
    return gram
