import random
import statistics
from itertools import accumulate

import pytest

from tastemill.operators.ordering import (
    take_first_lines,
    add_row_numbers,
    bucket_expr,
    add_previous_value,
    add_running_total,
)
from tastemill.operators.statistics import histogram, spread
from tests.support import assert_same_rows, make_df, to_tuples

LINE_NUMBERS = [1, 2, 65_535, 65_536, 65_537, 200_000, 900_000, 900_001]
VALUES = [None, 4, None, None, None, None, 7, None]
LINES = [
    (name, line_no, value)
    for name in "ba"
    for line_no, value in zip(LINE_NUMBERS, VALUES)
]


@pytest.fixture
def lines(spark):
    return make_df(spark, LINES[::-1], "file_name string, line_no bigint, value bigint")


def test_previous_value_propagates_across_buckets_but_not_groups(lines):
    expected = [
        (*line, previous)
        for line, previous in zip(LINES, [None, None, 4, 4, 4, 4, 4, 7] * 2)
    ]
    assert_same_rows(
        add_previous_value(lines, ["file_name"], "line_no", "value", "before"), expected
    )


def test_running_total_accumulates_across_buckets(lines):
    totals_df = add_running_total(
        lines, ["file_name"], ["line_no"], bucket_expr("line_no"), "line_no", "total"
    )
    assert_same_rows(
        totals_df,
        [(*line, total) for line, total in zip(LINES, [*accumulate(LINE_NUMBERS)] * 2)],
    )


@pytest.mark.parametrize("limit", [1, 4, 10, 99])
def test_take_first_lines_respects_limit(lines, limit):
    expected = [
        (row_number, *line) for row_number, line in enumerate(sorted(LINES)[:limit], 1)
    ]
    assert_same_rows(take_first_lines(lines, limit), expected)


def test_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = random.Random(1).sample(range(-(10**15), 10**15), 500)
    numbered_df = add_row_numbers(
        make_df(session, zip(ids), "id bigint"), ["-id"], "place", start=1
    )
    assert_same_rows(numbered_df, zip(sorted(ids, reverse=True), range(1, 501)))


@pytest.mark.parametrize(
    "values",
    [[5], [1, 2**40], [3, 3, 3, 70_000, 2**40, 2**41], [9, 1, 1, 200_000, 70_000]],
)
def test_spread_returns_exact_median(spark, values):
    expected = (len(values), min(values), statistics.median(values), max(values))
    assert to_tuples(spread(make_df(spark, zip(values), "x bigint"), "x")) == [expected]


def test_histogram_assigns_inner_edges_to_upper_bin_and_keeps_empty_bins(spark):
    bins_df = histogram(make_df(spark, zip([0, 1, 1, 4]), "x bigint"), "x", 4)
    assert_same_rows(
        bins_df,
        [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 2), (3, 2.0, 3.0, 0), (4, 3.0, 4.0, 1)],
    )


def test_histogram_of_equal_values_has_one_bin(spark):
    assert to_tuples(histogram(make_df(spark, zip([7, 7]), "x bigint"), "x", 4)) == [
        (1, 7.0, 7.0, 2)
    ]
