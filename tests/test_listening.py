"""Tests for play-count jobs with no SQL equivalent and for approximate aggregations."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tastemill.operators.statistics import approx_distinct
from tastemill.operators.subsets import compute_k_core
from tastemill.plans import profiles
from tastemill.sources.tables import SCHEMAS
from tests.support import assert_same_rows, run_sql_definition, make_df, to_tuples


def reference_k_core(pairs, min_degree):
    while True:
        listener_degrees, artist_degrees = Counter(pair[0] for pair in pairs), Counter(
            pair[1] for pair in pairs
        )
        remaining_pairs = [
            pair
            for pair in pairs
            if min(listener_degrees[pair[0]], artist_degrees[pair[1]]) >= min_degree
        ]
        if remaining_pairs == pairs:
            return [
                (*pair, listener_degrees[pair[0]], artist_degrees[pair[1]])
                for pair in pairs
            ]
        pairs = remaining_pairs


def test_k_core_prunes_entire_dangling_chain(spark):
    core_edges = [(listener, artist, 1) for listener in (0, 1) for artist in (0, 1)]
    chain_edges = [
        (listener, artist, 1)
        for listener in range(2, 7)
        for artist in (listener - 1, listener)
    ]
    core_df = compute_k_core(
        make_df(spark, core_edges + chain_edges, SCHEMAS["artist_plays"]), 2
    )
    assert_same_rows(core_df, [(*edge, 2, 2) for edge in core_edges])


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_audience_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings_pdf = pd.read_parquet(f"{data_dir}/movie_ratings.parquet")
    epoch = pd.Timestamp("1999-01-01")
    bin_width = pd.Timedelta(days=30)
    period_starts = epoch + (pd.to_datetime(ratings_pdf.rated_on) - epoch).dt.floor(
        bin_width
    )
    periods = period_starts.dt.strftime("%Y-%m-%d").fillna("undated")
    groups = dict(list(ratings_pdf.groupby(periods))) | {"all": ratings_pdf}
    actual = to_tuples(profiles.approx_audience(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(groups)
    for period, n_ratings, *estimates in actual:
        assert n_ratings == len(groups[period])
        assert estimates == pytest.approx(
            list(groups[period][["user_id", "movie_id"]].nunique()), rel=0.05, abs=2
        )


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    ids_df = spark.range(90_000, numPartitions=1).selectExpr(
        "STRING(length(STRING(id))) AS digits", "id"
    )
    duplicated_df = (
        ids_df.union(ids_df).repartition(7).sortWithinPartitions("id", ascending=False)
    )
    baseline_df, actual_df = (
        approx_distinct(df, "digits", "all", n_ids="id").drop("n_rows")
        for df in (ids_df, duplicated_df)
    )
    assert_same_rows(baseline_df, actual_df)
    assert dict(to_tuples(baseline_df))["all"] == pytest.approx(90_000, rel=0.03)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    plays_pdf = run_sql_definition("summed_plays", data_dir).to_pandas()
    measures = {
        "weight": np.sort(plays_pdf.weight),
        "artists_per_listener": np.sort(plays_pdf.groupby("listener_id").size()),
    }
    actual = to_tuples(profiles.approx_play_quantiles(spark, data_dir))
    assert len(actual) == 10
    for measure, pct, n_values, estimate in actual:
        assert n_values == len(measures[measure])
        ranks = 1 + np.flatnonzero(measures[measure] == estimate)
        assert np.abs(ranks - n_values * pct / 100).min() <= 0.001 * n_values + 1
