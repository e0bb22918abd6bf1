"""Test jobs against hand-computed results on small synthetic tables."""

import math
from datetime import date, datetime, timedelta

import pytest

from tastemill.operators.experiments import compare_arms, compute_listener_outcomes
from tastemill.operators.splits import Split
from tastemill.plans import archives, genres, integrity
from tastemill.sources.tables import SCHEMAS
from tests.support import assert_same_rows, make_df, write_tables

DAY = date(2005, 6, 1)


@pytest.fixture(scope="module")
def ranked_dir(tmp_path_factory):
    """Write a dataset in which user 9 ranks movies 1 to 4 in order. Test ratings by descending prediction are:

    user 1: 5, 2, 4; user 2: 3, 4; user 3: 1. Users 1 and 2 also have one training rating each.
    """
    train = [(1, 9, 5), (2, 9, 4), (3, 9, 2), (4, 9, 1), (5, 1, 3), (5, 2, 3)]
    test = [(1, 1, 5), (2, 1, 2), (3, 1, 4), (2, 2, 3), (4, 2, 4), (2, 3, 1)]
    return write_tables(
        tmp_path_factory.mktemp("ranked"),
        movie_ratings=[(*row, DAY) for row in train + test],
        holdout_pairs=[row[:2] for row in test],
        title_lines=[(movie, f"{movie},2000,Film".encode()) for movie in range(1, 11)],
    )


def test_detects_rating_spikes_and_downweights_new_accounts(spark, tmp_path):
    burst = [
        (movie, user, 1 if user < 8 else 3, DAY)
        for movie in (1, 2)
        for user in range(10)
    ]
    history = [
        (movie, 100 + i, 4, DAY - timedelta(days))
        for movie, days in ((1, 31), (2, 30))
        for i in range(60)
    ]
    # User 0 is one day past the age threshold for suspicious accounts; user 1 is exactly at the threshold.
    first_ratings = [(3, 0, 5, DAY - timedelta(8)), (3, 1, 5, DAY - timedelta(7))]
    data_dir = write_tables(tmp_path, movie_ratings=2 * burst + history + first_ratings)
    first_day_spikes = [
        (1, DAY - timedelta(31), 60, 0, 0, 4.0),
        (2, DAY - timedelta(30), 60, 0, 0, 4.0),
    ]
    assert_same_rows(
        integrity.rating_spikes(spark, data_dir),
        [*first_day_spikes, (1, DAY, 10, 0, 8, 1.4)],
    )
    expected = [
        (1, 70, 7, 254 / 70, (0.7 + 1 + 6 + 240) / 63.7),
        (2, 70, 0, 254 / 70, 254 / 70),
        (3, 2, 0, 5.0, 5.0),
    ]
    assert_same_rows(integrity.trust_weighted_scores(spark, data_dir), expected)


def test_content_recommendations_rank_by_cosine_similarity(spark, tmp_path):
    flags = {1: "100", 2: "010", 3: "110", 4: "001", 5: "100", 6: "100"}
    data_dir = write_tables(
        tmp_path,
        movie_ratings=[(1, 1, 4, DAY), (2, 1, 3, DAY), (99, 2, 5, DAY)],
        title_lines=[(movie, f"{movie},2000,F{movie}".encode()) for movie in flags],
        genre_lines=[
            (m, f"0|f{m} (2000)||||{'|'.join(bits.ljust(19, '0'))}".encode())
            for m, bits in flags.items()
        ],
    )
    # User 1's genre profile is proportional to (4, 3, 0), which has an L2 norm of 5.
    scores = [(3, 7 / 5 / math.sqrt(2)), (5, 4 / 5), (6, 4 / 5), (4, 0.0)]
    expected = [
        (1, rank, movie, f"F{movie}", cosine)
        for rank, (movie, cosine) in enumerate(scores, 1)
    ]
    assert_same_rows(genres.content_recommendations(spark, data_dir), expected)


def test_sweep_reports_ignore_duplicate_unknown_keys(spark, tmp_path):
    trial = '{"x": 1, "x": 2, "rank": 20, "regParam": 0.1, "rmse": 0.9}'
    text = f'{{"best_als_cfg": {trial}, "als_sweep": [7, {trial}], "probe": {{"y": 1, "y": 2, "blend": {trial}}}}}'
    data_dir = write_tables(tmp_path, sweep_reports=[(1, "time", text)])
    assert_same_rows(
        archives.sweep_report_transfer(spark, data_dir),
        [(1, "time", 20, 0.1, 0.9, None, 0.9, None)],
    )
    assert_same_rows(
        archives.sweep_report_leaderboard(spark, data_dir),
        [("time", 20, 0.1, 1, 1, 0.9, 1)],
    )


def test_attributes_interactions_at_or_after_impression_in_same_session(spark):
    log = [(1, 10, artist, "served", 0) for artist in (1, 2, 3, 4)]
    log += [
        (1, 10, 1, "play", 0),
        (1, 10, 1, "skip", 1),
        (1, 10, 2, "play", 2),
        (1, 10, 3, "like", -1),
    ]
    log += [
        (1, 11, 4, "play", 7 * 24),
        (2, 20, 1, "served", 0),
        (2, 20, None, "play", 1),
        (3, 30, 1, "play", 0),
    ]
    events = [
        (i, *row[:4], datetime(2007, 1, 8) + timedelta(hours=row[4]))
        for i, row in enumerate(log)
    ]
    outcomes = compute_listener_outcomes(
        make_df(spark, events[::-1] + events[:6], SCHEMAS["experiment_events"])
    )
    assert_same_rows(
        outcomes, [(1, 2 / 4, 1 / 2, 3 / 2, 1.0), (2, 0.0, None, 0.0, 0.0)]
    )


def test_compares_arms_at_listener_level(spark):
    arms = enumerate(["control"] * 3 + ["treatment"] * 2 + ["staff", None])
    outcomes = [
        (0, 3, 0.25),
        (1, 0, None),
        (2, 0, None),
        (3, 10, 0.5),
        (4, 2, 0),
        (5, 99, 1),
        (6, 99, 1),
        (7, 99, 1),
    ]
    report = compare_arms(
        make_df(spark, arms, SCHEMAS["experiment_listeners"]),
        make_df(
            spark, outcomes, "listener_id bigint, engagement double, skip_rate double"
        ),
    )
    std_error = math.sqrt(3 / 3 + 32 / 2)
    engagement = (
        "engagement",
        3,
        2,
        1.0,
        6.0,
        5.0,
        std_error,
        5 - 1.96 * std_error,
        5 + 1.96 * std_error,
        False,
    )
    assert_same_rows(
        report,
        [engagement, ("skip_rate", 1, 2, 0.25, 0.25, 0.0, None, None, None, None)],
        1e-3,
    )
