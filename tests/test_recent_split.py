"""Tests that the window-based and join-based splits select the same most recent ratings."""

from datetime import date

from tastemill.operators import splits
from tests.support import assert_same_rows, make_df


def test_small_catalog_split_uses_single_shuffle(spark, monkeypatch):
    ratings = [
        (
            movie_id or None,
            user_id,
            date(2005, 1, 9 - movie_id % 3),
            "test" if movie_id == 3 else "train",
        )
        for user_id, n_ratings in ((1, 10), (2, 11), (3, 14), (None, 14))
        for movie_id in range(n_ratings)
    ]
    split = splits.Split(
        make_df(
            spark,
            ratings,
            "movie_id bigint, user_id bigint, rated_on date, split string",
        ),
        {},
    )
    window_result_df = splits.validate_on_recent(split)
    assert (
        window_result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert_same_rows(
        window_result_df.filter("split = 'validation'").select("user_id", "movie_id"),
        [(2, 9), (3, 12)],
    )
    monkeypatch.setattr(splits, "MAX_WINDOW_ROWS", 3)
    assert_same_rows(splits.validate_on_recent(split), window_result_df)
