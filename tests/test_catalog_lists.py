"""Test that per-user tables are never broadcast, regardless of their compressed size."""

import re

from tastemill.operators.catalog_search import top_k_by_global_score
from tastemill.operators.metrics import compute_recommendation_metrics
from tastemill.workspace import staged
from tests.support import make_df, to_tuples


def get_user_join_strategies(df):
    return set(
        re.findall(
            r"(\w+Join) \[user_id", df._jdf.queryExecution().sparkPlan().toString()
        )
    )


def test_staged_recommendations_are_not_broadcast(spark):
    recs = staged(
        spark.range(100).selectExpr("id AS user_id", "1 AS place", "7L AS movie_id")
    )
    metrics = compute_recommendation_metrics(
        recs, make_df(spark, [(1, 7), (2, 8)], "user_id bigint, movie_id bigint"), [1]
    )
    assert get_user_join_strategies(metrics) == {"SortMergeJoin"}
    assert to_tuples(metrics) == [(1, 2, 1, 0.5, 0.5, 1)]


def test_known_items_are_not_broadcast(spark):
    users = make_df(spark, [(1, 1)], "user_id bigint, n_known bigint")
    items = make_df(spark, [(7, 2.0), (8, 1.0)], "item_id bigint, score double")
    recs = top_k_by_global_score(
        users,
        items,
        staged(make_df(spark, [(1, 7)], "user_id bigint, item_id bigint")),
        1,
    )
    assert get_user_join_strategies(recs) == {"SortMergeJoin"}
    assert to_tuples(recs) == [(1, 1, 8, 1.0)]
