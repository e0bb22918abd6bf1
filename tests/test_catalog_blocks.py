"""The blocks of a catalog search are sized by what their users know, too."""

from unittest.mock import Mock

from tastemill.operators import catalog_search
from tests.support import assert_same_rows


def test_uses_smaller_blocks_for_users_with_many_known_items(spark, monkeypatch):
    search_spy = Mock(wraps=catalog_search._search)
    monkeypatch.setattr(catalog_search, "_search", search_spy)
    users = spark.range(1100).selectExpr("id AS user_id", "array(1F) AS vector")
    items = spark.range(2000).selectExpr("id AS item_id", "array(FLOAT(-id)) AS vector")
    known_items = spark.range(2 * 1100 * 1900).selectExpr(
        "id % 1100 AS user_id", "id DIV 2200 AS item_id"
    )
    catalog_search.top_k_items(users, items, known_items, 1)
    assert known_items.count() / search_spy.call_args.args[4] <= 2_000_000

    monkeypatch.setattr(catalog_search, "KNOWN_PER_BLOCK", 5000)
    recommendations = catalog_search.top_k_items(
        users.filter("user_id < 4"), items, known_items.filter("user_id < 4"), 1
    )
    assert search_spy.call_args.args[4] == 4
    assert_same_rows(recommendations, [(user, 1, 1900, -1900.0) for user in range(4)])
