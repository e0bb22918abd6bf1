import random

import pytest

from tastemill.llm import url_rules
from tastemill.llm.url_rules import apply_url_rules
from tests.llm.samples import collect_sorted_by_id, make_df

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_url_parsing_and_rule_precedence(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.NET", "/en/", "allow"),
        ("both.test", None, "allow"),
        ("both.test", None, "block"),
        ("both.test", None, "block"),
    ]
    expected = {
        "https://A.Example.net/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "x://Ä.org/a://b.net/\n": ("Ä.org", "/a://b.net/\n", None, "allow"),
        "://both.test": ("both.test", "", "both.test", "block"),
        "http://"
        + "a." * 50_000
        + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df(spark, 2 * list(enumerate(expected)), PAGES).selectExpr(
        "*", "1 AS host", "2 AS prefix", "3 AS rule"
    )
    result_df = apply_url_rules(
        pages_df, make_df(spark, rules, RULES), keep=["page_id", "rule"]
    )
    assert [row[1:] for row in collect_sorted_by_id(result_df, "page_id")] == list(
        expected.values()
    )


@pytest.mark.parametrize("most_broadcast", [0, 1_000])
def test_resolves_prefix_collisions_with_and_without_broadcast(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(url_rules, "PREFIX_BYTES", 1)
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_RULES", most_broadcast)
    rng = random.Random(1)

    def generate_host_path(max_parts):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_parts)))

    rules = [
        (*generate_host_path(3), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    host_paths = [generate_host_path(5) for _ in range(300)]
    pages_df = make_df(
        spark, enumerate(f"http://{host}{path}" for host, path in host_paths), PAGES
    )
    rows = collect_sorted_by_id(
        apply_url_rules(pages_df, make_df(spark, rules, RULES), default="block"),
        "page_id",
    )
    for row, (host, path) in zip(rows, host_paths, strict=True):
        matching_rules = [
            (h, p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        precedence_keys = [
            (len(h + p), len(h), verdict, h + p) for h, p, verdict in matching_rules
        ]
        assert (row.verdict, row.rule) == max(
            precedence_keys, default=(0, 0, "block", None)
        )[2:]


def test_handles_empty_tables(spark):
    assert (
        apply_url_rules(
            make_df(spark, [(1, "a://b/")], PAGES), make_df(spark, [], RULES)
        )
        .first()
        .verdict
        == "allow"
    )
    assert (
        apply_url_rules(
            make_df(spark, [], PAGES), make_df(spark, [("b", "/", "block")], RULES)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("a", "x", "block"), ("a", "/", "maybe")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="Malformed"):
        apply_url_rules(make_df(spark, [], PAGES), make_df(spark, [rule], RULES))
