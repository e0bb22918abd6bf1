"""Judge URLs by a list of allow and block rules, with built-in functions only.

A rule fits its host and all subdomains if the URL's path starts with the rule's. That is no equality, so each URL
is expanded into the few expressions of a host suffix and a path prefix that a rule could equal. These meet the rules
in an equi-join on the first four bytes of their SHA-256, and the full digests then confirm a match.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
)

from tastemill.frames import with_sql_columns, aggregate_by
from tastemill.llm.blocks import packed, expand_passthrough
from tastemill.workspace import stage_with_metrics

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4
MAX_BROADCAST_RULES = 500_000
N_SALTS = 32

# The limits of DNS and of common browsers. They bound the shapes of the rules, which become part of the plan.
MAX_HOST_LABELS = 127
MAX_PATH_LENGTH = 2048


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """The ``host`` and ``path`` of each ``url``, the ``rule`` that decides, and its ``verdict`` or else ``default``.

    The host follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z lowered, and the path goes on up to
    a ``?`` or ``#``. A URL that is null or has no ``://`` has an empty host and path, and no rule fits it.

    ``rules`` has ``host``, ``path`` (null: any) and ``verdict``; a malformed one is an error. The longest rule wins,
    then that with the longer host, then a block. Pages that agree in ``keep``, host and path give one row, other
    columns are ignored, and a result column replaces a kept one of the same name.
    """
    rules, n_rules = _prepare_rules(rules)
    parts = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    located = pages.select(
        packed(keep), _ascii_lower(next(parts)).alias("host"), next(parts).alias("path")
    )
    expressions = _with_hash_prefix(
        _build_lookup_expressions(located, rules), "expression", "digest"
    )
    if n_rules <= MAX_BROADCAST_RULES:
        candidates = expressions.join(broadcast(rules), "prefix", "left")
    else:
        # All pages of a site, or of a top-level domain, share an expression.
        salted = with_sql_columns(
            expressions, salt=f"pmod(hash(host, path), {N_SALTS})"
        )
        candidates = salted.join(
            with_sql_columns(rules, salt=f"explode(sequence(0, {N_SALTS - 1}))"),
            ["prefix", "salt"],
            "left",
        )
    precedence = "struct(length(rule), -path_length, verdict, rule)"
    best = aggregate_by(
        candidates,
        ["passed", "host", "path"],
        best=f"max(IF(digest = rule_digest, {precedence}, NULL))",
    )
    judged = best.withColumns(
        {"rule": col("best.rule"), "verdict": coalesce("best.verdict", lit(default))}
    )
    return expand_passthrough(judged, "host", "path", "rule", "verdict")


def _prepare_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """The distinct rules with their shapes and hashes, and their number."""
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    shaped = with_sql_columns(
        rules.distinct(),
        rule="host || path",
        n_labels="size(split(host, '[.]'))",
        path_length="length(path)",
    )
    sound = (
        f"host RLIKE '^[^/?#]+$' AND path RLIKE '^(/[^?#]*)?$' AND verdict IN {VERDICTS} "
        f"AND n_labels <= {MAX_HOST_LABELS} AND path_length <= {MAX_PATH_LENGTH}"
    )
    malformed = f"min(IF({sound}, NULL, to_json(struct(host, path, verdict))))"
    table, found = stage_with_metrics(
        _with_hash_prefix(shaped, "rule", "rule_digest"),
        n_rules="count(*)",
        malformed=malformed,
    )
    if found["malformed"]:
        raise ValueError(f"Malformed URL rule: {found['malformed']}")
    return table.drop("host", "path"), found["n_rules"]


def _build_lookup_expressions(located: DataFrame, rules: DataFrame) -> DataFrame:
    """Cut each URL to every shape that a rule has: so many labels of the host, so many characters of the path."""
    shapes = rules.select("n_labels", "path_length").distinct().collect() or [(1, 0)]
    listed = ", ".join(
        f"array({n_labels}, {path_length})" for n_labels, path_length in shapes
    )
    fitting = f"filter(array({listed}), shape -> shape[0] <= n_labels AND shape[1] <= path_length)"
    measured = with_sql_columns(
        located,
        n_labels="length(host) - length(replace(host, '.')) + 1",
        path_length="length(path)",
    )
    expanded = with_sql_columns(measured, shape=f"explode_outer({fitting})").drop(
        "n_labels", "path_length"
    )
    return with_sql_columns(
        expanded,
        expression="substring_index(host, '.', -shape[0]) || left(path, shape[1])",
    )


def _with_hash_prefix(rows: DataFrame, source: str, digest: str) -> DataFrame:
    digested = with_sql_columns(rows, **{digest: f"unhex(sha2({source}, 256))"})
    return with_sql_columns(digested, prefix=f"substring({digest}, 1, {PREFIX_BYTES})")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
