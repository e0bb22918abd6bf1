"""Tests for behaviour shared by all document operators."""

import pyarrow as pa
import pytest

from tastemill.llm import quality, url_rules
from tastemill.llm.blocks import split_into_blocks, rebatch_by_group
from tastemill.llm.byte_pairs import encode
from tastemill.llm.context_tree import fit_context_tree
from tastemill.llm.decontamination import find_contamination
from tastemill.llm.personal_data import find_personal_data
from tastemill.llm.token_counts import WordPieces, count_tokens
from tastemill.llm.toxicity import fit_toxicity_model
from tastemill.llm.word_baseline import baseline_scores
from tests.llm.samples import documents, make_df

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
CONFLICTING_COLUMNS = [
    "score",
    "spans",
    "n_words",
    "n_tokens",
    "passed",
    "key",
    "words",
    "found",
    "item_ids",
    "kept",
    "a.b",
]

OPERATORS = {
    "context tree": lambda df, keep: fit_context_tree(df).score(df, keep),
    "baseline": lambda df, keep: baseline_scores(df, df, keep),
    "personal data": find_personal_data,
    "toxicity": lambda df, keep: fit_toxicity_model(
        df, df.selectExpr("*", "0 AS toxic")
    ).score(df, keep),
    "byte pairs": lambda df, keep: encode(df, SINGLE_BYTE_VOCAB, keep),
    "contamination": lambda df, keep: find_contamination(
        df, df.selectExpr("*", "doc_id AS item_id"), keep=keep
    ),
    "quality": lambda df, keep: quality.evaluate_quality(df, keep=keep),
    "token counts": lambda df, keep: count_tokens(df, WordPieces({b"a"}, set()), keep),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_invalid_utf8_column_conflicts_and_empty_input(
    spark, name
):
    # The last text is deliberately invalid UTF-8.
    rows = [
        (1, b"a b"),
        (1, b"a b"),
        (1, b"c"),
        (None, b"d"),
        (2, None),
        (3, b"\xff\xc3 x"),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, raw binary").selectExpr(
        "doc_id",
        "string(raw) AS text",
        "string(NULL) AS lang",
        *(f"'mine' AS `{column}`" for column in CONFLICTING_COLUMNS),
    )
    empty_df = OPERATORS[name](docs_df.limit(0), ["doc_id"])
    assert empty_df.collect() == []
    result_df = OPERATORS[name](docs_df, ["doc_id", *CONFLICTING_COLUMNS])
    passthrough_columns = [
        column for column in CONFLICTING_COLUMNS if column not in empty_df.columns
    ]
    assert result_df.columns == ["doc_id", *passthrough_columns, *empty_df.columns[1:]]
    result_rows = result_df.collect()
    assert sorted(row.doc_id or 0 for row in result_rows) == [0, 1, 1, 1, 2, 3]
    assert {row[column] for row in result_rows for column in passthrough_columns} == {
        "mine"
    }


def test_rule_based_operators_use_no_python_udfs_or_cross_joins(spark, monkeypatch):
    captured_dfs = []
    for name in ("staged", "staged_for_lookup"):
        monkeypatch.setattr(quality, name, lambda df: captured_dfs.append(df) or df)
    captured_dfs.append(
        quality.evaluate_quality(documents(spark, ["a"]).selectExpr("*", "'x' AS lang"))
    )
    rules_df = make_df(
        spark, [("a", "/", "block")], "host string, path string, verdict string"
    )
    captured_dfs.append(
        url_rules.apply_url_rules(
            make_df(spark, [(1, "x://a/")], "page_id bigint, url string"), rules_df
        )
    )
    plans = "".join(
        df._jdf.queryExecution().analyzed().toString() for df in captured_dfs
    )
    assert not any(
        keyword in plans for keyword in ("Python", "Pandas", "Arrow", "Cross")
    )


def test_block_size_is_bounded_and_groups_are_not_split():
    batch = pa.record_batch(
        {"text": ["aa", None, "bb", "c" * 9, "d"], "key": [1, 1, 2, 2, 3]}
    )
    assert [len(block) for block in split_into_blocks([batch], 4)] == [3, 1, 1]
    grouped_batches = rebatch_by_group([batch[:1], batch[1:3], batch[3:]], "key")
    groups = [
        rows["key"][start:end].to_pylist()
        for rows, bounds in grouped_batches
        for start, end in zip(bounds, bounds[1:])
    ]
    assert groups == [[1, 1], [2, 2], [3]]
