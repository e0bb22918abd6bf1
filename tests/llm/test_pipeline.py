"""End-to-end pipeline tests. All documents, including toxic content and addresses, are synthetic."""

import corpus_pipeline
from tests.llm.samples import make_df, generate_words

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = "what is the sum of the first ten odd numbers and why"


def write_data_folder(spark, data_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    labelled_texts = [
        " ".join(generate_words(doc_id, 40) + ["turnip"] * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    original = " ".join(generate_words(900, 200))
    injected_texts = [
        original,
        f"{original} more",
        "you turnip",
        f"Ask: {QUESTION}? ko",
        "ba bo [at] example.org",
        None,
        "",
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(200)]
    data_dir = write_data_folder(
        spark, tmp_path, labelled_texts + injected_texts, labels, [(1, QUESTION)]
    )
    rows = corpus_pipeline.run(spark, data_dir).collect()
    expected = {
        doc_id: text for doc_id, text in enumerate(labelled_texts) if doc_id % 4
    }
    expected |= {
        200: original,
        203: "Ask: […]? ko",
        204: "ba [EMAIL]",
        205: "",
        206: "",
    }
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(
        row.round_trip
        and row.n_chars == len(row.text)
        and row.n_tokens == len(row.token_ids)
        for row in rows
    )


def test_stages_handle_empty_tables_and_preserve_schema(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", "1 AS score", "2 AS spans", "3 AS n_hit"
    )
    result_dfs = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [df.dtypes for df in result_dfs[:-1]] == [docs_df.dtypes] * 4
    assert not any(df.collect() for df in result_dfs)
