"""Convert raw documents to token ids: filter toxic content, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Null and empty texts pass through every stage and produce no tokens.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, sha2

from tastemill.llm.blocks import sanitize_utf8
from tastemill.llm.byte_pairs import encode
from tastemill.llm.corpus import read_corpus
from tastemill.llm.decontamination import remove_contamination
from tastemill.llm.near_duplicates import drop_near_duplicates
from tastemill.llm.personal_data import redact_personal_data
from tastemill.llm.queries import load_default_ranks
from tastemill.llm.toxicity import fit_toxicity_model
from tastemill.session import build_session
from tastemill.workspace import staged, staging_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_toxicity_model(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return model.reject(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every word 10-gram that occurs in the benchmark, and drop documents left empty as a result."""
    return _refresh_char_counts(
        remove_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put tags in place of personal data, plain or disguised."""
    return _refresh_char_counts(redact_personal_data(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document. ``text`` holds the decoded ids, and ``round_trip`` flags whether it matches the input."""
    checksum_df = docs.withColumn(
        "round_trip", sha2(coalesce(sanitize_utf8(), lit("")), 256)
    )
    encoded_df = encode(
        checksum_df,
        load_default_ranks(),
        checksum_df.drop("text").columns,
        decoded=True,
    )
    updates = {
        "text": col("decoded").cast("string"),
        "round_trip": sha2("decoded", 256) == col("round_trip"),
    }
    return encoded_df.withColumns(updates).drop("decoded", "token_offsets")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared staging directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    return (
        docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    """Run the pipeline and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a folder that doesn't exist yet")
    args = parser.parse_args()
    spark = build_session()
    with staging_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
