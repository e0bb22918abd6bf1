"""Queries that run the operators on a data directory and return results small enough to compare and store.

When an operator's output is as large as its input, the query returns SHA-256 digests of that output instead.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, xxhash64

from tastemill.frames import run_concurrently, create_small_df
from tastemill.llm.byte_pairs import Ranks, encode, read_ranks
from tastemill.llm.chat import format_conversations, parse_window, unescape
from tastemill.llm.context_tree import fit_context_tree
from tastemill.llm.corpus import fold, read_corpus, get_tokenizer_path
from tastemill.llm.decontamination import find_contamination
from tastemill.llm.near_duplicates import Resemblance, find_near_duplicate_groups
from tastemill.llm.personal_data import PII_KINDS, find_personal_data
from tastemill.llm.quality import evaluate_quality
from tastemill.llm.token_counts import count_tokens, read_word_pieces
from tastemill.llm.toxicity import fit_toxicity_model
from tastemill.llm.url_rules import apply_url_rules
from tastemill.llm.word_baseline import baseline_scores

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
LANGUAGE_MODEL_TEST_FOLD = 1
TOXICITY_TEST_FOLD = 0
NEAR_DUPLICATE_SETTINGS = Resemblance(shingle_words=3, threshold=0.85)
URL_RULES = (
    {"host": "net", "path": "/", "verdict": "block"},
    {"host": "example.net", "path": "/en/", "verdict": "allow"},
    {"host": "example.com", "path": "/de/", "verdict": "block"},
    {"host": "org", "path": "/fr/", "verdict": "allow"},
)

CHAT_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
ROWS_PER_BATCH = 1_000


def load_default_ranks(tokenizer_dir: str | None = None) -> Ranks:
    """Load the multilingual byte-level BPE vocabulary."""
    return read_ranks(get_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent. The SQL is not meant to scale."""
    sql_file = files(__package__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the context-tree and unigram models, holding out one fold."""
    documents = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", fold() == LANGUAGE_MODEL_TEST_FOLD
    )
    train_df = documents.filter("held_out IS NOT true")
    # Rows with the same ID and text get the same scores, so this join key is safe even with duplicate IDs.
    keyed_df = documents.withColumn(
        "row_key", struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    baseline_df, context_tree_df = run_concurrently(
        spark,
        [
            lambda: baseline_scores(
                train_df, keyed_df, ["doc_id", "held_out", "row_key"]
            ),
            lambda: fit_context_tree(train_df).score(keyed_df, ["row_key"]),
        ],
    )
    return baseline_df.join(
        context_tree_df.dropDuplicates(["row_key"]), "row_key"
    ).drop("row_key")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unobfuscated PII as counts by kind and a digest, plus all spans as ``kind:start:end``."""

    def format_spans_expr(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = find_personal_data(read_corpus(spark, data_dir, "documents"))
    return pii_df.withColumn(
        "plain", expr("filter(spans, span -> NOT span.disguised)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans_expr('plain')}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
        "bigint(size(spans) - size(plain)) AS n_disguised",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fold's labels from training."""
    documents = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", fold() == TOXICITY_TEST_FOLD
    )
    model = fit_toxicity_model(
        documents,
        read_corpus(spark, data_dir, "labels").filter(fold() != TOXICITY_TEST_FOLD),
    )
    return model.score(documents, ["doc_id", "held_out"])


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded_df = encode(
        read_corpus(spark, data_dir, "documents"),
        load_default_ranks(tokenizer_dir),
        decoded=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations into windows, parse them back, and return digests of the turns and loss text.

    Partial SHA-256 digests can't be merged, so a single task streams all windows of a conversation, one at a time.
    """

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (window for batch in batches for window in batch.to_pylist())
        digests = (
            _chat_digests(*conversation)
            for conversation in groupby(windows, itemgetter("conv_id"))
        )
        return (
            pa.RecordBatch.from_pylist(rows)
            for rows in batched(digests, ROWS_PER_BATCH)
        )

    windows_df = format_conversations(turns, load_default_ranks(tokenizer_dir))
    sorted_df = windows_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(digest_partition, CHAT_DIGEST_SCHEMA)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items they match."""
    overlap_df = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and language divergence metrics, and whether it passes the filter."""
    return evaluate_quality(read_corpus(spark, data_dir, "documents"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    pieces = read_word_pieces(get_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))
    return count_tokens(read_corpus(spark, data_dir, "documents"), pieces)


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking those that share 85% of their three-word shingles."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    )


def _chat_digests(conv_id: int, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_window(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_windows": n_windows,
    }
