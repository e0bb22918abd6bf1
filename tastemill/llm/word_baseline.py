"""A unigram model with add-0.5 smoothing, used as a baseline for language model scores."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, log10

from tastemill.frames import with_sql_columns
from tastemill.llm.blocks import SPLIT_ON_WHITESPACE, ID_ONLY, Block, expand_passthrough
from tastemill.llm.frequencies import MAX_BROADCAST_KEYS, count_keys, sum_over_keys

END_OF_TEXT = 0


def baseline_scores(
    train_df: DataFrame,
    documents: DataFrame,
    keep: Sequence[str] = ID_ONLY,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score ``documents`` using token counts from ``train_df``.

    Tokens are whitespace-separated, ASCII-lowercased words identified by 64-bit hashes, plus one end-of-text token.
    A null or empty text has only that token. Returns ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` and the log10 probability ``base_score``.
    """
    counts = count_keys(train_df, _tokenize)
    smoothed_total = counts.n_occurrences + 0.5 * (counts.n_keys + 1)

    def score_tokens(keys_df: DataFrame) -> DataFrame:
        count = coalesce("n", lit(0))
        score_columns = {
            "n_known": (count > 0).cast("double"),
            "base_score": log10((count + 0.5) / smoothed_total),
        }
        return (
            keys_df.join(counts.table, "key", "left")
            .withColumns(score_columns)
            .drop("n")
        )

    sums_df = sum_over_keys(
        documents, _tokenize, score_tokens, counts.most_frequent(broadcast_keys), keep
    )
    scores_df = with_sql_columns(
        sums_df,
        n_tokens="n_keys",
        n_known="CAST(n_known AS BIGINT)",
        train_tokens=f"{counts.n_occurrences}L",
    )
    return expand_passthrough(
        scores_df, "n_tokens", "n_known", "train_tokens", "base_score"
    )


def _tokenize(block: Block) -> tuple[np.ndarray, np.ndarray]:
    words = block.lowered().words(SPLIT_ON_WHITESPACE)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], END_OF_TEXT)
    return tokens, words.bounds + np.arange(len(words.bounds))
