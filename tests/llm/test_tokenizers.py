import hashlib
import re
import string
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import queries
from tastemill.llm.arrays import BoundedCache
from tastemill.llm.blocks import Block
from tastemill.llm.byte_pairs import Codec, decode, encode, read_ranks
from tastemill.llm.corpus import get_tokenizer_path
from tastemill.llm.pretokenizer import Pretokenizer
from tastemill.llm.token_counts import (
    LongestMatch,
    WordPieces,
    count_tokens,
    read_word_pieces,
)
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, make_df

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"' '  \n\tstrevmldS1٣!.é東\u00a0\x1c\x85\u0301\U0001f600",
    "'ll",
    "'re",
    " the",
    "\r\n",
    "20",
]


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks, Pretokenizer.build())


def encode_texts(codec, texts):
    token_ids, offsets = codec.encode(Block.of(pa.array(texts, pa.string())))
    return [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=1500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_token_ids_match_tiktoken(codec, library, texts):
    assert encode_texts(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_tokenization_matches_tiktoken_across_unicode_planes(codec, library):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 211)]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)}  " for code_point in code_points
    )
    assert encode_texts(codec, [text]) == [library.encode_ordinary(text)]


def test_texts_round_trip_through_token_ids_and_offsets(spark, ranks, library):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "ab" * 20_000, "long text. " * 120_000]
    encoded_df = encode(documents(spark, texts), ranks)
    for row, decoded_row, text in zip(
        collect_sorted_by_id(encoded_df),
        collect_sorted_by_id(decode(encoded_df, ranks)),
        texts,
        strict=True,
    ):
        text_bytes = (text or "").encode()
        assert row.token_ids == library.encode_ordinary(
            text or ""
        ) and row.n_tokens == len(row.token_ids)
        token_bytes = [
            text_bytes[start:end]
            for start, end in zip(
                row.token_offsets, [*row.token_offsets[1:], len(text_bytes)]
            )
        ]
        assert token_bytes == library.decode_tokens_bytes(row.token_ids)
        assert decoded_row.decoded == text_bytes


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(spark, ranks):
    schema = "doc_id bigint, token_ids array<int>"
    assert decode(make_df(spark, [(1, None)], schema), ranks).first().decoded == b""
    with pytest.raises(Exception, match="no token 70000"):
        decode(make_df(spark, [(1, [5, 70_000])], schema), ranks).collect()


def test_vocabulary_must_cover_all_bytes(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_ranks(str(tmp_path / "few.tiktoken"))


def test_cache_does_not_exceed_capacity(monkeypatch):
    monkeypatch.setattr(BoundedCache, "CAPACITY", 3)
    cache = BoundedCache(len)
    assert [cache[b"x" * n] for n in range(100)] == list(range(100)) and len(cache) <= 3


def test_round_trip_query_returns_expected_hashes(spark, small_dir, library):
    doc_rows = collect_sorted_by_id(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    for row, document in zip(
        collect_sorted_by_id(queries.byte_pair_round_trip(spark, small_dir)),
        doc_rows,
        strict=True,
    ):
        expected_ids_csv = ",".join(map(str, library.encode_ordinary(document.text)))
        assert row.ids_sha256 == hashlib.sha256(expected_ids_csv.encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(document.text.encode()).hexdigest()


def count_greedy_tokens(word, vocab):
    n_tokens = 0
    while word:
        candidates = vocab.continuing if n_tokens else vocab.initial
        match_lengths = [n for n in range(1, len(word) + 1) if word[:n] in candidates]
        if not match_lengths:
            return 0
        word, n_tokens = word[match_lengths[-1] :], n_tokens + 1
    return n_tokens


def short_words(max_length):
    return st.text("abc", min_size=1, max_size=max_length).map(str.encode)


@settings(max_examples=500, deadline=None)
@given(
    st.sets(short_words(5)),
    st.sets(short_words(5)),
    st.sets(short_words(1)),
    st.lists(short_words(12), min_size=9),
)
def test_automaton_counts_match_greedy_reference(initial, continuing, letters, words):
    vocab = WordPieces(initial | letters, continuing | letters)
    automaton = LongestMatch.build(vocab)
    assert [automaton.count(word) for word in words] == [
        count_greedy_tokens(word, vocab) for word in words
    ]


def test_counts_tokens_with_wordpiece_continuation_prefixes(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##aff\n##able\n,\nx\n##x\n")
    texts = [None, "", "unaffable, un! affable", "x" * 1_500_000]
    rows = collect_sorted_by_id(
        count_tokens(
            documents(spark, texts), read_word_pieces(str(tmp_path / "vocab.txt"))
        )
    )
    assert [row[1:] for row in rows] == [
        (0, 0, 0),
        (0, 0, 0),
        (5, 7, 2),
        (1, 1_500_000, 0),
    ]


def test_wordpiece_count_query_matches_greedy_reference(spark, small_dir):
    vocab = read_word_pieces(get_tokenizer_path(queries.VOCABULARY_FILE))
    punctuation = re.escape(string.punctuation)
    doc_rows = collect_sorted_by_id(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    for row, document in zip(
        collect_sorted_by_id(queries.word_piece_counts(spark, small_dir)),
        doc_rows,
        strict=True,
    ):
        words = re.findall(
            rf"[{punctuation}]|[^\s{punctuation}]+".encode(), document.text.encode()
        )
        assert row[1:] == (
            len(words),
            sum(count_greedy_tokens(word, vocab) for word in words),
            0,
        )
