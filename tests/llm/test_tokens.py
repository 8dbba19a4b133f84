"""Tests for token counts and byte-level BPE against the reference tokenizer libraries."""

import base64
import hashlib
from functools import cache, partial
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightrate.llm.byte_bpe import Codec, RankFile, decode_ids, encode_texts
from nightrate.llm.queries import (
    RANKS_FILENAME,
    TOKENIZER_FILENAME,
    bpe_round_trip,
    token_counts,
)
from nightrate.llm.token_counts import TokenCountCache, count_tokens
from nightrate.llm.tokenizing import (
    TokenizerFile,
    WordCache,
    encode_each,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_docs_df,
    make_documents,
    generate_text,
    read_texts,
)
from tests.support.compare import to_sorted_tuples
from tests.support.tables import make_df

# Text fragments that exercise pre-token boundaries.
WHITESPACE_CHARS = " \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000"
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *"aZé7٣.'à安🌿", "'s", "<|endoftext|>", "\0"]
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)
TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [
    generate_text(3, lang="de"),
    generate_text(4, lang="ru"),
]


@cache
def codec_and_tiktoken(vocabulary):
    ranks = vocabulary.ranks()
    reference_encoding = tiktoken.Encoding(
        "other", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return Codec(vocabulary), reference_encoding.encode_ordinary


def assert_encodes_like_tiktoken(vocabulary, texts):
    codec, reference_encode = codec_and_tiktoken(vocabulary)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_token_counts_match_reference_tokenizer(spark, mixed_corpus, library_ids):
    expected = {
        doc_id: {"n_bytes": len(text.encode()), "n_tokens": n, "over_limit": n > 1024}
        for doc_id, text in read_texts(mixed_corpus).items()
        for n in [len(library_ids(text))]
    }
    assert index_by_id(token_counts(spark, mixed_corpus)) == expected


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_per_word_encoding_matches_reference_ids(library_ids, texts):
    ids = TokenizerFile.read(resolve_tokenizer_path(TOKENIZER_FILENAME)).encode(
        pa.array(["cut off", *texts])[1:]
    )
    assert ids.to_pylist() == list(map(library_ids, texts))


def test_other_tokenizer_types_encode_whole_texts():
    sentencepiece_path = resolve_tokenizer_path("piece_bpe_32k.model")
    word_bpe_path = resolve_tokenizer_path("word_bpe_49k.json")
    word_bpe_encodings = Tokenizer.from_file(str(word_bpe_path)).encode_batch(
        TEXTS, add_special_tokens=False
    )
    expected = {
        sentencepiece_path: SentencePieceProcessor(
            model_file=str(sentencepiece_path)
        ).encode(TEXTS),
        word_bpe_path: [encoding.ids for encoding in word_bpe_encodings],
    }
    for path, ids in expected.items():
        assert TokenizerFile.read(path).encode(pa.array(TEXTS)).to_pylist() == ids


def test_full_word_cache_evicts_rare_words_and_encodes_correctly():
    cache_misses = []

    def encode_as_bytes(words):
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    encode = WordCache(partial(encode_each, encode_as_bytes), max_bytes=500)
    for text_index in range(20):
        text = "".join(f" the W{text_index}X{n}" for n in range(30))
        assert encode(pa.array([text])).to_pylist() == [list(text.encode())]
    encode(pa.array([" W9X9"]))
    assert (cache_misses.count(" the"), cache_misses.count(" W9X9")) == (1, 2)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, work_dir, monkeypatch, many_tasks
):
    path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    encoded_batches = []
    original_add = TokenCountCache.add

    def spy_add(cache, texts_df):
        encoded_batches.append(sorted(row.text for row in texts_df.collect()))
        original_add(cache, texts_df)

    def get_token_counts(texts, tokenizer_path=path):
        counts_df = count_tokens(
            make_docs_df(spark, make_documents(texts), 1), tokenizer_path, work_dir
        )
        return [row[2] for row in to_sorted_tuples(counts_df)]

    monkeypatch.setattr(TokenCountCache, "add", spy_add)
    assert get_token_counts(["one", "one", "one two", None, ""]) == [1, 1, 2, 0, 0]
    assert get_token_counts(["one two", "one two three", "one two three"]) == [2, 3, 3]
    assert get_token_counts(["one two three", None]) == [3, 0]
    assert get_token_counts(["one"], resolve_tokenizer_path("piece_bpe_32k.model")) == [
        1
    ]
    assert encoded_batches == [["", "one", "one two"], ["one two three"], ["one"]]
    assert (
        TokenCountCache(spark, work_dir, TokenizerFile.read(path)).read().count() == 4
    )


def test_texts_equal_after_normalisation_share_a_cache_entry(spark, work_dir):
    path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    docs_df = make_docs_df(spark, make_documents(["  one", "one  "]), 1)
    assert to_sorted_tuples(
        count_tokens(docs_df, path, work_dir, normalise=F.trim)
    ) == [(0, 3, 1), (1, 3, 1)]
    assert (
        TokenCountCache(spark, work_dir, TokenizerFile.read(path)).read().count() == 1
    )


def test_bpe_round_trip_job_matches_tiktoken(spark, mixed_corpus):
    _, reference_encode = codec_and_tiktoken(
        RankFile.read(resolve_tokenizer_path(RANKS_FILENAME))
    )
    expected = {
        doc_id: {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in read_texts(mixed_corpus).items()
        for ids in [reference_encode(text)]
    }
    assert index_by_id(bpe_round_trip(spark, mixed_corpus)) == expected


@pytest.mark.parametrize("name", [RANKS_FILENAME, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, max_examples=200)
@given(texts=EDGE_CASE_TEXTS_STRATEGY)
def test_sentencepiece_merges_match_tiktoken(name, texts):
    assert_encodes_like_tiktoken(RankFile.read(resolve_tokenizer_path(name)), texts)


def test_pre_tokenization_matches_tiktoken_across_code_points():
    # A contraction is a separate pre-token only after a letter, a digit or whitespace.
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in batch)
        for batch in batched(code_points, 512)
    ]
    assert_encodes_like_tiktoken(
        RankFile.read(resolve_tokenizer_path(RANKS_FILENAME)), texts
    )


def test_custom_split_pattern_is_applied_to_whole_texts():
    vocabulary = RankFile.read(
        resolve_tokenizer_path(RANKS_FILENAME), r"\p{L}+ ?|[^\p{L}]+"
    )
    assert_encodes_like_tiktoken(vocabulary, TEXTS)


def test_handles_rank_gaps_tied_merges_and_unreachable_tokens():
    ranks = {bytes([n]): n for n in range(256)} | {
        b"aa": 300,
        b"bc": 400,
        b"ab": 500,
        b"xyz": 900,
    }
    content = b"\n".join(
        b"%b %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    )
    assert_encodes_like_tiktoken(RankFile(content), ["aaa", "abc", "xyz", "xyzx aab"])
    with pytest.raises(ValueError, match="256 bytes"):
        RankFile(b"YQ== 0").ranks()


def test_token_ids_round_trip_and_invalid_ids_decode_to_null(spark):
    vocabulary = RankFile.read(resolve_tokenizer_path(RANKS_FILENAME))
    encoded_df = encode_texts(
        make_docs_df(spark, make_documents(EDGE_CASE_TEXTS), 1), vocabulary
    )
    decoded = to_sorted_tuples(
        decode_ids(encoded_df, vocabulary).select("doc_id", "decoded")
    )
    assert decoded == [
        (n, (text or "").encode()) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]

    edge_cases_df = make_df(
        spark,
        "n int, ids array<int>",
        enumerate([None, [], [64], [-1], [10**6], [None]]),
    )
    decoded = to_sorted_tuples(
        decode_ids(edge_cases_df.coalesce(1), vocabulary).drop("ids")
    )
    assert [text for _, text in decoded] == [b"", b"", b"a", None, None, None]
