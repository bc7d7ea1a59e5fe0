import base64
import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelbook.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Codec, PrefixTable
from parcelbook.llm.queries import BYTE_RANKS, bpe_round_trips, resolve_tokenizer_path
from parcelbook.llm.word_memo import WordTokenCache
from tests.llm.corpus import to_multiset, make_df, sha256

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\u00a0\u0085\u2003\u3000'stlreéÀ1²!世", max_size=25
)


def make_tiktoken_encoder(tokens, pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokens():
    return [
        base64.b64decode(line.split()[0])
        for line in resolve_tokenizer_path(BYTE_RANKS).read_bytes().splitlines()
    ]


@pytest.fixture(scope="module")
def encode(tokens):
    return make_tiktoken_encoder(tokens)


@pytest.fixture(scope="module")
def codec(tokens):
    return Codec(tokens)


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, corpus, documents, encode
):
    encoded = [
        (doc_id, np.array(encode(text or ""), "<u4"), text or "")
        for doc_id, text in documents
    ]
    expected = [
        (doc_id, len(ids), sha256(ids.tobytes()), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert to_multiset(bpe_round_trips(spark, corpus)) == to_multiset(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(exclude_categories=["Cs"]))
    )
)
def test_batch_encoding_matches_tiktoken_and_round_trips(codec, encode, texts):
    ids = codec.encode(pa.array(["before the slice"] * 99 + texts, pa.string())[99:])
    assert ids.to_pylist() == [encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_for_all_unicode_letters_and_digits(
    codec, encode
):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe starts a new pre-token after a letter or digit, but is grouped with a preceding symbol.
    texts = [f"{character}'s" for character in characters]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert sum(ids != encode(text) for text, ids in zip(texts, actual)) == 0


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    vocabulary = [bytes([byte]) for byte in range(256)] + rng.sample(
        merged_tokens, len(merged_tokens)
    )
    table = PrefixTable(vocabulary)
    reference_encode = make_tiktoken_encoder(vocabulary, ".+")
    for piece in sorted(
        "".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(200)
    ):
        assert table.encode(piece.encode()) == reference_encode(piece)


@settings(deadline=None, max_examples=500)
@given(
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXT_STRATEGY,
)
def test_edit_matches_reencoding_edited_text(codec, encode, prefix, old, suffix, new):
    ids = pa.array([encode(prefix + old + suffix)], pa.list_(pa.int32()))
    edited = codec.edit(
        ids, pa.array([len(prefix)]), pa.array([len(prefix + old)]), pa.array([new])
    )
    assert edited.to_pylist() == [encode(prefix + new + suffix)]


def test_append_edit_and_decode_in_spark(spark, encode):
    bpe = ByteBpe(spark, resolve_tokenizer_path(BYTE_RANKS))
    texts = ["We walk", None, "trailing  "]
    appended_df = bpe.append(
        bpe.encode(make_df(spark, enumerate(texts))), F.lit("ed on")
    )
    edited_df = bpe.decode(bpe.edit(appended_df, F.lit(0), F.lit(2), F.lit("Zoë")))
    expected = ["Zoë walked on", "Zoë on", "Zoëailing  ed on"]
    assert to_multiset(edited_df.select("ids", "decoded")) == to_multiset(
        (encode(text), text.encode()) for text in expected
    )

    invalid_ids_df = spark.createDataFrame(
        [([-1, *encode("ok"), None, 10**6],), (None,)], "ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode(invalid_ids_df.coalesce(1)).collect()
    ] == [b"ok", b""]


def test_full_cache_evicts_rare_words_without_changing_results():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return [[len(word)] * 2 for word in words]

    cache = WordTokenCache(encode_as_lengths, max_bytes=100)
    for rare_word in [*("x" * length for length in range(1, 30)), "x"]:
        assert cache.encode(
            pa.array([["the", rare_word], [], ["the"]])
        ).to_pylist() == [[3, 3, *[len(rare_word)] * 2], [], [3, 3]]
    assert (cache_misses.count("the"), cache_misses.count("x")) == (1, 2)
