import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelyard.llm import bpe, queries
from parcelyard.llm.batches import iter_chunks, unflatten_bytes, flatten_bytes
from parcelyard.llm.pretokenizer import Pretokenizer
from parcelyard.llm.token_cache import TokenCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_column_in_id_order

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("'''   \n\t\u00a0\x1cstrevmldSé1²!.😀", max_size=14), min_size=1, max_size=5
)
PRETOKENIZER = Pretokenizer()


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


def encode_to_bytes(encoding, text):
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@given(TRICKY_TEXTS)
@settings(max_examples=400, deadline=None)
def test_pretokenizer_matches_reference_regex(texts):
    array = pa.array(texts)
    slices = unflatten_bytes(
        flatten_bytes(array)[0], PRETOKENIZER.slice_bounds(array)
    ).to_pylist()
    assert slices == [
        match.encode()
        for text in texts
        for match in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@given(TRICKY_TEXTS | st.lists(st.text(max_size=80), min_size=1, max_size=4))
@settings(max_examples=100, deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(encoder, library, texts):
    encoded = encoder.encode(pa.array(texts), round_trip=True)
    assert encoded.field("ids").to_pylist() == [
        encode_to_bytes(library, text) for text in texts
    ]
    assert encoded.field("decoded").to_pylist() == [text.encode() for text in texts]


def test_merge_ties_pick_leftmost_pair_in_short_and_long_slices(encoder, library):
    choices = random.Random(1).choices
    texts = [
        "".join(choices(alphabet, k=length))
        for alphabet in ("a", "ab", "the", "=-", "01")
        for length in range(1, 120)
    ]
    assert encoder.encode(pa.array(texts)).field("ids").to_pylist() == [
        encode_to_bytes(library, text) for text in texts
    ]


def test_edge_case_texts_round_trip_with_separate_decode(spark, ranks, library):
    encoded_df = bpe.encode(documents(spark, EDGE_CASE_TEXTS), ranks)
    assert collect_column_in_id_order(encoded_df, "ids") == [
        encode_to_bytes(library, text) for text in EDGE_CASE_TEXTS
    ]
    assert collect_column_in_id_order(bpe.decode(encoded_df, ranks), "decoded") == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert bpe.encode(documents(spark, []), ranks).select("ids").collect() == []


def test_decode_range_extracts_tokens_using_offsets(spark, ranks):
    encoded_df = bpe.encode(documents(spark, ["é one two three", "one", None]), ranks)
    decoded_range = bpe.decode_range("text", "offsets", F.lit(1), F.lit(3))
    assert collect_column_in_id_order(
        encoded_df.withColumn("part", decoded_range), "part"
    ) == [b" one two", b"", b""]


def test_decode_rejects_unknown_token_id(ranks):
    with pytest.raises(ValueError, match="vocabulary"):
        bpe.Decoder(ranks).decode(pa.array([(60_000).to_bytes(4, "little")]))


def test_cache_encodes_each_slice_once_until_full():
    cache_misses = []

    def encode(slices):
        cache_misses.extend(slices)
        return [piece * 4 for piece in slices]

    for max_bytes, expected in ((1000, [b"a", b"b"]), (1, [b"a", b"b", b"b"])):
        cache_misses.clear()
        cache = TokenCache(encode, max_bytes)
        assert cache.ids(pa.array(["a", "b", "a"]))[1].tolist() == [0, 1, 2, 3]
        assert cache.ids(pa.array(["b"]))[0].tobytes() == b"bbbb"
        assert cache_misses == expected


def test_iter_chunks_does_not_split_values():
    values = pa.array(["skipped", "ab", "", "cd", "much too long", "e"])[1:]
    assert [chunk.to_pylist() for chunk in iter_chunks(values, 4)] == [
        ["ab", "", "cd"],
        ["much too long"],
        ["e"],
    ]


def test_query_digests_match_tiktoken(spark, warehouse, library):
    expected = [
        (
            doc_id,
            len(ids := encode_to_bytes(library, text)) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )
        for doc_id, text in queries.read_corpus_table(spark, warehouse)
        .select("doc_id", "text")
        .collect()
    ]
    assert sorted(queries.bpe_round_trip(spark, warehouse).collect()) == sorted(
        expected
    )
