import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, batched, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelyard.llm import packing, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def compute_expected_chunks(tokenizer_file, docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (
            doc_id,
            chunk_index,
            chunk_index * capacity,
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        for doc_id, text in docs
        for chunk_index, ids in enumerate(
            batched(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
                capacity,
            )
        )
    ]


def get_contiguous_sequence_lengths(rows):
    """Return each sequence's token count, asserting that its chunks are contiguous from offset 0."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(length for _, length in chunks) for chunks in sequences.values()]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_each_bin_is_maximally_filled_from_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for combination, num_bins in packing.plan_bins(dict(remaining), 20):
        for _ in range(num_bins):
            subset_sums = {
                sum(subset)
                for size in range(10)
                for subset in combinations(remaining.elements(), size)
            }
            assert combination <= remaining and sum(combination.elements()) == max(
                total for total in subset_sums if total <= 20
            )
            remaining -= combination
    assert not remaining


def test_plan_uses_fewer_bins_than_best_fit_decreasing():
    assert (
        sum(num_bins for _, num_bins in packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10))
        == 2
    )


def test_plan_size_does_not_grow_with_chunk_count():
    assert (
        len(
            list(
                packing.plan_bins(
                    {length: 10**12 // length for length in range(1, 257)}, 256
                )
            )
        )
        < 4 * 256
    )


@pytest.mark.parametrize("word_by_word", [False, True])
def test_edge_case_texts_are_fully_tokenized_and_split_only_above_capacity(
    spark, tokenizer_file, word_by_word
):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "a " * 127]
    chunks_df = packing.tokenize_and_split(
        documents(spark, texts), tokenizer_file, 64, 1, word_by_word
    )
    assert_rows_equal(
        chunks_df, compute_expected_chunks(tokenizer_file, enumerate(texts), 64)
    )


def test_duplicate_rows_with_skewed_lengths_fill_sequences(spark):
    lengths_df = spark.range(3000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, 4).otherwise(3).alias("length")
    )
    packed_df = packing.pack_pieces(add_conflicting_columns(lengths_df), 10)
    assert packed_df.columns == [
        "length",
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    assert get_contiguous_sequence_lengths(packed_df.collect()) == [10] * 1000


def test_rows_with_invalid_length_get_null_sequence_id_and_offset(spark):
    packed_df = packing.pack_pieces(
        create_df(spark, "length int", [(None,), (0,), (11,), (10,)]), 10
    )
    assert_rows_equal(
        packed_df, [(None, None, None), (0, None, None), (11, None, None), (10, 0, 0)]
    )
    assert queries.packing_plan(documents(spark, [])).collect() == []


def test_build_sequences_concatenates_chunk_token_ids(spark):
    chunks_df = create_df(
        spark,
        "doc_id long, length long, ids binary",
        [(None, 1, b"aaaa"), (2, 2, b"bbbbcccc")],
    )
    assert_rows_equal(
        packing.build_sequences(packing.pack_pieces(chunks_df, 3)),
        [(0, b"bbbbccccaaaa", [2, None], [0, 2])],
    )


def test_query_packs_all_chunks_into_fewest_sequences(spark, warehouse, tokenizer_file):
    rows = queries.best_fit_packing(spark, warehouse).collect()
    docs = (
        queries.read_corpus_table(spark, warehouse).select("doc_id", "text").collect()
    )
    expected = [
        (*chunk_fields, zlib.crc32(ids))
        for *chunk_fields, ids in compute_expected_chunks(tokenizer_file, docs, 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = get_contiguous_sequence_lengths(rows)
    assert max(sequence_lengths) <= 4096 and len(sequence_lengths) == math.ceil(
        sum(sequence_lengths) / 4096
    )
