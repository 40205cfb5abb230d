import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelyard.llm import queries
from parcelyard.llm.links import UnionFind
from parcelyard.llm.simhash import SimHash
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_column_in_id_order,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


class StubFingerprinter(SimHash):
    """SimHash stub that parses each text as its fingerprint, so tests can control Hamming distances."""

    def fingerprint(self, text):
        return F.col(text).cast("long")


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
            for i in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    unmerged_edges = True
    while unmerged_edges:
        unmerged_edges = [
            (a, b) for a, b in edges if component_ids[a] != component_ids[b]
        ]
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def compute_reference_clusters(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(len(fingerprints), edges)


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=15),
        max_size=3,
    )
)
def test_union_find_matches_reference_connected_components(batches):
    union_find = UnionFind(12)
    for edges in batches:
        union_find.link(*np.array(edges, int).reshape(-1, 2).T)
    assert union_find.roots().tolist() == find_connected_components(
        12, [edge for edges in batches for edge in edges]
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    fingerprints = collect_column_in_id_order(
        SimHash().classes(documents(spark, EDGE_CASE_TEXTS)), "fingerprint"
    )
    assert [value % 2**64 for value in fingerprints] == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    "distance, segment_bits, block_rows",
    [(2, 2, 2048), (2, 4, 16), (3, 8, 64), (0, 2, 4)],
)
def test_transitive_chains_and_dense_cluster_match_brute_force(
    spark, distance, segment_bits, block_rows
):
    rng = random.Random(3)
    fingerprints = [0, 3, 2**64 - 1, 2**63]
    for _ in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints += [0xABCDEF0123456789 ^ rng.getrandbits(14) << 3 for _ in range(300)]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    simhash = StubFingerprinter(
        max_distance=distance, segment_bits=segment_bits, block_rows=block_rows
    )
    clusters_df = simhash.classes(
        documents(spark, map(str, signed_fingerprints)).repartition(3)
    )
    assert collect_column_in_id_order(
        clusters_df, "component_id"
    ) == compute_reference_clusters(signed_fingerprints, distance)


@pytest.mark.parametrize("points", [10, 10**7, 10**11])
def test_every_bit_pair_is_excluded_by_some_mask(points):
    masks = SimHash().grids(points)
    assert len(masks) <= 28
    assert all(
        any(not mask & (1 << a | 1 << b) for mask in masks)
        for a, b in combinations(range(64), 2)
    )


@pytest.mark.parametrize(
    "broadcast_bytes, join", [(1 << 20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_deduplicate_keeps_one_row_per_cluster_with_null_or_duplicate_ids(
    spark, configure, capsys, broadcast_bytes, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    first, second, third = (generate_text(200, seed) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (7, first.upper()),
        (None, first),
        (5, second),
        (None, third),
        (None, third),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", [*rows, (8, None), (9, "")])
    )
    deduplicated_df = SimHash(broadcast_bytes=broadcast_bytes).deduplicate(docs_df)
    deduplicated_df.explain()
    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {join}
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, first), (5, second), (None, third), (8, None)],
    )
    assert_rows_equal(
        SimHash().classes(docs_df).select("component_id"),
        [(5,)] * 5 + [(None,)] * 2 + [(8,)] * 2,
    )


def test_empty_input_returns_no_clusters(spark):
    assert SimHash().classes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, warehouse):
    docs = sorted(
        queries.read_corpus_table(spark, warehouse).select("doc_id", "text").collect()
    )
    fingerprints = [plain_fingerprint(doc.text) for doc in docs]
    assignments = zip(docs, fingerprints, compute_reference_clusters(fingerprints, 2))
    expected = [
        (doc.doc_id, f"{fingerprint:016x}", docs[root_index].doc_id)
        for doc, fingerprint, root_index in assignments
    ]
    assert_rows_equal(queries.simhash_classes(spark, warehouse), expected)
