import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from parcelyard.llm import queries, sql
from parcelyard.llm.embedding_dedup import (
    QuantizedVectors,
    cluster_embedding_duplicates,
)
from tests.llm.corpus import create_df, run_sql, add_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_clustered_vectors(num_vectors, dim):
    """Generate vectors around three centroids, with many cosine similarities just above and below 0.98."""
    rng = np.random.default_rng(5)
    centroids = rng.standard_t(3, size=(3, dim))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(3, size=num_vectors)] + rng.normal(
        size=(num_vectors, dim)
    ) * 0.15 / math.sqrt(dim)
    return vectors * rng.lognormal(0, 5, size=(num_vectors, 1))


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_quantization_error_is_bounded_and_similar_pairs_are_exact(width):
    vectors = generate_clustered_vectors(300, width)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    quantized = QuantizedVectors(vectors)
    dequantized = quantized.codes * quantized.scales[:, None].astype(float)
    assert np.all(
        np.abs(dequantized @ dequantized.T - similarities)
        <= quantized.errors + quantized.errors[:, None]
    )
    pairs = [
        pair for left, right in quantized.links(0.978) for pair in zip(left, right)
    ]
    assert pairs and sorted(pairs) == list(
        zip(*np.nonzero(np.triu(similarities >= 0.978, 1)))
    )


def test_label_spanning_many_tiles_matches_brute_force(spark, tmp_path):
    vectors = generate_clustered_vectors(120, 16).tolist()
    rows = [
        (1000 - n, vector, int(n % 7 == 0))
        for n, vector in enumerate(vectors + vectors[:1] * 60 + vectors[:9])
    ]
    embeddings_df = create_df(spark, SCHEMA, rows)
    pq.write_table(embeddings_df.toArrow(), tmp_path / "embeddings.parquet")
    expected = run_sql(str(tmp_path), "embeddings", sql.EMBEDDING_DUPLICATES)
    assert_rows_equal(
        cluster_embedding_duplicates(
            add_conflicting_columns(embeddings_df).repartition(3), block_rows=12
        ),
        expected,
    )


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singleton_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singleton_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    duplicate_rows = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, -0.0], 1),
        (30, [3e38, 1.0], 1),
        (None, [1e-44, 0.0], 1),
    ]
    expected_duplicates = [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (30, 3, 30, True),
        (None, 3, 30, False),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singleton_rows]
    assert_rows_equal(
        cluster_embedding_duplicates(
            create_df(spark, SCHEMA, singleton_rows + duplicate_rows), block_rows=1
        ),
        expected_singletons + expected_duplicates,
    )
    assert cluster_embedding_duplicates(create_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, warehouse):
    expected = run_sql(warehouse, "embeddings", sql.EMBEDDING_DUPLICATES)
    assert_rows_equal(queries.embedding_duplicates(spark, warehouse), expected)
