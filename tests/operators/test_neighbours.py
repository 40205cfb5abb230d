import math
import re

import numpy as np
import pyarrow as pa
import pytest

from parcelyard.operators import neighbours
from parcelyard.operators.neighbours import approximate_neighbours, exact_neighbours
from tests.support import assert_rows_equal, collect_sorted_rows


def create_vector_df(spark, vectors, id_column):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), f"{id_column} long, vector array<double>"
    )


def compute_cosine_similarities(queries, candidates):
    return (queries @ candidates.T) / np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(candidates, axis=1)
    )


@pytest.mark.parametrize("tile_rows", [7, 10_000])
def test_exact_search_matches_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    candidates = rng.normal(size=(150, 6))
    candidates[::3] = candidates[0]
    candidates[1::30] = candidates[1] * np.arange(1, 6)[:, None]
    queries = np.vstack([candidates[:2], rng.normal(size=(28, 6))])
    expected = [
        (query_id, int(item_id), float(scores[item_id]), rank)
        for query_id, scores in enumerate(
            compute_cosine_similarities(queries, candidates)
        )
        for rank, item_id in enumerate(
            np.argsort(-scores.round(6), kind="stable")[:4], 1
        )
    ]
    assert_rows_equal(
        exact_neighbours(
            create_vector_df(spark, queries, "query"),
            create_vector_df(spark, candidates, "item"),
            4,
            tile_rows,
        ),
        expected,
    )


def test_breaks_ties_by_lowest_id_across_blocks_of_large_tile(spark):
    rng = np.random.default_rng(3)
    candidates = rng.normal(size=(12_003, 6))
    candidates[::5] = candidates[0] + rng.normal(scale=1e-4, size=candidates[::5].shape)
    candidates[1::50] = candidates[1]
    queries = np.vstack(
        [candidates[:2], -candidates[:2], candidates[-1:], rng.normal(size=(200, 6))]
    )
    expected = [
        (query_id, int(item_id), float(scores[item_id]), rank)
        for query_id, scores in enumerate(
            compute_cosine_similarities(queries, candidates)
        )
        for rank, item_id in enumerate(
            np.argsort(-scores.round(6), kind="stable")[:4], 1
        )
    ]
    assert_rows_equal(
        exact_neighbours(
            create_vector_df(spark, queries, "query"),
            create_vector_df(spark, candidates, "item"),
            4,
        ),
        expected,
    )


def test_pruning_leaves_about_k_candidate_blocks_per_query():
    rng = np.random.default_rng(4)
    queries, candidates = (
        pa.chunked_array([rng.normal(size=(num_rows, 8)).tolist()])
        for num_rows in (100, 40_000)
    )
    blocks = neighbours._iter_candidate_blocks(
        neighbours._normalize_rows(queries), candidates, 3
    )
    assert (
        sum(
            len(candidates[block]) * len(active_queries)
            for block, active_queries, _ in blocks
        )
        < len(queries) * len(candidates) / 20
    )


def test_returns_neighbours_for_every_query_batch(spark):
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(9000, 4))
    candidates = rng.normal(size=(10, 4))
    result_df = exact_neighbours(
        create_vector_df(spark, queries, "query"),
        create_vector_df(spark, candidates, "item"),
        1,
    )
    nearest_ids = (
        compute_cosine_similarities(queries, candidates).round(6).argmax(axis=1)
    )
    assert_rows_equal(
        result_df.select("query", "item"), list(enumerate(nearest_ids.tolist()))
    )


def test_query_replication_factor_is_unchanged_when_inputs_grow_fourfold():
    def compute_replication_factor(num_queries, num_candidates):
        return math.ceil(
            num_candidates
            / neighbours._choose_tile_size(num_queries * num_candidates, cores=40)
        )

    assert (
        compute_replication_factor(131_072, 1_310_720)
        == compute_replication_factor(524_288, 5_242_880)
        == 20
    )


@pytest.mark.parametrize("tile_rows, tiles", [(10, 6), (5, 24)])
def test_each_input_is_shuffled_once_into_one_partition_per_tile(
    spark, capsys, tile_rows, tiles
):
    rng = np.random.default_rng(6)
    queries = rng.normal(size=(20, 4))
    candidates = rng.normal(size=(30, 4))
    exact_neighbours(
        create_vector_df(spark, queries, "query"),
        create_vector_df(spark, candidates, "item"),
        2,
        tile_rows,
    ).explain()
    assert (
        re.findall(r"Exchange \S*\(tile#.*, (\d+)\),", capsys.readouterr().out)
        == [str(tiles)] * 2
    )


def test_keeps_null_and_duplicate_ids_and_returns_no_rows_for_empty_input(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    queries_df = spark.createDataFrame(
        [(None, unit_x), (1, unit_y), (1, unit_y)], "query long, vector array<double>"
    )
    candidates_df = spark.createDataFrame(
        [(7, unit_x), (7, unit_x), (None, unit_y)], "item long, vector array<double>"
    )
    expected = [
        (None, 7, 1.0, 1),
        (None, 7, 1.0, 2),
        (1, None, 1.0, 1),
        (1, None, 1.0, 2),
    ]
    assert_rows_equal(exact_neighbours(queries_df, candidates_df, 2), expected)
    assert (
        exact_neighbours(queries_df.filter("query < 0"), candidates_df, 2).collect()
        == []
    )
    assert (
        exact_neighbours(queries_df, candidates_df.filter("item < 0"), 2).collect()
        == []
    )


@pytest.mark.parametrize("search", [exact_neighbours, approximate_neighbours])
def test_returns_all_candidates_when_fewer_than_k(spark, search):
    queries = np.array([[1.0, 0.0]])
    candidates = np.array([[-2.0, 0.0], [0.0, 3.0]])
    result_df = search(
        create_vector_df(spark, queries, "query"),
        create_vector_df(spark, candidates, "item"),
        5,
    )
    assert_rows_equal(result_df, [(0, 1, 0.0, 1), (0, 0, -1.0, 2)])


def test_approximate_search_maintains_recall_on_unclustered_vectors(spark):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(600, 24))
    candidates = rng.normal(size=(3000, 24))
    similarities = compute_cosine_similarities(queries, candidates)
    rows = collect_sorted_rows(
        approximate_neighbours(
            create_vector_df(spark, queries, "query"),
            create_vector_df(spark, candidates, "item"),
            5,
            tile_rows=40,
        )
    )
    query_ids, item_ids, scores, _ = map(np.array, zip(*rows))
    assert len(set(zip(query_ids, item_ids))) == len(rows) == 5 * len(queries)
    assert scores == pytest.approx(similarities[query_ids, item_ids])
    assert np.mean(scores >= np.sort(similarities)[query_ids, -5] - 1e-6) >= 0.85
