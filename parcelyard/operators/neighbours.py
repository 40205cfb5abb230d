"""Nearest neighbour search by cosine similarity.

The queries and the pool are partitioned into tiles of bounded size. A task multiplies a tile's two matrices and emits
only the top ``k`` per query, so the cross join is never materialized in Spark. Exact search tiles the whole pool.
Approximate search first clusters the pool into k-means cells (an IVF index) and probes only the cells near each query.

``queries`` has a unique id column and ``vector``. ``pool`` has ``vector`` and other columns that together identify a
row and break ties. Vectors must be finite, non-zero and of the same dimension.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelyard.functions.vectors import SCORE_DECIMALS
from parcelyard.operators.ranking import top_k_per_key
from parcelyard.scratch import materialize

TILE_ROWS = 16_384

# Each row is shuffled once per tile it belongs to, so exact search prefers larger tiles to more tiles.
MIN_TILE_ROWS, MAX_TILE_ROWS = 49_152, 262_144

# The centroids are broadcast, so a search is rejected if they would exceed this size.
MAX_CENTRE_BYTES = 256 << 20

# Target number of scores per matrix multiplication, and the minimum rows to amortize scanning the other matrix.
_SCORES_IN_MEMORY = 1 << 20
_MIN_ROWS_PER_PRODUCT = 64

# A tile is searched one query batch and one pool block at a time, so it is never copied in full. Each matrix
# multiplication is small enough for its scores to fit in the CPU cache.
_BATCH_ROWS = 8192
_STRETCH_ROWS = 512
_SCORES_IN_CACHE = 1 << 16


def exact_neighbours(
    queries: DataFrame, pool: DataFrame, k: int, tile_rows: int | None = None
) -> DataFrame:
    """Return the ``k`` pool rows nearest to each query, with their cosine ``score`` and 1-based ``rank``."""
    single_cell = F.lit(0).alias("cell")
    indexed_pool = materialize(
        _limit_duplicate_vectors(pool, k).select("*", single_cell), "pool"
    )
    counts = queries.count(), indexed_pool.count()
    tile_rows = tile_rows or _choose_tile_size(
        math.prod(counts), pool.sparkSession.sparkContext.defaultParallelism
    )
    num_tiles = math.prod(math.ceil(count / tile_rows) for count in counts)
    matches = _search_tiles(
        queries.select("*", single_cell), indexed_pool, k, tile_rows, tasks=num_tiles
    )
    order_by = [F.desc("rounded"), *_label_columns(pool)]
    # A task has only k rows per query, so sorting before this shuffle would use memory without dropping any rows.
    return top_k_per_key(
        matches.repartition(*_label_columns(queries)),
        _label_columns(queries),
        order_by,
        k,
        "rank",
    ).drop("rounded")


def approximate_neighbours(
    queries: DataFrame,
    pool: DataFrame,
    k: int,
    cells: int | None = None,
    visits: int | None = None,
    recall: float = 0.92,
    trial_queries: int = 256,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Like ``exact_neighbours``, but cluster the pool into ``cells`` cells and probe the nearest ``visits`` per query.

    Centroids are trained on the whole pool, and ``cells`` defaults to the square root of its row count. If ``visits``
    is omitted, it is tuned to reach the target ``recall`` on a sample of ``trial_queries`` queries.
    """
    pool = materialize(_limit_duplicate_vectors(pool, k), "pool")
    pool_size, dimension = pool.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not pool_size:
        return exact_neighbours(queries, pool, k, tile_rows)
    cells = max(cells or math.isqrt(pool_size), 2)
    if 8 * cells * dimension > MAX_CENTRE_BYTES:
        raise ValueError(
            f"The centres of {cells} cells are too large to broadcast; ask for fewer"
        )
    centroids = _train_centroids(pool, cells)
    indexed_pool = materialize(_assign_nearest_cells(pool, centroids, 1), "cells")

    # Drop empty cells so that probing k cells is guaranteed to find k rows.
    centroids = {
        cell: centroids[cell]
        for (cell,) in sorted(indexed_pool.select("cell").distinct().collect())
    }
    visits = max(
        k,
        visits
        or _estimate_nprobe(queries, indexed_pool, centroids, k, recall, trial_queries),
    )
    matches = _search_tiles(
        materialize(_assign_nearest_cells(queries, centroids, visits), "visits"),
        indexed_pool,
        k,
        tile_rows,
    )
    return top_k_per_key(
        matches,
        _label_columns(queries),
        [F.desc("score"), *_label_columns(pool)],
        k,
        "rank",
    ).drop("rounded")


def _label_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in ("vector", "cell")]


def _choose_tile_size(num_pairs: int, cores: int) -> int:
    """Return the largest tile size that gives every core a tile, clamped to the allowed range."""
    return min(max(math.isqrt(num_pairs // cores), MIN_TILE_ROWS), MAX_TILE_ROWS)


def _limit_duplicate_vectors(pool: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` rows per distinct vector. Duplicates tie for every query, so the rest are never returned."""
    hashed = pool.withColumn("_hash", F.xxhash64("vector"))
    return top_k_per_key(
        hashed, ["_hash", "vector"], _label_columns(pool), k, "_copy"
    ).select(*pool.columns)


def _train_centroids(pool: DataFrame, cells: int) -> dict[int, np.ndarray]:
    vectors = pool.select(array_to_vector(F.col("vector")).alias("raw"))
    model = KMeans(k=cells, maxIter=5, initMode="random", seed=1).fit(
        Normalizer(inputCol="raw", outputCol="features").transform(vectors)
    )
    return {
        cell: centroid / (np.linalg.norm(centroid) or 1.0)
        for cell, centroid in enumerate(model.clusterCenters())
    }


def _assign_nearest_cells(
    df: DataFrame, centroids: dict[int, np.ndarray], count: int
) -> DataFrame:
    """Assign each row to the ``count`` cells with the nearest centroids, producing one row per assignment."""
    count = min(count, len(centroids))
    broadcast = df.sparkSession.sparkContext.broadcast(
        (np.int32(list(centroids)), np.stack(list(centroids.values())))
    )

    @F.arrow_udf("array<int>")
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        cell_ids, centroid_matrix = broadcast.value
        batches = _iter_score_batches(_normalize_rows(vectors), centroid_matrix)
        nearest = [
            cell_ids[np.argpartition(-scores, count - 1)[:, :count]]
            for _, scores in batches
        ]
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * count, np.concatenate(nearest).ravel()
        )

    return df.withColumn("cell", F.explode(find_nearest_cells("vector")))


def _estimate_nprobe(
    queries: DataFrame,
    pool: DataFrame,
    centroids: dict[int, np.ndarray],
    k: int,
    recall: float,
    trial_queries: int,
) -> int:
    """Estimate how many cells to probe to reach the target ``recall``, using exact results for a sample of queries."""
    keys = _label_columns(queries)
    sample = materialize(
        queries.orderBy(F.xxhash64(*keys)).limit(trial_queries), "trial-queries"
    )
    full_pool = pool.withColumnRenamed("cell", "home").withColumn("cell", F.lit(0))
    matches = _search_tiles(
        sample.withColumn("cell", F.lit(0)), full_pool, k, TILE_ROWS
    )
    exact = (
        top_k_per_key(matches, keys, [F.desc("score")], k, "rank")
        .join(sample, keys)
        .select("vector", "home")
    )
    cell_to_index = {cell: index for index, cell in enumerate(centroids)}
    centroid_matrix = np.stack(list(centroids.values()))
    probe_counts = []
    for vector, neighbour_cell in exact.collect():
        similarities = centroid_matrix @ vector
        probe_counts.append(
            np.count_nonzero(
                similarities >= similarities[cell_to_index[neighbour_cell]]
            )
        )
    return (
        int(np.quantile(probe_counts, recall, method="higher")) if probe_counts else 1
    )


def _search_tiles(
    queries: DataFrame, pool: DataFrame, k: int, tile_rows: int, tasks: int = 0
) -> DataFrame:
    """Return the top ``k`` pool rows per query and tile, splitting both sides of each cell into ``tile_rows`` chunks.

    If ``tasks`` is set, a cell's tiles are distributed round-robin over that many tasks. Otherwise they are hash
    partitioned, which suits many small tiles but would cause task skew with large ones.
    """
    query_labels = _label_columns(queries)
    pool_labels = _label_columns(pool)

    def count_buckets(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(count_column)
        )

    def hash_to_bucket(count_column: str, labels: list[str]) -> Column:
        return F.pmod(F.xxhash64(*labels), F.col(count_column))

    def explode_buckets(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    def group_by_tile(
        df: DataFrame, query_bucket: Column, pool_bucket: Column
    ) -> GroupedData:
        bucketed = (
            df.join(grid, "cell")
            .withColumn("band", query_bucket)
            .withColumn("shard", pool_bucket)
        )
        tile_id = F.col("band") * F.col("shards") + F.col("shard")
        tiled = bucketed.select(*df.columns, tile_id.cast("int").alias("tile"))
        return (tiled.repartitionById(tasks, "tile") if tasks else tiled).groupBy(
            "tile", "cell"
        )

    # Safe to broadcast: with one row per cell, the grid is smaller than the centroids, whose size has been checked.
    grid = F.broadcast(
        count_buckets(queries, "bands").join(count_buckets(pool, "shards"), "cell")
    )
    left = group_by_tile(
        queries, hash_to_bucket("bands", query_labels), explode_buckets("shards")
    )
    right = group_by_tile(
        pool, explode_buckets("bands"), hash_to_bucket("shards", pool_labels)
    )

    def search_tile(query_table: pa.Table, pool_table: pa.Table) -> pa.Table:
        tie_rank = np.argsort(
            pc.sort_indices(pool_table, [(name, "ascending") for name in pool_labels])
        )

        def search_batch(batch: pa.Table) -> pa.Table:
            query_idx, pool_idx, scores = _top_k_matches(
                _normalize_rows(batch["vector"]), pool_table["vector"], tie_rank, k
            )
            columns = {name: batch[name].take(query_idx) for name in query_labels}
            columns |= {name: pool_table[name].take(pool_idx) for name in pool_labels}
            return pa.table(
                {**columns, "score": scores, "rounded": scores.round(SCORE_DECIMALS)}
            )

        offsets = range(0, max(len(query_table), 1), _BATCH_ROWS)
        return pa.concat_tables(
            search_batch(query_table.slice(offset, _BATCH_ROWS)) for offset in offsets
        )

    schema = StructType(
        [*queries.select(*query_labels).schema, *pool.select(*pool_labels).schema]
    )
    return left.cogroup(right).applyInArrow(
        search_tile, schema.add("score", "double").add("rounded", "double")
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    matrix = values.reshape(len(vectors), len(values) // max(len(vectors), 1))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_score_batches(
    left: np.ndarray, right: np.ndarray, scores_per_batch: int = _SCORES_IN_MEMORY
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the row offset and float32 scores for each batch of ``left @ right.T``. Rows must be unit vectors."""
    left = left.astype(np.float32)
    right = right.astype(np.float32)
    batch_size = max(_MIN_ROWS_PER_PRODUCT, scores_per_batch // len(right))
    for offset in range(0, len(left), batch_size):
        yield offset, left[offset : offset + batch_size] @ right.T


def _top_k_matches(
    queries: np.ndarray, pool: pa.ChunkedArray, tie_rank: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return query indexes, pool indexes and scores of each query's top ``k``, breaking ties by lowest ``tie_rank``."""

    def select_top_k(
        query_idx: np.ndarray, pool_idx: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort(
            (tie_rank[pool_idx], -scores.round(SCORE_DECIMALS), query_idx)
        )
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return query_idx[top_k], pool_idx[top_k], scores[top_k]

    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for block, active_idx, lower_bounds in _iter_candidate_blocks(queries, pool, k):
        query_vectors = queries[active_idx]
        pool_vectors = _normalize_rows(pool[block])
        for query_idx, pool_idx in _iter_candidate_pairs(
            query_vectors, pool_vectors, k, lower_bounds
        ):
            scores = np.einsum(
                "ij,ij->i", query_vectors[query_idx], pool_vectors[pool_idx]
            )
            matches.append(
                select_top_k(active_idx[query_idx], block.start + pool_idx, scores)
            )
    query_idx, pool_idx, scores = map(np.concatenate, zip(*matches))
    return (
        select_top_k(query_idx, pool_idx, scores)
        if np.bincount(query_idx).max(initial=0) > k
        else (query_idx, pool_idx, scores)
    )


def _iter_candidate_blocks(
    queries: np.ndarray, pool: pa.ChunkedArray, k: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each pool block, the indexes of queries that may have a top-``k`` match in it, and their score bounds.

    The k-th highest block maximum is a lower bound on a query's top k scores, so each query needs only about k blocks.
    If pruning would save too little to justify computing the maxima, the whole pool is treated as one block.
    """
    if not len(queries) or not len(pool):
        return
    blocks = [
        slice(offset, offset + _STRETCH_ROWS)
        for offset in range(0, len(pool), _STRETCH_ROWS)
    ]
    if len(blocks) < 4 * k:
        yield slice(0, None), np.arange(len(queries)), np.full(
            len(queries), -np.inf, np.float32
        )
        return
    query_batches = np.array_split(
        queries, math.ceil(len(queries) * _STRETCH_ROWS / _SCORES_IN_CACHE)
    )
    query_batches = [batch.T.astype(np.float32, order="C") for batch in query_batches]
    block_maxima = np.empty((len(blocks), len(queries)), np.float32)
    for block_idx, block in enumerate(blocks):
        block_maxima[block_idx] = _max_scores(
            _normalize_rows(pool[block]), query_batches
        )
    lower_bounds = np.sort(block_maxima, axis=0)[-k].copy()
    for block, block_max in zip(blocks, block_maxima):
        active_idx = np.flatnonzero(
            block_max >= lower_bounds - _score_tolerance(queries)
        )
        yield block, active_idx, lower_bounds[active_idx]


def _max_scores(pool: np.ndarray, query_batches: list[np.ndarray]) -> np.ndarray:
    """Return each query's maximum float32 score. Each matrix in ``query_batches`` has one query per column."""
    # NumPy reduces a few long chunks faster than many short rows. The chunks are padded with repeated rows.
    chunks = np.resize(
        pool.astype(np.float32), (8, math.ceil(len(pool) / 8), pool.shape[1])
    )
    return np.concatenate(
        [(chunks @ batch).max(axis=0).max(axis=0) for batch in query_batches]
    )


def _iter_candidate_pairs(
    queries: np.ndarray, pool: np.ndarray, k: int, tile_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and pool indexes guaranteed to include every top-``k`` match that lies in ``pool``.

    The k-th highest maximum over disjoint blocks of ``pool`` is a lower bound on a query's top k scores. A pair is
    pruned if it scores below that bound, or the one in ``tile_bounds``, by more than the tolerance.
    """
    block_starts = np.linspace(
        0, len(pool), min(len(pool), 8 * k), endpoint=False
    ).astype(np.int64)
    for offset, scores in _iter_score_batches(queries, pool, _SCORES_IN_CACHE):
        local_bounds = np.sort(np.maximum.reduceat(scores, block_starts, axis=1))[
            :, -min(k, len(block_starts))
        ]
        thresholds = np.maximum(
            local_bounds, tile_bounds[offset : offset + len(scores)]
        ) - _score_tolerance(pool)
        query_idx, pool_idx = np.divmod(
            np.flatnonzero(scores >= thresholds[:, None]), len(pool)
        )
        yield offset + query_idx, pool_idx


def _score_tolerance(vectors: np.ndarray) -> float:
    """Return the largest difference between two scores attributable to float32 error and ties after rounding."""
    return 2 * (10**-SCORE_DECIMALS + (vectors.shape[1] + 2) * np.finfo(np.float32).eps)
