"""Near-duplicate detection for embeddings: cluster same-label vectors whose cosine similarity meets a threshold.

Unit vectors are quantized to int8 and multiplied tile by tile. If two vectors have quantization errors of norm a and
b, their dot product is off by at most a + b + ab (Cauchy-Schwarz), which is at most (a + a^2/2) + (b + b^2/2). With
this per-vector bound, the int8 product decides nearly all pairs, and only borderline pairs are recomputed in double
precision. The result is exact.

Compute cost is quadratic in the number of distinct vectors per label, so use cluster ids as labels on a large corpus.
Per-task memory and output size do not grow quadratically.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column
from parcelyard.llm.links import UnionFind, component_ids, group_into_tiles
from parcelyard.operators.joins import join_lookup
from parcelyard.scratch import materialize

_INT8_MAX = 127
# Exceeds the floating-point error of rescaling an integer dot product to a cosine in single precision.
_ROUNDING_TOLERANCE = 1e-6
_BLOCK_COMPONENTS = 1 << 22
_STRIP_CELLS = 1 << 20


def cluster_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.98,
    vec_id: ColumnOrName = "vec_id",
    embedding: ColumnOrName = "embedding",
    label: ColumnOrName = "label",
    block_rows: int = 16384,
) -> DataFrame:
    """Cluster near-duplicates, returning only ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` counts the other rows with the same label and a cosine similarity of at least ``threshold``; exact
    duplicates always count. ``component_id`` is the minimum id in the row's connected component. ``kept`` is true if
    that is the row's own id, and is always false for a null id. A row has no links if its label is null, or if its
    vector is null, empty, all zeros or has a null or non-finite element. Vectors of different dimensions never link.

    ``block_rows`` is the side length of a tile, reduced for high-dimensional vectors. It only affects performance.
    """
    vector, label = column(embedding), column(label)
    content = F.when(
        label.isNotNull() & _is_finite_nonzero(vector),
        F.struct(label.alias("label"), vector.alias("vector")),
    )
    keyed_df = df.select(column(vec_id).alias("vec_id"), content.alias("content"))

    distinct_df = keyed_df.groupBy("content").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    indexed_df = distinct_df.dropna(subset="content").withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes_df = materialize(indexed_df, "vectors")

    group_key = F.struct("content.label", F.size("content.vector").alias("width"))
    members_df = nodes_df.select(
        group_key.alias("group"), "node", "copies", "content.vector"
    )
    block_size = F.least(
        F.lit(block_rows), F.ceil(_BLOCK_COMPONENTS / F.col("group.width"))
    )
    compare = partial(_compare_tile, threshold)
    links_df = group_into_tiles(members_df, block_size).applyInArrow(
        lambda tile: compare(tile), "node long, root long, partners long"
    )
    links_df = materialize(links_df, "vector-links")

    degrees_df = links_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    clusters_df = nodes_df.join(
        component_ids(nodes_df, links_df.select("node", "root")), "node"
    ).join(degrees_df, "node", "left")
    component_id = F.coalesce("component_id", "vec_id")
    return join_lookup(keyed_df, clusters_df, {"content": "content"}).select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("partners", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


class QuantizedVectors:
    """Normalized vectors quantized to int8 ``codes`` with ``scales``, plus each vector's term of the error bound."""

    def __init__(self, vectors: np.ndarray):
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self._exact = np.ldexp(vectors.astype(np.float64), -exponents)
        self._norms = np.sqrt(np.einsum("ij,ij->i", self._exact, self._exact))
        step_sizes = np.abs(self._exact).max(axis=1, keepdims=True) / _INT8_MAX
        self.codes = np.rint(self._exact / step_sizes).astype(np.int8)
        self.scales = (step_sizes[:, 0] / self._norms).astype(np.float32)
        residual_norms = (
            np.linalg.norm(self._exact - self.codes * step_sizes, axis=1) / self._norms
        )
        self.errors = (
            residual_norms + residual_norms**2 / 2 + _ROUNDING_TOLERANCE
        ).astype(np.float32)

    def links(
        self, threshold: float, split: int | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs that meet ``threshold``. If ``split`` is given, only yield pairs that span it."""
        num_vectors, dim = self.codes.shape
        # NumPy has no fast int8 matmul, so use a float type that represents every sum exactly.
        codes = self.codes.astype(
            np.float32 if dim * _INT8_MAX**2 < 1 << 24 else np.float64
        )
        left_size = num_vectors if split is None else split
        strip_rows = max(1, _STRIP_CELLS // num_vectors)
        for start in range(0, left_size, strip_rows):
            rows = slice(start, min(start + strip_rows, left_size))
            cols = slice(start if split is None else split, num_vectors)
            upper_bounds = codes[rows] @ codes[cols].T
            upper_bounds *= self.scales[cols]
            upper_bounds *= self.scales[rows, None]
            upper_bounds += self.errors[cols]
            upper_bounds += self.errors[rows, None]
            candidates = np.flatnonzero(upper_bounds >= threshold)
            left, right = np.unravel_index(candidates, upper_bounds.shape)
            left = left + rows.start
            right = right + cols.start
            lower_bounds = upper_bounds.take(candidates) - 2 * (
                self.errors[left] + self.errors[right]
            )
            is_match = left < right
            borderline = np.flatnonzero(is_match & (lower_bounds < threshold))
            for batch in np.array_split(
                borderline, 1 + len(borderline) * dim // _STRIP_CELLS
            ):
                is_match[batch] = self._cosines(left[batch], right[batch]) >= threshold
            yield left[is_match], right[is_match]

    def _cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self._exact[left], self._exact[right]) / (
            self._norms[left] * self._norms[right]
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each linked node's union-find root and neighbour count (including exact duplicates) within this tile."""
    tile = tile.sort_by("is_right")
    nodes = tile["node"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    split = (
        np.count_nonzero(~tile["is_right"].to_numpy())
        if tile["is_pair"][0].as_py()
        else None
    )

    union_find = UnionFind(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    for left, right in QuantizedVectors(vectors).links(threshold, split):
        np.add.at(degrees, left, row_counts[right])
        np.add.at(degrees, right, row_counts[left])
        union_find.link(left, right)
    return pa.table(
        {"node": nodes, "root": nodes[union_find.roots()], "partners": degrees}
    ).filter(degrees > 0)
