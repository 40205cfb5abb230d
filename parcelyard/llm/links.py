"""Shared utilities for near-duplicate detection: bounded-size tiles, spanning forests and connected component ids.

Groups of any size are compared tile by tile within tasks. Instead of emitting every matching pair, a task emits a
spanning forest with the same connectivity, which has fewer edges than the tile has nodes.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from parcelyard.operators.graphs import connected_components
from parcelyard.operators.joins import aggregate_by_keys
from parcelyard.scratch import materialize


def group_into_tiles(members_df: DataFrame, block_rows: Column) -> GroupedData:
    """Group rows with ``group`` and ``node`` columns into tiles, so each pair in a group is compared in one tile.

    Each group is hash-partitioned into blocks of about ``block_rows`` rows. A tile is either a single block to compare
    with itself, or two blocks, distinguished by ``is_right``, to compare with each other. The last grouping column,
    ``is_pair``, is true for two-block tiles. Singleton groups are dropped.
    """
    group_sizes_df = aggregate_by_keys(
        members_df, ["group"], F.count("*").alias("size")
    ).filter("size > 1")
    num_blocks = F.ceil(F.col("size") / block_rows)
    block_id = F.pmod(F.xxhash64("node"), num_blocks)
    other_block_id = F.col("other")
    return (
        members_df.join(group_sizes_df, "group")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            *members_df.columns,
            (
                F.least(block_id, other_block_id) * num_blocks
                + F.greatest(block_id, other_block_id)
            ).alias("tile"),
            (block_id != other_block_id).alias("is_pair"),
            (block_id > other_block_id).alias("is_right"),
        )
        .groupBy("group", "tile", "is_pair")
    )


def component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component_id``, the minimum ``first_id`` reachable via the two-column ``edges_df``.

    The result is materialized so that it carries no partitioning, which lets Spark split a skewed join on a hot node.
    """
    nodes_df = nodes_df.select("node", "first_id")
    components_df = connected_components(edges_df)
    min_ids_df = aggregate_by_keys(
        components_df.join(nodes_df, "node"),
        ["component"],
        F.min("first_id").alias("component_id"),
    )
    connected_df = components_df.join(min_ids_df, "component").select(
        "node", "component_id"
    )
    return materialize(
        connected_df.union(nodes_df.join(components_df, "node", "left_anti")),
        "component-ids",
    )


class UnionFind:
    """Vectorized union-find over node indices. Memory scales with the number of nodes rather than edges."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._waiting: list[np.ndarray] = []
        self._waiting_links = 0

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        roots_differ = self._roots[left] != self._roots[right]
        self._waiting.append(np.stack([left[roots_differ], right[roots_differ]]))
        self._waiting_links += np.count_nonzero(roots_differ)
        if self._waiting_links > len(self._roots):
            self.roots()

    def roots(self) -> np.ndarray:
        """Apply the buffered edges and return the minimum index in each node's connected component."""
        edges = np.hstack([np.zeros((2, 0), np.int64), *self._waiting])
        self._waiting, self._waiting_links = [], 0
        while edges.size:
            edges = self._roots[edges]
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(self._roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
        return self._roots
