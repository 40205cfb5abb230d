"""SimHash near-duplicate detection: cluster documents whose 64-bit fingerprints are within a small Hamming distance.

Each fingerprint is embedded as the popcounts of its segments. Flipping a bit changes one count by one, so the Manhattan
distance between embeddings is a lower bound on the Hamming distance. The range join buckets embeddings into several
grids, each ignoring some dimensions, so any two points in range share a cell in at least one grid. Candidate pairs in
a cell are filtered by Manhattan distance and then verified by Hamming distance. There are no false negatives.

Identical fingerprints are deduplicated first, and oversized cells are compared in tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelyard.functions.columns import ColumnOrName, column
from parcelyard.llm.batches import sizes_to_offsets, chunked_udf
from parcelyard.llm.frames import unique_column_name, sanitize_text
from parcelyard.llm.links import UnionFind, component_ids, group_into_tiles
from parcelyard.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

# Shuffling a point into one more grid costs about as much as this many pair comparisons within a task.
_PAIRS_PER_SHUFFLED_ROW = 16
# Per-row overhead in a join's hash table, excluding the id.
_ENTRY_BYTES = 128


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, linking fingerprints within Hamming distance ``max_distance``.

    The other settings only affect performance. Larger ``segment_bits`` are less selective, as popcounts concentrate
    around their mean. ``block_rows`` is the side length of a tile, and ``broadcast_bytes`` caps a broadcast id list.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2
    block_rows: int = 2048
    broadcast_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or not 0 <= self.max_distance < FINGERPRINT_BITS // self.segment_bits
        ):
            raise ValueError(
                "Segments have 2, 4, 8 or 16 bits, and there must be more of them than max_distance"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the bitwise majority of the shingles' XXH64 hashes as a signed 64-bit integer. Tied bits are 0.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words is a single shingle, and a
        text with no words has fingerprint 0.
        """
        fingerprint_fn = partial(_compute_fingerprints, self.shingle_words)
        return chunked_udf(lambda: fingerprint_fn, "long")(
            sanitize_text(text).cast("binary")
        )

    def classes(
        self,
        docs: DataFrame,
        doc_id: ColumnOrName = "doc_id",
        text: ColumnOrName = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

        Rows are linked by text alone, even if their ids are duplicated or null. A null id is never the minimum.
        """
        fingerprints_df = self._stored_fingerprints(docs, column(doc_id), text)
        clusters_df = fingerprints_df.join(
            self._classes_of_fingerprints(fingerprints_df), "node"
        )
        return clusters_df.select(
            "doc_id", F.col("node").alias("fingerprint"), "component_id"
        )

    def deduplicate(
        self,
        docs: DataFrame,
        doc_id: ColumnOrName = "doc_id",
        text: ColumnOrName = "text",
    ) -> DataFrame:
        """Keep exactly one row per cluster, choosing the minimum id (nulls last) and preserving all columns.

        Rows to drop are identified by key. Texts are not shuffled if the key list fits in ``broadcast_bytes``, and are
        shuffled once otherwise. Only rows with the same id and text need to be grouped.
        """
        doc_id = column(doc_id)
        key_col = unique_column_name(docs, "identity")
        row_key = F.struct(
            doc_id.isNull().alias("is_null"),
            doc_id.alias("id"),
            F.xxhash64(text).alias("text"),
        )
        fingerprints_df = self._stored_fingerprints(docs, row_key, text)
        representatives_df = self._classes_of_fingerprints(fingerprints_df).select(
            "component_id", F.lit(True)
        )
        key_status_df = (
            fingerprints_df.select(
                F.col("doc_id").alias(key_col), F.lit(False).alias("is_keeper")
            )
            .union(representatives_df)
            .groupBy(key_col)
            .agg(
                F.max("is_keeper").alias("stays"),
                F.count_if(~F.col("is_keeper")).alias("copies"),
            )
        )
        duplicates_df = materialize(
            key_status_df.filter("NOT stays OR copies > 1"), "surplus"
        )

        keyed_df = docs.withColumn(key_col, row_key)
        repeated_keys_df = duplicates_df.filter("stays").select(key_col)
        deduped_df = keyed_df.join(
            self._broadcast_if_small(duplicates_df.select(key_col)),
            key_col,
            "left_anti",
        )
        if not repeated_keys_df.isEmpty():
            deduped_df = deduped_df.union(
                keyed_df.join(
                    self._broadcast_if_small(repeated_keys_df), key_col, "left_semi"
                ).dropDuplicates([key_col])
            )
        return deduped_df.drop(key_col)

    def embedding(self, fingerprint: Column) -> Column:
        """Replace each segment of the fingerprint with its unary-encoded popcount.

        With this encoding, the Manhattan distance between two embeddings equals their Hamming distance.
        """
        segment_mask = F.lit((1 << self.segment_bits) - 1).cast("long")
        unary_counts = []
        for shift in range(0, FINGERPRINT_BITS, self.segment_bits):
            popcount = F.bit_count(
                F.shiftrightunsigned(fingerprint, shift).bitwiseAND(segment_mask)
            )
            unary_counts.append(
                F.shiftleft(
                    F.call_function(
                        "shiftright", segment_mask, self.segment_bits - popcount
                    ),
                    shift,
                )
            )
        return reduce(Column.bitwiseOR, unary_counts)

    def grids(self, n_points: int) -> list[int]:
        """Return one signed bitmask per grid, selecting the dimensions that grid uses.

        Dimensions are assigned to groups round-robin, and each grid ignores ``max_distance`` groups. More groups mean
        more grids but fewer points per cell; the group count with the lowest estimated cost for ``n_points`` is used.
        """
        n_segments = FINGERPRINT_BITS // self.segment_bits
        n_ignored = self.max_distance
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_cost(n_groups: int) -> float:
            expected_neighbours = n_points * collision_prob ** (
                n_segments * (n_groups - n_ignored) / n_groups
            )
            return math.comb(n_groups, n_ignored) * (
                1 + expected_neighbours / _PAIRS_PER_SHUFFLED_ROW
            )

        n_groups = min(range(n_ignored + 1, n_segments + 1), key=estimate_cost)
        masks = [
            sum(
                1 << bit
                for bit in range(FINGERPRINT_BITS)
                if bit // self.segment_bits % n_groups not in ignored_groups
            )
            for ignored_groups in combinations(range(n_groups), n_ignored)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def _broadcast_if_small(self, keys_df: DataFrame) -> DataFrame:
        row_bytes = F.octet_length(keys_df[0].cast("string")) + _ENTRY_BYTES
        (total_bytes,) = keys_df.agg(F.sum(row_bytes)).first()
        return (
            F.broadcast(keys_df)
            if (total_bytes or 0) <= self.broadcast_bytes
            else keys_df
        )

    def _stored_fingerprints(
        self, docs: DataFrame, doc_id: Column, text: ColumnOrName
    ) -> DataFrame:
        return materialize(
            docs.select(doc_id.alias("doc_id"), self.fingerprint(text).alias("node")),
            "fingerprints",
        )

    def _classes_of_fingerprints(self, fingerprints_df: DataFrame) -> DataFrame:
        points_df = fingerprints_df.groupBy("node").agg(
            F.min("doc_id").alias("first_id")
        )
        points_df = materialize(
            points_df.withColumn("counts", self.embedding(F.col("node"))), "points"
        )
        masks = F.array(
            *(F.lit(mask).cast("long") for mask in self.grids(points_df.count()))
        )
        cell_key = F.struct(
            "mask", F.col("counts").bitwiseAND(F.col("mask")).alias("cell")
        )
        members_df = points_df.withColumn("mask", F.explode(masks)).select(
            cell_key.alias("group"), "node", "counts"
        )
        tiles_df = group_into_tiles(members_df, F.lit(self.block_rows)).agg(
            F.sort_array(F.collect_list(F.struct("is_right", "node", "counts"))).alias(
                "members"
            ),
            F.count_if(~F.col("is_right")).alias("left_size"),
        )
        edges_df = tiles_df.select("is_pair", "left_size", "members").mapInArrow(
            partial(_link_tiles, self.max_distance), "node long, root long"
        )
        return component_ids(points_df, edges_df)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        if words := text.lower().split():
            shingles = zip(
                *(words[offset:] for offset in range(min(shingle_words, len(words))))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
            majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))


def _link_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link near duplicates in all tiles of a batch at once. Each pass compares members to their next candidate, if any."""
    for batch in batches:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        nodes = members.field("node").to_numpy()
        embeddings = members.field("counts").to_numpy()
        offsets = sizes_to_offsets(sizes)
        left = np.flatnonzero(~np.asarray(members.field("is_right")))
        tile_ids = np.repeat(np.arange(len(sizes)), sizes)[left]
        right_starts = offsets[:-1] + batch["left_size"].to_numpy()
        right = np.where(
            np.asarray(batch["is_pair"])[tile_ids], right_starts[tile_ids], left + 1
        )
        end = offsets[1:][tile_ids]

        unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
        union_find = UnionFind(len(unique_nodes))
        while (has_next := right < end).any():
            left = left[has_next]
            right = right[has_next]
            end = end[has_next]
            candidates = np.flatnonzero(
                _hamming_distance(embeddings[left], embeddings[right]) <= max_distance
            )
            verified = candidates[
                _hamming_distance(nodes[left[candidates]], nodes[right[candidates]])
                <= max_distance
            ]
            union_find.link(node_indices[left[verified]], node_indices[right[verified]])
            right += 1
        roots = unique_nodes[union_find.roots()]
        yield pa.record_batch({"node": unique_nodes, "root": roots}).filter(
            pa.array(unique_nodes != roots)
        )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
