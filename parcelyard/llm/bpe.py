"""Byte-level BPE encoding and decoding, using a rank file in the tiktoken format.

Each row is encoded independently and without truncation, so duplicate texts get the same ids and empty input gives
empty output. Input columns that share a name with an output column are overwritten; all others are preserved.
"""

import base64
import heapq
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column
from parcelyard.llm.batches import (
    ChunkFunction,
    sizes_to_offsets,
    chunked_udf,
    unflatten_bytes,
    flatten_bytes,
)
from parcelyard.llm.frames import sanitize_text
from parcelyard.llm.pretokenizer import Pretokenizer
from parcelyard.llm.token_cache import ID_BYTES, ID_TYPE, TokenCache

Ranks = Mapping[bytes, int]

_NO_RANK = np.iinfo(ID_TYPE).max
# Slices up to this length use the vectorized merge. Longer ones use a heap to avoid quadratic time.
_SHORT_SLICE_BYTES = 48


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a file with one base64 token and its rank per line. The file only needs to exist on the driver."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    df: DataFrame, ranks: Ranks, text: ColumnOrName = "text", round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, packed as little-endian uint32, and ``offsets``, the starting byte offset of each token.

    There are no special tokens, and ``ranks`` must contain all 256 single-byte tokens. Null or empty text yields no
    tokens. Pairs of equal rank are merged leftmost first. With ``round_trip``, the ids are also decoded into the
    binary column ``decoded`` in the same pass. No shuffle is required.
    """
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(dict(ranks))
    fields = {"ids": "binary", "offsets": "array<int>"} | (
        {"decoded": "binary"} if round_trip else {}
    )

    def make_encode_fn() -> ChunkFunction:
        return partial(Encoder(broadcast_ranks.value).encode, round_trip=round_trip)

    encoded = chunked_udf(make_encode_fn, ", ".join(map(" ".join, fields.items())))(
        sanitize_text(text)
    )
    return df.withColumns({name: encoded[name] for name in fields})


def decode(df: DataFrame, ranks: Ranks, ids: ColumnOrName = "ids") -> DataFrame:
    """Decode packed ``ids`` into the binary column ``decoded``. Null gives empty bytes; unknown ids raise an error."""
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(dict(ranks))
    decode_udf = chunked_udf(lambda: Decoder(broadcast_ranks.value).decode, "binary")
    return df.withColumn("decoded", decode_udf(F.coalesce(column(ids), F.lit(b""))))


def decode_range(
    text: ColumnOrName, offsets: ColumnOrName, start_token: Column, end_token: Column
) -> Column:
    """Return the bytes of tokens ``[start_token, end_token)`` by slicing the source text at the stored offsets."""
    text_bytes = sanitize_text(text).cast("binary")
    start, stop = (
        F.coalesce(F.get(offsets, index), F.length(text_bytes))
        for index in (start_token, end_token)
    )
    return F.substring(text_bytes, start + 1, stop - start)


class Decoder:
    """Decodes packed token ids to bytes."""

    def __init__(self, ranks: Ranks):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            list(map(tokens_by_rank.get, range(max(tokens_by_rank) + 1))),
            pa.large_binary(),
        )
        self.token_bytes = np.diff(flatten_bytes(self._tokens)[1])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, row_offsets = flatten_bytes(packed_ids)
        ids = data.view(ID_TYPE)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("A token id is not in the vocabulary")
        decoded, token_offsets = flatten_bytes(tokens)
        return unflatten_bytes(decoded, token_offsets[row_offsets // ID_BYTES])


class Encoder:
    """Pretokenizes texts into slices and applies BPE merges to the slices that are not already cached."""

    def __init__(self, ranks: Ranks):
        self._pretokenizer = Pretokenizer()
        self._cache = TokenCache(PairMerger(ranks).merge)
        self._decoder = Decoder(ranks)

    def encode(self, texts: pa.Array, round_trip: bool = False) -> pa.StructArray:
        data, text_offsets = flatten_bytes(texts)
        slice_offsets = self._pretokenizer.slice_bounds(texts)
        ids, slice_id_offsets = self._cache.ids(unflatten_bytes(data, slice_offsets))
        text_id_offsets = slice_id_offsets[np.searchsorted(slice_offsets, text_offsets)]
        starts = sizes_to_offsets(self._decoder.token_bytes.take(ids))[:-1] - np.repeat(
            text_offsets[:-1], np.diff(text_id_offsets)
        )
        fields = {
            "ids": unflatten_bytes(ids, text_id_offsets * ID_BYTES),
            "offsets": pa.ListArray.from_arrays(
                text_id_offsets.astype(np.int32), starts.astype(np.int32)
            ),
        }
        if round_trip:
            fields["decoded"] = self._decoder.decode(fields["ids"])
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class PairMerger:
    """Repeatedly merges the adjacent pair that forms the lowest-rank token, until no mergeable pair remains."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks
        self._byte_ranks = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int64
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        # The index lookup returns -1 for an unmergeable pair, which selects the trailing _NO_RANK sentinel.
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK], np.int64)

    def merge(self, slices: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each slice."""
        packed_ids = np.empty(len(slices), object)
        indices_by_length = defaultdict(list)
        for index, piece in enumerate(slices):
            if piece in self._ranks:
                packed_ids[index] = self._ranks[piece].to_bytes(ID_BYTES, "little")
            elif len(piece) > _SHORT_SLICE_BYTES:
                packed_ids[index] = np.array(self._merge_long(piece), ID_TYPE).tobytes()
            else:
                indices_by_length[len(piece)].append(index)

        # Each merge shortens a row by one, so merged rows can be batched with the slices that are one byte shorter.
        max_length = max(indices_by_length, default=0)
        indices = np.zeros(0, np.int64)
        rows = np.zeros((0, max_length), np.int64)
        for width in range(max_length, 0, -1):
            slice_bytes = np.frombuffer(
                b"".join(map(slices.__getitem__, indices_by_length[width])), np.uint8
            )
            indices = np.append(indices, np.array(indices_by_length[width], np.int64))
            rows = np.vstack([rows, self._byte_ranks[slice_bytes].reshape(-1, width)])
            can_merge, merged_rows = self._merge_once(rows)
            finished_rows = (
                rows[~can_merge].astype(ID_TYPE).view(f"V{width * ID_BYTES}")
            )
            packed_ids[indices[~can_merge]] = finished_rows.ravel().astype(object)
            indices, rows = indices[can_merge], merged_rows
        return packed_ids.tolist()

    def _merge_once(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the rows with a mergeable pair, and those rows with their lowest-rank pair merged."""
        num_rows, width = rows.shape
        ranks = np.full(rows.shape, _NO_RANK)
        pair_indices = self._pairs.get_indexer(
            (rows[:, :-1] << 32 | rows[:, 1:]).ravel()
        )
        ranks[:, :-1] = self._pair_ranks[pair_indices].reshape(num_rows, width - 1)
        merge_positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(num_rows), merge_positions]
        can_merge = min_ranks != _NO_RANK
        rows = rows[can_merge]
        merge_positions = merge_positions[can_merge]
        merged_rows = np.where(
            np.arange(width - 1) < merge_positions[:, None], rows[:, :-1], rows[:, 1:]
        )
        merged_rows[np.arange(len(merge_positions)), merge_positions] = min_ranks[
            can_merge
        ]
        return can_merge, merged_rows

    def _merge_long(self, piece: bytes) -> list[int]:
        size = len(piece)
        # Linked list indexed by token start: the token's end and the previous token's start. Other bytes have end 0.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(ends[:size])
            if end
        ]
