"""Cache the token ids of short text slices, since most slices in a corpus are duplicates."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from parcelyard.llm.batches import flatten_bytes

# Token ids are serialized as packed little-endian unsigned 32-bit integers, the format that training jobs memory-map.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

_ENTRY_OVERHEAD_BYTES = 150


class TokenCache:
    """Memoizes ``encode``, which returns the packed token ids of each slice, so that it runs only on cache misses.

    The cache is cleared once it exceeds ``max_bytes``; frequent slices quickly repopulate it.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], max_bytes: int = 96 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def ids(self, slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all slices, and the slice offsets into that array."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        dict_array = slices.cast(pa.binary()).dictionary_encode()
        unique_slices = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, unique_slices))
        if miss_positions := [
            position for position, ids in enumerate(packed) if ids is None
        ]:
            uncached = [unique_slices[position] for position in miss_positions]
            encoded = self._encode(uncached)
            for position, ids in zip(miss_positions, encoded):
                packed[position] = ids
            self._known.update(zip(uncached, encoded))
            self._bytes += (
                sum(map(len, uncached))
                + sum(map(len, encoded))
                + _ENTRY_OVERHEAD_BYTES * len(uncached)
            )
        data, offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(dict_array.indices)
        )
        return data.view(ID_TYPE), offsets // ID_BYTES
