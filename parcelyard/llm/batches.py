"""Vectorized processing of text columns, in chunks sized independently of Spark's batch settings."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 12

ChunkFunction = Callable[[pa.Array], pa.Array]


def chunked_udf(
    make_chunk_fn: Callable[[], ChunkFunction], return_type: str
) -> Callable[[Column], Column]:
    """Build a chunked Arrow UDF for a non-null string or binary column. Each task calls ``make_chunk_fn`` once."""

    @F.arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = None
        for batch in batches:
            chunk_fn = chunk_fn or make_chunk_fn()
            yield from map(chunk_fn, iter_chunks(batch))

    return map_chunks


def iter_chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``CHUNK_ROWS`` rows and ``max_bytes``. An oversized value is yielded alone."""
    _, offsets = flatten_bytes(values)
    start = 0
    while start < len(values):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
            - 1
            - start
        )
        num_rows = min(max(int(rows_within_limit), 1), CHUNK_ROWS)
        yield values.slice(start, num_rows)
        start += num_rows


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all values, and the ``len(values) + 1`` offsets into it."""
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_codepoints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and the offsets that delimit each text."""
    data, _ = flatten_bytes(texts)
    codepoints = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return codepoints, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and suffix to each text so that adjacent texts stay separated when flattened."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    sums[..., non_empty] = np.add.reduceat(values, offsets[non_empty], axis=-1)
    return sums


def map_codepoints(
    codepoints: np.ndarray, char_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Map code points through ``char_fn``, evaluating it only on the distinct characters present."""
    counts = np.bincount(codepoints)
    distinct_codepoints = np.flatnonzero(counts)
    mapped_values = np.asarray(
        char_fn(pa.array(list(map(chr, distinct_codepoints)), pa.string()))
    )
    lookup_table = np.zeros(len(counts), mapped_values.dtype)
    lookup_table[distinct_codepoints] = mapped_values
    return lookup_table.take(codepoints)
