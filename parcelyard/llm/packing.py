"""Pack tokenized documents into as few fixed-capacity training sequences as possible.

Pieces of equal length are interchangeable, so bin packing is planned on a histogram of piece lengths. The histogram
has at most ``capacity`` rows regardless of corpus size, and a single plan covers all pieces. The plan lists slot
ranges for each length; Spark numbers the pieces of each length and joins them to their slots.

Every row is packed, including duplicates and rows with a null id, and empty input yields no sequences. The pieces'
columns are preserved, except that ``sequence_id`` and ``offset`` are overwritten.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelyard.functions.columns import ColumnOrName
from parcelyard.llm.batches import ChunkFunction, chunked_udf, unflatten_bytes
from parcelyard.llm.frames import unique_column_name, sanitize_text
from parcelyard.llm.token_cache import ID_BYTES, ID_TYPE, TokenCache
from parcelyard.scratch import materialize

_WORDS_PER_INPUT = 100
_RUN_COLUMNS = (
    "length",
    "first_slot",
    "end_slot",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    df: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    word_by_word: bool = False,
    doc_id: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents longer than ``capacity`` into pieces of that size.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start`` (the piece's token offset in the document), ``length``
    and ``ids``, packed as little-endian uint32. Null or empty text yields one piece containing only ``end_id``.

    ``word_by_word`` tokenizes each distinct word once per task, which is several times faster. It produces the same
    ids only if the tokenizer drops whitespace and splits both on whitespace and between letters and punctuation.
    """
    broadcast_json = df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def make_tokenize_fn() -> ChunkFunction:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = partial(
            _encode_words if word_by_word else _encode_slices,
            Tokenizer.from_str(broadcast_json.value),
        )
        return partial(_tokenize, TokenCache(encode), end_id, word_by_word)

    tokenize_udf = chunked_udf(make_tokenize_fn, "binary")
    max_bytes = F.lit(capacity * ID_BYTES)
    tokenized_df = df.select(
        F.col(doc_id).alias("doc_id"), tokenize_udf(sanitize_text(text)).alias("all")
    )
    pieces = F.transform(
        F.sequence(F.lit(1), F.length("all"), max_bytes),
        lambda start: F.substring("all", start, max_bytes),
    )
    return tokenized_df.select(
        "doc_id", F.posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add zero-based ``sequence_id`` and ``offset`` to rows with a ``length``. Sequences are contiguous from offset 0.

    Rows of equal length are assigned slots in input order. Rows whose length is null, below 1 or above ``capacity``
    get nulls. The input is computed once and shuffled once.
    """
    spark = pieces_df.sparkSession
    meta_col, rank_col, range_col = (
        unique_column_name(pieces_df, name) for name in ("own", "rank", "slots")
    )
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).alias("length")
    # Group by both length and input partition so that frequent lengths do not cause skew.
    group_key = F.struct(length, F.spark_partition_id().alias("part")).alias("lot")
    row_id = F.monotonically_increasing_id().alias("place")
    pieces_df = materialize(
        pieces_df.withColumn(meta_col, F.struct(group_key, row_id)), "pieces"
    )

    groups_df = (
        pieces_df.groupBy(F.col(meta_col).lot.alias("lot"))
        .count()
        .withColumn("length", F.col("lot.length"))
    )
    length_counts = dict(
        groups_df.dropna(subset="length").groupBy("length").sum("count").collect()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot.part")
    )
    ranges_df = (
        groups_df.withColumn("before", cumulative_count - F.col("count"))
        .join(F.broadcast(_build_slot_ranges(spark, length_counts, capacity)), "length")
        .filter("first_slot < before + count AND before < end_slot")
        .select(F.struct("*").alias(range_col))
    )

    group_window = Window.partitionBy(F.col(meta_col).lot).orderBy(
        F.col(meta_col).place
    )
    slot_range = F.col(range_col)
    slot = slot_range.before + F.col(rank_col)
    relative_slot = slot - slot_range.first_slot
    return (
        pieces_df.withColumn(rank_col, F.row_number().over(group_window) - 1)
        .join(
            ranges_df,
            (F.col(meta_col).lot == slot_range.lot)
            & (slot >= slot_range.first_slot)
            & (slot < slot_range.end_slot),
            "left",
        )
        .withColumn(
            "sequence_id",
            slot_range.first_sequence
            + F.call_function("div", relative_slot, slot_range.per_sequence),
        )
        .withColumn(
            "offset",
            slot_range.first_offset
            + relative_slot % slot_range.per_sequence * slot_range.length,
        )
        .drop(meta_col, rank_col, range_col)
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Assemble packed pieces into training rows: ``sequence_id``, ``ids``, and ``doc_ids`` with their ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", concatenated_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (piece counts by length) and their bin counts, using the minimum bin slack heuristic.

    Removing pieces cannot make a fuller pattern possible, so each pattern is repeated while enough pieces remain.
    """
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        pattern = solve_subset_sum(remaining, capacity)
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        yield pattern, num_bins
        for length, per_bin in pattern.items():
            remaining[length] -= per_bin * num_bins
            if not remaining[length]:
                del remaining[length]


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the piece counts by length that maximize the total length without exceeding ``capacity``.

    Subset sums are tracked in a bitset, where bit n is set if a total of n is reachable. Lengths are tried in the
    order of ``length_counts`` until the bin is full. Longest-first order saves short pieces for gaps only they can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, copies in _binary_split_counts(length_counts, capacity):
        history.append((length, copies, reachable))
        reachable |= (reachable << length * copies) & capacity_mask
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    pattern = Counter()
    for length, copies, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            pattern[length] += copies
            total -= length * copies
    return pattern


def _binary_split_counts(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield each length with 1, 2, 4, ... copies and any remainder, so every usable count is the sum of a subset."""
    for length, count in length_counts.items():
        remaining = min(count, capacity // length)
        copies = 1
        while remaining > 0:
            yield length, min(copies, remaining)
            remaining, copies = remaining - copies, 2 * copies


def _build_slot_ranges(
    spark: SparkSession, length_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build one slot range per packing pattern and piece length. Slots are numbered from 0 for each length.

    Each pattern either exhausts one of its lengths or leaves under half of those pieces, too few for another bin. There
    are therefore only a few patterns per length, and the size of this table is bounded in terms of ``capacity`` alone.
    """
    ranges, next_slot, sequence_id = [], Counter(), 0
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            ranges.append(
                (
                    length,
                    next_slot[length],
                    next_slot[length] + per_bin * num_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            next_slot[length] += per_bin * num_bins
            offset += per_bin * length
        sequence_id += num_bins
    columns = np.array(ranges, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_RUN_COLUMNS, columns))))


def _encode_slices(tokenizer: Tokenizer, slices: list[bytes]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(
        [piece.decode() for piece in slices], add_special_tokens=False
    )
    return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode words in NUL-separated batches, since the tokenizer's per-input overhead exceeds the cost of a word."""
    inputs = [
        b" ".join([b" \x00 ".join(batch), b"\x00"])
        for batch in batched(words, _WORDS_PER_INPUT)
    ]
    separator_ids, *encoded = _encode_slices(tokenizer, [b"\x00", *inputs])
    ids = np.frombuffer(b"".join(encoded), ID_TYPE)
    separator_indices = np.flatnonzero(
        np.isin(ids, np.frombuffer(separator_ids, ID_TYPE))
    )
    if len(separator_indices) != len(words):
        return _encode_slices(tokenizer, words)
    offsets = np.append(0, separator_indices - np.arange(len(words))) * ID_BYTES
    return (
        unflatten_bytes(np.delete(ids, separator_indices), offsets)
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _tokenize(
    cache: TokenCache, end_id: int, word_by_word: bool, texts: pa.Array
) -> pa.Array:
    if word_by_word:
        words = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, "([A-Za-z])([.,])", r"\1 \2")
        )
        ids, word_offsets = cache.ids(words.flatten())
        offsets = word_offsets[words.offsets.to_numpy()]
    else:
        ids, offsets = cache.ids(texts)
    return unflatten_bytes(
        np.insert(ids, offsets[1:], end_id),
        (offsets + np.arange(len(offsets))) * ID_BYTES,
    )
