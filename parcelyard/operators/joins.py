"""Joins that tolerate skewed keys.

Only the bounded-size Bloom filter has a broadcast hint. Elsewhere, Spark broadcasts a side if it is small enough, and
otherwise splits skewed partitions at run time.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelyard.functions.columns import ColumnOrName, all_of, any_of, column

_SERIES_CHARACTERS, _MAX_RANGES = 2, 64
_FILTER_WORDS, _BITS_PER_KEY = 1 << 19, 4


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the given aggregates, if any, without blocking skew join optimization.

    Spark splits a skewed join only if it is free to choose the partitioning of both sides. A plain ``groupBy`` on the
    join keys, before or after the join, would constrain it. Grouping by a struct of the keys does not.
    """
    key_struct = F.struct(*keys).alias("_key")
    grouped = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return grouped.select("_key.*", *grouped.columns[1:])


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, ColumnOrName],
    only_if: Column | None = None,
) -> DataFrame:
    """Left join the non-key columns of ``lookup``; ``on`` maps each of its key columns to an expression on ``df``.

    A row is repeated for each match. The added columns are null if it has no match, a null key, or fails ``only_if``.
    """
    aliases = {key: f"_lookup_{key}" for key in on}
    keys_match = all_of(
        column(value) == F.col(aliases[key]) for key, value in on.items()
    )
    condition = keys_match if only_if is None else keys_match & only_if
    return df.join(lookup.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys: DataFrame, are_distinct: bool = False) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return _filter_by_keys(df, keys if are_distinct else keys.distinct(), "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, are_distinct: bool = False) -> DataFrame:
    """Return the rows with no null-safe match in ``keys``, the complement of ``semi_join``."""
    return _filter_by_keys(df, keys if are_distinct else keys.distinct(), "left_anti")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible null-safe matches of ``keys`` and definite non-matches.

    Only the possible matches then need an exact join. Rows with the same key stay together. The split uses a
    bounded-size Bloom filter, so it has false positives, which are rare until ``keys`` has many millions of rows.
    """
    # Equal values have equal hashes only if they share a type, and collated strings may hash differently even then.
    schema = df.select(*keys.columns).union(keys).schema
    key_cols = [
        F.col(key.name).cast(key.dataType)
        for key in schema
        if "collate" not in key.dataType.simpleString()
    ]
    key_hash = F.xxhash64(F.lit(0), *key_cols)
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def key_range_filter(keys: DataFrame) -> Column:
    """Build a range predicate covering the first column of ``keys``, so Parquet statistics can prune most old files.

    String keys such as waybill numbers are issued sequentially within a prefix, so each prefix gets its own range.
    Prefixes beyond the first ``_MAX_RANGES`` share the last range.
    """
    key = keys.schema[0]
    value = F.col(key.name)
    series = (
        F.left(value, F.lit(_SERIES_CHARACTERS))
        if isinstance(key.dataType, StringType)
        else value.isNotNull()
    )
    bounds = keys.groupBy(series.alias("series")).agg(
        F.min(value).cast("string"), F.max(value).cast("string")
    )
    predicates = [F.lit(False)]
    for range_no, (_, low, high) in enumerate(
        bounds.orderBy("series").limit(_MAX_RANGES).collect(), start=1
    ):
        lower_check = (
            value.isNull() if low is None else value >= F.lit(low).cast(key.dataType)
        )
        is_open_ended = low is None or range_no == _MAX_RANGES
        predicates.append(
            lower_check
            if is_open_ended
            else lower_check & (value <= F.lit(high).cast(key.dataType))
        )
    return any_of(predicates)


def semi_join_with_pruning(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on the single column of ``keys``, which must be distinct, skipping files outside the key ranges."""
    return df.filter(key_range_filter(keys)).join(keys, keys.columns, "left_semi")


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    aliased = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    return df.join(
        aliased,
        all_of(
            F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
        ),
        how,
    )
