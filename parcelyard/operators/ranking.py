"""Compute latest rows, top-k rows, row numbers and medians without shuffling a whole group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelyard.operators.joins import aggregate_by_keys
from parcelyard.scratch import materialize


def last_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key when sorted by ``order_by``. Each task shuffles only one candidate per key."""
    value_columns = [name for name in df.columns if name not in keys]
    last_values = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return (
        df.groupBy(*keys).agg(last_values).select(*keys, "_last.*").select(*df.columns)
    )


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Return each key's latest rows by ``time_column``, keeping ties and duplicates but dropping null keys and times.

    Uses a join because, unlike a rank window, Spark can split it when one key has a very large number of tied rows.
    """
    latest = aggregate_by_keys(df, keys, F.max(time_column).alias(time_column))
    return df.join(latest, [*keys, time_column], "left_semi").select(*df.columns)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with a 1-based row number in ``rank_column``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, using a parallel sort and per-partition offsets."""
    indexed = df.orderBy(*order_by).withColumns(
        {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    )
    indexed = materialize(indexed, "numbered")
    partitions = sorted(
        indexed.groupBy("_part")
        .agg(F.min("_id").alias("first"), F.count("*").alias("rows"))
        .collect()
    )
    starts = accumulate((partition.rows for partition in partitions), initial=1)
    offsets = {
        partition["_part"]: start - partition.first
        for partition, start in zip(partitions, starts)
    }
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return indexed.withColumn(
        output_column, F.col("_id") + F.get(offset_array, "_part")
    ).drop("_part", "_id")


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact median of the non-null values per key, averaging the middle two for an even count.

    The median is computed from a histogram, so a task sees each distinct value of a group once, whatever its frequency.
    """
    histogram = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_rows"))
    )
    window = Window.partitionBy(*keys)
    cumulative = F.sum("_rows").over(window.orderBy(column))
    total = F.sum("_rows").over(window)
    is_middle = (2 * cumulative >= total) & (2 * (cumulative - F.col("_rows")) <= total)
    return (
        histogram.withColumn("_middle", is_middle)
        .filter("_middle")
        .groupBy(*keys)
        .agg(F.avg(column).alias(column))
    )
