"""Pivot from long format (one row per category) to wide format (one column per category)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sparse_pivot_columns(
    category: str, value: str, categories: Sequence[str]
) -> list[Column]:
    """Build one column per category, with ``value`` for the row's category and 0 otherwise. Requires no shuffle."""
    return [
        F.when(F.col(category) == name, F.col(value)).otherwise(0).alias(name)
        for name in categories
    ]


def collect_categories(df: DataFrame, category: str) -> list[str]:
    """The sorted non-null values of a column. Fails if there are more than ``spark.sql.pivotMaxValues``."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values = [
        value
        for (value,) in df.select(category)
        .dropna()
        .distinct()
        .sort(category)
        .limit(limit + 1)
        .collect()
    ]
    if len(values) > limit:
        raise ValueError(
            f"{category} has more than {limit} values, too many to become columns"
        )
    return values


def pivot_mean(
    df: DataFrame, key: str, category: str, value: str, categories: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key with the mean ``value`` of each category, filling missing means with 0.

    The pivoted columns are named ``0``, ``1``, ... by their index in ``categories``, since data values may not be
    valid or unique column names.
    """
    index_map = F.create_map(
        *(
            F.lit(item)
            for index, name in enumerate(categories)
            for item in (name, index)
        )
    )
    mean = F.sum(value).cast("double") / F.count(value)
    indexed = df.withColumn("_place", F.try_element_at(index_map, F.col(category)))
    return (
        indexed.groupBy(key)
        .pivot("_place", list(range(len(categories))))
        .agg(mean)
        .fillna(0.0)
    )
