import random
import statistics
from decimal import Decimal

import pytest

from parcelyard.operators.ranking import (
    exact_median,
    last_row,
    get_latest_rows,
    with_global_row_number,
)
from parcelyard.operators.reshape import collect_categories, pivot_mean
from tests.support import assert_rows_equal


def test_latest_rows_keep_ties_and_drop_null_keys_and_times(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("a", 2, None),
        ("b", None, "y"),
        (None, 3, "z"),
    ]
    latest_df = get_latest_rows(
        spark.createDataFrame(rows, "key string, time int, value string"),
        ["key"],
        "time",
    )
    assert_rows_equal(latest_df, rows[1:4])


def test_last_row_returns_entire_row_including_nulls(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "alone"),
    ]
    df = spark.createDataFrame(rows, "key string, time int, id int, value string")
    assert_rows_equal(last_row(df, ["key"], ["time", "id"]), rows[2:])


@pytest.mark.parametrize("size", [0, 3, 500])
def test_rows_are_numbered_without_gaps_across_partitions(spark, configure, size):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = random.Random(size).sample(range(10_000), size)
    numbered_df = with_global_row_number(
        spark.createDataFrame([(value,) for value in values], "value int"),
        ["value"],
        "number",
    )
    assert_rows_equal(
        numbered_df,
        [(value, row_number) for row_number, value in enumerate(sorted(values), 1)],
    )


def test_exact_median_matches_statistics_median(spark):
    rng = random.Random(5)
    groups = {
        key: [float(rng.randrange(6)) for _ in range(key % 9 + 1)] for key in range(60)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(99, None)]
    medians_df = exact_median(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value"
    )
    assert_rows_equal(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_pivot_averages_values_per_cell_and_fills_missing_with_zero(spark):
    rows = [
        ("w", "a", Decimal(10)),
        ("w", "a", Decimal(30)),
        ("w", "A", Decimal(1)),
        ("v", "b.c", Decimal(-2)),
    ]
    df = spark.createDataFrame(rows, "key string, kind string, amount decimal(18,2)")
    categories = collect_categories(df, "kind")
    assert categories == ["A", "a", "b.c"]
    assert_rows_equal(
        pivot_mean(df, "key", "kind", "amount", categories),
        [("w", 1.0, 20.0, 0.0), ("v", 0.0, 0.0, -2.0)],
    )


def test_too_many_categories_raises_instead_of_truncating(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValueError, match="more than 3"):
        collect_categories(spark.range(4), "id")
