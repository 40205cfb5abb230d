import random

from pyspark.sql import functions as F

from parcelyard.operators.maintenance import (
    collapse_batches,
    delete_matching,
    replace_by_key,
    update_from,
)
from tests.support import assert_rows_equal

SCHEMA = "key int, value string"


def test_replace_by_key_replaces_all_matching_rows_and_keeps_null_keys(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], SCHEMA
    )
    batch_df = spark.createDataFrame(
        [(1, "x"), (3, "y"), (3, "y"), (None, "z")], SCHEMA
    )
    expected = [(2, "c"), (None, "d"), (1, "x"), (3, "y"), (3, "y"), (None, "z")]
    assert_rows_equal(replace_by_key(target_df, batch_df, ["key"]), expected)


def test_replayed_batch_replaces_only_its_own_null_key_rows(spark):
    target_df = spark.createDataFrame(
        [(None, "monday"), (None, "tuesday"), (1, "tuesday")], SCHEMA
    )
    batch_df = spark.createDataFrame([(None, "tuesday")], SCHEMA)
    expected = [(None, "monday"), (None, "tuesday"), (1, "tuesday")]
    assert_rows_equal(
        replace_by_key(target_df, batch_df, ["key"], batch_column="value"), expected
    )


def test_collapse_batches_matches_applying_batches_sequentially(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, *range(25)]), rng.randrange(5), rng.randrange(2))
        for _ in range(120)
    ]
    expected = []
    for batch_id in range(5):
        batch = [row for row in rows if row[1] == batch_id]
        keys = {key for key, _, _ in batch} - {None}
        expected = [row for row in expected if row[0] not in keys] + batch
    assert_rows_equal(
        collapse_batches(
            spark.createDataFrame(rows, "key int, night int, value int"),
            ["key"],
            "night",
        ),
        expected,
    )


def test_update_uses_max_matching_value_even_if_null_and_preserves_row_count(spark):
    target_df = spark.createDataFrame(
        [(1, "old"), (1, "old"), (2, "old"), (3, "old"), (None, "old")], SCHEMA
    )
    source_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")], SCHEMA
    )
    assert_rows_equal(
        update_from(target_df, source_df, ["key"]),
        [(1, "b"), (1, "b"), (2, None), (3, "old"), (None, "old")],
    )


def test_delete_requires_both_key_match_and_condition(spark):
    target_df = spark.createDataFrame(
        [(1, "go"), (1, "stay"), (1, None), (2, "go"), (None, "go")], SCHEMA
    )
    source_df = spark.createDataFrame([(1, ""), (1, ""), (None, "")], SCHEMA)
    remaining_df = delete_matching(
        target_df, source_df, ["key"], F.col("value") == "go"
    )
    assert_rows_equal(remaining_df, [(1, "stay"), (1, None), (2, "go"), (None, "go")])
