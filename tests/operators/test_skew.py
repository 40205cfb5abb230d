"""Joins on a hot key must qualify for AQE skew join optimization, even when Spark is not allowed to add a shuffle."""

import pytest
from pyspark.sql import functions as F

from parcelyard.operators.joins import join_lookup, aggregate_by_keys, semi_join
from parcelyard.operators.maintenance import (
    collapse_batches,
    delete_matching,
    replace_by_key,
    update_from,
)
from parcelyard.operators.ranking import get_latest_rows

AQE_SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}

OPERATIONS = {
    "lookup in a summary": lambda df: join_lookup(
        df, aggregate_by_keys(df, ["key"], F.count("*")), {"key": "key"}
    ),
    "summary of a join": lambda df: aggregate_by_keys(
        df.join(aggregate_by_keys(df, ["key"]), "key"), ["key"], F.max("text")
    ),
    "rows with keys": lambda df: semi_join(df, df.select("key")),
    "latest rows": lambda df: get_latest_rows(df, ["key"], "time"),
    "collapse": lambda df: collapse_batches(df, ["key"], "time"),
    "replace": lambda df: replace_by_key(df, df, ["key"]),
    "update": lambda df: update_from(df, df.select("key", "time"), ["key"]),
    "delete": lambda df: delete_matching(df, df, ["key"], F.col("text") > "8"),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_aqe_splits_skewed_partition(spark, configure, capsys, name):
    configure(AQE_SKEW_JOIN_CONFIG)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    text = F.sha2(F.col("id").cast("string"), 256)
    skewed_df = spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), (key % 2).alias("time"), text.alias("text")
    )
    result_df = OPERATIONS[name](skewed_df)
    result_df.toArrow()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out
