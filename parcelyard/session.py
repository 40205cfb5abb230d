"""SparkSession factory with the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import parcelyard

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to broadcast small inputs and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Nightly runs and micro-batches reuse their query plans, which together exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "parcelyard", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``extra_conf`` extends and overrides the default configuration."""
    register_pickle_by_value_modules()
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(extra_conf or {})})
        .getOrCreate()
    )


def register_pickle_by_value_modules() -> None:
    """Pickle this package's Python task functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(parcelyard)
