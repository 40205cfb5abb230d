"""Clean every booking report on arrival, including late files. The nightly job reads only the latest report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.plans.reports.booking import BOOKING_FORMAT, clean_bookings
from parcelyard.plans.reports.fields import PARCEL_REPORT_COLUMNS
from parcelyard.plans.reports.landing import restore_feed
from parcelyard.scratch import new_scratch_folder
from parcelyard.sources.landing import list_files, read_records, relative_path
from parcelyard.streaming.runner import (
    FILES_PER_BATCH,
    run_foreach_batch,
    replay_batch_size,
    result_folder,
    read_file_stream,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def run_booking_report_stream(
    spark: SparkSession,
    landing_dir: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Clean each new file in ``landing_dir`` once and write its rows to ``<store>/result``, partitioned by report date.

    The stream contains only file paths; each batch's files are then read in parallel blocks like any other report.
    Each batch writes its own subpartition per date, which is overwritten if the batch is retried.
    """
    file_stream = read_file_stream(
        spark, landing_dir, "binaryFile", _FILE_SCHEMA, files_per_batch
    )

    def process_batch(batch_df: DataFrame, step: str) -> None:
        records = read_records(
            spark,
            landing_dir,
            [path for (path,) in batch_df.collect()],
            BOOKING_FORMAT.dialect,
        )
        cleaned_df = clean_bookings(records, f"{store}/quarantine").withColumn(
            "step", F.lit(step)
        )
        writer = cleaned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("created_at", "step").parquet(result_folder(store))

    run_foreach_batch(
        file_stream.select(relative_path(spark, landing_dir).alias("file_path")),
        store,
        process_batch,
        poll_seconds,
    )


def read_cleaned_bookings(spark: SparkSession, store: str) -> DataFrame:
    """Read the cleaned booking rows written to ``store`` so far."""
    schema = ", ".join(
        ["created_at date", *(f"{name} string" for name in PARCEL_REPORT_COLUMNS)]
    )
    return (
        spark.read.schema(schema)
        .parquet(result_folder(store))
        .select("created_at", *PARCEL_REPORT_COLUMNS)
    )


def booking_report_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay all landed booking reports and return the cleaned rows."""
    landing_dir = restore_feed(spark, warehouse, "booking")
    store = new_scratch_folder(spark, "stream")
    run_booking_report_stream(
        spark,
        landing_dir,
        store,
        replay_batch_size(list_files(spark, landing_dir).count()),
    )
    return read_cleaned_bookings(spark, store)
