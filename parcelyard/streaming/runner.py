"""Helpers for streaming incoming loads and processing micro-batches idempotently."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.filesystem import FileSystem
from parcelyard.functions.times import calendar_day
from parcelyard.operators.joins import anti_join
from parcelyard.scratch import new_scratch_folder, temporary_scratch
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import SCHEMAS, read_table

FILES_PER_BATCH = 1000

# Number of small files that triggers compaction of a table that every batch appends to.
SMALL_FILES = 32

# The columns of each raw table that the streaming jobs use.
STREAMED_COLUMNS = {
    "parcels": ("stt_id", "stt_no", "stt_booked_at", "loaded_at"),
    "payment_ledger": ("*",),
    "piece_scans": (
        *(
            "history_id",
            "stt_piece_id",
            "stt_id",
            "history_actor_id",
            "history_status",
            "history_location",
        ),
        *("history_created_at", "loaded_at"),
    ),
}

# Approximate number of micro-batches in a full table replay.
REPLAY_BATCHES = 3

# By default, Spark ignores files over a week older than the newest one seen. Raise maxFileAge to keep late files.
_REMEMBER_FILES = "36500d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
) -> DataFrame:
    """Stream existing and new files from ``folder`` recursively."""
    FileSystem(spark, folder).make_folder(folder)
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": _REMEMBER_FILES,
    }
    return spark.readStream.load(folder, file_format, schema, **options)


def read_table_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream a raw table's loads from ``inbox`` using its declared schema."""
    return read_file_stream(
        spark, inbox, "parquet", SCHEMAS[table], files_per_batch
    ).select(*STREAMED_COLUMNS[table])


def run_foreach_batch(
    stream: DataFrame,
    store: str,
    process_batch: Callable[[DataFrame, str], None],
    poll_seconds: int | None,
) -> None:
    """Call ``process_batch(batch_df, step)`` per micro-batch. A restart may retry the last one with the same ``step``.

    If no data has ever arrived, one empty batch is processed so that readers get an empty result, not a missing one.
    """
    spark = stream.sparkSession

    def process_with_scratch(batch_df: DataFrame, step: str) -> None:
        with temporary_scratch(spark):
            process_batch(batch_df, step)

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_with_scratch(
                batch_df, f"batch-{batch_id}"
            )
        )
        .option("checkpointLocation", f"{store}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not FileSystem(spark, store).exists(result_folder(store)):
        process_with_scratch(spark.createDataFrame([], stream.schema), "empty")


def result_folder(store: str) -> str:
    return f"{store}/result"


def result_table(spark: SparkSession, store: str) -> Table:
    """Return the result table of the job that uses ``store``."""
    return Table(spark, result_folder(store))


def deduplicate_across_batches(
    df: DataFrame, state_table: Table, step: str
) -> DataFrame:
    """Append distinct, previously unseen rows to ``state_table`` and return them. A retried step returns the same rows.

    The first column should increase over time, like an ID, so that old files in ``state_table`` can be skipped.
    """
    new_rows = df.distinct()
    if state_table.exists():
        state_table.compact_small_files(df.columns, SMALL_FILES)
        new_rows = anti_join(new_rows, state_table.rows_around(df), are_distinct=True)
    return state_table.append(new_rows, step)


def create_replay_inbox(
    spark: SparkSession, warehouse: str, table: str
) -> tuple[str, int]:
    """Write a table's historical loads to a new inbox, partitioned by week. Return ``(inbox, files_per_batch)``."""
    inbox = new_scratch_folder(spark, f"{table}-inbox")
    df = read_table(spark, warehouse, table).select(*STREAMED_COLUMNS[table])
    df.withColumn("week", F.trunc(calendar_day("loaded_at"), "week")).write.partitionBy(
        "week"
    ).parquet(inbox)
    return inbox, replay_batch_size(
        len(spark.read.schema(df.schema).parquet(inbox).inputFiles())
    )


def replay_batch_size(files: int) -> int:
    return max(1, math.ceil(files / REPLAY_BATCHES))


def replay(
    spark: SparkSession, warehouse: str, table: str, job: Callable[..., None]
) -> DataFrame:
    """Rebuild a job's result from empty state by streaming a table's historical loads through it."""
    inbox, files_per_batch = create_replay_inbox(spark, warehouse, table)
    store = new_scratch_folder(spark, "stream")
    job(spark, inbox, store, files_per_batch=files_per_batch)
    return result_table(spark, store).read()
