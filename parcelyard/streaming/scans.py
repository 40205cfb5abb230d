"""Streaming jobs that maintain the latest version of each scan and the current status of each parcel.

Both results use only min and max aggregates, so merging batches is idempotent and order-independent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.statuses import is_delivered
from parcelyard.functions.times import parse_staged_time
from parcelyard.plans.scans.versions import get_scan_versions
from parcelyard.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_foreach_batch,
    replay,
    result_table,
)


def run_piece_history_stream(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Upsert one typed row per scan as loads arrive, removing duplicates and applying corrections."""
    history_table = result_table(spark, store)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        versions = batch_df.select(
            *(
                "history_id",
                "stt_piece_id",
                "stt_id",
                "history_status",
                "history_location",
            ),
            parse_staged_time("history_created_at").alias("scanned_at"),
            F.col("loaded_at").alias("first_loaded_at"),
            F.col("loaded_at").alias("last_loaded_at"),
        )
        history_table.merge(versions, ["history_id"], _get_latest_versions, step)

    run_foreach_batch(
        read_table_stream(spark, inbox, "piece_scans", files_per_batch),
        store,
        process_batch,
        poll_seconds,
    )


def run_parcel_status_stream(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Upsert each parcel's current status and hub. A late-arriving scan never overwrites a newer status."""
    status_table = result_table(spark, store)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        scans = get_scan_versions(
            batch_df,
            "stt_id",
            "history_status",
            "history_location",
            "history_id",
            "loaded_at",
        )
        states = scans.filter(F.col("stt_id").isNotNull()).select(
            "stt_id",
            F.col("history_status").alias("last_status"),
            F.col("history_location").alias("last_location"),
            F.col("scanned_at").alias("last_scan_at"),
            F.col("scanned_at").alias("first_scan_at"),
            F.when(is_delivered("history_status"), F.col("scanned_at")).alias(
                "delivered_at"
            ),
            "history_id",
            "loaded_at",
        )
        status_table.merge(states, ["stt_id"], _get_latest_states, step)

    run_foreach_batch(
        read_table_stream(spark, inbox, "piece_scans", files_per_batch),
        store,
        process_batch,
        poll_seconds,
    )


def piece_history_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay all loads and return the latest version of each scan, with its first and last load times."""
    return replay(spark, warehouse, "piece_scans", run_piece_history_stream)


def parcel_status_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay all loads and return each parcel's status, hub, first and last scan times, and delivery time."""
    return replay(spark, warehouse, "piece_scans", run_parcel_status_stream).drop(
        "history_id", "loaded_at"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    content = F.struct(
        "stt_piece_id", "stt_id", "history_status", "history_location", "scanned_at"
    )
    merged = versions.groupBy("history_id").agg(
        F.max_by(content, "last_loaded_at").alias("content"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    return merged.select("*", "content.*").select(*versions.columns)


def _get_latest_states(states: DataFrame) -> DataFrame:
    merged = states.groupBy("stt_id").agg(
        F.max(
            F.struct(
                "last_scan_at",
                "history_id",
                "loaded_at",
                "last_status",
                "last_location",
            )
        ).alias("latest"),
        F.min("first_scan_at").alias("first_scan_at"),
        F.min("delivered_at").alias("delivered_at"),
    )
    return merged.select("*", "latest.*").select(*states.columns)
