"""Scan activity streams: hourly counts per hub and work sessions per actor.

Resent scans are deduplicated, but one with a different time, hub or actor is also counted under the new value. Each
micro-batch is deduplicated against a table of previously seen scans, and its counts are added to the stored totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.statuses import is_delivered
from parcelyard.functions.times import MINUTE, elapsed_seconds, time_slot, truncate_time
from parcelyard.plans.scans.versions import get_scan_versions
from parcelyard.sinks.table import Table
from parcelyard.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    deduplicate_across_batches,
    run_foreach_batch,
    replay,
    result_table,
)

# A gap longer than this between an actor's consecutive scans ends a work session.
SESSION_GAP_SECONDS = 30 * MINUTE


def run_hub_hourly_stream(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Maintain scan and delivery counts per hub and hour, updating past hours when late data arrives."""
    seen_table = Table(spark, f"{store}/seen")
    counts_table = result_table(spark, store)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        # A delivery emits two events, so a scan later corrected to a delivery adds the delivery but no second scan.
        event_types = F.when(
            is_delivered("history_status"), F.lit(["scan", "delivery"])
        ).otherwise(F.lit(["scan"]))
        events_df = get_scan_versions(
            batch_df, "history_id", "history_location", "history_status"
        ).select(
            "history_id",
            F.col("history_location").alias("hub"),
            truncate_time("scanned_at", "hour").alias("hour_start"),
            F.explode(event_types).alias("kind"),
        )
        increments_df = deduplicate_across_batches(events_df, seen_table, step).select(
            "hour_start",
            "hub",
            (F.col("kind") == "scan").cast("long").alias("scans"),
            (F.col("kind") == "delivery").cast("long").alias("deliveries"),
        )
        counts_table.merge(
            increments_df, ["hour_start", "hub"], _sum_hourly_counts, step
        )

    run_foreach_batch(
        read_table_stream(spark, inbox, "piece_scans", files_per_batch),
        store,
        process_batch,
        poll_seconds,
    )


def run_scanner_shift_stream(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Maintain each actor's work sessions. A late-arriving scan may extend a session or merge two sessions."""
    seen_table = Table(spark, f"{store}/seen")
    sessions_table = result_table(spark, store)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        valid_actor_df = batch_df.filter(F.col("history_actor_id").rlike(r"^[0-9]+\z"))
        new_scans_df = deduplicate_across_batches(
            get_scan_versions(valid_actor_df, "history_id", "history_actor_id"),
            seen_table,
            step,
        ).select(
            F.col("history_actor_id").alias("actor_id"),
            F.col("scanned_at").alias("first_scan_at"),
            F.col("scanned_at").alias("last_scan_at"),
            F.lit(1).cast("long").alias("scans"),
        )
        sessions_table.merge(new_scans_df, ["actor_id"], merge_sessions, step)

    run_foreach_batch(
        read_table_stream(spark, inbox, "piece_scans", files_per_batch),
        store,
        process_batch,
        poll_seconds,
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge an actor's sessions, or single scans, that overlap or are at most ``SESSION_GAP_SECONDS`` apart.

    Sessions that start in the same time slot of that length always merge. Pre-aggregating by slot limits the window
    input to 48 rows per actor and day, even for the system account.
    """

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("actor_id", "group").agg(
            F.min("first_scan_at").alias("first_scan_at"),
            F.max("last_scan_at").alias("last_scan_at"),
            F.sum("scans").alias("scans"),
        )
        return totals_df.drop("group")

    slots_df = aggregate_sessions(
        sessions.withColumn("group", time_slot("first_scan_at", SESSION_GAP_SECONDS))
    )
    actor_window = Window.partitionBy("actor_id").orderBy("first_scan_at")
    previous_end = F.max("last_scan_at").over(
        actor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = slots_df.withColumn(
        "after_pause",
        elapsed_seconds(previous_end, "first_scan_at") > SESSION_GAP_SECONDS,
    )
    return aggregate_sessions(
        flagged_df.withColumn("group", F.count_if("after_pause").over(actor_window))
    )


def hub_hourly_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay all loads as a stream and return distinct scan and delivery counts per hub and hour of scan time."""
    counts_df = replay(spark, warehouse, "piece_scans", run_hub_hourly_stream)
    return counts_df.select("hub", "hour_start", "scans", "deliveries")


def scanner_shift_stream(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replay all loads as a stream and return each actor's sessions with first and last scan time and scan count."""
    return replay(spark, warehouse, "piece_scans", run_scanner_shift_stream)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "hub").agg(
        *(F.sum(name).alias(name) for name in ("scans", "deliveries"))
    )
