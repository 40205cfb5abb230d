"""Alerts on open parcels that go unscanned for too long.

The job stores scan gaps: intervals between a parcel's scans that exceed the shortest limit, and the open-ended one
after its last scan. Gaps depend on neither the current time nor the parcel's booking. ``get_alerts_as_of`` selects
those overdue at a given time, so an alert fires without a further scan, even if the booking arrives after the last one.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME, to_local_time
from parcelyard.functions.sales import NEXT_DAY_SCAN_HOURS, scan_limit_hours
from parcelyard.functions.statuses import is_open
from parcelyard.functions.times import HOUR, add_hours, time_slot, timestamp_ntz_literal
from parcelyard.plans.scans.versions import get_scan_versions
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import deduplicate_parcels, read_table
from parcelyard.streaming.runner import (
    FILES_PER_BATCH,
    read_table_stream,
    run_foreach_batch,
    replay,
    result_table,
)


def to_scan_spans(batch_df: DataFrame) -> DataFrame:
    """Convert each scan to a span, bucketed into time slots as long as the shortest scan limit.

    No gap within a slot can exceed the limit, so only its first and last scan matter. This bounds state to three rows
    per parcel per day, regardless of scan volume.
    """
    scanned_at = F.col("scanned_at")
    return get_scan_versions(
        batch_df.filter(F.col("stt_id").isNotNull()), "stt_id", "history_status"
    ).select(
        "stt_id",
        time_slot(scanned_at, NEXT_DAY_SCAN_HOURS * HOUR).alias("slot"),
        scanned_at.alias("first_scan_at"),
        scanned_at.alias("last_scan_at"),
        F.when(~is_open("history_status"), scanned_at).alias("closed_at"),
    )


def find_scan_gaps(spans: DataFrame) -> DataFrame:
    """Return the scan gaps that start before a parcel closes and exceed the shortest scan limit."""
    parcel_window = Window.partitionBy("stt_id")
    gaps_df = spans.select(
        "stt_id",
        F.col("last_scan_at").alias("silent_since"),
        F.lead("first_scan_at")
        .over(parcel_window.orderBy("slot"))
        .alias("next_scan_at"),
        F.min("closed_at").over(parcel_window).alias("closed_at"),
    )
    starts_while_open = F.col("closed_at").isNull() | (
        F.col("silent_since") < F.col("closed_at")
    )
    earliest_deadline = add_hours("silent_since", F.lit(NEXT_DAY_SCAN_HOURS))
    return gaps_df.filter(
        starts_while_open & _gap_exceeds_deadline(earliest_deadline)
    ).drop("closed_at")


def get_alerts_as_of(
    gaps_df: DataFrame, parcels_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the scan gaps past their product's deadline at the local time ``as_of``. Later scans are ignored."""
    as_of_ts = timestamp_ntz_literal(as_of)
    next_scan = F.col("next_scan_at")
    deadline = add_hours("silent_since", "limit_hours")
    limits_df = deduplicate_parcels(
        parcels_df.withColumn("limit_hours", scan_limit_hours("product")), "limit_hours"
    )
    overdue_df = gaps_df.join(limits_df, "stt_id").filter(
        (deadline < as_of_ts) & _gap_exceeds_deadline(deadline)
    )
    known_next_scan = F.when(next_scan <= as_of_ts, next_scan)
    return overdue_df.select(
        "stt_id",
        "silent_since",
        deadline.alias("deadline"),
        known_next_scan.alias("next_scan_at"),
    )


def run_scan_gap_stream(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> None:
    """Maintain the scan gaps of all scanned parcels, deleting or shortening gaps that late-arriving scans fill."""
    spans_table = Table(spark, f"{store}/spans")
    gaps_table = result_table(spark, store)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        spans_table.merge(to_scan_spans(batch_df), ["stt_id"], _merge_spans, step)
        parcel_ids_df = batch_df.select("stt_id").dropna()
        gaps_table.replace_by_key(
            find_scan_gaps(spans_table.rows_with(parcel_ids_df)),
            ["stt_id"],
            delete_keys=parcel_ids_df,
            step=step,
        )

    run_foreach_batch(
        read_table_stream(spark, inbox, "piece_scans", files_per_batch),
        store,
        process_batch,
        poll_seconds,
    )


def run_scan_gap_alerts(
    spark: SparkSession, store: str, warehouse: str, run_time: datetime
) -> DataFrame:
    """Return the alerts as of ``run_time``, using the scan gaps that the stream maintains in ``store``."""
    return get_alerts_as_of(
        result_table(spark, store).read(),
        read_table(spark, warehouse, "parcels"),
        to_local_time(run_time),
    )


def scan_gap_alert_stream(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Replay all loads as a stream and return each gap in which an open parcel exceeded its 8- or 24-hour scan limit."""
    gaps_df = replay(spark, warehouse, "piece_scans", run_scan_gap_stream)
    return get_alerts_as_of(
        gaps_df, read_table(spark, warehouse, "parcels"), to_local_time(run_time)
    )


def _gap_exceeds_deadline(deadline: Column) -> Column:
    return F.col("next_scan_at").isNull() | (F.col("next_scan_at") > deadline)


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("stt_id", "slot").agg(
        F.min("first_scan_at").alias("first_scan_at"),
        F.max("last_scan_at").alias("last_scan_at"),
        F.min("closed_at").alias("closed_at"),
    )
