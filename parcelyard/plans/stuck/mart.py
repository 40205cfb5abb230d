"""Open-parcel mart tables. Rows are upserted by waybill, so a parcel that closes keeps its last open row."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME, get_recent_run_times, to_local_time
from parcelyard.functions.sales import booking_channel
from parcelyard.functions.statuses import is_open
from parcelyard.functions.times import in_date_range, timestamp_ntz_literal
from parcelyard.operators.maintenance import delete_matching
from parcelyard.operators.ranking import last_row
from parcelyard.plans.customers.tickets import (
    get_closed_cases,
    export_flagged_tickets,
    with_repaired_phones,
)
from parcelyard.plans.scans.versions import get_current_scans_for_parcels
from parcelyard.plans.stuck.deadlines import (
    FOLLOW_UP_START,
    compute_open_parcel_deadlines,
    with_flags,
    with_stage,
)
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import deduplicate_parcels, read_table


def build_stuck_batch(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime,
    start_date: date = FOLLOW_UP_START,
) -> DataFrame:
    """Build the 18-column batch for one run: every open parcel with its channel, deadlines, stage and flags."""
    parcels = compute_open_parcel_deadlines(
        spark,
        warehouse,
        run_time,
        start_date,
        "last_status",
        "shipment_id",
        "booked_by_type",
    )
    return with_flags(with_stage(parcels)).select(
        "stt_no",
        booking_channel("stt_no", "shipment_id", "booked_by_type").alias("source"),
        "product",
        F.col("last_status").alias("stt_last_status_id"),
        "stt_updated_at",
        "eta_status",
        "status_params",
        "stt_sla_max",
        F.col("stt_booked_at").alias("stt_date"),
        "eta_sla",
        "now",
        "diff_status",
        "diff_sla",
        "status_system",
        "grouping",
        "valid_status",
        "valid_sla",
        "valid_final",
    )


def filter_open_by_latest_scan(
    parcels: DataFrame,
    staged_scans: DataFrame,
    run_time: datetime,
    start_date: date = FOLLOW_UP_START,
) -> DataFrame:
    """Return parcels whose latest scan loaded by the run time has an open status, with that status and scan time."""
    now = timestamp_ntz_literal(to_local_time(run_time))
    monitored = deduplicate_parcels(
        parcels.filter(in_date_range("stt_booked_at", start_date, run_time.date())),
        "stt_no",
    )
    scans = get_current_scans_for_parcels(
        monitored, staged_scans.filter(F.col("loaded_at") <= now), "history_status"
    )
    latest_scans = last_row(scans, ["stt_id"], ["scanned_at", "history_id"]).filter(
        is_open("history_status")
    )
    return monitored.join(latest_scans, "stt_id").select(
        "stt_id",
        now.alias("now"),
        "stt_no",
        F.col("history_status").alias("stt_last_status_id"),
        F.col("scanned_at").alias("stt_updated_at"),
    )


def run_stuck_parcels(
    spark: SparkSession,
    warehouse: str,
    target: str,
    queue: str,
    export_file: str,
    run_time: datetime,
    start_date: date = FOLLOW_UP_START,
) -> None:
    """Refresh the stuck-parcel table, write the validation queue with repaired phones, and export its flagged tickets.

    The queue is rebuilt from its source on each run, so a rerun never repairs a phone number twice.
    """
    batch = build_stuck_batch(spark, warehouse, run_time, start_date)
    Table(spark, target).replace_by_key(batch, ["stt_no"], batch_column="now")
    queue_table = Table(spark, queue)
    queue_table.overwrite(
        with_repaired_phones(read_table(spark, warehouse, "validation_queue"))
    )
    export_flagged_tickets(queue_table.read(), export_file)


def run_closed_case_purge(spark: SparkSession, warehouse: str, target: str) -> None:
    """Delete stuck rows that match a closed customer care ticket on waybill and stage."""
    closed_cases = get_closed_cases(
        read_table(spark, warehouse, "validation_queue")
    ).withColumnRenamed("stage", "grouping")
    is_stuck = F.col("valid_final") == "FALSE"
    Table(spark, target).update(
        lambda df: delete_matching(df, closed_cases, ["stt_no", "grouping"], is_stuck)
    )


def run_open_parcel_refresh(
    spark: SparkSession,
    warehouse: str,
    target: str,
    run_time: datetime,
    start_date: date = FOLLOW_UP_START,
) -> None:
    """Refresh the table of open parcels from the scans that have been loaded by the run time."""
    parcels = read_table(spark, warehouse, "parcels")
    scans = read_table(spark, warehouse, "piece_scans")
    batch = filter_open_by_latest_scan(parcels, scans, run_time, start_date)
    Table(spark, target).replace_by_key(batch, ["stt_no"], batch_column="now")


def stuck_parcels(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run the full job once and return the stuck-parcel table."""
    folder = new_scratch_folder(spark, "stuck-parcels")
    run_stuck_parcels(
        spark,
        warehouse,
        f"{folder}/parcels",
        f"{folder}/queue",
        f"{folder}/tickets.csv",
        run_time,
    )
    return Table(spark, f"{folder}/parcels").read()


def stuck_case_purge(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the stuck-parcel table after purging stuck parcels whose case is already closed."""
    table = Table(spark, new_scratch_folder(spark, "stuck-parcels"))
    table.overwrite(build_stuck_batch(spark, warehouse, run_time))
    run_closed_case_purge(spark, warehouse, table.path)
    return table.read()


def stuck_mart_refresh(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the open-parcel table after three nightly runs; ``now`` is the last run in which each parcel was open."""
    target = new_scratch_folder(spark, "open-parcels")
    for nightly_run in get_recent_run_times(run_time, 3):
        run_open_parcel_refresh(spark, warehouse, target, nightly_run)
    return Table(spark, target).read()
