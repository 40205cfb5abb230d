"""Follow-up tickets for stuck parcels, with contact phone numbers for customer care."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.operators.ranking import last_row, with_global_row_number
from parcelyard.plans.customers.tickets import CASE_KEY, with_repaired_phones
from parcelyard.plans.stuck.deadlines import (
    FOLLOW_UP_START,
    compute_open_parcel_deadlines,
    with_flags,
    with_stage,
)
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.table import Table
from parcelyard.sources.sheets import read_sheet
from parcelyard.sources.warehouse import read_table


def build_stuck_tickets(
    spark: SparkSession, warehouse: str, run_time: datetime, start_date: date
) -> DataFrame:
    """Build a ticket without an ID for each stuck waybill and stage, using its latest stuck parcel's phone numbers."""
    contact_columns = "pos_code", "sender_phone", "consignee_phone"
    parcels = with_stage(
        compute_open_parcel_deadlines(
            spark, warehouse, run_time, start_date, "last_status", *contact_columns
        )
    )
    stuck = with_flags(parcels).filter("valid_final = 'FALSE' AND stt_no IS NOT NULL")
    stuck = stuck.withColumnRenamed("grouping", "stage").select(
        *CASE_KEY, "stt_id", "now", *contact_columns
    )
    outlets = aggregate_by_keys(
        read_sheet(spark, warehouse, "outlets"),
        ["poscode"],
        F.max("new_contact").alias("mitra_phone"),
    )
    tickets = join_lookup(
        last_row(stuck, CASE_KEY, ["stt_id"]), outlets, {"poscode": "pos_code"}
    ).select(
        *CASE_KEY,
        F.lit(1).alias("flag"),
        "mitra_phone",
        "sender_phone",
        F.col("consignee_phone").alias("recipient_phone"),
        F.col("now").alias("opened_at"),
        F.lit(None).cast("timestamp_ntz").alias("closed_at"),
    )
    return with_repaired_phones(tickets)


def run_ticket_opening(
    spark: SparkSession,
    warehouse: str,
    queue: str,
    run_time: datetime,
    start_date: date = FOLLOW_UP_START,
) -> DataFrame:
    """Open a ticket for each stuck waybill and stage that has never had one, and return the new tickets.

    New tickets are appended to a stored copy of the validation queue, along with any source tickets missing from it.
    Existing tickets are never updated, so reruns are idempotent. New IDs are negative and descending to avoid
    collisions with IDs issued by the source.
    """
    queue_table = Table(spark, queue)
    source = read_table(spark, warehouse, "validation_queue")
    existing = queue_table.read() if queue_table.exists() else source.limit(0)
    all_tickets = existing.union(source)
    candidates = build_stuck_tickets(spark, warehouse, run_time, start_date)
    numbered = with_global_row_number(
        candidates.join(
            aggregate_by_keys(all_tickets, CASE_KEY), list(CASE_KEY), "left_anti"
        ),
        CASE_KEY,
        "number",
    )
    (min_id,) = all_tickets.agg(F.least(F.min("ticket_id"), F.lit(0))).first()
    new_tickets = numbered.withColumn("ticket_id", min_id - F.col("number")).select(
        *source.columns
    )
    queue_table.append(
        source.join(existing, "ticket_id", "left_anti").union(new_tickets)
    )
    return new_tickets


def stuck_ticket_opening(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the tickets opened for stuck parcels in a single run."""
    return run_ticket_opening(
        spark, warehouse, new_scratch_folder(spark, "queue"), run_time
    )
