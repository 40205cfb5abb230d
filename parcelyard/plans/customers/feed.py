"""The daily feed of parcels to the customer-care (CRM) system."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_DATE
from parcelyard.functions.phones import care_feed_phone
from parcelyard.functions.statuses import CANCELLED
from parcelyard.functions.times import (
    calendar_day,
    in_lookback,
    start_of_day,
    truncate_time,
)
from parcelyard.operators.maintenance import replace_by_key, update_from
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.csv import write_csv
from parcelyard.sinks.table import Table
from parcelyard.sources.sheets import read_sheet
from parcelyard.sources.warehouse import read_table

# The downstream system's codes for parcel status and for an unknown outlet.
FLAG_UNKNOWN = "0"
FLAG_CANCELLED = "1"
FLAG_ACTIVE = "2"
NO_OUTLET_PHONE = "0"


def build_feed_batch(parcels: DataFrame, run_date: date) -> DataFrame:
    """Map parcels booked on the run date or the day before to the feed's 20-column schema."""
    status = F.col("last_status")
    flag = (
        F.when(status.isNull(), FLAG_UNKNOWN)
        .when(status.isin(*CANCELLED), FLAG_CANCELLED)
        .otherwise(FLAG_ACTIVE)
    )
    return parcels.filter(in_lookback("stt_booked_at", run_date, 1)).select(
        F.col("stt_no").alias("stt_number"),
        F.col("source").alias("channel"),
        status.alias("status"),
        "product",
        "chargeable_weight",
        F.col("sender_name").alias("origin_name"),
        care_feed_phone("sender_phone").alias("origin_phone"),
        "origin",
        "destination",
        F.col("consignee_name").alias("destination_name"),
        care_feed_phone("consignee_phone").alias("destination_phone"),
        "pos_code",
        "pos_name",
        F.col("booked_by").alias("a_booked_by"),
        F.col("source").alias("a_source"),
        F.col("quoted_days").alias("sla_max"),
        truncate_time("stt_booked_at", "minute").alias("stt_created_date"),
        start_of_day(run_date - timedelta(days=1)).alias("da_batchdate"),
        flag.alias("flag"),
        F.lit(NO_OUTLET_PHONE).alias("pos_phone"),
    )


def run_crm_feed(
    spark: SparkSession, warehouse: str, target: str, exports: str, run_date: date
) -> None:
    """Upsert the daily batch into the feed table, refresh all outlet phones, and export the table by batch date."""
    table = Table(spark, target)
    feed = build_feed_batch(read_table(spark, warehouse, "parcels"), run_date)
    if table.exists():
        feed = replace_by_key(
            table.read(), feed, ["stt_number"], batch_column="da_batchdate"
        )
    outlet_phones = read_sheet(spark, warehouse, "outlets").toDF(
        "pos_code", "pos_phone"
    )
    table.overwrite(update_from(feed, outlet_phones, ["pos_code"]))
    write_csv(
        table.read().withColumn("stt_date", calendar_day("da_batchdate")),
        exports,
        "crm_feed",
        by="stt_date",
    )


def crm_feed(
    spark: SparkSession, warehouse: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the CRM feed table after two consecutive daily runs."""
    folder = new_scratch_folder(spark, "crm-feed")
    for day in (run_date - timedelta(days=1), run_date):
        run_crm_feed(spark, warehouse, f"{folder}/table", f"{folder}/exports", day)
    return Table(spark, f"{folder}/table").read()
