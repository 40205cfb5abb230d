"""Load completeness and latency checks."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_DATE
from parcelyard.functions.columns import pushdown_barrier
from parcelyard.functions.delimited import SEMICOLON
from parcelyard.functions.times import (
    calendar_day,
    days_between,
    in_date_range,
    parse_staged_time,
    parse_timestamp,
    truncate_time,
)
from parcelyard.operators.records import body_lines
from parcelyard.sources.warehouse import read_table

# Earliest date for which the secondary system has recap feeds.
RECAP_START = date(2021, 10, 1)

SUBJECTS = ("history", "shipment", "package")
RECAP_FEEDS = tuple(f"{subject}_recap" for subject in SUBJECTS)


def read_monitored_rows(
    spark: SparkSession, warehouse: str, start_date: date, run_date: date
) -> DataFrame:
    """Read ``series``, ``shipment_id`` and ``created_at`` for history, shipments, packages and their recap feeds."""
    timestamps_by_series = F.create_map(
        *(F.lit("history"), F.col("history.created_at")),
        *(F.lit("shipment"), F.array("created_at")),
        *(F.lit("package"), F.col("packages.created_at")),
    )
    warehouse_rows = (
        read_table(spark, warehouse, "shipments")
        .select("shipment_id", F.explode(timestamps_by_series).alias("series", "times"))
        .select("series", "shipment_id", F.explode("times").alias("created_at"))
    )
    recap_rows = (
        body_lines(read_table(spark, warehouse, "report_lines"))
        .filter(F.col("feed").isin(*RECAP_FEEDS))
        .select("feed", pushdown_barrier(SEMICOLON.split("line")).alias("fields"))
        .select(
            "feed",
            F.get("fields", 0),
            pushdown_barrier(parse_timestamp(F.get("fields", 1))),
        )
    )
    return warehouse_rows.union(recap_rows).filter(
        in_date_range("created_at", start_date, run_date)
    )


def load_reconciliation(
    spark: SparkSession,
    warehouse: str,
    start_date: date = RECAP_START,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Reconcile daily history, shipment and package row counts against the recap feeds, latest date first.

    Only dates with history rows are included. A series with no rows on a date has a null count, not 0.
    """
    totals = {
        name: F.sum(F.when(F.col("series") == name, 1))
        for name in (*SUBJECTS, *RECAP_FEEDS)
    }
    return (
        read_monitored_rows(spark, warehouse, start_date, run_date)
        .groupBy(calendar_day("created_at").alias("stt_date"))
        .agg(
            *(total.alias(f"total_{name}") for name, total in totals.items()),
            *(
                (totals[name] - totals[f"{name}_recap"]).alias(f"diff_{name}")
                for name in SUBJECTS
            ),
        )
        .filter(F.col("total_history").isNotNull())
        .orderBy(F.desc("stt_date"))
    )


def recap_row_diff(
    spark: SparkSession,
    warehouse: str,
    start_date: date = RECAP_START,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Return rows whose counts differ between the warehouse and the recap feeds, matching timestamps to the second.

    Daily counts do not identify the mismatched rows, and a duplicate can mask a missing row.
    """
    in_recap = F.col("series").isin(*RECAP_FEEDS)
    subject = F.substring_index("series", "_", 1).alias("subject")
    return (
        read_monitored_rows(spark, warehouse, start_date, run_date)
        .groupBy(
            subject,
            "shipment_id",
            truncate_time("created_at", "second").alias("created_at"),
        )
        .agg(
            F.count_if(~in_recap).alias("in_warehouse"),
            F.count_if(in_recap).alias("in_recap"),
        )
        .filter(F.col("in_warehouse") != F.col("in_recap"))
    )


def load_lateness(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build a histogram of days from event time to first load, with the share of rows each lookback window covers."""

    def get_first_load_delays(
        table: str, id_column: str, event_time: Column
    ) -> DataFrame:
        df = read_table(spark, warehouse, table).withColumn(
            "days_late", days_between(event_time, "loaded_at")
        )
        first_loads = df.groupBy(id_column).agg(
            F.min_by("days_late", "loaded_at").alias("days_late")
        )
        return first_loads.select(
            F.lit(table).alias("table_name"), "days_late"
        ).dropna()

    delays = [
        get_first_load_delays("parcels", "stt_id", F.col("stt_updated_at")),
        get_first_load_delays(
            "payment_ledger", "pg_trx_id", F.col("pg_trx_created_at")
        ),
        get_first_load_delays(
            "piece_scans", "history_id", parse_staged_time("history_created_at")
        ),
    ]
    histogram = (
        reduce(DataFrame.union, delays)
        .groupBy("table_name", "days_late")
        .agg(F.count("*").alias("records"))
    )
    table_window = Window.partitionBy("table_name")
    covered_share = F.sum("records").over(table_window.orderBy("days_late")) / F.sum(
        "records"
    ).over(table_window)
    return histogram.withColumn("covered_share", covered_share)
