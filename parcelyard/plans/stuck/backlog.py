"""Open-parcel backlog counts: current snapshot and daily history."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME, to_local_time
from parcelyard.functions.sales import STANDARD_SCAN_HOURS
from parcelyard.functions.statuses import is_open
from parcelyard.functions.times import (
    calendar_day,
    in_date_range,
    timestamp_ntz_literal,
)
from parcelyard.plans.stuck.deadlines import FOLLOW_UP_START, open_parcels, with_stage
from parcelyard.sources.warehouse import deduplicate_parcels, read_table


def open_backlog(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime = SNAPSHOT_TIME,
    start_date: date = FOLLOW_UP_START,
) -> DataFrame:
    """Count open parcels, and those not scanned for over a day, by destination and normalized status."""
    parcels = with_stage(
        open_parcels(read_table(spark, warehouse, "parcels"), run_time, start_date)
    )
    group_columns = ["destination", "status_system", "grouping"]
    stale_cutoff = timestamp_ntz_literal(
        to_local_time(run_time) - timedelta(hours=STANDARD_SCAN_HOURS)
    )
    return (
        deduplicate_parcels(parcels, *group_columns, "stt_updated_at")
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("parcels"),
            F.count_if(F.col("stt_updated_at") < stale_cutoff).alias("silent"),
            F.min("stt_updated_at").alias("oldest_update"),
        )
    )


def backlog_history(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime = SNAPSHOT_TIME,
    start_date: date = FOLLOW_UP_START,
) -> DataFrame:
    """Return end-of-day open and overdue parcel counts for each destination, starting from its first open parcel.

    A parcel is overdue once its quoted days have passed. A closed parcel counts as open until the day of its last
    update. Counts are running totals of daily deltas, and each parcel emits at most four, however long it stays open.
    """
    end_date = run_time.date()
    monitored = read_table(spark, warehouse, "parcels").filter(
        in_date_range("stt_booked_at", start_date, end_date)
        & F.col("last_status").isNotNull()
    )
    booked_day = calendar_day("stt_booked_at")
    cutoff = F.lit(end_date + timedelta(days=1))
    closed_day = F.when(is_open("last_status"), cutoff).otherwise(
        F.greatest(booked_day, calendar_day("stt_updated_at"))
    )
    bounds = {
        "open_from": booked_day,
        "overdue_from": booked_day + F.col("quoted_days") + 1,
        "until": F.least(closed_day, cutoff),
    }
    parcels = deduplicate_parcels(monitored.withColumns(bounds), "destination", *bounds)

    overdue_from = F.when(
        F.col("overdue_from").isNotNull(), F.greatest("open_from", "overdue_from")
    )
    deltas = F.concat(
        _backlog_deltas(F.col("open_from"), 1, 0), _backlog_deltas(overdue_from, 0, 1)
    )
    daily_deltas = (
        parcels.select("destination", F.inline(deltas))
        .filter(F.col("day") < cutoff)
        .groupBy("destination", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("fell_due").alias("fell_due"))
    )
    window = Window.partitionBy("destination").orderBy("day")
    running_totals = daily_deltas.select(
        "destination",
        F.sequence("day", F.coalesce(F.lead("day").over(window), cutoff) - 1).alias(
            "days"
        ),
        F.sum("opened").over(window).alias("open_parcels"),
        F.sum("fell_due").over(window).alias("overdue_parcels"),
    )
    return running_totals.select(
        "destination", F.explode("days").alias("day"), "open_parcels", "overdue_parcels"
    )


def _backlog_deltas(start: Column, open_delta: int, overdue_delta: int) -> Column:
    """Return an increment on ``start`` and a matching decrement on ``until``, or no deltas for an empty interval."""

    def build_delta(day: Column, sign: int) -> Column:
        counts = F.lit(sign * open_delta).alias("opened"), F.lit(
            sign * overdue_delta
        ).alias("fell_due")
        return F.struct(day.alias("day"), *counts)

    return F.when(
        start < F.col("until"),
        F.array(build_delta(start, 1), build_delta(F.col("until"), -1)),
    ).otherwise(F.array())
