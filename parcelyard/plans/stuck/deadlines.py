"""Next-scan and delivery deadlines for open parcels, and the flags derived from them."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME, to_local_time
from parcelyard.functions.sales import (
    NEXT_DAY_PRODUCT,
    booking_channel,
    scan_limit_hours,
)
from parcelyard.functions.statuses import normalize_status, is_open, journey_stage
from parcelyard.functions.times import (
    add_days,
    add_hours,
    days_between,
    hours_between,
    in_date_range,
    timestamp_ntz_literal,
)
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.plans.sla.budget import ROUTE_COLUMNS, Allowances
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

# Parcels booked before this date are not followed up.
FOLLOW_UP_START = date(2021, 10, 17)


def open_parcels(
    parcels: DataFrame, run_time: datetime, start_date: date = FOLLOW_UP_START
) -> DataFrame:
    """Return parcels with an open status that were booked from ``start_date`` through the run's UTC date."""
    return parcels.filter(
        in_date_range("stt_booked_at", start_date, run_time.date())
        & is_open("last_status")
    )


def get_waybill_budgets(parcels: DataFrame, allowances: Allowances) -> DataFrame:
    """Return the distinct SLA budgets (``sla_max``) across all parcels on each waybill."""
    budgets = allowances.budget(parcels.select("stt_no", "product", *ROUTE_COLUMNS))
    return budgets.select("stt_no", "sla_max").distinct()


def with_deadlines(
    parcels: DataFrame, sla_days_column: str, run_time: datetime
) -> DataFrame:
    """Add the scan deadline ``eta_status``, the delivery deadline ``eta_sla``, and the hours and days remaining.

    Next-day parcels always have a one-day SLA, regardless of the value in ``sla_days_column``.
    """
    product = F.col("product")
    scan_hours = scan_limit_hours("product")
    sla_days = F.when(product == NEXT_DAY_PRODUCT, 1).otherwise(F.col(sla_days_column))
    return parcels.withColumns(
        {
            "now": timestamp_ntz_literal(to_local_time(run_time)),
            "status_params": F.when(product.isNotNull(), scan_hours),
            "eta_status": add_hours("stt_updated_at", scan_hours),
            "stt_sla_max": sla_days,
            "eta_sla": add_days("stt_booked_at", sla_days),
        }
    ).withColumns(
        {
            "diff_status": hours_between("now", "eta_status"),
            "diff_sla": days_between("now", "eta_sla"),
        }
    )


def with_stage(parcels: DataFrame) -> DataFrame:
    """Add the normalized status ``status_system`` and the journey stage ``grouping``."""
    normalized = parcels.withColumn("status_system", normalize_status("last_status"))
    return normalized.withColumn("grouping", journey_stage("status_system"))


def with_flags(parcels: DataFrame) -> DataFrame:
    """Add ``valid_status``, ``valid_sla`` and ``valid_final``; ``FALSE`` means scan overdue, SLA at risk and stuck.

    A next-day parcel is stuck as soon as its scan is overdue. Any other parcel is stuck when it has not reached its
    destination the day before it is due, or when it is on the last mile, due for delivery and overdue for a scan.
    """
    hours_left = F.col("diff_status")
    days_left = F.col("diff_sla")
    stage = F.col("grouping")
    at_risk_in_transit = stage.isin("First Mile", "Linehaul") & (days_left <= 1)
    due_on_last_mile = (stage == "Last Mile") & (days_left <= 0)
    return parcels.withColumns(
        {
            "valid_status": _flag_by_product(
                next_day=hours_left <= 0, other=hours_left < 0
            ),
            "valid_sla": _flag_by_product(
                next_day=days_left <= 0, other=at_risk_in_transit | due_on_last_mile
            ),
            "valid_final": _flag_by_product(
                next_day=hours_left <= 0,
                other=at_risk_in_transit | (due_on_last_mile & (hours_left < 0)),
            ),
        }
    )


def compute_open_parcel_deadlines(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime,
    start_date: date,
    *columns: str
) -> DataFrame:
    """Return open parcels with ``columns`` and their deadlines, one row per parcel and waybill SLA budget."""
    parcels = read_table(spark, warehouse, "parcels")
    monitored = open_parcels(parcels, run_time, start_date)
    deduplicated = deduplicate_parcels(
        monitored, "stt_no", "product", "stt_booked_at", "stt_updated_at", *columns
    )
    needs_budget = ~F.col("product").eqNullSafe(NEXT_DAY_PRODUCT)
    open_waybill_parcels = parcels.join(
        aggregate_by_keys(monitored.filter(needs_budget), ["stt_no"]),
        "stt_no",
        "left_semi",
    )
    budgets = get_waybill_budgets(
        open_waybill_parcels, Allowances.read(spark, warehouse, lane_type=None)
    )
    parcels_with_budgets = join_lookup(
        deduplicated, budgets, {"stt_no": "stt_no"}, only_if=needs_budget
    )
    return with_deadlines(parcels_with_budgets, "sla_max", run_time)


def sales_channel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Derive each parcel's sales channel from its waybill and shipment ID prefixes."""
    channel = booking_channel("stt_no", "shipment_id", "booked_by_type")
    return deduplicate_parcels(
        read_table(spark, warehouse, "parcels").withColumn("channel", channel),
        "channel",
    )


def stuck_deadlines(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime = SNAPSHOT_TIME,
    start_date: date = FOLLOW_UP_START,
) -> DataFrame:
    """Return the next-scan and delivery deadlines of open parcels, with the hours and days remaining."""
    return compute_open_parcel_deadlines(spark, warehouse, run_time, start_date).select(
        "stt_id",
        "stt_sla_max",
        "eta_status",
        "status_params",
        "eta_sla",
        "diff_status",
        "diff_sla",
    )


def stuck_flags(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime = SNAPSHOT_TIME,
    start_date: date = FOLLOW_UP_START,
) -> DataFrame:
    """Return the journey stage and validity flags of open parcels, using the days quoted at booking as the SLA."""
    parcels = open_parcels(
        read_table(spark, warehouse, "parcels"), run_time, start_date
    )
    flagged = with_flags(with_stage(with_deadlines(parcels, "quoted_days", run_time)))
    return deduplicate_parcels(
        flagged, "grouping", "valid_status", "valid_sla", "valid_final"
    )


def _flag_by_product(next_day: Column, other: Column) -> Column:
    """Return ``FALSE`` if the condition for the parcel's product is met. A null product is never flagged."""
    is_next_day = F.col("product") == NEXT_DAY_PRODUCT
    return F.when((is_next_day & next_day) | (~is_next_day & other), "FALSE").otherwise(
        "TRUE"
    )
