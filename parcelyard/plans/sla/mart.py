"""Delivery SLA mart.

Each run recomputes a trailing window of bookings and replaces the stored rows by waybill. Parcels outside the window
retain the row from the last run that included them.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME, get_recent_run_times
from parcelyard.functions.times import days_between
from parcelyard.plans.scans.journeys import (
    MILESTONES,
    JOURNEY_SEGMENTS,
    summarize_journeys,
    segment_days,
)
from parcelyard.plans.scans.versions import get_current_scans_for_parcels
from parcelyard.plans.sla.budget import ROUTE_COLUMNS, Allowances, with_sla_outcome
from parcelyard.plans.sla.routes import ROUTING_COLUMNS, with_route_type, with_routing
from parcelyard.plans.sla.scope import (
    LOOKBACK_DAYS,
    read_parcels_in_scope,
    filter_recent_parcels,
    with_reporting_labels,
)
from parcelyard.plans.sla.zones import ZONE, ZONE_REMARK, with_zone
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.table import Table
from parcelyard.sources.sheets import read_sheet
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

# The mart's 80 columns, in order.
MART_COLUMNS = (
    *(
        "stt_no",
        "stt_id",
        "source",
        "client_code",
        "client_name",
        "product",
        "stt_total_amount",
        "chargeable_weight",
    ),
    *(
        "last_status",
        "stt_booked_at",
        "pod_date",
        "now",
        "fwd_area_origin",
        "fwd_area_dest",
        "origin",
        "destination",
    ),
    *(
        "result_string",
        "sla_origin",
        "sla_destination",
        "estimate_sla",
        *ROUTING_COLUMNS,
        "sla_max",
    ),
    *(
        "booked_month_year",
        "pod_month_year",
        "grouping_source",
        "mother_account",
        ZONE,
        ZONE_REMARK,
    ),
    *("eta_sla", "act_sla", "diff_sla", "on_process", *MILESTONES, "route_type"),
    *(
        "first",
        "last",
        "first_cargo_created",
        "first_cargo_type",
        "last_cargo_arr",
        "last_cargo_type",
    ),
    *("lag_moda", "lag_route", *JOURNEY_SEGMENTS),
)

# Sort by lane and booking time, which downstream queries filter on.
MART_ORDER = ("origin", "destination", "stt_booked_at")

_PARCEL_COLUMNS = (
    *(
        "stt_no",
        "client_name",
        "stt_total_amount",
        "chargeable_weight",
        "last_status",
        "stt_booked_at",
        "stt_pod_date",
    ),
    *ROUTE_COLUMNS,
)


def build_mart_batch(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build one run's mart rows, including each parcel's scan journey. Conflicting lookup entries fan out a parcel."""

    def load_sheet(name: str) -> DataFrame:
        return read_sheet(spark, warehouse, name)

    recent = filter_recent_parcels(
        read_table(spark, warehouse, "parcels"), run_time, lookback_days
    )
    scans = get_current_scans_for_parcels(
        recent,
        read_table(spark, warehouse, "piece_scans"),
        "history_status",
        "history_location",
    )
    df = read_parcels_in_scope(
        spark, warehouse, run_time, *_PARCEL_COLUMNS, lookback_days=lookback_days
    )
    df = with_zone(df, load_sheet("zones"))

    # Run the shuffle join while rows are still narrow; the remaining joins use small lookup tables.
    df = df.join(summarize_journeys(scans), "stt_id", "left").withColumns(
        segment_days()
    )

    df = with_sla_outcome(Allowances.read(spark, warehouse).budget(df), run_time.date())
    df = with_route_type(
        with_routing(df, load_sheet("routing"), load_sheet("network")),
        load_sheet("islands"),
    )
    return (
        with_reporting_labels(df, load_sheet("branches"))
        .withColumn("now", F.lit(run_time.date()))
        .withColumnsRenamed(
            {"stt_pod_date": "pod_date", "first_hub": "first", "last_hub": "last"}
        )
        .select(*MART_COLUMNS)
    )


def compute_parcel_ages(
    parcels: DataFrame, run_time: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return deduplicated recent parcels with their status and age in calendar days as of the run's UTC date."""
    recent = filter_recent_parcels(parcels, run_time, lookback_days).withColumn(
        "now", F.lit(run_time.date())
    )
    deduplicated = deduplicate_parcels(
        recent, "now", "stt_no", "last_status", "stt_booked_at"
    )
    return deduplicated.withColumn("age_days", days_between("stt_booked_at", "now"))


def run_sla_mart(
    spark: SparkSession,
    warehouse: str,
    target_path: str,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Refresh the 80-column SLA mart for parcels booked within the lookback window."""
    batch = build_mart_batch(spark, warehouse, run_time, lookback_days)
    Table(spark, target_path, MART_ORDER).replace_by_key(
        batch, ["stt_no"], batch_column="now"
    )


def run_age_mart(
    spark: SparkSession,
    warehouse: str,
    target_path: str,
    run_time: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Refresh the age mart, a lightweight variant with only status and age that needs no scans or lookups."""
    batch = compute_parcel_ages(
        read_table(spark, warehouse, "parcels"), run_time, lookback_days
    )
    Table(spark, target_path).replace_by_key(batch, ["stt_no"], batch_column="now")


def sla_mart(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the SLA mart after one run: budget, outcome, zone, route, milestones and cargo per parcel."""
    target_path = new_scratch_folder(spark, "sla-mart")
    run_sla_mart(spark, warehouse, target_path, run_time)
    return Table(spark, target_path).read()


def sla_mart_refresh(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the age mart after three weekly runs; ``now`` shows which run last wrote each row."""
    target_path = new_scratch_folder(spark, "age-mart")
    for weekly_run in get_recent_run_times(run_time, 3, every_days=7):
        run_age_mart(spark, warehouse, target_path, weekly_run)
    return Table(spark, target_path).read()
