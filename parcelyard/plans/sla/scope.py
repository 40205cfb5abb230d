"""Select the parcels in scope for a run and resolve their effective product and account."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME, to_local_time
from parcelyard.functions.sales import (
    NEXT_DAY_PRODUCT,
    display_product,
    lane_product,
    source_group,
)
from parcelyard.functions.times import in_lookback, format_month
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.sources.sheets import read_sheet
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

LOOKBACK_DAYS = 30


def filter_recent_parcels(
    parcels: DataFrame, run_time: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep parcels booked in the lookback window ending on the run's local date, excluding null and test users."""
    booked_recently = in_lookback(
        "stt_booked_at", to_local_time(run_time).date(), lookback_days
    )
    return parcels.filter(booked_recently & ~F.col("created_name").rlike("(?i)testing"))


def with_product_overrides(parcels: DataFrame, overrides: DataFrame) -> DataFrame:
    """Override the booked ``product`` with next-day for corporate clients whose contract specifies it."""
    next_day_overrides = overrides.filter(
        (F.col("sla_edit") == "Onepack") & F.col("nama_customer").isNotNull()
    )
    clients = aggregate_by_keys(next_day_overrides, ["code_customer"]).withColumn(
        "agreed_product", F.lit(NEXT_DAY_PRODUCT)
    )
    joined = join_lookup(
        parcels,
        clients,
        {"code_customer": "client_code"},
        only_if=F.col("source") == "CORPORATE",
    )
    return joined.withColumn("product", F.coalesce("agreed_product", "product")).drop(
        "agreed_product"
    )


def with_reporting_labels(parcels: DataFrame, branches: DataFrame) -> DataFrame:
    """Add the source group, booking and delivery months and parent account, and format ``product`` for display.

    Parcels fan out if their client appears more than once in the branch sheet.
    """
    accounts = branches.select("customer_branch_code", "mother_account")
    return join_lookup(
        parcels, accounts, {"customer_branch_code": "client_code"}
    ).withColumns(
        {
            "product": display_product("product"),
            "grouping_source": source_group("source"),
            "booked_month_year": format_month("stt_booked_at"),
            "pod_month_year": format_month("stt_pod_date"),
        }
    )


def read_parcels_in_scope(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime,
    *columns: str,
    lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Read deduplicated recent parcels: ``stt_id``, ``source``, ``client_code``, effective ``product``, ``columns``."""
    recent = filter_recent_parcels(
        read_table(spark, warehouse, "parcels"), run_time, lookback_days
    )
    parcels = deduplicate_parcels(recent, "source", "client_code", "product", *columns)
    return with_product_overrides(parcels, read_sheet(spark, warehouse, "overrides"))


def sla_parcel_scope(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the in-scope parcels with their effective product, source group, months and parent account."""
    parcels = read_parcels_in_scope(
        spark, warehouse, run_time, "stt_no", "stt_booked_at", "stt_pod_date"
    )
    parcels = parcels.withColumn("lane_product", lane_product("product"))
    return with_reporting_labels(
        parcels, read_sheet(spark, warehouse, "branches")
    ).select(
        "stt_id",
        "stt_no",
        "source",
        "client_code",
        "product",
        "lane_product",
        "grouping_source",
        "booked_month_year",
        "pod_month_year",
        "mother_account",
    )
