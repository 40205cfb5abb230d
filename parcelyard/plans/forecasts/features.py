"""Parcel features available at booking time, and the labels that the models are trained to predict."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.casts import is_finite
from parcelyard.functions.statuses import is_delivered
from parcelyard.functions.times import days_between, elapsed_hours
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.plans.sla.budget import (
    LANE_KEY,
    OUTLET_LANES,
    ROUTE_COLUMNS,
    lane_join_keys,
)
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

CATEGORICAL_FEATURES = (
    "product",
    "source",
    "origin",
    "destination",
    "weekday",
    "same_city",
    "gaps",
)
DAY_COUNT_FEATURES = (
    "quote",
    "lane_min",
    "lane_max",
    "origin_days",
    "destination_days",
)
NUMERIC_FEATURES = (*DAY_COUNT_FEATURES, "time_of_day", "pieces", "weight")


def transit_hours() -> Column:
    """Return the hours from booking to delivery; null if the parcel is undelivered or delivery precedes booking."""
    hours = elapsed_hours("stt_booked_at", "stt_pod_date")
    return F.when(is_delivered("last_status") & (hours >= 0), hours)


def is_late_delivery() -> Column:
    """Return whether a delivered parcel took more calendar days than quoted; null if unknown."""
    return F.when(
        is_delivered("last_status"),
        days_between("stt_booked_at", "stt_pod_date") > F.col("quoted_days"),
    )


def build_parcel_features(
    spark: SparkSession, warehouse: str, period_filter: Column
) -> DataFrame:
    """Build features and the ``is_late`` and ``actual_hours`` labels, one row per parcel matching ``period_filter``."""
    parcels = deduplicate_parcels(
        read_table(spark, warehouse, "parcels").filter(period_filter),
        *(
            "stt_booked_at",
            "stt_pod_date",
            "last_status",
            "product",
            "source",
            "pcs",
            "chargeable_weight",
        ),
        *("quoted_days", *ROUTE_COLUMNS),
    )
    parcels = parcels.withColumns(
        {name: F.upper(F.trim(name)) for name in ("product", "source")}
    )
    districts = read_table(spark, warehouse, "districts")
    lanes = read_table(spark, warehouse, "lanes")
    enriched = _with_planned_days(parcels, districts, lanes)

    day_counts = {
        "quote": F.coalesce("quoted_days", "lane_max"),
        "lane_min": F.coalesce("lane_min", "quoted_days"),
        "lane_max": F.coalesce("lane_max", "quoted_days"),
        "origin_days": F.col("origin_days"),
        "destination_days": F.col("destination_days"),
    }
    nullable_columns = ("quoted_days", "lane_max", "origin_days", "destination_days")
    features = {
        **{name: F.greatest(days, F.lit(0.0)) for name, days in day_counts.items()},
        "gaps": F.concat_ws(
            "+", *(F.when(F.col(name).isNull(), name) for name in nullable_columns)
        ),
        "weekday": F.dayname("stt_booked_at"),
        "time_of_day": F.hour("stt_booked_at") / 12 - 1,
        "same_city": F.col("origin") == F.col("destination"),
        "pieces": _safe_log1p(F.col("pcs")),
        "weight": _safe_log1p(F.col("chargeable_weight")),
    }
    labels = {"is_late": is_late_delivery(), "actual_hours": transit_hours()}
    return enriched.withColumns(features | labels).select(
        "stt_id", *labels, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES
    )


def _with_planned_days(
    parcels: DataFrame, districts: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Add the lane's minimum and maximum SLA days and the districts' extra days, averaging duplicate lookup rows."""
    for side, area_column in (
        ("origin", "fwd_area_origin"),
        ("destination", "fwd_area_dest"),
    ):
        extra_days = aggregate_by_keys(
            districts, ["name"], F.avg(f"sla_{side}").alias(f"{side}_days")
        )
        parcels = join_lookup(parcels, extra_days, {"name": area_column})
    low, high = (
        F.regexp_extract("estimate_sla", regex, 1).try_cast("int")
        for regex in (r"^\s*(\d+)", r"(\d+)\s*$")
    )
    outlet_lanes = lanes.filter(F.lower("estimate_sla_type") == OUTLET_LANES)
    sla_ranges = aggregate_by_keys(
        outlet_lanes,
        LANE_KEY,
        F.avg(low).alias("lane_min"),
        F.avg(high).alias("lane_max"),
    )
    return join_lookup(parcels, sla_ranges, lane_join_keys())


def _safe_log1p(value: Column) -> Column:
    return F.when(
        is_finite(value.cast("double")) & (value > 0), F.log1p(value)
    ).otherwise(0.0)
