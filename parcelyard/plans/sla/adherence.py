"""Route adherence: compare delivered pieces' actual and planned routes to track adoption of the new routing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.statuses import is_delivered
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.operators.timeline import Timeline, busy_keys
from parcelyard.plans.scans.versions import get_current_scans
from parcelyard.plans.sla.scope import with_product_overrides
from parcelyard.sources.sheets import read_sheet
from parcelyard.sources.warehouse import deduplicate_parcels, read_table


def build_actual_routes(staged_scans: DataFrame) -> DataFrame:
    """Return the hub sequence per parcel and piece as ``actual_route``, aggregating only scans that change hub."""
    hub = F.col("history_location")
    order_by = ["stt_id", "scanned_at", "history_id"]
    scans = (
        get_current_scans(staged_scans, "stt_id", "stt_piece_id", "history_location")
        .dropna()
        .filter(hub != "")
    )
    timeline = Timeline.of(
        scans, "stt_piece_id", order_by, busy_keys(staged_scans, "stt_piece_id")
    )
    with_previous_hub = timeline.previous("before", ["history_location"]).rows()
    hub_changes = with_previous_hub.filter(
        ~hub.eqNullSafe(F.col("before.history_location"))
    )
    stops = F.sort_array(F.collect_list(F.struct("scanned_at", "history_id", hub)))[
        "history_location"
    ]
    return hub_changes.groupBy("stt_id", "stt_piece_id").agg(
        F.array_join(stops, "-").alias("actual_route")
    )


def route_adherence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each piece of a delivered parcel, its route, and whether it matches the new plan, old plan or neither."""
    delivered = read_table(spark, warehouse, "parcels").filter(
        is_delivered("last_status")
    )
    delivered = delivered.withColumn(
        "route", F.concat("origin", F.lit("-"), "destination")
    )
    parcels = deduplicate_parcels(
        delivered, "route", "product", "source", "client_code"
    )
    parcels = with_product_overrides(parcels, read_sheet(spark, warehouse, "overrides"))
    pieces = parcels.join(
        build_actual_routes(read_table(spark, warehouse, "piece_scans")), "stt_id"
    )

    route_aggs = (
        F.collect_set(_deduplicate_consecutive_stops(f"{plan}_route")).alias(plan)
        for plan in ("old", "new")
    )
    planned_routes = aggregate_by_keys(
        read_sheet(spark, warehouse, "network"), ["route", "product"], *route_aggs
    )
    adherence = (
        F.when(F.col("new").isNull(), "unplanned")
        .when(F.array_contains("new", F.col("actual_route")), "new")
        .when(F.array_contains("old", F.col("actual_route")), "old")
        .otherwise("off_plan")
    )
    joined = join_lookup(
        pieces, planned_routes, {"route": "route", "product": "product"}
    )
    return joined.select(
        "stt_id",
        "stt_piece_id",
        "route",
        "product",
        "actual_route",
        adherence.alias("verdict"),
    )


def _deduplicate_consecutive_stops(route_column: str) -> Column:
    stops = F.split(route_column, "-")
    return F.array_join(
        F.filter(stops, lambda stop, index: ~stop.eqNullSafe(F.get(stops, index - 1))),
        "-",
    )
