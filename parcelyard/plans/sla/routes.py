"""Planned routing and route type classification for parcels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME
from parcelyard.functions.sales import INTERNATIONAL_PRODUCT
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.plans.sla.scope import read_parcels_in_scope
from parcelyard.sources.sheets import read_sheet

# Maps network sheet columns to their names in the mart.
NETWORK_COLUMNS = {
    "old_route": "route_normal_old",
    "old_route_moda": "transport_normal_old",
    "new_route": "route_implementasi_new",
    "new_route_moda": "transport_implementasi_new",
}
ROUTING_COLUMNS = (
    *NETWORK_COLUMNS.values(),
    "sla_july_old",
    "sla_october_new",
    "keterangan",
)


def with_routing(
    parcels: DataFrame, routing: DataFrame, network: DataFrame
) -> DataFrame:
    """Add the route code ``result_string``, then join the network and routing sheets on route code and product."""
    with_route_code = parcels.withColumn(
        "result_string", F.concat("origin", F.lit("-"), "destination")
    )
    planned_routes = network.withColumnsRenamed(NETWORK_COLUMNS).distinct()
    joined = join_lookup(
        with_route_code,
        planned_routes,
        {"route": "result_string", "product": "product"},
    )
    return join_lookup(
        joined,
        routing.distinct(),
        {"route_code": "result_string", "product": "product"},
    )


def with_route_type(parcels: DataFrame, islands: DataFrame) -> DataFrame:
    """Add ``route_type``. If a city maps to multiple islands, the parcel gets one row per resulting type."""
    city_agg = F.struct(
        F.collect_set("pulau").alias("islands"),
        F.bool_and(F.col("pulau").isNotNull()).alias("is_known"),
    )
    cities = aggregate_by_keys(islands, ["lc"], city_agg.alias("city"))
    joined = join_lookup(
        parcels, cities.withColumnRenamed("city", "start"), {"lc": "origin"}
    )
    joined = join_lookup(
        joined, cities.withColumnRenamed("city", "end"), {"lc": "destination"}
    )

    origin_islands = F.col("start.islands")
    dest_islands = F.col("end.islands")
    may_be_inter_island = (
        F.least(F.size(origin_islands), F.size(dest_islands)) > 0
    ) & (F.size(F.array_union(origin_islands, dest_islands)) > 1)
    has_unknown_island = ~F.coalesce(
        F.col("start.is_known") & F.col("end.is_known"), F.lit(False)
    )
    fallback_type = F.when(
        F.col("product") == INTERNATIONAL_PRODUCT, "INTERNATIONAL"
    ).otherwise("Undefined")
    intercity_types = F.array(
        F.when(F.arrays_overlap(origin_islands, dest_islands), "INTRA-ISLAND"),
        F.when(may_be_inter_island, "INTER-ISLAND"),
        F.when(has_unknown_island, fallback_type),
    )
    route_types = F.when(
        F.col("origin") == F.col("destination"), F.lit(["INTRA-CITY"])
    ).otherwise(intercity_types)
    return (
        joined.withColumn("route_type", F.explode(route_types))
        .dropna(subset="route_type")
        .drop("start", "end")
    )


def sla_routes(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each recent parcel with its old and new routing and its route type."""
    parcels = read_parcels_in_scope(spark, warehouse, run_time, "origin", "destination")
    routed = with_routing(
        parcels,
        read_sheet(spark, warehouse, "routing"),
        read_sheet(spark, warehouse, "network"),
    )
    classified = with_route_type(routed, read_sheet(spark, warehouse, "islands"))
    return classified.select("stt_id", "result_string", *ROUTING_COLUMNS, "route_type")
