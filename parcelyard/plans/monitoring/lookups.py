"""Audits for missing and duplicate join keys, which silently shorten SLAs or fan out mart rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName
from parcelyard.functions.sales import lane_product
from parcelyard.functions.statuses import is_open
from parcelyard.functions.text import empty_to_null
from parcelyard.functions.times import days_between
from parcelyard.plans.sla.budget import OUTLET_LANES, ROUTE_COLUMNS
from parcelyard.plans.sla.scope import LOOKBACK_DAYS
from parcelyard.sources.sheets import read_sheet
from parcelyard.sources.warehouse import deduplicate_parcels, read_table


def lookup_gap_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return parcel join keys that match zero or multiple lookup rows, with the number of parcels affected."""
    districts = read_table(spark, warehouse, "districts").select("name")
    lanes = read_table(spark, warehouse, "lanes").filter(
        F.col("estimate_sla_type") == OUTLET_LANES
    )
    lookups = {
        "origin_district": (F.col("fwd_area_origin"), districts),
        "destination_district": (F.col("fwd_area_dest"), districts),
        "lane": (
            _lane_key("origin", "destination", lane_product("product")),
            lanes.select(
                _lane_key(
                    "estimate_sla_origin",
                    "estimate_sla_destination",
                    "estimate_sla_product",
                )
            ),
        ),
        "island": (
            F.col("destination"),
            read_sheet(spark, warehouse, "islands").select("lc"),
        ),
        "branch": (
            F.col("client_code"),
            read_sheet(spark, warehouse, "branches").select("customer_branch_code"),
        ),
        "outlet": (
            F.col("pos_code"),
            read_sheet(spark, warehouse, "outlets").select("poscode"),
        ),
    }

    parcels = read_table(spark, warehouse, "parcels")
    parcels = deduplicate_parcels(
        parcels, *ROUTE_COLUMNS, "product", "client_code", "pos_code"
    )
    keys = parcels.select(*(key.alias(name) for name, (key, _) in lookups.items()))
    parcel_counts = _count_by_lookup_key(
        keys.unpivot([], list(lookups), "lookup", "lookup_key"), "parcels"
    )
    lookup_keys = (
        df.toDF("lookup_key").withColumn("lookup", F.lit(name))
        for name, (_, df) in lookups.items()
    )
    match_counts = _count_by_lookup_key(reduce(DataFrame.union, lookup_keys), "matches")
    return (
        parcel_counts.join(match_counts, ["lookup", "lookup_key"], "left")
        .fillna(0, ["matches"])
        .filter(F.col("matches") != 1)
        .select("lookup", "lookup_key", "matches", "parcels")
    )


def district_alias_suggestions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Suggest a district for each area name that matches the district table only after normalization.

    ``uses`` counts the parcel origins and destinations whose SLA is missing that district's days.
    """
    area_cols = ("fwd_area_origin", "fwd_area_dest")
    parcels = deduplicate_parcels(read_table(spark, warehouse, "parcels"), *area_cols)
    areas = (
        parcels.select(F.explode(F.array(*area_cols)).alias("area"))
        .groupBy("area")
        .agg(F.count("*").alias("uses"))
    )
    names = read_table(spark, warehouse, "districts").select("name")
    shortest_name = F.min_by("name", F.struct(F.length("name"), "name")).alias(
        "district"
    )
    districts = names.groupBy(_normalize_area("name").alias("plain")).agg(shortest_name)
    unmatched = areas.join(
        names, F.col("area") == F.col("name"), "left_anti"
    ).withColumn("plain", _normalize_area("area"))
    return unmatched.join(districts, "plain").select("area", "district", "uses")


def waybill_reuse_audit(
    spark: SparkSession, warehouse: str, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return waybills shared by multiple parcels, which the marts cannot distinguish.

    ``shares_window`` indicates whether all of the parcels fit in one run's lookback window. If not, no single run of
    the SLA mart includes them all, and the later parcel's rows overwrite the earlier parcel's.
    """
    parcels = read_table(spark, warehouse, "parcels").dropna(subset="stt_no")
    return (
        deduplicate_parcels(parcels, "stt_no", "stt_booked_at", "last_status")
        .groupBy("stt_no")
        .agg(
            F.count("*").alias("parcels"),
            F.count_if(is_open("last_status")).alias("open_parcels"),
            F.min("stt_booked_at").alias("first_booked_at"),
            F.max("stt_booked_at").alias("last_booked_at"),
        )
        .filter(F.col("parcels") > 1)
        .withColumn(
            "shares_window",
            days_between("first_booked_at", "last_booked_at") <= lookback_days,
        )
    )


def _normalize_area(area: ColumnOrName) -> Column:
    """Return an area's first three comma-separated parts, uppercased and without tags or spaces, or null if empty."""
    return empty_to_null(
        F.regexp_replace(F.upper(F.substring_index(area, ",", 3)), r"\([A-Z]*\)| ", "")
    )


def _lane_key(
    origin: ColumnOrName, destination: ColumnOrName, product: ColumnOrName
) -> Column:
    return F.concat(origin, F.lit("|"), destination, F.lit("|"), product)


def _count_by_lookup_key(keys: DataFrame, count_column: str) -> DataFrame:
    return (
        keys.dropna()
        .groupBy("lookup", "lookup_key")
        .agg(F.count("*").alias(count_column))
    )
