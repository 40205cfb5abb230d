"""Resolve delivery zones by matching the free-text destination area against the zone map."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.operators.joins import join_lookup
from parcelyard.sources.sheets import read_sheet
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

ZONE = "update_zona_oktober_final"
ZONE_REMARK = "update_ket_oktober_final"
NO_ZONE = "Undefined"

# Service tags that booking desks append to an area. Only the first matching tag in this list is removed.
SERVICE_TAGS = ("(P)", "(PL)", "(V)")


def with_zone(parcels: DataFrame, zone_map: DataFrame) -> DataFrame:
    """Add zone and remark, returning one row per parcel for each distinct pair that matches its area.

    Areas formatted as ``VILLAGE, SUBDISTRICT, REGENCY`` match at village level. Areas with only
    ``SUBDISTRICT, REGENCY`` use the maximum zone of that subdistrict. Both lookups are deduplicated before the
    join to avoid shuffling the parcels.
    """
    villages, subdistricts = _build_zone_lookups(zone_map)
    first, second, third = _split_area("fwd_area_dest")
    place = _strip_service_tag(F.concat(first, F.lit(","), second))
    regency = F.trim(_strip_service_tag(third))
    with_join_keys = parcels.withColumns({"place": place, "rest": regency})
    joined = join_lookup(
        with_join_keys,
        villages,
        {"threelc": "destination", "place": F.rtrim("place"), "regency": "rest"},
    )
    needs_fallback = F.col("by_village").isNull() & (F.col("rest") == "")
    joined = join_lookup(
        joined,
        subdistricts,
        {"threelc": "destination", "place": F.trim("place")},
        only_if=needs_fallback,
    )
    zone_match = F.coalesce("by_village", "by_subdistrict")
    zone = F.coalesce(zone_match["zone"], F.lit(NO_ZONE))
    return joined.select(
        *parcels.columns, zone.alias(ZONE), zone_match["remark"].alias(ZONE_REMARK)
    )


def delivery_zones(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the delivery zone and remark for each parcel."""
    parcels = deduplicate_parcels(
        read_table(spark, warehouse, "parcels"), "destination", "fwd_area_dest"
    )
    return with_zone(parcels, read_sheet(spark, warehouse, "zones")).select(
        "stt_id", ZONE, ZONE_REMARK
    )


def _build_zone_lookups(zone_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build village-level and subdistrict-level lookup tables from the zone map.

    A village without a regency matches two-part areas, like a subdistrict, and falls back to the subdistrict
    lookup for a null zone or remark.
    """
    village, subdistrict, regency = _split_area("mapping_city")
    zone = F.col("update_zona_oktober")
    remark = F.col("update_ket_oktober")
    subdistricts = (
        zone_map.groupBy(
            "threelc",
            F.concat(subdistrict, F.lit(", "), regency).alias("place"),
            remark.alias("remark"),
        )
        .agg(F.max(zone).alias("zone"))
        .withColumn("place", F.trim("place"))
    )
    join_keys = {
        "place": F.rtrim(F.concat(village, F.lit(", "), subdistrict)),
        "regency": F.trim("kab_kota"),
    }
    villages = join_lookup(
        zone_map.withColumns(join_keys),
        subdistricts,
        {"threelc": "threelc", "place": F.trim("place")},
        only_if=F.col("regency") == "",
    )

    def build_zone_struct(zone: Column, remark: Column) -> Column:
        return F.struct(
            F.coalesce(zone, F.lit(NO_ZONE)).alias("zone"), remark.alias("remark")
        )

    by_village = build_zone_struct(
        F.coalesce(zone, "zone"), F.coalesce(remark, "remark")
    ).alias("by_village")
    by_subdistrict = build_zone_struct(F.col("zone"), F.col("remark")).alias(
        "by_subdistrict"
    )
    return (
        villages.select("threelc", "place", "regency", by_village).distinct(),
        subdistricts.select("threelc", "place", by_subdistrict).distinct(),
    )


def _split_area(area_column: str) -> list[Column]:
    return [
        F.split_part(area_column, F.lit(","), F.lit(position)) for position in (1, 2, 3)
    ]


def _strip_service_tag(text: Column) -> Column:
    tag = F.coalesce(
        *(F.when(text.contains(tag), tag) for tag in SERVICE_TAGS), F.lit("")
    )
    return F.replace(text, tag)
