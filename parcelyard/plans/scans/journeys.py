"""Parcel journey reports derived from scans: milestones, cargo legs and segment durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.statuses import AT_DESTINATION_HUB, CARGO
from parcelyard.functions.times import days_between
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.operators.ranking import top_k_per_key
from parcelyard.plans.scans.versions import get_current_scans
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

# Statuses whose earliest scan time is tracked per parcel, normalized to column names.
MILESTONES = """
    bkd pup sti sti_sc hnd cons bagging bag rts cargo_train cargo_truck cargo_plane transit mis_route shortland
    sti_dest sti_dest_sc del hal oda dex sdex codrej pod spod rejected stt_adjusted stt_remove scrap cnx
""".split()

# Start and end milestones of each journey segment.
JOURNEY_SEGMENTS = {
    "first_mile": ("bkd", "sti"),
    "middle_mile": ("sti", "sti_dest"),
    "last_mile": ("sti_dest", "pod"),
}
SEGMENT_BOUNDARY_STATUSES = {
    "bkd": "BKD",
    "sti": "STI",
    "sti_dest": AT_DESTINATION_HUB,
    "pod": "POD",
}


def get_parcel_scans(staged: DataFrame) -> DataFrame:
    """Return the current scans that have a parcel ID, with their status and hub."""
    return get_current_scans(
        staged, "stt_id", "history_status", "history_location"
    ).filter(F.col("stt_id").isNotNull())


def get_milestone_times(scans: DataFrame) -> DataFrame:
    """Return one row per scanned parcel with the earliest time of each milestone across all its pieces."""
    return (
        _with_milestone(scans)
        .groupBy("stt_id")
        .pivot("milestone", MILESTONES)
        .agg(F.min("scanned_at"))
    )


def segment_days() -> dict[str, Column]:
    """Return expressions for first-, middle- and last-mile duration in calendar days, from the milestone columns."""
    return {
        name: days_between(start, end)
        for name, (start, end) in JOURNEY_SEGMENTS.items()
    }


def summarize_journeys(
    scans: DataFrame, milestones: Sequence[str] = MILESTONES
) -> DataFrame:
    """Return one row per scanned parcel with its earliest milestone times and first, last and penultimate cargo legs.

    A parcel's pieces are loaded individually, so cargo scans with the same hub and mode count as one leg. The
    penultimate leg (``lag_*``) therefore comes from the latest cargo scan whose hub or mode differs from the last leg.
    """
    status = F.col("history_status")
    hub = F.col("history_location")
    scanned_at = F.col("scanned_at")
    is_cargo = status.isin(*CARGO)
    last_leg = F.col("last")
    leg = F.when(
        is_cargo,
        F.struct(scanned_at, "history_id", hub.alias("hub"), status.alias("mode")),
    )
    last_legs = aggregate_by_keys(
        scans.filter(is_cargo), ["stt_id"], F.max(leg).alias("last")
    )
    journeys = aggregate_by_keys(
        _with_milestone(scans.join(last_legs, "stt_id", "left")),
        ["stt_id", "last"],
        *(
            F.min(F.when(F.col("milestone") == name, scanned_at)).alias(name)
            for name in milestones
        ),
        F.min(leg).alias("first"),
        F.min(
            F.when(
                (status == AT_DESTINATION_HUB) & (scanned_at >= last_leg.scanned_at),
                scanned_at,
            )
        ).alias("arrival"),
        F.max(
            F.when(~hub.eqNullSafe(last_leg.hub) | (status != last_leg.mode), leg)
        ).alias("before_last"),
    )
    return journeys.select(
        "stt_id",
        *milestones,
        F.col("first.hub").alias("first_hub"),
        last_leg.hub.alias("last_hub"),
        F.col("first.scanned_at").alias("first_cargo_created"),
        F.col("first.mode").alias("first_cargo_type"),
        F.col("arrival").alias("last_cargo_arr"),
        last_leg.mode.alias("last_cargo_type"),
        F.col("before_last.mode").alias("lag_moda"),
        F.concat("before_last.hub", F.lit("-"), last_leg.hub).alias("lag_route"),
    )


def parcel_milestones(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every parcel with its 30 milestone times and its first-, middle- and last-mile durations in days."""
    parcels = deduplicate_parcels(read_table(spark, warehouse, "parcels"), "stt_no")
    milestone_times = get_milestone_times(
        get_current_scans(
            read_table(spark, warehouse, "piece_scans"), "stt_id", "history_status"
        )
    )
    return parcels.join(milestone_times, "stt_id", "left").withColumns(segment_days())


def parcel_cargo_legs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return every parcel joined to the first and last cargo legs of each parcel with the same waybill number."""
    parcels = deduplicate_parcels(read_table(spark, warehouse, "parcels"), "stt_no")
    scans = get_parcel_scans(read_table(spark, warehouse, "piece_scans"))
    legs = summarize_journeys(
        scans.filter(F.col("history_status").isin(*CARGO, AT_DESTINATION_HUB)),
        milestones=(),
    )
    summaries = legs.dropna(subset="last_cargo_type").join(parcels, "stt_id")
    return join_lookup(
        parcels,
        summaries.withColumnRenamed("stt_id", "cargo_stt_id"),
        {"stt_no": "stt_no"},
    ).select(
        "stt_id",
        "cargo_stt_id",
        "stt_no",
        "first_hub",
        "last_hub",
        "first_cargo_created",
        "first_cargo_type",
        "last_cargo_arr",
        "last_cargo_type",
    )


def slowest_lanes(spark: SparkSession, warehouse: str, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` slowest destinations per origin, with mean first-, middle- and last-mile days."""
    scans = get_current_scans(
        read_table(spark, warehouse, "piece_scans"), "stt_id", "history_status"
    )
    status = F.col("history_status")
    boundary_times = [
        F.min(F.when(status == code, F.col("scanned_at"))).alias(name)
        for name, code in SEGMENT_BOUNDARY_STATUSES.items()
    ]
    journeys = (
        scans.filter(status.isin(*SEGMENT_BOUNDARY_STATUSES.values()))
        .groupBy("stt_id")
        .agg(*boundary_times)
        .dropna()
    )
    parcels = deduplicate_parcels(
        read_table(spark, warehouse, "parcels"), "origin", "destination"
    ).dropna()
    lanes = (
        parcels.join(journeys, "stt_id")
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("parcels"),
            *(F.avg(days).alias(name) for name, days in segment_days().items()),
            F.avg(days_between("bkd", "pod")).alias("total_days"),
        )
    )
    slowest_first = [F.round("total_days", 6).desc(), F.desc("parcels"), "destination"]
    return top_k_per_key(lanes, ["origin"], slowest_first, top_k, "place").select(
        "origin", "place", *lanes.columns[1:]
    )


def _with_milestone(scans: DataFrame) -> DataFrame:
    return scans.withColumn(
        "milestone", F.translate(F.lower("history_status"), " -", "__")
    )
