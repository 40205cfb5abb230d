"""Hub network reports derived from scans: peak occupancy, parcel volume and fastest routes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.times import calendar_day, elapsed_seconds
from parcelyard.operators.graphs import shortest_paths
from parcelyard.plans.scans.versions import (
    get_current_scans,
    build_piece_timeline,
    get_scan_versions,
)
from parcelyard.scratch import materialize
from parcelyard.sources.warehouse import read_table

# A theta sketch keeps the 2^13 smallest hashes: exact up to that many parcels, with a 1.1% standard error above that.
_SKETCH_BITS = 13


def hub_peak_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the number of stays started and ended, and the peak and closing piece counts, per hub and day.

    A stay lasts from a piece's scan at a hub until its next scan. To avoid a skewed task for the main hub, the running
    count is partitioned by hub and day (at most one row per second) and carried forward using daily totals.
    """
    staged = read_table(spark, warehouse, "piece_scans")
    scans = get_current_scans(
        staged, "stt_piece_id", "history_location"
    ).withColumnRenamed("history_location", "hub")
    scans_with_next = (
        build_piece_timeline(scans, staged).following("next", ["scanned_at"]).rows()
    )
    stays = scans_with_next.filter(
        (F.col("hub") != "") & (F.col("next.scanned_at") > F.col("scanned_at"))
    )
    events = stays.select(
        "hub",
        F.posexplode(F.array("scanned_at", "next.scanned_at")).alias(
            "is_end", "instant"
        ),
    )
    event_counts = events.groupBy(
        "hub", calendar_day("instant").alias("day"), "instant"
    ).agg(F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended"))
    intraday_window = Window.partitionBy("hub", "day").orderBy("instant")
    daily_totals = (
        event_counts.withColumn(
            "gain", F.sum(F.col("started") - F.col("ended")).over(intraday_window)
        )
        .groupBy("hub", "day")
        .agg(
            F.sum("started").alias("stays_started"),
            F.sum("ended").alias("stays_ended"),
            F.max("gain").alias("gain"),
        )
    )
    net_change = F.col("stays_started") - F.col("stays_ended")
    closing = F.sum(net_change).over(Window.partitionBy("hub").orderBy("day"))
    return daily_totals.withColumns(
        {"peak_pieces": closing - net_change + F.col("gain"), "closing_pieces": closing}
    ).drop("gain")


def hub_distinct_parcels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate distinct parcel counts per hub and week, per hub, per week and overall by merging theta sketches."""
    scans = get_scan_versions(
        read_table(spark, warehouse, "piece_scans"), "stt_id", "history_location"
    ).dropna()
    week_start = F.trunc(calendar_day("scanned_at"), "week")
    weekly_sketches = scans.groupBy(
        F.col("history_location").alias("hub"), week_start.alias("week_start")
    ).agg(
        F.count("*").alias("scan_rows"),
        F.theta_sketch_agg("stt_id", _SKETCH_BITS).alias("sketch"),
    )
    return weekly_sketches.cube("hub", "week_start").agg(
        F.sum("scan_rows").alias("scan_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
            "parcels"
        ),
    )


def hub_links(staged: DataFrame) -> DataFrame:
    """Return observed hub-to-hub edges as ``source``, ``target`` and ``cost`` (mean transit time in whole seconds)."""
    scans = get_current_scans(staged, "stt_piece_id", "history_location").filter(
        F.col("history_location") != ""
    )
    scans_with_next = (
        build_piece_timeline(scans, staged)
        .following("next", ["history_location", "scanned_at"])
        .rows()
    )
    transfers = scans_with_next.select(
        F.col("history_location").alias("source"),
        F.col("next.history_location").alias("target"),
        elapsed_seconds("scanned_at", "next.scanned_at").alias("seconds"),
    ).filter((F.col("source") != F.col("target")) & (F.col("seconds") > 0))
    return transfers.groupBy("source", "target").agg(
        F.expr("sum(seconds) div count(*)").alias("cost")
    )


def hub_fastest_routes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the fastest route over observed links for each connected hub pair, with the direct transit time if any."""
    links = materialize(
        hub_links(read_table(spark, warehouse, "piece_scans")), "hub-links"
    )
    direct_links = links.withColumnRenamed("cost", "direct_seconds")
    routes = shortest_paths(links).join(direct_links, ["source", "target"], "left")
    return routes.withColumnsRenamed(
        {"source": "from_hub", "target": "to_hub", "cost": "best_seconds"}
    )
