"""SLA attainment rates and per-lane SLA calibration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME
from parcelyard.functions.sales import display_product
from parcelyard.functions.statuses import is_delivered
from parcelyard.functions.times import days_between
from parcelyard.plans.sla.budget import ROUTE_COLUMNS, Allowances
from parcelyard.plans.sla.routes import with_route_type
from parcelyard.plans.sla.scope import filter_recent_parcels
from parcelyard.sources.sheets import read_sheet
from parcelyard.sources.warehouse import deduplicate_parcels, read_table


def sla_attainment(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute SLA attainment by booked product and route type for parcels booked in the last 30 days."""
    islands = (
        read_sheet(spark, warehouse, "islands")
        .groupBy("lc")
        .agg(F.max("pulau").alias("pulau"))
    )
    return (
        with_route_type(_get_sla_and_actual_days(spark, warehouse, run_time), islands)
        .groupBy(display_product("product").alias("product"), "route_type")
        .agg(
            F.count("*").alias("parcels"),
            F.count("taken").alias("delivered"),
            F.count_if(F.col("taken") <= F.col("sla_max")).alias("met"),
        )
        .withColumn("met_share", F.try_divide("met", "delivered"))
    )


def promise_calibration(
    spark: SparkSession,
    warehouse: str,
    run_time: datetime = SNAPSHOT_TIME,
    target_percent: int = 90,
) -> DataFrame:
    """Compute the minimum extra SLA days needed to reach the target on-time rate for each lane and product.

    A negative value means the SLA could be shortened.
    """
    lane_keys = ["origin", "destination", "product"]
    days_over = F.col("days_over")
    delivery_count = F.col("count")
    histogram = (
        _get_sla_and_actual_days(spark, warehouse, run_time)
        .dropna(subset=["origin", "destination", "taken"])
        .withColumns(
            {
                "product": display_product("product"),
                "days_over": F.col("taken") - F.col("sla_max"),
            }
        )
        .groupBy(*lane_keys, "days_over")
        .count()
    )
    window = Window.partitionBy(*lane_keys)
    reaches_target = 100 * F.sum(delivery_count).over(
        window.orderBy(days_over)
    ) >= target_percent * F.col("delivered")
    return (
        histogram.withColumn("delivered", F.sum(delivery_count).over(window))
        .withColumn("is_enough", reaches_target)
        .groupBy(*lane_keys, "delivered")
        .agg(
            F.sum(F.when(days_over <= 0, delivery_count).otherwise(0)).alias("met"),
            F.min(F.when(F.col("is_enough"), days_over)).alias("extra_days"),
        )
    )


def _get_sla_and_actual_days(
    spark: SparkSession, warehouse: str, run_time: datetime
) -> DataFrame:
    """Return deduplicated recent parcels with their maximum budget ``sla_max`` and, if delivered, days ``taken``."""
    recent = filter_recent_parcels(read_table(spark, warehouse, "parcels"), run_time)
    actual_days = F.when(
        is_delivered("last_status"), days_between("stt_booked_at", "stt_pod_date")
    )
    parcels = deduplicate_parcels(
        recent.withColumn("taken", actual_days), "product", *ROUTE_COLUMNS, "taken"
    )
    return Allowances.read(spark, warehouse).most_generous().budget(parcels)
