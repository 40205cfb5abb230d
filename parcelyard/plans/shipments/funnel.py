"""Shipment funnel metrics, from order creation to delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.statuses import is_delivered
from parcelyard.functions.times import calendar_day, elapsed_hours
from parcelyard.sources.warehouse import read_table


def shipment_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count orders that were collected, booked as parcels and delivered, per creation day and channel.

    Pickup tasks and parcels are aggregated to one row per shipment before the join to avoid double counting and skew.
    """
    orders = read_table(spark, warehouse, "shipments").filter(
        F.col("created_at").isNotNull() & ~F.col("is_deleted").eqNullSafe(True)
    )
    tasks = read_table(spark, warehouse, "pickup_tasks")
    pickups = tasks.groupBy("shipment_id").agg(
        F.min("finished_at").alias("collected_at")
    )
    bookings = (
        read_table(spark, warehouse, "parcels")
        .groupBy(F.trim("shipment_id").alias("shipment_id"))
        .agg(F.count_if(is_delivered("last_status")).alias("deliveries"))
    )
    return (
        orders.join(pickups, "shipment_id", "left")
        .join(bookings, "shipment_id", "left")
        .groupBy(calendar_day("created_at").alias("day"), "channel")
        .agg(
            F.count("*").alias("shipments"),
            F.count("collected_at").alias("collected"),
            F.count("deliveries").alias("booked"),
            F.count_if(F.col("deliveries") > 0).alias("delivered"),
            F.avg(elapsed_hours("created_at", "collected_at")).alias(
                "mean_pickup_hours"
            ),
        )
    )
