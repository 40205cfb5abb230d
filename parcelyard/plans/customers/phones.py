"""Reports on parcel phone numbers: validation, placeholder detection and customer identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.phones import is_mobile_number, phone_key, repair_phone
from parcelyard.functions.text import digits_only
from parcelyard.operators.graphs import connected_components
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

_PHONE_COLUMNS = ("sender_phone", "consignee_phone")

# Each task builds one sketch and a single task merges them all, so cap the number of sketches.
_MAX_SKETCHES = 10_000


def phone_validity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each distinct customer phone with its repaired form, mobile number validity flag and usage count."""
    parcels = deduplicate_parcels(
        read_table(spark, warehouse, "parcels"), *_PHONE_COLUMNS
    )
    phones = parcels.select(
        F.explode(F.array(*_PHONE_COLUMNS)).alias("old_phone")
    ).dropna()
    return (
        phones.groupBy("old_phone")
        .agg(F.count("*").alias("uses"))
        .withColumn("new_phone", repair_phone("old_phone"))
        .withColumn(
            "phone_valid",
            F.when(is_mobile_number("new_phone"), "TRUE").otherwise("FALSE"),
        )
        .select("old_phone", "new_phone", "phone_valid", "uses")
    )


def frequent_phones(
    spark: SparkSession, warehouse: str, min_share: float = 0.002
) -> DataFrame:
    """Return the numbers making up at least ``min_share`` of all phones on bookings: placeholders and bulk senders.

    A frequent-items sketch finds at most ``2 / min_share`` candidates, and a second pass computes their exact counts.
    The long tail of distinct numbers is never shuffled.
    """
    raw_phones = read_table(spark, warehouse, "parcels").select(
        F.explode(F.array(*_PHONE_COLUMNS)).alias("phone")
    )
    phones = raw_phones.filter(F.col("phone").rlike("[0-9]")).select(
        digits_only("phone").alias("phone")
    )
    (candidates,) = (
        phones.coalesce(_MAX_SKETCHES)
        .freqItems(["phone"], support=min_share / 2)
        .first()
    )
    candidate = F.when(F.col("phone").isin(candidates), F.col("phone"))
    counts = phones.groupBy(candidate.alias("phone")).agg(F.count("*").alias("uses"))
    total = counts.agg(F.sum("uses")).scalar()
    return counts.filter(
        F.col("phone").isNotNull() & (F.col("uses") / total >= min_share)
    )


def customer_identity(
    spark: SparkSession, warehouse: str, max_accounts_per_phone: int = 20
) -> DataFrame:
    """Group customer accounts that are linked by shared sender phones, directly or transitively.

    A phone used by more than ``max_accounts_per_phone`` accounts is ignored as a placeholder. Any other phone links
    its accounts to the one with the smallest ID, so the edge count is linear rather than quadratic in accounts.
    """
    orders = (
        read_table(spark, warehouse, "shipments")
        .select("shipment_id", "customer_id")
        .dropna()
    )
    senders = read_table(spark, warehouse, "parcels").select(
        F.trim("shipment_id").alias("shipment_id"),
        phone_key("sender_phone").alias("phone"),
    )
    usage = (
        orders.join(senders.dropna().distinct(), "shipment_id")
        .select("phone", "customer_id")
        .distinct()
    )
    phones = aggregate_by_keys(
        usage,
        ["phone"],
        F.min("customer_id").alias("first_user"),
        F.count("*").alias("users"),
    )
    edges = usage.join(
        phones.filter(F.col("users").between(2, max_accounts_per_phone)), "phone"
    )

    components = connected_components(edges.select("customer_id", "first_user"))
    groups = components.join(
        aggregate_by_keys(components, ["component"], F.count("*").alias("size")),
        "component",
    )
    return join_lookup(
        orders.select("customer_id").distinct(), groups, {"node": "customer_id"}
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
