"""Parse tracking service responses: ``{"stts": [{<header fields>, "history": [<events>]}]}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import pushdown_barrier
from parcelyard.functions.documents import (
    extract_first_json_object,
    object_fields,
    valid_json,
)
from parcelyard.functions.times import elapsed_seconds, parse_timestamp, time_slot
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.plans.scans.versions import get_current_scans
from parcelyard.sources.warehouse import read_table

HEADER_FIELDS = (
    "stt_no",
    "product_type",
    "origin",
    "destination",
    "current_status",
    "sender_name",
    "recipient_name",
)
EVENT_FIELDS = ("datetime", "status_code", "location", "remarks")

# Keep events as JSON strings and parse them individually, so one malformed event does not invalidate the whole history.
_PARCEL_SCHEMA = ", ".join(
    [*(f"{name} string" for name in HEADER_FIELDS), "history array<string>"]
)
_EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_FIELDS)


def with_parsed_parcel(responses: DataFrame) -> DataFrame:
    """Add ``document`` (the ``body`` if it is valid JSON) and the ``parcel`` struct (its first ``stts`` element)."""
    validated = responses.withColumn("document", pushdown_barrier(valid_json("body")))
    return validated.withColumn(
        "parcel",
        pushdown_barrier(
            F.from_json(extract_first_json_object("document", "stts"), _PARCEL_SCHEMA)
        ),
    )


def explode_events(parcels: DataFrame) -> DataFrame:
    """Explode ``parcel.history`` into one row per event, with a 1-based ``event_no`` and a parsed ``event`` struct."""
    exploded = parcels.select(
        "*", F.posexplode("parcel.history").alias("event_no", "event")
    )
    numbered = exploded.withColumn("event_no", F.col("event_no") + 1)
    return numbered.withColumn(
        "event", pushdown_barrier(F.from_json("event", _EVENT_SCHEMA))
    )


def tracking_header_fields(
    spark: SparkSession, warehouse: str, max_fields: int = 7
) -> DataFrame:
    """Return the first ``max_fields`` parcel fields of each recorded response in document order, regardless of name."""
    responses = read_table(spark, warehouse, "tracking_responses")
    validated = responses.select(
        "request_id", pushdown_barrier(valid_json("body")).alias("document")
    )
    leading_fields = F.slice(
        object_fields(extract_first_json_object("document", "stts")), 1, max_fields
    )
    return validated.select(
        "request_id", F.posexplode(leading_fields).alias("index", "field")
    ).select(
        "request_id",
        (F.col("index") + 1).alias("field_no"),
        F.col("field.name").alias("field_name"),
        F.col("field.text").alias("field_value"),
    )


def tracking_scan_gaps(
    spark: SparkSession, warehouse: str, tolerance_seconds: int = 300
) -> DataFrame:
    """Return tracking service events that have no matching warehouse scan within ``tolerance_seconds``."""
    responses = with_parsed_parcel(
        read_table(spark, warehouse, "tracking_responses").filter(
            F.col("http_status") == 200
        )
    )
    events = (
        explode_events(responses)
        .select(
            "request_id",
            "sttno",
            "event.status_code",
            parse_timestamp("event.datetime").alias("event_time"),
        )
        .dropna()
        .groupBy("sttno", "status_code", "event_time")
        .agg(F.count_distinct("request_id").alias("responses"))
    )
    requested_waybills = aggregate_by_keys(
        read_table(spark, warehouse, "tracking_responses"), ["sttno"]
    )
    parcels = read_table(spark, warehouse, "parcels").select(
        "stt_id", F.col("stt_no").alias("sttno")
    )
    tracked_parcels = aggregate_by_keys(
        parcels.join(requested_waybills, "sttno", "left_semi"), ["stt_id", "sttno"]
    )
    scans = get_current_scans(
        read_table(spark, warehouse, "piece_scans"), "stt_id", "history_status"
    )
    scans = scans.join(tracked_parcels, "stt_id").withColumnRenamed(
        "history_status", "status_code"
    )

    known_waybills = aggregate_by_keys(tracked_parcels, ["sttno"]).withColumn(
        "known_waybill", F.lit(True)
    )
    gaps = join_lookup(
        _find_unmatched_events(events, scans, tolerance_seconds),
        known_waybills,
        {"sttno": "sttno"},
    )
    return gaps.fillna(False, "known_waybill").select(
        "sttno", "status_code", "event_time", "known_waybill", "responses"
    )


def _find_unmatched_events(
    events: DataFrame, scans: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Anti-join events to scans with the same waybill and status within ``tolerance_seconds``.

    Scans are aggregated to the first and last of each time bucket, so an event is compared with at most three rows.
    A bucket is no wider than the tolerance, so if any of its scans is within the tolerance, its first or last is too.
    """
    keys = ["sttno", "status_code"]
    bucket_seconds = max(tolerance_seconds, 1)
    scan_buckets = (
        scans.groupBy(*keys, time_slot("scanned_at", bucket_seconds).alias("slot"))
        .agg(F.min("scanned_at").alias("first"), F.max("scanned_at").alias("last"))
        .withColumn("slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)))
        .withColumnsRenamed(
            {"sttno": "scanned_waybill", "status_code": "scanned_status"}
        )
    )
    join_condition = (
        (F.col("sttno") == F.col("scanned_waybill"))
        & (F.col("status_code") == F.col("scanned_status"))
        & (time_slot("event_time", bucket_seconds) == F.col("slot"))
        & (elapsed_seconds("event_time", "first") <= tolerance_seconds)
        & (elapsed_seconds("last", "event_time") <= tolerance_seconds)
    )
    return events.join(scan_buckets, join_condition, "left_anti")
