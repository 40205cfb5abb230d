"""Select the waybills that need to be verified against the tracking service."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.times import parse_report_time
from parcelyard.operators.ranking import last_row
from parcelyard.operators.records import get_accepted_records, map_values, named_values
from parcelyard.plans.reports.delivery import DELIVERY_FORMAT
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.csv import write_csv
from parcelyard.sources.warehouse import read_feeds, read_table

# The report columns to compare, mapped to their raw headers in the source files.
_HEADERS = {
    "sttno": "STT No.",
    "laststatus": "Last Status",
    "sttdate": "STTDate",
    "isspod": "IsSPOD",
}
_STRICT_FORMAT = replace(
    DELIVERY_FORMAT, column_name=lambda header: header, pad_short_records=False
)


def find_waybills_to_backfill(
    delivery_records: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return waybills whose latest delivery-report record is unknown, incomplete or inconsistent with the warehouse.

    Each row includes the reason and the source file.
    """
    columns = list(_HEADERS)
    parsed = get_accepted_records(
        _STRICT_FORMAT.parse(delivery_records, list(_HEADERS.values()))
    )
    trimmed = map_values(
        parsed, lambda value: F.btrim(value, F.lit(" \t"))
    ).withColumns(named_values(columns))
    records = trimmed.select(*columns, "file_path", "line_no").dropna(subset="sttno")
    latest_records = last_row(records, ["sttno"], ["file_path", "line_no"])

    warehouse_statuses = parcels.select(
        F.col("stt_no").alias("sttno"), F.col("last_status").alias("laststatus")
    ).distinct()
    known_waybills = (
        warehouse_statuses.select("sttno")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    joined = latest_records.join(known_waybills, "sttno", "left").join(
        warehouse_statuses.withColumn("agrees", F.lit(True)),
        ["sttno", "laststatus"],
        "left",
    )
    status = F.col("laststatus")
    reason = (
        F.when(F.col("is_known").isNull(), "unknown_waybill")
        .when(status.isNull(), "no_status")
        .when(parse_report_time("sttdate").isNull(), "bad_booking_time")
        .when(
            (status == "POD") & parse_report_time("isspod").isNull(), "no_delivery_time"
        )
        .when(F.col("agrees").isNull(), "status_differs")
    )
    return joined.select("sttno", reason.alias("reason"), "file_path").dropna(
        subset="reason"
    )


def run_backfill_key_list(
    spark: SparkSession, warehouse: str, exports: str
) -> DataFrame:
    """Write the waybills to backfill as key files under ``<exports>/backfill_keys``, and return them."""
    keys = find_waybills_to_backfill(
        read_feeds(spark, warehouse, "delivery"),
        read_table(spark, warehouse, "parcels"),
    )
    keys = materialize(keys, "backfill-keys")
    write_csv(keys, exports, "backfill_keys")
    return keys


def backfill_key_list(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the key list for a tracking backfill: each flagged waybill with its reason and source report."""
    return run_backfill_key_list(
        spark, warehouse, new_scratch_folder(spark, "backfill-keys")
    )
