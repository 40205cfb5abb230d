"""Latest ledger entries per waybill and payment type, updated incrementally from a feed of changed waybills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_DATE
from parcelyard.functions.times import start_of_day
from parcelyard.operators.joins import aggregate_by_keys
from parcelyard.operators.ranking import get_latest_rows
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.csv import write_csv_file
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import read_table

WAYBILL = "pg_trx_stt_no"
ENTRY_COLUMNS = {
    WAYBILL: "string",
    "pg_trx_type": "string",
    "pg_trx_amount": "decimal(18,2)",
    "pg_trx_activity": "string",
    "pg_trx_created_at": "timestamp_ntz",
}


def get_latest_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest entries per waybill and type, keeping ties. Drop rows with a null waybill, type or time."""
    return get_latest_rows(
        ledger.select(*ENTRY_COLUMNS), [WAYBILL, "pg_trx_type"], "pg_trx_created_at"
    )


def run_payment_latest(
    spark: SparkSession,
    warehouse: str,
    changes: DataFrame,
    target: str,
    export_file: str,
) -> None:
    """Recompute changed waybills from their full ledger history, and export the entire table as a single CSV file.

    ``changes`` only needs a ``pg_trx_stt_no`` column, so the nightly ledger load can be passed directly.
    """
    history = read_table(spark, warehouse, "payment_ledger").join(
        aggregate_by_keys(changes, [WAYBILL]), WAYBILL, "left_semi"
    )
    table = Table(spark, target)
    table.replace_by_key(get_latest_entries(history), [WAYBILL], delete_keys=changes)
    write_csv_file(table.read(), export_file)


def payment_latest(
    spark: SparkSession, warehouse: str, changed_since: date = SNAPSHOT_DATE
) -> DataFrame:
    """Build the latest entries from loads before ``changed_since``, then apply the remaining loads incrementally."""
    scratch_dir = new_scratch_folder(spark, "payment-latest")
    table = Table(spark, f"{scratch_dir}/table")
    ledger = read_table(spark, warehouse, "payment_ledger")
    is_recent = F.col("loaded_at") >= start_of_day(changed_since)
    table.overwrite(get_latest_entries(ledger.filter(~is_recent)))
    run_payment_latest(
        spark,
        warehouse,
        ledger.filter(is_recent),
        table.path,
        f"{scratch_dir}/latest.csv",
    )
    return table.read()
