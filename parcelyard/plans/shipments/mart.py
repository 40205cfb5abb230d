"""Shipment mart: typed dump rows joined to their packages and upserted by shipment ID."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_DATE
from parcelyard.functions.text import folder_date
from parcelyard.operators.maintenance import collapse_batches
from parcelyard.operators.staging import cast_columns
from parcelyard.plans.reports.landing import restore_feed
from parcelyard.plans.shipments.extract import (
    DUMP_COLUMNS,
    LOOKBACK_DAYS,
    run_shipment_extract,
)
from parcelyard.plans.shipments.staging import run_shipment_staging
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.quarantine import quarantine_values
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import read_table


def build_mart_rows(typed_df: DataFrame, shipments: DataFrame) -> DataFrame:
    """Keep the latest batch of each shipment and explode its rows to one per package."""
    latest = collapse_batches(typed_df, ["shipment_id"], "da_batchdate")
    with_packages = latest.join(
        shipments.select("shipment_id", "packages"), "shipment_id", "left"
    )
    columns = list(DUMP_COLUMNS)
    return with_packages.withColumn("package", F.explode_outer("packages")).select(
        *columns[:3],
        "package.package_id",
        "package.shipment_package_id",
        *columns[3:],
        "da_batchdate",
    )


def run_shipment_mart(
    spark: SparkSession,
    warehouse: str,
    dumps_path: str,
    staging_path: str,
    target_path: str,
    quarantine_path: str,
    dates: Sequence[date] | None = None,
    boolean_flags: bool = False,
) -> None:
    """Stage and cast the dumps for the given batch dates (default: all), then replace mart rows by shipment ID.

    Source systems encode the two flags inconsistently, so they remain strings unless ``boolean_flags`` is set.
    """
    run_shipment_staging(spark, dumps_path, staging_path, quarantine_path, dates)
    staged = (
        Table(spark, staging_path)
        .read()
        .withColumn("da_batchdate", folder_date("file_path"))
    )
    skipped_types = ("string",) if boolean_flags else ("string", "boolean")
    cast_types = {
        name: data_type
        for name, data_type in DUMP_COLUMNS.items()
        if data_type not in skipped_types
    }
    typed_df = cast_columns(staged, cast_types)
    quarantine_values(typed_df, "file_path", "shipment_id", quarantine_path)
    batch = build_mart_rows(typed_df, read_table(spark, warehouse, "shipments"))
    Table(spark, target_path).replace_by_key(
        batch, ["shipment_id"], batch_column="da_batchdate"
    )


def run_shipment_flow(
    spark: SparkSession,
    warehouse: str,
    dumps_path: str,
    staging_path: str,
    target_path: str,
    quarantine_path: str,
    run_dates: Sequence[date],
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Run the nightly pipeline for each run date in order: extract to CSV, stage, and load the mart."""
    for run_date in sorted(run_dates):
        run_shipment_extract(spark, warehouse, dumps_path, run_date, lookback_days)
        run_shipment_mart(
            spark,
            warehouse,
            dumps_path,
            staging_path,
            target_path,
            quarantine_path,
            [run_date],
            boolean_flags=True,
        )


def shipment_mart(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the shipment mart after applying all landed dumps in date order."""
    dumps_path = restore_feed(spark, warehouse, "shipment_dump")
    tmp_dir = new_scratch_folder(spark, "shipment-mart")
    run_shipment_mart(
        spark,
        warehouse,
        dumps_path,
        f"{tmp_dir}/staging",
        f"{tmp_dir}/mart",
        f"{tmp_dir}/quarantine",
    )
    return Table(spark, f"{tmp_dir}/mart").read()


def shipment_extract_to_mart(
    spark: SparkSession, warehouse: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return the shipment mart after three nightly pipeline runs ending on the run date."""
    tmp_dir = new_scratch_folder(spark, "shipment-flow")
    dumps, staging, mart, quarantine = (
        f"{tmp_dir}/{name}" for name in ("dumps", "staging", "mart", "quarantine")
    )
    run_dates = [run_date - timedelta(days=offset) for offset in range(3)]
    run_shipment_flow(spark, warehouse, dumps, staging, mart, quarantine, run_dates)
    return Table(spark, mart).read()
