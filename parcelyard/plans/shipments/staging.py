"""Bulk load of shipment dumps into a staging table of string columns."""

from collections.abc import Sequence
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.delimited import SEMICOLON
from parcelyard.functions.text import staged_text
from parcelyard.operators.records import get_accepted_records, parse_by_position
from parcelyard.plans.reports.landing import restore_feed
from parcelyard.plans.shipments.extract import DUMP_COLUMNS
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.quarantine import quarantine_records
from parcelyard.sinks.table import Table
from parcelyard.sources.landing import read_records


def run_shipment_staging(
    spark: SparkSession,
    dumps_path: str,
    staging_path: str,
    quarantine_path: str,
    dates: Sequence[date] | None = None,
) -> None:
    """Overwrite the staging table with the dumps for ``dates`` (default: all) and quarantine malformed records."""
    date_folders = None if dates is None else [day.isoformat() for day in dates]
    feed_path = F.concat(F.lit(f"{PurePosixPath(dumps_path).name}/"), "file_path")
    records = read_records(spark, dumps_path, date_folders, SEMICOLON).withColumn(
        "file_path", feed_path
    )
    parsed = parse_by_position(records, SEMICOLON, len(DUMP_COLUMNS))
    quarantine_records(parsed, records, quarantine_path)
    fields = (
        staged_text(F.get("values", index)).alias(name)
        for index, name in enumerate(DUMP_COLUMNS)
    )
    Table(spark, staging_path).overwrite(
        get_accepted_records(parsed).select("file_path", *fields)
    )


def shipment_stage_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load all landed dumps and return the staging table: well-formed records as strings, with blanks as nulls."""
    dumps_path = restore_feed(spark, warehouse, "shipment_dump")
    tmp_dir = new_scratch_folder(spark, "shipment-staging")
    run_shipment_staging(
        spark, dumps_path, f"{tmp_dir}/staging", f"{tmp_dir}/quarantine"
    )
    return Table(spark, f"{tmp_dir}/staging").read()
