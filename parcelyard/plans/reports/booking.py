"""Clean and archive the daily booking report."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from parcelyard.functions.delimited import COMMA_REPORT
from parcelyard.functions.text import scrub_control_characters
from parcelyard.operators.records import ReportFormat, map_values
from parcelyard.plans.reports.fields import PARCEL_REPORT_COLUMNS, to_dated_rows
from parcelyard.plans.reports.landing import restore_feed
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.csv import write_csv
from parcelyard.sinks.quarantine import quarantine_records
from parcelyard.sources.landing import list_dated_folders, read_records

BOOKING_FORMAT = ReportFormat(COMMA_REPORT, refuse_colliding_names=True)


def clean_bookings(
    records: DataFrame, quarantine: str, keep_unexpected: bool = False
) -> DataFrame:
    """Return cleaned, dated booking rows. Quarantine malformed records and files with ambiguous column names."""
    columns = (
        BOOKING_FORMAT.all_columns(records, PARCEL_REPORT_COLUMNS)
        if keep_unexpected
        else PARCEL_REPORT_COLUMNS
    )
    parsed = materialize(
        BOOKING_FORMAT.parse(records, columns, are_all_columns=keep_unexpected),
        "bookings",
    )
    quarantine_records(parsed, records, quarantine)
    return to_dated_rows(map_values(parsed, scrub_control_characters), columns)


def run_booking_report(
    spark: SparkSession, landing: str, working: str, archive: str, quarantine: str
) -> DataFrame:
    """Clean the files in the latest dated folder, and write them to the working and archive folders under that date.

    Unexpected columns are also written, but the returned DataFrame includes only the expected columns.
    """
    latest_dates = list_dated_folders(spark, landing)[-1:]
    records = read_records(spark, landing, latest_dates, BOOKING_FORMAT.dialect)
    bookings = clean_bookings(records, quarantine, keep_unexpected=True)
    for output_dir, report_date in product((working, archive), latest_dates):
        write_csv(bookings, output_dir, report_date)
    return bookings.select("created_at", *PARCEL_REPORT_COLUMNS)


def booking_report_clean(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest booking report with its date, normalized headers and timestamps, and no control characters."""
    landing = restore_feed(spark, warehouse, "booking", newest_only=True)
    scratch_dir = new_scratch_folder(spark, "booking-report")
    return run_booking_report(
        spark,
        landing,
        f"{scratch_dir}/working",
        f"{scratch_dir}/archive",
        f"{scratch_dir}/quarantine",
    )
