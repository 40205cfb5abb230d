"""The daily proof-of-delivery report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.delimited import COMMA_REPORT, SEMICOLON
from parcelyard.operators.records import ReportFormat
from parcelyard.plans.reports.fields import to_dated_rows
from parcelyard.plans.reports.landing import restore_feed
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.csv import write_csv
from parcelyard.sinks.quarantine import quarantine_records
from parcelyard.sinks.table import Table
from parcelyard.sources.landing import list_dated_folders, read_csv, read_records

DELIVERY_FORMAT = ReportFormat(COMMA_REPORT, has_footer=True)

# Report columns loaded into the warehouse.
DELIVERY_COLUMNS = (
    *("sttdate", "sttno", "product", "commodity", "laststatus", "isspod"),
    *("origin", "destination", "fwdareaorigin", "fwdareadest"),
)


def export_and_read_back(parsed_df: DataFrame, export_dir: str) -> DataFrame:
    """Export the cleaned report as CSV and read it back, so the loaded table matches the exported files."""
    cleaned_df = to_dated_rows(parsed_df, DELIVERY_COLUMNS)
    return read_csv(
        parsed_df.sparkSession,
        write_csv(cleaned_df, export_dir, "delivery_report"),
        cleaned_df.schema,
        SEMICOLON,
    )


def run_delivery_report(
    spark: SparkSession,
    landing_dir: str,
    export_dir: str,
    table_path: str,
    quarantine_dir: str,
) -> None:
    """Clean the files in the latest date folder, export them as CSV, and load them into a table.

    Each row stores its source ``folder``, so a rerun replaces only the rows from that folder.
    """
    latest_folders = list_dated_folders(spark, landing_dir)[-1:]
    records_df = read_records(
        spark, landing_dir, latest_folders, DELIVERY_FORMAT.dialect
    )
    parsed_df = DELIVERY_FORMAT.parse(records_df, DELIVERY_COLUMNS)
    quarantine_records(parsed_df, records_df, quarantine_dir)
    folder_col = F.lit(max(latest_folders, default="")).alias("folder")
    exported_df = export_and_read_back(parsed_df, export_dir).select("*", folder_col)
    Table(spark, table_path).replace_by_key(
        exported_df, ["folder"], delete_keys=spark.range(1).select(folder_col)
    )


def delivery_report_clean(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest delivery report as loaded into the warehouse: 11 columns including the file date, no footer."""
    landing_dir = restore_feed(spark, warehouse, "delivery", newest_only=True)
    scratch_dir = new_scratch_folder(spark, "delivery-report")
    run_delivery_report(
        spark,
        landing_dir,
        f"{scratch_dir}/exports",
        f"{scratch_dir}/table",
        f"{scratch_dir}/quarantine",
    )
    return Table(spark, f"{scratch_dir}/table").read().drop("folder")
