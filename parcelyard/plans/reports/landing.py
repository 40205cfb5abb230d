"""The landing area, which stores incoming files as ``<feed>/<yyyy-MM-dd>/<name>``."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.delimited import (
    COMMA_REPORT,
    SEMICOLON,
    SEMICOLON_REPORT,
    CsvDialect,
)
from parcelyard.functions.text import file_date, file_name
from parcelyard.operators.ranking import last_row
from parcelyard.operators.records import with_file_metadata
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.files import write_files
from parcelyard.sources.landing import list_files, read_records
from parcelyard.sources.warehouse import read_feeds, read_table

# Parcel reports are comma-separated; every other feed uses semicolons.
PARCEL_REPORT_FEEDS = ("booking", "delivery", "delivery_split")
DUMP_FEEDS = ("shipment_dump",)

# Folder for files with no date in their name. The leading underscore keeps jobs from reading them.
UNDATED_FOLDER = "_undated"


def restore_files(records_df: DataFrame) -> str:
    """Restore archived files to a new landing area for reprocessing and return its path.

    If a file's line 1 is missing from the archive, an empty line is written so no data record is read as the header.
    """
    landing_dir = new_scratch_folder(records_df.sparkSession, "landing")
    missing_header_df = (
        records_df.groupBy("file_path")
        .agg(F.min("line_no").alias("first"))
        .filter(F.col("first") > 1)
    )
    empty_headers_df = missing_header_df.select("file_path", F.lit(1), F.lit(""))
    write_files(
        records_df.select("file_path", "line_no", "line").union(empty_headers_df),
        landing_dir,
    )
    return landing_dir


def restore_feed(
    spark: SparkSession, warehouse: str, feed: str, newest_only: bool = False
) -> str:
    """Restore a feed's archived files, or only its latest date folder, and return the feed's directory.

    The archive stores record boundaries explicitly, but a CSV file does not. Stray quotes are therefore written as
    literal text, so each archived record is read back as exactly one record.
    """
    records_df = read_feeds(spark, warehouse, feed).withColumn(
        "line", feed_dialect(feed).well_formed("line")
    )
    if newest_only:
        (latest_prefix,) = records_df.agg(
            F.max(F.regexp_substr("file_path", F.lit(rf"^{feed}/\d{{4}}-\d\d-\d\d/")))
        ).first()
        records_df = records_df.filter(
            F.col("file_path").startswith(F.lit(latest_prefix))
        )
    return f"{restore_files(records_df)}/{feed}"


def feed_dialect(feed: str) -> CsvDialect:
    if feed in PARCEL_REPORT_FEEDS:
        return COMMA_REPORT
    return SEMICOLON if feed in DUMP_FEEDS else SEMICOLON_REPORT


def land_files(records_df: DataFrame, landing_dir: str) -> DataFrame:
    """Write each file to the folder for its feed and file name date, and return a manifest of the files.

    Landing a file again overwrites its earlier version, even within a single call. Other files are left unchanged.
    """
    path = F.col("file_path")
    landing_path = F.concat(
        _feed_from_path(path),
        F.lit("/"),
        file_date(path).cast("string"),
        F.lit("/"),
        file_name(path),
    )
    target_path = F.coalesce(landing_path, F.concat(F.lit(f"{UNDATED_FOLDER}/"), path))
    incoming_files_df = (
        records_df.select(path, "landed_at")
        .distinct()
        .withColumn("target", target_path)
    )
    latest_df = last_row(incoming_files_df, ["target"], ["landed_at", "file_path"])
    lines_df = with_file_metadata(
        records_df.select(path, "line_no", "line"), latest_df
    ).dropna(subset="target")
    write_files(
        lines_df.select(F.col("target").alias("file_path"), "line_no", "line"),
        landing_dir,
    )
    return records_df.groupBy(path).agg(
        file_name(path).alias("file_name"),
        file_date(path).alias("report_date"),
        landing_path.alias("landing_path"),
        F.count("*").alias("lines"),
        F.sum(F.length("line")).alias("characters"),
    )


def latest_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the date, record count and header of each feed's latest file by path. No other files are read."""
    latest_paths = _get_latest_paths_by_feed(spark, landing_dir)
    dialect_dfs = (
        read_records(
            spark,
            landing_dir,
            [
                path
                for feed, path in latest_paths.items()
                if feed_dialect(feed) == dialect
            ],
            dialect,
        )
        for dialect in (COMMA_REPORT, SEMICOLON, SEMICOLON_REPORT)
    )
    return _build_file_manifest(reduce(DataFrame.union, dialect_dfs))


def run_report_landing(
    spark: SparkSession, warehouse: str, landing_dir: str
) -> DataFrame:
    """Write each incoming report to the folder for the date in its file name, and return the manifest."""
    return land_files(read_table(spark, warehouse, "report_lines"), landing_dir)


def report_landing(spark: SparkSession, warehouse: str) -> DataFrame:
    """Land all incoming reports and return a manifest of their landing paths, line counts and character counts."""
    return run_report_landing(spark, warehouse, new_scratch_folder(spark, "landing"))


def latest_report_file(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each feed's latest file with its folder, name, date and record count.

    The archive is restored, then listed and read like any landing area. A header is taken from the archive only if it
    cannot round-trip through a file: it is missing, contains a stray quote or starts with a byte-order mark.
    """
    archive_df = read_table(spark, warehouse, "report_lines")
    line = F.col("line")
    normalized_line = _normalize_record(line, _feed_from_path(F.col("file_path")))
    latest_df = latest_files(
        spark, restore_files(archive_df.withColumn("line", normalized_line))
    )
    headers_df = archive_df.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, line)).alias("line")
    )
    altered_headers_df = headers_df.filter(
        line.isNull() | line.startswith("\ufeff") | (normalized_line != line)
    )
    latest_df = latest_df.join(
        altered_headers_df.withColumn("is_altered", F.lit(True)), "file_path", "left"
    )
    header = (
        F.when(F.col("is_altered"), line).otherwise(F.col("header")).alias("header")
    )
    return latest_df.select(
        "feed", "file_path", "folder", "file_name", "report_date", "records", header
    )


def _normalize_record(line: Column, feed: Column) -> Column:
    normalized_line = SEMICOLON_REPORT.well_formed(line)
    for feeds in (PARCEL_REPORT_FEEDS, DUMP_FEEDS):
        normalized_line = F.when(
            feed.isin(*feeds), feed_dialect(feeds[0]).well_formed(line)
        ).otherwise(normalized_line)
    return normalized_line


def _get_latest_paths_by_feed(spark: SparkSession, landing_dir: str) -> dict[str, str]:
    return dict(
        list_files(spark, landing_dir)
        .groupBy(_feed_from_path(F.col("file_path")))
        .agg(F.max("file_path"))
        .collect()
    )


def _build_file_manifest(records_df: DataFrame) -> DataFrame:
    path = F.col("file_path")
    is_header = F.col("line_no") == 1
    aggs = F.count_if(F.col("line_no") > 1).alias("records"), F.max(
        F.when(is_header, F.col("line"))
    ).alias("header")
    return (
        records_df.groupBy(path)
        .agg(*aggs)
        .select(
            _feed_from_path(path).alias("feed"),
            path,
            F.regexp_substr(path, F.lit("(?s)(?<=/).*(?=/)")).alias("folder"),
            file_name(path).alias("file_name"),
            file_date(path).alias("report_date"),
            "records",
            "header",
        )
    )


def _feed_from_path(path: Column) -> Column:
    return F.substring_index(path, "/", 1)
