"""Data quality checks to run on landed files before relying on a load.

Unlike the load jobs, these parse strict CSV with no tolerance for leading spaces, so results reflect the raw file.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.delimited import COMMA
from parcelyard.operators.ranking import top_k_per_key
from parcelyard.operators.records import (
    ReportFormat,
    body_lines,
    summarize_files,
    header_lines,
    with_file_metadata,
)
from parcelyard.plans.reports.landing import PARCEL_REPORT_FEEDS
from parcelyard.sources.warehouse import read_feeds, read_table


def report_header_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """List each parcel report header field with its normalized name, a name collision flag and its expected position.

    Expected positions come from the feed's latest file.
    """
    lines = read_table(spark, warehouse, "report_lines")
    headers = header_lines(lines.filter(F.col("feed").isin(*PARCEL_REPORT_FEEDS)))
    fields = ReportFormat(COMMA).header_fields(headers)
    latest_files = headers.groupBy("feed").agg(F.max("file_path").alias("file_path"))
    expected_positions = (
        fields.join(latest_files, ["feed", "file_path"])
        .groupBy("feed", "clean_name")
        .agg(F.min("column_no").alias("expected_no"))
    )
    has_collision = F.count("*").over(Window.partitionBy("file_path", "clean_name")) > 1
    return fields.join(expected_positions, ["feed", "clean_name"], "left").select(
        "file_path",
        "column_no",
        "raw_name",
        "clean_name",
        has_collision.alias("collides"),
        "expected_no",
    )


def report_footer_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check each delivery report's record count against its footer total, and count malformed and duplicate records."""
    records = read_feeds(spark, warehouse, "delivery", "delivery_split")
    file_metadata = (
        summarize_files(records)
        .withColumn("width", F.array_size(COMMA.split("header")))
        .drop("header")
    )
    line_no = F.col("line_no")
    is_last = F.col("line_no") == F.col("last_line_no")
    footer_total = F.regexp_extract("line", r"^Total,([0-9]{1,18})\z", 1).try_cast(
        "bigint"
    )
    record_counts = (
        with_file_metadata(records, file_metadata)
        .groupBy(
            "file_path",
            "width",
            F.when((line_no > 1) & ~is_last, F.col("line")).alias("record"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.max(F.when(is_last, footer_total)).alias("footer_total"),
        )
        .withColumn("surplus", F.array_size(COMMA.split("record")) - F.col("width"))
    )
    field_count_diff = F.col("surplus")
    occurrences = F.col("copies")
    is_record = F.col("record").isNotNull()
    file_stats = record_counts.groupBy("file_path").agg(
        F.sum(F.when(is_record, occurrences).otherwise(0)).alias("records"),
        F.max("footer_total").alias("footer_total"),
        F.sum(F.when(field_count_diff < 0, occurrences).otherwise(0)).alias(
            "short_records"
        ),
        F.sum(F.when(field_count_diff > 0, occurrences).otherwise(0)).alias(
            "long_records"
        ),
        F.sum(F.when(is_record, occurrences - 1).otherwise(0)).alias(
            "repeated_records"
        ),
    )
    total_ok = F.col("footer_total").eqNullSafe(F.col("records")).alias("total_ok")
    return file_stats.select(*file_stats.columns[:3], total_ok, *file_stats.columns[3:])


def report_head_tail(spark: SparkSession, warehouse: str, limit: int = 5) -> DataFrame:
    """Preview the first and last ``limit`` records of each landed file."""
    body = body_lines(read_table(spark, warehouse, "report_lines"))
    head = top_k_per_key(
        body, ["file_path"], [F.asc("line_no")], limit, "place"
    ).withColumn("side", F.lit("head"))
    tail = top_k_per_key(
        body, ["file_path"], [F.desc("line_no")], limit, "place"
    ).withColumn("side", F.lit("tail"))
    return head.union(tail).select("file_path", "side", "place", "line_no", "line")
