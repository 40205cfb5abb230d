"""Delivery reports split into part files, ``<yyyyMMdd>_<desk>_pod<N>.csv``, each with its own header and footer."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelyard.functions.delimited import COMMA
from parcelyard.functions.text import (
    file_date,
    file_name,
    scrub_control_characters,
    strip_backslashes,
)
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.operators.maintenance import collapse_batches
from parcelyard.operators.records import (
    get_accepted_records,
    header_lines,
    map_values,
    named_values,
)
from parcelyard.plans.reports.delivery import (
    DELIVERY_COLUMNS,
    DELIVERY_FORMAT,
    export_and_read_back,
)
from parcelyard.plans.reports.fields import PARCEL_REPORT_COLUMNS
from parcelyard.plans.reports.landing import UNDATED_FOLDER, restore_feed
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.files import write_files
from parcelyard.sinks.quarantine import quarantine_records
from parcelyard.sinks.table import Table
from parcelyard.sources.landing import list_dated_folders, read_records

PART_MARK, MERGED_SUFFIX = "_pod", "_podv1.csv"

# Merging removes the footers, so the last line of a merged report is a data row.
MERGED_FORMAT = replace(DELIVERY_FORMAT, has_footer=False)


def run_parts_merge(
    spark: SparkSession,
    parts_dir: str,
    landing_dir: str,
    quarantine_dir: str,
    dates: Sequence[date] | None = None,
    skip_leftovers: bool = False,
) -> DataFrame:
    """Merge each report's part files for the given dates (default: all) and write the result to its date folder.

    ``parts_dir`` is read recursively, and every file is treated as a part for the date in its name. Parts are unioned
    by column name, with footers and control characters removed. Returns the merged rows.

    Set ``skip_leftovers`` if senders leave incomplete uploads or resend parts. It quarantines records from files that
    lack a ``.csv`` extension or whose name also appears under a path that sorts later.
    """
    date_filter = None if dates is None else file_date("file_path").isin(list(dates))
    records_df = read_records(
        spark, parts_dir, None, DELIVERY_FORMAT.dialect, date_filter
    )
    columns = DELIVERY_FORMAT.all_columns(records_df, PARCEL_REPORT_COLUMNS)
    parsed_df = DELIVERY_FORMAT.parse(records_df, columns, are_all_columns=True)
    headers_df = header_lines(records_df)
    if skip_leftovers:
        excluded_files_df = _find_excluded_files(headers_df)
        flagged_df = join_lookup(
            parsed_df, excluded_files_df, {"file_path": "file_path"}
        )
        parsed_df = flagged_df.withColumn(
            "reason", F.coalesce("leftover", "reason")
        ).drop("leftover")
        headers_df = headers_df.join(excluded_files_df, "file_path", "left_anti")
    parsed_df = materialize(_clean_values(parsed_df, columns), "report-parts")
    quarantine_records(parsed_df, records_df, quarantine_dir)
    write_files(
        _build_merged_lines(get_accepted_records(parsed_df), headers_df, columns),
        landing_dir,
        ["part", "line_no"],
    )
    exprs = named_values(PARCEL_REPORT_COLUMNS)
    return get_accepted_records(parsed_df).select(
        _merged_path().alias("merged_path"),
        *(exprs[name].alias(name) for name in exprs),
    )


def run_delivery_parts_load(
    spark: SparkSession,
    parts_dir: str,
    landing_dir: str,
    export_dir: str,
    table_path: str,
    quarantine_dir: str,
    dates: Sequence[date] | None = None,
    skip_leftovers: bool = False,
) -> None:
    """Merge, land and clean the split reports for the given dates, then replace the table's rows by waybill."""
    run_parts_merge(
        spark, parts_dir, landing_dir, quarantine_dir, dates, skip_leftovers
    )
    date_folders = [
        folder
        for folder in list_dated_folders(spark, landing_dir)
        if dates is None or folder in map(date.isoformat, dates)
    ]
    records_df = read_records(
        spark,
        landing_dir,
        date_folders,
        MERGED_FORMAT.dialect,
        F.col("file_path").endswith(MERGED_SUFFIX),
    )
    exported_df = export_and_read_back(
        MERGED_FORMAT.parse(records_df, DELIVERY_COLUMNS), export_dir
    )
    Table(spark, table_path).replace_by_key(
        collapse_batches(exported_df, ["sttno"], "created_at"), ["sttno"], "created_at"
    )


def report_parts_merge(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the rows of all split delivery reports, each with the path of its merged report."""
    parts_dir = restore_feed(spark, warehouse, "delivery_split")
    scratch_dir = new_scratch_folder(spark, "merged-reports")
    return run_parts_merge(
        spark, parts_dir, f"{scratch_dir}/landing", f"{scratch_dir}/quarantine"
    )


def delivery_parts_to_table(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load all split reports and return the delivery table, with each waybill's records from its latest report date."""
    parts_dir = restore_feed(spark, warehouse, "delivery_split")
    scratch_dir = new_scratch_folder(spark, "delivery-parts")
    table_path = f"{scratch_dir}/table"
    run_delivery_parts_load(
        spark,
        parts_dir,
        f"{scratch_dir}/landing",
        f"{scratch_dir}/exports",
        table_path,
        f"{scratch_dir}/quarantine",
    )
    return Table(spark, table_path).read()


def _find_excluded_files(headers_df: DataFrame) -> DataFrame:
    path = F.col("file_path")
    latest_path = F.max(path).over(Window.partitionBy(file_name(path)))
    reason = F.when(~path.rlike(r"(?i)\.csv$"), "not_a_csv_file").when(
        path != latest_path, "sent_again"
    )
    return headers_df.select(path, reason.alias("leftover")).dropna()


def _merged_name() -> Column:
    return F.concat(
        F.substring_index(file_name("file_path"), PART_MARK, 1), F.lit(MERGED_SUFFIX)
    )


def _merged_path() -> Column:
    return F.concat(file_date("file_path").cast("string"), F.lit("/"), _merged_name())


def _clean_values(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip backslashes from booking IDs, then remove control characters from all values.

    Order matters: otherwise a backslash and a following ``t``, ``n`` or ``r`` would be removed as an escape sequence.
    """
    stripped_df = map_values(
        parsed_df, strip_backslashes, only=[columns.index("bookingid")]
    )
    return map_values(stripped_df, scrub_control_characters)


def _build_merged_lines(
    accepted_df: DataFrame, headers_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build the CSV lines of each merged report, using the columns of its own parts in order of first appearance."""
    report_path = F.coalesce(
        _merged_path(), F.concat(F.lit(f"{UNDATED_FOLDER}/"), _merged_name())
    ).alias("report")
    column_index = (
        (F.array_position(F.lit(list(columns)), F.col("clean_name")) - 1)
        .cast("int")
        .alias("index")
    )

    # Sort by file name length first so that part 10 comes after part 9.
    name = file_name("file_path")
    part_sort_key = F.struct(
        F.length(name).alias("length"), name.alias("name"), "file_path"
    ).alias("part")
    first_occurrences_df = (
        DELIVERY_FORMAT.header_fields(headers_df)
        .filter(column_index >= 0)
        .groupBy(report_path, "clean_name")
        .agg(
            F.min(F.struct(part_sort_key, "column_no", "raw_name", column_index)).alias(
                "use"
            )
        )
    )
    layouts_df = aggregate_by_keys(
        first_occurrences_df,
        ["report"],
        F.sort_array(F.collect_list("use")).alias("uses"),
    )
    layouts_df = materialize(
        layouts_df.select("report", "uses.raw_name", "uses.index"), "report-layouts"
    )

    line = COMMA.join(F.transform("index", lambda index: F.get("values", index))).alias(
        "line"
    )
    joined_df = accepted_df.select(
        report_path, part_sort_key, "line_no", "values"
    ).join(layouts_df, "report")
    body_df = joined_df.select("report", "part", "line_no", line)
    headers_df = layouts_df.select(
        "report", COMMA.join(F.col("raw_name")).alias("line")
    )
    return body_df.unionByName(headers_df, allowMissingColumns=True).withColumnRenamed(
        "report", "file_path"
    )
