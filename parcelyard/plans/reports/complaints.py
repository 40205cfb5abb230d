"""Help desk exports with one record per complaint ticket. A ticket may reappear in later exports."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_DATE
from parcelyard.functions.delimited import SEMICOLON_REPORT
from parcelyard.functions.times import (
    days_between,
    elapsed_hours,
    format_minute,
    parse_report_time,
)
from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.operators.ranking import exact_median, last_row
from parcelyard.operators.records import (
    ReportFormat,
    get_accepted_records,
    map_values,
    named_values,
    with_file_metadata,
)
from parcelyard.plans.reports.landing import restore_feed
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.csv import write_csv
from parcelyard.sinks.quarantine import quarantine_records
from parcelyard.sources.landing import read_records
from parcelyard.sources.warehouse import read_feeds, read_table

# Warehouse names for the export's 40 columns. Columns ending in ``_date`` hold timestamps.
COMPLAINT_COLUMNS = """
    ticket_id cl_from cl_to visibility category stt_number cl_group assigned_by priority type
    created_by created_by_compi created_date follow_up_by follow_up_by_compi follow_up_date closed_by closed_date
    modified_by modified_date history_state frt avg sub_category channel status_stt solved_by solved_date
    escalation_by escalation_date origin destination bkd_date status_customer custom_status root_cause
    first_escalation_oct_by first_escalation_oct_date last_escalation_oct_by last_escalation_oct_date
""".split()

# Headers that need more than snake_case conversion: SQL keywords, a misspelling, and names that start with a digit.
RENAMED_COLUMNS = {
    "from": "cl_from",
    "to": "cl_to",
    "group": "cl_group",
    "assigneed_by": "assigned_by",
    "1st_escalation_oct_by": "first_escalation_oct_by",
    "1st_escalation_oct_date": "first_escalation_oct_date",
}

UNDATED_ARCHIVE = "complaints_undated.csv"


def complaint_column_name(header: Column) -> Column:
    name = F.translate(F.lower(header), " ", "_")
    return F.coalesce(
        *(F.when(name == old, new) for old, new in RENAMED_COLUMNS.items()), name
    )


COMPLAINT_FORMAT = ReportFormat(SEMICOLON_REPORT, column_name=complaint_column_name)


def run_complaints_report(
    spark: SparkSession,
    landing: str,
    working: str,
    archive: str,
    quarantine: str,
    run_date: date,
) -> DataFrame:
    """Clean all landed exports, write them to the working folder, and archive them by month under the run date.

    A rerun overwrites the entire run date folder, so a ticket whose month was corrected is archived only once.
    """
    records = read_records(spark, landing, None, COMPLAINT_FORMAT.dialect)
    parsed = materialize(
        _with_times_reformatted(COMPLAINT_FORMAT.parse(records, COMPLAINT_COLUMNS)),
        "complaints",
    )
    quarantine_records(parsed, records, quarantine)
    values = named_values(COMPLAINT_COLUMNS)
    tickets = _with_archive_name(get_accepted_records(parsed), values["created_date"])
    complaints = tickets.select(
        "archive_name", *(value.alias(name) for name, value in values.items())
    )
    write_csv(complaints.drop("archive_name"), working, "complaints")
    write_csv(
        complaints.fillna(UNDATED_ARCHIVE, "archive_name"),
        archive,
        run_date.isoformat(),
        by="archive_name",
    )
    return complaints


def complaints_report(
    spark: SparkSession, warehouse: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return all complaint records with warehouse column names, reformatted timestamps and their archive file name."""
    landing = restore_feed(spark, warehouse, "complaints")
    scratch_dir = new_scratch_folder(spark, "complaints")
    working = f"{scratch_dir}/working"
    archive = f"{scratch_dir}/archive"
    quarantine = f"{scratch_dir}/quarantine"
    return run_complaints_report(spark, landing, working, archive, quarantine, run_date)


def complaint_resolution(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute ticket counts, median resolution hours and late-parcel ticket counts per category and priority."""
    columns = [
        "ticket_id",
        "category",
        "priority",
        "stt_number",
        "created_date",
        "solved_date",
    ]
    strict_format = replace(COMPLAINT_FORMAT, pad_short_records=False)
    archived = read_feeds(spark, warehouse, "complaints").withColumn(
        "line", strict_format.dialect.well_formed("line")
    )
    records = get_accepted_records(strict_format.parse(archived, columns))
    versions = records.withColumns(named_values(columns)).select(
        *columns, "file_path", "line_no"
    )
    latest_tickets = last_row(
        versions.dropna(subset="ticket_id"), ["ticket_id"], ["file_path", "line_no"]
    )

    parcels = read_table(spark, warehouse, "parcels")
    late_parcels = parcels.filter(
        days_between("stt_booked_at", "stt_pod_date") > F.col("quoted_days")
    )
    late_waybills = aggregate_by_keys(late_parcels, ["stt_no"]).withColumn(
        "is_late", F.lit(True)
    )
    hours = elapsed_hours(
        parse_report_time("created_date"), parse_report_time("solved_date")
    )
    tickets = join_lookup(
        latest_tickets, late_waybills, {"stt_no": "stt_number"}
    ).select(
        F.struct("category", "priority").alias("kind"),
        F.when(hours >= 0, hours).alias("hours"),
        "is_late",
    )
    tickets = materialize(tickets, "tickets")

    counts = tickets.groupBy("kind").agg(
        F.count("*").alias("tickets"),
        F.count("hours").alias("solved"),
        F.count("is_late").alias("late_parcel"),
    )
    return counts.join(exact_median(tickets, ["kind"], "hours"), "kind", "left").select(
        "kind.*",
        "tickets",
        "solved",
        F.col("hours").alias("median_hours"),
        "late_parcel",
    )


def _with_times_reformatted(parsed: DataFrame) -> DataFrame:
    timestamp_indices = [
        index for index, name in enumerate(COMPLAINT_COLUMNS) if name.endswith("_date")
    ]
    return map_values(
        parsed,
        lambda text: format_minute(parse_report_time(text)),
        only=timestamp_indices,
    )


def _with_archive_name(tickets: DataFrame, created_at: Column) -> DataFrame:
    """Add ``archive_name``, derived from the month of each export's first ticket with a non-null creation time."""
    first_created_at = F.min_by(
        created_at, F.when(created_at.isNotNull(), F.col("line_no"))
    )
    archive_name = F.concat(
        F.lit("complaints_"), F.substring(first_created_at, 1, 7), F.lit(".csv")
    )
    return with_file_metadata(
        tickets, tickets.groupBy("file_path").agg(archive_name.alias("archive_name"))
    )
