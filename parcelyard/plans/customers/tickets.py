"""The validation queue: parcel follow-up tickets that customer care handles by phone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.delimited import SEMICOLON
from parcelyard.functions.phones import repair_phone
from parcelyard.operators.maintenance import delete_matching
from parcelyard.operators.staging import require_columns
from parcelyard.scratch import new_scratch_folder
from parcelyard.sinks.csv import write_csv_file
from parcelyard.sinks.table import Table
from parcelyard.sources.landing import read_export
from parcelyard.sources.warehouse import read_table

PHONE_COLUMNS = ("mitra_phone", "sender_phone", "recipient_phone")
CASE_KEY = ("stt_no", "stage")


def with_repaired_phones(
    df: DataFrame, columns: Sequence[str] = PHONE_COLUMNS
) -> DataFrame:
    require_columns(df.columns, columns, "The table")
    return df.withColumns({name: repair_phone(name) for name in columns})


def get_closed_cases(queue: DataFrame) -> DataFrame:
    """Return the ``stt_no`` and ``stage`` of every closed ticket."""
    return queue.filter(F.col("closed_at").isNotNull()).select(*CASE_KEY)


def export_flagged_tickets(queue: DataFrame, path: str) -> None:
    """Write the tickets flagged for export to a single CSV file, as the customer-care system expects."""
    write_csv_file(queue.filter(_is_flagged()), path)


def run_queue_copy(spark: SparkSession, warehouse: str, table: str) -> None:
    """Overwrite ``table`` with a working copy of the validation queue, which another system owns."""
    Table(spark, table).overwrite(read_table(spark, warehouse, "validation_queue"))


def run_phone_cleanse(
    spark: SparkSession,
    table: str,
    columns: Sequence[str] = PHONE_COLUMNS,
    run_name: str | None = None,
) -> None:
    """Normalize the phone columns of a stored table to the local format.

    Phone repair is not idempotent, so pass a ``run_name`` if the run may be retried.
    """
    Table(spark, table).update(
        lambda df: with_repaired_phones(df, columns), step=run_name
    )


def run_closed_ticket_purge(spark: SparkSession, table: str) -> None:
    """Delete flagged tickets from a queue table if their waybill and stage already have a closed ticket."""
    Table(spark, table).update(
        lambda queue: delete_matching(
            queue, get_closed_cases(queue), CASE_KEY, _is_flagged()
        )
    )


def run_queue_export(spark: SparkSession, warehouse: str, export_file: str) -> None:
    """Export the validation queue's flagged tickets, with repaired phones, to a single CSV file."""
    export_flagged_tickets(
        with_repaired_phones(read_table(spark, warehouse, "validation_queue")),
        export_file,
    )


def phone_cleanse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a stored copy of the validation queue with its three phone columns repaired."""
    table = new_scratch_folder(spark, "queue")
    run_queue_copy(spark, warehouse, table)
    run_phone_cleanse(spark, table)
    return Table(spark, table).read()


def closed_ticket_purge(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return a stored copy of the validation queue after deleting flagged tickets on closed cases."""
    table = new_scratch_folder(spark, "queue")
    run_queue_copy(spark, warehouse, table)
    run_closed_ticket_purge(spark, table)
    return Table(spark, table).read()


def validation_queue_export(spark: SparkSession, warehouse: str) -> DataFrame:
    """Export the flagged tickets for the customer-care system and read the file back."""
    export_file = f"{new_scratch_folder(spark, 'queue-export')}/tickets.csv"
    run_queue_export(spark, warehouse, export_file)
    column_types = dict(read_table(spark, warehouse, "validation_queue").dtypes)
    return read_export(spark, export_file, column_types, SEMICOLON).replace("", None)


def _is_flagged() -> Column:
    return F.col("flag") == 1
