"""Write rejected records and invalid values to tables under a job's quarantine directory."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.operators.records import header_lines, get_rejected_records
from parcelyard.sinks.table import Table

logger = logging.getLogger(__name__)


def quarantine_records(
    parsed_df: DataFrame, records_df: DataFrame, quarantine_dir: str
) -> None:
    """Write the rejected records in ``parsed_df`` to ``<quarantine_dir>/records``.

    Existing entries for the files in ``records_df`` are deleted, so reruns are idempotent and reloading a corrected
    file clears its entries.
    """
    table = Table(parsed_df.sparkSession, f"{quarantine_dir}/records")
    _log_quarantine_counts(
        table.replace_by_key(
            get_rejected_records(parsed_df),
            ["file_path"],
            delete_keys=header_lines(records_df),
        ),
        "reason",
        table,
    )


def quarantine_values(
    typed_df: DataFrame, load_column: str, key_column: str, quarantine_dir: str
) -> None:
    """Write the ``failures`` of typed rows to ``<quarantine_dir>/values``, replacing entries for the same loads.

    ``load_column`` identifies a row's source file or nightly load, and ``key_column`` identifies the row.
    """
    load_id = F.col(load_column).cast("string").alias("load")
    row_key = F.col(key_column).cast("string").alias("key")
    failures_df = typed_df.select(load_id, row_key, F.inline("failures"))
    table = Table(typed_df.sparkSession, f"{quarantine_dir}/values")
    _log_quarantine_counts(
        table.replace_by_key(
            failures_df, ["load"], delete_keys=typed_df.select(load_id)
        ),
        "column_name",
        table,
    )


def _log_quarantine_counts(
    quarantined_df: DataFrame, group_column: str, table: Table
) -> None:
    if logger.isEnabledFor(logging.INFO):
        counts = dict(sorted(quarantined_df.groupBy(group_column).count().collect()))
        logger.info("Set aside in %s: %s", table.path, counts or "nothing")
