"""Cast and upsert staged scans into the history table, with a pre-load audit of cast failures."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.clock import SNAPSHOT_TIME, to_local_time
from parcelyard.functions.casts import fails_cast, is_blank
from parcelyard.functions.times import timestamp_ntz_literal
from parcelyard.operators.joins import split_by_keys, semi_join, anti_join
from parcelyard.operators.ranking import get_latest_rows
from parcelyard.operators.staging import cast_columns, require_columns
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.quarantine import quarantine_values
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import read_table

# Schema of the history table, in column order.
HISTORY_COLUMNS = {
    "stt_piece_id": "bigint",
    "stt_id": "bigint",
    "stt_piece_no": "bigint",
    "history_id": "bigint",
    "history_actor_id": "bigint",
    "history_created_by": "bigint",
    "history_reff_id": "bigint",
    "stt_piece_length": "double",
    "stt_piece_width": "double",
    "stt_piece_height": "double",
    "stt_piece_gross_weight": "double",
    "stt_piece_volume_weight": "double",
    "stt_piece_last_status_id": "string",
    "history_status": "string",
    "history_location": "string",
    "history_meta": "string",
    "history_actor_name": "string",
    "history_actor_role": "string",
    "history_remarks": "string",
    "history_receiver_name": "string",
    "history_reason": "string",
    "history_attachment": "string",
    "history_created_name": "string",
    "history_created_at": "timestamp_ntz",
    "history_action_created_at": "timestamp_ntz",
    "process_created": "timestamp_ntz",
    "process_finished": "timestamp_ntz",
    "user_process": "string",
    "validation": "string",
}

# The three IDs are already numeric in staging; all other non-string columns must be cast from strings.
CONVERTED_COLUMNS = {
    name: data_type
    for name, data_type in HISTORY_COLUMNS.items()
    if data_type != "string" and name not in ("history_id", "stt_piece_id", "stt_id")
}


def run_piece_history_load(
    spark: SparkSession,
    staged: DataFrame,
    target: str,
    quarantine: str,
    loads_from: datetime | None = None,
    loads_before: datetime | None = None,
) -> None:
    """Cast the staged loads in a time range (all by default) and upsert them into the history table by scan ID.

    Each row is cast once. The latest version of a scan is stored with its ``loaded_at`` and its cast ``failures``.
    Failures from all versions are quarantined, so the quarantine table does not depend on how loads are batched.
    """
    require_columns(
        staged.columns, [*HISTORY_COLUMNS, "loaded_at"], "The staged scan history"
    )
    if loads_from is not None:
        staged = staged.filter(F.col("loaded_at") >= timestamp_ntz_literal(loads_from))
    if loads_before is not None:
        staged = staged.filter(F.col("loaded_at") < timestamp_ntz_literal(loads_before))
    latest_rows, older_rows = _split_latest_versions(
        staged.select(*HISTORY_COLUMNS, "loaded_at")
    )
    upserted = Table(spark, target).replace_by_key(
        cast_columns(latest_rows, CONVERTED_COLUMNS), ["history_id"]
    )
    raw_superseded = older_rows.select(
        "history_id", "loaded_at", *CONVERTED_COLUMNS
    ).dropna(subset="loaded_at")
    superseded = cast_columns(raw_superseded, CONVERTED_COLUMNS)
    quarantine_values(
        upserted.select(*superseded.columns).union(superseded),
        "loaded_at",
        "history_id",
        quarantine,
    )


def _split_latest_versions(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``staged`` into the rows from each scan's latest load and all other rows.

    Versions are compared using only IDs and load times, which avoids shuffling the wide rows of scans loaded once.
    """
    versions = staged.select("history_id", "loaded_at").distinct()
    latest_keys = get_latest_rows(versions, ["history_id"], "loaded_at")
    outdated_keys = materialize(
        versions.join(latest_keys, versions.columns, "left_anti"), "outdated-scans"
    )
    possibly_outdated, current_rows = split_by_keys(staged, outdated_keys)
    return current_rows.union(anti_join(possibly_outdated, outdated_keys)), semi_join(
        possibly_outdated, outdated_keys
    )


def piece_history_load(
    spark: SparkSession, warehouse: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill loads before ``run_time``, run the nightly load on the rest, and return the typed scan history."""
    folder = new_scratch_folder(spark, "piece-history")
    staged = read_table(spark, warehouse, "piece_scans")
    target = f"{folder}/history"
    quarantine = f"{folder}/quarantine"
    cutoff = to_local_time(run_time)
    run_piece_history_load(spark, staged, target, quarantine, loads_before=cutoff)
    run_piece_history_load(spark, staged, target, quarantine, loads_from=cutoff)
    return Table(spark, target).read().select(*HISTORY_COLUMNS)


def piece_cast_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count missing values and cast failures per load and converted column, with an example invalid value."""
    # Map each value to null if valid, an empty string if missing, or the raw text if the cast fails. These
    # combinations have low cardinality, so aggregate first and unpivot only the distinct combinations.
    error_columns = [
        F.when(is_blank(name), "")
        .when(fails_cast(name, data_type), F.col(name))
        .alias(name)
        for name, data_type in CONVERTED_COLUMNS.items()
    ]
    error_counts = (
        read_table(spark, warehouse, "piece_scans")
        .groupBy("loaded_at", *error_columns)
        .count()
    )
    unpivoted = error_counts.unpivot(
        ["loaded_at", "count"], list(CONVERTED_COLUMNS), "column_name", "flaw"
    )
    error_value = F.col("flaw")
    row_count = F.col("count")
    return unpivoted.groupBy("loaded_at", "column_name").agg(
        F.sum(row_count).alias("staged"),
        F.sum(F.when(error_value == "", row_count).otherwise(0)).alias("missing"),
        F.sum(F.when(error_value != "", row_count).otherwise(0)).alias("invalid"),
        F.min(F.when(error_value != "", error_value)).alias("example"),
    )
