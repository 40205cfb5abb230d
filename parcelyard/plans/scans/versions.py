"""Select and deduplicate staged scan versions. A later load may contain a corrected version of a scan."""

from pyspark.sql import DataFrame

from parcelyard.functions.columns import pushdown_barrier
from parcelyard.functions.times import parse_staged_time
from parcelyard.operators.joins import semi_join_with_pruning, aggregate_by_keys
from parcelyard.operators.ranking import last_row
from parcelyard.operators.timeline import Timeline, busy_keys
from parcelyard.scratch import materialize


def get_scan_versions(staged: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` and ``scanned_at`` for rows with a valid time, including duplicates and older versions."""
    parsed = staged.select(
        *columns,
        pushdown_barrier(parse_staged_time("history_created_at")).alias("scanned_at")
    )
    return parsed.filter(parsed.scanned_at.isNotNull())


def get_current_scans(staged: DataFrame, *columns: str) -> DataFrame:
    """Return ``history_id``, ``columns`` and ``scanned_at`` from each scan's latest version, if it has a valid time."""
    scanned_at = parse_staged_time("history_created_at").alias("scanned_at")
    latest = last_row(
        staged.select("history_id", *columns, scanned_at, "loaded_at"),
        ["history_id"],
        ["loaded_at"],
    )
    return latest.filter(latest.scanned_at.isNotNull()).drop("loaded_at")


def get_current_scans_for_parcels(
    parcels: DataFrame, staged: DataFrame, *columns: str
) -> DataFrame:
    """Return the result of ``get_current_scans``, including ``stt_id``, for the given parcels only.

    The cost scales with these parcels rather than the full history. A correction can reassign a scan to another
    parcel, so every scan that ever referenced one of the parcels is deduplicated before filtering by parcel.
    """
    parcel_ids = materialize(aggregate_by_keys(parcels, ["stt_id"]), "parcel-ids")
    scan_ids = materialize(
        aggregate_by_keys(semi_join_with_pruning(staged, parcel_ids), ["history_id"]),
        "scan-ids",
    )
    return get_current_scans(
        semi_join_with_pruning(staged, scan_ids), "stt_id", *columns
    ).join(parcel_ids, "stt_id", "left_semi")


def build_piece_timeline(scans: DataFrame, staged: DataFrame) -> Timeline:
    """Build a timeline of ``scans`` per piece. Skewed keys are detected in ``staged``, reading only one column."""
    return Timeline.of(
        scans,
        "stt_piece_id",
        ["scanned_at", "history_id"],
        busy_keys(staged, "stt_piece_id"),
    )
