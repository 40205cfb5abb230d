"""Piece-level reports: status intervals and the weight audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.casts import is_finite
from parcelyard.operators.ranking import last_row
from parcelyard.plans.scans.versions import get_current_scans, build_piece_timeline
from parcelyard.sources.warehouse import deduplicate_parcels, read_table

_STATE_COLUMNS = ["history_status", "history_location"]


def piece_status_intervals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Collapse each piece's scans into contiguous intervals with the same status and hub, for point-in-time lookups."""
    staged = read_table(spark, warehouse, "piece_scans")
    state_changed = ~F.struct(*_STATE_COLUMNS).eqNullSafe(F.col("before"))
    intervals = (
        build_piece_timeline(
            get_current_scans(staged, "stt_piece_id", *_STATE_COLUMNS), staged
        )
        .previous("before", _STATE_COLUMNS)
        .running_total("interval_no", state_changed.cast("int"))
        .collapse_runs(
            "interval_no",
            _STATE_COLUMNS,
            F.min("scanned_at").alias("valid_from"),
            F.count("*").alias("scans"),
        )
        .following("next", ["valid_from"])
    )
    return intervals.rows().select(
        "stt_piece_id",
        F.col("interval_no").cast("int"),
        *_STATE_COLUMNS,
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        "scans",
    )


def weight_audit(
    spark: SparkSession, warehouse: str, tolerance_kg: float = 0.5
) -> DataFrame:
    """Return parcels whose latest total piece weight exceeds the chargeable weight by more than ``tolerance_kg``."""
    weight = F.greatest(
        _parse_decimal_weight("stt_piece_gross_weight"),
        _parse_decimal_weight("stt_piece_volume_weight"),
    )
    readings = read_table(spark, warehouse, "piece_scans").select(
        "stt_piece_id", "loaded_at", "history_id", "stt_id", weight.alias("weight")
    )
    measured_weights = (
        last_row(readings, ["stt_piece_id"], ["loaded_at", "history_id"])
        .groupBy("stt_id")
        .agg(
            F.count("weight").alias("pieces_weighed"),
            F.sum("weight").cast("double").alias("measured_weight"),
        )
    )
    charged_parcels = read_table(spark, warehouse, "parcels").filter(
        is_finite("chargeable_weight")
    )
    return (
        deduplicate_parcels(charged_parcels, "stt_no", "chargeable_weight")
        .join(measured_weights, "stt_id")
        .withColumn("excess", F.col("measured_weight") - F.col("chargeable_weight"))
        .filter(F.col("excess") > tolerance_kg)
        .select(
            "stt_id",
            "stt_no",
            "pieces_weighed",
            "measured_weight",
            "chargeable_weight",
            "excess",
        )
    )


def _parse_decimal_weight(column: str) -> Column:
    """Parse a weight as a decimal so that sums do not depend on row order. Invalid values become null."""
    return F.when(
        F.col(column).rlike(r"^ *[0-9]{1,9}(\.[0-9]{1,6})? *\z"),
        F.col(column).try_cast("decimal(15,6)"),
    )
