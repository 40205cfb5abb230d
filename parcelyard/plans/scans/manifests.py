"""Reconcile cargo manifests against subsequent scans to check that loaded pieces reached their destination hub."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelyard.functions.columns import pushdown_barrier
from parcelyard.functions.documents import object_fields, valid_json
from parcelyard.functions.statuses import CARGO
from parcelyard.operators.joins import aggregate_by_keys
from parcelyard.plans.scans.versions import get_current_scans, build_piece_timeline
from parcelyard.scratch import materialize, new_scratch_folder
from parcelyard.sinks.table import Table
from parcelyard.sources.warehouse import read_table


def manifest_scans(staged: DataFrame) -> DataFrame:
    """Return current scans with a ``hub``, parsing ``cargo_no`` and ``to_hub`` from cargo metadata where possible."""
    is_cargo = F.col("history_status").isin(*CARGO)
    flagged_scans = staged.withColumns(
        {"is_cargo": is_cargo, "history_meta": F.when(is_cargo, F.col("history_meta"))}
    )
    scans = get_current_scans(
        flagged_scans, "stt_piece_id", "history_location", "is_cargo", "history_meta"
    )
    return (
        scans.withColumnRenamed("history_location", "hub")
        .filter(F.col("hub") != "")
        .withColumn(
            "fields", pushdown_barrier(object_fields(valid_json("history_meta")))
        )
        .withColumns({"cargo_no": _text_field("cargo_no"), "to_hub": _text_field("to")})
        .drop("fields")
    )


def reconcile_manifests(scans: DataFrame) -> DataFrame:
    """Count arrived, misrouted and outstanding loadings per manifest and hub pair.

    Each scan is attributed to the piece's most recent preceding cargo scan. A loading is misrouted (``astray``) if
    the piece was then scanned at a third hub but not at the destination.
    """
    hub, loading = F.col("hub"), F.col("loading")
    cargo_scan = F.when(
        F.col("is_cargo"),
        F.struct(
            "history_id", "cargo_no", hub.alias("from_hub"), "to_hub", "scanned_at"
        ),
    )
    timeline = (
        build_piece_timeline(scans.drop("history_meta"), scans)
        .last_known("aboard", cargo_scan)
        .previous("before", ["aboard"])
    )
    # A cargo scan also emits a row for its own loading, so it is counted even if the piece is never scanned again.
    events = timeline.rows().select(
        "*",
        F.posexplode(F.array(cargo_scan, "before.aboard")).alias(
            "is_sighting", "loading"
        ),
    )
    is_arrival = (F.col("is_sighting") == 1) & (hub == loading.to_hub)
    loadings = aggregate_by_keys(
        events.filter(loading.cargo_no.isNotNull() & loading.to_hub.isNotNull()),
        ["loading"],
        F.min(F.when(is_arrival, F.col("scanned_at"))).alias("arrival"),
        F.bool_or(hub != loading.from_hub).alias("has_left"),
    )
    is_missing = F.col("arrival").isNull()
    return loadings.groupBy(
        "loading.cargo_no", "loading.from_hub", "loading.to_hub"
    ).agg(
        F.count("*").alias("loadings"),
        F.count("arrival").alias("arrived"),
        F.count_if(is_missing & F.col("has_left")).alias("astray"),
        F.count_if(is_missing & ~F.col("has_left")).alias("outstanding"),
        F.min(loading.scanned_at).alias("first_loading_at"),
        F.max("arrival").alias("last_arrival_at"),
    )


def run_manifest_reconciliation(
    spark: SparkSession, warehouse: str, quarantine: str
) -> DataFrame:
    """Reconcile all manifests and overwrite the ``quarantine`` table with cargo scans lacking a parseable manifest."""
    scans = materialize(
        manifest_scans(read_table(spark, warehouse, "piece_scans")), "manifest-scans"
    )
    invalid_scans = scans.filter("is_cargo AND (cargo_no IS NULL OR to_hub IS NULL)")
    Table(spark, quarantine).overwrite(
        invalid_scans.drop("is_cargo", "cargo_no", "to_hub")
    )
    return reconcile_manifests(scans)


def cargo_manifest_reconciliation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the loaded pieces on each cargo manifest that arrived, were misrouted or are still outstanding."""
    return run_manifest_reconciliation(
        spark, warehouse, new_scratch_folder(spark, "unreadable-manifests")
    )


def _text_field(name: str) -> Column:
    matching_fields = F.filter(
        "fields", lambda field: (field["name"] == name) & (field["text"] != "")
    )
    return F.get(matching_fields, 0)["text"]
