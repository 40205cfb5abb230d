"""Piece scan history: ingestion and reports on parcels, pieces and hubs."""

from parcelyard.plans.scans.history import (
    piece_cast_audit,
    piece_history_load,
    run_piece_history_load,
)
from parcelyard.plans.scans.hubs import (
    hub_distinct_parcels,
    hub_fastest_routes,
    hub_peak_load,
)
from parcelyard.plans.scans.journeys import (
    parcel_cargo_legs,
    parcel_milestones,
    slowest_lanes,
)
from parcelyard.plans.scans.manifests import (
    cargo_manifest_reconciliation,
    run_manifest_reconciliation,
)
from parcelyard.plans.scans.pieces import piece_status_intervals, weight_audit

__all__ = [
    "cargo_manifest_reconciliation",
    "hub_distinct_parcels",
    "hub_fastest_routes",
    "hub_peak_load",
    "parcel_cargo_legs",
    "parcel_milestones",
    "piece_cast_audit",
    "piece_history_load",
    "piece_status_intervals",
    "run_manifest_reconciliation",
    "run_piece_history_load",
    "slowest_lanes",
    "weight_audit",
]
