"""Tracking service jobs: select waybills to look up, backfill their history, and reconcile it with scans."""

from parcelyard.plans.tracking.answers import tracking_header_fields, tracking_scan_gaps
from parcelyard.plans.tracking.backfill import (
    run_tracking_backfill,
    tracking_backfill,
    tracking_backfill_failures,
)
from parcelyard.plans.tracking.keys import backfill_key_list, run_backfill_key_list

__all__ = [
    "backfill_key_list",
    "run_backfill_key_list",
    "run_tracking_backfill",
    "tracking_backfill",
    "tracking_backfill_failures",
    "tracking_header_fields",
    "tracking_scan_gaps",
]
