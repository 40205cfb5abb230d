"""Structured Streaming jobs that monitor a directory and incrementally update a result table.

Rows can arrive many days late and must still be counted, so no job uses a watermark. State that never expires is kept
in tables rather than Spark's state store: each micro-batch is merged idempotently into ``Table``s under the job's
``store`` directory. The checkpoint is kept in the same directory, and a restarted job resumes from it.

A job processes all available data and returns, or keeps polling the directory if ``poll_seconds`` is set.
"""

from parcelyard.streaming.activity import (
    hub_hourly_stream,
    run_hub_hourly_stream,
    run_scanner_shift_stream,
    scanner_shift_stream,
)
from parcelyard.streaming.alerts import (
    run_scan_gap_alerts,
    run_scan_gap_stream,
    scan_gap_alert_stream,
)
from parcelyard.streaming.payments import (
    booking_payment_stream,
    payment_latest_stream,
    run_booking_payment_stream,
    run_payment_latest_stream,
)
from parcelyard.streaming.reports import (
    booking_report_stream,
    run_booking_report_stream,
)
from parcelyard.streaming.scans import (
    parcel_status_stream,
    piece_history_stream,
    run_parcel_status_stream,
    run_piece_history_stream,
)

__all__ = [
    "booking_payment_stream",
    "booking_report_stream",
    "hub_hourly_stream",
    "parcel_status_stream",
    "payment_latest_stream",
    "piece_history_stream",
    "run_booking_payment_stream",
    "run_booking_report_stream",
    "run_hub_hourly_stream",
    "run_parcel_status_stream",
    "run_payment_latest_stream",
    "run_piece_history_stream",
    "run_scan_gap_alerts",
    "run_scan_gap_stream",
    "run_scanner_shift_stream",
    "scan_gap_alert_stream",
    "scanner_shift_stream",
]
