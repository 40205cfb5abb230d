"""DuckDB reference queries for each stream's expected result after processing the full table."""

from parcelyard.plans.payments.sql import DISTINCT_ENTRIES, PAYMENT_LATEST
from parcelyard.plans.reports.sql import ALL_CLEAN_BOOKINGS
from parcelyard.plans.sql import (
    CLOSED_STATUSES,
    DISTINCT_PARCELS,
    TIMED_SCAN_VERSIONS,
    parse_staged_time_sql,
)

BOOKING_REPORT_STREAM = ALL_CLEAN_BOOKINGS

PAYMENT_LATEST_STREAM = f"""
SELECT * FROM ({PAYMENT_LATEST})
JOIN (SELECT pg_trx_stt_no, max(loaded_at) AS refreshed_at FROM payment_ledger GROUP BY ALL) USING (pg_trx_stt_no)
"""

BOOKING_PAYMENT_STREAM = f"""
SELECT stt_id, stt_no, count(pg_trx_id) AS charges, coalesce(sum(pg_trx_amount), 0) AS charged,
       min(pg_trx_created_at) AS first_charge_at
FROM {DISTINCT_PARCELS} LEFT JOIN {DISTINCT_ENTRIES}
    ON pg_trx_stt_no = stt_no AND pg_trx_type = 'booking' AND pg_trx_activity = 'debit'
    AND pg_trx_created_at BETWEEN stt_booked_at AND stt_booked_at + INTERVAL 1 HOUR
WHERE stt_booked_at IS NOT NULL GROUP BY stt_id, stt_no
"""

PIECE_HISTORY_STREAM = f"""
SELECT history_id, stt_piece_id, stt_id, history_status, history_location,
       {parse_staged_time_sql("history_created_at")} AS scanned_at,
       min(loaded_at) OVER (PARTITION BY history_id) AS first_loaded_at, loaded_at AS last_loaded_at
FROM piece_scans QUALIFY row_number() OVER (PARTITION BY history_id ORDER BY loaded_at DESC) = 1
"""

PARCEL_STATUS_STREAM = f"""
SELECT stt_id, history_status AS last_status, history_location AS last_location, scanned_at AS last_scan_at,
       min(scanned_at) OVER parcel AS first_scan_at,
       min(scanned_at) FILTER (history_status IN ('POD', 'CODREJ')) OVER parcel AS delivered_at
FROM {TIMED_SCAN_VERSIONS} WHERE stt_id IS NOT NULL
WINDOW parcel AS (PARTITION BY stt_id)
QUALIFY row_number() OVER (PARTITION BY stt_id ORDER BY scanned_at DESC, history_id DESC, loaded_at DESC) = 1
"""

SCAN_GAP_ALERT_STREAM = f"""
SELECT stt_id, scanned_at AS silent_since, scanned_at + to_hours(if(product = 'ONEPACK', 8, 24)) AS deadline,
       lead(scanned_at) OVER parcel AS next_scan_at
FROM (
    SELECT stt_id, scanned_at, count(*) FILTER (history_status IN {CLOSED_STATUSES}) AS closings
    FROM {TIMED_SCAN_VERSIONS} WHERE scanned_at <= '2021-11-16 01:30:00' GROUP BY stt_id, scanned_at
) JOIN {DISTINCT_PARCELS} USING (stt_id)
WINDOW parcel AS (PARTITION BY stt_id ORDER BY scanned_at)
QUALIFY sum(closings) OVER parcel = 0 AND coalesce(next_scan_at, '2021-11-16 01:30:00') > deadline
"""

HUB_HOURLY_STREAM = f"""
SELECT history_location AS hub, date_trunc('hour', scanned_at) AS hour_start, count(DISTINCT history_id) AS scans,
       count(DISTINCT history_id) FILTER (history_status IN ('POD', 'CODREJ')) AS deliveries
FROM {TIMED_SCAN_VERSIONS} GROUP BY hub, hour_start
"""

SCANNER_SHIFT_STREAM = f"""
WITH scans AS (
    SELECT DISTINCT history_actor_id AS actor_id, history_id, scanned_at
    FROM {TIMED_SCAN_VERSIONS} WHERE regexp_full_match(history_actor_id, '[0-9]+')
),
paused AS (
    SELECT *, epoch(scanned_at - lag(scanned_at) OVER (PARTITION BY actor_id ORDER BY scanned_at)) > 1800 AS starts
    FROM scans
)
SELECT actor_id, min(scanned_at) AS first_scan_at, max(scanned_at) AS last_scan_at, count(*) AS scans
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY actor_id ORDER BY scanned_at) AS session FROM paused)
GROUP BY actor_id, session
"""
