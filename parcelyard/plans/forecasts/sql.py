"""DuckDB queries for the ground truth used to evaluate the forecasts."""

from parcelyard.plans.sql import DISTINCT_PARCELS, days

PARCEL_OUTCOMES = f"""
SELECT stt_id, origin, product, stt_booked_at, stt_pod_date,
       if(delivered, {days("stt_booked_at", "stt_pod_date")} > quoted_days, NULL) AS is_late,
       if(delivered AND stt_pod_date >= stt_booked_at, epoch(stt_pod_date - stt_booked_at) / 3600, NULL) AS hours
FROM (SELECT *, last_status IN ('POD', 'CODREJ') AS delivered FROM {DISTINCT_PARCELS})
"""

DAILY_BOOKINGS = """
SELECT origin, stt_booked_at::DATE AS day, count(DISTINCT stt_id) AS bookings
FROM parcels WHERE origin IS NOT NULL AND stt_booked_at IS NOT NULL GROUP BY ALL
"""
