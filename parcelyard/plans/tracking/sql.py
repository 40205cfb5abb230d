"""DuckDB SQL versions of the tracking reports."""

from parcelyard.plans.reports.sql import field, records
from parcelyard.plans.sql import (
    CURRENT_SCANS,
    csv_fields_sql,
    parse_timestamp_sql,
    parse_report_time_sql,
)
from parcelyard.plans.tracking.answers import EVENT_FIELDS, HEADER_FIELDS

_RESPONSES = """(
    SELECT *, if(json_type(element) = 'OBJECT', element, NULL) AS parcel,
           json_extract(parcel, '$.history[*]') AS history
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.stts[0]') AS element FROM tracking_responses)
)"""

_KEYS_WITH_RESPONSES = f"""(
    SELECT row_number() OVER (ORDER BY file_path, line_no) AS key_no, * FROM (
        SELECT file_path, line_no, {csv_fields_sql("line", ";")}[1] AS sttno
        FROM report_lines WHERE feed = 'backfill_keys' AND line_no > 1 AND sttno <> ''
    ) LEFT JOIN (
        SELECT * FROM {_RESPONSES} QUALIFY row_number() OVER (
            PARTITION BY sttno ORDER BY http_status IS DISTINCT FROM 200, fetched_at DESC, request_id DESC) = 1
    ) USING (sttno)
)"""


def _trim_field_sql(name: str) -> str:
    return f"coalesce(trim({field(name)}, ' ' || chr(9)), '') AS {name}"


TRACKING_BACKFILL = f"""
SELECT key_no, event_no::INTEGER AS event_no, (key_no + 1) // 2 AS batch, sttno,
       {", ".join(f"parcel ->> '{name}' AS {name}" for name in HEADER_FIELDS)},
       {", ".join(f"event ->> '{name}' AS {name}" for name in EVENT_FIELDS)}
FROM (SELECT *, unnest(history) AS event, generate_subscripts(history, 1) AS event_no FROM {_KEYS_WITH_RESPONSES})
WHERE http_status = 200
"""

TRACKING_BACKFILL_FAILURES = f"""
SELECT key_no, sttno,
       CASE WHEN body IS NULL OR http_status IS DISTINCT FROM 200 THEN 'no_answer'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN parcel IS NULL THEN 'no_parcel'
            WHEN len(history) = 0 THEN 'no_history' END AS reason,
       CASE WHEN request_id IS NULL THEN 'never asked' WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'HTTP ' || http_status END AS error
FROM {_KEYS_WITH_RESPONSES} WHERE reason IS NOT NULL
"""

TRACKING_HEADER_FIELDS = f"""
SELECT request_id, field_no::INTEGER AS field_no, field_name,
       if(json_type(content) = 'VARCHAR', content ->> '$', NULL) AS field_value
FROM (
    SELECT request_id, generate_subscripts(json_keys(parcel), 1) AS field_no, unnest(json_keys(parcel)) AS field_name,
           unnest(json_extract(parcel, '$.*')) AS content
    FROM {_RESPONSES}
) WHERE field_no <= 7
"""

TRACKING_SCAN_GAPS = f"""
WITH events AS (
    SELECT request_id, sttno, event ->> 'status_code' AS status_code,
           {parse_timestamp_sql("(event ->> 'datetime')")} AS event_time
    FROM (SELECT *, unnest(history) AS event FROM {_RESPONSES} WHERE http_status = 200)
)
SELECT sttno, status_code, event_time, EXISTS (SELECT 1 FROM parcels WHERE stt_no = sttno) AS known_waybill,
       count(DISTINCT request_id) AS responses
FROM events
WHERE status_code IS NOT NULL AND event_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM {CURRENT_SCANS} JOIN parcels USING (stt_id)
    WHERE stt_no = sttno AND history_status = status_code AND abs(epoch(scanned_at - event_time)) <= 300
)
GROUP BY sttno, status_code, event_time
"""

BACKFILL_KEY_LIST = f"""
WITH latest AS (
    SELECT file_path, {", ".join(map(_trim_field_sql, ["sttno", "laststatus", "sttdate", "isspod"]))}
    FROM {records("delivery")} WHERE NOT is_last AND len(fields) = len(names) AND sttno <> ''
    QUALIFY row_number() OVER (PARTITION BY sttno ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT * FROM (
    SELECT sttno,
           CASE WHEN NOT EXISTS (SELECT 1 FROM parcels WHERE stt_no = sttno) THEN 'unknown_waybill'
                WHEN laststatus = '' THEN 'no_status'
                WHEN {parse_report_time_sql("sttdate")} IS NULL THEN 'bad_booking_time'
                WHEN laststatus = 'POD' AND {parse_report_time_sql("isspod")} IS NULL THEN 'no_delivery_time'
                WHEN NOT EXISTS (SELECT 1 FROM parcels WHERE stt_no = sttno AND last_status = laststatus)
                    THEN 'status_differs' END AS reason,
           file_path
    FROM latest
) WHERE reason IS NOT NULL
"""
