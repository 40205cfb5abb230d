"""The scan reports in DuckDB SQL."""

from parcelyard.plans.scans.history import CONVERTED_COLUMNS, HISTORY_COLUMNS
from parcelyard.plans.scans.journeys import MILESTONES
from parcelyard.plans.sql import (
    CURRENT_SCANS,
    DISTINCT_PARCELS,
    TIMED_SCAN_VERSIONS,
    days,
    parse_integer_sql,
    parse_staged_time_sql,
)


def _cast_column_sql(column: str) -> str:
    number = f"try_cast({column} AS DOUBLE)"
    return {
        "bigint": parse_integer_sql(column),
        "double": f"CASE WHEN regexp_full_match({column}, ' *[-+.0-9eE]+ *') AND isfinite({number}) THEN {number} END",
        "timestamp_ntz": parse_staged_time_sql(column),
    }.get(CONVERTED_COLUMNS.get(column), column)


def _parse_weight_sql(column: str) -> str:
    pattern = r" *\d{1,9}(\.\d{1,6})? *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN {column}::DECIMAL(15, 6) END"


PIECE_HISTORY_LOAD = f"""
SELECT {", ".join(f"{_cast_column_sql(name)} AS {name}" for name in HISTORY_COLUMNS)}
FROM piece_scans
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY history_id)
"""

_CELLS = " UNION ALL ".join(
    f"SELECT loaded_at, '{name}' AS column_name, {name} AS cell, {_cast_column_sql(name)} IS NULL AS lost FROM piece_scans"
    for name in CONVERTED_COLUMNS
)

PIECE_CAST_AUDIT = f"""
SELECT loaded_at, column_name, count(*) AS staged, count(*) FILTER (blank) AS missing,
       count(*) FILTER (lost AND NOT blank) AS invalid, min(cell) FILTER (lost AND NOT blank) AS example
FROM (SELECT *, coalesce(trim(cell, ' '), '') = '' AS blank FROM ({_CELLS}))
GROUP BY ALL
"""

_MILESTONE_TIMES = ", ".join(
    f"min(scanned_at) FILTER (milestone = '{name}') AS {name}" for name in MILESTONES
)

PARCEL_MILESTONES = f"""
SELECT *, {days("bkd", "sti")} AS first_mile, {days("sti", "sti_dest")} AS middle_mile,
       {days("sti_dest", "pod")} AS last_mile
FROM (
    SELECT stt_id, stt_no, {_MILESTONE_TIMES}
    FROM {DISTINCT_PARCELS} LEFT JOIN (
        SELECT stt_id, scanned_at, regexp_replace(lower(history_status), '[ -]', '_', 'g') AS milestone
        FROM {CURRENT_SCANS}
    ) USING (stt_id)
    GROUP BY ALL
)
"""

CARGO_SUMMARIES = f"""
WITH scans AS {CURRENT_SCANS},
cargo AS (
    SELECT stt_id, history_id, scanned_at, history_location AS hub, history_status AS kind,
           row_number() OVER (PARTITION BY stt_id ORDER BY scanned_at, history_id) AS leg_no,
           count(*) OVER (PARTITION BY stt_id) AS legs
    FROM scans WHERE history_status IN ('CARGO TRUCK', 'CARGO TRAIN', 'CARGO PLANE')
)
SELECT p.stt_no, p.stt_id AS cargo_stt_id, f.hub AS first_hub, l.hub AS last_hub,
       f.scanned_at AS first_cargo_created, f.kind AS first_cargo_type,
       (SELECT min(s.scanned_at) FROM scans s WHERE s.stt_id = p.stt_id AND s.history_status = 'STI-DEST'
            AND s.scanned_at >= l.scanned_at) AS last_cargo_arr,
       l.kind AS last_cargo_type, b.kind AS lag_moda, b.hub || '-' || l.hub AS lag_route
FROM {DISTINCT_PARCELS} p
JOIN cargo f ON f.stt_id = p.stt_id AND f.leg_no = 1
JOIN cargo l ON l.stt_id = p.stt_id AND l.leg_no = l.legs
LEFT JOIN cargo b ON b.stt_id = p.stt_id AND (b.hub IS DISTINCT FROM l.hub OR b.kind <> l.kind)
QUALIFY row_number() OVER (PARTITION BY p.stt_id ORDER BY b.leg_no DESC) = 1
"""

PARCEL_CARGO_LEGS = f"""
SELECT p.stt_id, s.cargo_stt_id, p.stt_no, s.* EXCLUDE (stt_no, cargo_stt_id, lag_moda, lag_route)
FROM {DISTINCT_PARCELS} p LEFT JOIN ({CARGO_SUMMARIES}) s ON s.stt_no = p.stt_no
"""

_MANIFEST_SCANS = f"""(
    SELECT *, history_status IN ('CARGO TRUCK', 'CARGO TRAIN', 'CARGO PLANE') AS is_cargo,
           if(json_valid(history_meta), history_meta, NULL) AS meta,
           if(json_type(meta, '$.cargo_no') = 'VARCHAR', nullif(meta ->> '$.cargo_no', ''), NULL) AS cargo_no,
           if(json_type(meta, '$.to') = 'VARCHAR', nullif(meta ->> '$.to', ''), NULL) AS to_hub,
           row_number() OVER (PARTITION BY stt_piece_id ORDER BY scanned_at, history_id) AS scan_no
    FROM {CURRENT_SCANS} WHERE history_location <> ''
)"""

CARGO_MANIFEST_RECONCILIATION = f"""
WITH scans AS {_MANIFEST_SCANS},
loadings AS (
    SELECT *, lead(scan_no) OVER (PARTITION BY stt_piece_id ORDER BY scan_no) AS next_cargo FROM scans WHERE is_cargo
    QUALIFY cargo_no IS NOT NULL AND to_hub IS NOT NULL
),
outcomes AS (
    SELECT l.history_id, l.cargo_no, l.history_location AS from_hub, l.to_hub, l.scanned_at,
           min(s.scanned_at) FILTER (s.history_location = l.to_hub) AS arrival,
           count(*) FILTER (s.history_location <> l.history_location) AS elsewhere
    FROM loadings l LEFT JOIN scans s
        ON s.stt_piece_id = l.stt_piece_id AND s.scan_no > l.scan_no AND s.scan_no <= coalesce(l.next_cargo, 1e18)
    GROUP BY ALL
)
SELECT cargo_no, from_hub, to_hub, count(*) AS loadings, count(arrival) AS arrived,
       count(*) FILTER (arrival IS NULL AND elsewhere > 0) AS astray,
       count(*) FILTER (arrival IS NULL AND elsewhere = 0) AS outstanding,
       min(scanned_at) AS first_loading_at, max(arrival) AS last_arrival_at
FROM outcomes GROUP BY ALL
"""

SLOWEST_LANES = f"""
WITH journeys AS (
    SELECT stt_id, min(scanned_at) FILTER (history_status = 'BKD') AS booked,
           min(scanned_at) FILTER (history_status = 'STI') AS at_origin,
           min(scanned_at) FILTER (history_status = 'STI-DEST') AS at_destination,
           min(scanned_at) FILTER (history_status = 'POD') AS delivered
    FROM {CURRENT_SCANS} GROUP BY ALL
),
legs AS (
    SELECT origin, destination, {days("booked", "at_origin")} AS a, {days("at_origin", "at_destination")} AS b,
           {days("at_destination", "delivered")} AS c
    FROM {DISTINCT_PARCELS} JOIN journeys USING (stt_id)
),
means AS (
    SELECT origin, destination, count(*) AS parcels, avg(a) AS first_mile, avg(b) AS middle_mile, avg(c) AS last_mile,
           avg(a + b + c) AS total_days
    FROM legs WHERE a + b + c IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
)
SELECT origin, place::INTEGER AS place, * EXCLUDE (origin, place) FROM (
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY round(total_days, 6) DESC, parcels DESC, destination)
        AS place FROM means
) WHERE place <= 3
"""

PIECE_STATUS_INTERVALS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY stt_piece_id ORDER BY scanned_at, history_id) AS scan_no,
           scan_no - row_number() OVER (
               PARTITION BY stt_piece_id, history_status, history_location ORDER BY scanned_at, history_id) AS run
    FROM {CURRENT_SCANS}
),
intervals AS (
    SELECT stt_piece_id, history_status, history_location, run, min(scan_no) AS first_scan_no,
           min(scanned_at) AS valid_from, count(*) AS scans
    FROM runs GROUP BY ALL
)
SELECT stt_piece_id, (row_number() OVER piece)::INTEGER AS interval_no, history_status, history_location, valid_from,
       lead(valid_from) OVER piece AS valid_to, scans
FROM intervals WINDOW piece AS (PARTITION BY stt_piece_id ORDER BY first_scan_no)
"""

WEIGHT_AUDIT = f"""
WITH pieces AS (
    SELECT stt_id, greatest({_parse_weight_sql("stt_piece_gross_weight")}, {_parse_weight_sql("stt_piece_volume_weight")}) AS weight
    FROM piece_scans
    QUALIFY row_number() OVER (PARTITION BY stt_piece_id ORDER BY loaded_at DESC, history_id DESC) = 1
)
SELECT stt_id, stt_no, count(weight) AS pieces_weighed, sum(weight)::DOUBLE AS measured_weight, chargeable_weight,
       measured_weight - chargeable_weight AS excess
FROM {DISTINCT_PARCELS} JOIN pieces USING (stt_id)
WHERE isfinite(chargeable_weight)
GROUP BY stt_id, stt_no, chargeable_weight
HAVING excess > 0.5
"""

HUB_PEAK_LOAD = f"""
WITH stays AS (
    SELECT history_location AS hub, scanned_at AS since,
           lead(scanned_at) OVER (PARTITION BY stt_piece_id ORDER BY scanned_at, history_id) AS till
    FROM {CURRENT_SCANS} QUALIFY hub <> '' AND till > since
),
changes AS (SELECT hub, since AS instant, 1 AS step FROM stays UNION ALL SELECT hub, till, -1 FROM stays)
SELECT hub, instant::DATE AS day, count(*) FILTER (step = 1) AS stays_started,
       count(*) FILTER (step = -1) AS stays_ended, max(held) AS peak_pieces, arg_max(held, instant) AS closing_pieces
FROM (SELECT *, (sum(step) OVER (PARTITION BY hub ORDER BY instant))::BIGINT AS held FROM changes)
GROUP BY ALL
"""

HUB_LINKS = f"""
SELECT source, target, (sum(seconds) // count(*))::BIGINT AS cost FROM (
    SELECT history_location AS source, lead(history_location) OVER piece AS target,
           date_diff('second', scanned_at, lead(scanned_at) OVER piece) AS seconds
    FROM {CURRENT_SCANS} WHERE history_location <> ''
    WINDOW piece AS (PARTITION BY stt_piece_id ORDER BY scanned_at, history_id)
) WHERE source <> target AND seconds > 0 GROUP BY ALL
"""

EXACT_PARCELS_PER_HUB = f"""
SELECT history_location AS hub, date_trunc('week', scanned_at)::DATE AS week_start, count(*) AS scan_rows,
       count(DISTINCT stt_id) AS parcels
FROM {TIMED_SCAN_VERSIONS} WHERE stt_id IS NOT NULL AND history_location IS NOT NULL
GROUP BY CUBE (hub, week_start)
"""
