"""DuckDB SQL versions of the open-parcel reports, for the default run time."""

from parcelyard.plans.customers.sql import repair_phone_sql
from parcelyard.plans.sla.sql import LANE_MATCH
from parcelyard.plans.sql import (
    CLOSED_STATUSES,
    DISTINCT_PARCELS,
    days,
    sheet,
    parse_staged_time_sql,
)

_OPEN = f"""(
    SELECT *, TIMESTAMP '2021-11-16 01:30:00' AS now, product = 'ONEPACK' AS next_day,
           coalesce(MAP {{'CARGO TRUCK': 'TRUCK', 'CARGO TRAIN': 'E-CARGO', 'CARGO PLANE': 'E-CARGO'}}[last_status],
                    last_status) AS status_system,
           coalesce((
               SELECT stage FROM (VALUES
                   ('First Mile', ['BKD', 'PUP', 'STT ADJUSTED', 'BAGGING', 'CONS', 'STI-SC', 'STI', 'STT REMOVE']),
                   ('Linehaul', ['CARGO TRUCK', 'CARGO TRAIN', 'CARGO PLANE', 'TRUCK', 'E-CARGO', 'SHORTLAND',
                                 'TRANSIT', 'MIS-ROUTE']),
                   ('Last Mile', ['STI-DEST', 'STI DEST-SC', 'HND', 'DEL', 'DEX', 'HAL', 'ODA', 'REJECTED'])
               ) stages(stage, codes) WHERE list_contains(codes, last_status)
           ), 'Finished') AS "grouping"
    FROM {DISTINCT_PARCELS}
    WHERE stt_booked_at::DATE BETWEEN '2021-10-17' AND '2021-11-15' AND last_status NOT IN {CLOSED_STATUSES}
)"""

_WITH_WAYBILL_BUDGETS = f"""(
    SELECT DISTINCT p.*, if(next_day, 1, budget) AS stt_sla_max FROM {_OPEN} p LEFT JOIN (
        SELECT stt_no, coalesce(a.sla_origin, 0) + coalesce(b.sla_destination, 0)
                       + coalesce(try_cast(l.estimate_sla[3] AS INTEGER), 0) AS budget
        FROM parcels
        LEFT JOIN districts a ON a.name = fwd_area_origin
        LEFT JOIN districts b ON b.name = fwd_area_dest
        LEFT JOIN lanes l ON {LANE_MATCH}
    ) USING (stt_no)
)"""


def _deadlines_and_flags_sql(parcels_sql: str) -> str:
    return f"""(
    SELECT *, if(next_day IS NULL, NULL, if(next_day, 8, 24)) AS status_params,
           stt_updated_at + to_hours(if(next_day, 8, 24)) AS eta_status,
           stt_booked_at + to_days(stt_sla_max) AS eta_sla,
           date_diff('hour', now, eta_status) AS diff_status, {days("now", "eta_sla")} AS diff_sla,
           CASE WHEN next_day THEN diff_status <= 0 WHEN NOT next_day THEN diff_status < 0 END AS silent,
           next_day IS NOT NULL AND diff_sla <= if(
               next_day, 0, MAP {{'First Mile': 1, 'Linehaul': 1, 'Last Mile': 0}}["grouping"]) AS at_risk,
           if(silent, 'FALSE', 'TRUE') AS valid_status, if(at_risk, 'FALSE', 'TRUE') AS valid_sla,
           if(if(next_day, silent, at_risk AND (silent OR "grouping" <> 'Last Mile')), 'FALSE', 'TRUE') AS valid_final
    FROM {parcels_sql})"""


SALES_CHANNEL = f"""
SELECT stt_id,
       CASE WHEN n IN ('09', '10', '11') THEN 'POS'
            WHEN regexp_full_match(n, '7[678]|9[5-9]') OR (n = '19' AND booked_by_type = 'internal') THEN 'CORPORATE'
            WHEN (n = '88' AND pad = 0 AND s = 'B1') OR (pad <= 5 AND s = 'B2') OR (pad IN (1, 2, 3) AND s[1] = 'B')
                THEN 'BUKALAPAK'
            WHEN (n = '88' AND pad = 0 AND s = 'TK') OR contains(shipment_id, 'T1') OR (pad IN (1, 2, 3) AND s[1] = 'T')
                THEN 'TOKOPEDIA'
            WHEN n = '88' OR (s = 'AG' AND (pad = 1 OR (pad = 0 AND n = '81')))
                OR (pad <= 1 AND s IN ('AD', 'AS', 'AP')) THEN 'CUST APP'
            WHEN n = '19' AND booked_by_type = 'pos' THEN 'CBP'
            ELSE 'OTHER' END AS channel
FROM (
    SELECT *, stt_no[1:2] AS n, ltrim(shipment_id, ' ')[1:2] AS s, length(regexp_extract(shipment_id, '^ *')) AS pad
    FROM {DISTINCT_PARCELS}
)
"""

STUCK_DEADLINES = f"""
SELECT stt_id, stt_sla_max, eta_status, status_params, eta_sla, diff_status, diff_sla
FROM {_deadlines_and_flags_sql(_WITH_WAYBILL_BUDGETS)}
"""

STUCK_FLAGS = f"""
SELECT stt_id, "grouping", valid_status, valid_sla, valid_final
FROM {_deadlines_and_flags_sql(f"(SELECT *, if(next_day, 1, quoted_days) AS stt_sla_max FROM {_OPEN})")}
"""

STUCK_PARCELS = f"""
SELECT stt_no, channel AS source, product, last_status AS stt_last_status_id, stt_updated_at, eta_status,
       status_params, stt_sla_max, stt_booked_at AS stt_date, eta_sla, now, diff_status, diff_sla, status_system,
       "grouping", valid_status, valid_sla, valid_final
FROM {_deadlines_and_flags_sql(_WITH_WAYBILL_BUDGETS)} JOIN ({SALES_CHANNEL}) USING (stt_id)
"""

STUCK_CASE_PURGE = f"""
SELECT * FROM ({STUCK_PARCELS}) p WHERE valid_final = 'TRUE' OR NOT EXISTS (
    SELECT 1 FROM validation_queue t WHERE t.closed_at IS NOT NULL AND t.stt_no = p.stt_no AND t.stage = p."grouping"
)
"""

STUCK_TICKET_OPENING = f"""
WITH cases AS (
    SELECT *, (SELECT max(phone) FROM {sheet("outlets", code=1, phone=2)} WHERE code = pos_code) AS outlet_phone
    FROM {_deadlines_and_flags_sql(_WITH_WAYBILL_BUDGETS)} p
    WHERE valid_final = 'FALSE' AND stt_no IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM validation_queue t WHERE t.stt_no = p.stt_no AND t.stage = p."grouping")
    QUALIFY row_number() OVER (PARTITION BY stt_no, "grouping" ORDER BY stt_id DESC) = 1
)
SELECT (SELECT least(min(ticket_id), 0) FROM validation_queue) - row_number() OVER (ORDER BY stt_no, "grouping")
           AS ticket_id,
       stt_no, "grouping" AS stage, 1 AS flag, {repair_phone_sql("outlet_phone")} AS mitra_phone,
       {repair_phone_sql("sender_phone")} AS sender_phone, {repair_phone_sql("consignee_phone")} AS recipient_phone,
       now AS opened_at, NULL::TIMESTAMP AS closed_at
FROM cases
"""

OPEN_BACKLOG = f"""
SELECT destination, status_system, "grouping", count(*) AS parcels,
       count(*) FILTER (stt_updated_at < now - INTERVAL 24 HOUR) AS silent, min(stt_updated_at) AS oldest_update
FROM {_OPEN} GROUP BY ALL
"""

STUCK_MART_REFRESH = f"""
WITH seen AS (
    SELECT now, stt_id, history_id, history_status, {parse_staged_time_sql("history_created_at")} AS scanned_at
    FROM piece_scans
    JOIN range(TIMESTAMP '2021-11-14 01:30:00', TIMESTAMP '2021-11-17', INTERVAL 1 DAY) runs(now) ON loaded_at <= now
    QUALIFY row_number() OVER (PARTITION BY now, history_id ORDER BY loaded_at DESC) = 1
),
latest AS (
    SELECT * FROM seen WHERE scanned_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY now, stt_id ORDER BY scanned_at DESC, history_id DESC) = 1
)
SELECT stt_id, now, stt_no, history_status AS stt_last_status_id, scanned_at AS stt_updated_at
FROM {DISTINCT_PARCELS} JOIN latest USING (stt_id)
WHERE stt_booked_at::DATE BETWEEN '2021-10-17' AND now::DATE - 1 AND history_status NOT IN {CLOSED_STATUSES}
QUALIFY stt_no IS NULL OR now = max(now) OVER (PARTITION BY stt_no)
"""

BACKLOG_HISTORY = f"""
SELECT destination, day, count(*) FILTER (is_open) AS open_parcels,
       count(*) FILTER (is_open AND day > booked + quoted_days) AS overdue_parcels
FROM (
    SELECT *, stt_booked_at::DATE AS booked,
           booked <= day AND (last_status NOT IN {CLOSED_STATUSES} OR day < stt_updated_at::DATE) AS is_open
    FROM (SELECT *, DATE '2021-10-17' + unnest(range(30))::INTEGER AS day FROM {DISTINCT_PARCELS})
    WHERE booked BETWEEN '2021-10-17' AND '2021-11-15' AND last_status IS NOT NULL
) GROUP BY destination, day
QUALIFY sum(open_parcels) OVER (PARTITION BY destination ORDER BY day) > 0
"""
