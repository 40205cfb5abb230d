"""DuckDB SQL equivalents of the monitoring reports, using the default dates."""

from parcelyard.plans.sla.sql import LANE_PRODUCT
from parcelyard.plans.sql import (
    CLOSED_STATUSES,
    DISTINCT_PARCELS,
    csv_fields_sql,
    days,
    parse_timestamp_sql,
    sheet,
    parse_staged_time_sql,
)

_RECAP_RECORDS = f"""(
    SELECT feed, {csv_fields_sql("line", ";", False)} AS fields FROM report_lines WHERE feed LIKE '%recap' AND line_no > 1
)"""

LOAD_RECONCILIATION = f"""
WITH counts AS (
    SELECT series, created_at::DATE AS stt_date, count(*) AS n FROM (
        SELECT 'history' AS series, unnest(history).created_at AS created_at FROM shipments
        UNION ALL SELECT 'shipment', created_at FROM shipments
        UNION ALL SELECT 'package', unnest(packages).created_at FROM shipments
        UNION ALL SELECT feed, {parse_timestamp_sql("fields[2]")} FROM {_RECAP_RECORDS}
    ) WHERE stt_date BETWEEN '2021-10-01' AND '2021-11-15' GROUP BY ALL
)
SELECT stt_date, n['history'] AS total_history, n['shipment'] AS total_shipment, n['package'] AS total_package,
       n['history_recap'] AS total_history_recap, n['shipment_recap'] AS total_shipment_recap,
       n['package_recap'] AS total_package_recap, n['history'] - n['history_recap'] AS diff_history,
       n['shipment'] - n['shipment_recap'] AS diff_shipment, n['package'] - n['package_recap'] AS diff_package
FROM (SELECT stt_date, map_from_entries(list((series, n))) AS n FROM counts GROUP BY stt_date)
WHERE total_history IS NOT NULL ORDER BY stt_date DESC
"""

RECAP_ROW_DIFF = f"""
SELECT subject, shipment_id, date_trunc('second', moment) AS created_at, count(*) FILTER (is_own) AS in_warehouse,
       count(*) FILTER (NOT is_own) AS in_recap
FROM (
    SELECT 'history' AS subject, shipment_id, unnest(history).created_at AS moment, true AS is_own FROM shipments
    UNION ALL SELECT 'shipment', shipment_id, created_at, true FROM shipments
    UNION ALL SELECT 'package', shipment_id, unnest(packages).created_at, true FROM shipments
    UNION ALL SELECT replace(feed, '_recap', ''), fields[1], {parse_timestamp_sql("fields[2]")}, false FROM {_RECAP_RECORDS}
) WHERE moment::DATE BETWEEN '2021-10-01' AND '2021-11-15'
GROUP BY subject, shipment_id, created_at HAVING in_warehouse <> in_recap
"""


def _first_load_delay_sql(table: str, id_column: str, event_time: str) -> str:
    return f"""SELECT '{table}' AS table_name, {days(event_time, "loaded_at")} AS days_late FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {id_column} ORDER BY loaded_at) = 1"""


LOAD_LATENESS = f"""
SELECT table_name, days_late, count(*) AS records,
       sum(records) OVER (PARTITION BY table_name ORDER BY days_late) / sum(records) OVER (PARTITION BY table_name)
           AS covered_share
FROM (
    {_first_load_delay_sql("parcels", "stt_id", "stt_updated_at")}
    UNION ALL {_first_load_delay_sql("payment_ledger", "pg_trx_id", "pg_trx_created_at")}
    UNION ALL {_first_load_delay_sql("piece_scans", "history_id", parse_staged_time_sql("history_created_at"))}
) WHERE days_late IS NOT NULL GROUP BY table_name, days_late
"""


def _lookup_gaps_sql(lookup_name: str, join_key: str, lookup_table: str) -> str:
    return f"""
SELECT '{lookup_name}' AS lookup, lookup_key, (SELECT count(*) FROM {lookup_table} WHERE name = lookup_key) AS matches, parcels
FROM (SELECT {join_key} AS lookup_key, count(DISTINCT stt_id) AS parcels FROM parcels GROUP BY lookup_key)
WHERE lookup_key IS NOT NULL AND matches <> 1
"""


_OUTLET_LANES = """(
    SELECT estimate_sla_origin || '|' || estimate_sla_destination || '|' || estimate_sla_product AS name
    FROM lanes WHERE estimate_sla_type = 'pos'
)"""

LOOKUP_GAP_AUDIT = "UNION ALL".join(
    [
        _lookup_gaps_sql("origin_district", "fwd_area_origin", "districts"),
        _lookup_gaps_sql("destination_district", "fwd_area_dest", "districts"),
        _lookup_gaps_sql(
            "lane",
            f"origin || '|' || destination || '|' || {LANE_PRODUCT}",
            _OUTLET_LANES,
        ),
        _lookup_gaps_sql("island", "destination", sheet("islands", name=1)),
        _lookup_gaps_sql("branch", "client_code", sheet("branches", name=2)),
        _lookup_gaps_sql("outlet", "pos_code", sheet("outlets", name=1)),
    ]
)


def _normalize_area_sql(area: str) -> str:
    parts = f"string_split(regexp_replace(upper({area}), '[(][A-Z]*[)]', '', 'g'), ',')[1:3]"
    return f"nullif(replace(array_to_string({parts}, ','), ' ', ''), '')"


DISTRICT_ALIAS_SUGGESTIONS = f"""
SELECT area, name AS district, uses
FROM (SELECT area, count(*) AS uses FROM (
    SELECT unnest([fwd_area_origin, fwd_area_dest]) AS area FROM {DISTINCT_PARCELS}) GROUP BY area)
JOIN districts ON {_normalize_area_sql("name")} = {_normalize_area_sql("area")}
QUALIFY NOT bool_or(name = area) OVER (PARTITION BY area)
    AND row_number() OVER (PARTITION BY area ORDER BY length(name), name) = 1
"""

WAYBILL_REUSE_AUDIT = f"""
SELECT stt_no, count(*) AS parcels, count(*) FILTER (last_status NOT IN {CLOSED_STATUSES}) AS open_parcels,
       min(stt_booked_at) AS first_booked_at, max(stt_booked_at) AS last_booked_at,
       {days("first_booked_at", "last_booked_at")} <= 30 AS shares_window
FROM {DISTINCT_PARCELS} WHERE stt_no IS NOT NULL GROUP BY stt_no HAVING count(*) > 1
"""
