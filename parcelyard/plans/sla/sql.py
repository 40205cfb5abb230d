"""DuckDB SQL versions of the SLA reports, for the default run time."""

from parcelyard.plans.scans.sql import CARGO_SUMMARIES, PARCEL_MILESTONES
from parcelyard.plans.sla.mart import MART_COLUMNS
from parcelyard.plans.sql import (
    CURRENT_SCANS,
    DISTINCT_PARCELS,
    SOURCE_GROUP,
    days,
    sheet,
)

LANE_PRODUCT = "if(product = 'LANDPACK', 'JAGOPACK', product)"
LANE_MATCH = f"""
    l.estimate_sla_origin = origin AND l.estimate_sla_destination = destination
    AND l.estimate_sla_product = {LANE_PRODUCT}"""

_DISPLAY_PRODUCT = (
    "if(product = 'Jagopack', 'JAGOPACK', coalesce(product, 'undefined'))"
)
_ISLANDS = sheet("islands", city=1, island=2)
_ROUTE_TYPE = """
    CASE WHEN origin = destination THEN 'INTRA-CITY'
         WHEN here.island = there.island THEN 'INTRA-ISLAND'
         WHEN here.island <> there.island THEN 'INTER-ISLAND'
         WHEN product = 'INTERPACK' THEN 'INTERNATIONAL' ELSE 'Undefined' END"""

_RECENT = f"""(
    SELECT * FROM {DISTINCT_PARCELS}
    WHERE stt_booked_at::DATE BETWEEN '2021-10-17' AND '2021-11-16' AND NOT contains(lower(created_name), 'testing')
)"""


def _product_overrides_sql(parcels_sql: str) -> str:
    return f"""(
    SELECT * REPLACE (if(source = 'CORPORATE' AND client_code IN (
        SELECT code FROM {sheet("overrides", code=1, client=2, edit=3)} WHERE edit = 'Onepack' AND client IS NOT NULL
    ), 'ONEPACK', product) AS product) FROM {parcels_sql})"""


def _strip_service_tag_sql(expr: str) -> str:
    return f"replace({expr}, coalesce([t FOR t IN ['(P)', '(PL)', '(V)'] IF contains({expr}, t)][1], '(P)'), '')"


def _route(stops: str) -> str:
    return f"array_to_string(list_filter({stops}, lambda stop, n: n = 1 OR stop <> {stops}[n - 1]), '-')"


_IN_SCOPE = _product_overrides_sql(_RECENT)

SLA_PARCEL_SCOPE = f"""
SELECT stt_id, stt_no, source, client_code, {_DISPLAY_PRODUCT} AS product, {LANE_PRODUCT} AS lane_product,
       {SOURCE_GROUP} AS grouping_source, strftime(stt_booked_at, '%Y-%m') AS booked_month_year,
       strftime(stt_pod_date, '%Y-%m') AS pod_month_year, mother_account
FROM {_IN_SCOPE} LEFT JOIN {sheet("branches", code=2, mother_account=4)} ON code = client_code
"""

_BUDGETS = f"""(
    SELECT *, sla_origin + sla_destination + coalesce(try_cast(estimate_sla AS INTEGER), 0) AS sla_max,
           {days("stt_booked_at", "stt_pod_date")} AS taken, {days("stt_booked_at", "'2021-11-15'")} AS age,
           last_status IN ('POD', 'CODREJ') AS delivered
    FROM (
        SELECT DISTINCT p.*, coalesce(a.sla_origin, 0) AS sla_origin, coalesce(b.sla_destination, 0) AS sla_destination,
               nullif(l.estimate_sla[3], '') AS estimate_sla
        FROM {_IN_SCOPE} p
        LEFT JOIN districts a ON a.name = fwd_area_origin
        LEFT JOIN districts b ON b.name = fwd_area_dest
        LEFT JOIN lanes l ON {LANE_MATCH} AND l.estimate_sla_type = 'pos'
    )
)"""

SLA_BUDGET = f"""
SELECT stt_id, sla_origin, sla_destination, estimate_sla, sla_max, stt_booked_at + to_days(sla_max) AS eta_sla,
       coalesce(taken, if(delivered, 0, NULL)) AS act_sla,
       coalesce(taken, {days("'2021-11-15'", "eta_sla")}) AS diff_sla
FROM {_BUDGETS}
"""

SLA_OUTCOMES = f"""
SELECT DISTINCT stt_id, sla_max,
       CASE WHEN last_status IN ('CNX', 'STT REMOVE', 'SCRAP', 'CANX') THEN 'Closed'
            WHEN last_status IN ('POX', 'SPOD') THEN 'Forced Closed'
            WHEN delivered IS DISTINCT FROM (stt_pod_date IS NOT NULL) THEN 'Undefined'
            WHEN delivered THEN if(taken > sla_max, 'Late SLA', 'Meet SLA')
            ELSE if(age >= sla_max, 'ON PROCESS Late SLA', 'ON PROCESS Meet SLA') END AS on_process
FROM {_BUDGETS}
"""

_NETWORK = sheet(
    "network",
    code=1,
    item=2,
    route_normal_old=3,
    transport_normal_old=4,
    route_implementasi_new=5,
    transport_implementasi_new=6,
)

SLA_ROUTES = f"""
SELECT DISTINCT stt_id, result_string, n.* EXCLUDE (code, item), r.* EXCLUDE (code, item), {_ROUTE_TYPE} AS route_type
FROM (SELECT *, origin || '-' || destination AS result_string FROM {_IN_SCOPE})
LEFT JOIN {_NETWORK} n ON n.code = result_string AND n.item = product
LEFT JOIN {sheet("routing", code=1, item=2, sla_july_old=3, sla_october_new=4, keterangan=5)} r
    ON r.code = result_string AND r.item = product
LEFT JOIN {_ISLANDS} here ON here.city = origin
LEFT JOIN {_ISLANDS} there ON there.city = destination
"""

ROUTE_ADHERENCE = f"""
WITH visits AS (
    SELECT stt_id, stt_piece_id, list(history_location ORDER BY scanned_at, history_id) AS hubs
    FROM {CURRENT_SCANS} WHERE history_location <> '' GROUP BY ALL
),
pieces AS (
    SELECT stt_id, stt_piece_id, origin || '-' || destination AS route, product, {_route("hubs")} AS actual_route
    FROM {_product_overrides_sql(DISTINCT_PARCELS)} JOIN visits USING (stt_id) WHERE last_status IN ('POD', 'CODREJ')
),
plans AS (
    SELECT code, item, {_route("string_split(route_normal_old, '-')")} AS old_route,
           {_route("string_split(route_implementasi_new, '-')")} AS new_route
    FROM {_NETWORK}
)
SELECT pieces.*, CASE WHEN count(code) = 0 THEN 'unplanned' WHEN bool_or(actual_route = new_route) THEN 'new'
                      WHEN bool_or(actual_route = old_route) THEN 'old' ELSE 'off_plan' END AS verdict
FROM pieces LEFT JOIN plans ON code = route AND item = product GROUP BY ALL
"""

DELIVERY_ZONES = f"""
WITH areas AS (
    SELECT stt_id, destination, {_strip_service_tag_sql("p[1] || ',' || p[2]")} AS place, trim({_strip_service_tag_sql("p[3]")}, ' ') AS rest
    FROM (SELECT *, string_split(fwd_area_dest || ',,', ',') AS p FROM {DISTINCT_PARCELS})
),
zone_map AS (
    SELECT *, string_split(area || ',,', ',') AS m FROM {sheet("zones", area=1, city=2, regency=3, remark=4, zone=5)}
),
coarse AS (SELECT city, m[2] AS m2, m[3] AS m3, remark, max(zone) AS zone FROM zone_map GROUP BY ALL)
SELECT DISTINCT stt_id, coalesce(fine.zone, coarse.zone, 'Undefined') AS update_zona_oktober_final,
       coalesce(fine.remark, coarse.remark) AS update_ket_oktober_final
FROM areas
LEFT JOIN zone_map fine ON fine.city = destination AND trim(fine.regency, ' ') = rest
    AND rtrim(fine.m[1] || ', ' || fine.m[2], ' ') = rtrim(place, ' ')
LEFT JOIN coarse ON coarse.city = destination AND trim(m2 || ', ' || m3, ' ') = if(rest = '', trim(place, ' '), NULL)
"""

SLA_MART = f"""
SELECT {", ".join(f'"{name}"' for name in MART_COLUMNS)} FROM (
    SELECT *, DATE '2021-11-15' AS now, stt_pod_date AS pod_date, first_hub AS "first", last_hub AS "last"
    FROM ({SLA_PARCEL_SCOPE})
    JOIN (SELECT DISTINCT * EXCLUDE (stt_no, source, client_code, product) FROM parcels) USING (stt_id)
    JOIN ({SLA_BUDGET}) USING (stt_id)
    JOIN ({SLA_OUTCOMES}) USING (stt_id, sla_max)
    JOIN ({SLA_ROUTES}) USING (stt_id)
    JOIN ({DELIVERY_ZONES}) USING (stt_id)
    JOIN (SELECT * EXCLUDE (stt_no) FROM ({PARCEL_MILESTONES})) USING (stt_id)
    LEFT JOIN (SELECT * EXCLUDE (stt_no) FROM ({CARGO_SUMMARIES})) ON cargo_stt_id = stt_id
)
"""

SLA_MART_REFRESH = f"""
SELECT stt_id, now, stt_no, last_status, stt_booked_at, {days("stt_booked_at", "now")} AS age_days
FROM {DISTINCT_PARCELS}
JOIN (VALUES (DATE '2021-11-01'), (DATE '2021-11-08'), (DATE '2021-11-15')) runs(now)
    ON stt_booked_at::DATE BETWEEN now - 29 AND now + 1
WHERE NOT contains(lower(created_name), 'testing')
QUALIFY stt_no IS NULL OR now = max(now) OVER (PARTITION BY stt_no)
"""

_SLA_AND_ACTUAL_DAYS = f"""(
    SELECT *, {_DISPLAY_PRODUCT} AS shown,
           if(last_status IN ('POD', 'CODREJ'), {days("stt_booked_at", "stt_pod_date")}, NULL) AS taken,
           coalesce((SELECT max(sla_origin) FROM districts WHERE name = fwd_area_origin), 0)
           + coalesce((SELECT max(sla_destination) FROM districts WHERE name = fwd_area_dest), 0)
           + coalesce((SELECT max(try_cast(estimate_sla[3] AS INTEGER)) FROM lanes l
                       WHERE {LANE_MATCH} AND l.estimate_sla_type = 'pos'), 0) AS promise
    FROM {_RECENT}
)"""

SLA_ATTAINMENT = f"""
WITH islands AS (SELECT city, max(island) AS island FROM {_ISLANDS} GROUP BY city),
routed AS (
    SELECT shown, {_ROUTE_TYPE} AS route_type, taken, promise FROM {_SLA_AND_ACTUAL_DAYS}
    LEFT JOIN islands here ON here.city = origin
    LEFT JOIN islands there ON there.city = destination
)
SELECT shown AS product, route_type, count(*) AS parcels, count(taken) AS delivered,
       count(*) FILTER (taken <= promise) AS met, met / nullif(delivered, 0) AS met_share
FROM routed GROUP BY shown, route_type
"""

PROMISE_CALIBRATION = f"""
SELECT origin, destination, shown AS product, count(*) AS delivered, count(*) FILTER (taken <= promise) AS met,
       list_sort(list(taken - promise))[(90 * count(*) + 99) // 100] AS extra_days
FROM {_SLA_AND_ACTUAL_DAYS} WHERE origin IS NOT NULL AND destination IS NOT NULL AND taken IS NOT NULL
GROUP BY origin, destination, shown
"""
