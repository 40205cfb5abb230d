"""DuckDB SQL versions of the shipment reports, for the default run date."""

from parcelyard.plans.shipments.extract import DUMP_COLUMNS
from parcelyard.plans.sql import (
    csv_fields_sql,
    parse_integer_sql,
    parse_staged_time_sql,
)


def _clean_staged_text_sql(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '[ \t\n\v\f\r]*'), NULL, replace({expr}, chr(65533), '?'))"


def _mart_sql(batches_sql: str) -> str:
    return f"""
SELECT shipment_id, tokped_shipment_id, shipment_type, package.package_id, package.shipment_package_id,
       b.* EXCLUDE (shipment_id, tokped_shipment_id, shipment_type)
FROM ({batches_sql}) b LEFT JOIN (SELECT shipment_id, unnest(packages) AS package FROM shipments) USING (shipment_id)
QUALIFY shipment_id IS NULL OR da_batchdate = max(da_batchdate) OVER (PARTITION BY shipment_id)
"""


_COLLECTED = f"""
SELECT {", ".join(DUMP_COLUMNS)}
FROM (SELECT * EXCLUDE (created_at) FROM shipments) JOIN pickup_tasks USING (shipment_id)
LEFT JOIN (SELECT shipment_id, unnest(booking_ids) AS tokped_shipment_id FROM shipments) USING (shipment_id)
"""

SHIPMENT_EXTRACT = (
    f"{_COLLECTED} WHERE finished_at::DATE BETWEEN '2021-11-12' AND '2021-11-15'"
)

SHIPMENT_STAGE_LOAD = f"""
SELECT file_path, {", ".join(f"{_clean_staged_text_sql(f'fields[{n}]')} AS {name}" for n, name in enumerate(DUMP_COLUMNS, 1))}
FROM (SELECT *, {csv_fields_sql("line", ";", False)} AS fields FROM report_lines WHERE feed = 'shipment_dump')
WHERE line_no > 1 AND len(fields) = 16
"""

SHIPMENT_MART = _mart_sql(f"""
SELECT * EXCLUDE (file_path) REPLACE (
           {parse_integer_sql("customer_id")} AS customer_id, {parse_integer_sql("quantity", "INTEGER")} AS quantity,
           {parse_integer_sql("task_id")} AS task_id, {parse_integer_sql("courier_id")} AS courier_id,
           {parse_staged_time_sql("created_at")} AS created_at, {parse_staged_time_sql("finished_at")} AS finished_at,
           {parse_integer_sql("finished_by")} AS finished_by),
       split_part(file_path, '/', 2)::DATE AS da_batchdate
FROM ({SHIPMENT_STAGE_LOAD})
""")

SHIPMENT_EXTRACT_TO_MART = _mart_sql(f"""
SELECT * REPLACE (
    {", ".join(f"{_clean_staged_text_sql(name)} AS {name}" for name, data_type in DUMP_COLUMNS.items() if data_type == "string")},
    date_trunc('second', created_at) AS created_at, date_trunc('second', finished_at) AS finished_at)
FROM ({_COLLECTED}) JOIN (VALUES (DATE '2021-11-13'), (DATE '2021-11-14'), (DATE '2021-11-15')) runs(da_batchdate)
    ON finished_at::DATE BETWEEN da_batchdate - 3 AND da_batchdate
""")

SHIPMENT_FUNNEL = """
SELECT created_at::DATE AS day, channel, count(*) AS shipments, count(collected_at) AS collected,
       count(*) FILTER (shipment_id IN (SELECT trim(shipment_id, ' ') FROM parcels)) AS booked,
       count(*) FILTER (shipment_id IN (
           SELECT trim(shipment_id, ' ') FROM parcels WHERE last_status IN ('POD', 'CODREJ'))) AS delivered,
       avg(epoch(collected_at - created_at) / 3600) AS mean_pickup_hours
FROM (SELECT *, (SELECT min(finished_at) FROM pickup_tasks t WHERE t.shipment_id = s.shipment_id) AS collected_at
      FROM shipments s)
WHERE created_at IS NOT NULL AND is_deleted IS NOT TRUE
GROUP BY day, channel
"""
