"""DuckDB reference queries for the customer reports, using the default run date."""

from parcelyard.plans.sql import DISTINCT_PARCELS, SOURCE_GROUP, sheet

_BRANCHES = sheet("branches", code=2, mother=4)


def repair_phone_sql(phone: str) -> str:
    first_pass = f"""CASE regexp_extract({phone}, '^(62808|6208|6262|6228|8|2|00)')
        WHEN '62808' THEN {phone}[4:23] WHEN '6208' THEN {phone}[3:22] WHEN '6262' THEN '0' || {phone}[5:24]
        WHEN '6228' THEN '0' || {phone}[4:23] WHEN '8' THEN '0' || {phone}[1:20] WHEN '2' THEN '0' || {phone}[2:21]
        WHEN '00' THEN {phone}[2:21]
        ELSE if(contains({phone}, '-') OR {phone}[1] BETWEEN '0' AND '9', replace({phone}, '-', ''), NULL) END"""
    return f"[if(p[1:2] IN ('62', '65'), '0' || p[3:22], p) FOR p IN [{first_pass}]][1]"


def _feed_phone_sql(phone: str) -> str:
    return f"""CASE regexp_extract({phone}, '^(8|62|[+]62)') WHEN '8' THEN '08' || {phone}[2:21]
        WHEN '62' THEN '08' || {phone}[3:22] WHEN '+62' THEN '0' || {phone}[4:23] ELSE {phone} END"""


PHONE_CLEANSE = f"""
SELECT * REPLACE ({repair_phone_sql("mitra_phone")} AS mitra_phone, {repair_phone_sql("sender_phone")} AS sender_phone,
                  {repair_phone_sql("recipient_phone")} AS recipient_phone)
FROM validation_queue
"""

VALIDATION_QUEUE_EXPORT = f"""
SELECT * REPLACE (nullif(stt_no, '') AS stt_no, nullif(stage, '') AS stage, nullif(mitra_phone, '') AS mitra_phone,
                  nullif(sender_phone, '') AS sender_phone, nullif(recipient_phone, '') AS recipient_phone)
FROM ({PHONE_CLEANSE}) WHERE flag = 1
"""

CLOSED_TICKET_PURGE = """
SELECT * FROM validation_queue t WHERE NOT EXISTS (
    SELECT 1 FROM validation_queue c
    WHERE t.flag = 1 AND c.closed_at IS NOT NULL AND c.stt_no = t.stt_no AND c.stage = t.stage
)
"""

PHONE_VALIDITY = f"""
SELECT old_phone, new_phone,
       if(new_phone[1:2] = '08' AND length(new_phone) BETWEEN 10 AND 13 AND new_phone[3:4] <> '00'
          AND NOT (contains('12456789', new_phone[3]) AND new_phone[3:8] = repeat(new_phone[3], 6)),
          'TRUE', 'FALSE') AS phone_valid,
       uses
FROM (
    SELECT *, {repair_phone_sql("old_phone")} AS new_phone FROM (
        SELECT old_phone, count(*) AS uses
        FROM (SELECT unnest([sender_phone, consignee_phone]) AS old_phone FROM {DISTINCT_PARCELS})
        WHERE old_phone IS NOT NULL GROUP BY old_phone
    )
)
"""

CRM_FEED = f"""
SELECT stt_no AS stt_number, source AS channel, last_status AS status, product, chargeable_weight,
       sender_name AS origin_name, {_feed_phone_sql("sender_phone")} AS origin_phone, origin, destination,
       consignee_name AS destination_name, {_feed_phone_sql("consignee_phone")} AS destination_phone, pos_code, pos_name,
       booked_by AS a_booked_by, source AS a_source, quoted_days AS sla_max,
       date_trunc('minute', stt_booked_at) AS stt_created_date, (run_date - 1)::TIMESTAMP AS da_batchdate,
       coalesce(2 - (last_status IN ('CANX', 'CNX', 'STT REMOVE'))::INTEGER, 0)::VARCHAR AS flag,
       if(code IS NULL, '0', phone) AS pos_phone
FROM parcels
JOIN (VALUES (DATE '2021-11-14'), (DATE '2021-11-15')) runs(run_date)
    ON stt_booked_at::DATE BETWEEN run_date - 1 AND run_date
LEFT JOIN (SELECT code, max(phone) AS phone FROM {sheet("outlets", code=1, phone=2)} GROUP BY code) ON code = pos_code
QUALIFY stt_no IS NULL OR run_date = max(run_date) OVER (PARTITION BY stt_no)
"""

BRANCH_MASTER_LOAD = """
SELECT DISTINCT cells[2] AS customer_branch_code, cells[3] AS branch_name, cells[4] AS mother_account,
       cells[5] AS city, cells[6] AS segment, cells[7] AS pic_name, cells[8] AS pic_phone, cells[9] AS payment_term,
       cells[10] AS status
FROM sheet_rows WHERE sheet = 'branches' AND row_no BETWEEN 2 AND 50000
"""

ACCOUNT_REVENUE = f"""
SELECT (3 - grouping(grouping_source) - grouping(mother_account))::INTEGER AS level,
       booked_month, grouping_source, mother_account, count(*) AS parcels,
       coalesce(sum(stt_total_amount), 0)::DECIMAL(38, 2) AS revenue
FROM (
    SELECT strftime(stt_booked_at, '%Y-%m') AS booked_month, {SOURCE_GROUP} AS grouping_source, stt_total_amount,
           coalesce((SELECT max(mother) FROM {_BRANCHES} WHERE code = client_code AND mother <> ''), 'none')
               AS mother_account
    FROM {DISTINCT_PARCELS}
    WHERE stt_booked_at IS NOT NULL AND coalesce(last_status, '') NOT IN ('CNX', 'CANX', 'STT REMOVE')
) GROUP BY booked_month, ROLLUP (grouping_source, mother_account)
"""

ACCOUNT_ROOTS = f"""
WITH RECURSIVE branches AS (
    SELECT code, max(mother) FILTER (mother NOT IN ('', code)) AS parent,
           (SELECT count(DISTINCT stt_id) FROM parcels WHERE client_code = code) AS own
    FROM {_BRANCHES} WHERE code <> '' GROUP BY code
),
chains(code, own, above) AS (
    SELECT code, own, code FROM branches
    UNION
    SELECT c.code, c.own, b.parent FROM chains c JOIN branches b ON b.code = c.above WHERE b.parent IS NOT NULL
),
tops AS (
    SELECT c.code, max(c.above) FILTER (b.parent IS NULL) AS root, count(*) - 1 AS steps
    FROM chains c LEFT JOIN branches b ON b.code = c.above GROUP BY c.code
)
SELECT code AS branch_code, root AS root_account, if(root IS NULL, NULL, steps)::INTEGER AS depth, own AS own_parcels,
       (SELECT sum(c.own) FROM chains c WHERE c.above = branches.code)::BIGINT AS group_parcels
FROM branches JOIN tops USING (code)
"""

CUSTOMER_IDENTITY = """
WITH RECURSIVE uses AS (
    SELECT * FROM (
        SELECT DISTINCT customer_id, right(regexp_replace(sender_phone, '[^0-9]', '', 'g'), 10) AS phone
        FROM shipments s JOIN parcels p ON trim(p.shipment_id, ' ') = s.shipment_id
        WHERE customer_id IS NOT NULL AND length(phone) = 10
    ) QUALIFY count(*) OVER (PARTITION BY phone) <= 20
),
reach(customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM shipments WHERE customer_id IS NOT NULL
    UNION
    SELECT b.customer_id, r.other FROM reach r JOIN uses a USING (customer_id) JOIN uses b USING (phone)
    WHERE r.other < b.customer_id
)
SELECT customer_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reach GROUP BY customer_id
"""

FREQUENT_PHONES = """
SELECT phone, count(*) AS uses
FROM (SELECT regexp_replace(unnest([sender_phone, consignee_phone]), '[^0-9]', '', 'g') AS phone FROM parcels)
WHERE phone <> '' GROUP BY phone
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
"""
