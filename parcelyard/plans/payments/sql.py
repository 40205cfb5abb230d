"""DuckDB SQL equivalents of the payment reports."""

from parcelyard.plans.payments.wide import EXPECTED_TYPES, PAYMENT_TYPES
from parcelyard.plans.sql import CURRENT_SCANS, DISTINCT_PARCELS

DISTINCT_ENTRIES = "(SELECT DISTINCT * FROM payment_ledger)"

PAYMENT_LATEST = """
SELECT pg_trx_stt_no, pg_trx_type, pg_trx_amount, pg_trx_activity, pg_trx_created_at
FROM payment_ledger WHERE pg_trx_stt_no IS NOT NULL AND pg_trx_type IS NOT NULL
QUALIFY pg_trx_created_at = max(pg_trx_created_at) OVER (PARTITION BY pg_trx_stt_no, pg_trx_type)
"""

PAYMENT_SPREAD = f"""
SELECT pg_trx_stt_no, date_trunc('second', pg_trx_created_at) AS pg_trx_created_at,
       {", ".join(f"if(kind = '{name}', amount, 0)::DECIMAL(18, 2) AS {name}" for name in PAYMENT_TYPES)}
FROM (
    SELECT *, if(pg_trx_activity IN ('debit', 'credit'), pg_trx_type, NULL) AS kind,
           pg_trx_amount * if(pg_trx_activity = 'debit', 1, -1) AS amount
    FROM ({PAYMENT_LATEST})
)
"""

PAYMENT_WIDE = f"""
SELECT pg_trx_stt_no,
       {", ".join(f"coalesce(avg(amount) FILTER (pg_trx_type = '{name}'), 0) AS {name}" for name in EXPECTED_TYPES)}
FROM (SELECT *, pg_trx_amount * if(pg_trx_activity = 'debit', 1, -1) AS amount FROM ({PAYMENT_LATEST}))
WHERE amount IS NOT NULL GROUP BY pg_trx_stt_no
"""

PAYMENT_DAILY_TOTALS = f"""
SELECT *, debit - credit AS net, sum(debit - credit) OVER (PARTITION BY pg_trx_type ORDER BY day) AS running_net
FROM (
    SELECT pg_trx_type, pg_trx_created_at::DATE AS day, count(*) AS entries,
           count(*) - count(*) FILTER (pg_trx_activity IN ('debit', 'credit')) AS unsigned_entries,
           coalesce(sum(pg_trx_amount) FILTER (pg_trx_activity = 'debit'), 0) AS debit,
           coalesce(sum(pg_trx_amount) FILTER (pg_trx_activity = 'credit'), 0) AS credit
    FROM {DISTINCT_ENTRIES} WHERE pg_trx_created_at IS NOT NULL GROUP BY ALL
)
"""

PAYMENT_BOOKING_CHECK = f"""
WITH bills AS (SELECT stt_no, coalesce(sum(stt_total_amount), 0) AS billed FROM {DISTINCT_PARCELS} GROUP BY stt_no),
charges AS (
    SELECT pg_trx_stt_no AS stt_no,
           coalesce(sum(pg_trx_amount) FILTER (pg_trx_activity = 'debit'), 0)
           - coalesce(sum(pg_trx_amount) FILTER (pg_trx_activity = 'credit'), 0) AS charged
    FROM {DISTINCT_ENTRIES} WHERE pg_trx_type IN ('booking', 'booking_revert') GROUP BY pg_trx_stt_no
)
SELECT stt_no, if(charged IS NULL, 'not_charged', if(billed IS NULL, 'no_parcel', 'amount_differs')) AS issue,
       billed, charged, coalesce(charged, 0) - coalesce(billed, 0) AS difference
FROM bills FULL JOIN charges USING (stt_no)
WHERE stt_no IS NOT NULL AND billed IS DISTINCT FROM charged
"""

PAYMENT_STATUS_AS_OF = f"""
SELECT pg_trx_id, pg_trx_stt_no, pg_trx_type, history_id, history_status, history_location, scanned_at
FROM {DISTINCT_ENTRIES}
LEFT JOIN (SELECT s.*, p.stt_no FROM {CURRENT_SCANS} s JOIN {DISTINCT_PARCELS} p USING (stt_id))
    ON stt_no = pg_trx_stt_no AND scanned_at <= pg_trx_created_at
QUALIFY row_number() OVER (PARTITION BY pg_trx_id ORDER BY scanned_at DESC, history_id DESC) = 1
"""

CANCEL_REFUND_AUDIT = f"""
SELECT stt_no, coalesce(sum(amount) FILTER (pg_trx_type IN ('booking', 'booking_revert')), 0) AS charged,
       coalesce(-sum(amount) FILTER (pg_trx_type = 'booking_cancel'), 0) AS refunded,
       charged - refunded AS owed_to_customer
FROM (
    SELECT pg_trx_stt_no AS stt_no, pg_trx_type,
           CASE pg_trx_activity WHEN 'debit' THEN pg_trx_amount WHEN 'credit' THEN -pg_trx_amount END AS amount
    FROM {DISTINCT_ENTRIES}
)
WHERE stt_no IN (
    SELECT stt_no FROM parcels
    EXCEPT SELECT stt_no FROM parcels WHERE coalesce(last_status, '') NOT IN ('CNX', 'CANX', 'STT REMOVE')
)
GROUP BY stt_no HAVING charged <> refunded
"""
