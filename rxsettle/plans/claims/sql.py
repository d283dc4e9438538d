"""Reference SQL (DuckDB) that defines the expected results of the claim reports in tests."""

from rxsettle.plans.replies.sql import LATEST_REPLY_STRICT
from rxsettle.plans.sql import mapped

_KEY = "received_id, received_dt"
_FROM_TRANSITIONS = "FROM claim_history WHERE claim_loctn_cd IS NOT NULL"
_CLAIM_WINDOW = f"(PARTITION BY {_KEY} ORDER BY insert_ts, claim_loctn_cd)"

LOCATION_TRANSITIONS = f"""
WITH stays AS (
    {_FROM_TRANSITIONS} QUALIFY claim_loctn_cd IS DISTINCT FROM lag(claim_loctn_cd) OVER {_CLAIM_WINDOW}
), moves AS (
    SELECT {_KEY}, claim_loctn_cd AS from_loctn_cd, lead(claim_loctn_cd) OVER w AS to_loctn_cd,
           (epoch_us(lead(insert_ts) OVER w) - epoch_us(insert_ts)) / 1e6 AS wait
    FROM stays WINDOW w AS {_CLAIM_WINDOW}
)
SELECT from_loctn_cd, to_loctn_cd, count(*) AS move_count, count(DISTINCT ({_KEY})) AS claim_count,
       avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM moves WHERE to_loctn_cd IS NOT NULL GROUP BY ALL
"""

DAILY_LOCATION_BACKLOG = f"""
WITH stays AS (
    SELECT claim_loctn_cd, insert_ts::DATE AS since,
           coalesce((lead(insert_ts) OVER {_CLAIM_WINDOW})::DATE, 'infinity') AS until {_FROM_TRANSITIONS}
), days AS (
    SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE
        AS backlog_dt
)
SELECT backlog_dt, claim_loctn_cd, count(*) AS claim_count
FROM days JOIN stays ON since <= backlog_dt AND backlog_dt < until GROUP BY ALL
"""

CLAIM_STATE_DRIFT = f"""
SELECT received_id, curr_loctn_cd, claim_loctn_cd AS history_loctn_cd, h.insert_ts AS history_ts,
       CASE WHEN claim_loctn_cd IS NULL THEN 'no_history'
            WHEN curr_loctn_cd IS DISTINCT FROM claim_loctn_cd THEN 'differs' END AS problem
FROM claims LEFT JOIN (
    {_FROM_TRANSITIONS}
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY insert_ts DESC, claim_loctn_cd DESC) = 1
) h USING ({_KEY}) WHERE problem IS NOT NULL
"""

CLAIM_RETRY_BURSTS = f"""
WITH times AS (
    SELECT *, coalesce(insert_ts > lag(insert_ts) OVER w + INTERVAL 10 MINUTE, true) AS opens
    FROM (SELECT DISTINCT {_KEY}, claim_msg_cd, insert_ts FROM claim_history
          WHERE claim_msg_cd IS NOT NULL)
    WINDOW w AS (PARTITION BY {_KEY}, claim_msg_cd ORDER BY insert_ts)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY {_KEY}, claim_msg_cd ORDER BY insert_ts) AS burst
    FROM times
)
SELECT {_KEY}, claim_msg_cd, min(insert_ts) AS burst_start, max(insert_ts) AS burst_end,
       count(*) AS attempts
FROM numbered GROUP BY {_KEY}, claim_msg_cd, burst HAVING attempts >= 3
"""

ORPHAN_ROW_AUDIT = f"""
WITH children AS (
    SELECT 'claim_details' AS table_name, {_KEY} FROM claim_details
    UNION ALL SELECT 'claim_replies', claim_received_id, claim_received_dt FROM claim_replies
    UNION ALL SELECT 'claim_history', {_KEY} FROM claim_history
)
SELECT table_name, {_KEY},
       CASE WHEN received_id IS NULL OR received_dt IS NULL THEN 'null_key'
            WHEN received_id IN (SELECT received_id FROM claims) THEN 'wrong_date'
            ELSE 'unknown_claim' END AS reason,
       count(*) AS orphan_rows
FROM children ANTI JOIN claims USING ({_KEY}) GROUP BY table_name, {_KEY}
"""

DUPLICATE_FILL_CLAIMS = f"""
SELECT received_id, first_value(received_id) OVER ranked AS first_received_id,
       (received_dt - first_value(received_dt) OVER ranked)::INTEGER AS days_after,
       count(*) OVER fill AS fill_claims, paid_amt
FROM claims LEFT JOIN claim_details USING ({_KEY})
WHERE src_claim_type_cd = 'O'
  AND rx_srvc_ref_num || srvc_npi_num || fill_num || srvc_dt || ndc_cd IS NOT NULL
WINDOW fill AS (PARTITION BY srvc_npi_num, rx_srvc_ref_num, fill_num, srvc_dt, ndc_cd),
       ranked AS (fill ORDER BY received_dt, received_id)
QUALIFY received_id <> first_received_id
"""

REFUND_RECONCILIATION = f"""
SELECT received_id, mfr_id, mra_rfnd_amt AS offered_amt, paid_amt,
       (mra_rfnd_amt - sdra_amt)::DECIMAL(38,2) AS offer_gap,
       (disb_amt - mra_rfnd_amt)::DECIMAL(38,2) AS request_gap,
       (paid_amt - disb_amt)::DECIMAL(38,2) AS payment_gap,
       (monies_paid + coalesce(credit_applied, 0) - paid_amt)::DECIMAL(38,2) AS cash_gap
FROM claims JOIN claim_details USING ({_KEY})
LEFT JOIN ({LATEST_REPLY_STRICT}) ON received_id = claim_received_id
    AND received_dt = claim_received_dt
WHERE paid_amt IS NOT NULL
  AND (offer_gap = 0 AND request_gap = 0 AND payment_gap = 0 AND cash_gap = 0) IS NOT TRUE
"""

ADJUSTMENT_CHAIN_ROOTS = """
WITH RECURSIVE parents AS (
    SELECT c.received_id, c.xref_internal_claim_num AS xref, min(p.received_id) AS parent
    FROM claims c LEFT JOIN claims p ON p.internal_claim_num = c.xref_internal_claim_num
    GROUP BY ALL
), descent AS (
    SELECT received_id, received_id AS root_received_id, 0 AS depth,
           CASE WHEN xref IS NULL THEN 'complete' ELSE 'dangling' END AS status
    FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT p.received_id, root_received_id, depth + 1, status
    FROM descent d JOIN parents p ON p.parent = d.received_id
)
SELECT received_id, root_received_id, depth, coalesce(status, 'loop') AS status
FROM parents LEFT JOIN descent USING (received_id)
"""

MANUFACTURER_DRUG_PAIRS = f"""
WITH pairs AS (
    FROM (SELECT mfr_id, drug_id, count(*) AS claims FROM claims JOIN claim_details USING ({_KEY})
          WHERE mfr_id IS NOT NULL AND drug_id IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT maps_to AS mfr_id, code AS drug_id, true AS in_list FROM ref_codes
               WHERE list_name = 'drug') USING (mfr_id, drug_id)
)
SELECT mfr_id, drug_id, {mapped("mfr", "mfr_id")} AS mfr_ref_id,
       {mapped("mfr", "mfr_id", "label")} AS mfr_name, in_list IS TRUE AS listed,
       coalesce(claims, 0) AS claim_count,
       row_number() OVER (
           ORDER BY CASE WHEN mfr_id SIMILAR TO '[0-9]{{1,18}}' THEN mfr_id::BIGINT END NULLS LAST,
                    mfr_id, drug_id) AS sort_no
FROM pairs
"""

NET_REFUND_STATEMENT = f"""
WITH refunds AS (
    SELECT mfr_id, drug_id, date_trunc('month', received_dt)::DATE AS received_month, sdra_amt,
           src_claim_type_cd IS NOT DISTINCT FROM 'D' AS deletion
    FROM claims JOIN claim_details USING ({_KEY})
    WHERE mfr_id IS NOT NULL AND drug_id IS NOT NULL AND sdra_amt IS NOT NULL
)
SELECT CASE grouping(mfr_id, drug_id, received_month) WHEN 0 THEN 'month' WHEN 1 THEN 'drug'
            WHEN 3 THEN 'manufacturer' ELSE 'total' END AS level,
       mfr_id, drug_id, received_month, count(*) AS claim_count,
       count(*) FILTER (deletion) AS deletions,
       sum(CASE WHEN deletion THEN -sdra_amt ELSE sdra_amt END) AS net_refund
FROM refunds GROUP BY ROLLUP (mfr_id, drug_id, received_month) HAVING count(*) > 0
"""
