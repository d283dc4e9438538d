"""DuckDB reference queries used to test the output of the payment jobs and reports."""

from rxsettle.plans.sql import DETAILED_CLAIMS, RUN_DAY, RUN_TIME, mapped
from rxsettle.sources.sql import FEEDBACK_RECORDS

_LATEST_PER_PAYEE = """QUALIFY row_number() OVER (PARTITION BY payee_id
    ORDER BY insert_ts DESC, release_dt DESC NULLS LAST, hold_dt DESC NULLS LAST) = 1"""
_NEVER_HELD = "hold_dt IS NULL AND release_dt IS NULL"

_PAYABLE_CLAIMS = f"""
FROM ({DETAILED_CLAIMS})
LEFT JOIN (SELECT payee_id, hold_dt, release_dt FROM bank_feedback {_LATEST_PER_PAYEE})
    USING (payee_id)
WHERE curr_loctn_cd = '041'
"""

PAYMENT_HOLD_RULES = f"""
SELECT received_id, payee_id, hold_dt, release_dt,
       CASE WHEN {_NEVER_HELD} THEN 'immediate' WHEN release_dt <= {RUN_DAY} THEN 'due'
            ELSE 'held' END AS by_release,
       CASE WHEN {_NEVER_HELD} THEN 'immediate'
            WHEN coalesce(release_dt, hold_dt) <= {RUN_DAY} THEN 'due' ELSE 'held' END
                AS by_hold_date,
       CASE WHEN coalesce(release_dt, hold_dt) > {RUN_DAY} THEN 'held' ELSE 'due' END
           AS by_future_hold,
       (by_release = 'held')::INT + (by_hold_date = 'held')::INT + (by_future_hold = 'held')::INT
           IN (1, 2) AS rules_differ
{_PAYABLE_CLAIMS}
"""

PAYMENT_REQUEST_JOB = f"""
WITH payments AS (
    SELECT received_id, {RUN_DAY} AS transaction_date, payee_id, internal_claim_num
               AS transaction_id,
           mfr_ref_id AS manufacturer_id, drug_id, org_id AS dispenser_id, disb_amt,
           {mapped("pymt_category", "pymt_category_cd")} AS payment_category, hold_dt, release_dt
    {_PAYABLE_CLAIMS} AND mfr_id IS NOT NULL AND pymt_pref IS NOT NULL
)
SELECT *,
       CASE WHEN NOT ({_NEVER_HELD}) AND NOT coalesce(release_dt <= {RUN_DAY}, false) THEN 'held'
            WHEN payee_id || transaction_id || manufacturer_id || drug_id || dispenser_id
                || disb_amt
                 IS NULL THEN 'invalid'
            WHEN {_NEVER_HELD} THEN 'immediate' ELSE 'due' END AS payment_state,
       CASE payment_state WHEN 'held' THEN '155' WHEN 'invalid' THEN NULL ELSE '201' END
           AS claim_msg_cd,
       CASE payment_state WHEN 'held' THEN '301' WHEN 'invalid' THEN '041' ELSE '050' END
           AS new_loctn_cd
FROM payments WHERE payment_category IS NOT NULL
"""

PAYMENT_MESSAGE_REPLACE = f"""
WITH fresh AS (
    SELECT received_id, received_dt, internal_claim_num, claim_msg_cd,
           (-1)::BIGINT AS insert_user_id, {RUN_TIME} AS insert_ts
    FROM ({PAYMENT_REQUEST_JOB}) JOIN claims USING (received_id) WHERE claim_msg_cd IS NOT NULL
)
SELECT * EXCLUDE (claim_loctn_cd) FROM claim_history ANTI JOIN fresh
           USING (received_id, received_dt)
UNION ALL FROM fresh
"""

FEEDBACK_FILE_LOAD = f"""
SELECT * EXCLUDE (landed_ts, known), (-1)::BIGINT AS insert_user_id FROM ({FEEDBACK_RECORDS})
WHERE known
"""

FEEDBACK_REJECTS = (
    f"SELECT * EXCLUDE (landed_ts, known) FROM ({FEEDBACK_RECORDS}) WHERE NOT known"
)

HELD_CLAIM_RELEASE = f"""
WITH reports AS (
    SELECT payee_id, hold_dt, release_dt, insert_ts FROM bank_feedback
    UNION ALL
    SELECT payee_id, hold_dt, release_dt, timezone('America/New_York', timezone('UTC', landed_ts))
    FROM ({FEEDBACK_RECORDS}) WHERE known
)
SELECT received_id, payee_id, disb_amt, hold_dt, release_dt,
       CASE WHEN payee_id IS NOT NULL AND ({_NEVER_HELD} OR release_dt <= {RUN_DAY}) THEN '041'
            ELSE '301' END AS new_loctn_cd
FROM ({DETAILED_CLAIMS}) LEFT JOIN (FROM reports {_LATEST_PER_PAYEE}) USING (payee_id)
WHERE curr_loctn_cd = '301'
"""

PAYEE_HOLD_PERIODS = """
WITH holds AS (
    SELECT payee_id, hold_dt, coalesce(max(release_dt), 'infinity') AS ends FROM bank_feedback
    WHERE payee_id IS NOT NULL GROUP BY ALL HAVING ends > hold_dt
), openings AS (
    SELECT payee_id, hold_dt AS period_start FROM holds h
    WHERE NOT EXISTS (FROM holds e
                      WHERE e.payee_id = h.payee_id AND e.hold_dt < h.hold_dt
                          AND e.ends >= h.hold_dt)
)
SELECT h.payee_id, period_start, nullif(max(ends), 'infinity') AS period_end, count(*) AS hold_count
FROM holds h ASOF JOIN openings o ON h.payee_id = o.payee_id AND hold_dt >= period_start
GROUP BY ALL
"""
