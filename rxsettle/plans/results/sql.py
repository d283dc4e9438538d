"""Reference SQL (DuckDB) used to test the result jobs."""

from rxsettle.plans.replies.sql import PAIRMAX_REPLIES
from rxsettle.plans.results.lines import REQUIRED_CLAIM_FIELDS, REQUIRED_REPLY_FIELDS
from rxsettle.plans.sql import (
    DETAILED_CLAIMS,
    LINE_FIELDS,
    RUN_DAY,
    RUN_TIME,
    LAYOUT_VIOLATION_COUNTS,
    mapped,
)
from rxsettle.sources.schemas import REPLY_ERROR_COLUMNS
from rxsettle.sources.sql import expand_template

_REQUIRED_FIELDS = REQUIRED_CLAIM_FIELDS + REQUIRED_REPLY_FIELDS
_PAYMENT_RESPONSE_COLUMNS = """
    paid_amt credit_applied credit_bal monies_paid mfr_820_trace_num mfr_820_pull_dt pymt_stus_dt
    sort_key
""".split()

_SETTLED_CLAIMS = f"""
SELECT *,
       concat_ws(',', {expand_template("CASE WHEN @ IS NULL THEN '@' END", _REQUIRED_FIELDS)},
                 CASE WHEN curr_loctn_cd = '083' AND sort_key IS NULL THEN 'sort_key' END)
                     AS missing,
       CASE WHEN mfr_ref_id IS NULL THEN 'no_manufacturer' WHEN pymt_pref IS NULL THEN 'no_payee'
            WHEN replied IS NULL THEN 'no_reply' WHEN mra_received_id IS NULL THEN 'no_latest_reply'
            WHEN missing <> '' THEN 'incomplete' END AS reason
FROM ({DETAILED_CLAIMS})
LEFT JOIN ({PAIRMAX_REPLIES}) USING (received_id, received_dt)
LEFT JOIN (SELECT DISTINCT claim_received_id AS received_id, claim_received_dt AS received_dt,
                  true AS replied
           FROM claim_replies WHERE row_kind = 'REPLY') USING (received_id, received_dt)
WHERE curr_loctn_cd IN ('083', '087')
"""

RESULT_BLOCKED_CLAIMS = f"""
SELECT received_id, curr_loctn_cd, reason,
       CASE WHEN reason = 'incomplete' THEN missing END AS missing_fields
FROM ({_SETTLED_CLAIMS}) WHERE reason IS NOT NULL
"""

CLAIM_RESULT_JOB = f"""
SELECT received_id, received_dt, curr_loctn_cd, mfr_id, mfr_ref_id, drug_id,
       'mfr-' || mfr_id || '/mrr/' || drug_id AS folder, mrn_process_dt, '200' AS transaction_cd,
       internal_claim_num, {LINE_FIELDS}, {expand_template("@", REPLY_ERROR_COLUMNS)}, mra_pm_yn,
       mra_rfnd_calc_mthd_cd, mra_rfnd_amt, mra_rfnd_dt, mra_rfnd_ts, mra_received_dt,
       {RUN_DAY} AS claim_final_dt,
       {expand_template("CASE WHEN curr_loctn_cd = '083' THEN @ END AS @", _PAYMENT_RESPONSE_COLUMNS)}
FROM ({_SETTLED_CLAIMS}) WHERE reason IS NULL
"""

RESULT_LAYOUT_CHECK = f"""
WITH lines AS MATERIALIZED (SELECT *, mrn_process_dt AS process_dt FROM ({CLAIM_RESULT_JOB}))
{LAYOUT_VIOLATION_COUNTS}
"""

_CLOSINGS = f"""
SELECT *, {mapped("msg_loctn", "claim_msg_cd")} AS claim_loctn_cd
FROM (SELECT received_id, received_dt, internal_claim_num,
             CASE curr_loctn_cd WHEN '083' THEN '301' ELSE '310' END AS claim_msg_cd
      FROM ({CLAIM_RESULT_JOB}))
"""

RESULT_STATE_UPDATE = f"""
SELECT received_id, received_dt, claim_msg_cd,
       coalesce(claim_loctn_cd, curr_loctn_cd) AS curr_loctn_cd, mrn_process_dt,
       CASE WHEN claim_msg_cd IS NULL THEN update_ts ELSE {RUN_TIME} END AS update_ts,
       CASE WHEN claim_msg_cd IS NULL THEN update_user_id ELSE -1 END AS update_user_id
FROM claims LEFT JOIN ({_CLOSINGS}) USING (received_id, received_dt)
"""

RESULT_HISTORY_APPEND = f"""
SELECT *, NULL::VARCHAR AS claim_msg_cd_json FROM claim_history
UNION ALL
SELECT *, -1, {RUN_TIME}, '["' || claim_msg_cd || '"]'
FROM ({_CLOSINGS}) ANTI JOIN claim_history USING (received_id, received_dt, claim_msg_cd)
"""
