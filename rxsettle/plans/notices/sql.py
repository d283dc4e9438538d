"""DuckDB reference queries used to test the output of the notice jobs."""

from rxsettle.plans.replies.sql import PAIRMAX_REPLIES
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

FIRST_NOTICE_ROWS = f"""
SELECT received_id, received_dt, mfr_id, mfr_ref_id, mfr_name, drug_id,
       coalesce(mrn_process_dt, {RUN_DAY}) AS process_dt, mrn_txn_cd AS transaction_cd,
       internal_claim_num, {LINE_FIELDS}
FROM ({DETAILED_CLAIMS}) WHERE curr_loctn_cd = '011' AND mfr_ref_id IS NOT NULL
"""

RENOTICE_ROWS = f"""
SELECT received_id, received_dt, mfr_id, mfr_ref_id, mfr_name, drug_id, mrn_process_dt
           AS process_dt,
       '090' AS transaction_cd, internal_claim_num, {LINE_FIELDS}, {expand_template("@", REPLY_ERROR_COLUMNS)}
FROM ({DETAILED_CLAIMS}) JOIN ({PAIRMAX_REPLIES}) USING (received_id, received_dt)
WHERE curr_loctn_cd = '012' AND mfr_ref_id IS NOT NULL
"""

REPLY_ERROR_ROWS = f"""
WITH errors AS (
    SELECT r.*, mfr_id, drug_id FROM claim_replies r JOIN file_log USING (claim_file_metadata_id)
    WHERE row_kind = 'ERROR' AND NOT mrn_sent
    QUALIFY row_number() OVER (
        PARTITION BY internal_claim_num ORDER BY r.insert_ts DESC, mra_received_id DESC) = 1
)
SELECT mra_received_id, claim_received_dt, e.mfr_id, {mapped("mfr", "e.mfr_id")} AS mfr_ref_id,
       {mapped("mfr", "e.mfr_id", "label")} AS mfr_name, e.drug_id, mrn_process_dt AS process_dt,
       '090' AS transaction_cd, e.internal_claim_num, {LINE_FIELDS}, mra_error_cd_1
FROM errors e LEFT JOIN ({DETAILED_CLAIMS}) c
    ON received_id = claim_received_id AND received_dt = claim_received_dt
"""

CLAIM_NOTICE_JOB = f"""
WITH reported AS (
    FROM (
        SELECT 1 AS kind_no, * FROM ({FIRST_NOTICE_ROWS})
        UNION ALL BY NAME
        SELECT 2 AS kind_no, n.*, r.mra_received_id
        FROM ({RENOTICE_ROWS}) n JOIN ({PAIRMAX_REPLIES}) r USING (received_id, received_dt)
        UNION ALL BY NAME
        SELECT 3 AS kind_no, n.* EXCLUDE (claim_received_dt), claim_received_id AS received_id,
               n.claim_received_dt AS received_dt
        FROM ({REPLY_ERROR_ROWS}) n JOIN claim_replies USING (mra_received_id)
    ) WHERE mfr_id IS NOT NULL AND drug_id IS NOT NULL AND internal_claim_num IS NOT NULL
)
SELECT ['first', 'repeat', 'error'][kind_no] AS line_kind, received_id, received_dt,
       mra_received_id,
       * EXCLUDE (kind_no, received_id, received_dt, mra_received_id) REPLACE (
           last_value(process_dt IGNORE NULLS) OVER (
               PARTITION BY mfr_id, drug_id
               ORDER BY kind_no, CASE WHEN kind_no = 3 THEN mra_received_id ELSE received_id END
           ) AS process_dt)
FROM reported
UNION ALL BY NAME
SELECT 'placeholder' AS line_kind, *, {mapped("mfr", "mfr_id")} AS mfr_ref_id,
       {mapped("mfr", "mfr_id", "label")} AS mfr_name, {RUN_DAY} AS process_dt,
       '099' AS transaction_cd, repeat('9', 15) AS internal_claim_num,
       repeat('9', 15) AS xref_internal_claim_num
FROM (SELECT maps_to AS mfr_id, code AS drug_id FROM ref_codes WHERE list_name = 'drug'
      EXCEPT SELECT mfr_id, drug_id FROM reported)
"""

NOTICE_LAYOUT_CHECK = f"""
WITH lines AS MATERIALIZED (
    SELECT *, NULL::INTEGER AS sort_key FROM ({CLAIM_NOTICE_JOB}) WHERE line_kind <> 'placeholder'
)
{LAYOUT_VIOLATION_COUNTS}
"""

NOTICED_CLAIMS = f"""
SELECT received_id, received_dt, internal_claim_num, mfr_id, drug_id, transaction_cd,
       CASE WHEN {mapped("txn_reply", "transaction_cd")} = 'Y' THEN '051' ELSE '052' END
           AS claim_msg_cd
FROM (FROM ({FIRST_NOTICE_ROWS}) UNION ALL BY NAME FROM ({RENOTICE_ROWS}))
WHERE drug_id IS NOT NULL AND internal_claim_num IS NOT NULL
"""

NOTICE_STATE_UPDATE = f"""
SELECT received_id, received_dt, claim_msg_cd,
       coalesce({mapped("msg_loctn", "claim_msg_cd")}, curr_loctn_cd) AS curr_loctn_cd,
       coalesce(mrn_process_dt, CASE WHEN claim_msg_cd IS NOT NULL THEN {RUN_DAY} END)
           AS mrn_process_dt,
       CASE WHEN claim_msg_cd IS NULL THEN update_ts ELSE {RUN_TIME} END AS update_ts
FROM claims LEFT JOIN ({NOTICED_CLAIMS}) USING (received_id, received_dt)
"""

REPLY_ERRORS_MARK_SENT = f"""
WITH reported AS (
    SELECT internal_claim_num, true AS reported FROM ({REPLY_ERROR_ROWS})
    WHERE mfr_id IS NOT NULL AND drug_id IS NOT NULL
), checked AS (
    SELECT *, coalesce(reported AND NOT mrn_sent, false) AS changed
    FROM claim_replies LEFT JOIN reported USING (internal_claim_num) WHERE row_kind = 'ERROR'
)
SELECT mra_received_id, internal_claim_num, mrn_sent OR changed AS mrn_sent, changed FROM checked
"""

MANUFACTURER_OUTBOUND_EXPORT = f"""
SELECT received_id,
       regexp_replace(lower(coalesce(mfr_name, '')), '[ -]', '_', 'g') || '-' || mfr_id
           || '/mrn/outbound' AS folder,
       mfr_id, {mapped("ndc", "ndc_cd")} AS drug_id,
       CASE WHEN src_claim_type_cd = 'O' THEN '01' END AS transaction_cd,
       coalesce(mrn_process_dt, {RUN_DAY}) AS process_dt, internal_claim_num,
       xref_internal_claim_num, medicare_src_of_coverage, srvc_dt, rx_srvc_ref_num,
       coalesce(fill_num, 0) AS fill_num, ncpdp_id, srvc_npi_num, prescriber_id, ndc_cd,
       quantity_dispensed, days_supply, indicator_340b_yn, orig_submitting_contract_num, wac_amt,
       mfp_amt, sdra_amt, pymt_pref
FROM ({DETAILED_CLAIMS})
WHERE mfr_id IS NOT NULL AND curr_loctn_cd = {mapped("msg_loctn", "'001'")}
"""
