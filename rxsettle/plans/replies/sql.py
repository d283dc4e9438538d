"""Reference SQL (DuckDB) used to test the reply reports."""

from rxsettle.sources.schemas import REPLY_ERROR_COLUMNS
from rxsettle.sources.sql import expand_template

_KEYED_REPLIES = """
FROM claim_replies
WHERE row_kind = 'REPLY' AND claim_received_id IS NOT NULL AND claim_received_dt IS NOT NULL
WINDOW claim AS (PARTITION BY claim_received_id, claim_received_dt)
"""
_OUTPUT_COLUMNS = """claim_received_id, claim_received_dt, mra_received_id, mra_received_dt, mra_stus_cd,
            mra_pm_yn, mra_rfnd_calc_mthd_cd, mra_rfnd_amt, mra_error_cd_1"""

PAIRMAX_REPLIES = f"""
SELECT * EXCLUDE (internal_claim_num, insert_user_id, insert_ts),
       claim_received_id AS received_id, claim_received_dt AS received_dt
{_KEYED_REPLIES}
QUALIFY mra_received_dt = max(mra_received_dt) OVER claim
    AND mra_received_id = max(mra_received_id) OVER claim
"""

LATEST_REPLY_PAIRMAX = f"SELECT {_OUTPUT_COLUMNS} FROM ({PAIRMAX_REPLIES})"

LATEST_REPLY_STRICT = f"""
SELECT {_OUTPUT_COLUMNS}, count(*) OVER claim AS reply_count,
       mra_received_dt IS NULL OR mra_received_id < max(mra_received_id) OVER claim
           AS lost_by_pairmax
{_KEYED_REPLIES}
QUALIFY row_number() OVER (claim ORDER BY mra_received_dt DESC NULLS LAST, mra_received_id DESC) = 1
"""

REPLY_FILE_RECONCILIATION = """
SELECT claim_file_metadata_id, max(file_rec_cnt) AS file_rec_cnt,
       count(*) FILTER (row_kind = 'REPLY') AS reply_rows,
       count(*) FILTER (row_kind = 'ERROR') AS error_rows,
       CASE WHEN count(claim_file_type_cd) = 0 THEN 'unlogged'
            WHEN max(file_rec_cnt) IS NULL THEN 'no_count'
            WHEN reply_rows + error_rows < max(file_rec_cnt) THEN 'short'
            WHEN reply_rows + error_rows > max(file_rec_cnt) THEN 'surplus'
            ELSE 'balanced' END AS status
FROM (FROM file_log WHERE claim_file_type_cd = '003')
FULL JOIN claim_replies USING (claim_file_metadata_id)
WHERE claim_file_metadata_id IS NOT NULL GROUP BY claim_file_metadata_id
"""

REPLY_ERROR_RANKING = f"""
WITH carried AS (
    SELECT DISTINCT mfr_id, date_trunc('month', mra_received_dt)::DATE AS reply_month,
           mra_received_id, internal_claim_num, unnest([{expand_template("@", REPLY_ERROR_COLUMNS)}])
               AS error_cd
    FROM claim_replies JOIN file_log USING (claim_file_metadata_id)
    WHERE mfr_id IS NOT NULL AND mra_received_dt IS NOT NULL
)
SELECT mfr_id, reply_month,
       (row_number() OVER (PARTITION BY mfr_id, reply_month ORDER BY count(*) DESC,
           error_cd))::INTEGER
           AS rank_no,
       error_cd, count(*) AS row_count, count(DISTINCT internal_claim_num) AS claim_count
FROM carried WHERE trim(error_cd, ' ') <> '' GROUP BY mfr_id, reply_month, error_cd
QUALIFY rank_no <= 5
"""

AWAITING_REPLY_AGING = """
SELECT mfr_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age > 60 THEN '61+' WHEN age > 30 THEN '31-60'
            WHEN age > 14 THEN '15-30' ELSE '0-14' END AS age_band,
       count(*) AS claim_count, count(DISTINCT payee_id) AS payee_count,
       coalesce(sum(sdra_amt), 0) AS sdra_total, min(mrn_process_dt) AS oldest_process_dt
FROM (SELECT *, DATE '2026-07-01' - mrn_process_dt AS age FROM claims WHERE curr_loctn_cd = '020')
JOIN claim_details USING (received_id, received_dt) WHERE mfr_id IS NOT NULL GROUP BY ALL
"""
