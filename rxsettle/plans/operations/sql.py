"""DuckDB reference queries used to test the output of the operations jobs."""

from rxsettle.plans.banks.sql import BANK_CHANGE_EXTRACT
from rxsettle.plans.intake.sql import VALIDATED_RECORDS
from rxsettle.plans.notices.sql import CLAIM_NOTICE_JOB, NOTICED_CLAIMS
from rxsettle.plans.payments.sql import PAYMENT_REQUEST_JOB
from rxsettle.plans.results.sql import CLAIM_RESULT_JOB

SETTLEMENT_DAY_RUN = f"""
WITH stages(stage, rows_written, claims_moved, manifest_rows) AS (
    SELECT 'notice', count(*), (SELECT count(*) FROM ({NOTICED_CLAIMS})),
           count(DISTINCT (mfr_id, drug_id))
    FROM ({CLAIM_NOTICE_JOB})
    UNION ALL
    SELECT 'payment', count(*) FILTER (claim_msg_cd = '201') AS paid, count(claim_msg_cd),
           least(paid, 1)
    FROM ({PAYMENT_REQUEST_JOB})
    UNION ALL
    SELECT 'result', count(*), count(*), count(DISTINCT (mfr_id, drug_id)) FROM ({CLAIM_RESULT_JOB})
    UNION ALL
    SELECT 'bank', count(*), 0, least(count(*), 1) FROM ({BANK_CHANGE_EXTRACT})
)
SELECT stage,
       CASE WHEN rows_written + claims_moved + manifest_rows = 0 THEN 'skipped' ELSE 'done' END
           AS status,
       rows_written, claims_moved, manifest_rows
FROM stages
"""

INGEST_LEDGER = f"""
SELECT file_name, min(received_id) AS first_received_id, max(received_id) AS last_received_id,
       count(*) FILTER (reason IS NULL) AS loaded,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       count(*) FILTER (reason = 'special_char') AS special_chars, loaded AS messages
FROM ({VALIDATED_RECORDS}) WHERE data_src_cd IS NOT NULL GROUP BY file_name
"""

NOTICE_FILES = f"""
SELECT mfr_id, drug_id,
       coalesce(mfr_ref_id, mfr_id) || '_' || drug_id || '_MRN_prod_20260701_063000.parquet'
           AS claim_file_name,
       '004' AS claim_file_type_cd, 'COMPLETED' AS claim_file_stus_cd, count(*) AS file_rec_cnt,
       count(*) AS rows_stored, bool_and(line_kind = 'placeholder') AS placeholder
FROM ({CLAIM_NOTICE_JOB}) GROUP BY ALL
"""

PAYMENTS_BY_PAYEE = f"""
SELECT payee_id, count(*) AS payments, sum(disb_amt) AS disb_total
FROM ({PAYMENT_REQUEST_JOB}) WHERE claim_msg_cd = '201' GROUP BY payee_id
"""

URL_HOST_EXTRACT = """
WITH authorities AS (
    SELECT page_id, string_split(
        string_split(regexp_split_to_array(url[instr(url, '://') + 3:], '[/?#]')[1], '@')[-1], ':'
    ) AS parts
    FROM pages WHERE contains(url, '://')
)
SELECT page_id, nullif(parts[1], '') AS host,
       CASE WHEN host IS NOT NULL AND len(parts) = 2 AND parts[2] SIMILAR TO '[0-9]{1,5}'
            THEN parts[2]::INTEGER END AS port
FROM pages LEFT JOIN authorities USING (page_id)
"""
