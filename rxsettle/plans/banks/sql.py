"""Reference SQL (DuckDB) for testing the output of the bank record jobs and reports."""

from rxsettle.plans.banks.extract import MANDATORY_COLUMNS
from rxsettle.plans.sql import RUN_DAY
from rxsettle.sources.sql import expand_template

IS_COMPLETE = expand_template("@ IS NOT NULL", MANDATORY_COLUMNS, " AND ")

_FROM_CHANGED_RECORDS = """
FROM payee_banks WHERE refresh_ts > coalesce(
    (SELECT max(insert_ts) + INTERVAL 5 MINUTE FROM file_log WHERE claim_file_type_cd = '006'),
    TIMESTAMP '1900-01-01')
"""
_ORDER_BY_LATEST = "ORDER BY refresh_ts DESC NULLS LAST, bank_file_dtl_id DESC"
_ORGANIZATION_KEY = "organizationcode, organizationidentifier"

BANK_CHANGE_EXTRACT = (
    f"SELECT * EXCLUDE (refresh_ts) {_FROM_CHANGED_RECORDS} AND {IS_COMPLETE}"
)

BANK_EXTRACT_REJECTS = f"""
SELECT bank_file_dtl_id, payeeid, organizationidentifier, refresh_ts,
       concat_ws(',', {expand_template("CASE WHEN @ IS NULL THEN '@' END", MANDATORY_COLUMNS)})
           AS missing_fields
{_FROM_CHANGED_RECORDS} AND missing_fields <> ''
"""

BANK_EXTRACT_BACKFILL = """
SELECT *, CASE WHEN refresh_ts IS NULL THEN 'undated' WHEN run_ts IS NULL THEN 'pending'
               ELSE 'extracted' END AS status
FROM (
    SELECT bank_file_dtl_id, payeeid, refresh_ts,
           (SELECT min(insert_ts) FROM file_log
            WHERE claim_file_type_cd = '006' AND insert_ts + INTERVAL 5 MINUTE >= refresh_ts)
                AS run_ts
    FROM payee_banks
)
"""

PAYEE_BANK_MERGE = f"""
FROM payee_banks WHERE organizationcode IS NOT NULL AND organizationidentifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_ORGANIZATION_KEY} {_ORDER_BY_LATEST}) = 1
    AND recordoperation IS DISTINCT FROM 'D'
"""

PAYEE_ACCOUNT_HISTORY = f"""
WITH moments AS (
    SELECT *, CASE WHEN recordoperation = 'D' THEN []
                   ELSE [paymentmode, routingtransitnumber, accountnumber] END AS standing
    FROM payee_banks WHERE organizationcode || organizationidentifier || refresh_ts IS NOT NULL
    QUALIFY bank_file_dtl_id = max(bank_file_dtl_id) OVER (PARTITION BY {_ORGANIZATION_KEY}, refresh_ts)
), turns AS (
    FROM moments QUALIFY standing IS DISTINCT FROM
        lag(standing) OVER (PARTITION BY {_ORGANIZATION_KEY} ORDER BY refresh_ts)
)
SELECT {_ORGANIZATION_KEY}, refresh_ts AS valid_from,
       lead(refresh_ts) OVER (PARTITION BY {_ORGANIZATION_KEY} ORDER BY refresh_ts) AS valid_to,
       paymentmode, routingtransitnumber, accountnumber
FROM turns QUALIFY len(standing) > 0
"""

PAYMENT_BANK_CHECK = f"""
SELECT received_id, payee_id, disb_amt,
       CASE WHEN payee_id IS NULL THEN 'no_payee' WHEN bank_file_dtl_id IS NULL THEN 'no_record'
            WHEN recordoperation = 'D' THEN 'removed'
            WHEN effectivestartdate IS NULL OR effectivestartdate > {RUN_DAY}
                 OR effectiveenddate < {RUN_DAY} THEN 'not_effective'
            WHEN paymentmode = 'CHK' THEN NULL
            WHEN trim(routingtransitnumber, ' ') <> '' AND trim(accountnumber, ' ') <> '' THEN NULL
            ELSE 'no_account' END AS problem,
       bank_file_dtl_id
FROM claims LEFT JOIN claim_details USING (received_id, received_dt)
LEFT JOIN (FROM payee_banks
           QUALIFY row_number() OVER (PARTITION BY organizationidentifier {_ORDER_BY_LATEST}) = 1)
    ON organizationidentifier = payee_id
WHERE curr_loctn_cd = '041' AND problem IS NOT NULL
"""

LINKED_PAYEE_GROUPS = """
WITH RECURSIVE records AS (FROM payee_banks WHERE trim(payeeid, ' ') <> ''),
holdings AS (
    SELECT payeeid, [organizationtin] AS held FROM records WHERE trim(organizationtin, ' ') <> ''
    UNION
    SELECT payeeid, [routingtransitnumber, accountnumber] FROM records
    WHERE trim(routingtransitnumber, ' ') <> '' AND trim(accountnumber, ' ') <> ''
), links AS (
    SELECT DISTINCT a.payeeid AS one, b.payeeid AS other FROM holdings a JOIN holdings b
               USING (held)
), reach AS (
    SELECT DISTINCT payeeid, payeeid AS reached FROM records
    UNION
    SELECT payeeid, other FROM reach JOIN links ON one = reached
)
SELECT payeeid, min(reached) AS group_payeeid, count(*) AS group_size FROM reach GROUP BY payeeid
"""
