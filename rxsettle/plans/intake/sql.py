"""DuckDB reference queries used to test the intake jobs and reports."""

from itertools import accumulate

from rxsettle.plans.banks.sql import PAYEE_BANK_MERGE
from rxsettle.plans.prices.sql import CLAIM_LIST_PRICE_AUDIT, CLAIM_REFUND_REPRICING
from rxsettle.plans.sql import RUN_TIME, mapped
from rxsettle.sources.schemas import CLAIM_FIELDS, LANDING_FIELDS, WARNING_CODE_FIELDS
from rxsettle.sources.sql import (
    CLAIM_FILE_NAME,
    FEEDBACK_FILE_NAME,
    compact_date,
    expand_template,
)

# Field widths of a fixed-width claim line and maximum lengths of the claims table's string columns.
# These are deliberately duplicated here so that the tests catch incorrect values in the jobs.
_WIDTHS = {
    "record_id": 3,
    "sequence_no": 7,
    "response_cd": 2,
    "adj_deletioncode": 1,
    "date_of_service": 8,
    "pres_serviceref_no": 12,
    "fill_number": 2,
    "service_provider_id_qual": 2,
    "service_provider_id": 15,
    "alter_service_provid_qual": 2,
    "alter_service_provid_id": 15,
    "prescriber_id_qual": 2,
    "prescriber_id": 35,
    "filler_1": 40,
    "product_service_id": 40,
    "qty_dispensed": 10,
    "days_supply": 3,
    "indicator": 1,
    "filler_2": 40,
    "orgi_submit_cont": 5,
    "claim_control_no": 40,
    "card_holder_id": 20,
}
_LONG_COLUMNS = """
    src_claim_stus_ref_cd rx_srvc_ref_num ndc_cd orig_submitting_contract_num claim_control_num
    card_holder_id prescriber_id
""".split() + [f"pde_error_cd_{slot}" for slot in range(1, 11)]
_LENGTHS = {
    **dict.fromkeys(_LONG_COLUMNS, 255),
    "pde_rcvd_dt": 8,
    "pde_rcvd_tm": 6,
    "phrmcy_srvc_type_cd": 2,
}


def _parse_number_sql(column: str, data_type: str) -> str:
    return f"""CASE WHEN trim({column}, ' ') SIMILAR TO '[0-9]+'
                    THEN try_cast({column} AS {data_type}) END"""


_SOURCE_CODE = """(SELECT maps_to FROM ref_codes
                   WHERE list_name = 'data_source' AND code = split_part(file_name, '_', 1))"""
_NAME_IF_SPECIAL = "CASE WHEN regexp_matches(@, '[^A-Za-z0-9 .-]') THEN '@' END"
_SENT_AT = """CASE WHEN NOT regexp_matches(file_name, '_0000[0-9]{4}[._][0-9]{6}[.][a-z]+$')
    THEN try_strptime(regexp_replace(file_name, '.*_([0-9]{8})[._]([0-9]{6})[.][a-z]+', '\\1\\2'),
                      '%Y%m%d%H%M%S') END"""

VALIDATED_RECORDS = f"""
WITH checked AS (
    SELECT *, {_SOURCE_CODE} AS data_src_cd,
           first_value(row_no) OVER (PARTITION BY file_name, clm_cntl_num
                                     ORDER BY pde_rcvd_dt NULLS FIRST, row_no) AS first_row_no,
           concat_ws(',', {expand_template(_NAME_IF_SPECIAL, LANDING_FIELDS)}) AS special_fields
    FROM claim_landing
)
SELECT *,
       CASE WHEN data_src_cd IS NULL THEN 'unknown_source'
            WHEN first_row_no <> row_no THEN 'duplicate'
            WHEN special_fields <> '' THEN 'special_char' END AS reason,
       (SELECT coalesce(max(received_id), 0) FROM claims)
       + row_number() OVER (PARTITION BY data_src_cd IS NULL ORDER BY file_name, row_no)
           AS received_id
FROM checked
"""

CLAIM_FILE_INGEST = f"""
SELECT * EXCLUDE (digits) REPLACE (
    {compact_date("pde_rcvd_dt")} AS pde_rcvd_dt, {compact_date("dos")} AS dos,
    CASE WHEN qty_dspnsd SIMILAR TO '[0-9]{{1,10}}'
         THEN printf('%07d.%03d', qty_dspnsd::BIGINT // 1000, qty_dspnsd::BIGINT % 1000)
    END AS qty_dspnsd)
FROM (
    SELECT file_name, row_no, received_id, DATE '2026-07-01' AS received_dt,
           printf('%08d', received_id) AS digits,
           concat_ws('-', data_src_cd || '0', '2026182', digits[:-7], digits[-6:-4], digits[-3:])
               AS internal_claim_num,
           data_src_cd, 'INJ' AS curr_claim_stus_cd, {expand_template("@", CLAIM_FIELDS)}
    FROM ({VALIDATED_RECORDS}) WHERE reason IS NULL
)
"""

LANDING_QUARANTINE = f"""
SELECT file_name, row_no, clm_cntl_num, reason,
       CASE WHEN reason = 'duplicate' THEN first_row_no END AS kept_row_no,
       CASE WHEN reason = 'special_char' THEN special_fields END AS bad_fields
FROM ({VALIDATED_RECORDS}) WHERE reason IS NOT NULL
"""

CLAIM_RECORD_LOAD = f"""
WITH records AS (
    SELECT *,
           CASE WHEN srvc_prov_id_qlfr IN ('01', '1') THEN srvc_prov_id
                WHEN srvc_prov_id_qlfr || '/' || alt_srvc_prov_id_qlfr IN ('07/01', '7/1')
                THEN alt_srvc_prov_id END AS npi,
           CASE WHEN srvc_prov_id_qlfr IN ('07', '7') THEN srvc_prov_id
                WHEN srvc_prov_id_qlfr || '/' || alt_srvc_prov_id_qlfr IN ('01/07', '1/7')
                THEN alt_srvc_prov_id END AS ncpdp
    FROM claim_landing WHERE file_name SIMILAR TO '{CLAIM_FILE_NAME}'
)
SELECT file_name, row_no, DATE '2026-07-01' AS received_dt, {_SENT_AT} AS file_header_ts,
       coalesce({_SOURCE_CODE}, '0') AS data_src_cd, 'ING' AS curr_claim_stus_cd,
       'PartD' AS medicare_src_of_coverage, trim(rec_type, ' ') AS src_claim_stus_ref_cd,
       {compact_date("trim(dos, ' ')")} AS srvc_dt, trim(pres_srvc_ref_no, ' ') AS rx_srvc_ref_num,
       {_parse_number_sql("fill_num", "INTEGER")} AS fill_num, {_parse_number_sql("npi", "BIGINT")} AS srvc_npi_num,
       {_parse_number_sql("ncpdp", "BIGINT")} AS ncpdp_id,
       CASE WHEN adjstmt_dltn_cd IN ('A', 'D') THEN adjstmt_dltn_cd
            WHEN adjstmt_dltn_cd IN ('', ' ') THEN 'O' END AS src_claim_type_cd,
       trim(prod_srvc_id, ' ') AS ndc_cd,
       try_cast({_parse_number_sql("qty_dspnsd", "BIGINT")} * 0.001 AS DECIMAL(10,3)) AS quantity_dispensed,
       {_parse_number_sql("days_suply", "INTEGER")} AS days_supply,
       CASE trim(ind_340b, ' ') WHEN 'Y' THEN true WHEN 'N' THEN false WHEN '' THEN false END
           AS indicator_340b_yn,
       trim(sub_cntrct, ' ') AS orig_submitting_contract_num,
       trim(clm_cntl_num, ' ') AS claim_control_num, trim(cardhldr_id, ' ') AS card_holder_id,
       trim(prscrbr_id, ' ') AS prescriber_id, {_parse_number_sql("err_rec_cnt", "INTEGER")} AS pde_error_cnt,
       {expand_template("trim(@, ' ') AS pde_error_cd_#", WARNING_CODE_FIELDS)},
       trim(pde_rcvd_dt, ' ') AS pde_rcvd_dt, trim(pde_rcvd_tm, ' ') AS pde_rcvd_tm,
       {_parse_number_sql("pkg_audt_key_id", "BIGINT")} AS pkg_audt_key_id,
       trim(phrmcy_srvc_type_cd, ' ') AS phrmcy_srvc_type_cd
FROM records
"""

CLAIM_INTAKE_JOB = f"""
WITH claim_landing AS (FROM main.claim_landing WHERE file_name SIMILAR TO '{CLAIM_FILE_NAME}')
FROM claims UNION ALL BY NAME
SELECT typed.* EXCLUDE (file_name, row_no) REPLACE (printf('%07d', ncpdp_id) AS ncpdp_id),
       received_id, internal_claim_num, '005' AS curr_loctn_cd, 1 AS insert_user_id,
       {RUN_TIME} AS insert_ts, 1 AS update_user_id, {RUN_TIME} AS update_ts
FROM ({CLAIM_RECORD_LOAD}) typed JOIN ({CLAIM_FILE_INGEST}) USING (file_name, row_no)
"""

NEW_CLAIM_ADJUDICATION = f"""
WITH taken_in AS MATERIALIZED (FROM ({CLAIM_INTAKE_JOB}) WHERE curr_loctn_cd = '005')
FROM (
    WITH claims AS (FROM taken_in), found AS (
        SELECT c.*, {mapped("ndc", "c.ndc_cd")} AS drug, ndc_unit_amt, mfp_per_unit, payeeid,
               CASE paymentmode WHEN 'CHK' THEN 'Check' ELSE paymentmode END AS preference
        FROM claims c JOIN ({CLAIM_LIST_PRICE_AUDIT}) USING (received_id)
        JOIN ({CLAIM_REFUND_REPRICING}) USING (received_id)
        LEFT JOIN ({PAYEE_BANK_MERGE})
            ON organizationcode = 'D' AND organizationidentifier = srvc_npi_num::VARCHAR
    ), made AS (SELECT *, {mapped("drug", "drug")} AS maker FROM found)
    SELECT *, CASE WHEN mfr_id IS NULL THEN '021' WHEN sdra_amt IS NULL THEN '022'
                   WHEN trim(payee_id, ' ') <> '' AND trim(pymt_pref, ' ') <> '' THEN '001'
                   ELSE '023' END AS claim_msg_cd,
           IF(claim_msg_cd = '001', '011', '190') AS curr_loctn_cd
    FROM (
        SELECT received_id, received_dt, drug AS drug_id,
               {mapped("mfr", "maker", "code")} AS mfr_id,
               ndc_unit_amt AS wac_amt, mfp_per_unit AS mfp_amt,
               round((wac_amt::DECIMAL(20,6) - mfp_amt) * quantity_dispensed, 2) AS sdra_amt,
               payeeid AS payee_id, preference AS pymt_pref,
               CASE src_claim_type_cd WHEN 'O' THEN '001' WHEN 'A' THEN '002' WHEN 'D' THEN '003'
               END AS mrn_txn_cd
        FROM made
    )
)
"""

CLAIM_LENGTH_CHECK = f"WITH typed AS MATERIALIZED ({CLAIM_RECORD_LOAD}) " + " UNION ALL ".join(
    f"""SELECT file_name, '{name}' AS field_name, 'length' AS rule,
               count(*) FILTER (length({name}) > {length}) AS violations, count(*) AS file_lines
        FROM typed GROUP BY file_name HAVING violations > 0"""
    for name, length in _LENGTHS.items()
)

_LINE_FIELDS = list(_WIDTHS)
_FIELD_SUBSTRINGS = ", ".join(
    f"trim(substr(coalesce(body, ''), {start}, {width}), ' ') AS {name}"
    for (name, width), start in zip(
        _WIDTHS.items(), accumulate(_WIDTHS.values(), initial=1)
    )
)
_VALIDATED_LINES = f"""
WITH cut AS (SELECT file_name, line_no, body, {_FIELD_SUBSTRINGS} FROM landed_lines WHERE feed = 'claim'),
checked AS (
    SELECT *, coalesce({expand_template(_NAME_IF_SPECIAL, _LINE_FIELDS)}) AS special,
           CASE WHEN sequence_no NOT SIMILAR TO '[0-9]*' THEN 'sequence_no'
                WHEN {compact_date("date_of_service")} IS NULL THEN 'date_of_service'
                WHEN pres_serviceref_no NOT SIMILAR TO '[0-9]*' THEN 'pres_serviceref_no'
                WHEN fill_number NOT SIMILAR TO '[0-9]*' THEN 'fill_number'
                WHEN qty_dispensed NOT SIMILAR TO '[0-9]*[.]?[0-9]*' OR qty_dispensed = '.'
                THEN 'qty_dispensed'
                WHEN days_supply NOT SIMILAR TO '[0-9]*' THEN 'days_supply' END AS unparsable
    FROM cut
)
SELECT *,
       CASE WHEN unparsable IS NOT NULL THEN 'unparsable'
            WHEN line_no > min(line_no) OVER (PARTITION BY file_name, claim_control_no, unparsable)
            THEN 'duplicate'
            WHEN special IS NOT NULL THEN 'special_char' END AS reason
FROM checked
"""

FIXED_WIDTH_CLAIM_LOAD = f"""
SELECT * EXCLUDE (body, special, unparsable, reason) REPLACE (
    {expand_template("('0' || @)::INTEGER AS @", ["sequence_no", "fill_number", "days_supply"])},
    ('0' || pres_serviceref_no)::BIGINT AS pres_serviceref_no,
    {compact_date("date_of_service")} AS date_of_service,
    ('0' || CASE WHEN contains(qty_dispensed, '.')
                 THEN regexp_extract(qty_dispensed, '[0-9]*[.][0-9]{{0,3}}')
                 ELSE qty_dispensed[:7] || '.' || qty_dispensed[8:] END)::DECIMAL(12,3)
        AS qty_dispensed)
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

FIXED_WIDTH_REJECTS = f"""
SELECT file_name, line_no, reason,
       CASE reason WHEN 'unparsable' THEN unparsable WHEN 'duplicate' THEN 'claim_control_no'
            ELSE special END AS field_name, body
FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

LANDING_FILE_GATE = f"""
WITH files AS (
    SELECT 'parquet' AS feed, file_name, file_name SIMILAR TO '{CLAIM_FILE_NAME}' AS accepted,
           count(*) AS row_count
    FROM claim_landing GROUP BY file_name
    UNION ALL
    SELECT feed, file_name, file_name SIMILAR TO '{FEEDBACK_FILE_NAME}', count(*)
    FROM landed_lines WHERE feed = 'feedback' GROUP BY feed, file_name
)
SELECT feed, file_name, accepted, CASE WHEN accepted THEN split_part(file_name, '_', 2) END AS env,
       CASE WHEN accepted THEN {_SENT_AT} END AS file_ts,
       CASE WHEN accepted AND feed = 'parquet' THEN coalesce({_SOURCE_CODE}, '0') END
           AS data_src_cd,
       row_count
FROM files
"""

LANDING_DUPLICATE_GROUPS = f"""
SELECT file_name, row_no, clm_cntl_num, count(*) OVER whole AS group_size,
       count(DISTINCT file_name) OVER whole AS file_count, row_number() OVER ranked = 1 AS is_first,
       fields IS NOT DISTINCT FROM first_value(fields) OVER ranked AS same_as_first
FROM (SELECT *, [{expand_template("@", LANDING_FIELDS)}] AS fields FROM claim_landing)
WHERE clm_cntl_num IS NOT NULL
WINDOW whole AS (PARTITION BY clm_cntl_num),
       ranked AS (PARTITION BY clm_cntl_num ORDER BY pde_rcvd_dt NULLS FIRST, file_name, row_no)
QUALIFY group_size > 1
"""

_FIELD_PROFILE_TEMPLATE = """
SELECT file_name, '@' AS field_name, count(*) AS records, count(*) - count(@) AS null_count,
       count(*) FILTER (trim(@, ' ') = '') AS blank_count,
       count(*) FILTER (regexp_matches(@, '[^A-Za-z0-9 .-]')) AS special_count,
       count(*) FILTER (regexp_matches(@, '[^A-Za-z0-9]')) AS strict_count,
       max(length(@))::INTEGER AS max_length
FROM claim_landing GROUP BY file_name
"""
LANDING_CHARACTER_PROFILE = expand_template(
    _FIELD_PROFILE_TEMPLATE, LANDING_FIELDS, "UNION ALL"
)

LANDING_ERROR_CODES = f"""
WITH slots AS (
    SELECT file_name, row_no, clm_cntl_num, trim(err_rec_cnt, ' ') AS declared,
           unnest(range(1, 11))::INTEGER AS slot,
           unnest([{expand_template("trim(@, ' ')", WARNING_CODE_FIELDS)}]) AS error_cd
    FROM claim_landing
)
SELECT file_name, row_no, slot, clm_cntl_num, error_cd,
       (count(*) OVER (PARTITION BY file_name, row_no))::INTEGER AS codes_found,
       CASE WHEN declared SIMILAR TO '[0-9]{{1,9}}' THEN declared::INTEGER END AS codes_declared,
       coalesce(codes_found = codes_declared, false) AS count_matches
FROM slots WHERE error_cd <> ''
"""

_FILL_KEY = ["cardhldr_id", "pres_srvc_ref_no", "fill_num", "dos"]
LANDING_FINAL_ACTION_MERGE = f"""
SELECT {expand_template("@", _FILL_KEY)}, file_name, row_no, clm_cntl_num, prod_srvc_id, qty_dspnsd,
       count(*) OVER (PARTITION BY {expand_template("@", _FILL_KEY)}) AS record_count
FROM (SELECT * REPLACE ({expand_template("trim(@, ' ') AS @", CLAIM_FIELDS)}) FROM claim_landing)
WHERE {expand_template("@ <> ''", _FILL_KEY, " AND ")}
QUALIFY adjstmt_dltn_cd IS DISTINCT FROM 'D' AND row_number() OVER (
    PARTITION BY {expand_template("@", _FILL_KEY)} ORDER BY landed_ts DESC, file_name DESC, row_no DESC) = 1
"""

LANDING_RESENT_CLAIMS = """
SELECT file_name, row_no, trim(clm_cntl_num, ' ') AS claim_control_num,
       count(*) OVER (PARTITION BY file_name, row_no) AS stored_count,
       received_id, internal_claim_num, curr_loctn_cd
FROM claim_landing JOIN claims ON trim(clm_cntl_num, ' ') = trim(claims.claim_control_num, ' ')
WHERE trim(clm_cntl_num, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY file_name, row_no ORDER BY received_id) = 1
"""

ARRIVALS_BY_EASTERN_DAY = """
WITH arrivals AS (
    SELECT feed, file_name, timezone('America/New_York', timezone('UTC', landed_ts)) AS local_ts
    FROM (SELECT feed, file_name, landed_ts FROM landed_lines
          UNION ALL SELECT 'parquet', file_name, landed_ts FROM claim_landing)
)
SELECT feed, local_ts::DATE AS eastern_dt, count(*) AS row_count,
       count(DISTINCT file_name) AS file_count,
       min(local_ts) AS first_local_ts, max(local_ts) AS last_local_ts
FROM arrivals GROUP BY ALL
"""

HEAVY_PHARMACIES = """
SELECT id AS srvc_prov_id, count(*) AS record_count, (sum(count(*)) OVER ())::BIGINT
           AS total_records
FROM (SELECT trim(srvc_prov_id, ' ') AS id FROM claim_landing) WHERE id <> '' GROUP BY id
QUALIFY record_count * 100 >= total_records
"""
