"""Reference SQL (DuckDB) fragments shared by the notice and result line tests."""

RUN_DAY = "DATE '2026-07-01'"
RUN_TIME = "TIMESTAMP '2026-07-01 06:30:00'"


def mapped(list_name: str, code: str, column: str = "maps_to") -> str:
    return f"(SELECT {column} FROM ref_codes WHERE list_name = '{list_name}' AND code = {code})"


DETAILED_CLAIMS = f"""
SELECT *, {mapped("mfr", "mfr_id")} AS mfr_ref_id
FROM claims LEFT JOIN claim_details USING (received_id, received_dt)
"""

LINE_FIELDS = """
xref_internal_claim_num, medicare_src_of_coverage, srvc_dt, rx_srvc_ref_num,
coalesce(fill_num, 0) AS fill_num, '01' AS srvc_prvdr_id_qualifier,
srvc_npi_num::VARCHAR AS srvc_prvdr_id, prescriber_id, ndc_cd, quantity_dispensed, days_supply,
indicator_340b_yn, orig_submitting_contract_num, wac_amt, mfp_amt, sdra_amt,
CASE WHEN pymt_pref = 'Check' THEN 'CHK' WHEN pymt_pref IN ('ELEC', 'ELCTRNC', 'EFT') THEN 'ACH' END
    AS pymt_pref_cd,
prev_ndc_cd, prev_rfnd_amt, prev_rfnd_pymt_dt, prev_quantity_dispensed, prev_rfnd_calc_mthd_cd
"""

_MANDATORY_FIELDS = """
    process_dt transaction_cd medicare_src_of_coverage srvc_dt rx_srvc_ref_num prescriber_id ndc_cd
    quantity_dispensed days_supply orig_submitting_contract_num mfp_amt
""".split()
_VIOLATION_RULES = [
    *((name, "null", f"{name} IS NULL") for name in _MANDATORY_FIELDS),
    ("srvc_npi_num", "null", "srvc_prvdr_id IS NULL"),
    ("fill_num", "range", "fill_num NOT BETWEEN -128 AND 127"),
    ("sdra_amt", "range", "abs(sdra_amt) >= 1000000000"),
    ("sort_key", "range", "sort_key NOT BETWEEN -128 AND 127"),
]
LAYOUT_VIOLATION_COUNTS = " UNION ALL ".join(
    f"""SELECT mfr_id, drug_id, '{name}' AS field_name, '{rule}' AS rule,
               count(*) FILTER ({condition}) AS violations, count(*) AS file_lines
        FROM lines GROUP BY mfr_id, drug_id HAVING violations > 0"""
    for name, rule, condition in _VIOLATION_RULES
)
