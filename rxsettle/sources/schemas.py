"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

import re
from collections.abc import Iterable


def text_columns(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


def column_names(schema: str) -> list[str]:
    return re.findall(r"(?:^|,)\s*([a-z]\w*) ", schema)


CLAIM_KEY = ["received_id", "received_dt"]
ERROR_SLOTS = range(1, 11)

# Fields of a landed claim record, in file order: claim fields, then the sender's warning fields.
CLAIM_FIELDS = """
    rec_type pde_rcvd_dt pde_rcvd_tm pkg_audt_key_id adjstmt_dltn_cd dos pres_srvc_ref_no fill_num
    srvc_prov_id_qlfr srvc_prov_id alt_srvc_prov_id_qlfr alt_srvc_prov_id phrmcy_srvc_type_cd
    prscrbr_qlfr prscrbr_id prod_srvc_id qty_dspnsd days_suply ind_340b sub_cntrct clm_cntl_num
    cardhldr_id
""".split()
WARNING_CODE_FIELDS = [f"err_cd{slot}" for slot in ERROR_SLOTS]
WARNING_FIELDS = ["err_rec_cnt", *WARNING_CODE_FIELDS]
LANDING_FIELDS = [*CLAIM_FIELDS, *WARNING_FIELDS]

CLAIM_WARNING_COLUMNS = [f"pde_error_cd_{slot}" for slot in ERROR_SLOTS]
REPLY_ERROR_COLUMNS = [f"mra_error_cd_{slot}" for slot in ERROR_SLOTS]

_INSERTED = "insert_user_id bigint, insert_ts timestamp_ntz"

SCHEMAS = {
    "claim_landing": f"""
        file_name string, row_no bigint, landed_ts timestamp_ntz, {text_columns(LANDING_FIELDS)}
    """,
    "landed_lines": """
        file_name string, line_no bigint, feed string, landed_ts timestamp_ntz, body string
    """,
    "claims": f"""
        received_id bigint, received_dt date, internal_claim_num string,
        xref_internal_claim_num string, file_header_ts timestamp_ntz, curr_claim_stus_cd string,
        curr_loctn_cd string, mrn_process_dt date, mrn_txn_cd string,
        medicare_src_of_coverage string, src_claim_stus_ref_cd string, srvc_dt date,
        rx_srvc_ref_num string, srvc_npi_num bigint, ncpdp_id string, fill_num int,
        src_claim_type_cd string, ndc_cd string, drug_id string, quantity_dispensed decimal(10,3),
        days_supply int, indicator_340b_yn boolean, orig_submitting_contract_num string,
        claim_control_num string, card_holder_id string, prescriber_id string, pde_error_cnt int,
        {text_columns(CLAIM_WARNING_COLUMNS)}, data_src_cd string, pde_rcvd_dt string,
        pde_rcvd_tm string, pkg_audt_key_id bigint, phrmcy_srvc_type_cd string, {_INSERTED},
        update_user_id bigint, update_ts timestamp_ntz
    """,
    "claim_details": """
        received_id bigint, received_dt date, mfr_id string, mfr_name string, payee_id string,
        org_id string, pymt_pref string, wac_amt decimal(13,5), mfp_amt decimal(14,6),
        sdra_amt decimal(38,2), prev_ndc_cd string, prev_rfnd_amt decimal(11,2),
        prev_rfnd_pymt_dt date, prev_quantity_dispensed decimal(10,3),
        prev_rfnd_calc_mthd_cd string, disb_amt decimal(14,2), pymt_category_cd string,
        paid_amt decimal(11,2), credit_applied decimal(11,2), credit_bal decimal(11,2),
        monies_paid decimal(11,2), mfr_820_trace_num string, mfr_820_pull_dt date,
        pymt_stus_dt date, sort_key int
    """,
    "claim_replies": f"""
        mra_received_id bigint, row_kind string, mra_received_dt date, claim_received_id bigint,
        claim_received_dt date, claim_file_metadata_id bigint, internal_claim_num string,
        mra_pm_yn boolean, mra_rfnd_calc_mthd_cd string, mra_rfnd_amt decimal(11,2),
        mra_rfnd_dt date, mra_rfnd_ts timestamp_ntz, mra_stus_cd string,
        {text_columns(REPLY_ERROR_COLUMNS)}, mrn_sent boolean, {_INSERTED}
    """,
    "claim_history": f"""
        received_id bigint, received_dt date, internal_claim_num string, claim_msg_cd string,
        claim_loctn_cd string, {_INSERTED}
    """,
    "payee_banks": """
        bank_file_dtl_id bigint, recordoperation string, organizationcode string, payeeid string,
        organizationidentifier string, organizationname string, organizationlegalname string,
        organizationtin string, organizationtintype string, profitnonprofit string,
        organizationnpi string, paymentmode string, routingtransitnumber string,
        accountnumber string, accounttype string, effectivestartdate date, effectiveenddate date,
        addresscode string, addressline1 string, addressline2 string, cityname string,
        state string, postalcode string, contactcode string, contactfirstname string,
        contactlastname string, contacttitle string, contactphone string, contactfax string,
        contactotherphone string, contactemail string, refresh_ts timestamp_ntz
    """,
    "bank_feedback": f"""
        payee_id string, reason_txt string, pymt_pref_cd string, pymt_acct_num string,
        pymt_routing_num string, hold_dt date, release_dt date, {_INSERTED}
    """,
    "pharmacies": """
        ncpdp_id string, dba_name string, lgl_busns_name string, store_num string,
        line_1_adr string, line_2_adr string, invld_plc_name string, invld_state_cd string,
        invld_zip_cd string, invld_cnty_cd string, geo_sk bigint, geo_zip4_cd string,
        site_tel_num string, site_extnsn_num string, site_fax_num string, site_email_adr string,
        store_open_dt date, store_clsr_dt date, mlg_line_1_adr string, mlg_line_2_adr string,
        invld_mlg_plc_name string, invld_mlg_state_cd string, invld_mlg_zip_cd string,
        geo_mlg_sk bigint, geo_mlg_zip4_cd string, cntct_1st_name string, cntct_mdl_name string,
        cntct_last_name string, cntct_title_name string, cntct_tel_num string,
        cntct_extnsn_num string, cntct_email_adr string, dspnsr_cls_cd string,
        dspnsr_type_cd_1 string, dspnsr_type_cd_2 string, dspnsr_type_cd_3 string, upin_id string,
        npi bigint, fed_tax_num string, state_lcns_num string, state_tax_num string, dlt_dt date,
        hstry_vrsn_dt date, deactvtn_cd string, physn_name string, reinstmt_cd string,
        reinstmt_dt date, stus_340b_cd string, stus_340b_sw string
    """,
    "ndc_prices": """
        ndc_cd string, ndc_rec_cd string, ndc_price_dt date, ndc_unit_amt decimal(13,5),
        src_updt_ts timestamp_ntz
    """,
    "file_log": f"""
        claim_file_metadata_id bigint, job_run_id string, claim_file_type_cd string,
        claim_file_name string, claim_file_size bigint, mfr_id string, drug_id string,
        file_rec_cnt bigint, claim_file_stus_cd string, {_INSERTED}
    """,
    "enrolments": """
        enrolment_id bigint, enrolment_stus string, submitted_ts timestamp_ntz, centre_id string,
        org_type string, org_id string, org_name string, legal_name string, tax_num string,
        tax_num_type string, profit_cd string, npi string, pymt_pref_cd string,
        pymt_routing_num string, pymt_acct_num string, pymt_acct_type string, eff_dt date,
        end_dt date, adrs_cd string, adrs_line_1 string, adrs_line_2 string, adrs_city string,
        adrs_state string, adrs_zip string, contact_first_name string, contact_last_name string,
        contact_title string, contact_phone_1 string, contact_fax string, contact_phone_2 string,
        contact_email string
    """,
    "ref_codes": "list_name string, code string, maps_to string, label string",
    "pages": "page_id bigint, url string",
}
