"""Small test dataset for a single business day that exercises every job."""

from __future__ import annotations

from datetime import date

from tests import builders as build
from tests.builders import DAY, claim, details, reply


def build_business_day_tables() -> dict[str, list[dict]]:
    claims = [
        claim(1, "011", mrn_process_dt=None, srvc_npi_num=903),
        claim(2, "011", mrn_txn_cd="003", srvc_npi_num=None),
        claim(3, "012", drug_id="D2", fill_num=999),
        claim(4, "011", drug_id=None),
        claim(5, "041"),
        claim(6, "041"),
        claim(7, "041", drug_id=None),
        claim(8, "083", srvc_npi_num=902),
        claim(9, "087", srvc_npi_num=901, fill_num=999),
        claim(10, "083", srvc_dt=None),
        claim(11, "020", mrn_process_dt=None),
        claim(12, "301"),
    ]
    detail_overrides = {3: {"mfr_id": "23"}, 6: {"payee_id": "P2"}}
    return {
        "claims": claims,
        "claim_details": [
            details(n, **detail_overrides.get(n, {})) for n in range(1, 13)
        ],
        "claim_replies": [
            *(reply(n, n) for n in (3, 8, 9, 10)),
            build.reply_error(11, 11),
        ],
        "claim_history": [
            build.move(5, "110", "041"),
            build.move(5, "110", "041"),
            build.move(9, "310", "087"),
        ],
        "file_log": [build.logged_file(1, "003")],
        "bank_feedback": [
            build.hold("P2", DAY, None),
            build.hold("P1", DAY, date(2026, 7, 1)),
        ],
        "payee_banks": [
            build.bank_record(1, "P1"),
            build.bank_record(2, "P2", organizationname=None),
        ],
    }
