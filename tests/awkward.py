"""Small tables covering edge cases: ties, nulls, boundary values, cycles and malformed text.

All values, including the deliberately corrupted ones, are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from rxsettle.sources.schemas import LANDING_FIELDS, REPLY_ERROR_COLUMNS
from tests import builders as build
from tests.builders import DAY

CLAIM_COUNT = 400
# US daylight saving time starts on this day, so clocks skip from 02:00 to 03:00.
BEFORE_DST_GAP = datetime(2026, 3, 8, 1, 50)
MICROSECOND = timedelta(microseconds=1)
TIMES = [
    BEFORE_DST_GAP + timedelta(days=days, minutes=minutes) + micros * MICROSECOND
    for days in (-90, 0, 14, 101, 120)
    for minutes in (0, 5, 10, 20, 30, 40, 70)
    for micros in (0, 1)
] + [datetime(2026, 6, 17), datetime(2026, 6, 17) - MICROSECOND]
DATES = [
    date(2025, 12, 31),
    DAY,
    date(2026, 6, 1),
    date(2026, 6, 17),
    date(2026, 6, 30),
]
DATES += [date(2026, 7, 1), date(2026, 7, 2), None]
DATE_TEXTS = [
    "20260308",
    "20240229",
    "20260229",
    "00000101",
    "00010101",
    "15821010",
    "99991231",
]
DATE_TEXTS += ["2026038", " 20260308", "20260308\n", "２０２６０３０８", "", None]
NUMBER_TEXTS = [
    "0",
    "007",
    " 12 ",
    "2147483648",
    "9999999999",
    "00000000000000000001",
    "9" * 19,
]
NUMBER_TEXTS += ["-1", "+1", "1.0", "1e3", "1 2", "٣", "", None]
TEXTS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    " ",
    "a\t",
    "\u00a0",
    "é",
    "😀",
    'a,"b"',
    "x-y.z",
    None,
]
NDC_CODES = ["00000000001", "00000000002", "1", "000000000001", None]
PAYEES = ["P1", "P2", "P3", "P4", "P5", " P1", "p1", "", None]


class EdgeCaseTables:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def rows(self) -> dict[str, list[dict]]:
        code_lists = {
            **build.CODE_LISTS,
            "msg_loctn": {"001": "011", "051": "020", "301": "095"},
        }
        return {
            "ref_codes": build.build_code_rows(code_lists),
            "claims": [self.claim(n) for n in range(CLAIM_COUNT)]
            + [build.claim(99_999_950, "005")],
            "claim_details": [self.details(n) for n in range(15, CLAIM_COUNT + 10)],
            "claim_replies": [self.reply(n) for n in range(900)],
            "claim_history": [self.move() for _ in range(2500)],
            "file_log": [self.logged_file(n) for n in range(24)],
            "payee_banks": [self.bank_record(n) for n in range(200)],
            "bank_feedback": [self.hold() for _ in range(30)],
            "pharmacies": [self.pharmacy() for _ in range(40)],
            "ndc_prices": [self.list_price() for _ in range(80)],
            "claim_landing": self.records(),
            "landed_lines": [
                *self.claim_lines(),
                *self.price_lines(),
                *self.feedback(),
                *self.queue(),
            ],
            "pages": self.pages(),
        }

    def one(self, options):
        return self.random.choice(options)

    def some(self, probability: float, **options: list) -> dict:
        """Select each column with the given probability and assign it one of its options."""
        return {
            name: self.one(choices)
            for name, choices in options.items()
            if self.random.random() < probability
        }

    def claim_id(self) -> int:
        return self.random.randrange(
            3 if self.random.random() < 0.3 else CLAIM_COUNT + 20
        )

    def claim(self, number: int) -> dict:
        locations = ["011", "012", "020", "041", "083", "087", "301", "190", None]
        claim_numbers = [
            f"N{self.claim_id()}",
            f"N{number - 1}",
            f"N{number - 1}",
            f"N{number}",
            None,
        ]
        return build.claim(
            number,
            self.one(locations),
            **self.some(
                0.6,
                xref_internal_claim_num=claim_numbers,
                mrn_txn_cd=["001", "003", "777", None],
                src_claim_type_cd=["O", "O", "A", "D", "o", None],
                rx_srvc_ref_num=["1", "1 "],
                claim_control_num=TEXTS,
            ),
            **self.some(
                0.25,
                drug_id=["D2", "D2", "D9", "", "é 5%+", "../x:*", None],
                mrn_process_dt=DATES + [None] * 3,
                srvc_dt=DATES + [date(2262, 4, 11)],
                ndc_cd=NDC_CODES,
                srvc_npi_num=[90, 901, 1000, None],
                fill_num=[127, 128, -128, -129, None],
                quantity_dispensed=[
                    Decimal("0.005"),
                    Decimal("9999999.999"),
                    Decimal(-1),
                    None,
                ],
            ),
            **self.some(
                0.05,
                internal_claim_num=claim_numbers,
                prescriber_id=["", None],
                received_dt=DATES[:3],
            ),
        )

    def details(self, number: int) -> dict:
        amounts = [
            Decimal(60),
            Decimal(60),
            Decimal("-0.01"),
            Decimal("999999999.99"),
            None,
        ]
        return build.details(
            number,
            **self.some(0.8, payee_id=PAYEES, paid_amt=amounts, monies_paid=amounts),
            **self.some(
                0.25,
                mfr_id=["23", "23", "023", "777", "PENDING", "9" * 19, None],
                mfr_name=[
                    "SEVEN-LABS",
                    "Santé, Inc.",
                    "../up",
                    "a/b:c*",
                    "n" * 300,
                    "",
                    None,
                ],
                pymt_pref=["Check", "ELEC", "ELCTRNC", "check", "", None],
                sdra_amt=amounts + [Decimal(10**9), Decimal(-(10**9))],
                wac_amt=[Decimal("0.5"), Decimal("99999999.99999"), None],
                disb_amt=amounts,
                credit_applied=amounts,
            ),
            **self.some(
                0.05,
                pymt_category_cd=["99", None],
                sort_key=[300, None],
                mfp_amt=[None],
            ),
        )

    def reply(self, number: int) -> dict:
        build_reply = self.one(
            [build.reply, build.reply, build.reply, build.reply_error]
        )
        return build_reply(
            number,
            self.claim_id(),
            insert_ts=self.one(TIMES),
            claim_file_metadata_id=self.one([*range(28), None]),
            **self.some(0.2, mra_received_dt=DATES, mrn_sent=[True, False, None]),
            **self.some(0.15, **dict.fromkeys(REPLY_ERROR_COLUMNS, TEXTS)),
            **self.some(
                0.04,
                claim_received_id=[None],
                claim_received_dt=DATES,
                internal_claim_num=["", None],
                mra_rfnd_amt=[None],
            ),
        )

    def move(self) -> dict:
        message_code = self.one(["051", "051", "052", "301", "310", "022", None])
        location_code = self.one(["020", "020", "190", "095", None])
        history_row = build.move(
            self.claim_id(), message_code, location_code, self.one(TIMES)
        )
        return {**history_row, **self.some(0.03, received_dt=DATES[:3])}

    def logged_file(self, number: int) -> dict:
        return build.logged_file(
            number,
            self.one(["003", "003", "004", "006"]),
            insert_ts=self.one(TIMES[:42]),
            file_rec_cnt=self.one([28, 30, 32, 34, None]),
            **self.some(0.4, mfr_id=["23", "777", None], drug_id=["D2", "D4", None]),
        )

    def bank_record(self, number: int) -> dict:
        identifiers = [str(self.random.randrange(60)), str(number), "", " ", None]
        return build.bank_record(
            number,
            self.one(PAYEES[:4] + [f"Q{self.random.randrange(50)}"] * 4 + [" ", None]),
            refresh_ts=self.one(TIMES[10:50] + [None]),
            organizationtin=self.one(identifiers),
            **self.some(
                0.25,
                recordoperation=["U", "D", "D", "d", None],
                organizationcode=["P", None],
                paymentmode=["CHK", "", None],
                accountnumber=identifiers,
                effectivestartdate=DATES,
                effectiveenddate=DATES,
            ),
        )

    def hold(self) -> dict:
        return build.hold(
            self.one(PAYEES), self.one(DATES), self.one(DATES), self.one(TIMES[14:17])
        )

    def pharmacy(self) -> dict:
        return self.some(
            0.9,
            ncpdp_id=["1", "2", "3"],
            npi=[90, 900, 901],
            hstry_vrsn_dt=DATES,
            store_open_dt=DATES,
            store_clsr_dt=DATES,
            dba_name=TEXTS,
            deactvtn_cd=["01", None],
            dspnsr_cls_cd=["01"],
        )

    def list_price(self) -> dict:
        return self.some(
            0.95,
            ndc_cd=NDC_CODES,
            ndc_rec_cd=["Q01", "Q01", "Q01", "q01"],
            ndc_price_dt=DATES,
            ndc_unit_amt=[Decimal(3), Decimal(0), Decimal("0.5"), None],
            src_updt_ts=TIMES[:2] + [None],
        )

    def records(self) -> list[dict]:
        file_names = [
            build.CLAIM_FILE,
            "VMS_x1_20260308.023000.parquet",
            "VMS_PROD_20260230.120000.parquet",
            "NEW_PROD_20260308.240000.parquet",
            "HUB_misnamed",
            "hub_PROD_20260308.120000.parquet\n",
        ]
        qualifiers = ["01", "07", "1", "7", " 1", None]
        numeric_fields = [
            "fill_num",
            "qty_dspnsd",
            "days_suply",
            "err_rec_cnt",
            "pkg_audt_key_id",
        ]
        return [
            build.record(
                row_no,
                file_name,
                cardhldr_id="H",
                pres_srvc_ref_no=str(row_no % 9),
                fill_num="1",
            )
            | self.some(0.02, **dict.fromkeys(LANDING_FIELDS, TEXTS))
            | self.some(
                0.3,
                clm_cntl_num=TEXTS,
                dos=DATE_TEXTS,
                pde_rcvd_dt=DATE_TEXTS,
                landed_ts=TIMES,
            )
            | self.some(
                0.4,
                **dict.fromkeys(
                    [*numeric_fields, "srvc_prov_id", "alt_srvc_prov_id"], NUMBER_TEXTS
                ),
            )
            | self.some(
                0.7,
                srvc_prov_id_qlfr=qualifiers,
                alt_srvc_prov_id_qlfr=qualifiers,
                adjstmt_dltn_cd=["", " ", "  ", "A", "D", " D", "d"],
                ind_340b=["Y", " N", "", "y"],
                err_cd10=[" E1 ", " "],
            )
            for file_name in file_names
            for row_no in [*range(1, 60), 70, 20_000, 2**40]
        ]

    def claim_lines(self) -> list[dict]:
        def generate_line() -> str | None:
            line = build.build_claim_line(
                claim_control_no=self.one(
                    ["", "c1", f"C{self.random.randrange(200)}"] * 2
                    + [f"U{self.random.random()}"] * 6
                ),
                qty_dispensed=self.one(
                    [
                        "",
                        "12345",
                        "12345678",
                        "9999999999",
                        "1.23456",
                        ".5",
                        "999999999.",
                        ".",
                        "1.2.3",
                    ]
                ),
                **self.some(
                    0.12,
                    sequence_no=[" 12", "9999999", "1 2", "-1"],
                    pres_serviceref_no=["999999999999", "x"],
                    date_of_service=DATE_TEXTS[:-1],
                    days_supply=["030", "3\t"],
                    prescriber_id=TEXTS[:-1],
                    filler_2=TEXTS[:-1],
                ),
            )
            return self.one(
                [line] * 12 + [line[:250], line[:21], line + "é|surplus", "", None]
            )

        return [
            row
            for file_name in ("a.txt", "b.txt")
            for row in build.build_landed_lines(
                "claim", file_name, *(generate_line() for _ in range(150))
            )
        ]

    def price_lines(self) -> list[dict]:
        def generate_line() -> str:
            date_strings = [
                "",
                "20251231",
                "20260308",
                "20260617",
                "00010101",
                "99991231",
            ]
            return build.build_price_line(
                ndc_cd=self.one(["1", "00000000001", "2", "000000000001", ""]),
                mfp_eff_dt=self.one(date_strings),
                mfp_end_dt=self.one(date_strings),
                mfp_per_unit=self.one(["", "1.5", "01.500", "99999999.999999", "2"]),
                remarks=self.one(TEXTS[:-1]),
            )

        invalid_lines = {
            "b.psv": generate_line() + "|",
            "f.psv": build.build_price_line(mfp_per_30="1."),
            "g.psv": build.build_price_line(asof_dt="20260230"),
            "h.psv": build.build_price_line(mfp_per_pkg="123456789"),
            "i.psv": "\t",
        }
        rows = build.build_landed_lines("price", "z.psv", "only a header", " ")
        for file_name in ["a.psv", "c.psv", "d.psv", "y.PSV", *invalid_lines]:
            lines = [generate_line() for _ in range(25)]
            rows += build.build_landed_lines(
                "price", file_name, None, *lines, "  ", invalid_lines.get(file_name)
            )
        return rows

    def feedback(self) -> list[dict]:
        def generate_line() -> str | None:
            date_strings = [
                "",
                "7/1/2026",
                "07/02/2026",
                "2/30/2026",
                "1/1/26",
                "1/1/0000",
                " 7/1/2026",
            ]
            reason = self.one(
                ['"Frozen, for now"', '"said ""no"""', " padded ", '""', "a\\"]
            )
            fields = [
                self.one(PAYEES) or "",
                reason,
                "EFT",
                "0001",
                "9",
                self.one(date_strings),
                self.one(date_strings),
            ]
            return self.one(
                [",".join(fields)] * 6
                + [fields[0], ",".join(fields * 2), ",", " ", None]
            )

        file_names = [
            build.FEEDBACK_FILE,
            "hub_x2_PaymentFeedback_20261308_000000.csv",
            "HUB_PROD.csv",
        ]
        return [
            row
            for file_name, hours in zip(file_names, (5, 5, 9))
            for row in build.build_landed_lines(
                "feedback",
                file_name,
                *(generate_line() for _ in range(40)),
                landed=BEFORE_DST_GAP + timedelta(hours=hours),
            )
        ]

    def queue(self) -> list[dict]:
        bodies = [
            '{"received_id": 12, "clm_cntl_num": " C\\u00e9\\n\\" ", "cardhldr_id": null}',
            '{"received_id": -9007199254740993, "RECEIVED_DT": "x", "other": {"a": [1, {}]}}',
            ' {"internal_claim_num": "'
            + "long" * 2000
            + '", "_seal": 1, "_corrupt": "x"}\n',
            *[
                "{}",
                '{"dos": ""}',
                "null",
                "17",
                '"text"',
                "[]",
                '[{"dos": "1"}]',
                "ping",
                "\t",
                " ",
                "",
            ],
            *[
                '{"dos": "1"',
                '{"dos": "1',
                '{"dos": "1"} x',
                "{}{}",
                "{},{}",
                "{}]}",
                "{'dos': '1'}",
            ],
            *[
                '{}],"items":[{},{}',
                '{"dos": "\\x"}',
                '{"other": "\\x"}',
                '{"dos": 01}',
                '{"dos": "a\tb"}',
                None,
            ],
        ]
        return [
            row
            for number, body in enumerate(bodies)
            for row in build.build_landed_lines(
                "queue", f"m{number}", self.one(bodies[:6]), body
            )
        ]

    def pages(self) -> list[dict]:
        urls = [
            *[
                "jdbc:postgresql://Db.example:5432/claims?x=1",
                "a://user:made@up@host:080#f",
                "a://:80",
            ],
            *[
                "a://h:123456",
                "a://h:1:2",
                "a://h:",
                "://h?x://y",
                "a:// h /@x",
                "a://h:80\n",
                "h",
                "",
                None,
            ],
        ]
        return [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)]
