from __future__ import annotations

from datetime import date, timedelta

from rxsettle.plans.banks.enrolment import enrolment_bank_refresh
from rxsettle.plans.banks.extract import bank_change_extract, bank_extract_backfill
from rxsettle.plans.banks.records import payee_bank_merge
from rxsettle.plans.banks.refresh import bank_view_refresh
from rxsettle.run import DEFAULT_RUN
from tests.builders import (
    DAY,
    NEXT_RUN,
    NOON,
    bank_record,
    read_parquet_rows,
    logged_file,
    values,
)

HOUR = timedelta(hours=1)


def test_late_arriving_stale_changes_do_not_overwrite_or_restore_records(
    spark, tables, output
):
    source = tables(
        payee_banks=[
            bank_record(1, "gone", recordoperation="D"),
            bank_record(2, "kept"),
        ]
    )
    payee_bank_merge(spark, source, output)
    tables(
        payee_banks=[
            bank_record(3, "gone", refresh_ts=None),
            bank_record(4, "kept", refresh_ts=NOON - HOUR),
        ]
    )
    assert values(
        payee_bank_merge(spark, source, output, NEXT_RUN), "bank_file_dtl_id"
    ) == [2]


def test_backfill_rerun_keeps_one_partition_per_run(spark, tables, output):
    source = tables(
        file_log=[
            logged_file(1, "006"),
            logged_file(2, "006", insert_ts=NOON + 2 * HOUR),
        ],
        payee_banks=[
            bank_record(n, f"P{n}", refresh_ts=NOON + n * HOUR) for n in range(4)
        ],
    )
    bank_extract_backfill(spark, source, output)
    initial_files = sorted(output.rglob("part-*"))
    bank_extract_backfill(spark, source, output, NEXT_RUN)
    assert sorted(output.rglob("part-*")) == initial_files

    tables(payee_banks=[bank_record(9, "late", refresh_ts=NOON + HOUR)])
    bank_extract_backfill(spark, source, output)
    partitions = {
        partition_dir.name: sorted(
            row["payeeid"] for row in read_parquet_rows(partition_dir, ".")
        )
        for partition_dir in output.glob("bankfile/backfill/[!_.]*")
    }
    assert partitions == {
        "run=20260308_120000": ["P0"],
        "run=20260308_140000": ["P1", "P2", "late"],
    }


def test_refresh_just_after_extract_is_included_in_next_extract(spark, tables, output):
    source = tables(
        file_log=[
            logged_file(1, "006", insert_ts=DEFAULT_RUN.time - timedelta(minutes=2))
        ],
        pharmacies=[
            {"npi": 1, "dba_name": "Corner Store", "lgl_busns_name": "Corner Store LLC"}
        ],
    )
    bank_view_refresh(spark, source, output)
    assert values(bank_change_extract(spark, source, output, NEXT_RUN), "payeeid") == [
        "1"
    ]


def test_approved_and_withdrawn_enrolments_update_bank_records(spark, tables, output):
    def build_enrolment(
        enrolment_id: int, org_id: str, status: str = "APPROVED", **overrides
    ) -> dict:
        names = {
            "org_name": " CORNER STORE",
            "legal_name": "Corner Store LLC",
            "adrs_line_2": "",
        }
        account = {"pymt_routing_num": "990000000", "pymt_acct_num": f"A-{org_id}"}
        submission = {
            "enrolment_id": enrolment_id,
            "enrolment_stus": status,
            "submitted_ts": NOON,
        }
        org_details = {
            "org_type": "D",
            "org_id": org_id,
            "pymt_pref_cd": "EFT",
            "eff_dt": DAY,
        }
        return {**submission, **org_details, **names, **account, **overrides}

    source = tables(
        file_log=[logged_file(1, "006")],
        payee_banks=[bank_record(n, payee_id) for n, payee_id in enumerate("abc")],
        enrolments=[
            build_enrolment(1, "a"),
            build_enrolment(2, "a", "PENDING", pymt_acct_num="unchecked"),
            build_enrolment(3, "b", centre_id="centre", pymt_acct_num="new"),
            build_enrolment(4, "b", submitted_ts=None),
            build_enrolment(5, "c", "WITHDRAWN"),
            build_enrolment(6, "d", pymt_pref_cd="CHK"),
            build_enrolment(7, "e", "WITHDRAWN"),
        ],
    )
    refreshed_df = enrolment_bank_refresh(spark, source, output)
    assert values(
        refreshed_df, "organizationidentifier", "refresh_action", "changed_fields"
    ) == [
        ("a", "unchanged", None),
        ("b", "updated", "payeeid,accountnumber"),
        ("c", "removed", None),
        ("d", "added", None),
    ]
    extract_df = bank_change_extract(spark, source, output)
    assert values(extract_df, "recordoperation", "payeeid", "accountnumber") == [
        ("A", "d", None),
        ("D", "c", "A-c"),
        ("U", "centre", "new"),
    ]
    assert set(
        values(enrolment_bank_refresh(spark, source, output), "refresh_action")
    ) == {"unchanged"}


def test_pharmacy_directory_changes_propagate_to_refresh_and_extract(
    spark, tables, output
):
    def build_pharmacy(npi: int, **overrides) -> dict:
        names = {"dba_name": "Corner Store", "lgl_busns_name": "Corner Store LLC"}
        return {"npi": npi, "hstry_vrsn_dt": DAY, **names, **overrides}

    source = tables(
        file_log=[logged_file(1, "006")],
        payee_banks=[
            *(bank_record(n, str(n)) for n in (1, 2, 3, 7)),
            bank_record(6, "6", recordoperation="D"),
            bank_record(8, "centre", organizationcode="P"),
        ],
        pharmacies=[
            build_pharmacy(1, lgl_busns_name=" "),
            build_pharmacy(2),
            build_pharmacy(2, hstry_vrsn_dt=date(2026, 4, 1), dba_name="Renamed"),
            build_pharmacy(3, store_clsr_dt=DAY),
            *[build_pharmacy(4)] * 2,
            build_pharmacy(5, store_clsr_dt=DAY),
            build_pharmacy(6),
            build_pharmacy(None),
        ],
    )
    assert dict(
        values(bank_view_refresh(spark, source, output), "payeeid", "refresh_action")
    ) == {
        **dict.fromkeys(["1", "7", "centre"], "unchanged"),
        **{"2": "updated", "3": "removed", "4": "added"},
    }
    extract_df = bank_change_extract(spark, source, output)
    assert values(
        extract_df,
        "payeeid",
        "recordoperation",
        "organizationname",
        "paymentmode",
        "accountnumber",
    ) == [
        ("2", "U", "Renamed", "EFT", "A-2"),
        ("3", "D", "Corner Store", "EFT", "A-3"),
        ("4", "A", "Corner Store", "CHK", None),
    ]
    assert values(extract_df, "bank_file_dtl_id") == [9, 10, 11]
    assert set(
        values(bank_view_refresh(spark, source, output, NEXT_RUN), "refresh_action")
    ) == {"unchanged"}
