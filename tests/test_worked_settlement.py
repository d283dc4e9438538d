"""Tests for notices, replies, payments and results against hand-calculated expected values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from rxsettle.plans.banks.extract import bank_extract_rejects
from rxsettle.plans.banks.records import payee_account_history, payment_bank_check
from rxsettle.plans.replies import reports
from rxsettle.plans.results.lines import result_blocked_claims, result_layout_check
from rxsettle.streaming.banks import stream_payee_holds
from tests import builders as build
from tests.builders import (
    DAY,
    NOON,
    collect_all_columns,
    bank_record,
    claim,
    details,
    reply,
    values,
)
from tests.scenario import build_business_day_tables

TODAY, HOUR = date(2026, 7, 1), timedelta(hours=1)


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory) -> str:
    return build.write_tables(
        tmp_path_factory.mktemp("day"), **build_business_day_tables()
    )


def test_validation_reports_layout_violations_and_bank_rejects(spark, day):
    assert collect_all_columns(result_layout_check(spark, day)) == [
        ("7", "D1", "fill_num", "range", 1, 2)
    ]
    assert collect_all_columns(bank_extract_rejects(spark, day)) == [
        (2, "P2", "P2", NOON, "organizationname")
    ]


def test_blocked_claims_report_first_failure_reason(spark, tables):
    source = tables(
        claims=[*(claim(n, "083", ndc_cd=None) for n in range(1, 6)), claim(6, "087")],
        claim_details=[
            details(2, pymt_pref=None),
            *(details(n, sort_key=None) for n in range(3, 7)),
        ],
        claim_replies=[reply(4, 4, mra_received_dt=None), reply(5, 5), reply(6, 6)],
    )
    assert values(
        result_blocked_claims(spark, source), "received_id", "reason", "missing_fields"
    ) == [
        (1, "no_manufacturer", None),
        (2, "no_payee", None),
        (3, "no_reply", None),
        (4, "no_latest_reply", None),
        (5, "incomplete", "ndc_cd,sort_key"),
    ]


def test_reconciles_reply_files_against_logged_counts(spark, tables):
    counts = {1: 2, 2: 1, 3: 0, 4: None}
    replies = [reply(n, n, claim_file_metadata_id=n) for n in (1, 3, 5)]
    source = tables(
        file_log=[
            build.logged_file(n, "003", file_rec_cnt=count)
            for n, count in counts.items()
        ],
        claim_replies=[*replies, build.reply_error(9, 1)],
    )
    assert collect_all_columns(reports.reply_file_reconciliation(spark, source)) == [
        (1, 2, 1, 1, "balanced"),
        (2, 1, 0, 0, "short"),
        (3, 0, 1, 0, "surplus"),
        (4, None, 0, 0, "no_count"),
        (5, None, 1, 0, "unlogged"),
    ]


def test_ranks_top_five_error_codes_counting_each_row_once_per_code(spark, tables):
    error_codes = {
        f"mra_error_cd_{slot}": code for slot, code in enumerate("FFEDCBA ", 1)
    }
    replies = [reply(1, 1, **error_codes), reply(2, 1, mra_error_cd_9="F")]
    source = tables(claim_replies=replies, file_log=[build.logged_file(1, "003")])
    ranking_df = reports.reply_error_ranking(spark, source)
    assert values(ranking_df, "rank_no", "error_cd", "row_count", "claim_count") == [
        (1, "F", 2, 1),
        *((rank, code, 1, 1) for rank, code in enumerate("ABCD", 2)),
    ]


def test_groups_claims_awaiting_reply_by_age_band(spark, tables):
    notice_dates = [
        *(TODAY - timedelta(days=age) for age in (-1, 14, 15, 60, 61)),
        None,
    ]
    source = tables(
        claims=[
            claim(n, "020", mrn_process_dt=dt) for n, dt in enumerate(notice_dates)
        ],
        claim_details=list(map(details, range(6))),
    )
    aging_df = reports.awaiting_reply_aging(spark, source)
    assert values(aging_df, "age_band", "claim_count", "payee_count", "sdra_total") == [
        ("0-14", 2, 1, 120),
        *((band, 1, 1, 60) for band in ("15-30", "31-60", "61+", "unknown")),
    ]


def test_account_validity_period_ends_at_next_change_or_deletion(spark, tables):
    changes = [{}, {}, {"accountnumber": "B"}, {"recordoperation": "D"}, {}]
    records = [
        bank_record(n, "P", refresh_ts=NOON + n * HOUR, **c)
        for n, c in enumerate(changes)
    ]
    history_df = payee_account_history(spark, tables(payee_banks=records))
    assert values(history_df, "valid_from", "valid_to", "accountnumber") == [
        (NOON, NOON + 2 * HOUR, "A-P"),
        (NOON + 2 * HOUR, NOON + 3 * HOUR, "B"),
        (NOON + 4 * HOUR, None, "A-P"),
    ]


def test_payment_bank_check_flags_missing_or_invalid_records(spark, tables):
    source = tables(
        claims=[claim(n, "041") for n in range(6)],
        claim_details=[details(n, payee_id=str(n)) for n in range(1, 6)],
        payee_banks=[
            bank_record(2, "2", recordoperation="D"),
            bank_record(3, "3", effectiveenddate=date(2026, 6, 30)),
            bank_record(4, "4", accountnumber=" "),
            bank_record(
                5, "5", accountnumber=None, paymentmode="CHK", effectiveenddate=TODAY
            ),
        ],
    )
    expected_problems = [
        "no_payee",
        "no_record",
        "removed",
        "not_effective",
        "no_account",
    ]
    assert values(payment_bank_check(spark, source), "received_id", "problem") == [
        *enumerate(expected_problems)
    ]


def test_latest_feedback_determines_payee_hold_status(spark, tables):
    lines = [
        "header",
        "P1,held,,,,3/8/2026",
        "P1,freed,,,,3/8/2026,7/1/2026",
        "P2,held,,,,3/8/2026",
    ]
    source = tables(
        payee_banks=[bank_record(1, "P1"), bank_record(2, "P2")],
        landed_lines=build.build_landed_lines(
            "feedback", build.FEEDBACK_FILE, *lines, "P3,held"
        ),
    )
    assert collect_all_columns(stream_payee_holds(spark, source)) == [
        ("P1", "freed", DAY, TODAY, False, 2),
        ("P2", "held", DAY, None, True, 1),
    ]
