"""Example-based tests of the business rules, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from rxsettle.plans.banks.extract import bank_change_extract
from rxsettle.plans.banks.records import linked_payee_groups
from rxsettle.plans.claims.history import daily_location_backlog
from rxsettle.plans.payments.holds import payee_hold_periods, payment_hold_rules
from rxsettle.plans.payments.job import payment_request_job
from rxsettle.plans.replies.latest import latest_reply_pairmax, latest_reply_strict
from rxsettle.run import Run
from tests import builders as build
from tests.builders import DAY, NOON, claim, details, hold, reply, values

TODAY = date(2026, 7, 1)
TOMORROW = date(2026, 7, 2)


def test_pairmax_drops_claim_when_max_date_and_max_id_are_on_different_replies(
    spark, tables
):
    replies = [
        reply(1, 1),
        reply(2, 1),
        reply(3, 2, mra_received_dt=TODAY),
        reply(4, 2),
    ]
    source = tables(claim_replies=[*replies, reply(5, 3, mra_received_dt=None)])
    assert values(latest_reply_pairmax(spark, source), "mra_received_id") == [2]
    strict_rows = values(
        latest_reply_strict(spark, source), "mra_received_id", "lost_by_pairmax"
    )
    assert strict_rows == [(2, False), (3, True), (5, True)]


def test_hold_rules_differ_only_on_started_hold_without_release_date(spark, tables):
    expected = {
        (None, None): ("immediate", "immediate", "due", False),
        (DAY, TODAY): ("due", "due", "due", False),
        (DAY, TOMORROW): ("held", "held", "held", False),
        (TOMORROW, None): ("held", "held", "held", False),
        (TODAY, None): ("held", "due", "due", True),
    }
    source = tables(
        claims=[claim(n, "041") for n in range(5)],
        claim_details=[details(n, payee_id=str(n)) for n in range(5)],
        bank_feedback=[hold(str(n), *dates) for n, dates in enumerate(expected)],
    )
    assert {
        row[2:4]: row[4:] for row in payment_hold_rules(spark, source).collect()
    } == expected


def test_multiple_drugs_and_hold_reports_do_not_duplicate_payment(spark, tables):
    source = tables(
        claims=[claim(1, "041", drug_id="D2")],
        claim_details=[details(1, mfr_id="23")],
        bank_feedback=[hold("P1", DAY, None), hold("P1", DAY, TODAY)],
    )
    assert values(payment_request_job(spark, source), "payment_state") == ["due"]


def test_adjacent_and_overlapping_holds_merge_into_one_period(spark, tables):
    def march(day: int | None) -> date | None:
        return day and date(2026, 3, day)

    reports = [(1, None), (1, 5), (5, 8), (6, 7), (9, 9), (10, None), (20, 21)]
    source = tables(
        bank_feedback=[hold("P1", march(start), march(end)) for start, end in reports]
    )
    periods = values(
        payee_hold_periods(spark, source), "period_start", "period_end", "hold_count"
    )
    assert periods == [(march(1), march(8), 3), (march(10), None, 2)]


def test_bank_extract_cutoff_is_exactly_five_minutes_after_last_extract(spark, tables):
    cutoff = NOON + timedelta(minutes=5)
    times = [cutoff, cutoff + timedelta(microseconds=1), None]
    source = tables(
        file_log=[build.logged_file(1, "006")],
        payee_banks=[
            build.bank_record(n, "P1", refresh_ts=time) for n, time in enumerate(times)
        ],
    )
    assert values(bank_change_extract(spark, source), "bank_file_dtl_id") == [1]


def test_backlog_counts_claims_by_end_of_day_location(spark, tables):
    transitions = [("005", datetime(2025, 6, 1)), ("011", datetime(2026, 1, 3, 9))]
    transitions += [("020", datetime(2026, 1, 3, 10)), ("041", datetime(2026, 1, 5))]
    source = tables(
        claim_history=[build.move(1, None, *transition) for transition in transitions]
    )
    backlog_df = daily_location_backlog(spark, source, Run(datetime(2026, 1, 5)))
    assert values(backlog_df, "backlog_dt", "claim_loctn_cd") == [
        (date(2026, 1, day), location)
        for day, location in enumerate(["005"] * 2 + ["020"] * 2, 1)
    ]


def test_payees_link_by_tax_id_or_account_ignoring_blanks(spark, tables):
    records = [
        ("a", "T1", "1"),
        ("b", "T1", "2"),
        ("c", " ", "2"),
        ("d", " ", ""),
        ("e", None, ""),
    ]
    source = tables(
        payee_banks=[
            build.bank_record(n, payee, organizationtin=tax_id, accountnumber=account)
            for n, (payee, tax_id, account) in enumerate(records)
        ]
    )
    groups = values(linked_payee_groups(spark, source), "group_payeeid", "group_size")
    assert groups == [("a", 3)] * 3 + [("d", 1), ("e", 1)]
