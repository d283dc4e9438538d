"""Tests of the audits on stored claims, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from rxsettle.plans.claims import audits, history
from rxsettle.plans.claims.statistics import (
    manufacturer_drug_pairs,
    net_refund_statement,
)
from rxsettle.plans.pharmacies.directory import (
    claim_pharmacy_check,
    pharmacy_directory_changes,
)
from rxsettle.streaming.moves import stream_claim_location, stream_hourly_moves
from tests.builders import (
    DAY,
    NOON,
    collect_all_columns,
    claim,
    details,
    move,
    reply,
    values,
)

MINUTE = timedelta(minutes=1)
LATER = date(2026, 3, 11)


def test_adjustment_chains_are_classified_as_complete_dangling_or_loop(spark, tables):
    parents = {1: None, 2: "N1", 3: "N2", 4: "lost", 5: "N4", 6: "N6", 7: "N6"}
    claims = [
        claim(n, "005", xref_internal_claim_num=parent) for n, parent in parents.items()
    ]
    assert collect_all_columns(
        audits.adjustment_chain_roots(spark, tables(claims=claims))
    ) == [
        *((n, 1, n - 1, "complete") for n in (1, 2, 3)),
        *((n, 4, n - 4, "dangling") for n in (4, 5)),
        *((n, None, None, "loop") for n in (6, 7)),
    ]


def test_later_original_claim_for_same_fill_is_flagged_as_duplicate(spark, tables):
    overrides = {
        1: {"received_dt": LATER},
        2: {},
        3: {"src_claim_type_cd": "A"},
        4: {"fill_num": 2},
    }
    source = tables(
        claims=[
            claim(n, "005", rx_srvc_ref_num="RX", **fields)
            for n, fields in overrides.items()
        ],
        claim_details=[details(1, received_dt=LATER, paid_amt=Decimal(9))],
    )
    assert collect_all_columns(audits.duplicate_fill_claims(spark, source)) == [
        (1, 2, 3, 2, 9)
    ]


def test_orphan_audit_reports_row_counts_and_reasons(spark, tables):
    source = tables(
        claims=[claim(1, "005")],
        claim_details=[details(1, received_dt=LATER)],
        claim_replies=[reply(1, 1), reply(2, None)],
        claim_history=[move(2, None, None)] * 2,
    )
    assert collect_all_columns(audits.orphan_row_audit(spark, source)) == [
        ("claim_details", 1, LATER, "wrong_date", 1),
        ("claim_history", 2, DAY, "unknown_claim", 2),
        ("claim_replies", None, DAY, "null_key", 1),
    ]


def test_refund_reconciliation_reports_each_discrepancy(spark, tables):
    def paid_details(
        received_id: int, amount: int, cash: int, credit: int | None = None
    ) -> dict:
        amounts = {"paid_amt": amount, "monies_paid": cash, "credit_applied": credit}
        return details(
            received_id,
            **{name: value and Decimal(value) for name, value in amounts.items()},
        )

    source = tables(
        claims=[claim(n, "083") for n in (1, 2, 3)],
        claim_details=[
            paid_details(1, 60, 50, 10),
            paid_details(2, 58, 57),
            paid_details(3, 60, 60),
        ],
        claim_replies=[reply(1, 1), reply(2, 2, mra_rfnd_amt=Decimal(55))],
    )
    assert collect_all_columns(audits.refund_reconciliation(spark, source)) == [
        (2, "7", 55, 58, -5, 5, -2, -1),
        (3, "7", None, 60, None, None, 0, 0),
    ]


def test_reports_directory_changes_and_claims_with_invalid_pharmacies(spark, tables):
    pharmacy = {"ncpdp_id": "S", "npi": 900, "store_open_dt": DAY}
    versions = [
        {**pharmacy, "hstry_vrsn_dt": DAY, "dba_name": "Old"},
        {**pharmacy, "hstry_vrsn_dt": LATER, "dba_name": "New", "store_clsr_dt": LATER},
        {**pharmacy, "hstry_vrsn_dt": LATER, "deactvtn_cd": "X"},
    ]
    claims = [claim(day, "005", srvc_dt=date(2026, 3, day)) for day in (7, 8, 11, 12)]
    unmatched_claims = [
        claim(1, "005", srvc_npi_num=None),
        claim(2, "005", srvc_npi_num=1),
    ]
    source = tables(pharmacies=versions, claims=claims + unmatched_claims)
    assert collect_all_columns(pharmacy_directory_changes(spark, source)) == [
        ("S", LATER, "dba_name", DAY, "Old", "New"),
        ("S", LATER, "deactvtn_cd", DAY, None, "X"),
    ]
    problems = values(claim_pharmacy_check(spark, source), "received_id", "problem")
    assert problems == [(1, "no_npi"), (2, "unknown"), (7, "not_open"), (12, "closed")]


def test_aggregates_manufacturer_drug_pairs_and_net_refunds(spark, tables):
    source = tables(
        claims=[
            claim(1, "005"),
            claim(2, "005", src_claim_type_cd="D"),
            claim(3, "005"),
        ],
        claim_details=[
            details(1),
            details(2, sdra_amt=Decimal(10)),
            details(3, mfr_id="X"),
        ],
    )
    pairs_df = manufacturer_drug_pairs(spark, source)
    assert values(
        pairs_df, "sort_no", "mfr_id", "drug_id", "listed", "claim_count"
    ) == [
        (1, "7", "D1", True, 2),
        (2, "23", "D2", True, 0),
        (3, "23", "D3", True, 0),
        (4, "777", "D4", True, 0),
        (5, "X", "D1", False, 1),
    ]
    statement_df = net_refund_statement(spark, source).filter(
        "mfr_id IS DISTINCT FROM 'X'"
    )
    assert collect_all_columns(statement_df) == [
        ("drug", "7", "D1", None, 2, 1, 50),
        ("manufacturer", "7", None, None, 2, 1, 50),
        ("month", "7", "D1", date(2026, 3, 1), 2, 1, 50),
        ("total", None, None, None, 3, 1, 110),
    ]


def test_batch_and_streaming_reports_on_same_claim_history(spark, tables):
    retries = [move(1, "001", "011", NOON + n * MINUTE) for n in (0, 0, 10, 20, 31)]
    events = [*retries, move(1, "051", "020", NOON + 60 * MINUTE), move(3, "051", None)]
    events += [move(2, "001", "011"), move(2, None, "020", NOON + 20 * MINUTE)]
    source = tables(
        claims=[claim(1, "020"), claim(2, "011"), claim(3, "020")], claim_history=events
    )
    one_pm = NOON + 60 * MINUTE
    twelve_twenty = NOON + 20 * MINUTE

    assert collect_all_columns(history.location_transitions(spark, source)) == [
        ("011", "020", 2, 2, 2400, 3600)
    ]
    assert collect_all_columns(history.claim_retry_bursts(spark, source)) == [
        (1, DAY, "001", NOON, twelve_twenty, 3)
    ]
    assert collect_all_columns(history.claim_state_drift(spark, source)) == [
        (2, "011", "020", twelve_twenty, "differs"),
        (3, "020", None, None, "no_history"),
    ]
    assert collect_all_columns(stream_claim_location(spark, source)) == [
        (1, DAY, "020", NOON, one_pm, 6),
        (2, DAY, "020", NOON, twelve_twenty, 2),
    ]
    assert collect_all_columns(stream_hourly_moves(spark, source)) == [
        (NOON, "011", 6, 0),
        (NOON, "020", 1, 1),
        (one_pm, "020", 1, 0),
    ]
