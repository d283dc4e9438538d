"""Tests of the reports on landed files, with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from rxsettle.plans.intake import reports
from rxsettle.plans.intake.fixed_width import (
    fixed_width_claim_load,
    fixed_width_rejects,
)
from rxsettle.plans.intake.record_load import claim_length_check
from rxsettle.plans.payments.feedback import feedback_rejects
from rxsettle.plans.prices.negotiated import price_file_changes, price_file_faults
from rxsettle.streaming.intake import stream_message_decode
from tests import builders as build
from tests.builders import (
    CLAIM_FILE,
    collect_all_columns,
    build_price_line,
    record,
    build_landed_lines,
    values,
)


def test_fixed_width_fields_are_parsed_at_layout_offsets(spark, tables):
    def build_line(
        service_date: str = "20260308", control_no: str = "C1", holder_id: str = "H1"
    ) -> str:
        prefix = f"DET0000007   {service_date}".ljust(186) + "0000030500" + "030"
        return prefix.ljust(245) + control_no.ljust(40) + holder_id

    lines = [
        build_line(),
        build_line(),
        build_line("20260230", "C2"),
        build_line(control_no="C3", holder_id="H_3"),
        None,
    ]
    source = tables(landed_lines=build_landed_lines("claim", "f", *lines))
    loaded_df = fixed_width_claim_load(spark, source)
    assert values(
        loaded_df, "sequence_no", "qty_dispensed", "days_supply", "card_holder_id"
    ) == [(7, Decimal("30.5"), 30, "H1")]
    assert values(
        fixed_width_rejects(spark, source), "line_no", "reason", "field_name"
    ) == [
        (2, "duplicate", "claim_control_no"),
        (3, "unparsable", "date_of_service"),
        (4, "special_char", "card_holder_id"),
        (5, "unparsable", "date_of_service"),
    ]


def test_length_check_flags_values_one_character_over_limit(spark, tables):
    records = [
        record(1, cardhldr_id=f" {'x' * 255} "),
        record(2, cardhldr_id="x" * 256),
    ]
    source = tables(claim_landing=[*records, record(3, pde_rcvd_tm="1234567")])
    assert collect_all_columns(claim_length_check(spark, source)) == [
        (CLAIM_FILE, "card_holder_id", "length", 1, 3),
        (CLAIM_FILE, "pde_rcvd_tm", "length", 1, 3),
    ]


def test_character_profile_applies_both_rules(spark, tables):
    texts = [None, "", "  ", "a.b", "né", "ok"]
    source = tables(
        claim_landing=[record(n, "f", rec_type=text) for n, text in enumerate(texts)]
    )
    profile = collect_all_columns(reports.landing_character_profile(spark, source))
    assert len(profile) == 33
    assert ("f", "rec_type", 6, 1, 2, 1, 3, 3) in profile
    assert ("f", "fill_num", 6, 6, 0, 0, 0, None) in profile


def test_detects_duplicates_across_files(spark, tables):
    null_key_records = [record(n, "a", clm_cntl_num=None) for n in (8, 9)]
    records = [
        record(1, "a", pde_rcvd_dt="2"),
        record(1, "b"),
        record(1, "c"),
        record(2, "c"),
    ]
    duplicates_df = reports.landing_duplicate_groups(
        spark, tables(claim_landing=records + null_key_records)
    )
    assert collect_all_columns(duplicates_df) == [
        ("a", 1, "C1", 3, 3, False, False),
        ("b", 1, "C1", 3, 3, True, True),
        ("c", 1, "C1", 3, 3, False, True),
    ]


def test_warning_codes_are_unpivoted_to_rows(spark, tables):
    records = [
        record(1, "f", err_cd1=" W1", err_cd2=" ", err_cd10="W1", err_rec_cnt="02"),
        record(2, "f", err_cd3="W2", err_rec_cnt="x"),
        record(3, "f", err_rec_cnt="1"),
    ]
    assert collect_all_columns(
        reports.landing_error_codes(spark, tables(claim_landing=records))
    ) == [
        ("f", 1, 1, "C1", "W1", 2, 2, True),
        ("f", 1, 10, "C1", "W1", 2, 2, True),
        ("f", 2, 3, "C2", "W2", 1, None, False),
    ]


def test_resent_record_references_first_claim_with_same_control_number(spark, tables):
    numbers = {4: "C1 ", 5: "C1", 6: "c2", 7: ""}
    source = tables(
        claims=[
            build.claim(n, "020", claim_control_num=number)
            for n, number in numbers.items()
        ],
        claim_landing=[
            record(1, "f"),
            record(2, "f"),
            record(3, "f", clm_cntl_num=" "),
        ],
    )
    assert collect_all_columns(reports.landing_resent_claims(spark, source)) == [
        ("f", 1, "C1", 2, 4, "N4", "020")
    ]


def test_arrivals_are_grouped_by_eastern_time_date(spark, tables):
    # Daylight saving time starts at 07:00 UTC on this date.
    records = [record(n, f"f{n}", landed_ts=datetime(2026, 3, 8, n)) for n in (4, 5, 7)]
    assert collect_all_columns(
        reports.arrivals_by_eastern_day(spark, tables(claim_landing=records))
    ) == [
        (
            "parquet",
            date(2026, 3, 7),
            1,
            1,
            datetime(2026, 3, 7, 23),
            datetime(2026, 3, 7, 23),
        ),
        (
            "parquet",
            date(2026, 3, 8),
            2,
            2,
            datetime(2026, 3, 8, 0),
            datetime(2026, 3, 8, 3),
        ),
    ]


def test_pharmacy_is_heavy_hitter_at_one_percent_of_records(spark, tables):
    senders = ["A", " A", "A ", "B", " ", None, *map(str, range(296))]
    source = tables(
        claim_landing=[record(n, srvc_prov_id=name) for n, name in enumerate(senders)]
    )
    assert collect_all_columns(reports.approx_heavy_pharmacies(spark, source)) == [
        ("A", 3, 300)
    ]


def test_feedback_for_unknown_payees_is_rejected(spark, tables):
    lines = [
        "header",
        "P1,known",
        'p1,"closed, sorry",,,,3/8/2026,2/30/2026',
        "",
        ",nameless",
    ]
    source = tables(
        payee_banks=[build.bank_record(1, "P1"), build.bank_record(2, None)],
        landed_lines=build_landed_lines("feedback", build.FEEDBACK_FILE, *lines),
    )
    rejects = values(
        feedback_rejects(spark, source),
        "line_no",
        "reason_txt",
        "hold_dt",
        "release_dt",
    )
    assert rejects == [
        (3, "closed, sorry", date(2026, 3, 8), None),
        (5, "nameless", None, None),
    ]


def test_price_files_are_compared_with_previous_valid_file(spark, tables):
    old_lines = [build_price_line(ndc_cd=code) for code in "123"]
    new_lines = [
        build_price_line(mfp_per_unit="1.50"),
        build_price_line(ndc_cd="2", mfp_per_unit="2"),
    ]
    source = tables(
        landed_lines=build_landed_lines("price", "a.psv", "header", *old_lines)
        + build_landed_lines(
            "price", "b.psv", "header", "cut|line", build_price_line(mfp_end_dt="soon")
        )
        + build_landed_lines(
            "price", "c.psv", "header", *new_lines, build_price_line(ndc_cd="4")
        )
    )
    changes_df = price_file_changes(spark, source)
    assert values(
        changes_df, "file_name", "ndc_cd", "change_kind", "old_per_unit", "new_per_unit"
    ) == [
        ("c.psv", "00000000002", "changed", 1.5, 2),
        ("c.psv", "00000000003", "removed", 1.5, None),
        ("c.psv", "00000000004", "added", None, 1.5),
    ]
    assert values(
        price_file_faults(spark, source), "file_name", "line_no", "faulty_field"
    ) == [
        ("b.psv", 2, "field_count"),
        ("b.psv", 3, "mfp_end_dt"),
    ]


def test_message_body_must_be_single_json_object(spark, tables):
    bodies = [
        '{"received_id": 7, "clm_cntl_num": " \\u00e9"}',
        "{}",
        " ",
        "[{}]",
        "{} {}",
    ]
    decoded_df = stream_message_decode(
        spark, tables(landed_lines=build_landed_lines("queue", "m", *bodies))
    )
    assert values(
        decoded_df, "delivery_no", "outcome", "received_id", "clm_cntl_num"
    ) == [
        (1, "decoded", "7", " é"),
        (2, "decoded", None, None),
        (3, "empty", None, None),
        (4, "malformed", None, None),
        (5, "malformed", None, None),
    ]
