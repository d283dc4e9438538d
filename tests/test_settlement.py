"""Tests of the output files and table updates of the notice, payment, result and bank jobs."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxsettle import Workspace
from rxsettle.operators.layout import LayoutError, names
from rxsettle.plans.exchange import LAYOUT
from rxsettle.plans.notices.export import manufacturer_outbound_export
from rxsettle.plans.operations.partners import partner_layout_export
from rxsettle.plans.operations.settlement_day import StageFailed, settlement_day_run
from rxsettle.plans.payments.holds import held_claim_release
from rxsettle.plans.payments.job import FILE_COLUMNS, PaymentJob, payment_request_job
from rxsettle.plans.results.job import claim_result_job, result_file_manifest
from rxsettle.run import DEFAULT_RUN
from tests import builders as build
from tests.builders import DAY, NEXT_RUN, collect_all_columns, read_parquet_rows, values
from tests.scenario import build_business_day_tables

FILE_SUFFIX = "prod_20260701_063000.parquet"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("day")


@pytest.fixture(scope="module")
def day(spark, folder):
    """Return the workspace after one daily settlement run."""
    source = build.write_tables(folder / "source", **build_business_day_tables())
    settlement_day_run(spark, source, folder)
    return Workspace(spark, source, folder)


def test_claims_transition_according_to_their_message_codes(day):
    assert dict(values(day["claims"], "received_id", "curr_loctn_cd")) == {
        **{1: "020", 2: "070", 3: "020", 4: "011"},
        **{5: "050", 6: "301", 7: "041"},
        **{8: "095", 9: "096", 10: "083", 11: "020", 12: "301"},
    }
    first_notices = dict(values(day["claims"], "received_id", "mrn_process_dt"))
    assert (first_notices[1], first_notices[2], first_notices[11]) == (
        date(2026, 7, 1),
        DAY,
        None,
    )


def test_transitions_preserve_other_columns(spark, day, folder):
    updated_cols = [
        "curr_loctn_cd",
        "mrn_process_dt",
        "update_ts",
        "update_user_id",
        "claim_msg_cd",
    ]
    before_df = spark.read.parquet(str(folder / "source/claims.parquet")).drop(
        *updated_cols
    )
    assert sorted(day["claims"].drop(*updated_cols).collect()) == sorted(
        before_df.collect()
    )


def test_notice_files_are_sorted_and_populated_with_placeholders_when_empty(
    day, folder
):
    rows = read_parquet_rows(folder, f"mfr-7/mrn/D1/R7_D1_MRN_{FILE_SUFFIX}")
    assert list(rows[0]) == names(LAYOUT)
    assert [
        (row["internal_claim_num"], row["srvc_prvdr_id"], row["process_dt"])
        for row in rows
    ] == [
        ("N11", "900", DAY),
        ("N1", "903", date(2026, 7, 1)),
        ("N2", None, DAY),
    ]
    for path in (
        f"mfr-23/mrn/D3/R23_D3_MRN_{FILE_SUFFIX}",
        f"mfr-777/mrn/D4/777_D4_MRN_{FILE_SUFFIX}",
    ):
        [placeholder] = read_parquet_rows(folder, path)
        assert (placeholder["transaction_cd"], placeholder["internal_claim_num"]) == (
            "099",
            "9" * 15,
        )


def test_bank_files_contain_only_due_payments_and_complete_records(day, folder):
    [payment] = read_parquet_rows(
        folder, "payrequest/ready/hub_prod_PaymentRequestData_20260701_063000.parquet"
    )
    assert list(payment) == FILE_COLUMNS and payment["transaction_id"] == "N5"
    [record] = read_parquet_rows(
        folder, "bankfile/ready/hub_prod_BankData_20260701_063000.parquet"
    )
    assert len(record) == 30 and record["payeeid"] == "P1"


def test_invalid_records_are_quarantined(day, folder):
    def read_quarantine(path: str, column: str) -> list:
        return sorted(
            row[column] for row in read_parquet_rows(folder, f"quarantine/{path}/*")
        )

    assert read_quarantine("notice/unaddressed", "received_id") == [4]
    assert read_quarantine("notice/layout", "field_name") == [
        "fill_num",
        "srvc_npi_num",
    ]
    assert read_quarantine("notice/layout", "received_id") == [2, 3]
    assert read_quarantine("result/layout", "received_id") == [9]
    assert read_quarantine("payment/invalid", "received_id") == [7]
    assert read_quarantine("result/layout", "field_name") == ["fill_num"]
    assert read_quarantine("bank/incomplete", "missing_fields") == ["organizationname"]


def test_manifest_matches_written_files(day, folder):
    file_log = day["file_log"].collect()
    assert len({entry.claim_file_metadata_id for entry in file_log}) == len(file_log)
    written_entries = [entry for entry in file_log if entry.file_path]
    assert Counter(entry.claim_file_type_cd for entry in written_entries) == {
        "004": 4,
        "005": 1,
        "006": 1,
        "008": 1,
    }
    for entry in written_entries:
        part_files = (folder / entry.file_path).glob("part-*")
        assert entry.claim_file_size == sum(
            part_file.stat().st_size for part_file in part_files
        )
        assert entry.file_rec_cnt == len(read_parquet_rows(folder, entry.file_path))


def test_history_is_appended_once_and_payment_messages_are_upserted(day):
    appended_df = day["claim_history"].filter("insert_user_id = -1")
    expected = [(1, "051"), (2, "052"), (3, "051"), (5, "201"), (6, "155"), (8, "301")]
    assert values(appended_df, "received_id", "claim_msg_cd") == expected
    assert day["claim_history"].count() == 3 + len(expected)
    assert values(day["claim_messages"], "received_id", "claim_msg_cd") == [
        *expected,
        (9, "310"),
    ]


def test_next_daily_run_sends_only_placeholders(spark, day, output):
    summary_df = settlement_day_run(spark, day, output, NEXT_RUN)
    assert [tuple(row) for row in summary_df.collect()] == [
        ("notice", "done", 4, 0, 4),
        *((stage, "skipped", 0, 0, 0) for stage in ("payment", "result", "bank")),
    ]
    assert not [
        *output.glob("payrequest"),
        *output.glob("bankfile"),
        *output.glob("*/mrr"),
    ]


def test_failed_stage_aborts_daily_run(spark, tables, output, monkeypatch):
    monkeypatch.setattr(PaymentJob, "deliver", lambda job: 1 / 0)
    with pytest.raises(StageFailed) as exc_info:
        settlement_day_run(
            spark,
            tables(ref_codes=[], payee_banks=[build.bank_record(1, "P1")]),
            output,
        )
    assert (exc_info.value.stage, list(exc_info.value.completed)) == (
        "payment",
        ["notice"],
    )
    assert not (output / "bankfile").exists()


@pytest.mark.parametrize("job", [claim_result_job])
def test_strict_job_writes_nothing_on_layout_violation(spark, tables, output, job):
    with pytest.raises(LayoutError, match="fill_num"):
        job(spark, tables(**build_business_day_tables()), output, strict=True)
    assert not output.exists()


def test_strict_job_writes_exact_layout_types(spark, tables, output):
    source = tables(
        claims=[build.claim(1, "083")],
        claim_details=[build.details(1)],
        claim_replies=[build.reply(1, 1)],
    )
    claim_result_job(spark, source, output, strict=True)
    [part_file] = output.glob("mfr-7/mrr/D1/*/part-*")
    assert pq.read_schema(part_file).field("fill_num").type == pa.int8()
    assert pq.read_schema(part_file).field("sdra_amt").type == pa.decimal128(11, 2)


def test_previously_written_result_files_are_not_resent(spark, tables, output):
    source = tables(**build_business_day_tables())
    [entry] = result_file_manifest(spark, source, output).collect()
    assert entry.file_path == f"mfr-7/mrr/D1/R7_D1_MRR_{FILE_SUFFIX}"
    assert (entry.file_rec_cnt, entry.insert_ts) == (2, DEFAULT_RUN.time)
    assert [
        row["internal_claim_num"] for row in read_parquet_rows(output, entry.file_path)
    ] == ["N9", "N8"]
    assert claim_result_job(spark, source, output, NEXT_RUN).count() == 0
    assert Workspace(spark, source, output).claims_at("095", "096").count() == 2


def test_result_job_writes_placeholders_when_enabled(spark, tables, output):
    claim_result_job(
        spark, tables(**build_business_day_tables()), output, placeholders=True
    )
    codes = Counter(
        row["transaction_cd"] for row in read_parquet_rows(output, "mfr-*/mrr/*/*")
    )
    assert codes == {"200": 2, "099": 3}


def test_hold_date_rule_pays_claim_held_by_default_rule(spark, tables):
    decisions_df = payment_request_job(
        spark, tables(**build_business_day_tables()), hold_rule="by_hold_date"
    )
    assert values(decisions_df, "received_id", "payment_state") == [
        (5, "due"),
        (6, "due"),
        (7, "invalid"),
    ]


def test_released_claim_is_stored_as_payable(spark, tables, output):
    source = tables(**build_business_day_tables())
    held_claim_release(spark, source, output)
    assert values(Workspace(spark, source, output).claims_at("041"), "received_id") == [
        5,
        6,
        7,
        12,
    ]


def test_partner_export_applies_schema_and_quarantines_violations(
    spark, tables, output
):
    table_rows = build_business_day_tables()
    table_rows["claim_replies"][1]["mra_rfnd_ts"] = build.NOON
    source = tables(**table_rows)
    profile = collect_all_columns(partner_layout_export(spark, source, output))
    assert Counter(row[0] for row in profile) == {
        "notice": 50,
        "result": 50,
        "payment": 8,
        "bank": 30,
    }
    assert {
        ("notice", "INTERNALCLAIMNUM", 1, "string", 4, 4, 3),
        ("notice", "FILLNUM", 8, "tinyint", 4, 2, 1),
        ("notice", "MRARFNDTS", 40, "timestamp", 4, 0, 0),
        ("result", "MRNPROCESSDT", 3, "date", 1, 1, 1),
        ("payment", "DISBAMT", 7, "decimal(14,2)", 1, 1, 1),
        ("bank", "EFFECTIVEENDDATE", 16, "date", 1, 0, 0),
    } <= set(profile)
    [part_file] = output.glob("mfr-7/mrr/D1/*/part-*")
    assert pq.read_schema(part_file).field("SDRAAMT").type == pa.decimal128(11, 2)
    assert [
        row["MRARFNDTS"].hour for row in read_parquet_rows(output, "mfr-7/mrr/D1/*")
    ] == [16]

    violations = read_parquet_rows(output, "quarantine/*/layout/*")
    assert sorted(
        (row["received_id"], row["field_name"], row["rule"]) for row in violations
    ) == [
        (2, "srvc_npi_num", "null"),
        (3, "fill_num", "range"),
        (9, "fill_num", "range"),
    ]
    transitioned_df = Workspace(spark, source, output)["claims"].filter(
        "claim_msg_cd IS NOT NULL"
    )
    assert values(transitioned_df, "received_id") == [1, 5, 6, 8]


def test_export_normalizes_manufacturer_names_and_prevents_path_traversal(
    spark, tables, output
):
    mfr_names = ["Sud-Est Santé", "SUD EST SANTÉ", "sud est santé", "../../escape"]
    source = tables(
        claims=[
            build.claim(n, "011", srvc_npi_num=npi)
            for n, npi in enumerate([None, 10, 9, 1])
        ],
        claim_details=[
            build.details(n, mfr_name=name) for n, name in enumerate(mfr_names)
        ],
    )
    manufacturer_outbound_export(spark, source, output)
    rows = read_parquet_rows(
        output, f"sud_est_santé-7/mrn/outbound/7_D1_MRN_{FILE_SUFFIX}"
    )
    assert [row["srvc_npi_num"] for row in rows] == [9, 10, None]
    assert len(read_parquet_rows(output, "*/mrn/outbound/*")) == 4


def test_large_output_is_sorted_across_part_files(spark, tables, output, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    source = tables(
        claims=[
            build.claim(n, "083", srvc_npi_num=n * 7919 % 1000) for n in range(400)
        ],
        claim_details=[build.details(n) for n in range(400)],
        claim_replies=[build.reply(n, n) for n in range(400)],
    )
    [entry] = result_file_manifest(spark, source, output).collect()
    pharmacy_ids = [
        row["srvc_prvdr_id"] for row in read_parquet_rows(output, entry.file_path)
    ]
    assert len(list((output / entry.file_path).glob("part-*"))) == 8
    assert pharmacy_ids == sorted(pharmacy_ids) and entry.file_rec_cnt == 400
