"""Test the output tables, reports and persisted state of the ingestion jobs."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxsettle import Workspace
from rxsettle.functions.text import ALPHANUMERIC_PATTERN
from rxsettle.plans.intake.final_action import landing_final_action_merge
from rxsettle.plans.intake.fixed_width import fixed_width_claim_load
from rxsettle.plans.intake.ingest import claim_file_ingest
from rxsettle.plans.intake.record_load import claim_record_load
from rxsettle.plans.intake.reports import landing_file_gate
from rxsettle.plans.intake.screening import landing_quarantine
from rxsettle.plans.messages.queue import claim_message_consume, claim_message_publish
from rxsettle.plans.payments.feedback import feedback_file_load
from rxsettle.plans.pharmacies.directory import pharmacy_directory_snapshot
from rxsettle.plans.prices.negotiated import price_file_load
from rxsettle.run import DEFAULT_RUN
from rxsettle.sources.fixed_width import FixedWidthField
from rxsettle.sources.landing import (
    CLAIM_FILE_SCHEMA,
    read_claim_files,
    read_text_files,
)
from rxsettle.sources.messages import MESSAGE_KEYS
from tests import builders as build
from tests.builders import (
    CLAIM_FILE,
    NEXT_RUN,
    read_csv_rows,
    read_parquet_rows,
    record,
    build_landed_lines,
    values,
)


def read_ledger_statuses(output, job_name: str) -> dict[str, str]:
    entries = read_parquet_rows(output, f"tables/{job_name}_files/*")
    statuses = {entry["file_name"]: entry["status"] for entry in entries}
    assert len(statuses) == len(entries)
    return statuses


@pytest.fixture
def landing(tables):
    return tables(
        claims=[build.claim(100, "005")],
        claim_landing=[
            record(1, err_cd1="W1"),
            record(2, clm_cntl_num="C1"),
            record(3, prscrbr_id=' "odd", '),
            record(1, "misnamed"),
        ],
    )


def test_ingest_accounts_for_every_record(spark, landing, output):
    claim_file_ingest(spark, landing, output)

    [loaded] = read_parquet_rows(output, "tables/ingested_claims/*")
    [warning] = read_parquet_rows(output, "tables/ingested_claim_errors/*")
    [message] = read_parquet_rows(output, "tables/ingest_outbox/*")
    assert (
        loaded["received_id"] == warning["received_id"] == 101
        and warning["err_cd1"] == "W1"
    )
    assert list(json.loads(message["body"])) == MESSAGE_KEYS
    assert [row["row_no"] for row in read_csv_rows(output, "duplicates/*")] == ["2"]
    assert [row["prscrbr_id"] for row in read_csv_rows(output, "special_chars/*")] == [
        ' "odd", '
    ]
    assert read_ledger_statuses(output, "claim_ingest") == {
        CLAIM_FILE: "completed",
        "misnamed": "rejected",
    }


def test_ingest_loads_only_new_files_and_continues_id_sequence(
    spark, landing, tables, output
):
    claim_file_ingest(spark, landing, output)
    tables(claim_landing=[record(n, "HUB_A") for n in range(1, 26)])
    assert values(
        claim_file_ingest(spark, landing, output, NEXT_RUN), "received_id"
    ) == list(range(104, 129))
    outbox_keys = [
        (row["batch_no"], row["entry_id"])
        for row in read_parquet_rows(output, "tables/ingest_outbox/*")
    ]
    assert (
        len(set(outbox_keys)) == 26
        and len({entry_id for _, entry_id in outbox_keys}) == 10
    )


def test_quarantine_and_file_validation_persist_rejected_input(spark, landing, output):
    landing_quarantine(spark, landing, output)
    for reason in ("duplicate", "special_char", "unknown_source"):
        [rejected_row] = read_parquet_rows(
            output, f"tables/landing_quarantine/*/reason={reason}"
        )
        assert rejected_row["dos"] == "20260308"
    landing_file_gate(spark, landing, output)
    assert [row["file_name"] for row in read_csv_rows(output, "error/*")] == [
        "misnamed"
    ]


def test_record_load_adds_audit_columns_and_loads_a_file_once(spark, landing, output):
    claim_record_load(spark, landing, output)
    assert claim_record_load(spark, landing, output, NEXT_RUN).count() == 0
    stored = read_parquet_rows(output, "tables/loaded_claims/*")
    assert [(row["insert_user_id"], row["update_ts"]) for row in stored] == [
        (1, DEFAULT_RUN.time)
    ] * 3
    assert read_ledger_statuses(output, "record_load") == {
        CLAIM_FILE: "completed",
        "misnamed": "rejected",
    }


def test_late_arriving_file_does_not_restore_or_double_count_fills(
    spark, tables, output
):
    fill_fields = {"cardhldr_id": "H", "fill_num": "1"}
    source = tables(
        claim_landing=[
            record(1, "b", pres_srvc_ref_no="gone", adjstmt_dltn_cd="D", **fill_fields),
            record(2, "b", pres_srvc_ref_no="kept", **fill_fields),
        ]
    )
    landing_final_action_merge(spark, source, output)
    tables(
        claim_landing=[
            record(n, "a", pres_srvc_ref_no=rx, **fill_fields)
            for n, rx in enumerate(["gone", "kept"])
        ]
    )
    active_df = landing_final_action_merge(spark, source, output, NEXT_RUN)
    assert values(active_df, "pres_srvc_ref_no", "file_name", "record_count") == [
        ("kept", "b", 2)
    ]


def test_fixed_width_load_accepts_custom_layout_and_reports_full_duplicate_groups(
    spark, tables, output
):
    layout = [
        FixedWidthField("claim_control_no", 4),
        FixedWidthField("amount", 4, "decimal", 2),
    ]
    source = tables(
        landed_lines=build_landed_lines(
            "claim", "f", "A   0150", "A   0250", "B-1 0100", "C   x"
        )
    )
    loaded_df = fixed_width_claim_load(
        spark, source, output, layout=layout, allowed=ALPHANUMERIC_PATTERN
    )
    assert values(loaded_df, "line_no", "amount") == [(1, Decimal("1.5"))]
    assert len(read_parquet_rows(output, "tables/fixed_width_claims/*")) == 1
    assert [row["line_no"] for row in read_csv_rows(output, "duplicates/*")] == [
        "1",
        "2",
    ]
    assert [row["line_no"] for row in read_csv_rows(output, "special_chars/*")] == ["3"]
    assert [
        row["body"] for row in read_parquet_rows(output, "quarantine/*/unparsable/*")
    ] == ["C   x"]
    assert read_ledger_statuses(output, "fixed_width_load") == {"f": "completed"}


def test_invalid_or_older_price_file_leaves_prices_unchanged(spark, tables, output):
    source = tables(
        landed_lines=build_landed_lines(
            "price", "2.psv", "header", build.build_price_line()
        )
    )
    price_file_load(spark, source, output)
    tables(
        landed_lines=build_landed_lines(
            "price", "1.psv", "header", build.build_price_line()
        )
        + build_landed_lines(
            "price", "3.psv", "header", build.build_price_line(), "cut|line"
        )
        + build_landed_lines("price", "4.txt", "header", build.build_price_line())
    )
    assert values(price_file_load(spark, source, output, NEXT_RUN), "file_name") == [
        "2.psv"
    ]
    assert read_ledger_statuses(output, "price_load") == {
        "1.psv": "completed",
        "2.psv": "completed",
        "3.psv": "failed",
    }


def test_snapshot_is_overwritten_unless_source_is_empty(spark, output):
    def build_source(*ids: str) -> dict:
        return {
            "pharmacies": build.create_dataframe(
                spark, "ncpdp_id string", [(n,) for n in ids]
            )
        }

    snapshot_table = Workspace(spark, {}, output).table(
        "pharmacy_directory", "ncpdp_id string"
    )
    pharmacy_directory_snapshot(spark, build_source("old"), output)
    assert (
        pharmacy_directory_snapshot(spark, build_source(), output, NEXT_RUN).count()
        == 0
    )
    assert values(snapshot_table.read(), "ncpdp_id") == ["old"]
    pharmacy_directory_snapshot(spark, build_source("new", "new"), output, NEXT_RUN)
    assert values(snapshot_table.read(), "ncpdp_id") == ["new", "new"]


def test_feedback_load_appends_known_payees_and_reports_unknown_payees(
    spark, tables, output
):
    source = tables(
        payee_banks=[build.bank_record(1, "P1"), build.bank_record(2, "P1")],
        bank_feedback=[build.hold("P0", None, None)],
        landed_lines=build_landed_lines(
            "feedback", build.FEEDBACK_FILE, "header", "P1,closed", "P9,closed"
        )
        + build_landed_lines("feedback", "misnamed.csv", "header", "P1,closed"),
    )
    feedback_file_load(spark, source, output)
    feedback_file_load(spark, source, output, NEXT_RUN)
    assert values(Workspace(spark, source, output)["bank_feedback"], "payee_id") == [
        "P0",
        "P1",
    ]
    invalid_rows = read_csv_rows(output, f"invalid/*/file_name={build.FEEDBACK_FILE}")
    assert [row["payee_id"] for row in invalid_rows] == ["P9"]
    assert read_ledger_statuses(output, "feedback_load")["misnamed.csv"] == "rejected"


def test_published_messages_are_batched_and_round_trip(spark, tables, output):
    claims = [
        build.claim(n, "005", internal_claim_num=f'"é{n}' if n else None)
        for n in range(23)
    ]
    source = tables(claims=claims)
    messages = claim_message_publish(spark, source, output).collect()
    assert {(m.batch_no, m.entry_id) for m in messages} == {
        (n // 10 + 1, f"msg-{n % 10 + 1}") for n in range(23)
    }
    assert all(
        set(json.loads(m.body)) == {"received_id", "received_dt", "internal_claim_num"}
        for m in messages
    )

    tables(
        landed_lines=[
            row
            for m in messages
            for row in build_landed_lines("queue", f"m{m.received_id}", m.body)
        ]
    )
    decoded_df = claim_message_consume(spark, source, output)
    assert set(
        values(decoded_df, "received_id", "received_dt", "internal_claim_num")
    ) == {
        (str(claim["received_id"]), "2026-03-08", claim["internal_claim_num"])
        for claim in claims
    }


def test_message_upsert_keeps_latest_valid_delivery(spark, tables, output):
    bodies = ['{"dos": "first"}', '{"dos": "second"}', '{"dos": "cut']
    first_a, second_a, truncated_a = build_landed_lines("queue", "a", *bodies)
    first_b, second_b, _ = build_landed_lines("queue", "b", *bodies)
    source = tables(landed_lines=[first_a, truncated_a, second_b])
    claim_message_consume(spark, source, output)
    tables(landed_lines=[second_a, first_b])
    assert values(claim_message_consume(spark, source, output, NEXT_RUN), "dos") == [
        "second",
        "second",
    ]
    assert [
        row["body"] for row in read_parquet_rows(output, "quarantine/*/undecodable/*")
    ] == [bodies[2]]
    assert len(read_parquet_rows(output, "tables/acknowledged/*")) == 5


def test_row_numbers_are_sequential_across_file_splits(spark, configured, tmp_path):
    configured({"spark.sql.files.maxPartitionBytes": "700"})
    input_table = pa.table({"QTY_DSPNSD": range(300), "CLM_CNTL_NUM": ["C"] * 300})
    pq.write_table(input_table, tmp_path / CLAIM_FILE, row_group_size=40)
    schema = CLAIM_FILE_SCHEMA.replace("qty_dspnsd string", "qty_dspnsd bigint")
    records_df = read_claim_files(spark, str(tmp_path), schema)
    assert values(records_df, "file_name", "row_no", "qty_dspnsd", "clm_cntl_num") == [
        (CLAIM_FILE, n + 1, str(n), "C") for n in range(300)
    ]


def test_line_numbers_are_sequential_across_file_splits(spark, configured, tmp_path):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a b+c.txt": [f"line {n}" if n % 7 else "" for n in range(400)],
        "d.txt": ["only", "é"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    lines_df = read_text_files(spark, str(tmp_path), "claim")
    assert values(lines_df, "file_name", "line_no", "body") == [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
