"""Streaming tests with out-of-order input in multiple batches and a fault injected per write."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxsettle import Workspace
from rxsettle.run import DEFAULT_RUN
from rxsettle.sources.schemas import LANDING_FIELDS, text_columns
from rxsettle.streaming import runner, sql
from rxsettle.streaming.banks import stream_bank_table, stream_payee_holds
from rxsettle.streaming.intake import (
    ingest_claim_stream,
    stream_claim_folder,
    stream_message_decode,
)
from rxsettle.streaming.moves import (
    stream_claim_location,
    stream_hourly_moves,
    stream_notice_reply_match,
    stream_resolution_dedupe,
)
from rxsettle.streaming.runner import INTERVAL_SETTING, stream_table
from tests import builders as build
from tests.awkward import EdgeCaseTables
from tests.builders import read_parquet_rows, values
from tests.comparison import assert_matches_sql
from tests.faults import inject_write_faults, retry_on_injected_fault

STREAMS = {
    stream_message_decode: (sql.DECODED_DELIVERIES, ["landed_lines"]),
    stream_payee_holds: (sql.PAYEE_HOLDS, ["landed_lines"]),
    stream_claim_location: (sql.CLAIM_LOCATIONS, ["claim_history"]),
    stream_hourly_moves: (sql.HOURLY_MOVES, ["claim_history"]),
    stream_notice_reply_match: (sql.NOTICE_REPLIES, ["claim_history", "claim_replies"]),
}


@pytest.fixture(autouse=True)
def unreliable_output(monkeypatch, output):
    inject_write_faults(monkeypatch, output / "tables")


@pytest.mark.parametrize("stream", STREAMS)
def test_final_result_is_independent_of_batch_boundaries(spark, tables, output, stream):
    reference_sql, stream_inputs = STREAMS[stream]
    table_rows = EdgeCaseTables(seed=2).rows()
    source = tables(
        **{name: rows for name, rows in table_rows.items() if name not in stream_inputs}
    )
    for name in stream_inputs:
        random.Random(0).shuffle(table_rows[name])
    for batch_index in range(2):
        tables(**{name: table_rows[name][batch_index::2] for name in stream_inputs})
        result_df = retry_on_injected_fault(lambda: stream(spark, source, output))
    assert_matches_sql(result_df, source, reference_sql)


def test_resolutions_are_deduplicated_across_batches(spark, tables, output):
    claims = [
        build.claim(1, "070"),
        build.claim(2, "070", internal_claim_num="N1"),
        build.claim(3, "070"),
    ]
    source = tables(claims=claims)
    for received_ids in ([2, 2], [1, 2, 3, 4]):
        tables(claim_history=[build.move(n, "052", "070") for n in received_ids])
        outbox_df = retry_on_injected_fault(
            lambda: stream_resolution_dedupe(spark, source, output)
        )
    assert values(outbox_df, "dedupe_id", "received_id") == [
        ("N1-001", 2),
        ("N3-001", 3),
    ]


def test_late_bank_changes_are_exported_in_their_own_batch(spark, tables, output):
    batches = [
        [build.bank_record(1, "P1")],
        [build.bank_record(2, "P2", refresh_ts=None), build.bank_record(3, None)],
    ]
    for changes in batches:
        source = tables(payee_banks=changes)
        journal_df = retry_on_injected_fault(
            lambda: stream_bank_table(spark, source, output)
        )
    assert values(journal_df, "bank_file_dtl_id", "outcome", "batch_no") == [
        (1, "exported", 0),
        (2, "exported", 1),
        (3, "quarantined", 1),
    ]
    assert [
        row["payeeid"] for row in read_parquet_rows(output, "bankfile/ready/hub*")
    ] == ["P1", "P2"]
    assert [
        row["file_rec_cnt"] for row in read_parquet_rows(output, "tables/file_log/0*")
    ] == [1, 1]


def test_received_id_sequence_continues_across_batches(spark, tables, output, tmp_path):
    source = tables(claims=[build.claim(10, "005")])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = {"VMS_1.parquet": ["A", "A", "B"], "HUB_2.parquet": ["é", "A"]}
    for name, control_numbers in files.items():
        records = [
            {"clm_cntl_num": number, "dos": "20260308"} for number in control_numbers
        ]
        schema = build.arrow_schema(text_columns(LANDING_FIELDS))
        pq.write_table(pa.Table.from_pylist(records, schema), landing_dir / name)
        ingested_df = retry_on_injected_fault(
            lambda: stream_claim_folder(spark, source, str(landing_dir), output)
        )
    assert values(ingested_df, "received_id", "file_name", "row_no", "dos") == [
        (11, "VMS_1.parquet", 1, date(2026, 3, 8)),
        (13, "VMS_1.parquet", 3, date(2026, 3, 8)),
        (15, "HUB_2.parquet", 2, date(2026, 3, 8)),
    ]
    rejected_rows = read_parquet_rows(output, "quarantine/claim_ingest/refused/*")
    assert [row["reason"] for row in rejected_rows] == ["duplicate", "special_char"]


def test_streamed_ids_preserve_row_number_gaps(spark, tables):
    positions = [(3, "HUB_a"), (9, "HUB_a"), (2, "HUB_b")]
    source = tables(claim_landing=[build.record(*position) for position in positions])
    stream_df = stream_table(spark, source, "claim_landing")
    ingested_df = ingest_claim_stream(Workspace(spark, source), stream_df)
    assert values(ingested_df, "received_id", "row_no") == [(1, 3), (7, 9), (8, 2)]


def test_late_rows_of_already_ingested_file_are_quarantined(spark, tables, output):
    for row_numbers in ([1, 2], [3, 4], [1, 2]):
        source = tables(claim_landing=[build.record(n) for n in row_numbers])
        workspace = Workspace(spark, source, output)
        stream_df = stream_table(spark, source, "claim_landing")
        ingested_df = retry_on_injected_fault(
            lambda: ingest_claim_stream(workspace, stream_df)
        )
    assert values(ingested_df, "row_no") == [1, 2]
    rejected_rows = read_parquet_rows(output, "quarantine/claim_ingest/refused/*")
    assert sorted((row["row_no"], row["reason"]) for row in rejected_rows) == [
        (3, "changed_file"),
        (4, "changed_file"),
    ]


def test_batch_after_midnight_uses_new_received_date(spark, tables, tmp_path):
    times = iter(
        [
            datetime(2026, 7, 2, 3, 59, tzinfo=UTC),
            datetime(2026, 7, 2, 4, 1, tzinfo=UTC),
        ]
    )
    (tmp_path / "landing").mkdir()
    for name in ("HUB_1.parquet", "HUB_2.parquet"):
        pq.write_table(pa.table({"clm_cntl_num": ["A"]}), tmp_path / "landing" / name)
    landing_dir = str(tmp_path / "landing")
    output = tmp_path / "reliable"
    stream_claim_folder(
        spark, tables(), landing_dir, output, files_per_batch=1, clock=times.__next__
    )
    stored_rows = read_parquet_rows(output, "tables/ingested_claims/*")
    assert [(row["received_dt"], row["internal_claim_num"]) for row in stored_rows] == [
        (date(2026, 7, 1), "40-2026182-00-000-001"),
        (date(2026, 7, 2), "40-2026183-00-000-002"),
    ]


def test_run_time_advances_by_elapsed_time_since_stream_start(
    spark, configured, monkeypatch
):
    configured({INTERVAL_SETTING: "1 minute"})
    monkeypatch.setattr(
        runner, "time", SimpleNamespace(monotonic=iter([5, 86_405]).__next__)
    )
    assert runner.make_run_factory(spark, DEFAULT_RUN)() == build.NEXT_RUN


def corrupt_files(output, pattern: str) -> None:
    """Deliberately corrupt stored files, so that any read of them fails the test."""
    part_files = list(output.glob(f"tables/{pattern}/part-*"))
    assert part_files
    for part_file in part_files:
        part_file.write_text("made up, and not Parquet")


def test_reply_batch_reads_only_nearby_week_partitions(spark, tables, tmp_path):
    output = tmp_path / "reliable"
    old_notice_ts = build.NOON - timedelta(days=60)
    stream_notice_reply_match(
        spark,
        tables(claim_history=[build.move(1, "051", "020", old_notice_ts)]),
        output,
    )
    corrupt_files(output, "notice_reply_events/*/week=*")
    stream_notice_reply_match(
        spark, tables(claim_history=[build.move(1, "051", "020")]), output
    )
    reply_times = [build.NOON + timedelta(days=14, seconds=delay) for delay in (0, 1)]
    source = tables(
        claim_replies=[
            build.reply(n, 1, insert_ts=ts) for n, ts in enumerate(reply_times)
        ]
    )
    matched_df = stream_notice_reply_match(spark, source, output)
    assert values(matched_df, "notice_ts", "reply_count", "status") == [
        (old_notice_ts, 0, "overdue"),
        (build.NOON, 1, "answered"),
    ]


def test_resolution_batch_reads_only_matching_outbox_buckets(spark, tables, tmp_path):
    output = tmp_path / "reliable"
    source = tables(claims=[build.claim(n, "070") for n in (1, 2)])
    stream_resolution_dedupe(
        spark, tables(claim_history=[build.move(1, "052", "070")]), output
    )
    corrupt_files(output, "resolution_events/*/bucket=*")
    tables(claim_history=[build.move(2, "052", "070")])
    stream_resolution_dedupe(spark, source, output)
    [event] = read_parquet_rows(output, "tables/resolution_events/*-00000001/*")
    assert event["dedupe_id"] == "N2-001"


def test_stream_with_trigger_interval_runs_until_stopped(spark, tables, configured):
    configured({INTERVAL_SETTING: "100 milliseconds"})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_message_decode, spark, tables())
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for message_id in ("first", "second"):
                tables(landed_lines=build.build_landed_lines("queue", message_id, "{}"))
                # The first call may return based on a directory listing that predates the new file.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "message_id") == ["first", "second"]
