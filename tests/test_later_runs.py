"""Test incremental runs that reuse an output directory as the source data changes."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rxsettle import Run, Workspace
from rxsettle.job import Job
from rxsettle.plans.intake.ingest import ClaimIngest, claim_file_ingest
from rxsettle.plans.intake.intake import claim_intake_job
from rxsettle.plans.intake.reports import landing_resent_claims
from rxsettle.plans.operations import settlement_day
from rxsettle.plans.operations.progress import landed_file_status
from rxsettle.plans.prices.negotiated import price_file_load
from rxsettle.run import DEFAULT_RUN
from rxsettle.sinks.file_ledger import FileLedger
from tests import builders as build
from tests.builders import (
    DAY,
    NEXT_RUN,
    collect_all_columns,
    claim,
    read_parquet_rows,
    record,
    build_landed_lines,
    values,
)
from tests.comparison import get_executed_plan


def list_price(amount: int, ndc: str = "00000000001") -> dict:
    return {
        "ndc_cd": ndc,
        "ndc_rec_cd": "Q01",
        "ndc_price_dt": DAY,
        "ndc_unit_amt": Decimal(amount),
    }


def build_input_batch(n: int) -> dict[str, list[dict]]:
    """Build input rows for every ingestion job, tagged with batch number ``n``."""
    tag = str(n)
    feedback_file = build.FEEDBACK_FILE.replace("120000", f"12000{n}")
    return {
        "claims": [claim(n, "005", internal_claim_num=tag)],
        "claim_landing": [
            record(1, tag, cardhldr_id=tag, pres_srvc_ref_no="R", fill_num="1")
        ],
        "pharmacies": [{"ncpdp_id": tag}],
        "ndc_prices": [list_price(n)],
        "payee_banks": [build.bank_record(n, tag)],
        "landed_lines": build_landed_lines(
            "price", f"{n}.psv", "header", build.build_price_line(drug_id=tag)
        )
        + build_landed_lines("feedback", feedback_file, "header", f"{n},closed")
        + build_landed_lines("claim", tag, build.build_claim_line(claim_control_no=tag))
        + build_landed_lines("queue", tag, "{}"),
    }


def test_corrected_files_load_once_and_completed_files_are_skipped(
    spark, tmp_path, output
):
    records = [record(1, "HUB_a"), record(2, "HUB_a", fill_num="!"), record(1, "NEW_a")]
    valid_lines = build_landed_lines(
        "price", "1.psv", "header", build.build_price_line()
    )
    invalid_lines = build_landed_lines(
        "price", "1.psv", "header", build.build_price_line(mfp_per_unit="1,5")
    )
    codes = build.build_code_rows({"data_source": {"HUB": "4", "NEW": "6"}})
    initial_source = build.write_tables(
        tmp_path / "1", claim_landing=records, landed_lines=invalid_lines
    )
    fixed_source = build.write_tables(
        tmp_path / "2", claim_landing=records, landed_lines=valid_lines, ref_codes=codes
    )
    for day, source in enumerate(
        [initial_source, initial_source, fixed_source, fixed_source]
    ):
        paths_before = sorted(output.glob("tables/*/*"))
        for job in (claim_file_ingest, price_file_load):
            job(spark, source, output, Run(DEFAULT_RUN.time + timedelta(days=day)))
        assert (sorted(output.glob("tables/*/*")) == paths_before) == (day in (1, 3))
    corrected_at = DEFAULT_RUN.time + timedelta(days=2)
    assert collect_all_columns(landed_file_status(spark, fixed_source, output)) == [
        ("parquet", "HUB_a", "completed", DEFAULT_RUN.time, 1, 1),
        ("parquet", "NEW_a", "completed", corrected_at, 1, 3),
        ("price", "1.psv", "completed", corrected_at, 1, None),
    ]
    assert len(read_parquet_rows(output, "tables/ingest_outbox/*")) == 2


def test_ingested_claims_are_visible_to_downstream_jobs(spark, tables, output):
    fields = {"srvc_prov_id_qlfr": "07", "srvc_prov_id": " 123", "qty_dspnsd": "1500"}
    records = [record(1, "HUB_misnamed"), record(1, fill_num="!"), record(2, **fields)]
    source = tables(claims=[claim(10, "020")], claim_landing=records)
    columns = "received_id internal_claim_num curr_loctn_cd ncpdp_id quantity_dispensed".split()
    for _ in range(2):
        assert values(claim_intake_job(spark, source, output), *columns) == [
            (10, "N10", "020", None, 30),
            (12, "40-2026182-00-000-012", "005", "0000123", 1.5),
        ]
    [message] = read_parquet_rows(output, "tables/claim_outbox/*")
    assert json.loads(message["body"])["received_id"] == 12
    resent_df = landing_resent_claims(spark, Workspace(spark, source, output))
    assert values(resent_df, "row_no", "received_id") == [(2, 12)]


def test_completed_file_with_changed_values_and_same_row_numbers_is_quarantined(
    spark, tmp_path, output
):
    for day, card_holder_id in enumerate(["first", "first", "second"]):
        records = [record(1, cardhldr_id=card_holder_id)]
        source = build.write_tables(tmp_path / f"day-{day}", claim_landing=records)
        claim_file_ingest(
            spark, source, str(output), Run(DEFAULT_RUN.time + timedelta(days=day))
        )
    ledger = FileLedger(ClaimIngest(Workspace(spark, source, str(output)), DEFAULT_RUN))
    assert values(ledger.table.read(), "status") == ["changed_file", "completed"]
    rejected_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(output / "quarantine")
    )
    assert values(rejected_df, "cardhldr_id", "reason") == [("second", "changed_file")]


def test_daily_run_materializes_prior_upserts_once_for_all_stages(
    spark, tables, output, monkeypatch
):
    source = tables(claims=[claim(1, "011"), claim(2, "041")])
    observed = []
    input_files = set()
    table = Workspace(spark, source, output).table("claims")
    table.upsert(
        table.read_for_update().filter("received_id = 1").replace("011", "020"), "moved"
    )

    class SpyJob(Job):
        name = "probe"

        def select(self):
            return self.tables["claims"]

        def deliver(self):
            claims_df = self.select()
            observed.append(
                (
                    "Join" in get_executed_plan(claims_df),
                    values(claims_df, "received_id", "curr_loctn_cd"),
                )
            )
            input_files.update(
                Path(urlparse(file).path) for file in claims_df.inputFiles()
            )
            return dict.fromkeys(settlement_day.METRIC_NAMES, 0)

    class DownstreamSpyJob(SpyJob):
        name = "later_probe"

    monkeypatch.setattr(settlement_day, "STAGES", (SpyJob, DownstreamSpyJob))
    settlement_day.settlement_day_run(spark, source, output, NEXT_RUN)
    assert observed == [(False, [(1, "020"), (2, "041")])] * 2
    (scratch_dir,) = {file.parent for file in input_files}
    assert not scratch_dir.exists()
