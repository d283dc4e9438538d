"""Test that a job restarted after a failure at each write matches an uninterrupted run."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from rxsettle import Workspace
from rxsettle.plans.banks.extract import bank_change_extract
from rxsettle.plans.intake.ingest import claim_file_ingest
from rxsettle.plans.payments.job import PaymentJob, payment_request_job
from rxsettle.plans.results.job import ResultJob, claim_result_job
from tests.builders import NEXT_RUN, read_csv_rows, read_parquet_rows, record, values
from tests.faults import inject_write_faults, retry_on_injected_fault
from tests.scenario import build_business_day_tables


def read_published_rows(output: Path) -> dict[str, Counter]:
    """Return a multiset of rows for each committed output directory, excluding job run state."""
    folders = {
        part_file.parent.relative_to(output) for part_file in output.rglob("part-*")
    }
    return {
        str(folder): Counter(
            map(
                str,
                read_parquet_rows(output, str(folder))
                + read_csv_rows(output, str(folder)),
            )
        )
        for folder in folders
        if folder.parts[0] != "runs"
        and not any(name.startswith("_") for name in folder.parts)
    }


@pytest.mark.parametrize(
    "job",
    [
        claim_file_ingest,
        payment_request_job,
        claim_result_job,
        bank_change_extract,
    ],
)
def test_retries_after_write_failures_produce_same_output(
    spark, tables, tmp_path, monkeypatch, job
):
    source = tables(
        **build_business_day_tables(),
        claim_landing=[record(1), record(2, clm_cntl_num="C1")],
    )
    job(spark, source, tmp_path / "calm")
    attempts = inject_write_faults(monkeypatch, tmp_path / "troubled")
    retry_on_injected_fault(lambda: job(spark, source, tmp_path / "troubled"))
    assert len(attempts) >= 5
    assert read_published_rows(tmp_path / "troubled") == read_published_rows(
        tmp_path / "calm"
    )


def test_interrupted_payment_run_resumes_next_day_without_duplicate_payments(
    spark, tables, output
):
    source = tables(**build_business_day_tables())
    workspace = Workspace(spark, source, output)
    PaymentJob(workspace).publish()
    assert values(
        payment_request_job(spark, source, output, NEXT_RUN), "payment_state"
    ) == ["invalid"]
    assert [
        row["transaction_id"] for row in read_parquet_rows(output, "payrequest/ready/*")
    ] == ["N5"]
    assert workspace["file_log"].filter("claim_file_type_cd = '008'").count() == 1


def test_interrupted_run_resumes_with_original_timestamp_and_options(
    spark, tables, output
):
    workspace = Workspace(spark, tables(**build_business_day_tables()), output)
    assert ResultJob(workspace, placeholders=True).plan.count() == 2
    ResultJob(workspace, NEXT_RUN).execute()
    assert len(read_parquet_rows(output, "mfr-*/mrr/*/*_20260701_063000.parquet")) == 5
    assert not read_parquet_rows(output, "mfr-*/mrr/*/*_20260702_063000.parquet")
