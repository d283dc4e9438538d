from __future__ import annotations

import pytest

from rxsettle.cli import commands, main
from tests.builders import read_parquet_rows, build_price_line
from tests.scenario import build_business_day_tables


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in commands())


def test_report_reflects_job_updates(spark, tables, output, tmp_path):
    path_args = [
        "--tables",
        tables(**build_business_day_tables()),
        "--output",
        str(output),
    ]
    main(
        [
            "payment_request_job",
            *path_args,
            "--environment",
            "test",
            "--run-time",
            "2026-07-02T03:00Z",
        ]
    )
    assert (
        output / "payrequest/ready/hub_test_PaymentRequestData_20260701_230000.parquet"
    ).exists()
    main(["payment_hold_rules", *path_args, "--save", str(tmp_path / "report")])
    assert [row["received_id"] for row in read_parquet_rows(tmp_path, "report")] == [7]


def test_job_ingests_files_from_landing_directory(spark, tables, output, tmp_path):
    (tmp_path / "prices").mkdir()
    (tmp_path / "prices/list.psv").write_text(
        f"header\n{build_price_line(ndc_cd='42')}\n"
    )
    landing_args = ["--text-files", "price", str(tmp_path / "prices")]
    main(
        [
            "price_file_load",
            "--tables",
            tables(),
            "--output",
            str(output),
            *landing_args,
        ]
    )
    assert [
        row["ndc_cd"] for row in read_parquet_rows(output, "tables/negotiated_prices/*")
    ] == ["00000000042"]
