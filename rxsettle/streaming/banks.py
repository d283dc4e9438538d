"""Streaming jobs for bank record changes and bank feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.rules import all_not_null
from rxsettle.operators.latest import latest_by
from rxsettle.plans.banks.extract import MANDATORY_COLUMNS, BankExtract
from rxsettle.plans.payments.holds import HELD, by_release
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import cached
from rxsettle.sources.feedback_files import validate_feedback
from rxsettle.sources.tables import Tables
from rxsettle.streaming.runner import (
    Clock,
    parse_batch_number,
    make_run_factory,
    run_stream,
    stream_table,
)
from rxsettle.workspace import Workspace

_JOURNAL_SCHEMA = """
    bank_file_dtl_id bigint, recordoperation string, payeeid string, organizationidentifier string,
    refresh_ts timestamp_ntz, outcome string, batch_no bigint
"""
_HOLD_STATUS_SCHEMA = """
    payee_id string, reason_txt string, hold_dt date, release_dt date, report_count bigint,
    landed_ts timestamp_ntz, file_name string, line_no bigint
"""


class BankBatchExtract(BankExtract):
    """Bank extract for one micro-batch, treating every row as new regardless of its timestamp."""

    name = "bank_stream"

    def select(self) -> DataFrame:
        return self.tables["payee_banks"]

    @property
    def file_name(self) -> str:
        return super().file_name.replace(
            ".parquet", f"_{parse_batch_number(self.label)}.parquet"
        )


def stream_bank_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    clock: Clock | None = None,
) -> DataFrame:
    """Export every change appended to ``payee_banks`` to the bank, including late arrivals."""
    changes = stream_table(spark, source, "payee_banks")
    return export_bank_stream(Workspace(spark, source, output), changes, run, clock)


def export_bank_stream(
    workspace: Workspace,
    changes: DataFrame,
    run: Run = DEFAULT_RUN,
    clock: Clock | None = None,
) -> DataFrame:
    """Export one bank file per micro-batch of ``changes`` and return the journal of row outcomes.

    The stream's checkpoint replaces the high-water mark, so late-arriving changes are exported.
    """
    next_run = make_run_factory(workspace.spark, run, clock)
    journal = workspace.table("bank_stream_journal", _JOURNAL_SCHEMA)
    outcome = F.when(all_not_null(MANDATORY_COLUMNS), "exported").otherwise(
        "quarantined"
    )

    def export_batch(batch_df: DataFrame, label: str) -> None:
        job = BankBatchExtract(
            workspace,
            next_run(),
            Tables(workspace.spark, {"payee_banks": batch_df}),
            label,
        )
        job.execute()
        entries = job.plan.withColumns(
            {"outcome": outcome, "batch_no": F.lit(parse_batch_number(label))}
        )
        journal.append(entries, label)

    run_stream(workspace, BankBatchExtract.name, changes, export_batch)
    return journal.read()


def stream_payee_holds(
    spark: SparkSession, source: str, output: str | None = None, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Upsert each payee's latest hold report from the feedback stream and return the hold status."""
    workspace = Workspace(spark, source, output)
    status_table = workspace.table(
        "payee_hold_status", _HOLD_STATUS_SCHEMA, ["payee_id"]
    )

    def get_latest_reports(reports: DataFrame) -> DataFrame:
        arrival_order = ["landed_ts", "file_name", "line_no"]
        return latest_by(
            reports, ["payee_id"], arrival_order, report_count=F.sum("report_count")
        )

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        with cached(
            validate_feedback(batch_df, workspace["payee_banks"])
        ) as validated_df:
            reports = validated_df.filter("outcome = 'valid'").withColumn(
                "report_count", F.lit(1)
            )
            status_table.merge(reports, get_latest_reports, label)
            rejected_df = validated_df.filter(
                "outcome IN ('misnamed_file', 'unknown_payee')"
            )
            workspace.append("refused_feedback", rejected_df, label)

    feedback = stream_table(spark, source, "landed_lines").filter("feed = 'feedback'")
    run_stream(workspace, "payee_holds", feedback, merge_batch)
    on_hold = (by_release(run.today) == HELD).alias("on_hold")
    return status_table.read().select(
        "payee_id", "reason_txt", "hold_dt", "release_dt", on_hold, "report_count"
    )
