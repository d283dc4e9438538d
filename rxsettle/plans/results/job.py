"""The result job, plus standalone jobs for each of its finalization steps."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import FileType
from rxsettle.job import Summary, repeatable
from rxsettle.operators.changes import find_new_rows
from rxsettle.plans.claims.moves import (
    build_history_rows,
    apply_claim_transitions,
    update_audit_columns,
)
from rxsettle.plans.exchange import (
    is_sendable,
    find_layout_violations,
    build_placeholder_lines,
    publish_mfr_drug_files,
    stage_mfr_drug_files,
)
from rxsettle.plans.results.lines import (
    CLOSING_MESSAGES,
    RESULT_COLUMNS,
    result_layout_check,
    build_result_lines,
    result_moves,
)
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import run_concurrently
from rxsettle.sinks.outbound import OutboundJob, log_files, manifest_of
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace


@dataclass
class ResultJob(OutboundJob):
    """Send each manufacturer one result file per drug, then close the claims in it.

    Layout violations are reported per claim, or fail the run if ``strict`` is set. With
    ``placeholders``, each listed manufacturer-drug pair without results gets a placeholder file.
    """

    name = "result"

    strict: bool = False
    placeholders: bool = False

    def select(self) -> DataFrame:
        if self.strict:
            result_layout_check(self.spark, self.tables, self.run, strict=True)
        lines_df = build_result_lines(self.tables, self.run)
        return lines_df.withColumn("is_sent", is_sendable(self, lines_df))

    @property
    def sent(self) -> DataFrame:
        return self.plan.filter("is_sent")

    def deliver(self) -> Summary:
        if not self.placeholders and self.plan.isEmpty():
            return dict.fromkeys(["rows_written", "claims_moved", "manifest_rows"], 0)
        summary = self.publish()
        run_concurrently(
            self.spark,
            lambda: close_claims(self.workspace, self.sent, self.run, self.label),
            lambda: append_closing_history(
                self.workspace, self.sent, self.run, self.label
            ),
            lambda: self.quarantine("layout", find_layout_violations(self.plan)),
        )
        return summary

    def publish(self) -> Summary:
        """Write the files, then their manifest rows."""
        lines_df = self.sent
        if self.placeholders:
            placeholders_df = build_placeholder_lines(self.tables, self.plan, self.run)
            lines_df = lines_df.unionByName(placeholders_df, allowMissingColumns=True)
        staged_files = stage_mfr_drug_files(
            self, lines_df, "MRR", self.strict or self.exact
        )
        summary = publish_mfr_drug_files(self, staged_files)
        if summary["manifest_rows"]:
            log_files(self, staged_files, FileType.RESULT)
        return summary


@repeatable
def claim_result_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    strict: bool = False,
    placeholders: bool = False,
    exact: bool = False,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Send result files for complete settled claims, close those claims and return the lines.

    ``strict`` fails the run on any layout violation; ``exact`` quarantines invalid lines and writes
    the layout's data types. ``headers`` renames the output columns. With ``placeholders``, each
    listed drug without results gets a placeholder file.
    """
    options = {
        "strict": strict,
        "placeholders": placeholders,
        "exact": exact,
        "headers": headers,
    }
    job = ResultJob(Workspace(spark, source, output), run, **options)
    job.execute()
    return job.sent.selectExpr(*RESULT_COLUMNS)


@repeatable
def result_file_manifest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Write the result files and return their manifest; the next result job closes the claims."""
    job = ResultJob(Workspace(spark, source, output), run)
    job.finish_earlier_runs()
    job.publish()
    return manifest_of(job)


@repeatable
def result_state_update(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Close the claims eligible for a result and return the state of all claims."""
    workspace = Workspace(spark, source, output)
    close_claims(workspace, result_moves(workspace), run, f"result_moves-{run.id}")
    return workspace["claims"].select(
        *CLAIM_KEY,
        "claim_msg_cd",
        "curr_loctn_cd",
        "mrn_process_dt",
        "update_ts",
        "update_user_id",
    )


@repeatable
def result_history_append(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Idempotently append closing history for eligible claims and return the full history."""
    workspace = Workspace(spark, source, output)
    append_closing_history(
        workspace, result_moves(workspace), run, f"result_moves-{run.id}"
    )
    return workspace["claim_history"]


def close_claims(
    workspace: Workspace, transitions_df: DataFrame, run: Run, label: str
) -> None:
    apply_claim_transitions(
        workspace, transitions_df, CLOSING_MESSAGES, label, **update_audit_columns(run)
    )


def append_closing_history(
    workspace: Workspace, transitions_df: DataFrame, run: Run, label: str
) -> None:
    """Append transitions to the history and message tables, skipping existing claim messages."""
    candidates_df = build_history_rows(transitions_df, run)
    history_table = workspace.table("claim_history")
    existing_df = history_table.read().filter(
        F.col("claim_msg_cd").isin(*CLOSING_MESSAGES.values())
    )
    history_table.append(
        find_new_rows(candidates_df, existing_df, [*CLAIM_KEY, "claim_msg_cd"]), label
    )
    workspace.append("claim_messages", history_table.read_load(label), label)
