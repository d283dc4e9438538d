"""Load bank feedback files that report failed payments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import JOB_USER_ID
from rxsettle.functions.dates import utc_to_business_time
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.columns import project, count_by_condition
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import run_concurrently
from rxsettle.sinks.file_ledger import (
    FileLedger,
    build_ledger_rows,
    row_hash,
    override_status_if_changed,
)
from rxsettle.sources.feedback_files import FEEDBACK_FIELDS, validate_feedback
from rxsettle.sources.file_names import FEEDBACK_FILE
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

_RECORD_COLUMNS = ["file_name", "line_no", *FEEDBACK_FIELDS]
_VALID = "outcome = 'valid'"
_UNKNOWN_PAYEE = "outcome = 'unknown_payee'"


@dataclass
class FeedbackLoad(Job):
    """Append records for known payees from files with valid names to the feedback table."""

    name = "feedback_load"

    target: str = "bank_feedback"

    def select(self) -> DataFrame:
        landed = self.tables.feed("feedback")
        lines = FileLedger(self).pending_rows(landed, "line_no", FEEDBACK_FILE.accepted)
        lines = lines.withColumn("row_hash", row_hash("line_no"))
        validated = validate_feedback(
            lines, self.tables["payee_banks"], "is_changed", "row_hash"
        )
        return validated.withColumn(
            "outcome", override_status_if_changed("outcome")
        ).drop("body")

    @property
    def reports(self) -> DataFrame:
        """Valid records, stamped with their landing time so a run's latest file takes priority."""
        return project(
            self.plan.filter(_VALID),
            [*_RECORD_COLUMNS, "insert_user_id", "insert_ts"],
            insert_user_id=F.lit(JOB_USER_ID).cast("bigint"),
            insert_ts=utc_to_business_time("landed_ts"),
        )

    def deliver(self) -> Summary:
        summary = count_by_condition(
            self.plan, lines="true", loaded=_VALID, unknown_payees=_UNKNOWN_PAYEE
        )
        if summary["lines"]:
            unmatched_df = self.plan.filter(_UNKNOWN_PAYEE).select(*_RECORD_COLUMNS)
            invalid_folder = self.workspace.path("invalid", self.label)
            run_concurrently(
                self.spark,
                lambda: self.workspace.append(self.target, self.reports, self.label),
                lambda: self.storage.publish_csv(
                    unmatched_df, invalid_folder, "file_name"
                ),
            )
            files = build_ledger_rows(
                self.plan, "line_no", FEEDBACK_FILE.accepted, "is_changed"
            )
            FileLedger(self).record(files)
        return summary


@repeatable
def feedback_file_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    target: str = FeedbackLoad.target,
) -> DataFrame:
    """Load the bank's feedback files and return the appended records."""
    job = FeedbackLoad(Workspace(spark, source, output), run, target=target)
    job.execute()
    return job.reports.drop("insert_ts")


def feedback_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return records with no matching payee from feedback files with valid names."""
    tables = Tables(spark, source)
    validated = validate_feedback(tables.feed("feedback"), tables["payee_banks"])
    return validated.filter(_UNKNOWN_PAYEE).select(*_RECORD_COLUMNS)
