"""Orchestrate the daily notice, payment, result and bank jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.job import Summary, repeatable
from rxsettle.plans.banks.extract import BankExtract
from rxsettle.plans.notices.job import NoticeJob
from rxsettle.plans.payments.job import PaymentJob
from rxsettle.plans.results.job import ResultJob
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import release_unused_resources, scratch_scope
from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace

log = logging.getLogger(__name__)

STAGES = (NoticeJob, PaymentJob, ResultJob, BankExtract)
METRIC_NAMES = ("rows_written", "claims_moved", "manifest_rows")

# Tables read by the stages. The message table is excluded: they do not read it, and even planning
# a read of it may scan the whole history for hot keys.
_INPUT_TABLES = (
    "claims claim_details claim_replies payee_banks bank_feedback file_log".split()
)


class StageFailed(RuntimeError):
    """Raised when ``stage`` fails after the ``completed`` stages. A rerun resumes at ``stage``."""

    def __init__(self, stage: str, completed: dict[str, Summary]) -> None:
        super().__init__(
            f"stage {stage} failed; completed: {', '.join(completed) or 'none'}"
        )
        self.stage = stage
        self.completed = completed


@repeatable
def settlement_day_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the notice, payment, result and bank jobs sequentially and return per-stage metrics.

    All stages read a snapshot taken at the start, so no claim transitions twice in a day.
    """
    workspace = Workspace(spark, source, output)
    for stage in STAGES:
        stage(workspace, run).finish_earlier_runs()
    completed: dict[str, Summary] = {}
    with scratch_scope():
        snapshot = workspace.snapshot(*_INPUT_TABLES)
        for stage in STAGES:
            release_unused_resources(spark)
            try:
                completed[stage.name] = stage(workspace, run, snapshot).execute()
            except Exception as error:
                failure = StageFailed(stage.name, completed)
                log.error("%s: %s", run.id, failure)
                raise failure from error
    release_unused_resources(spark)
    report = _report(spark, completed).withColumn("run_ts", run.now)
    report_table = workspace.table("settlement_days", report.schema)
    report_table.append(report, run.id)
    return report_table.read_load(run.id).drop("run_ts")


def _report(spark: SparkSession, completed: dict[str, Summary]) -> DataFrame:
    def get_status(summary: Summary) -> str:
        return "done" if any(summary[metric] for metric in METRIC_NAMES) else "skipped"

    rows = (
        F.struct(
            F.lit(name).alias("stage"),
            F.lit(get_status(summary)).alias("status"),
            *(
                F.lit(summary[metric]).cast("bigint").alias(metric)
                for metric in METRIC_NAMES
            ),
        )
        for name, summary in completed.items()
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
