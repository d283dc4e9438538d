"""The current version of each fill, derived from originals, adjustments and deletions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.dates import timestamp_ntz_literal
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.latest import latest_by
from rxsettle.plans.intake.screening import salted_join_files
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sinks.file_ledger import COMPLETED, FileLedger, build_ledger_rows
from rxsettle.sinks.table import Table
from rxsettle.sources.schemas import text_columns
from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace

FILL_KEY = ["cardhldr_id", "pres_srvc_ref_no", "fill_num", "dos"]

_ARRIVAL_ORDER = ["landed_ts", "file_name", "row_no"]
_CONTENT_COLUMNS = ["clm_cntl_num", "prod_srvc_id", "qty_dspnsd"]
_SCHEMA = f"""
    {text_columns(FILL_KEY)}, landed_ts timestamp_ntz, file_name string, row_no bigint,
    {text_columns(_CONTENT_COLUMNS)}, removed boolean, record_count bigint
"""


def last_actions(actions: DataFrame) -> DataFrame:
    """Return each fill's latest action and record count. Safe to reapply to its own output."""
    return latest_by(
        actions, FILL_KEY, _ARRIVAL_ORDER, record_count=F.sum("record_count")
    )


@dataclass
class FinalActionMerge(Job):
    """Merge new files into ``fill_actions``, with an optional ``landed_before`` cutoff (UTC).

    Deletions are kept as tombstones so that files can arrive out of order. The file ledger
    prevents a file from being counted twice.
    """

    name = "final_action_merge"

    landed_before: datetime | None = None

    @property
    def target(self) -> Table:
        return self.workspace.table("fill_actions", _SCHEMA, FILL_KEY)

    def select(self) -> DataFrame:
        landed_records = self.tables["claim_landing"]
        files = build_ledger_rows(
            landed_records, "row_no", F.lit(True), landed_ts=F.min("landed_ts")
        )
        if self.landed_before:
            files = files.filter(
                F.col("landed_ts") < timestamp_ntz_literal(self.landed_before)
            )
        return FileLedger(self).pending(files)

    def deliver(self) -> Summary:
        file_count = self.plan.count()
        if file_count:
            new_files = self.plan.filter(F.col("status") == COMPLETED)
            actions = (
                salted_join_files(
                    self.tables["claim_landing"], new_files, "record_count", "left_semi"
                )
                .selectExpr(
                    *(
                        f"trim({name}) AS {name}"
                        for name in FILL_KEY + _CONTENT_COLUMNS
                    ),
                    *_ARRIVAL_ORDER,
                    "trim(adjstmt_dltn_cd) <=> 'D' AS removed",
                    "1L AS record_count",
                )
                .filter(" AND ".join(f"{name} <> ''" for name in FILL_KEY))
            )
            self.target.merge(actions, last_actions, self.label)
            FileLedger(self).record(self.plan)
        return {"files": file_count}


@repeatable
def landing_final_action_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    recent_days: int = 30,
) -> DataFrame:
    """Merge landed records into ``fill_actions`` and return the fills that are not deleted.

    The backlog and the recent files are separate loads, so a failure in one does not undo both.
    """
    workspace = Workspace(spark, source, output)
    cutoff = run.time - timedelta(days=recent_days)
    FinalActionMerge(
        workspace, run, label=f"backlog-{run.id}", landed_before=cutoff
    ).execute()
    recent_merge = FinalActionMerge(workspace, run)
    recent_merge.execute()
    return recent_merge.target.read().filter("NOT removed").drop("landed_ts", "removed")
