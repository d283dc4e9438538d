"""Incremental extracts of changed payee records for the bank."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import FileType
from rxsettle.functions.dates import (
    from_microseconds,
    to_microseconds,
    timestamp_ntz_literal,
)
from rxsettle.functions.rules import (
    all_not_null,
    first_matching_rule,
    null_column_names,
)
from rxsettle.job import Summary, repeatable
from rxsettle.operators.columns import count_by_condition
from rxsettle.operators.joins import lookup_join
from rxsettle.operators.layout import Field, conform
from rxsettle.operators.running import MIN, with_global_running_aggregates
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import materialize, run_concurrently
from rxsettle.sinks.outbound import OutboundJob, log_files, publish_file
from rxsettle.sinks.partitions import replace_partitions
from rxsettle.sources.schemas import SCHEMAS, column_names
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

BANK_FOLDER = "bankfile/ready"
BACKFILL_FOLDER = "bankfile/backfill"
# Columns that the bank requires to be non-null.
MANDATORY_COLUMNS = """
    recordoperation organizationcode payeeid organizationidentifier organizationname
    organizationlegalname effectivestartdate
""".split()
# Internal bank record columns, excluded from the extract file.
INTERNAL_COLUMNS = ["bank_file_dtl_id", "refresh_ts"]
FILE_COLUMNS = [
    name
    for name in column_names(SCHEMAS["payee_banks"])
    if name not in INTERNAL_COLUMNS
]
LAYOUT = [
    Field(name, "date" if name.endswith("date") else "string") for name in FILE_COLUMNS
]
# An extract refreshes records after capturing its timestamp, so its watermark is this much later.
REFRESH_GRACE_PERIOD = "INTERVAL 5 MINUTES"
INITIAL_WATERMARK = datetime(1900, 1, 1)


def get_extract_watermark(tables: Tables) -> Column:
    """Return the timestamp up to which the last logged extract covered all changes."""
    latest_cutoff = F.expr(f"max(insert_ts) + {REFRESH_GRACE_PERIOD}")
    watermark_df = _get_logged_extracts(tables).select(
        F.coalesce(latest_cutoff, timestamp_ntz_literal(INITIAL_WATERMARK))
    )
    return watermark_df.scalar()


def get_changed_records(tables: Tables) -> DataFrame:
    return tables["payee_banks"].filter(
        F.col("refresh_ts") > get_extract_watermark(tables)
    )


class BankExtract(OutboundJob):
    """Send changed records to the bank. The manifest row, written last, advances the watermark."""

    name = "bank"

    def select(self) -> DataFrame:
        return get_changed_records(self.tables)

    @property
    def file_name(self) -> str:
        return f"hub_{self.run.environment}_BankData_{self.run.stamp}.parquet"

    @property
    def exported(self) -> DataFrame:
        return self.plan.filter(all_not_null(MANDATORY_COLUMNS))

    def deliver(self) -> Summary:
        completeness_df = self.plan.select(
            all_not_null(MANDATORY_COLUMNS).alias("complete")
        )
        summary = count_by_condition(
            completeness_df, rows_written="complete", quarantined="NOT complete"
        )
        steps = [self._send] if summary["rows_written"] else []
        if summary["quarantined"]:
            steps.append(
                lambda: self.quarantine(
                    "incomplete", _find_incomplete_records(self.plan)
                )
            )
        run_concurrently(self.spark, *steps)
        return {
            **summary,
            "claims_moved": 0,
            "manifest_rows": min(summary["rows_written"], 1),
        }

    def _send(self) -> None:
        records = conform(self.exported, LAYOUT, self.exact).select(*FILE_COLUMNS)
        file = publish_file(self, records, BANK_FOLDER, self.file_name)
        log_files(self, file, FileType.BANK)


@repeatable
def bank_change_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    exact: bool = False,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Send payee records changed since the last extract to the bank and return those sent.

    ``exact`` enforces the agreed types regardless of source types; ``headers`` renames columns.
    """
    job = BankExtract(
        Workspace(spark, source, output), run, exact=exact, headers=headers
    )
    job.execute()
    return job.exported.drop("refresh_ts")


def bank_extract_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return changed payee records the next extract will quarantine, with their missing fields."""
    return _find_incomplete_records(get_changed_records(Tables(spark, source))).select(
        "bank_file_dtl_id",
        "payeeid",
        "organizationidentifier",
        "refresh_ts",
        "missing_fields",
    )


@repeatable
def bank_extract_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Backfill all past bank extracts and return each change with the run that covered it, if any.

    Each extract is a partition under ``bankfile/backfill``, which a rerun overwrites if its rows
    differ. To avoid a range join, change and run timestamps are unioned into one timeline, and
    each change is matched to the next run only.
    """
    workspace = Workspace(spark, source, output)
    changes = workspace["payee_banks"]
    runs = _get_logged_extracts(workspace).select(
        F.expr(f"insert_ts + {REFRESH_GRACE_PERIOD} AS refresh_ts"),
        to_microseconds(F.col("insert_ts")).alias("run"),
    )
    timeline = changes.select("refresh_ts").dropna().unionByName(runs, True).distinct()
    reverse_order = [F.desc("refresh_ts"), F.desc_nulls_last("run")]
    run_lookup = (
        with_global_running_aggregates(
            timeline, reverse_order, {"next_run": (MIN, F.col("run"))}
        )
        .filter("run IS NULL")
        .select("refresh_ts", from_microseconds(F.col("next_run")).alias("run_ts"))
    )
    changes_with_run = lookup_join(changes, materialize(run_lookup), ["refresh_ts"])

    run_name = F.translate(F.col("run_ts").cast("string"), " -:", "_").alias("run")
    extracts = changes_with_run.filter("run_ts IS NOT NULL").select(
        *FILE_COLUMNS, run_name
    )
    replace_partitions(
        workspace.storage, extracts, workspace.path(BACKFILL_FOLDER), "run", run.id
    )

    status_rules = {"undated": F.isnull("refresh_ts"), "pending": F.isnull("run_ts")}
    status = first_matching_rule(status_rules, "extracted").alias("status")
    return changes_with_run.select(
        "bank_file_dtl_id", "payeeid", "refresh_ts", "run_ts", status
    )


def _get_logged_extracts(tables: Tables) -> DataFrame:
    return tables["file_log"].filter(F.col("claim_file_type_cd") == FileType.BANK)


def _find_incomplete_records(records: DataFrame) -> DataFrame:
    incomplete_df = records.filter(~all_not_null(MANDATORY_COLUMNS))
    return incomplete_df.withColumn(
        "missing_fields", null_column_names(MANDATORY_COLUMNS)
    )
