"""Ingestion of landed Parquet claim files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.claims import claim_number
from rxsettle.functions.dates import parse_compact_date
from rxsettle.functions.numbers import format_thousandths
from rxsettle.functions.text import json_object
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.columns import project
from rxsettle.plans.intake.screening import (
    validate_records,
    with_received_ids,
    with_source_code,
)
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import materialize_with_metrics, run_concurrently
from rxsettle.sinks.file_ledger import (
    FileLedger,
    build_ledger_rows,
    override_status_if_changed,
)
from rxsettle.sinks.outbox import batch_columns
from rxsettle.sinks.table import Table
from rxsettle.sources.messages import MESSAGE_KEYS
from rxsettle.sources.schemas import CLAIM_KEY, LANDING_FIELDS, WARNING_FIELDS
from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace

INGESTED_STATUS = "INJ"
# Folders where rejected records are published for senders, keyed by rejection reason.
REPORT_FOLDERS = {"duplicate": "duplicates", "special_char": "special_chars"}

_ID_COLUMNS = ["file_name", "row_no", *CLAIM_KEY, "internal_claim_num"]


@dataclass
class ClaimIngest(Job):
    """Assign IDs to records in new files, load and enqueue the valid ones, and report rejects.

    IDs are persisted in the stored plan, so a restart cannot lose or change them. If
    ``close_gaps`` is false, a file's IDs follow its row numbers, including any gaps. If a completed
    file is redelivered with different rows, the entire delivery is quarantined.
    """

    name = "claim_ingest"
    plan_partitions = ("reason",)

    close_gaps: bool = True

    def landed(self) -> DataFrame:
        """Return the landed records. Files without a ``data_src_cd`` are rejected."""
        return with_source_code(self.tables, self.tables["claim_landing"])

    def select(self) -> DataFrame:
        has_source_code = F.isnotnull("data_src_cd")
        pending = FileLedger(self).pending_rows(
            self.landed(), "row_no", has_source_code, "data_src_cd"
        )
        validated, last_id = run_concurrently(
            self.spark, lambda: validate_records(pending), self._last_id
        )
        validated = validated.withColumn("reason", override_status_if_changed("reason"))
        accepted = pending.filter(has_source_code & ~F.col("is_changed"))
        return with_received_ids(validated, accepted, last_id, self.close_gaps)

    def deliver(self) -> Summary:
        ledger_rows, summary = self.store()
        if any(summary.values()):
            FileLedger(self).record(ledger_rows)
        return summary

    def store(self) -> tuple[DataFrame, Summary]:
        """Write all outputs except the file ledger, and return the ledger rows and counts."""
        ledger_rows, summary = self._summarise()
        next_id = F.lit(summary.pop("next_id")).cast("bigint").alias("next_received_id")
        sequence_row = self.spark.range(1, numPartitions=1).select(next_id)
        if any(summary.values()):
            run_concurrently(
                self.spark,
                self.store_survivors,
                lambda: self._sequence.append(sequence_row, self.label),
                lambda: self.quarantine(
                    "refused", self.plan.filter("reason IS NOT NULL")
                ),
                lambda: self._report("duplicate"),
                lambda: self._report("special_char"),
            )
        return ledger_rows, summary

    def store_survivors(self) -> None:
        warnings = self._survivors.selectExpr(*_ID_COLUMNS, *WARNING_FIELDS)
        run_concurrently(
            self.spark,
            self._load_and_announce,
            lambda: self.workspace.append(
                "ingested_claim_errors", warnings, self.label
            ),
        )

    def loaded(self) -> DataFrame:
        """Return the rows that this run wrote to the ingest table."""
        return self._ingest_table.read_load(self.label)

    def _summarise(self) -> tuple[DataFrame, dict[str, int]]:
        """Compute each file's ledger row and the overall totals in a single pass over the plan."""
        ledger_rows = build_ledger_rows(
            self.plan,
            "row_no",
            F.isnotnull("data_src_cd"),
            "data_src_cd",
            "is_changed",
            loaded=F.count_if(F.isnull("reason")),
            last_id=F.max("received_id"),
        )
        return materialize_with_metrics(
            ledger_rows,
            loaded="coalesce(sum(loaded), 0)",
            refused="coalesce(sum(record_count - loaded), 0)",
            next_id="max(last_id) + 1",
        )

    @cached_property
    def numbered(self) -> DataFrame:
        """The valid records with their raw field values, claim key and claim number."""
        internal_claim_num = claim_number(
            F.col("data_src_cd"), self.run.time, F.col("received_id")
        )
        valid_records = self.plan.filter("reason IS NULL")
        return valid_records.withColumns(
            {"received_dt": self.run.today, "internal_claim_num": internal_claim_num}
        )

    @cached_property
    def _survivors(self) -> DataFrame:
        return project(
            self.numbered,
            [*_ID_COLUMNS, "data_src_cd", "curr_claim_stus_cd", *LANDING_FIELDS],
            curr_claim_stus_cd=F.lit(INGESTED_STATUS),
            pde_rcvd_dt=parse_compact_date("pde_rcvd_dt"),
            dos=parse_compact_date("dos"),
            qty_dspnsd=format_thousandths("qty_dspnsd"),
        )

    @cached_property
    def _ingest_table(self) -> Table:
        return self.workspace.table(
            "ingested_claims", self._survivors.drop(*WARNING_FIELDS).schema
        )

    @property
    def _sequence(self) -> Table:
        return self.workspace.table("claim_sequence", "next_received_id bigint")

    def _load_and_announce(self) -> None:
        """Append valid records to the ingest table and write their messages to the outbox.

        Each batch covers ten consecutive IDs, which avoids a shuffle. Rejected records leave
        their batch with fewer messages.
        """
        self._ingest_table.append(self._survivors, self.label)
        messages = project(
            self.loaded(),
            ["file_name", "received_id", "batch_no", "entry_id", "body"],
            body=json_object(*MESSAGE_KEYS),
            **batch_columns(F.col("received_id")),
        )
        self.workspace.append("ingest_outbox", messages, self.label)

    def _report(self, reason: str) -> None:
        rejected_records = self.plan.filter(F.col("reason") == reason)
        self.storage.publish_csv(
            rejected_records.selectExpr(
                "file_name", "row_no", "received_id", *LANDING_FIELDS
            ),
            self.workspace.path(REPORT_FOLDERS[reason], self.label),
        )

    def _last_id(self) -> int:
        allocated_ids = self._sequence.read().selectExpr("next_received_id - 1")
        used_ids = self.tables["claims"].select("received_id").union(allocated_ids)
        return used_ids.selectExpr("coalesce(max(received_id), 0)").first()[0]


@repeatable
def claim_file_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Ingest newly landed Parquet claim files and return the loaded records."""
    job = ClaimIngest(Workspace(spark, source, output), run)
    job.execute()
    return job.loaded()
