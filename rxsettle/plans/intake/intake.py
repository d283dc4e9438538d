"""Ingest landed claim files and adjudicate new claims ahead of manufacturer notification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import Location, Message
from rxsettle.functions.rules import first_matching_rule, translate_code
from rxsettle.functions.text import is_blank, zero_pad
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.columns import project, count_by_condition
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.skew import estimate_group_sizes
from rxsettle.plans.banks.records import IS_REMOVAL, PHARMACY, last_changes
from rxsettle.plans.claims.moves import (
    build_history_rows,
    apply_claim_transitions,
    update_audit_columns,
)
from rxsettle.plans.intake.ingest import ClaimIngest
from rxsettle.plans.intake.record_load import convert_to_claims, load_audit_columns
from rxsettle.plans.messages.queue import CLAIM_OUTBOX, build_outbox_messages
from rxsettle.plans.prices.audits import (
    standard_refund,
    with_list_price,
    with_negotiated_price,
)
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import materialize, run_concurrently
from rxsettle.sinks.outbox import batch_columns
from rxsettle.sources.file_names import CLAIM_FILE
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

NCPDP_WIDTH = 7
# Maps each claim type to the transaction code of its initial notice.
NOTICE_TRANSACTIONS = {"O": "001", "A": "002", "D": "003"}

_INPUT_COLUMNS = """
    internal_claim_num src_claim_type_cd srvc_npi_num ndc_cd srvc_dt quantity_dispensed
""".split()
_DETAIL_COLUMNS = ["mfr_id", "wac_amt", "mfp_amt", "sdra_amt", "payee_id", "pymt_pref"]


@dataclass
class ClaimIntake(ClaimIngest):
    """Ingest files with valid names and append their valid records to ``claims`` as new claims."""

    name = "claim_intake"

    def landed(self) -> DataFrame:
        source_code = F.when(CLAIM_FILE.accepted, F.col("data_src_cd"))
        return super().landed().withColumn("data_src_cd", source_code)

    def store_survivors(self) -> None:
        records = self.numbered.withColumn("file_header_ts", CLAIM_FILE.sent_at)
        claims = convert_to_claims(
            records, self.run, "received_id", "internal_claim_num"
        ).withColumns(
            {
                "ncpdp_id": zero_pad(F.col("ncpdp_id").cast("string"), NCPDP_WIDTH),
                "curr_loctn_cd": F.lit(Location.NEW),
                **load_audit_columns(self.run),
            }
        )
        self.workspace.append("claims", claims, self.label)
        batched = self.numbered.withColumns(batch_columns(F.col("received_id")))
        self.workspace.append(CLAIM_OUTBOX, build_outbox_messages(batched), self.label)


class Adjudication(Job):
    """Look up each new claim's drug, manufacturer, prices and payee, then advance or suspend it."""

    name = "adjudication"

    def select(self) -> DataFrame:
        tables = self.tables
        claims = materialize(
            tables.claims_at(Location.NEW).select(*CLAIM_KEY, *_INPUT_COLUMNS)
        )
        claims = claims.withColumn("org_id", F.col("srvc_npi_num").cast("string"))
        group_sizes = estimate_group_sizes(claims, ["org_id"])
        priced = with_negotiated_price(tables, with_list_price(tables, claims))
        enriched = (
            salted_lookup_join(
                priced,
                _get_pharmacy_payees(tables),
                ["org_id"],
                ["received_id"],
                sizes=group_sizes,
            )
            .join(tables.codes("ndc", "ndc_cd", maps_to="drug_id"), "ndc_cd", "left")
            .join(tables.codes("drug", "drug_id", maps_to="maker"), "drug_id", "left")
            .join(
                tables.codes("mfr", "mfr_id", label="mfr_name"),
                F.expr("maker = mfr_id"),
                "left",
            )
            .withColumnsRenamed({"ndc_unit_amt": "wac_amt", "mfp_per_unit": "mfp_amt"})
            .withColumn("sdra_amt", standard_refund("wac_amt", "mfp_amt"))
        )
        suspension_rules = {
            Message.MANUFACTURER_UNKNOWN: F.isnull("mfr_id"),
            Message.PRICE_UNRESOLVED: F.isnull("sdra_amt"),
            Message.PAYEE_UNKNOWN: is_blank("payee_id") | is_blank("pymt_pref"),
        }
        message_code = first_matching_rule(suspension_rules, Message.READY_FOR_NOTICE)
        is_ready = message_code == Message.READY_FOR_NOTICE
        outcome_columns = {
            "mrn_txn_cd": translate_code("src_claim_type_cd", NOTICE_TRANSACTIONS),
            "claim_msg_cd": message_code,
            "new_loctn_cd": F.when(is_ready, Location.TO_NOTIFY).otherwise(
                Location.SUSPENDED
            ),
        }
        columns = [*CLAIM_KEY, "drug_id", *_DETAIL_COLUMNS, *outcome_columns]
        return project(
            enriched,
            [*columns, "internal_claim_num", "mfr_name", "org_id"],
            **outcome_columns,
        )

    def deliver(self) -> Summary:
        workspace = self.workspace
        label = self.label
        transitions = self.plan
        is_suspended = f"new_loctn_cd = '{Location.SUSPENDED}'"
        summary = count_by_condition(
            transitions, claims_moved="true", suspended=is_suspended
        )
        if summary["claims_moved"]:
            self._store_details()
            history = build_history_rows(transitions, self.run)
            audit_columns = update_audit_columns(self.run)
            update_columns = "drug_id", "mrn_txn_cd"
            run_concurrently(
                self.spark,
                lambda: apply_claim_transitions(
                    workspace,
                    transitions,
                    [Location.NEW],
                    label,
                    *update_columns,
                    **audit_columns,
                ),
                lambda: workspace.append("claim_history", history, label),
                lambda: workspace.append("claim_messages", history, label),
            )
        return summary

    def _store_details(self) -> None:
        """Upsert the adjudication results into ``claim_details``, preserving its other columns."""
        details = self.workspace.table("claim_details")
        update_columns = [*_DETAIL_COLUMNS, "mfr_name", "org_id"]
        existing = details.read_for_update().drop(*update_columns)
        updated = self.plan.select(*CLAIM_KEY, *update_columns).join(
            existing, CLAIM_KEY, "left"
        )
        details.upsert(updated, self.label)


@repeatable
def claim_intake_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load newly landed files as typed claims with assigned IDs and return the full claims table.

    Files with an invalid name or unknown source are rejected entirely. Duplicates within a file and
    records with special characters are quarantined. Each new claim is published to the outbox once.
    """
    workspace = Workspace(spark, source, output)
    ClaimIntake(workspace, run).execute()
    return workspace["claims"].drop("claim_msg_cd")


@repeatable
def new_claim_adjudication(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Ingest landed files, then mark each new claim as ready for notice or suspended."""
    workspace = Workspace(spark, source, output)
    ClaimIntake(workspace, run).execute()
    job = Adjudication(workspace, run)
    job.execute()
    adjudicated = job.plan.drop("internal_claim_num", "mfr_name", "org_id")
    return adjudicated.withColumnRenamed("new_loctn_cd", "curr_loctn_cd")


def _get_pharmacy_payees(tables: Tables) -> DataFrame:
    """Return the current payee and payment preference for each pharmacy."""
    pharmacies = last_changes(
        tables["payee_banks"].filter(F.col("organizationcode") == PHARMACY)
    )
    return pharmacies.filter(f"NOT ({IS_REMOVAL})").selectExpr(
        "organizationidentifier AS org_id",
        "payeeid AS payee_id",
        "IF(paymentmode = 'CHK', 'Check', paymentmode) AS pymt_pref",
    )
