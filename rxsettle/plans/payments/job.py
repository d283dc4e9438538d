"""The payment request job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import FileType, Location, Message
from rxsettle.functions.rules import translate_code
from rxsettle.job import Summary, repeatable
from rxsettle.operators.columns import project, count_by_condition
from rxsettle.operators.layout import Field, conform, is_valid_row
from rxsettle.plans.claims.moves import (
    build_history_rows,
    apply_claim_transitions,
    update_audit_columns,
)
from rxsettle.plans.payments.holds import (
    DUE,
    HELD,
    HOLD_RULES,
    IMMEDIATE,
    with_latest_hold,
)
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import run_concurrently
from rxsettle.sinks.outbound import OutboundJob, log_files, publish_file
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

INVALID = "invalid"
PAYMENT_FOLDER = "payrequest/ready"
# The columns of the bank's payment file, all mandatory.
FILE_COLUMNS = """
    transaction_date payee_id transaction_id manufacturer_id drug_id dispenser_id disb_amt
    payment_category
""".split()
_TYPES = {"transaction_date": "date", "disb_amt": "decimal(14,2)"}
LAYOUT = [
    Field(name, _TYPES.get(name, "string"), mandatory=True) for name in FILE_COLUMNS
]
DECISION_COLUMNS = [
    "hold_dt",
    "release_dt",
    "payment_state",
    "claim_msg_cd",
    "new_loctn_cd",
]

_MESSAGES = {
    IMMEDIATE: Message.PAYMENT_REQUESTED,
    DUE: Message.PAYMENT_REQUESTED,
    HELD: Message.PAYMENT_HELD,
}
_LOCATIONS = {
    IMMEDIATE: Location.PAYMENT_REQUESTED,
    DUE: Location.PAYMENT_REQUESTED,
    HELD: Location.HELD,
    INVALID: Location.PAYABLE,
}
_PAID = f"payment_state IN ('{IMMEDIATE}', '{DUE}')"
_MOVED = f"payment_state <> '{INVALID}'"


def build_payment_decisions(
    tables: Tables, run: Run, hold_rule: str = "by_release"
) -> DataFrame:
    """Return one row per payable claim with its payment, ``payment_state`` and transition."""
    if hold_rule not in HOLD_RULES:
        raise ValueError(f"hold_rule must be one of {', '.join(HOLD_RULES)}")
    categories = tables.codes(
        "pymt_category", "pymt_category_cd", maps_to="payment_category"
    )
    payable = (
        tables.with_details(tables.claims_at(Location.PAYABLE), "inner")
        .filter("mfr_id IS NOT NULL AND pymt_pref IS NOT NULL")
        .join(categories, "pymt_category_cd")
        .join(
            tables.codes("mfr", "mfr_id", maps_to="manufacturer_id"), "mfr_id", "left"
        )
        .withColumns(
            {
                "transaction_date": run.today,
                "transaction_id": F.col("internal_claim_num"),
                "dispenser_id": F.col("org_id"),
            }
        )
    )
    timing = HOLD_RULES[hold_rule](run.today)
    state = F.when((timing == HELD) | is_valid_row(payable, LAYOUT), timing).otherwise(
        INVALID
    )
    return project(
        with_latest_hold(tables, payable).withColumn("payment_state", state),
        [
            "received_id",
            *FILE_COLUMNS,
            *DECISION_COLUMNS,
            "received_dt",
            "internal_claim_num",
        ],
        claim_msg_cd=translate_code("payment_state", _MESSAGES),
        new_loctn_cd=translate_code("payment_state", _LOCATIONS),
    )


@dataclass
class PaymentJob(OutboundJob):
    """Request payment for claims that are due, hold the rest, and apply the claim transitions."""

    name = "payment"

    hold_rule: str = "by_release"

    def select(self) -> DataFrame:
        return build_payment_decisions(self.tables, self.run, self.hold_rule)

    def deliver(self) -> Summary:
        summary = count_by_condition(
            self.plan,
            rows_written=_PAID,
            claims_moved=_MOVED,
            invalid=f"NOT ({_MOVED})",
        )
        tasks = []
        if summary["rows_written"]:
            manifest = self.publish()
            tasks.append(lambda: log_files(self, manifest, FileType.PAYMENT))
        if summary["claims_moved"]:
            tasks.append(self._move_claims)
        if summary["invalid"]:
            tasks.append(
                lambda: self.quarantine(INVALID, self.plan.filter(f"NOT ({_MOVED})"))
            )
        run_concurrently(self.spark, *tasks)
        return {**summary, "manifest_rows": min(summary["rows_written"], 1)}

    def publish(self) -> DataFrame:
        """Write the payment request file for the bank."""
        name = f"hub_{self.run.environment}_PaymentRequestData_{self.run.stamp}.parquet"
        payments = conform(self.plan.filter(_PAID), LAYOUT, self.exact).select(
            *FILE_COLUMNS
        )
        return publish_file(self, payments, PAYMENT_FOLDER, name)

    def _move_claims(self) -> None:
        workspace, label = self.workspace, self.label
        transitions = self.plan.filter(_MOVED)
        history = build_history_rows(transitions, self.run)
        audit = update_audit_columns(self.run)
        run_concurrently(
            self.spark,
            lambda: apply_claim_transitions(
                workspace, transitions, [Location.PAYABLE], label, **audit
            ),
            lambda: workspace.append("claim_history", history, label),
            lambda: workspace.table("claim_messages").upsert(history, label),
        )


@repeatable
def payment_request_job(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    hold_rule: str = "by_release",
    exact: bool = False,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the bank's payment file, transition paid and held claims, and return all decisions.

    ``hold_rule`` is one of ``by_release``, ``by_hold_date`` or ``by_future_hold``.
    ``exact`` casts columns to the layout's types, and ``headers`` renames the output columns.
    """
    workspace = Workspace(spark, source, output)
    job = PaymentJob(workspace, run, hold_rule=hold_rule, exact=exact, headers=headers)
    job.execute()
    return job.plan.drop("received_dt", "internal_claim_num")


@repeatable
def payment_message_replace(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Replace each paid or held claim's messages with its new one and return the message table."""
    workspace = Workspace(spark, source, output)
    transitions = build_payment_decisions(workspace, run).filter(_MOVED)
    workspace.table("claim_messages").upsert(
        build_history_rows(transitions, run), f"payment_moves-{run.id}"
    )
    return workspace["claim_messages"]
