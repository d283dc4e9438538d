"""Current state, account history and linked payees, derived from the bank record change log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import Location
from rxsettle.functions.dates import timestamp_ntz_literal
from rxsettle.functions.rules import first_matching_rule
from rxsettle.functions.text import is_blank
from rxsettle.job import repeatable
from rxsettle.operators.graph import connected_components
from rxsettle.operators.joins import lookup_join
from rxsettle.operators.latest import latest_by
from rxsettle.operators.periods import state_periods
from rxsettle.plans.payments.holds import lookup_by_payee
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import materialize
from rxsettle.sources.schemas import SCHEMAS
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

PHARMACY = "D"
ORGANIZATION_KEY = ["organizationcode", "organizationidentifier"]
CHANGE_ORDER = ["refresh_ts", "bank_file_dtl_id"]
ACCOUNT_COLUMNS = ["paymentmode", "routingtransitnumber", "accountnumber"]
IS_REMOVAL = "recordoperation <=> 'D'"

_HAS_ORGANIZATION_KEY = (
    "organizationcode IS NOT NULL AND organizationidentifier IS NOT NULL"
)


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each organization, which may be a removal."""
    return latest_by(
        changes.filter(_HAS_ORGANIZATION_KEY), ORGANIZATION_KEY, CHANGE_ORDER
    )


class CurrentBankRecords:
    """Current-state table with one bank record per organization.

    Removals are kept as tombstones, so a late-arriving older change cannot restore a record.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.table = workspace.table(
            "current_bank_records", SCHEMAS["payee_banks"], ORGANIZATION_KEY
        )

    def merge(self, changes: DataFrame, label: str) -> None:
        self.table.merge(changes, last_changes, label)

    def read(self) -> DataFrame:
        return self.table.read().filter(f"NOT ({IS_REMOVAL})")


@repeatable
def payee_bank_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    recent_days: int = 30,
) -> DataFrame:
    """Upsert bank record changes into the current-state table and return the current records.

    Recent changes are merged first so that they take effect before the backlog is processed.
    """
    workspace = Workspace(spark, source, output)
    changes = workspace["payee_banks"]
    current_records = CurrentBankRecords(workspace)
    cutoff = timestamp_ntz_literal(run.time - timedelta(days=recent_days))
    is_recent = F.isnotnull("refresh_ts") & (F.col("refresh_ts") >= cutoff)
    current_records.merge(changes.filter(is_recent), f"recent-{run.id}")
    current_records.merge(changes.filter(~is_recent), f"backlog-{run.id}")
    return current_records.read()


def payee_account_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the history of each organization's payment details as SCD Type 2 validity periods."""
    state = F.expr(f"""
        IF({IS_REMOVAL}, struct(true AS removed, NULL AS account),
                         struct(false AS removed, struct({", ".join(ACCOUNT_COLUMNS)}) AS account))
    """)
    changes = (
        Tables(spark, source)["payee_banks"]
        .filter(f"{_HAS_ORGANIZATION_KEY} AND refresh_ts IS NOT NULL")
        .select(*ORGANIZATION_KEY, *CHANGE_ORDER, state.alias("state"))
    )
    deduplicated_df = materialize(
        latest_by(changes, [*ORGANIZATION_KEY, "refresh_ts"], ["bank_file_dtl_id"])
    )
    return (
        state_periods(deduplicated_df, ORGANIZATION_KEY, "refresh_ts", "state")
        .filter("NOT state.removed")
        .selectExpr(
            *ORGANIZATION_KEY,
            "period_start AS valid_from",
            "period_end AS valid_to",
            "state.account.*",
        )
    )


def payment_bank_check(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find payable claims whose payee has no valid bank record, before the bank rejects them."""
    tables = Tables(spark, source)
    has_started = F.coalesce(F.col("effectivestartdate") <= run.today, F.lit(False))
    is_account_missing = is_blank("routingtransitnumber") | is_blank("accountnumber")
    invalid_record_rules = {
        "removed": F.expr(IS_REMOVAL),
        "not_effective": ~has_started | (F.col("effectiveenddate") < run.today),
        "no_account": ~F.col("paymentmode").eqNullSafe("CHK") & is_account_missing,
    }
    changes = tables["payee_banks"].select(
        F.col("organizationidentifier").alias("payee_id"),
        *CHANGE_ORDER,
        first_matching_rule(invalid_record_rules).alias("flaw"),
    )
    missing_data_rules = {
        "no_payee": F.isnull("payee_id"),
        "no_record": F.isnull("bank_file_dtl_id"),
    }
    payable_claims = tables.with_details(tables.claims_at(Location.PAYABLE))
    return (
        lookup_by_payee(
            tables, payable_claims, latest_by(changes, ["payee_id"], CHANGE_ORDER)
        )
        .withColumn(
            "problem", F.coalesce(first_matching_rule(missing_data_rules), "flaw")
        )
        .filter("problem IS NOT NULL")
        .select("received_id", "payee_id", "disb_amt", "problem", "bank_file_dtl_id")
    )


def linked_payee_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group payees into connected components by shared tax ID or bank account.

    Payees that share an identifier are linked only to the minimum payee ID among them, so the
    edge count grows linearly rather than quadratically for widely shared identifiers.
    """
    records = Tables(spark, source)["payee_banks"].filter(~is_blank("payeeid"))
    join_keys = ["kind", "number", "subnumber"]
    identifiers = (
        records.selectExpr(
            "payeeid",
            "stack(2, 'tax', organizationtin, '-', 'account', routingtransitnumber, accountnumber)"
            f" AS ({', '.join(join_keys)})",
        )
        .filter(~is_blank("number") & ~is_blank("subnumber"))
        .distinct()
    )
    representatives = identifiers.groupBy(*join_keys).agg(
        F.min("payeeid").alias("b"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        identifiers, representatives.filter("holders > 1"), join_keys, "inner"
    )
    components = materialize(
        connected_components(edges.selectExpr("payeeid AS a", "b"))
    )
    component_stats = components.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    linked_payees = lookup_join(
        components, component_stats, ["label"]
    ).withColumnRenamed("node", "payeeid")
    return (
        records.select("payeeid")
        .distinct()
        .join(linked_payees, "payeeid", "left")
        .selectExpr(
            "payeeid",
            "coalesce(least, payeeid) AS group_payeeid",
            "coalesce(size, 1) AS group_size",
        )
    )
