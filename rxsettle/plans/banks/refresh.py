"""Synchronize pharmacy bank records with enrolment data from the pharmacy directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.rules import first_matching_rule, translate_code
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.columns import project, count_by_condition
from rxsettle.operators.latest import latest_by
from rxsettle.operators.running import with_unordered_row_number
from rxsettle.plans.banks.extract import get_extract_watermark
from rxsettle.plans.banks.records import (
    IS_REMOVAL,
    ORGANIZATION_KEY,
    PHARMACY,
    last_changes,
)
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

# Maps each bank record field sourced from the directory to its directory column.
ENROLLED_FIELDS = {
    "organizationname": "dba_name",
    "organizationlegalname": "lgl_busns_name",
    "organizationtin": "fed_tax_num",
    "addressline1": "line_1_adr",
    "addressline2": "line_2_adr",
    "cityname": "invld_plc_name",
    "state": "invld_state_cd",
    "postalcode": "invld_zip_cd",
}
# Maps each refresh action to the operation code sent to the bank.
OPERATIONS = {"added": "A", "updated": "U", "removed": "D"}


def enrolments(tables: Tables, run: Run) -> DataFrame:
    """Return each pharmacy's latest directory entry, with blanks as nulls and a ``closed`` flag.

    Ties on version date are broken by preferring closed entries, then the greatest field values.
    """
    is_closed = (F.col("store_clsr_dt") < run.today) | (F.col("dlt_dt") <= run.today)
    fields = [f"enrolled_{field}" for field in ENROLLED_FIELDS]
    versions = (
        tables["pharmacies"]
        .filter("npi IS NOT NULL")
        .withColumn("closed", F.coalesce(is_closed, F.lit(False)))
        .selectExpr(
            f"'{PHARMACY}' AS organizationcode",
            "CAST(npi AS string) AS organizationidentifier",
            "hstry_vrsn_dt",
            "closed",
            *(
                f"IF(trim({column}) <> '', {column}, NULL) AS {field}"
                for field, column in zip(fields, ENROLLED_FIELDS.values())
            ),
        )
    )
    return latest_by(versions, ORGANIZATION_KEY, ["hstry_vrsn_dt", "closed", *fields])


class BankRefresh(Job):
    """Compare the directory with the current bank records, and append a change where they differ.

    Open pharmacies that never had a record are added and paid by cheque until they provide an
    account. Closed pharmacies are removed. Names, tax ID and address are updated from non-blank
    directory values. Payment details are never modified, and removed records are never restored.
    """

    name = "bank_refresh"

    def select(self) -> DataFrame:
        changes = self.tables["payee_banks"]
        today = self.run.today
        has_changes = " OR ".join(
            f"NOT (coalesce(enrolled_{field}, {field}) <=> {field})"
            for field in ENROLLED_FIELDS
        )
        action_rules = {
            "added": F.isnull("bank_file_dtl_id"),
            "removed": F.col("closed"),
            "updated": F.expr(has_changes),
        }
        comparison_df = (
            last_changes(changes)
            .join(enrolments(self.tables, self.run), ORGANIZATION_KEY, "full")
            .filter(
                f"NOT ({IS_REMOVAL}) AND (bank_file_dtl_id IS NOT NULL OR NOT closed)"
            )
            .withColumn(
                "refresh_action", first_matching_rule(action_rules, "unchanged")
            )
        )

        def override_when(action: str, column: str, value: Column | str) -> Column:
            return F.when(F.col("refresh_action") == action, value).otherwise(
                F.col(column)
            )

        identifier = F.col("organizationidentifier")
        operation = translate_code("refresh_action", OPERATIONS)
        return project(
            comparison_df,
            [*changes.drop("bank_file_dtl_id").columns, "refresh_action"],
            recordoperation=F.coalesce(operation, "recordoperation"),
            payeeid=override_when("added", "payeeid", identifier),
            organizationnpi=override_when("added", "organizationnpi", identifier),
            paymentmode=override_when("added", "paymentmode", "CHK"),
            effectivestartdate=override_when("added", "effectivestartdate", today),
            effectiveenddate=override_when(
                "removed", "effectiveenddate", F.least("effectiveenddate", today)
            ),
            refresh_ts=F.greatest(
                "refresh_ts", F.when(operation.isNotNull(), self.change_time())
            ),
            **{
                field: F.coalesce(f"enrolled_{field}", field)
                for field in ENROLLED_FIELDS
            },
        )

    def change_time(self) -> Column:
        """Return the run time, moved past the watermark if needed so the change is extracted."""
        return F.greatest(
            self.run.now,
            get_extract_watermark(self.tables) + F.expr("INTERVAL 1 SECOND"),
        )

    def deliver(self) -> Summary:
        summary = count_by_condition(
            self.plan,
            **{action: f"refresh_action = '{action}'" for action in OPERATIONS},
        )
        if any(summary.values()):
            table = self.workspace.table("payee_banks")
            max_id = (
                table.read().selectExpr("coalesce(max(bank_file_dtl_id), 0)").scalar()
            )
            changed_df = self.plan.filter("refresh_action <> 'unchanged'")
            numbered_df = with_unordered_row_number(
                changed_df, "position", ["organizationidentifier"]
            )
            table.append(
                numbered_df.withColumn("bank_file_dtl_id", max_id + F.col("position")),
                self.label,
            )
        return summary


@repeatable
def bank_view_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Refresh the bank records from the directory and return each record with its refresh action.

    Run this before the bank extract, which then sends the changes.
    """
    job = BankRefresh(Workspace(spark, source, output), run)
    job.execute()
    return job.plan
