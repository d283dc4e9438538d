"""Refresh bank records from the enrolment forms of pharmacies and payment centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.functions.rules import (
    all_matching_rules,
    first_matching_rule,
    translate_code,
)
from rxsettle.job import repeatable
from rxsettle.operators.columns import project
from rxsettle.operators.latest import latest_by
from rxsettle.plans.banks.extract import FILE_COLUMNS
from rxsettle.plans.banks.records import IS_REMOVAL, ORGANIZATION_KEY, last_changes
from rxsettle.plans.banks.refresh import OPERATIONS, BankRefresh
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

# Maps each bank record field sourced from the enrolment form to its SQL expression.
FORM_FIELDS = {
    "payeeid": "IF(trim(centre_id) <> '', centre_id, org_id)",
    "organizationname": "org_name",
    "organizationlegalname": "legal_name",
    "organizationtin": "tax_num",
    "organizationtintype": "tax_num_type",
    "profitnonprofit": "profit_cd",
    "organizationnpi": "npi",
    "paymentmode": "pymt_pref_cd",
    "routingtransitnumber": "IF(pymt_pref_cd = 'CHK', NULL, pymt_routing_num)",
    "accountnumber": "IF(pymt_pref_cd = 'CHK', NULL, pymt_acct_num)",
    "accounttype": "IF(pymt_pref_cd = 'CHK', NULL, pymt_acct_type)",
    "effectivestartdate": "eff_dt",
    "effectiveenddate": "end_dt",
    "addresscode": "adrs_cd",
    "addressline1": "adrs_line_1",
    "addressline2": "adrs_line_2",
    "cityname": "adrs_city",
    "state": "adrs_state",
    "postalcode": "adrs_zip",
    "contactfirstname": "contact_first_name",
    "contactlastname": "contact_last_name",
    "contacttitle": "contact_title",
    "contactphone": "contact_phone_1",
    "contactfax": "contact_fax",
    "contactotherphone": "contact_phone_2",
    "contactemail": "contact_email",
}


def get_latest_decided_forms(tables: Tables) -> DataFrame:
    """Return each organization's latest approved or ``withdrawn`` form, as a ``form`` struct."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in FORM_FIELDS.items())
    forms = (
        tables["enrolments"]
        .filter("enrolment_stus IN ('APPROVED', 'WITHDRAWN')")
        .filter("org_type IS NOT NULL AND org_id IS NOT NULL")
        .selectExpr(
            "org_type AS organizationcode",
            "org_id AS organizationidentifier",
            "submitted_ts",
            "enrolment_id",
            "enrolment_stus = 'WITHDRAWN' AS withdrawn",
            f"struct({fields}) AS form",
        )
    )
    return latest_by(forms, ORGANIZATION_KEY, ["submitted_ts", "enrolment_id"])


class EnrolmentRefresh(BankRefresh):
    """Append a change for each organization whose bank record differs from its latest decided form.

    An approved form upserts the record, and a withdrawal removes it. The comparison ignores case
    and padding and treats blanks as nulls, so cosmetic differences are not sent to the bank.
    """

    name = "enrolment_refresh"

    def select(self) -> DataFrame:
        def normalize(column: str) -> str:
            return f"upper(trim(coalesce(string({column}), '')))"

        change_rules = {
            name: F.expr(f"{normalize(name)} <> {normalize(f'form.{name}')}")
            for name in FORM_FIELDS
        }
        has_record = F.expr(f"bank_file_dtl_id IS NOT NULL AND NOT ({IS_REMOVAL})")
        action_rules = {
            "removed": F.col("withdrawn"),
            "added": ~has_record,
            "updated": F.col("changed_fields") != "",
        }
        comparison_df = (
            get_latest_decided_forms(self.tables)
            .join(last_changes(self.tables["payee_banks"]), ORGANIZATION_KEY, "left")
            .filter(has_record | ~F.col("withdrawn"))
            .withColumn("changed_fields", all_matching_rules(change_rules))
            .withColumn(
                "refresh_action", first_matching_rule(action_rules, "unchanged")
            )
        )
        operation = translate_code("refresh_action", OPERATIONS)
        return project(
            comparison_df,
            [
                "enrolment_id",
                *FILE_COLUMNS,
                "refresh_ts",
                "refresh_action",
                "changed_fields",
            ],
            recordoperation=F.coalesce(operation, "recordoperation"),
            refresh_ts=F.greatest(
                "refresh_ts", F.when(operation.isNotNull(), self.change_time())
            ),
            changed_fields=F.expr(
                "IF(refresh_action = 'updated', changed_fields, NULL)"
            ),
            **{
                name: F.expr(
                    f"IF(refresh_action IN ('added', 'updated'), form.{name}, {name})"
                )
                for name in FORM_FIELDS
            },
        )


@repeatable
def enrolment_bank_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Apply decided enrolment forms to the bank records and return each record with its changes.

    Run this before the bank extract, which then sends the new accounts, centres and addresses.
    """
    job = EnrolmentRefresh(Workspace(spark, source, output), run)
    job.execute()
    return job.plan
