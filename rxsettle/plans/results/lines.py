"""Build result file lines from settled claims and report why any claims are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import Location, Message, Transaction
from rxsettle.functions.rules import (
    all_of,
    all_matching_rules,
    first_matching_rule,
    translate_code,
)
from rxsettle.operators.columns import project
from rxsettle.operators.layout import names, raise_on_violations
from rxsettle.plans import exchange
from rxsettle.plans.claims.moves import TRANSITION_COLUMNS, with_transition
from rxsettle.plans.replies.latest import get_latest_replies
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Source, Tables

# Closing message for each settlement location.
CLOSING_MESSAGES = {
    Location.SETTLED_IN_HUB: Message.CLOSED_IN_HUB,
    Location.SETTLED_OUTSIDE: Message.CLOSED_OUTSIDE,
}
# Fields of the claim and its latest reply that must be non-null for a result to be sent.
REQUIRED_CLAIM_FIELDS = """
    mrn_process_dt internal_claim_num medicare_src_of_coverage srvc_dt rx_srvc_ref_num fill_num
    srvc_npi_num prescriber_id ndc_cd drug_id quantity_dispensed days_supply
    orig_submitting_contract_num mfp_amt
""".split()
REQUIRED_REPLY_FIELDS = ["mra_pm_yn", "mra_rfnd_calc_mthd_cd", "mra_rfnd_amt"]

RESULT_COLUMNS = [
    *CLAIM_KEY,
    *"curr_loctn_cd mfr_id mfr_ref_id drug_id folder mrn_process_dt transaction_cd".split(),
    *exchange.CLAIM_COLUMNS,
    *names(exchange.REPLY_LAYOUT),
    "claim_final_dt",
    *names(exchange.PAYMENT_LAYOUT),
]


def result_blocked_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return settled claims excluded from the result files, each with its first blocking reason."""
    missing_fields = all_matching_rules(_missing_field_conditions())
    reason = first_matching_rule(
        {**_blocking_conditions(), "incomplete": F.col("missing") != ""}
    )
    return (
        _get_settled_claims(Tables(spark, source), REQUIRED_REPLY_FIELDS)
        .withColumn("missing", missing_fields)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "received_id",
            "curr_loctn_cd",
            "reason",
            "IF(reason = 'incomplete', missing, NULL) AS missing_fields",
        )
    )


def result_layout_check(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, strict: bool = False
) -> DataFrame:
    """Count layout violations per result file and field."""
    violations_df = exchange.count_layout_violations(
        build_result_lines(Tables(spark, source), run)
    )
    if strict:
        raise_on_violations(violations_df)
    return violations_df


def build_result_lines(tables: Tables, run: Run) -> DataFrame:
    """Build the lines of all result files, each with the transition that closes its claim."""
    payment_columns = {
        name: F.expr(f"IF(curr_loctn_cd = '{Location.SETTLED_IN_HUB}', {name}, NULL)")
        for name in names(exchange.PAYMENT_LAYOUT)
    }
    return project(
        _get_closable_claims(tables, names(exchange.REPLY_LAYOUT)),
        [*RESULT_COLUMNS, "process_dt", "claim_msg_cd", "new_loctn_cd"],
        folder=exchange.build_mfr_drug_path("MRR"),
        process_dt=F.col("mrn_process_dt"),
        transaction_cd=F.lit(Transaction.RESULT),
        claim_final_dt=run.today,
        **exchange.derived_claim_columns(),
        **payment_columns,
    )


def result_moves(tables: Tables) -> DataFrame:
    """Return the same transitions as ``build_result_lines``, reading only the required columns."""
    return project(
        _get_closable_claims(tables, REQUIRED_REPLY_FIELDS), TRANSITION_COLUMNS
    )


def _get_closable_claims(tables: Tables, reply_columns: list[str]) -> DataFrame:
    is_closable = all_of(
        ~condition
        for condition in {
            **_blocking_conditions(),
            **_missing_field_conditions(),
        }.values()
    )
    closable_df = _get_settled_claims(tables, reply_columns).filter(is_closable)
    return with_transition(
        tables, closable_df, translate_code("curr_loctn_cd", CLOSING_MESSAGES)
    )


def _get_settled_claims(tables: Tables, reply_columns: list[str]) -> DataFrame:
    return (
        tables.with_details(tables.claims_at(*CLOSING_MESSAGES))
        .join(
            get_latest_replies(tables, reply_columns, list(CLOSING_MESSAGES)),
            CLAIM_KEY,
            "left",
        )
        .join(tables.codes("mfr", "mfr_id", maps_to="mfr_ref_id"), "mfr_id", "left")
    )


def _blocking_conditions() -> dict[str, Column]:
    return {
        "no_manufacturer": F.isnull("mfr_ref_id"),
        "no_payee": F.isnull("pymt_pref"),
        "no_reply": F.isnull("mra_received_id"),
        "no_latest_reply": F.col("lost_by_pairmax"),
    }


def _missing_field_conditions() -> dict[str, Column]:
    null_checks = {
        name: F.expr(f"{name} IS NULL")
        for name in REQUIRED_CLAIM_FIELDS + REQUIRED_REPLY_FIELDS
    }
    is_settled_in_hub = F.col("curr_loctn_cd") == Location.SETTLED_IN_HUB
    return {**null_checks, "sort_key": is_settled_in_hub & F.isnull("sort_key")}
