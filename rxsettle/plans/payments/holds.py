"""Payment hold rules, hold periods and the release of held claims."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import Location, Message
from rxsettle.functions.dates import utc_to_business_time
from rxsettle.functions.rules import first_matching_rule
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.columns import project
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.latest import latest_by
from rxsettle.operators.periods import merge_date_ranges
from rxsettle.operators.skew import estimate_group_sizes
from rxsettle.plans.claims.moves import (
    TRANSITION_COLUMNS,
    build_history_rows,
    apply_claim_transitions,
    update_audit_columns,
)
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import run_concurrently
from rxsettle.sources.feedback_files import validate_feedback
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

IMMEDIATE, DUE, HELD = "immediate", "due", "held"

_REPORT_ORDER = ["insert_ts", "release_dt", "hold_dt"]
_NEVER_HELD = "hold_dt IS NULL AND release_dt IS NULL"


def by_release(today: Column) -> Column:
    """Return the payment state, keeping any hold in effect until its release date."""
    return first_matching_rule(
        {IMMEDIATE: F.expr(_NEVER_HELD), DUE: F.col("release_dt") <= today}, HELD
    )


def by_hold_date(today: Column) -> Column:
    """Like ``by_release``, but a hold without a release date expires on its hold date."""
    is_expired = F.coalesce("release_dt", "hold_dt") <= today
    return first_matching_rule({IMMEDIATE: F.expr(_NEVER_HELD), DUE: is_expired}, HELD)


def by_future_hold(today: Column) -> Column:
    """Return ``HELD`` if the release date (hold date if null) is in the future, else ``DUE``."""
    return first_matching_rule({HELD: F.coalesce("release_dt", "hold_dt") > today}, DUE)


HOLD_RULES: dict[str, Callable[[Column], Column]] = {
    "by_release": by_release,
    "by_hold_date": by_hold_date,
    "by_future_hold": by_future_hold,
}


def lookup_by_payee(
    tables: Tables, claims: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Join claims to a payee lookup. Hot keys are salted, as a pharmacy chain is a single payee."""
    sizes = estimate_group_sizes(tables["claim_details"], ["payee_id"])
    return salted_lookup_join(
        claims, lookup_df, ["payee_id"], ["received_id"], sizes=sizes
    )


def with_latest_hold(
    tables: Tables, claims: DataFrame, feedback: DataFrame | None = None
) -> DataFrame:
    """Add ``hold_dt`` and ``release_dt`` from each payee's latest feedback record.

    ``feedback`` defaults to the ``bank_feedback`` table.
    """
    feedback = tables["bank_feedback"] if feedback is None else feedback
    latest = latest_by(
        feedback.select("payee_id", *_REPORT_ORDER), ["payee_id"], _REPORT_ORDER
    )
    return lookup_by_payee(tables, claims, latest.drop("insert_ts"))


def payment_hold_rules(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Classify payable claims under all three hold rules and flag conflicting hold decisions."""
    tables = Tables(spark, source)
    payable = tables.with_details(tables.claims_at(Location.PAYABLE))
    classified = project(
        with_latest_hold(tables, payable),
        ["received_id", "payee_id", "hold_dt", "release_dt", *HOLD_RULES],
        **{name: rule(run.today) for name, rule in HOLD_RULES.items()},
    )
    held_flags = [F.col(name) == HELD for name in HOLD_RULES]
    return classified.withColumn(
        "rules_differ", F.greatest(*held_flags) != F.least(*held_flags)
    )


def payee_hold_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each payee's hold and release records into continuous hold periods."""
    holds = (
        Tables(spark, source)["bank_feedback"]
        .filter("payee_id IS NOT NULL AND hold_dt IS NOT NULL")
        .groupBy("payee_id", "hold_dt")
        .agg(F.max("release_dt").alias("release_dt"))
        .filter("release_dt IS NULL OR release_dt > hold_dt")
    )
    periods = merge_date_ranges(holds, ["payee_id"], "hold_dt", "release_dt")
    return periods.withColumnRenamed("range_count", "hold_count")


class HoldRelease(Job):
    """Make held claims payable again if the latest feedback, stored or newly landed, allows it."""

    name = "hold_release"

    def select(self) -> DataFrame:
        tables = self.tables
        landed = (
            validate_feedback(tables.feed("feedback"), tables["payee_banks"])
            .filter("outcome = 'valid'")
            .withColumn("insert_ts", utc_to_business_time("landed_ts"))
        )
        feedback = tables["bank_feedback"].unionByName(landed, allowMissingColumns=True)
        is_released = F.isnotnull("payee_id") & (by_release(self.run.today) != HELD)
        return project(
            with_latest_hold(
                tables, tables.with_details(tables.claims_at(Location.HELD)), feedback
            ),
            [*TRANSITION_COLUMNS, "payee_id", "disb_amt", "hold_dt", "release_dt"],
            claim_msg_cd=F.when(is_released, Message.PAYABLE),
            new_loctn_cd=F.when(is_released, Location.PAYABLE).otherwise(Location.HELD),
        )

    def deliver(self) -> Summary:
        workspace, label = self.workspace, self.label
        transitions = self.plan.filter("claim_msg_cd IS NOT NULL")
        history = build_history_rows(transitions, self.run)
        released_count, *_ = run_concurrently(
            self.spark,
            transitions.count,
            lambda: apply_claim_transitions(
                workspace,
                transitions,
                [Location.HELD],
                label,
                **update_audit_columns(self.run),
            ),
            lambda: workspace.append("claim_history", history, label),
            lambda: workspace.append("claim_messages", history, label),
        )
        return {"claims_moved": released_count}


@repeatable
def held_claim_release(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Apply new bank feedback to held claims and return each with its resulting location."""
    job = HoldRelease(Workspace(spark, source, output), run)
    job.execute()
    return job.plan.select(
        "received_id", "payee_id", "disb_amt", "hold_dt", "release_dt", "new_loctn_cd"
    )
