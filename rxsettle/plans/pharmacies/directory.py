"""Pharmacy directory snapshot, change history and claim validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsettle.codes import JOB_USER_ID
from rxsettle.functions.rules import first_matching_rule
from rxsettle.job import repeatable
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.latest import latest_by
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sinks.snapshot import refresh_snapshot
from rxsettle.sources.tables import Source, Tables
from rxsettle.workspace import Workspace

TRACKED_FIELDS = [
    "dba_name",
    "line_1_adr",
    "invld_state_cd",
    "deactvtn_cd",
    "stus_340b_sw",
]


@repeatable
def pharmacy_directory_snapshot(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    target: str = "pharmacy_directory",
    strict: bool = False,
) -> DataFrame:
    """Overwrite the pharmacy directory snapshot unless the source is empty, and return its rows."""
    workspace = Workspace(spark, source, output)
    snapshot_df = workspace["pharmacies"].selectExpr(
        "*",
        f"{JOB_USER_ID}L AS insert_user_id",
        "CAST(NULL AS timestamp_ntz) AS update_ts",
    )
    return refresh_snapshot(workspace, target, snapshot_df, run, strict)


def pharmacy_directory_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return name, address and status changes between consecutive versions of each pharmacy.

    Rows are first aggregated by pharmacy and date, so each window partition holds at most one
    row per day.
    """
    version_window = Window.partitionBy("ncpdp_id").orderBy("hstry_vrsn_dt")
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in TRACKED_FIELDS
    )
    return (
        Tables(spark, source)["pharmacies"]
        .filter("ncpdp_id IS NOT NULL AND hstry_vrsn_dt IS NOT NULL")
        .groupBy("ncpdp_id", "hstry_vrsn_dt")
        .agg(*(F.max(name).alias(name) for name in TRACKED_FIELDS))
        .withColumn(
            "previous",
            F.lag(F.struct("hstry_vrsn_dt", *TRACKED_FIELDS)).over(version_window),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "ncpdp_id",
            "hstry_vrsn_dt",
            "field_name",
            "previous.hstry_vrsn_dt AS previous_vrsn_dt",
            "old_value",
            "new_value",
        )
    )


def claim_pharmacy_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return claims whose pharmacy is unknown or was not open on the service date."""
    tables = Tables(spark, source)
    versions_df = (
        tables["pharmacies"]
        .groupBy(F.col("npi").alias("srvc_npi_num"), "hstry_vrsn_dt")
        .agg(
            F.min("store_open_dt").alias("store_open_dt"),
            F.max("store_clsr_dt").alias("store_clsr_dt"),
        )
    )
    latest_df = latest_by(
        versions_df, ["srvc_npi_num"], ["hstry_vrsn_dt"], listed=F.lit(True)
    )
    validation_rules = {
        "no_npi": F.isnull("srvc_npi_num"),
        "unknown": F.isnull("listed"),
        "not_open": F.expr("srvc_dt < store_open_dt"),
        "closed": F.expr("srvc_dt > store_clsr_dt"),
    }
    return (
        salted_lookup_join(
            tables["claims"], latest_df, ["srvc_npi_num"], ["received_id"]
        )
        .withColumn("problem", first_matching_rule(validation_rules))
        .filter("problem IS NOT NULL")
        .select(
            "received_id",
            "srvc_npi_num",
            "srvc_dt",
            "problem",
            "store_open_dt",
            "store_clsr_dt",
        )
    )
