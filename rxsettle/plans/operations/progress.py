"""Progress reports built from the persisted output of all runs in a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import JOB_USER_ID, Message
from rxsettle.operators.latest import latest_by
from rxsettle.plans.intake.ingest import ClaimIngest
from rxsettle.plans.intake.reports import PARQUET_FEED
from rxsettle.plans.prices.negotiated import PriceLoad
from rxsettle.plans.results.job import ResultJob
from rxsettle.sinks.file_ledger import COMPLETED, FileLedger
from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace


def claim_progress(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each claim's location and its counts of notices, payments and results sent."""
    workspace = Workspace(spark, source, output)
    transitions = workspace["claim_history"].filter(
        f"claim_msg_cd_json IS NOT NULL AND insert_user_id = {JOB_USER_ID}"
    )
    # Count results from saved plans: a result is logged only if its message is not yet in history.
    plan_glob = f"runs/{ResultJob.name}/started/*/plan"
    results = workspace.read_files(plan_glob, "received_id bigint, is_sent boolean")
    message = F.col("claim_msg_cd")
    is_notice = message.isin(Message.REPLY_AWAITED, Message.NO_REPLY_NEEDED)
    sent_counts = (
        transitions.select("received_id", "claim_msg_cd")
        .unionByName(results, allowMissingColumns=True)
        .groupBy("received_id")
        .agg(
            F.count_if(is_notice).alias("notices"),
            F.count_if(message == Message.PAYMENT_REQUESTED).alias("payments"),
            F.count_if("is_sent").alias("results"),
        )
    )
    claims = workspace["claims"].select(
        "received_id", "curr_loctn_cd", "mrn_process_dt"
    )
    return claims.join(sent_counts, "received_id", "left").fillna(
        0, sent_counts.columns[1:]
    )


def landed_file_status(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the load status and current stored row count of each claim and price file.

    ``status`` refers to the latest delivery, and ``completed_ts`` to the last successful load.
    """
    workspace = Workspace(spark, source, output)
    ingest_job = ClaimIngest(workspace)
    price_job = PriceLoad(workspace)
    claims = workspace.table(
        "ingested_claims", "file_name string, received_id bigint"
    ).read()
    prices = price_job.table.read().selectExpr(
        "file_name", "CAST(NULL AS bigint) AS received_id"
    )
    return _files(PARQUET_FEED, FileLedger(ingest_job), claims).union(
        _files("price", FileLedger(price_job), prices)
    )


def _files(feed: str, ledger: FileLedger, loaded_df: DataFrame) -> DataFrame:
    completed_ts = F.max(F.when(F.col("status") == COMPLETED, F.col("handled_ts")))
    files = latest_by(
        ledger.table.read(), ["file_name"], ["handled_ts"], completed_ts=completed_ts
    )
    stats = loaded_df.groupBy("file_name").agg(
        F.count("*").alias("rows_stored"),
        F.min("received_id").alias("least_received_id"),
    )
    files = files.select("file_name", "status", "completed_ts").join(
        stats, "file_name", "left"
    )
    return files.fillna(0, "rows_stored").select(F.lit(feed).alias("feed"), "*")
