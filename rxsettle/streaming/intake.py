"""Streaming ingestion of claim files and queue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxsettle.plans.intake.ingest import ClaimIngest
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import cached
from rxsettle.sources.landing import stream_claim_files
from rxsettle.sources.messages import DELIVERY_KEY, dead_letters, decode_deliveries
from rxsettle.sources.tables import Source, Tables
from rxsettle.streaming.runner import Clock, make_run_factory, run_stream, stream_table
from rxsettle.workspace import Workspace

_INGESTED_SCHEMA = """
    file_name string, row_no bigint, received_id bigint, data_src_cd string, clm_cntl_num string,
    dos date
"""


def stream_claim_folder(
    spark: SparkSession,
    source: Source,
    landing_dir: str,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    files_per_batch: int = 1000,
    clock: Clock | None = None,
) -> DataFrame:
    """Ingest Parquet claim files as they arrive in ``landing_dir``, each record exactly once."""
    records = stream_claim_files(spark, landing_dir, files_per_batch)
    return ingest_claim_stream(Workspace(spark, source, output), records, run, clock)


def ingest_claim_stream(
    workspace: Workspace,
    records: DataFrame,
    run: Run = DEFAULT_RUN,
    clock: Clock | None = None,
) -> DataFrame:
    """Ingest each micro-batch of ``records`` and return selected columns of the ingest table.

    A batch should contain whole files, as those from ``stream_claim_files`` do: rows that arrive
    for an already completed file are quarantined. Each batch has its own run timestamp and
    continues the persisted ID sequence from the previous batch. IDs stay aligned with row numbers.
    """
    next_run = make_run_factory(workspace.spark, run, clock)

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        tables = Tables(workspace.spark, workspace, claim_landing=batch_df)
        ClaimIngest(workspace, next_run(), tables, label, close_gaps=False).execute()

    run_stream(workspace, "claim_stream", records, ingest_batch)
    return workspace.table("ingested_claims", _INGESTED_SCHEMA).read()


def stream_message_decode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode the queue stream and return the union of decoded and dead-letter deliveries."""
    workspace = Workspace(spark, source, output)
    lines = stream_table(spark, source, "landed_lines").filter("feed = 'queue'")
    deliveries = decode_deliveries(lines)
    decoded_table = workspace.table(
        "decoded_deliveries", deliveries.drop("body").schema
    )
    dead_letter_table = workspace.table("dead_letters", dead_letters(deliveries).schema)

    def route_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            decoded_table.append(batch_df.filter("outcome = 'decoded'"), label)
            dead_letter_table.append(dead_letters(batch_df), label)

    run_stream(workspace, "message_decode", deliveries, route_batch)
    return (
        decoded_table.read()
        .unionByName(dead_letter_table.read(), allowMissingColumns=True)
        .select(
            *DELIVERY_KEY,
            "outcome",
            "received_id",
            "internal_claim_num",
            "clm_cntl_num",
            "cardhldr_id",
        )
    )
