"""Publish claims to a queue and persist consumed claim messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rxsettle.functions.text import json_object
from rxsettle.job import Job, Summary, repeatable
from rxsettle.operators.columns import project, count_by_condition
from rxsettle.operators.latest import latest_by
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import run_concurrently
from rxsettle.sinks.outbox import in_full_batches
from rxsettle.sinks.table import Table
from rxsettle.sources.messages import (
    DELIVERY_KEY,
    MESSAGE_SCHEMA,
    dead_letters,
    decode_deliveries,
)
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Source
from rxsettle.workspace import Workspace

log = logging.getLogger(__name__)

CLAIM_OUTBOX = "claim_outbox"


def build_outbox_messages(batched_claims: DataFrame) -> DataFrame:
    """Build outbox messages from claims that already have ``batch_no`` and ``entry_id``."""
    body_columns = [*CLAIM_KEY, "internal_claim_num"]
    return project(
        batched_claims,
        [*body_columns, "body", "batch_no", "entry_id"],
        body=json_object(*body_columns),
    )


@repeatable
def claim_message_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Publish every stored claim to the outbox in batches of ten and return the messages."""
    workspace = Workspace(spark, source, output)
    messages = build_outbox_messages(
        in_full_batches(workspace["claims"], "received_id")
    )
    outbox = workspace.table(CLAIM_OUTBOX, messages.schema)
    outbox.append(messages, run.id)
    published = outbox.read_load(run.id)
    counts = published.selectExpr("count(*)", "coalesce(max(batch_no), 0)").first()
    log.info("claim_outbox: %d messages in %d batches", *counts)
    return published


class MessageConsumer(Job):
    """Persist each message's latest decodable delivery before acknowledging any deliveries."""

    name = "message_consume"

    @property
    def store(self) -> Table:
        return self.workspace.table("message_store", MESSAGE_SCHEMA, ["message_id"])

    @property
    def acknowledged(self) -> Table:
        return self.workspace.table(
            "acknowledged", "message_id string, delivery_no bigint"
        )

    def select(self) -> DataFrame:
        acked_keys = self.acknowledged.read().toDF("file_name", "line_no")
        return decode_deliveries(
            self.tables.feed("queue").join(acked_keys, acked_keys.columns, "left_anti")
        )

    def deliver(self) -> Summary:
        summary = count_by_condition(
            self.plan, decoded="outcome = 'decoded'", set_aside="outcome <> 'decoded'"
        )
        if any(summary.values()):
            decoded = self.plan.filter("outcome = 'decoded'")
            run_concurrently(
                self.spark,
                lambda: self.store.merge(decoded, _get_latest_deliveries, self.label),
                lambda: self.quarantine("undecodable", dead_letters(self.plan)),
            )
            self.acknowledged.append(self.plan.select(*DELIVERY_KEY), self.label)
        return summary


@repeatable
def claim_message_consume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Decode queued claim messages into a table keyed by message ID and return the table."""
    job = MessageConsumer(Workspace(spark, source, output), run)
    job.execute()
    return job.store.read()


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return latest_by(deliveries, ["message_id"], ["delivery_no"])
