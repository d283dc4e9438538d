"""Helpers for reading tables as streams and running them with exactly-once semantics."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rxsettle.run import Run
from rxsettle.session import scratch_scope
from rxsettle.sinks.table import Table
from rxsettle.sources.schemas import SCHEMAS
from rxsettle.workspace import Workspace

# Trigger interval, e.g. "1 minute". If set on the session, streams run until they are stopped.
INTERVAL_SETTING = "spark.rxsettle.streamInterval"

# Returns the current time as a timezone-aware datetime.
Clock = Callable[[], datetime]

# Keep state on disk in RocksDB, because it may hold a row for every claim.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream. Each micro-batch includes all new files."""
    # A plain path must be a directory; a glob also matches a single-file table.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{folder}/{{{name}.parquet}}"
    )


def make_run_factory(
    spark: SparkSession, run: Run, clock: Clock | None = None
) -> Callable[[], Run]:
    """Return a factory that creates a ``Run`` for each micro-batch, timestamped by ``clock``.

    Without a clock, a long-running stream adds the elapsed time to the timestamp of ``run``, and
    any other stream reuses ``run`` unchanged.
    """
    start_time = time.monotonic()

    def default_clock() -> datetime:
        return run.instant + timedelta(seconds=time.monotonic() - start_time)

    if not (clock or spark.conf.get(INTERVAL_SETTING, None)):
        return lambda: run
    return lambda: Run.at((clock or default_clock)(), run.environment)


def run_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, label)`` per micro-batch until the stream is drained or stopped.

    After a failure, Spark replays the same batch with the same label. A handler that uses the label
    as the idempotency key for all its writes therefore neither loses nor duplicates rows.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"{name}-{batch_id:08d}")

    interval = workspace.spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", workspace.path("checkpoints", name))
        .trigger(**trigger)
    )
    with _apply_default_settings(workspace.spark, _STATE_SETTINGS):
        query = writer.start()
    query.awaitTermination()


def parse_batch_number(label: str) -> int:
    return int(label.rpartition("-")[2])


def upsert_aggregate(
    workspace: Workspace, name: str, agg_df: DataFrame, key: list[str]
) -> Table:
    """Keep table ``name`` in sync with a streaming aggregate by upserting only the changed rows."""
    table = workspace.table(name, agg_df.schema, key)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # Force evaluation: the aggregate commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label)

    run_stream(workspace, name, agg_df, upsert_batch, "update")
    return table


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set on the session; a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
