"""Tables maintained incrementally from the claim transition and reply streams."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsettle.codes import Message
from rxsettle.functions.dates import hour_start, time_bucket
from rxsettle.functions.rules import first_matching_rule
from rxsettle.operators.changes import find_new_rows
from rxsettle.operators.joins import salted_lookup_join
from rxsettle.operators.periods import count_events_within
from rxsettle.plans.claims.history import TRANSITION_ORDER, get_location_events
from rxsettle.plans.notices.updates import resolution_id
from rxsettle.plans.replies.latest import key_replies_by_claim
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.session import materialize
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.streaming.runner import run_stream, stream_table, upsert_aggregate
from rxsettle.workspace import Workspace

_KEY_SCHEMA = "received_id bigint, received_dt date"
_EVENT_SCHEMA = f"""
    {_KEY_SCHEMA}, insert_ts timestamp_ntz, noticed boolean, replies bigint, day bigint, week bigint
"""
_MATCH_SCHEMA = f"{_KEY_SCHEMA}, notice_ts timestamp_ntz, reply_count bigint, first_reply_ts timestamp_ntz"
_RESOLUTION_SCHEMA = (
    "dedupe_id string, received_id bigint, event_ts timestamp_ntz, bucket int"
)
_NUM_BUCKETS = 64


def stream_claim_location(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain and return a lookup table of each claim's current location."""
    locations = (
        get_location_events(stream_table(spark, source, "claim_history"))
        .groupBy(*CLAIM_KEY)
        .agg(
            F.max(F.struct(*TRANSITION_ORDER))["claim_loctn_cd"].alias(
                "claim_loctn_cd"
            ),
            F.min("insert_ts").alias("first_ts"),
            F.max("insert_ts").alias("last_ts"),
            F.count("*").alias("event_count"),
        )
    )
    workspace = Workspace(spark, source, output)
    return upsert_aggregate(workspace, "claim_locations", locations, CLAIM_KEY).read()


def stream_hourly_moves(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count transitions and message-to-location mapping mismatches per hour and location."""
    workspace = Workspace(spark, source, output)
    counts = (
        stream_table(spark, source, "claim_history")
        .filter("claim_loctn_cd IS NOT NULL")
        .join(
            workspace.codes("msg_loctn", "claim_msg_cd", maps_to="mapped"),
            "claim_msg_cd",
            "left",
        )
        .groupBy(hour_start("insert_ts").alias("hour_start"), "claim_loctn_cd")
        .agg(
            F.count("*").alias("event_count"),
            F.expr("count_if(mapped IS DISTINCT FROM claim_loctn_cd) AS off_map_count"),
        )
    )
    table = upsert_aggregate(
        workspace, "hourly_moves", counts, ["hour_start", "claim_loctn_cd"]
    )
    return table.read()


def stream_resolution_dedupe(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate resolution events, emit each message once and return the outbox.

    The outbox itself is the deduplication state, so duplicates can be arbitrarily far apart. A
    claim number starts with its source and day, and the outbox is partitioned by a hash of that
    prefix. Each batch therefore reads only the claims for its own received dates and the matching
    outbox partitions.
    """
    workspace = Workspace(spark, source, output)
    outbox = workspace.table(
        "resolution_events", _RESOLUTION_SCHEMA, partition_by=["bucket"]
    )
    source_and_day = F.substring("dedupe_id", 1, len("40-2026182"))
    bucket = (
        F.pmod(F.xxhash64(source_and_day), _NUM_BUCKETS).cast("int").alias("bucket")
    )

    def emit_new_messages(batch_df: DataFrame, label: str) -> None:
        first_events = materialize(
            batch_df.groupBy(*CLAIM_KEY).agg(F.min("insert_ts").alias("event_ts"))
        )
        claims = workspace["claims"].filter(
            _is_in("received_dt", _collect_distinct_values(first_events, "received_dt"))
        )
        messages = materialize(
            first_events.join(
                claims.filter("internal_claim_num IS NOT NULL"), CLAIM_KEY
            )
            .groupBy(resolution_id("mrn_txn_cd").alias("dedupe_id"))
            .agg(F.min(F.struct("event_ts", "received_id")).alias("first"))
            .select("dedupe_id", "first.*", bucket)
        )
        pruned_outbox = outbox.read().filter(
            _is_in("bucket", _collect_distinct_values(messages, "bucket"))
        )
        sent_messages = pruned_outbox.join(messages, "dedupe_id", "left_semi")
        outbox.append(find_new_rows(messages, sent_messages, ["dedupe_id"]), label)

    history = stream_table(spark, source, "claim_history")
    resolutions = history.filter(F.col("claim_msg_cd") == Message.NO_REPLY_NEEDED)
    run_stream(
        workspace,
        "resolution_dedupe",
        resolutions.select(*CLAIM_KEY, "insert_ts"),
        emit_new_messages,
    )
    return outbox.read().drop("bucket")


def stream_notice_reply_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run: Run = DEFAULT_RUN,
    reply_days: int = 14,
) -> DataFrame:
    """Match notices to the replies that follow within ``reply_days`` and return all notices.

    A stream-stream join would produce every notice-reply pair for a stuck claim and would require
    a watermark. Instead, each batch is stored as counts per claim and timestamp, partitioned by
    week. Matches are recomputed only for the notices the batch can affect, reading only the
    surrounding week partitions.
    """
    workspace = Workspace(spark, source, output)
    events_table = workspace.table(
        "notice_reply_events", _EVENT_SCHEMA, partition_by=["week"]
    )
    matches_table = workspace.table(
        "notice_replies", _MATCH_SCHEMA, [*CLAIM_KEY, "notice_ts"]
    )
    reply_window = F.expr(f"INTERVAL {reply_days * 24} HOURS")

    def update_matches(batch_df: DataFrame, label: str) -> None:
        counts = batch_df.groupBy(*CLAIM_KEY, "insert_ts").agg(
            F.bool_or("is_notice").alias("noticed"),
            F.expr("count_if(NOT is_notice) AS replies"),
        )
        counts_with_day = counts.withColumn("day", time_bucket("insert_ts", 24 * 60))
        events_table.append(
            counts_with_day.withColumn("week", F.expr("day DIV 7")), label
        )
        new_events = events_table.read_load(label)
        affected_days = {
            day - offset
            for day in _collect_distinct_values(new_events, "day")
            for offset in range(reply_days + 1)
        }
        weeks = {
            (day + offset) // 7
            for day in affected_days
            for offset in range(reply_days + 1)
        }
        pruned_events = events_table.read().filter(_is_in("week", weeks))
        batch_keys = new_events.select(*CLAIM_KEY)
        timeline = salted_lookup_join(
            pruned_events, batch_keys.distinct(), CLAIM_KEY, ["insert_ts"], "left_semi"
        )
        timeline = timeline.withColumn(
            "noticed", F.col("noticed") & _is_in("day", affected_days)
        )
        matches = count_events_within(
            materialize(timeline),
            CLAIM_KEY,
            "insert_ts",
            "noticed",
            "replies",
            reply_window,
        )
        matches_table.upsert(matches.toDF(*matches_table.schema.names), label)

    history = stream_table(spark, source, "claim_history")
    notices = history.filter(F.col("claim_msg_cd") == Message.REPLY_AWAITED)
    replies = key_replies_by_claim(
        stream_table(spark, source, "claim_replies"), ["insert_ts"]
    )
    events = notices.selectExpr(*CLAIM_KEY, "insert_ts", "true AS is_notice").union(
        replies.selectExpr(*CLAIM_KEY, "insert_ts", "false AS is_notice")
    )
    run_stream(workspace, "notice_reply_match", events, update_matches)

    status_rules = {
        "answered": F.col("reply_count") > 0,
        "overdue": F.col("notice_ts") + reply_window < run.today.cast("timestamp_ntz"),
    }
    return matches_table.read().withColumn(
        "status", first_matching_rule(status_rules, "waiting")
    )


def _collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect distinct values to the driver. Only for low-cardinality columns (days, buckets)."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _is_in(column: str, values: Iterable) -> Column:
    return F.col(column).isin(list(values))
