"""Tests of how many table scans a daily settlement run and its steps perform."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import functions as F

from rxsettle import Tables, Workspace
from rxsettle.job import Job
from rxsettle.plans.claims.moves import build_history_rows, apply_claim_transitions
from rxsettle.plans.operations import settlement_day
from rxsettle.plans.replies.latest import with_reply_file
from rxsettle.run import DEFAULT_RUN
from tests import builders as build
from tests.builders import DAY, NEXT_RUN, claim, create_dataframe, values

LOCATION_CHANGES_SCHEMA = """
    received_id long, received_dt date, internal_claim_num string, claim_msg_cd string,
    new_loctn_cd string
"""


def count_rows_read(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files or caches."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        store.lastStageAttempt(n).inputRecords()
        for n in stages
        if tracker.getStageInfo(n)
    )


def create_location_change(spark, received_id: int, location: str):
    return create_dataframe(
        spark,
        LOCATION_CHANGES_SCHEMA,
        [(received_id, DAY, f"N{received_id}", "110", location)],
    )


def test_daily_run_skips_history_scan_when_no_stage_reads_messages(
    spark, tables, output, configured, monkeypatch
):
    history = [build.move(n, "110", "041") for n in range(1_000)]
    source = tables(claims=[claim(1, "041")], claim_history=history)
    paid_df = build_history_rows(create_location_change(spark, 1, "050"), DEFAULT_RUN)
    Workspace(spark, source, output).table("claim_messages").upsert(paid_df, "paid")

    class StubJob(Job):
        name = "probe"

        def select(self):
            return self.tables["claims"]

        def deliver(self):
            return dict.fromkeys(settlement_day.METRIC_NAMES, 0)

    monkeypatch.setattr(settlement_day, "STAGES", (StubJob,))
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    run_day = settlement_day.settlement_day_run
    assert count_rows_read(
        spark, lambda: run_day(spark, source, output, NEXT_RUN)
    ) < len(history)


def test_subsequent_transition_scans_source_once(spark, tables, output):
    claims = [claim(n, "041" if n else "011") for n in range(1_000)]
    workspace = Workspace(spark, tables(claims=claims), output)
    apply_claim_transitions(
        workspace, create_location_change(spark, 0, "020"), ["011"], "noticed"
    )
    paid_df = create_location_change(spark, 1, "050")
    rows_read = count_rows_read(
        spark, lambda: apply_claim_transitions(workspace, paid_df, ["041"], "paid")
    )
    assert len(claims) <= rows_read < 2 * len(claims)
    subset_df = workspace["claims"].filter("received_id < 3")
    assert values(subset_df, "received_id", "curr_loctn_cd") == [
        (0, "020"),
        (1, "050"),
        (2, "041"),
    ]


def test_large_reply_file_lookup_scans_replies_once(spark, tables, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    replies = [build.reply(n, n) for n in range(20_000)]
    source = Tables(
        spark, tables(claim_replies=replies, file_log=[build.logged_file(1, "003")])
    )
    rows_read = count_rows_read(
        spark, lambda: with_reply_file(source, source["claim_replies"])
    )
    assert len(replies) <= rows_read < 2 * len(replies)


@pytest.mark.parametrize(
    "location, ids", [("011", [None, None, 2, 2, 3]), ("041", [1] * 4)]
)
def test_select_for_update_matches_filtered_read_with_null_and_duplicate_ids(
    spark, tables, output, location, ids
):
    source = tables(
        claims=[*(claim(n, "011") for n in (None, None, 1, 1, 2, 2)), claim(3, None)]
    )
    claims_table = Workspace(spark, source, output).table("claims")
    before_df = claims_table.read_for_update()
    for label, (received_id, new_location) in enumerate(
        [(1, "020"), (3, "020"), (1, "041")]
    ):
        claim_df = before_df.filter(F.col("received_id") == received_id)
        claims_table.upsert(
            claim_df.withColumn("curr_loctn_cd", F.lit(new_location)), str(label)
        )
    tables(claims=[claim(3, "011")])
    predicate = F.col("curr_loctn_cd") == location
    actual = claims_table.select_for_update(predicate).collect()
    assert Counter(actual) == Counter(
        claims_table.read_for_update().filter(predicate).collect()
    )
    assert Counter(row.received_id for row in actual) == Counter(ids)
