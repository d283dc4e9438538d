"""Test physical plan properties that affect scalability."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from rxsettle import Tables
from rxsettle.cli import commands
from rxsettle.operators.joins import lookup_join, salted_lookup_join
from rxsettle.operators.repeats import mark_duplicates
from rxsettle.operators.skew import quantile_bounds, with_range_buckets
from rxsettle.plans.results.lines import result_blocked_claims
from rxsettle.sources import tables as tables_module
from tests.comparison import assert_scalable_plan, get_executed_plan

REPORTS = {
    name: job
    for name, job in commands().items()
    if "output" not in inspect.signature(job).parameters
}
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_skewed_dataframe(spark, num_rows: int):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS k"
    )


def get_max_partition_fraction(df, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_global_windows(
    spark, data_dir, name
):
    assert_scalable_plan(REPORTS[name](spark, str(data_dir / "sf0.001")))


@pytest.mark.parametrize("report", [result_blocked_claims])
def test_replies_are_semi_joined_to_pending_claims_before_aggregation(
    spark, data_dir, report
):
    plan = get_executed_plan(report(spark, str(data_dir / "sf0.001")))
    assert re.search(r"partial_max_by.*\n(.*(Sort|Project) .*\n)*.*LeftSemi", plan)


def test_code_lists_are_broadcast_only_within_size_limit(
    spark, tables, configured, monkeypatch
):
    def get_join_plan() -> str:
        source = Tables(spark, tables())
        return get_executed_plan(
            source["claim_details"].join(source.codes("mfr", "mfr_id"), "mfr_id")
        )

    configured(LARGE_INPUT_CONF)
    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(tables_module, "MAX_BROADCAST_FILE_BYTES", 10)
    assert "Broadcast" not in get_join_plan()


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark, configured):
    configured(
        {
            **LARGE_INPUT_CONF,
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = create_skewed_dataframe(spark, 60_000)
    counts_df = df.groupBy("k").count()
    baseline_df = df.join(counts_df, "k", "left")
    actual_df = lookup_join(df, counts_df, ["k"])
    assert sorted(baseline_df.collect()) == sorted(actual_df.collect())
    assert "skew=true" in get_executed_plan(
        actual_df
    ) and "skew=true" not in get_executed_plan(baseline_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_detection_runs_only_when_lookup_is_not_broadcast(
    spark, configured, how
):
    df = create_skewed_dataframe(spark, 60_000)
    lookup_df = spark.range(50).selectExpr("id AS k", "-id AS v")
    fail_on_scan_df = df.filter("assert_true(id < 0) IS NULL")
    assert "BroadcastHashJoin" in get_executed_plan(
        salted_lookup_join(fail_on_scan_df, lookup_df, ["k"], ["id"], how)
    )

    broadcast_rows = salted_lookup_join(df, lookup_df, ["k"], ["id"], how).collect()
    configured({"spark.sql.autoBroadcastJoinThreshold": "100"})
    salted_df = salted_lookup_join(df, lookup_df, ["k"], ["id"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert sorted(salted_df.collect()) == sorted(broadcast_rows)


def test_large_duplicate_group_is_spread_across_partitions(spark, configured):
    configured({**LARGE_INPUT_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    marked_df = mark_duplicates(
        create_skewed_dataframe(spark, 30_000), ["k"], ["id"], only_repeated=True
    )
    assert get_max_partition_fraction(marked_df, F.spark_partition_id()) < 0.3


def test_range_buckets_are_balanced_for_skewed_values(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "IF(id % 10 = 0, id * 1000000, id) AS v"
    )
    bucketed_df = with_range_buckets(
        skewed_df,
        "slot",
        F.col("v"),
        quantile_bounds(skewed_df.sample(0.002, 0), F.col("v")),
    )
    assert get_max_partition_fraction(bucketed_df, F.col("slot")) < 0.06
