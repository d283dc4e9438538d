"""Reports on claim transition history, which a single stuck claim can heavily skew."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxsettle.functions.dates import to_microseconds
from rxsettle.operators.latest import latest_by
from rxsettle.operators.periods import find_bursts, state_periods
from rxsettle.operators.skew import split_hot_keys
from rxsettle.run import DEFAULT_RUN, Run
from rxsettle.sources.schemas import CLAIM_KEY
from rxsettle.sources.tables import Source, Tables

TRANSITION_ORDER = ["insert_ts", "claim_loctn_cd"]


def get_location_events(history: DataFrame) -> DataFrame:
    """Return the claim key, timestamp and location of history rows with a non-null location."""
    return history.filter("claim_loctn_cd IS NOT NULL").select(
        *CLAIM_KEY, *TRANSITION_ORDER
    )


def location_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return transition counts and wait times for each origin and destination location."""
    location_pair = ["from_loctn_cd", "to_loctn_cd"]

    def aggregate_by_claim(periods: DataFrame) -> DataFrame:
        wait_seconds = (
            to_microseconds(F.col("period_end"))
            - to_microseconds(F.col("period_start"))
        ) / 1e6
        return (
            periods.filter("next_state IS NOT NULL")
            .withColumnsRenamed(
                dict(zip(["claim_loctn_cd", "next_state"], location_pair))
            )
            .groupBy(*CLAIM_KEY, *location_pair)
            .agg(
                F.count("*").alias("moves"),
                F.sum(wait_seconds).alias("total"),
                F.max(wait_seconds).alias("longest"),
            )
        )

    events = get_location_events(Tables(spark, source)["claim_history"])
    return (
        state_periods(
            events, CLAIM_KEY, *TRANSITION_ORDER, summarize=aggregate_by_claim
        )
        .groupBy(*location_pair)
        .agg(
            F.sum("moves").alias("move_count"),
            F.count("*").alias("claim_count"),
            (F.sum("total") / F.sum("moves")).alias("mean_wait_seconds"),
            F.max("longest").alias("max_wait_seconds"),
        )
    )


def daily_location_backlog(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    start_date: date | None = None,
) -> DataFrame:
    """Return the end-of-day claim count per location for each day before the run.

    The range begins at ``start_date``, which defaults to the start of the year. Counts are a
    running sum of net arrivals and departures per day and location, which avoids exploding claims
    into daily rows. Hot-key claims are first reduced to their latest event of each day.
    """
    end_date = run.time.date() - timedelta(days=1)
    start_date = start_date or end_date.replace(month=1, day=1)
    events = (
        get_location_events(Tables(spark, source)["claim_history"])
        .withColumn("day", F.greatest(F.to_date("insert_ts"), F.lit(start_date)))
        .filter(F.col("day") <= end_date)
    )
    regular_events, hot_key_events = split_hot_keys(events, CLAIM_KEY)
    claim_window = Window.partitionBy(*CLAIM_KEY).orderBy(*TRANSITION_ORDER)
    location_window = Window.partitionBy("claim_loctn_cd").orderBy("day")
    valid_to = F.coalesce(
        F.date_sub(F.lead("day").over(location_window), 1), F.lit(end_date)
    )
    return (
        regular_events.unionByName(
            latest_by(hot_key_events, [*CLAIM_KEY, "day"], TRANSITION_ORDER)
        )
        .withColumn("left_loctn_cd", F.lag("claim_loctn_cd").over(claim_window))
        .selectExpr(
            "day",
            "stack(2, claim_loctn_cd, 1, left_loctn_cd, -1) AS (claim_loctn_cd, step)",
        )
        .filter("claim_loctn_cd IS NOT NULL")
        .groupBy("claim_loctn_cd", "day")
        .agg(F.sum("step").alias("net"))
        .withColumns(
            {"claim_count": F.sum("net").over(location_window), "until": valid_to}
        )
        .filter("claim_count > 0")
        .selectExpr(
            "explode(sequence(day, until)) AS backlog_dt",
            "claim_loctn_cd",
            "claim_count",
        )
    )


def claim_state_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return claims whose stored location does not match their latest location event."""
    tables = Tables(spark, source)
    latest_events = latest_by(
        get_location_events(tables["claim_history"]), CLAIM_KEY, TRANSITION_ORDER
    )
    return (
        tables["claims"]
        .select(*CLAIM_KEY, "curr_loctn_cd")
        .join(latest_events, CLAIM_KEY, "left")
        .filter("(curr_loctn_cd = claim_loctn_cd) IS NOT TRUE")
        .selectExpr(
            "received_id",
            "curr_loctn_cd",
            "claim_loctn_cd AS history_loctn_cd",
            "insert_ts AS history_ts",
            "IF(claim_loctn_cd IS NULL, 'no_history', 'differs') AS problem",
        )
    )


def claim_retry_bursts(
    spark: SparkSession, source: Source, gap_minutes: int = 10, min_attempts: int = 3
) -> DataFrame:
    """Return bursts in which the same message was logged repeatedly for a claim."""
    messages = Tables(spark, source)["claim_history"].filter("claim_msg_cd IS NOT NULL")
    bursts = find_bursts(
        messages, [*CLAIM_KEY, "claim_msg_cd"], "insert_ts", gap_minutes, min_attempts
    )
    return bursts.withColumnRenamed("time_count", "attempts")
