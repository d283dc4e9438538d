"""Collapse timelines into periods: state changes, event bursts and merged date ranges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsettle.functions.dates import to_microseconds, time_bucket
from rxsettle.operators.running import (
    MIN,
    SUM,
    with_running_aggregates,
    with_window_aggregates,
)
from rxsettle.operators.skew import (
    split_hot_keys,
    split_hot_keys_with_bounds,
    with_range_buckets,
)


def state_periods(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    summarize: Callable[[DataFrame], DataFrame] = lambda periods: periods,
) -> DataFrame:
    """Return one row per run of consecutive events with the same state (gaps and islands).

    Events are ordered by ``time_col``, then ``state_col``; neither may be null. Returns ``keys``,
    ``state_col``, ``period_start``, ``period_end`` and ``next_state``. The last two come from the
    next run and are null for a key's final run.

    ``summarize`` is applied while the periods are still partitioned by key, so grouping by key
    needs no extra shuffle. Hot keys are split into time range buckets to avoid skew.
    """
    time_micros = to_microseconds(F.col(time_col))
    regular_df, hot_df, bounds = split_hot_keys_with_bounds(
        events.select(*keys, time_col, state_col), keys, time_micros
    )
    bucketed_df = with_range_buckets(hot_df, "_slot", time_micros, bounds).distinct()
    period_dfs = (
        _find_state_runs(regular_df, keys, time_col, state_col),
        _merge_adjacent_runs(
            _find_state_runs(bucketed_df, [*keys, "_slot"], time_col, state_col),
            keys,
            state_col,
        ),
    )
    columns = [*keys, state_col, "period_start", "period_end", "next_state"]
    return DataFrame.union(*(summarize(df.select(*columns)) for df in period_dfs))


def _find_state_runs(
    events: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time_col, state_col)
    return (
        events.withColumn("_before", F.lag(state_col).over(window))
        .filter(~F.col(state_col).eqNullSafe(F.col("_before")))
        .select(
            *keys,
            state_col,
            F.col(time_col).alias("period_start"),
            F.lead(time_col).over(window).alias("period_end"),
            F.lead(state_col).over(window).alias("next_state"),
            F.isnull("_before").alias("_is_first"),
        )
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], state_col: str
) -> DataFrame:
    """Merge runs that continue across bucket boundaries.

    Only a bucket's first and last runs can border another bucket, so only those are shuffled to
    a single task per key.
    """
    interior_bucket = F.expr("IF(_is_first OR period_end IS NULL, NULL, _slot)")
    window = Window.partitionBy(*keys, "_inner_slot").orderBy("period_start", state_col)
    is_continuation = F.col("_is_first") & F.col(state_col).eqNullSafe(
        F.lag(state_col).over(window)
    )
    return (
        runs.withColumn("_inner_slot", interior_bucket)
        .withColumns(
            {
                "_opening": F.when(~is_continuation, F.col("period_start")),
                "period_end": F.coalesce(
                    "period_end", F.lead("period_start").over(window)
                ),
                "next_state": F.coalesce("next_state", F.lead(state_col).over(window)),
            }
        )
        .withColumn("period_start", F.max("_opening").over(window))
        .filter(~F.col(state_col).eqNullSafe(F.col("next_state")))
    )


def find_bursts(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_minutes: int,
    min_timestamps: int,
) -> DataFrame:
    """Sessionize events and keep the bursts with at least ``min_timestamps`` distinct timestamps.

    Consecutive timestamps in a burst are at most ``gap_minutes`` apart. Returns ``keys``,
    ``burst_start``, ``burst_end`` and ``time_count``. Timestamps in the same gap-sized bucket
    always share a burst, so hot keys are pre-aggregated to one interval per bucket.
    """
    regular_df, hot_df = split_hot_keys(events.select(*keys, time_col), keys)
    intervals = regular_df.selectExpr(
        *keys, f"{time_col} AS _from", f"{time_col} AS _to", "1L AS _times"
    ).union(
        hot_df.distinct()
        .groupBy(*keys, time_bucket(time_col, gap_minutes).alias("_slot"))
        .agg(F.min(time_col), F.max(time_col), F.count("*"))
        .drop("_slot")
    )
    window = Window.partitionBy(*keys).orderBy("_from")
    gap = f"INTERVAL {gap_minutes} MINUTES"
    return (
        intervals.withColumns(
            {"_last": F.lag("_to").over(window), "_next": F.lead("_from").over(window)}
        )
        .filter(
            f"_from <= _last + {gap} OR _next <= _to + {gap} OR _times >= {min_timestamps}"
        )
        .withColumn("_opening", F.expr(f"IF(_from <= _last + {gap}, NULL, _from)"))
        .withColumn("burst_start", F.max("_opening").over(window))
        .groupBy(*keys, "burst_start")
        .agg(
            F.max("_to").alias("burst_end"),
            F.expr("sum(IF(_from = _last, 0, _times)) AS time_count"),
        )
        .filter(F.col("time_count") >= min_timestamps)
    )


def merge_date_ranges(
    ranges: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's date ranges that overlap or touch. A null ``end_col`` means open-ended.

    Returns ``keys``, ``period_start``, ``period_end`` and ``range_count``. ``ranges`` must have one
    row per key and start date, so the number of calendar days bounds each window partition.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    range_end = F.struct(
        F.isnull(end_col).alias("endless"), F.col(end_col).alias("day")
    )
    max_prior_end = F.max(range_end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_prior = F.col("_reached.endless") | (
        F.col(start_col) <= F.col("_reached.day")
    )
    new_period_start = F.when(overlaps_prior, None).otherwise(F.col(start_col))
    return (
        ranges.withColumn("_reached", max_prior_end)
        .withColumn("period_start", F.max(new_period_start).over(window))
        .groupBy(*keys, "period_start")
        .agg(
            F.max(range_end)["day"].alias("period_end"),
            F.count("*").alias("range_count"),
        )
    )


def count_events_within(
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_start_col: str,
    weight_col: str,
    duration: Column,
) -> DataFrame:
    """Count each key's events within ``duration`` after each distinct period start.

    ``is_start_col`` flags the rows that start a period, and ``weight_col`` holds the number of
    events per row. Both period bounds are inclusive. Returns ``keys``, ``time_col``,
    ``event_count`` and ``first_event``. To avoid a range join, each count is the difference
    between a reverse cumulative sum at the period's start and at its end.
    """
    reverse_order = [F.desc("_at"), "_side"]
    aggregations = {
        "_ahead": (SUM, F.col("_weight")),
        "_next": (MIN, F.expr("IF(_weight > 0, _at, NULL)")),
    }

    def explode_time_points(df: DataFrame) -> DataFrame:
        """Emit period ends (side -1), events (0) and period starts (1); ties sort in that order."""
        stack_expr = (
            f"stack(3, -1, _end, 0L, 0, {time_col}, {weight_col}, 1, {time_col}, 0L)"
        )
        return (
            df.withColumn("_end", F.col(time_col) + duration)
            .selectExpr(
                *keys, time_col, is_start_col, f"{stack_expr} AS (_side, _at, _weight)"
            )
            .filter(f"IF(_side = 0, _weight > 0, {is_start_col})")
        )

    def count_period_events(cumulative_df: DataFrame) -> DataFrame:
        return (
            cumulative_df.filter("_side <> 0")
            .groupBy(*keys, time_col)
            .agg(
                F.expr("max(_ahead) - min(_ahead) AS event_count"),
                F.min("_next").alias("_next"),
            )
            .selectExpr(
                *keys,
                time_col,
                "event_count",
                "IF(event_count > 0, _next, NULL) AS first_event",
            )
        )

    regular_df, hot_df, bounds = split_hot_keys_with_bounds(
        timeline, keys, to_microseconds(F.col(time_col))
    )
    bucketed_df = with_range_buckets(
        explode_time_points(hot_df), "_slot", to_microseconds(F.col("_at")), bounds
    )
    return count_period_events(
        with_window_aggregates(
            explode_time_points(regular_df), keys, reverse_order, aggregations
        )
    ).union(
        count_period_events(
            with_running_aggregates(
                bucketed_df, keys, -F.col("_slot"), reverse_order, aggregations
            )
        )
    )
