"""Compare operators with brute-force reference implementations on random, skewed data."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from rxsettle.operators import joins, skew
from rxsettle.operators.graph import find_chain_roots, connected_components
from rxsettle.operators.joins import as_of_join, range_lookup_join
from rxsettle.operators.layout import (
    Field,
    LayoutError,
    conform,
    raise_on_violations,
    violations,
)
from rxsettle.operators.periods import find_bursts, count_events_within, state_periods
from rxsettle.operators.repeats import mark_duplicates
from rxsettle.operators.running import (
    forward_fill,
    id_block,
    with_unordered_row_number,
    with_global_row_number,
)
from tests.builders import create_dataframe, values
from tests.comparison import assert_same_rows

START = datetime(2026, 3, 8, 1)


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture(autouse=True)
def many_partitions(configured, monkeypatch):
    """Force small inputs through the code paths used for large inputs."""
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(joins, "is_broadcast_size", lambda df: False)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)


def generate_skewed_key(rng: random.Random) -> int:
    return 0 if rng.random() < 0.35 else rng.randrange(1, 60)


def generate_timestamped_rows(
    rng: random.Random, choices: list, minutes: int
) -> list[tuple]:
    return [
        (
            generate_skewed_key(rng),
            START + timedelta(minutes=rng.randrange(minutes)),
            rng.choice(choices),
        )
        for _ in range(900)
    ]


def group_by_key(rows: list[tuple]) -> dict[int, list[tuple]]:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_split_hot_keys_isolates_only_the_skewed_key(spark, rng):
    keys = [(generate_skewed_key(rng) or None,) for _ in range(3000)]
    regular_df, hot_df = skew.split_hot_keys(
        create_dataframe(spark, "k int", keys), ["k"]
    )
    assert set(values(hot_df, "k")) == {None}
    assert_same_rows(collect_rows(regular_df.union(hot_df)), keys)


def test_state_periods(spark, rng):
    rows = generate_timestamped_rows(rng, ["a", "a", "a", "b", "c"], 400)
    expected = []
    for key, events in group_by_key(rows).items():
        changes = [
            next(run) for _, run in groupby(sorted(events), key=lambda event: event[1])
        ]
        expected += [
            (key, state, start, *next_change)
            for (start, state), next_change in pairwise([*changes, (None, None)])
        ]
    actual_df = state_periods(
        create_dataframe(spark, "k int, t timestamp_ntz, s string", rows),
        ["k"],
        "t",
        "s",
    )
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize("min_times", [1, 3])
def test_find_bursts(spark, rng, min_times):
    rows = generate_timestamped_rows(rng, [0], 2000) + generate_timestamped_rows(
        rng, [0], 100
    )
    expected = []
    for key, events in group_by_key(rows).items():
        bursts = []
        for time, _ in sorted(set(events)):
            if not bursts or time - bursts[-1][-1] > timedelta(minutes=10):
                bursts.append([])
            bursts[-1].append(time)
        expected += [
            (key, burst[0], burst[-1], len(burst))
            for burst in bursts
            if len(burst) >= min_times
        ]
    actual_df = find_bursts(
        create_dataframe(spark, "k int, t timestamp_ntz, x int", rows),
        ["k"],
        "t",
        10,
        min_times,
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_count_events_within(spark, rng):
    rows = [
        (*row, rng.choice([0, 0, 1, 3]))
        for row in generate_timestamped_rows(rng, [True, False], 300)
    ]
    expected = set()
    for key, events in group_by_key(rows).items():
        for start in (time for time, is_window_start, _ in events if is_window_start):
            in_window = [
                (t, n)
                for t, _, n in events
                if n and start <= t <= start + timedelta(minutes=25)
            ]
            expected.add(
                (
                    key,
                    start,
                    sum(n for _, n in in_window),
                    min(in_window, default=[None])[0],
                )
            )
    events_df = create_dataframe(
        spark, "k int, t timestamp_ntz, opens boolean, n bigint", rows
    )
    actual_df = count_events_within(
        events_df, ["k"], "t", "opens", "n", F.expr("INTERVAL 25 MINUTES")
    )
    assert_same_rows(collect_rows(actual_df), list(expected))


def test_global_row_numbers_follow_sort_order(spark, rng):
    ids = rng.sample(range(-(10**12), 10**12), 500)
    numbered_df = with_global_row_number(
        create_dataframe(spark, "id bigint", [(n,) for n in ids]), "n", ["id"]
    )
    assert values(numbered_df, "n", "id") == list(enumerate(sorted(ids), 1))


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_unordered_row_numbers_are_contiguous_and_deterministic(spark, rng, keys):
    df = create_dataframe(
        spark,
        "k int, id int",
        [(generate_skewed_key(rng) if keys else 0, n) for n in range(500)],
    )
    numbered_rows = values(
        with_unordered_row_number(df, "n", ["id"], keys), "k", "n", "id"
    )
    for group in group_by_key(numbered_rows).values():
        assert [n for n, _ in group] == list(range(1, len(group) + 1))
    repartitioned_df = with_unordered_row_number(df.repartition(3), "n", ["id"], keys)
    assert values(repartitioned_df, "k", "n", "id") == numbered_rows


def test_forward_fill(spark, rng):
    rows = [
        (generate_skewed_key(rng), n * 5000, rng.choice([None] * 4 + [-n]))
        for n in range(400)
    ]
    last_by_key, expected = {}, []
    for key, n, value in rows:
        last_by_key[key] = last_by_key.get(key) if value is None else value
        expected.append((key, n, last_by_key[key]))
    filled_df = forward_fill(
        create_dataframe(spark, "k int, n bigint, v int", rows),
        "v",
        ["k"],
        id_block("n"),
        ["n"],
    )
    assert_same_rows(collect_rows(filled_df), expected)


def test_mark_duplicates(spark, rng):
    rows = [
        (generate_skewed_key(rng) or None, rng.choice([None, 1, 2]), n)
        for n in range(150)
    ]
    expected = []
    for group in group_by_key(rows).values():
        _, first_id = min((rank or 0, n) for rank, n in group)
        expected += [
            (n, *((len(group), first_id) if len(group) > 1 else (None, None)))
            for _, n in group
        ]
    marked_df = mark_duplicates(
        create_dataframe(spark, "k int, r int, n int", rows), ["k"], ["r", "n"]
    )
    assert_same_rows(
        collect_rows(marked_df.select("n", "group_size", "first.n")), expected
    )


def test_range_and_as_of_joins_by_date(spark, rng):
    def random_date() -> date:
        return date(2026, 1, 1) + timedelta(days=rng.randrange(70))

    probes = [(n, rng.choice([0, 1, 2, None]), random_date()) for n in range(300)] + [
        (300, 0, None)
    ]
    ranges = [
        (rng.randrange(2), random_date(), random_date(), rank) for rank in range(25)
    ]
    versions = sorted({(key, start) for key, start, _, _ in ranges})
    probe_df = create_dataframe(spark, "n int, k int, day date", probes)

    range_joined_df = range_lookup_join(
        probe_df,
        create_dataframe(spark, "k int, a date, b date, rank int", ranges),
        ["k"],
        "day",
        ("a", "b"),
        ["rank"],
    )
    assert values(range_joined_df, "n", "rank") == [
        (
            n,
            max(
                (
                    rank
                    for k, a, b, rank in ranges
                    if k == key and day and a <= day <= b
                ),
                default=None,
            ),
        )
        for n, key, day in probes
    ]
    as_of_joined_df = as_of_join(
        probe_df,
        create_dataframe(spark, "k int, since date", versions),
        ["k"],
        "day",
        "since",
    )
    assert values(as_of_joined_df, "n", "since") == [
        (
            n,
            max(
                (since for k, since in versions if k == key and day and since <= day),
                default=None,
            ),
        )
        for n, key, day in probes
    ]


def test_find_chain_roots(spark, rng):
    parents = {n: n - 1 for n in range(1, 70)} | {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        104: 101,
    }
    parents |= {n: rng.randrange(400) for n in range(200, 380)}

    def find_root(start: int) -> tuple:
        node, depth = start, 0
        while node in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        return (start, None, None) if node in parents else (start, node, depth)

    actual_df = find_chain_roots(
        create_dataframe(spark, "node bigint, parent bigint", list(parents.items()))
    )
    assert_same_rows(collect_rows(actual_df), [find_root(node) for node in parents])


def test_connected_components(spark, rng):
    edges = [(n, n + 1) for n in range(150)] + [(1000, n) for n in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(140)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        create_dataframe(spark, "a int, b int", edges)
    ).select("label", "node")
    components = [
        frozenset(node for (node,) in members)
        for members in group_by_key(collect_rows(actual_df)).values()
    ]
    assert set(components) == set(component_by_node.values())


def test_schema_validation_counts_nulls_overflow_and_precision_loss(spark):
    schema = [
        Field("name", mandatory=True),
        Field("amount", "decimal(4,2)"),
        Field("day", "date"),
    ]
    amounts = [Decimal("1.005"), Decimal(100), Decimal("99.99"), None]
    df = create_dataframe(
        spark,
        "name string, amount decimal(9,3)",
        list(zip([None, "", "a", "b"], amounts)),
    )
    violations_df = violations(df, schema, [])
    assert_same_rows(
        collect_rows(violations_df), [("name", "null", 1, 4), ("amount", "range", 2, 4)]
    )
    with pytest.raises(LayoutError, match="amount breaks rule range 2 times"):
        raise_on_violations(violations_df)
    raise_on_violations(violations(df.filter("name > ''"), schema, []))
    assert conform(df, schema, exact_types=True).dtypes == [
        (f.name, f.data_type) for f in schema
    ]
