from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from rxsettle.llm.mixing import SourceMixer, cyclic_weights, fixed_weights
from rxsettle.llm.queries import SOURCE_MIX
from tests.builders import create_dataframe, values
from tests.llm.corpus import add_conflicting_columns

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def create_source_docs(spark, **sizes: list[int]):
    """Create documents with the given word counts per source; source ``none`` maps to null."""
    rows = [(name, size) for name, word_counts in sizes.items() for size in word_counts]
    return create_dataframe(
        spark,
        SOURCE_DOCS_SCHEMA,
        [
            (n, "w " * size, None if name == "none" else name)
            for n, (name, size) in enumerate(rows)
        ],
    )


def test_redistributes_unused_budget_from_small_sources(spark):
    # Z, a, b and null have weights 5, 2, 1 and 5. Z is capped at 30. Of the remaining 970, null
    # would get 606 but is capped at 450, leaving 520 to split between a and b.
    docs = create_source_docs(spark, a=[4] * 100, b=[4] * 110, Z=[5, 5], none=[3] * 50)
    report_df = SOURCE_MIX.report(add_conflicting_columns(docs))
    totals = (
        report_df.groupBy("source", "source_size", F.round("target", 3))
        .sum("taken")
        .collect()
    )
    assert {row[0]: row[1:3] for row in totals} == {
        "Z": (10, 30.0),
        None: (150, 450.0),
        "a": (400, 346.667),
        "b": (440, 173.333),
    }
    assert all(abs(sampled_words - target) < 4 for *_, target, sampled_words in totals)
    assert report_df.filter("taken <> copies * size OR copies > 3").isEmpty()


def test_mix_matches_sequential_weighted_fair_queue(
    spark, configured, without_broadcasts
):
    rng, weights = random.Random(0), {"a": 3, "b": 1}
    sizes = {name: [rng.randint(1, 30) for _ in range(60)] for name in weights}
    docs = create_source_docs(spark, **sizes)
    mixer = SourceMixer(fixed_weights(weights), budget=2000, seed=7)
    sort_keys = [
        F.shiftrightunsigned(F.xxhash64(F.lit(7), F.lit(n).cast("long"), "key"), 1)
        for n in (0, 1)
    ]
    rows = (
        docs.select("*", mixer._key())
        .select("*", F.array(*sort_keys).alias("draws"))
        .collect()
    )

    queue = []
    for name, weight in weights.items():
        source_rows, target = [row for row in rows if row.source == name], 500 * weight
        passes = range(-(-target // sum(sizes[name])))
        ordered = [
            row
            for n in passes
            for row in sorted(source_rows, key=lambda row: row.draws[n])
        ]
        word_counts = [len(row.text.split()) for row in ordered]
        finish_times = (total / target for total in accumulate(word_counts))
        queue += zip(finish_times, word_counts, (row.doc_id for row in ordered))
    queue.sort()
    expected = [
        item
        for item, total in zip(queue, accumulate(item[1] for item in queue))
        if total <= 2000
    ]

    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mixed_ids = [row.doc_id for row in mixer.apply(docs.repartition(5)).collect()]
    finish_times = [time for time, *_ in expected]
    assert sorted(zip(finish_times, mixed_ids, strict=True)) == sorted(
        (time, n) for time, _, n in expected
    )


def test_mixer_handles_edge_case_rows(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "z " * 50_000, "b"),
        (2, None, "a"),
    ]
    docs = add_conflicting_columns(
        create_dataframe(
            spark,
            SOURCE_DOCS_SCHEMA,
            [*rows, (3, " \n", "blank"), (4, "x", "unweighted")],
        )
    )
    mixer = SourceMixer(
        fixed_weights({"a": 1, "b": 1, "blank": 1}), budget=10**6, max_passes=2
    )
    assert values(mixer.report(docs), "doc_id", "size", "target", "taken") == [
        (None, 50_000, 100_000.0, 100_000),
        *[(1, 2, 8.0, 4)] * 2,
        (2, 0, 8.0, 0),
        (3, 0, 0.0, 0),
        (4, 1, 0.0, 0),
    ]
    mixed_df = mixer.apply(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "doc_id", "end")) == {
        (1, "end"): 4,
        (None, "end"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    assert SOURCE_MIX.report(create_source_docs(spark)).collect() == []
    assert SOURCE_MIX.apply(create_source_docs(spark)).collect() == []


def test_rejects_zero_max_passes():
    with pytest.raises(ValueError):
        SourceMixer(cyclic_weights([1]), max_passes=0)
