from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from rxsettle.llm.exact_dedup import (
    DuplicateBloomFilter,
    drop_exact_duplicates,
    exact_duplicates,
)
from rxsettle.llm.queries import exact_duplicate_groups
from rxsettle.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.builders import create_dataframe, values
from tests.comparison import assert_matches_sql, get_executed_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)

TEXTS = ["a b", "ab", "a\t\tb", "a\n b", "A b", "a b", None, "", " "]
EXPECTED_CANONICAL_IDS = [2, 2, 2, 2, 4, 5, 8, 8, 8]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    report_df = exact_duplicates(add_conflicting_columns(documents(spark, TEXTS)))
    assert values(report_df, "doc_id", "keep_id", "group_size", "kept") == [
        (doc_id, keep_id, EXPECTED_CANONICAL_IDS.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(EXPECTED_CANONICAL_IDS)
    ]
    assert (
        report_df.filter("doc_id = 0").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )


def test_saturated_bloom_filter_does_not_change_result(spark, without_broadcasts):
    docs_df = documents(spark, [*TEXTS, *map(prose, range(200))])
    report_df = exact_duplicates(docs_df, max_filter_words=1)
    assert values(report_df, "doc_id", "keep_id") == list(
        enumerate([*EXPECTED_CANONICAL_IDS, *range(9, 209)])
    )
    deduped_df = drop_exact_duplicates(docs_df, max_filter_words=1)
    assert values(deduped_df, "doc_id") == [2, 4, 5, *range(8, 209)]


def test_duplicate_report_matches_sql(spark, data_dir, tmp_path):
    long_text = prose(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " ",
        long_text + "x",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for input_dir in (str(tmp_path), str(data_dir / "sf0.01")):
        assert_matches_sql(
            exact_duplicate_groups(spark, input_dir), input_dir, EXACT_DUPLICATE_GROUPS
        )


def test_deduplicates_identical_rows_and_ranks_null_ids_last(spark):
    docs_df = add_conflicting_columns(
        create_dataframe(
            spark, DOCS_SCHEMA, [(1, "x"), (1, "x"), (None, "x"), (None, "y")]
        )
    )
    assert values(
        exact_duplicates(docs_df), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (1, 1, 3, False),
        (1, 1, 3, True),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text", "hash") == [
        (None, "y", "hash"),
        (1, "x", "hash"),
    ]


def test_bloom_filter_has_few_false_positives_and_unique_rows_skip_shuffle(spark):
    hashes_df = spark.range(40_000).select(
        F.xxhash64(F.greatest("id", F.lit(13_000))).alias("hash")
    )
    unique_df, candidates_df = DuplicateBloomFilter.build(
        hashes_df, 40_000, max_words=64
    ).split(hashes_df)
    assert 13_001 <= candidates_df.count() < 13_001 + 0.01 * 27_000
    assert unique_df.count() + candidates_df.count() == 40_000
    assert not re.search("hashpartitioning|Python", get_executed_plan(unique_df))


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
