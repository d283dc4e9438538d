from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from rxsettle.llm.queries import simhash_components
from rxsettle.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    fingerprint,
    near_duplicates,
)
from tests.builders import create_dataframe, values
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_components_match_brute_force(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(9, 40_000)]
    for seed in range(4):
        texts.append(prose(seed, 400))
        for step in range(25):
            texts.append(corpus.replace_words(texts[-1], 100 * seed + step))
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = corpus.brute_force_components(ids, edges)
    assert any(
        distance(fingerprints[n], fingerprints[component_ids[n]]) > 2 for n in ids
    )
    result_df = simhash_components(spark, str(tmp_path))
    assert values(result_df, *result_df.columns) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in ids
    ]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        fingerprint(b"Ab\ncd", 3)
        == spark.range(1).select(F.xxhash64(F.lit("ab cd"))).first()[0]
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, max_distance):
    rng = random.Random(max_distance)
    bits = [*range(0, 64, 5), 1, 2, 63]
    unsigned = {
        sum(1 << bit for bit in rng.sample(bits, rng.randrange(6))) for _ in range(500)
    }
    fingerprints = sorted(value - (value >> 63 << 64) for value in unsigned)
    input_df = create_dataframe(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    pairs_df = find_near_duplicate_pairs(
        input_df, max_distance, max_bucket=1
    ).distinct()
    assert values(pairs_df, "a", "b") == [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


def test_deduplication_keeps_one_row_per_component(spark, without_broadcasts):
    text = prose(1)
    rows = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        (None, "alone"),
        (5, "x"),
    ]
    docs = add_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, [*rows, (7, None), (8, " ")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (3, text.upper()),
        (5, "x"),
        (7, None),
    ]


def test_near_duplicates_preserves_duplicate_rows_and_null_ids(spark):
    docs = add_conflicting_columns(
        create_dataframe(
            spark, DOCS_SCHEMA, [(2, "a"), (2, "a"), (None, "A"), (None, "b")]
        )
    )
    results = values(near_duplicates(docs), "doc_id", "component_id")
    assert results == [(None, None), (None, 2), (2, 2), (2, 2)]


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
