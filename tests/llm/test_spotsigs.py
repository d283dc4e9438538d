from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import regex

from rxsettle.llm.spotsigs import (
    COMMON_WORDS,
    SpotSigs,
    _bucket_entries,
    _filter_candidate_pairs,
)
from tests.builders import create_dataframe, values
from tests.comparison import get_executed_plan
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)


def plain_signatures(
    text: str | None, length: int = 2, distance: int = 1
) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchor_positions = [i for i, word in enumerate(words) if word in COMMON_WORDS]
    is_prose = len(words) / 50 <= len(anchor_positions) < len(words)
    signatures = set()
    for i in anchor_positions if is_prose else range(len(words)):
        next_words = [
            word for word in words[i + 1 :] if not (is_prose and word in COMMON_WORDS)
        ]
        signatures.add((words[i], *next_words[distance - 1 :: distance][:length]))
    return signatures


def compute_reference_jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


def test_fingerprint_ignores_boilerplate_and_punctuation(spark):
    article = "The rally was called off after a heavy storm hit town"
    texts = [
        article,
        f"Home | News | Sport\n{article.upper()}! Login | Help",
        article.replace("heavy", "x"),
    ]
    original, with_boilerplate, edited = (
        set(row[1])
        for row in SpotSigs().fingerprints(documents(spark, texts)).collect()
    )
    assert (
        len(original) == 3
        and original == with_boilerplate
        and len(original & edited) == 2
    )


@pytest.mark.parametrize(("length", "distance"), [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_brute_force(spark, length, distance):
    texts = [
        *EDGE_CASE_TEXTS,
        "to be",
        prose(0),
        corpus.replace_words(prose(0), 0, 9),
        "x y z " * 40,
    ]
    pairs = [
        (n, *pair)
        for n, pair in enumerate([*combinations(texts, 2), *zip(texts, texts)])
    ]
    docs = add_conflicting_columns(
        create_dataframe(spark, "n long, text string, other string", pairs)
    )
    similarity_df = SpotSigs(COMMON_WORDS, length, distance).compare(
        docs, "text", "other"
    )
    assert values(similarity_df, "n", "other_likeness") == [
        (
            n,
            compute_reference_jaccard(
                *(plain_signatures(text, length, distance) for text in pair)
            ),
        )
        for n, *pair in pairs
    ]
    assert not re.search("Python|Exchange", get_executed_plan(similarity_df))


def test_long_text_is_not_truncated(spark):
    long_text = prose(0, 100_000)
    docs = create_dataframe(
        spark, "text string, other string", [(long_text, f"{long_text} the very end")]
    )
    assert 0.999 < SpotSigs().compare(docs, "text", "other").first().other_likeness < 1


def test_components_match_brute_force(spark):
    texts = [None, "", "?", *map(prose, range(20, 30))]
    for seed in range(4):
        texts.append(prose(seed, 60 + 30 * seed))
        for step in range(14):
            edited = corpus.replace_words(texts[-1], 100 * seed + step, 2 + seed)
            texts.append(f"{edited} {prose(step + 50, step)}")
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[3])]
    signatures = list(map(plain_signatures, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if compute_reference_jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    component_ids = {**corpus.brute_force_components(ids, edges), None: 3}
    assert any(
        compute_reference_jaccard(signatures[n], signatures[component_ids[n]]) < 0.8
        for n in ids
    )
    results = (
        SpotSigs()
        .near_duplicates(
            add_conflicting_columns(create_dataframe(spark, DOCS_SCHEMA, rows))
        )
        .collect()
    )
    assert len(results) == len(rows) and dict(results) == component_ids


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_reduces_candidates_without_dropping_matches(spark, threshold):
    rng = random.Random(0)
    signatures = [rng.sample(range(14), rng.randint(1, 12)) for _ in range(150)]
    input_df = create_dataframe(
        spark, "node long, signatures array<long>", list(enumerate(signatures))
    )
    entries_df = _bucket_entries(input_df, threshold)
    left_df, right_df = (
        entries_df.selectExpr("bucket", f"struct(*) AS {alias}") for alias in "ab"
    )
    candidates_df = left_df.join(right_df, "bucket").filter("a.node < b.node")
    matching_pairs = {
        (a, b)
        for a, b in combinations(range(len(signatures)), 2)
        if compute_reference_jaccard(set(signatures[a]), set(signatures[b]))
        >= threshold
    }
    candidate_pairs = set(candidates_df.select("a.node", "b.node").collect())
    assert (
        set()
        < matching_pairs
        <= set(_filter_candidate_pairs(candidates_df, threshold).collect())
        < candidate_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert SpotSigs().fingerprints(documents(spark, [])).collect() == []
    assert SpotSigs().near_duplicates(documents(spark, [])).collect() == []
