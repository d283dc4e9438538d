from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rxsettle.llm.lattice import Vocabulary
from rxsettle.llm.pieces import decode, encode_sampled
from rxsettle.llm.queries import PIECE_MODEL
from tests.builders import create_dataframe, values
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> str:
    return str(tokenizer_dir / PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary((tokenizer_dir / PIECE_MODEL).read_bytes())


def sample(
    vocabulary: Vocabulary, texts: list[str], alpha: float = 0.5
) -> pa.ListArray:
    seeds = np.random.default_rng(0).integers(2**64, size=len(texts), dtype=np.uint64)
    return vocabulary.sample(pa.array(texts), seeds, alpha)


@pytest.mark.parametrize("alpha", [0.0, 0.3])
def test_segmentation_frequencies_match_exact_distribution(vocabulary, model, alpha):
    processor = SentencePieceProcessor(model_file=model)

    def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
        splits = (
            (processor.piece_to_id(text[:i]), text[i:]) for i in range(1, len(text) + 1)
        )
        results = [
            (head, *tail)
            for head, suffix in splits
            if head
            for tail in enumerate_segmentations(suffix)
        ]
        return results if text else [()]

    harmonic_sum = sum(1 / rank for rank in range(1, processor.vocab_size() + 1))
    weights = {
        ids: math.prod((piece_id + 1) * harmonic_sum for piece_id in ids) ** -alpha
        for ids in enumerate_segmentations("▁then▁go")
    }
    observed = Counter(
        map(tuple, sample(vocabulary, ["then go"] * 60_000, alpha).to_pylist())
    )
    assert len(weights) > 40 and set(observed) <= set(weights)
    for ids, weight in weights.items():
        expected = 60_000 * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 2


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(st.lists(st.text() | st.text("ab ▁\r\n"), min_size=1))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert (
        vocabulary.decode(sample(vocabulary, texts)).cast(pa.string()).to_pylist()
        == texts
    )


def test_edge_case_and_long_texts_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(0, 200_000), "ab" * 3_000]
    encoded_df = encode_sampled(
        add_conflicting_columns(documents(spark, texts)), model
    ).cache()
    decoded = values(decode(encoded_df, model), "doc_id", "text")
    assert decoded == [(doc_id, text or "") for doc_id, text in enumerate(texts)]
    processor = SentencePieceProcessor(model_file=model)
    for row in encoded_df.unpersist().collect():
        assert row.lossless and row.n_tokens == len(row.ids)
        assert processor.decode(row.ids) == (texts[row.doc_id] or "")


def test_token_ids_depend_on_key_and_seed_but_not_partitioning(spark, model):
    docs = create_dataframe(
        spark, DOCS_SCHEMA, [(key, prose(1)) for key in (None, 1, 1, *range(2, 30))]
    )
    baseline = values(encode_sampled(docs.coalesce(1), model), "doc_id", "ids")
    assert baseline == values(
        encode_sampled(docs.repartition(4), model), "doc_id", "ids"
    )
    assert baseline[1] == baseline[2] and len({tuple(ids) for _, ids in baseline}) == 30
    assert baseline != values(
        encode_sampled(docs.coalesce(1), model, seed=1), "doc_id", "ids"
    )


def test_decode_skips_invalid_and_special_token_ids(spark, model):
    # Synthetic, deliberately corrupted ID lists; 264 decodes to " a" and 258 to the byte 0xFF.
    id_lists = [None, [], [1, 264, None, -5, 99_999, 264, 2], [258]]
    encoded_df = create_dataframe(
        spark, "doc_id long, ids array<int>", list(enumerate(id_lists))
    )
    assert values(decode(encoded_df, model), "doc_id", "text") == [
        *enumerate(["", "", "a a", "�"])
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert decode(encode_sampled(documents(spark, []), model), model).collect() == []
